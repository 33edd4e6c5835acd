"""Value-level tests for the cleaning rules and silver tables."""

from datetime import date
from hashlib import sha256

import pytest
from pyspark.errors import SparkRuntimeException

from tests.compare import assert_same_rows, collect_dicts, collect_tuples
from tests.made_up import INFINITY, NAN, make_bronze_df, calendar_day, make_bronze_row
from tillstar.plans import silver
from tillstar.plans.cleaning import (
    CleaningRules,
    MissingColumnsError,
    valid_sales_lines,
    typed_lines,
)
from tillstar.quality.gates import removed_lines
from tillstar.schemas import AUDIT_COLUMNS, STANDARD_HEADER
from tillstar.session import temporary_settings
from tillstar.sources.tables import SchemaChangeError


def make_bronze_with_values(spark, column, values):
    return make_bronze_df(
        spark, *(make_bronze_row(**{column: value}) for value in values)
    )


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_dates_in_expected_format(spark, ansi):
    valid_dates = {"1/3/2014": date(2014, 1, 3), "02/29/2024": date(2024, 2, 29)}
    invalid_dates = [
        "2014-01-05",
        "2/30/2014",
        "1/3/14",
        " 1/3/2014",
        "1/3/2014 9:00",
        "1/1/0000",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        typed_df = typed_lines(make_bronze_with_values(spark, "order_date", expected))
        assert (
            dict(collect_tuples(typed_df.select("raw.order_date", "order_date")))
            == expected
        )


def test_parses_numbers_as_double_or_null(spark):
    valid_numbers = {
        " 3 ": 3.0,
        "1250E-2": 12.5,
        "-.5": -0.5,
        "NaN": NAN,
        "-Infinity": -INFINITY,
    }
    expected = valid_numbers | dict.fromkeys(
        ["1,000", "$5", "15%", "2f", "0x10", "", " ", None]
    )
    typed_df = typed_lines(make_bronze_with_values(spark, "sales", expected))
    assert_same_rows(
        typed_df.select("raw.sales", "sales_amount"), list(expected.items())
    )


def test_every_row_is_valid_or_has_a_rejection_reason(spark):
    reasons = {
        "0": "zero",
        "-0": "zero",
        "-1": "return",
        "two": "unreadable",
        None: "missing",
    }
    bronze_df = make_bronze_with_values(
        spark, "quantity", ["2", "NaN", "Infinity", *reasons]
    )
    assert_same_rows(
        valid_sales_lines(bronze_df).select("order_quantity"),
        [[2.0], [NAN], [INFINITY]],
    )
    assert (
        dict(collect_tuples(removed_lines(bronze_df).select("quantity", "reason")))
        == reasons
    )


def test_non_finite_lines_can_be_dropped(spark):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(quantity="NaN"),
        make_bronze_row(profit="Infinity"),
        make_bronze_row(sales=None),
    )
    valid_df = valid_sales_lines(bronze_df, CleaningRules(drop_non_finite=True))
    assert collect_tuples(valid_df.select("sales_amount")) == [(None,)]


def test_strict_rules_fail_on_invalid_dates_but_allow_nulls(spark):
    strict_rules = CleaningRules(fail_on_bad_dates=True)
    assert (
        valid_sales_lines(
            make_bronze_with_values(spark, "ship_date", [None]), strict_rules
        )
        .first()
        .ship_date
        is None
    )
    with pytest.raises(SparkRuntimeException, match="unreadable ship_date: TBD"):
        valid_sales_lines(
            make_bronze_with_values(spark, "ship_date", ["TBD"]), strict_rules
        ).collect()


def test_keys_are_hashed_after_applying_defaults(spark):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(city=" "),
        make_bronze_row(
            customer_name=None,
            city=None,
            postal_code=None,
            product_id=None,
            ship_date=None,
        ),
    )
    assert collect_tuples(
        valid_sales_lines(bronze_df).select(
            "customer_key", "product_key", "ship_date_key"
        )
    ) == [
        (sha256_hex("Ada Reed| |01234"), sha256_hex("P-1"), 20230107),
        (sha256_hex("Unknown City|00000"), None, None),
    ]


def test_error_lists_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="ship_mode, profit$"):
        valid_sales_lines(
            make_bronze_df(spark, make_bronze_row()).drop("profit", "ship_mode")
        )


def test_header_names_and_typed_columns_are_accepted(spark):
    bronze_df = make_bronze_df(spark, make_bronze_row(postal_code="1234")).toDF(
        *STANDARD_HEADER, *AUDIT_COLUMNS
    )
    row = valid_sales_lines(
        bronze_df.withColumn("Postal_Code", bronze_df.Postal_Code.cast("int"))
    ).first()
    assert (row.postal_code, row.product_sub_category) == ("1234", "Paper")


def test_date_dimension_has_one_row_per_referenced_date(spark):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(order_date="12/31/2017", ship_date="TBD"),
        make_bronze_row(order_date="1/1/2016", ship_date="01/01/2016"),
        make_bronze_row(order_date="6/1/2016", quantity="-1"),
    )
    rows = collect_dicts(silver.date_dimension(valid_sales_lines(bronze_df)))
    assert rows == [calendar_day(date(2016, 1, 1)), calendar_day(date(2017, 12, 31))]
    assert [(row["week_of_year"], row["is_weekend"]) for row in rows] == [
        (53, False),
        (52, True),
    ]


def test_build_star_reports_written_counts_and_is_idempotent(spark, warehouse):
    bronze_df = make_bronze_df(
        spark,
        make_bronze_row(),
        make_bronze_row(segment="Corporate", product_id=None),
        make_bronze_row(row_id="2", quantity="0"),
    )
    report = silver.build_star(warehouse, bronze_df)
    assert {name: count for name, count in report.items() if count} == {
        "rows_before": 3,
        "rows_after": 2,
        "rows_removed": 1,
        "fact_rows": 2,
        "customer_rows": 2,
        "product_rows": 2,
        "date_rows": 2,
        "duplicate_row_ids": 1,
        "null_product_keys": 1,
    }
    assert silver.build_star(warehouse, bronze_df) == report


def test_build_star_rejects_schema_changes(spark, warehouse):
    warehouse.save("silver", "dim_date", spark.range(1))
    with pytest.raises(SchemaChangeError, match="dim_date"):
        silver.build_star(warehouse, make_bronze_df(spark, make_bronze_row()))
