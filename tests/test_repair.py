"""Tests for repairing values in non-standard formats and replaying them into the star schema."""

from tests.compare import assert_same_rows, collect_dicts
from tests.made_up import make_bronze_df, make_bronze_row
from tillstar.plans.cleaning import valid_sales_lines
from tillstar.plans.repair import REPAIR_LOG, replay_repairs, with_repairs
from tillstar.plans.silver import build_star, silver_tables

REPAIRS = {
    "order_date": {"2023-01-05": "01/05/2023", "1/5/23": "1/5/2023"},
    "ship_date": dict.fromkeys(["2023-02-30", "2023-1-5", "2/29/23"]),
    "sales": {
        "$1,200.50": "1200.50",
        "$-3": "-3",
        "-12,50": "-12.50",
        "(4.5)": "-4.5",
        "7": None,
    },
    "profit": dict.fromkeys(["1,200", "(-4)", " $5", "$5\n", "$", "$.5", "$\u0665"]),
    "discount": {"15%": "15E-2", "15 %": None},
    "quantity": {"3 pcs": "3", "3pcs": None, "$3": None},
}


def test_repairs_only_values_fully_matching_a_known_format(spark):
    cases = [
        (column, *pair)
        for column, repairs in REPAIRS.items()
        for pair in repairs.items()
    ]
    bronze_df = make_bronze_df(
        spark, *(make_bronze_row(**{column: raw}) for column, raw, _ in cases)
    )
    for (column, raw, repaired), row in zip(
        cases, collect_dicts(with_repairs(bronze_df)), strict=True
    ):
        assert (row[column], len(row["repairs"])) == (repaired or raw, bool(repaired))


def test_replay_is_idempotent_and_matches_build_from_well_formed_rows(spark, warehouse):
    unchanged_rows = [
        make_bronze_row(order_date="6/1/2020"),
        make_bronze_row(order_date="TBD"),
        make_bronze_row(),
    ]
    iso_date_row = make_bronze_row(order_date="2021-03-04")
    return_row = make_bronze_row(quantity="-1 pcs")
    new_customer_row = make_bronze_row(
        quantity="3 pcs", customer_name="Bo", product_id="P-2"
    )
    bronze_df = make_bronze_df(
        spark, *unchanged_rows, iso_date_row, iso_date_row, new_customer_row, return_row
    )
    build_star(warehouse, bronze_df)
    unchanged_partition = warehouse.table("silver", "fact_orders").parts()["2020-06"]

    well_formed_rows = [
        *unchanged_rows,
        *[iso_date_row | {"order_date": "3/4/2021"}] * 2,
        new_customer_row | {"quantity": "3"},
    ]
    for _ in range(2):
        assert replay_repairs(warehouse, bronze_df).count() == 3
        for name, expected_df in silver_tables(
            valid_sales_lines(make_bronze_df(spark, *well_formed_rows))
        ).items():
            assert_same_rows(warehouse.table("silver", name).read(), expected_df)
    assert (
        warehouse.table("silver", "fact_orders").parts()["2020-06"]
        == unchanged_partition
    )
    assert warehouse.table("silver", REPAIR_LOG).read().count() == 4
