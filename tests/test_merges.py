"""Tests that incremental merges write only changed data and can be retried at any step."""

from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.made_up import (
    NAN,
    make_bronze_df,
    make_fact_row,
    make_fact_df,
    make_ingest_timestamp,
    make_bronze_row,
)
from tillstar.plans.product_totals import ProductTotals

EXISTING_ROWS = [
    make_fact_row(row_id=str(month), order_date=date(2022, month, 1))
    for month in (1, 2, 3, 3)
]
UPDATES = [
    make_bronze_row(row_id="1", quantity="0"),
    make_bronze_row(row_id="3", order_date="4/1/2022", sales="1"),
    make_bronze_row(
        row_id="3",
        order_date="5/1/2022",
        sales="7",
        _ingest_timestamp=make_ingest_timestamp(11),
    ),
    make_bronze_row(row_id="9", order_date="TBD"),
    make_bronze_row(row_id=None),
]
EXPECTED_MERGED_ROWS = [
    ("2", date(2022, 2, 1), 100.0),
    ("3", date(2022, 5, 1), 7.0),
    ("9", None, 100.0),
]


def read_order_lines(table):
    return table.read().select("row_id", "order_date", "sales_amount")


def test_product_totals_retract_replaced_lines_and_apply_batches_idempotently(
    spark, warehouse
):
    existing_df = make_fact_df(
        spark,
        make_fact_row(sales_amount=NAN),
        make_fact_row(row_id="2", sales_amount=0.1),
    )
    totals = ProductTotals(warehouse, existing_df)
    totals.start()
    updates_df = make_bronze_df(
        spark, make_bronze_row(product_id=None, sales="Infinity")
    )
    totals.apply(0, updates_df)

    restarted_totals = ProductTotals(warehouse, existing_df)
    restarted_totals.start()
    restarted_totals.apply(0, updates_df)
    with pytest.raises(ValueError, match="before batch 1"):
        restarted_totals.apply(2, updates_df)
    restarted_totals.apply(
        1,
        make_bronze_df(
            spark,
            make_bronze_row(quantity="0", _ingest_timestamp=make_ingest_timestamp(12)),
        ),
    )
    restarted_totals.apply(
        2,
        make_bronze_df(
            spark, make_bronze_row(_ingest_timestamp=make_ingest_timestamp(11))
        ),
    )
    assert_same_rows(restarted_totals.read(), [("p1", 1, 0.1, 20.0, 20_000.0)])
