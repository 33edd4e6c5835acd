"""Tests for streaming jobs: recovery from mid-batch failures and out-of-order data."""

from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_tuples
from tests.made_up import (
    BRONZE_SCHEMA,
    make_arrow_table,
    make_bronze_df,
    make_ingest_timestamp,
    make_bronze_row,
)
from tillstar.session import clone_session, temporary_settings
from tillstar.sources.inputs import read_star, read_table_stream
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import alerts, dashboard, duckdb_sql, facts
from tillstar.streaming.load_log import LoadLog

# Maps each output table to its job's start function and the SQL for its expected final contents.
JOBS = {
    f"silver.{facts.DISTINCT_LINES_TABLE}": (
        facts.start_deduplication,
        duckdb_sql.DEDUPLICATED_FACT_SQL,
    ),
    f"silver.{facts.LATEST_LINES_TABLE}": (
        facts.start_fact_upsert,
        duckdb_sql.LATEST_VERSION_FACT_SQL,
    ),
    f"gold.{dashboard.WEEKLY_SALES_TABLE}": (
        dashboard.start_weekly_sales,
        duckdb_sql.WEEKLY_SALES_SQL,
    ),
    f"gold.{dashboard.LIVE_TOP_CUSTOMERS_TABLE}": (
        dashboard.start_top_customers,
        duckdb_sql.LIVE_TOP_CUSTOMERS_SQL,
    ),
    f"gold.{alerts.DELAY_ALERTS_TABLE}": (
        alerts.start_delay_alerts,
        duckdb_sql.DELAY_ALERTS_SQL,
    ),
    f"gold.{alerts.MATCHED_RETURNS_TABLE}": (
        alerts.start_return_matching,
        duckdb_sql.MATCHED_RETURNS_SQL,
    ),
}


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Yield a function that writes bronze rows and runs a job until all input is processed."""
    source_dir = tmp_path / "feed"
    source_dir.mkdir()

    def write_and_process(start_job, *rows):
        file_name = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(rows, BRONZE_SCHEMA), source_dir / file_name)
        query = start_job(warehouse, read_table_stream(spark, str(source_dir)))
        query.awaitTermination()
        return query

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield write_and_process


@pytest.mark.parametrize("table", JOBS)
def test_exactly_once_despite_failures_before_and_after_write(
    spark, warehouse, feed, failing_write, awkward_dir, table
):
    start_job, sql = JOBS[table]
    source_table = "raw_order_lines"
    if start_job is alerts.start_delay_alerts:
        start_job = partial(start_job, star=read_star(spark, awkward_dir))
        source_table = "raw_order_updates"
    rows = sorted(
        make_edge_case_tables()[source_table], key=lambda row: row["_ingest_timestamp"]
    )[::-1]
    batch_size = len(rows) // 3

    feed(start_job, *rows[:batch_size])
    for fail_after_write, batch in (
        (False, rows[batch_size : 2 * batch_size]),
        (True, []),
    ):
        failing_write(table.split(".")[1], fail_after_write)
        with pytest.raises(StreamingQueryException, match="the job was stopped"):
            feed(start_job, *batch)
    feed(start_job, *rows[2 * batch_size :])
    assert_matches_sql(warehouse.tables()[table].read(), sql, awkward_dir)


def test_upsert_moves_row_between_partitions_and_keeps_it_cancelled(warehouse, feed):
    table = warehouse.table("silver", facts.LATEST_LINES_TABLE)
    feed(
        facts.start_fact_upsert,
        make_bronze_row(),
        make_bronze_row(row_id="2", order_date="3/3/2020"),
    )
    unchanged_partition = table.parts()["2020-03"]

    feed(
        facts.start_fact_upsert,
        make_bronze_row(order_date=None, _ingest_timestamp=make_ingest_timestamp(11)),
    )
    assert table.parts().keys() == {"2020-03", "undated"}
    feed(
        facts.start_fact_upsert,
        make_bronze_row(quantity="0", _ingest_timestamp=make_ingest_timestamp(13)),
    )
    feed(
        facts.start_fact_upsert,
        make_bronze_row(_ingest_timestamp=make_ingest_timestamp(12)),
    )
    assert table.parts() == {"2020-03": unchanged_partition}


def test_return_matching_window_is_exactly_thirty_days(warehouse, feed):
    def make_return_row(row_id, offset):
        return make_bronze_row(
            row_id=row_id,
            quantity="-1",
            _ingest_timestamp=make_ingest_timestamp(10) + offset,
        )

    window = timedelta(hours=720)
    microsecond = timedelta(microseconds=1)
    start_job = alerts.start_return_matching
    feed(
        start_job,
        make_return_row("early", -microsecond),
        make_return_row("at once", timedelta()),
        make_bronze_row(),
    )
    feed(
        start_job,
        make_return_row("in time", window),
        make_return_row("late", window + microsecond),
    )
    matches_df = warehouse.table("gold", alerts.MATCHED_RETURNS_TABLE).read()
    assert_same_rows(matches_df.select("return_row_id"), [["at once"], ["in time"]])

    feed(
        start_job,
        make_bronze_row(order_id="O-2", _ingest_timestamp=make_ingest_timestamp(99)),
    )
    assert (
        not LoadLog(warehouse, alerts.SALES_AND_RETURNS_TABLE)
        .near(2, window // microsecond)
        .inputFiles()
    )


def test_late_arriving_sales_and_returns_are_matched(warehouse, feed, as_if_large):
    start_job = alerts.start_return_matching
    feed(
        start_job,
        make_bronze_row(),
        make_bronze_row(order_id="O-2", _ingest_timestamp=make_ingest_timestamp(400)),
    )
    feed(
        start_job,
        make_bronze_row(
            row_id="back", quantity="-1", _ingest_timestamp=make_ingest_timestamp(12)
        ),
    )
    feed(
        start_job,
        make_bronze_row(row_id="late", _ingest_timestamp=make_ingest_timestamp(11)),
    )
    matches_df = warehouse.table("gold", alerts.MATCHED_RETURNS_TABLE).read()
    pairs_df = matches_df.select("sale_row_id", "return_row_id")
    assert_same_rows(pairs_df, [["1", "back"], ["late", "back"]])


def test_upsert_is_stateless_and_skips_write_for_duplicate_rows(warehouse, feed):
    feed(facts.start_fact_upsert, make_bronze_row())
    progress = feed(
        facts.start_fact_upsert, make_bronze_row(), make_bronze_row(sales="099")
    ).lastProgress
    assert warehouse.table("silver", facts.LATEST_LINES_TABLE).writes() == 1
    assert not progress["stateOperators"]


def test_new_order_year_resets_top_customers(warehouse, feed):
    table = warehouse.table("gold", dashboard.LIVE_TOP_CUSTOMERS_TABLE)
    feed(
        dashboard.start_top_customers,
        make_bronze_row(),
        make_bronze_row(customer_name="Bo", sales="7"),
    )
    assert collect_tuples(table.read().select("rank", "total_spend")) == [
        (1, 100),
        (2, 7),
    ]
    feed(
        dashboard.start_top_customers, make_bronze_row(order_date="1/1/2024", sales="1")
    )
    assert collect_tuples(table.read().select("rank", "order_year", "total_spend")) == [
        (1, 2024, 1)
    ]
    assert (
        warehouse.table("gold", dashboard.LATEST_YEAR_SPEND_TABLE).read().count() == 1
    )


def test_running_stream_processes_new_rows_and_cleans_up_scratch_tables(
    spark, warehouse, tmp_path
):
    scratch_dir = tmp_path / "scratch"
    source_dir = tmp_path / "feed"
    settings = {
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.sql.shuffle.partitions": "2",
    }
    warehouse = Warehouse(clone_session(spark, settings), warehouse.root.path)

    def append_row(row_id):
        make_bronze_df(spark, make_bronze_row(row_id=row_id)).write.parquet(
            str(source_dir), mode="append"
        )

    append_row("1")
    bronze_df = read_table_stream(warehouse.spark, str(source_dir))
    query = facts.start_fact_upsert(warehouse, bronze_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        append_row("2")
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.table("silver", facts.LATEST_LINES_TABLE).read().count() == 2
    assert scratch_dir.exists() and not list(scratch_dir.rglob("*.parquet"))
