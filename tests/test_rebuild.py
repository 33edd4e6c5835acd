"""Tests for the full rebuild from landing files to gold, including resuming after a failure."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    query,
    collect_tuples,
)
from tests.made_up import (
    make_bronze_df,
    make_customer_row,
    make_fact_row,
    write_landing_files,
    make_orders_csv,
    make_bronze_row,
    make_star_schema,
)
from tillstar.plans import duckdb_sql
from tillstar.plans.bronze import bronze_csv_ingest
from tillstar.plans.cleaning import CleaningRules
from tillstar.plans.gold import (
    PROFITABILITY_TABLE,
    SHIPPING_TABLE,
    TOP_CUSTOMERS_TABLE,
    build_gold,
)
from tillstar.plans.rebuild import (
    STAGES,
    UnfinishedRebuildError,
    full_rebuild,
    full_rebuild_resume,
    rebuild,
    rebuilt_tables,
)
from tillstar.plans.silver import build_star
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import SchemaChangeError
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.to_gold import start_landing_to_gold, stream_landing_to_gold

ORDERS = make_orders_csv(
    make_bronze_row(),
    make_bronze_row(
        row_id="2", product_id="P-2", sub_category="Art", sales="50", profit="-5"
    ),
    make_bronze_row(
        row_id="3", order_id="O-2", customer_name="Bo", city=None, ship_date="1/4/2023"
    ),
    make_bronze_row(row_id="4", quantity="-2", sales="-100"),
)


def read_gold_table(warehouse, name):
    return warehouse.table("gold", name).read()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folders(request, spark, tmp_path_factory):
    """Return the directories of the input data and of the star schema DuckDB builds from its CSVs."""
    data_dir = request.getfixturevalue(request.param)
    records = collect_dicts(bronze_csv_ingest(spark, data_dir))
    bronze_dir = write_tables(
        tmp_path_factory.mktemp("bronze"), {"raw_order_lines": records}
    )
    star_tables = {
        "raw_order_lines": records,
        "fact_orders": query(bronze_dir, duckdb_sql.ORDER_FACT),
        "dim_customers": query(bronze_dir, duckdb_sql.CUSTOMER_DIMENSION),
        "dim_products": query(bronze_dir, duckdb_sql.PRODUCT_DIMENSION),
        "dim_date": query(bronze_dir, duckdb_sql.DATE_DIMENSION),
    }
    return data_dir, write_tables(tmp_path_factory.mktemp("star"), star_tables)


def test_full_rebuild_matches_sql(spark, folders):
    data_dir, star_dir = folders
    assert_matches_sql(
        full_rebuild(spark, data_dir), duckdb_sql.PROFITABILITY, star_dir
    )


def test_stream_landing_to_gold_matches_sql(spark, folders):
    data_dir, star_dir = folders
    assert_matches_sql(
        stream_landing_to_gold(spark, data_dir), duckdb_sql.FACT_SALES, star_dir
    )


def test_resumed_rebuild_matches_sql(spark, folders):
    data_dir, star_dir = folders
    row_counts_sql = f"""
        SELECT 'bronze' AS layer, 'raw_orders' AS table_name, count(*) AS row_count,
            1 AS written_in_run FROM raw_order_lines
        UNION ALL SELECT 'silver', 'dim_customers', count(*), 1 FROM dim_customers
        UNION ALL SELECT 'silver', 'dim_products', count(*), 1 FROM dim_products
        UNION ALL SELECT 'silver', 'dim_date', count(*), 1 FROM dim_date
        UNION ALL SELECT 'silver', 'fact_orders', count(*), 2 FROM fact_orders
        UNION ALL SELECT 'gold', table_name, row_count, 2 FROM ({duckdb_sql.GOLD_CONTROL_TOTALS})"""
    assert_matches_sql(full_rebuild_resume(spark, data_dir), row_counts_sql, star_dir)


def test_failed_rebuild_resumes_without_reading_files(
    spark, warehouse, landing, failing_write
):
    failing_write("fact_orders")
    with pytest.raises(OSError):
        rebuild(warehouse, write_landing_files(landing, orders=ORDERS))
    assert not any(name.startswith("gold") for name in warehouse.tables())

    reopened = Warehouse(spark.newSession(), warehouse.root.path)
    report = rebuild(reopened, write_landing_files(landing, arrived_since=ORDERS))
    assert report["row_counts"]["gold.fact_sales"] == 3
    run_by_table = dict(
        collect_tuples(rebuilt_tables(reopened).select("table_name", "written_in_run"))
    )
    assert (
        run_by_table["raw_orders"],
        run_by_table["dim_products"],
        run_by_table["fact_orders"],
    ) == (1, 1, 2)


def test_resume_rejects_different_arguments(spark, warehouse, landing, tmp_path):
    rebuild(warehouse, write_landing_files(landing, orders=ORDERS), stop_after="bronze")
    with pytest.raises(UnfinishedRebuildError):
        rebuild(warehouse, LandingFolder(spark, str(tmp_path / "elsewhere")))
    with pytest.raises(UnfinishedRebuildError):
        rebuild(warehouse, landing, cleaning=CleaningRules(drop_non_finite=True))


def test_rejected_schema_change_leaves_layer_unchanged(spark, warehouse):
    for layer, name in (("silver", "dim_date"), ("gold", TOP_CUSTOMERS_TABLE)):
        warehouse.save(layer, name, spark.range(1))
    with pytest.raises(SchemaChangeError):
        build_star(warehouse, make_bronze_df(spark, make_bronze_row()))
    with pytest.raises(SchemaChangeError):
        build_gold(warehouse, make_star_schema(spark, [make_fact_row()]))
    assert list(warehouse.tables()) == [
        "silver.dim_date",
        f"gold.{TOP_CUSTOMERS_TABLE}",
    ]


def test_shipping_table_is_sorted_by_region_and_days(spark, warehouse):
    routes = [
        ("West", "Air", 1),
        ("East", "Air", 9),
        ("West", "Sea", 0),
        ("East", "Road", 2),
    ]
    fact_rows = [
        make_fact_row(
            customer_key=region, shipping_mode=mode, ship_date=date(2023, 1, 3 + days)
        )
        for region, mode, days in routes
    ]
    customers = [
        make_customer_row(customer_key=region, region=region)
        for region in ("East", "West")
    ]
    build_gold(warehouse, make_star_schema(spark, fact_rows, customers))
    actual = [
        row[:3] for row in collect_tuples(read_gold_table(warehouse, SHIPPING_TABLE))
    ]
    assert actual == sorted(routes, key=lambda route: route[::2])


def test_stream_restarted_between_layers_matches_full_rebuild(
    spark, warehouse, landing, tmp_path, failing_write
):
    start_landing_to_gold(
        warehouse, write_landing_files(landing, first=ORDERS)
    ).awaitTermination()
    renamed_row = make_bronze_row(
        product_name="Pad", order_date="12/30/2023", ship_date="1/2/2024"
    )
    write_landing_files(
        landing, second=make_orders_csv(renamed_row), other="Other\n1\n"
    )
    for table in ("dim_products", "fact_sales"):
        failing_write(table)
        with pytest.raises(StreamingQueryException, match="the job was stopped"):
            start_landing_to_gold(warehouse, landing).awaitTermination()
    start_landing_to_gold(warehouse, landing).awaitTermination()

    rebuilt = Warehouse(spark, str(tmp_path / "rebuilt"))
    assert rebuild(rebuilt, landing)["row_counts"]["gold.fact_sales"] == 7
    for table in (table for tables in STAGES.values() for table in tables):
        dfs = (
            w.table(*table).read().drop("_ingest_timestamp")
            for w in (warehouse, rebuilt)
        )
        assert_same_rows(*dfs)
