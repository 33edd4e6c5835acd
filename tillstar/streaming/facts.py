"""Streaming deduplication and upserts from bronze into silver fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.keys import (
    CUSTOMER_NATURAL_KEY,
    customer_key,
    fingerprint,
    product_key,
)
from tillstar.operators.joins import skew_safe_join
from tillstar.plans.cleaning import (
    is_sale,
    valid_sales_lines,
    normalize_bronze,
    typed_lines,
)
from tillstar.plans.fact_merge import (
    apply_merge,
    plan_merge,
    quarantine_unidentified,
    store_by_month,
    winning_rows,
)
from tillstar.schemas import FACT_ORDERS, RAW_COLUMNS
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.load_log import LoadLog
from tillstar.streaming.runner import LARGE_STATE_CONF, replay_bronze, start_stream

DISTINCT_LINES_TABLE = "fact_orders_distinct"
LATEST_LINES_TABLE = "fact_orders_latest"
LINE_VERSIONS_TABLE = "line_versions"
MISSING_ROW_ID_TABLE = "streamed_without_row_id"
_KEY_SOURCE_COLUMNS = (*CUSTOMER_NATURAL_KEY, "product_id_raw")


def start_deduplication(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append deduplicated lines to a silver fact table, no matter how late a duplicate arrives.

    This rules out a watermark, so the state store keeps one 32-byte fingerprint per line.
    """
    fingerprinted_df = normalize_bronze(bronze).withColumn(
        "fingerprint", fingerprint(RAW_COLUMNS)
    )
    # The hashed keys are larger than their source columns, so add them after the shuffle.
    surrogate_keys = {"customer_key": customer_key(), "product_key": product_key()}
    lines_df = (
        valid_sales_lines(fingerprinted_df)
        .select(*FACT_ORDERS, *_KEY_SOURCE_COLUMNS, "fingerprint")
        .drop(*surrogate_keys)
    )
    deduplicated_df = (
        _deduplicate_before_shuffle(lines_df, "fingerprint")
        .dropDuplicates(["fingerprint"])
        .withColumns(surrogate_keys)
        .select(*FACT_ORDERS)
    )
    append_batch = warehouse.table("silver", DISTINCT_LINES_TABLE).append
    return start_stream(
        warehouse,
        DISTINCT_LINES_TABLE,
        deduplicated_df,
        append_batch,
        "append",
        every,
        LARGE_STATE_CONF,
    )


def start_fact_upsert(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each line into a silver fact table.

    The query is stateless. The latest versions in each micro-batch, including cancellations, are
    logged and compared only with logged versions ingested at or after the batch's earliest ingest
    timestamp. There are none as long as rows arrive in order. A late-arriving older version
    therefore has no effect, and a batch rewrites only the month partitions whose rows change.
    """
    fact_table, quarantine_table = (
        warehouse.table("silver", name)
        for name in (LATEST_LINES_TABLE, MISSING_ROW_ID_TABLE)
    )
    load_log = LoadLog(warehouse, LINE_VERSIONS_TABLE)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = load_log.add(winning_rows(batch_df), batch_id)
        logged_df = load_log.near(batch_id)
        if logged_df.inputFiles():
            logged_df = skew_safe_join(
                logged_df, latest_df.select("row_id"), "row_id", "left_semi"
            )
            latest_df = winning_rows(latest_df.unionByName(logged_df))
        loaded_at = F.col("_ingest_timestamp").alias("loaded_at")
        updates_df = typed_lines(latest_df).select(*FACT_ORDERS, loaded_at)
        if fact_table.exists():
            apply_merge(fact_table, plan_merge(fact_table, updates_df))
        else:
            store_by_month(fact_table, updates_df.filter(is_sale()))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: upsert_batch(batch_df, batch_id),
            lambda: quarantine_unidentified(quarantine_table, batch_df, batch_id),
        )

    return start_stream(
        warehouse,
        LATEST_LINES_TABLE,
        normalize_bronze(bronze),
        write_batch,
        every=every,
    )


def _deduplicate_before_shuffle(df: DataFrame, key_col: str) -> DataFrame:
    """Drop duplicates within each Arrow batch before the shuffle.

    Streaming ``dropDuplicates`` has no map-side aggregation, so every copy of a heavily duplicated
    row would otherwise be shuffled to a single task.
    """

    def deduplicate_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            keys = batch.column(key_col)
            yield batch.take(pc.index_in(pc.unique(keys), keys))

    return df.mapInArrow(deduplicate_batches, df.schema)


def stream_silver_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a deduplicated silver fact table and return it."""
    warehouse = replay_bronze(
        read_table(spark, data_dir, "raw_order_lines"), start_deduplication
    )
    return warehouse.table("silver", DISTINCT_LINES_TABLE).read()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze into a silver fact table of the latest line versions and return it."""
    warehouse = replay_bronze(
        read_table(spark, data_dir, "raw_order_lines"), start_fact_upsert
    )
    return warehouse.table("silver", LATEST_LINES_TABLE).read()
