"""Incrementally load incoming order files through bronze and the silver star schema into gold."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.batches import split_by_time
from tillstar.plans.bronze import bronze_table, standard_rows
from tillstar.plans.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    valid_sales_lines,
)
from tillstar.plans.gold import DEFAULT_GOLD_RULES, GoldRules
from tillstar.plans.gold_refresh import refresh_gold
from tillstar.plans.silver import DIMENSIONS, silver_tables
from tillstar.quality.star import check_star
from tillstar.session import run_concurrently
from tillstar.sources.inputs import read_table
from tillstar.sources.landing import LandingFolder
from tillstar.sources.tables import batch_part
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.ingest import start_file_ingest


def start_landing_to_gold(
    warehouse: Warehouse,
    landing: LandingFolder,
    trigger_interval: str | None = None,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    gold: GoldRules = DEFAULT_GOLD_RULES,
) -> StreamingQuery:
    """Start the landing-to-gold stream. After each batch, all 12 tables match a full rebuild."""
    process_batch = partial(carry_to_gold, warehouse, cleaning=cleaning, gold=gold)
    return start_file_ingest(warehouse, landing, trigger_interval, then=process_batch)


def carry_to_gold(
    warehouse: Warehouse,
    bronze: DataFrame,
    batch: int,
    cleaning: CleaningRules = DEFAULT_CLEANING_RULES,
    gold: GoldRules = DEFAULT_GOLD_RULES,
) -> None:
    """Load a bronze batch into silver, validate new facts against the dimensions, and refresh gold.

    Tables that already contain the batch are skipped, so an interrupted run is safe to retry.
    """
    silver_dfs = silver_tables(valid_sales_lines(bronze, cleaning))

    def append_batch(name: str) -> None:
        table = warehouse.table("silver", name)
        df = silver_dfs[name]
        if not table.has_batch(batch):
            is_existing_dimension = name in DIMENSIONS and table.exists()
            table.append(
                df.subtract(table.read()) if is_existing_dimension else df, batch
            )

    warehouse.check("silver", silver_dfs)
    run_concurrently(
        warehouse.spark, *(partial(append_batch, name) for name in silver_dfs)
    )
    new_facts_df = warehouse.table("silver", "fact_orders").read([batch_part(batch)])
    run_concurrently(
        warehouse.spark,
        lambda: refresh_gold(warehouse, gold),
        lambda: check_star(warehouse.star()._replace(fact_orders=new_facts_df)),
    )


def stream_landing_to_gold(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay order files in time order, restarting the stream per batch; return ``fact_sales``."""
    files_df = read_table(spark, data_dir, "landing_files")
    warehouse = Warehouse.temporary(spark)
    landing = LandingFolder.temporary(spark)
    for batch_df in split_by_time(files_df, "modified_at", num_batches):
        start_landing_to_gold(warehouse, landing.deliver(batch_df)).awaitTermination()
    if not bronze_table(warehouse).exists():
        # The stream does not trigger a micro-batch until a non-empty file arrives.
        carry_to_gold(warehouse, standard_rows(landing.read().records), 0)
    return warehouse.table("gold", "fact_sales").read()
