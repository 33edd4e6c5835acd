"""Sales and profit per product, maintained incrementally from changed order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.balances import round_balance, balance_entry, balance_sum
from tillstar.functions.money import margin_of_totals
from tillstar.operators.batches import split_by_time
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.summaries import union_by_name
from tillstar.plans.cleaning import is_sale
from tillstar.plans.fact_merge import latest_versions
from tillstar.schemas import AUDIT_COLUMNS
from tillstar.sources.inputs import read_tables
from tillstar.sources.tables import batch_part
from tillstar.sources.warehouse import Warehouse

_LINE_COLUMNS = ("product_key", "sales_amount", "profit_amount")
_BALANCE_COLUMNS = ("sales_balance", "profit_balance")


class ProductTotals:
    """Maintains the gold ``agg_profitability_by_product`` from a static fact and update batches.

    Each batch's line versions are stored in a history table. Later batches use it to retract a
    corrected line's previous contribution, so the fact table is never rewritten.
    """

    def __init__(self, warehouse: Warehouse, fact: DataFrame):
        self._fact = fact
        self._totals = warehouse.table("gold", "agg_profitability_by_product")
        self._applied = warehouse.table("silver", "applied_line_versions")

    def start(self) -> None:
        """Initialize the totals table from the fact if it does not exist yet."""
        if not self._totals.exists():
            self._totals.overwrite(
                _aggregate_deltas(
                    _signed_deltas(self._fact.withColumn("sign", F.lit(1)))
                )
            )

    def apply(self, batch_id: int, updates: DataFrame) -> None:
        """Apply the next batch of bronze rows (IDs start at 0), skipping any already applied.

        After initialization the table is written once per batch, so the write count tracks
        progress and is committed atomically with the data.
        """
        next_batch_id = self._totals.writes() - 1
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot be applied before batch {next_batch_id}"
            )

        # The leading struct fields give the same version ordering as the fact merge.
        version = F.struct(
            *AUDIT_COLUMNS, "raw", "order_quantity", *_LINE_COLUMNS
        ).alias("version")
        versions = latest_versions(updates).select(
            "row_id", F.lit(batch_id).alias("batch"), version
        )
        self._applied.append(versions, batch_id)
        deltas = _signed_deltas(self._movements(batch_id))
        self._totals.overwrite(
            _aggregate_deltas(union_by_name(self._totals.read(), deltas))
        )

    def read(self) -> DataFrame:
        """Return line count, sales, profit and margin for each product with order lines."""
        return self._totals.read().drop(*_BALANCE_COLUMNS)

    def _movements(self, batch_id: int) -> DataFrame:
        """Return a batch's retractions (``sign`` -1) and additions (``sign`` 1)."""
        changed_ids = self._applied.read([batch_part(batch_id)]).select("row_id")
        prior_version = F.when(F.col("batch") < batch_id, F.col("version"))
        lines = (
            skew_safe_join(self._applied.read(), changed_ids, "row_id", "left_semi")
            .groupBy("row_id")
            .agg(
                F.min("batch").alias("first_batch"),
                F.max(prior_version).alias("old"),
                F.max("version").alias("new"),
            )
        )
        versions = lines.selectExpr("stack(2, old, -1, new, 1) AS (version, sign)")
        first_update_ids = lines.filter(F.col("first_batch") == batch_id).select(
            "row_id"
        )
        original_rows = skew_safe_join(
            self._fact, first_update_ids, "row_id", "left_semi"
        )
        return union_by_name(
            versions.select("version.*", "sign")
            .filter(is_sale())
            .select(*_LINE_COLUMNS, "sign"),
            original_rows.select(*_LINE_COLUMNS, F.lit(-1).alias("sign")),
        )


def _signed_deltas(changes: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return changes.select(
        "product_key",
        sign.cast("bigint").alias("line_count"),
        balance_entry("sales_amount", sign).alias("sales_balance"),
        balance_entry("profit_amount", sign).alias("profit_balance"),
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas per product into rounded totals, keeping exact balances for the next batch."""
    balances = (balance_sum(name).alias(name) for name in _BALANCE_COLUMNS)
    return (
        deltas.groupBy("product_key")
        .agg(F.sum("line_count").alias("line_count"), *balances)
        .filter("line_count > 0")
        .withColumn("total_sales", round_balance("sales_balance"))
        .withColumn("total_profit", round_balance("profit_balance"))
        .select("*", margin_of_totals())
    )


def profitability_incremental_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Aggregate the fact by product, apply updates in ingestion order, and return the totals."""
    fact, updates = read_tables(spark, data_dir, "fact_orders", "raw_order_updates")
    totals = ProductTotals(Warehouse.temporary(spark), fact)
    totals.start()
    for batch_id, batch_df in enumerate(
        split_by_time(updates, "_ingest_timestamp", num_batches)
    ):
        totals.apply(batch_id, batch_df)
    return totals.read()
