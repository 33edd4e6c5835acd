"""Joins of a large, possibly skewed table to a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.session import (
    get_broadcast_threshold,
    estimated_bytes,
    shuffle_partitions,
)
from tillstar.sources.scratch import materialize

# Maximum number of keys to salt. Any less frequent key accounts for under 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Fraction of rows sampled to detect hot keys. The join itself uses all rows.
_SKEW_SAMPLE_FRACTION = 0.01


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within the session's broadcast threshold."""
    return estimated_bytes(table) <= get_broadcast_threshold(table.sparkSession)


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Skew-resistant ``rows.join(table, key, how)`` for left, inner, semi and anti joins.

    A table within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled, with hot keys (including null) salted. Adaptive query execution alone is not enough:
    it does not split a skewed join when one side comes directly from an aggregation.

    ``keys_from`` is a cheaper DataFrame with the same keys as ``rows``, used to detect hot keys.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), key, how)

    hot_keys = _find_hot_keys(rows if keys_from is None else keys_from, key)
    # A row stays in its input partition when a task is retried, so its salt is stable.
    row_salt = F.pmod(F.spark_partition_id(), "_salts")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    salted_rows = _add_salt(rows, key, hot_keys, row_salt)
    replicated_table = _add_salt(
        table.filter(F.isnotnull(key)), key, hot_keys, all_salts
    )
    return salted_rows.join(replicated_table, [key, "_salt"], how).drop("_salt")


def join_and_aggregate(
    rows: DataFrame, table: DataFrame, key: str, *group: Column | str, **totals: Column
) -> DataFrame:
    """Left join to ``table`` and compute sums and counts by its non-key columns and ``group``.

    If the table is too large to broadcast, the rows are pre-aggregated by join key. A hot key then
    contributes only one row per group to the join, so no salting is needed.
    """
    attribute_cols = [name for name in table.columns if name != key]
    aggregates = [total.alias(name) for name, total in totals.items()]
    if fits_broadcast(table):
        joined = rows.join(F.broadcast(table), key, "left")
        return joined.groupBy(*attribute_cols, *group).agg(*aggregates)

    pre_aggregated = rows.groupBy(*group, key).agg(*aggregates)
    return (
        pre_aggregated.join(table, key, "left")
        .groupBy(*attribute_cols, *pre_aggregated.columns[: len(group)])
        .agg(*(F.sum(name).alias(name) for name in totals))
    )


def lookup_group(
    rows: DataFrame, table: DataFrame, group: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group metrics back to their rows, using null-safe equality as ``groupBy`` does."""
    group_key = F.struct(*group)
    group_metrics = table.withColumn("_group", group_key).drop(*group)
    return skew_safe_join(
        rows.withColumn("_group", group_key), group_metrics, "_group", how
    ).drop("_group")


def _find_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` key hashes and salt counts, materialized so both sides agree."""
    num_salts = F.least("count", F.lit(shuffle_partitions(rows.sparkSession))).cast(
        "int"
    )
    return materialize(
        rows.select(key)
        .sample(_SKEW_SAMPLE_FRACTION, seed=0)
        .groupBy(F.xxhash64(key).alias("_key_hash"))
        .count()
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", num_salts.alias("_salts"))
    )


def _add_salt(
    rows: DataFrame, key: str, hot_keys: DataFrame, salt: Column
) -> DataFrame:
    return (
        rows.withColumn("_key_hash", F.xxhash64(key))
        .join(F.broadcast(hot_keys), "_key_hash", "left")
        .fillna({"_salts": 1})
        .withColumn("_salt", salt)
        .drop("_key_hash", "_salts")
    )
