"""Helpers for combining DataFrames and summary metrics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, in a single query."""
    combined = union_by_name(*summaries)
    return combined.select(*(F.max(name).alias(name) for name in combined.columns))


def counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Convert a mapping of counts to a single-row DataFrame."""
    columns = (
        F.lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)
