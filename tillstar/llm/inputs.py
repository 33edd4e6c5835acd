"""Read corpus tables from a data directory and assign documents to folds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import estimated_bytes
from tillstar.sources.inputs import read_table

# Default Parquet row group size. A smaller file is usually read by a single task.
_ROW_GROUP_BYTES = 128 << 20


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores; return other inputs unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimated_bytes(df) < _ROW_GROUP_BYTES
        and len(df.inputFiles()) < parallelism / 2
    ):
        return df.repartition(parallelism)
    return df


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table and repartition it if small, since processing costs far more than reading."""
    return repartition_small_input(read_table(spark, data_dir, table_name))


def in_fold(fold: int, n_folds: int, id_column: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    return (F.crc32(F.col(id_column).cast("string")) % n_folds).eqNullSafe(fold)
