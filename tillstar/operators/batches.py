"""Split a table into chronological batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_time(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` equal time intervals on a non-null timestamp column.

    Rows with equal timestamps stay in the same batch, so a single load is never split. Each batch
    is a range filter, which allows file skipping during the scan.
    """
    min_micros, max_micros = df.select(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    if min_micros is None:
        return [df] * num_batches
    interval = (max_micros - min_micros) // num_batches + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + n * interval))
        for n in range(num_batches + 1)
    ]
    return [
        df.filter((F.col(timestamp_col) >= start) & (F.col(timestamp_col) < end))
        for start, end in zip(boundaries, boundaries[1:])
    ]
