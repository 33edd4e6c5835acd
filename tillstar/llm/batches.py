"""Helpers for running vectorized code over a column in size-limited Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size for long texts, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory. The allocator would otherwise keep the process at peak usage."""
    pa.default_memory_pool().release_unused()


def text_or_empty(col_name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(col_name), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
) -> DataFrame:
    """Add the columns in ``output_ddl`` by applying ``batch_fn`` to each batch of ``input_col``.

    Only ``input_col`` is sent to Python, and no shuffle is needed. Existing columns with the same
    names are replaced; all others are preserved.
    """
    limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def process_batch(batch: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(batch_fn(batch), fields)
        ]
        release_memory()
        return pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so a downstream filter on its output does not re-evaluate it.
    batch_udf = process_batch.asNondeterministic()
    struct_col = unique_column_name(df, "_results")
    output_cols = {name: F.col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, batch_udf(input_col))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def iter_batch_slices(
    sizes: Sequence[int] | np.ndarray, max_size: int
) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, stop)
        start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
