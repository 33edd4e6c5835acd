"""Prefilter wide rows with a Bloom filter before a join in which most of them have no match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import unique_column_name
from tillstar.sources.scratch import materialize

# Maximum filter size in 64-bit words, regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    Uses a fixed-size blocked Bloom filter and does not shuffle ``df``. The false positive rate is
    low up to about ten million keys. Beyond that, the first output grows towards the full input,
    which affects performance but not correctness.
    """
    word_col = unique_column_name(df, "_word")
    bits_col = unique_column_name(df, "_bits")
    key_hash = F.xxhash64(join_key)
    one = F.lit(1).cast("long")
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", one, (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)

    bloom_filter = materialize(
        keys_df.groupBy(word_index.alias(word_col)).agg(F.bit_or(mask).alias(bits_col))
    )
    joined_df = df.join(
        F.broadcast(bloom_filter), word_index == F.col(word_col), "left"
    )
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_match).drop(word_col, bits_col), joined_df.filter(
        ~might_match
    ).drop(word_col, bits_col)
