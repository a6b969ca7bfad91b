"""Bloom filtering that separates rows a join cannot match, without shuffling the large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of 64-bit words in the filter, which bounds the broadcast size. Each key sets one bit.
_BLOOM_FILTER_WORDS = 1 << 20


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``lookup_df`` and rows whose key cannot be.

    The false positive rate is about 1.5 percent per million lookup keys. The join keys must have
    the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = F.expr(f"pmod(shiftright({key_hash}, 6), {_BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int({key_hash} & 63))")
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).select(*df.columns), joined.filter(
        ~might_match
    ).select(*df.columns)
