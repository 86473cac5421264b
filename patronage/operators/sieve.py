"""Pre-filter join input with a Bloom filter to avoid shuffling rows that cannot match.

The filter is a table of bounded size regardless of the key count, so it can always be broadcast.
It has no false negatives but allows false positives, so an exact join must follow.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Each key sets one bit in each word of a single block. The blocks total 8 MiB.
_BLOCKS = 2**18
_BLOOM_FILTER_WORDS = 4


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows with a null-safe match on the columns of `keys`, plus any false positives."""
    digest = xxhash64(*keys.columns)
    block_id = shiftright(digest, 6 * _BLOOM_FILTER_WORDS).bitwiseAND(_BLOCKS - 1)
    masks = {
        f"_word_{word}": _bit_mask(word, digest) for word in range(_BLOOM_FILTER_WORDS)
    }
    # Cast the keys first: equal values hash identically only if they have the same type.
    blocks = (
        keys.select(
            [col(name).try_cast(rows.schema[name].dataType) for name in keys.columns]
        )
        .groupBy(block_id.alias("_block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in masks.items()])
    )
    all_bits_set = reduce(
        and_, [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    )
    return rows.join(
        broadcast(blocks), (block_id == col("_block")) & all_bits_set, "left_semi"
    )


def _bit_mask(word: int, digest: Column) -> Column:
    bit_index = shiftright(digest, 6 * word).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
