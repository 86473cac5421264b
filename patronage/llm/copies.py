"""Exact text deduplication without shuffling the whole corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    sha2,
    shiftright,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from patronage.llm.corpus import stored

_FILTER_WORDS = 1 << 20


def text_digest() -> Column:
    """Return the SHA-256 hash of `utf8` as a column named `digest`."""
    return unhex(sha2("utf8", 256)).alias("digest")


def distinct_texts(texts_df: DataFrame) -> DataFrame:
    """Return the distinct values of `utf8`.

    A bounded-size bitmap filter flags duplicate hashes, and only flagged texts are shuffled and
    compared. False positives add shuffle cost but never cause a text to be dropped.
    """
    hashed_df = texts_df.select(
        "utf8", shiftrightunsigned(xxhash64("utf8"), 1).alias("hash")
    )
    word_index = (shiftright("hash", 6) % _FILTER_WORDS).alias("word")
    bit_mask = expr("shiftleft(1L, int(hash % 64))")
    duplicate_hashes_df = hashed_df.groupBy("hash").count().filter(col("count") > 1)
    bitmap_df = stored(
        duplicate_hashes_df.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    joined_df = hashed_df.select("*", word_index).join(
        broadcast(bitmap_df), "word", "left"
    )
    may_be_duplicate = coalesce("bits", lit(0)).bitwiseAND(bit_mask) != 0
    unique_df = joined_df.filter(~may_be_duplicate).select("utf8")
    return unique_df.union(joined_df.filter(may_be_duplicate).select("utf8").distinct())
