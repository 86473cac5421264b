"""64-bit SimHash fingerprints and exhaustive Hamming-distance neighbour search.

A fingerprint is a weighted bitwise majority vote over the hashes of a text's distinct words, so
similar texts differ in few bits (Charikar, 2002). The search follows Manku, Jain and Das Sarma,
"Detecting Near-Duplicates for Web Crawling" (2007). Text is processed with Spark built-ins only.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    length,
    lit,
    lower,
    lpad,
    pmod,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    xxhash64,
)

from patronage.llm.corpus import deduplicate_by_id, stored, text_or_empty
from patronage.operators.components import connected_components
from patronage.operators.skew import null_safe_join, get_shuffle_partitions

FINGERPRINT_BITS = 64

_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
# Word length is a proxy for rarity, so the weights need no corpus statistics.
_MAX_WORD_WEIGHT = 12
_HALF_BITS = FINGERPRINT_BITS // 2
_LANE_LOW_BITS_MASK = 1 << _HALF_BITS | 1
_LEADING_BLOCKS = 3


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Compute the SimHash `fingerprint` of each `text` as a long.

    Words are lowercased runs of letters and digits, weighted by length. A bit is set only if it
    has a strict weighted majority, so ties leave it unset. Null texts and texts without words get
    0. Returns one row per distinct value of `keys`, including null. Rows with the same key are
    aggregated together, so duplicate rows do not affect the result.
    """
    words = array_distinct(split(lower(text_or_empty()), _WORD_SEPARATOR_PATTERN))
    weighted_hashes = docs.select(*keys, explode(words).alias("_word")).select(
        *keys,
        xxhash64("_word").alias("_hash"),
        least(length("_word"), lit(_MAX_WORD_WEIGHT)).cast("long").alias("_weight"),
    )
    # Pack two 32-bit counters into each long so that one sum covers two bit positions.
    bit_pairs = [
        shiftrightunsigned("_hash", bit).bitwiseAND(_LANE_LOW_BITS_MASK)
        for bit in range(_HALF_BITS)
    ]
    weight_sums = weighted_hashes.groupBy(*keys).agg(
        F.sum("_weight").alias("_total"),
        array([F.sum(bits * col("_weight")) for bits in bit_pairs]).alias("_ayes"),
    )

    def append_majority_bits(acc: Column, packed_weights: Column) -> Column:
        high = 2 * shiftrightunsigned(packed_weights, _HALF_BITS) > col("_total")
        low = 2 * packed_weights.bitwiseAND(2**_HALF_BITS - 1) > col("_total")
        majority_bits = shiftleft(high.cast("long"), _HALF_BITS).bitwiseOR(
            low.cast("long")
        )
        return shiftleft(acc, 1).bitwiseOR(majority_bits)

    fingerprint = aggregate(reverse("_ayes"), lit(0).cast("long"), append_majority_bits)
    return weight_sums.select(*keys, fingerprint.alias("fingerprint"))


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(left, right) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lower(lpad(F.hex(fingerprint), FINGERPRINT_BITS // 4, "0"))


def find_neighbours(
    fingerprints: DataFrame, radius: int = 3, cell_size: int = 256
) -> DataFrame:
    """Find all neighbours of each distinct `fingerprint` within Hamming distance `radius`.

    Neighbours are returned in the sorted array `others`; fingerprints without any are omitted.

    The bits are split into radius + 3 blocks, so neighbours match in at least three blocks. Each
    combination of three leading blocks defines a hash table, and only fingerprints in the same
    bucket are compared. Duplicates and nulls are dropped first. To handle skew, large buckets are
    salted into cells of about `cell_size` fingerprints, and cell pairs are spread across all tasks.
    """
    if not 0 <= radius <= FINGERPRINT_BITS - _LEADING_BLOCKS:
        raise ValueError(
            f"the radius must lie between 0 and {FINGERPRINT_BITS - _LEADING_BLOCKS}"
        )
    fingerprint = col("fingerprint")
    distinct = fingerprints.select(fingerprint).dropna().distinct()
    masks = _table_masks(radius)
    bucket_keys = [xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks]
    entries = distinct.select(fingerprint, explode(array(bucket_keys)).alias("entry"))
    bucket_sizes = entries.groupBy("entry").count().filter(col("count") > 1)
    salt = pmod(xxhash64(fingerprint), ceil(col("count") / cell_size)).alias("cell")
    cells = stored(
        null_safe_join(entries, bucket_sizes, ["entry"])
        .groupBy("entry", salt)
        .agg(collect_list(fingerprint).alias("members"))
    )
    cell_pairs = null_safe_join(
        cells, cells.toDF("entry", "other_cell", "others"), ["entry"]
    )
    neighbours = F.filter(
        "others", lambda other: hamming_distance(other, fingerprint).between(1, radius)
    )
    return (
        cell_pairs.repartition(
            get_shuffle_partitions(cells), "entry", "cell", "other_cell"
        )
        .select(explode("members").alias("fingerprint"), "others")
        .groupBy(fingerprint)
        .agg(
            sort_array(array_distinct(flatten(collect_list(neighbours)))).alias(
                "others"
            )
        )
        .filter(size("others") > 0)
    )


def cluster_by_fingerprint(docs: DataFrame, radius: int = 3) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within `radius` bits.

    Rows with a null id are dropped and the rest are deduplicated by id. Texts without words all
    have fingerprint 0, so they fall into the same cluster.

    Returns:
        One row per document with its `fingerprint` and `class_id`, the smallest id in its cluster.
    """
    fingerprints = stored(simhash(deduplicate_by_id(docs.select("doc_id", "text"))))
    edges = find_neighbours(fingerprints, radius).select(
        "fingerprint", explode("others")
    )
    roots = connected_components(edges)
    clustered = null_safe_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "left"
    )
    clustered = clustered.withColumn("root", coalesce("root", "fingerprint"))
    cluster_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return null_safe_join(clustered, cluster_ids, ["root"]).drop("root")


def _table_masks(radius: int) -> list[int]:
    """Return the bitmask of each hash table's leading blocks as a signed long."""
    n_blocks = radius + _LEADING_BLOCKS
    bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [
        reduce(int.__or__, subset)
        for subset in combinations(block_masks, _LEADING_BLOCKS)
    ]
    return [mask - (mask >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS) for mask in masks]
