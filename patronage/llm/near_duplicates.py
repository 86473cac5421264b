"""Cluster near-duplicate documents by the Jaccard similarity of their word shingle sets.

Sketches (see `sketching`) are split into LSH bands, and documents with a matching band share a
bucket. A skewed bucket can hold a third of the corpus, so all-pairs comparison is avoided:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member is compared with its bucket's leader, the member with the most band collisions.
   This connects a cluster of near duplicates in linear time.
3. Buckets whose non-leader members are now in one component need no further comparisons. Members
   of the remaining buckets go through an exact prefix filter, which only pairs documents from
   different components that have few enough rare shingles to be similar. This prunes pairs that
   share only boilerplate.

Every edge is verified on the full shingle sets rather than on hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronage.llm import arrays, sketching
from patronage.llm.corpus import deduplicate_as_utf8, stored
from patronage.operators.components import connected_components
from patronage.operators.skew import null_safe_join

_PARITY_WORDS = 8
_BLOCK_SIZE = 256
_SKETCH_SCHEMA = "doc_id long, n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate for a pair at the threshold is about 1e-7.

    Attributes:
        shingle_words: the number of words per shingle.
        percent: the minimum Jaccard similarity for near duplicates, as a percentage.
        bands: the number of LSH bands per sketch.
        bins_per_band: the number of sketch values per band, all of which must match to collide.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    bins_per_band: int = 5

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.bins_per_band) < 1:
            raise ValueError("shingles and sketches cannot be empty")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates.

    A text shorter than the shingle size counts as one shingle. Null or blank texts have no shingles
    and match nothing. Rows with a null id are dropped and the rest are deduplicated by id.

    Returns:
        One row per document with `n_shingles`, `component_id` and `kept`, which is true for the
        smallest id in each component.
    """
    texts = deduplicate_as_utf8(docs)
    sketches = stored(
        texts.mapInArrow(partial(_sketch_partition, likeness), _SKETCH_SCHEMA)
    )
    non_empty_sketches = sketches.filter(col("n_shingles") > 0)
    representatives = stored(
        non_empty_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("node"), first("buckets").alias("buckets")
        )
    )
    members = stored(_bucket_members(representatives))
    candidate_texts = texts.withColumnRenamed("doc_id", "node")
    candidate_texts = stored(
        candidate_texts.join(members.select("node").distinct(), "node", "semi")
    )

    non_leaders = members.filter(col("node") != col("leader"))
    leader_pairs = non_leaders.select("node", col("leader").alias("other")).distinct()
    roots = connected_components(_verify_pairs(leader_pairs, candidate_texts, likeness))

    unresolved_docs = candidate_texts.join(
        _find_multi_component_bucket_nodes(non_leaders, roots), "node"
    )
    candidate_pairs = _find_cross_component_pairs(
        stored(_prefixes(unresolved_docs, likeness)), likeness
    )
    new_edges = stored(_verify_pairs(candidate_pairs, candidate_texts, likeness))
    if new_edges.count():
        roots = connected_components(roots.union(new_edges))

    components = _with_component(representatives.select("digest", "node"), roots)
    component = coalesce("component", "doc_id")
    return null_safe_join(sketches, components, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `leader` for buckets with more than one member."""
    entries = representatives.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = entries.groupBy("bucket").count().filter(col("count") > 1)
    collision_count = (
        F.sum("count").over(Window.partitionBy("node")).alias("agreements")
    )
    members = stored(
        null_safe_join(entries, bucket_sizes, ["bucket"]).select(
            "bucket", "node", collision_count
        )
    )
    leader = F.max(struct("agreements", "node"))["node"].alias("leader")
    return null_safe_join(
        members.drop("agreements"), members.groupBy("bucket").agg(leader), ["bucket"]
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    component = coalesce("root", "node").alias("component")
    return df.join(roots, "node", "left").select(*df.columns, component)


def _has_multiple_components() -> Column:
    return (F.min("component") != F.max("component")).alias("mixed")


def _find_multi_component_bucket_nodes(
    non_leaders: DataFrame, roots: DataFrame
) -> DataFrame:
    members = _with_component(non_leaders.select("bucket", "node"), roots)
    mixed_buckets = (
        members.groupBy("bucket").agg(_has_multiple_components()).filter("mixed")
    )
    return (
        null_safe_join(members, mixed_buckets, ["bucket"])
        .select("node", "component")
        .distinct()
    )


def _prefixes(unresolved_docs: DataFrame, likeness: SimilaritySettings) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    Shingles unique to one component come first, followed by the rest in document frequency order.
    `reach` is the maximum size of a similar set whose first common shingle is this one. `parity`
    is an XOR bitmap of the cross-component shingles, and `own` counts the others. The Hamming
    distance between two bitmaps plus both `own` counts is a lower bound on the size of the sets'
    symmetric difference.
    """
    shingle_sets = stored(
        unresolved_docs.mapInArrow(
            partial(_shingle_partition, likeness),
            "node long, component long, shingles array<long>",
        )
    )
    occurrences = shingle_sets.select(
        "node",
        "component",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = occurrences.groupBy("shingle").agg(
        count("*").alias("sets"), _has_multiple_components()
    )
    word_idx = pmod("shingle", lit(_PARITY_WORDS))
    bit_mask = expr("shiftleft(1L, shingle >>> 58)")
    parity_words = [
        bit_xor(when(word_idx == i, bit_mask).otherwise(0))
        for i in range(_PARITY_WORDS)
    ]
    sorted_sets = (
        null_safe_join(occurrences, shingle_stats.filter("mixed"), ["shingle"])
        .groupBy("node", "component", "size")
        .agg(
            (col("size") - count("*")).alias("own"),
            array(parity_words).alias("parity"),
            sort_array(collect_list(struct("sets", "shingle")))["shingle"].alias(
                "shingles"
            ),
        )
    )
    size, percent = col("size"), likeness.percent
    max_overlap = size - col("own") - col("place")
    return (
        sorted_sets.select("*", posexplode("shingles").alias("place", "shingle"))
        .filter(100 * max_overlap >= percent * size)
        .withColumn("reach", floor((100 + percent) * max_overlap / percent) - size)
        .drop("shingles", "place")
    )


def _find_cross_component_pairs(
    prefixes: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and satisfy all exact bounds.

    If one component holds most of a shingle's sets, it is the median component, and its sets appear
    only on the right side of the self-join. The right side is salted into blocks to spread the work
    across tasks.
    """
    shingle_stats = prefixes.groupBy("shingle").agg(
        _has_multiple_components(),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        percentile_approx(col("component").cast("double"), 0.5, 100).alias("commonest"),
        ceil(count("*") / _BLOCK_SIZE).alias("blocks"),
    )
    candidates = stored(
        null_safe_join(prefixes, shingle_stats.filter("mixed"), ["shingle"]).filter(
            (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))
        )
    )
    is_minority = col("component") != col("commonest").try_cast("long")
    set_summary = struct("node", "component", "size", "reach", "own", "parity")
    left_df = candidates.filter(coalesce(is_minority, lit(True))).select(
        "shingle",
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
        set_summary.alias("a"),
    )
    right_df = candidates.select(
        "shingle",
        pmod(xxhash64("node"), "blocks").alias("block"),
        set_summary.alias("b"),
    )
    a = col("a")
    b = col("b")
    percent = likeness.percent
    parity_distances = [
        bit_count(a.parity[i].bitwiseXOR(b.parity[i])) for i in range(_PARITY_WORDS)
    ]
    min_difference = sum(parity_distances, a.own + b.own)
    return (
        left_df.join(right_df, ["shingle", "block"])
        .filter(
            (a.component != b.component) & (a.size <= b.reach) & (b.size <= a.reach)
        )
        .filter((100 + percent) * min_difference <= (100 - percent) * (a.size + b.size))
        .select(
            greatest(a.node, b.node).alias("node"), least(a.node, b.node).alias("other")
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilaritySettings
) -> DataFrame:
    """Return the (`node`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    with_node_text = null_safe_join(pairs, texts, ["node"])
    with_both_texts = null_safe_join(
        with_node_text, texts.toDF("other", "other_utf8"), ["other"]
    )
    return with_both_texts.mapInArrow(
        partial(_compare, likeness), "node long, other long"
    )


def _build_shingle_sets(
    chunk: pa.RecordBatch, likeness: SimilaritySettings
) -> arrays.TextBatch:
    texts = arrays.as_bytes(chunk["utf8"])
    return sketching.distinct(sketching.shingle_hashes(texts, likeness.shingle_words))


def _sketch_partition(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # The smallest set in a chunk determines the number of passes, so larger chunks are cheaper.
    for chunk in arrays.split_batches(batches, 4 * arrays.CHUNK_BYTES):
        shingle_sets = _build_shingle_sets(chunk, likeness)
        sketches = sketching.compute_sketches(
            shingle_sets, likeness.bands * likeness.bins_per_band
        )
        keys = sketching.band_keys(sketches, likeness.bands).ravel()
        key_bounds = np.arange(0, len(keys) + 1, likeness.bands, dtype=np.int32)
        hashes_by_doc = np.split(shingle_sets.units, shingle_sets.bounds[1:-1])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(shingle_sets.bounds),
                "digest": [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in hashes_by_doc
                ],
                "buckets": pa.ListArray.from_arrays(key_bounds, keys),
            }
        )


def _shingle_partition(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        hashes, bounds = _build_shingle_sets(chunk, likeness)
        shingles = pa.ListArray.from_arrays(
            bounds.astype(np.int32), hashes.view(np.int64)
        )
        yield chunk.select(["node", "component"]).append_column("shingles", shingles)


def _compare(
    likeness: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Pairs arrive sorted by `other`, so its shingle set is usually a cache hit.
    get_shingle_set = lru_cache(2)(
        partial(sketching.shingle_set, size=likeness.shingle_words)
    )

    def is_similar(text: pa.Scalar, other_text: pa.Scalar) -> bool:
        b = get_shingle_set(other_text.as_py())
        a = get_shingle_set(text.as_py())
        overlap = len(a & b)
        return 100 * overlap >= likeness.percent * (len(a) + len(b) - overlap)

    for batch in batches:
        is_match = pa.array(
            map(is_similar, batch["utf8"], batch["other_utf8"]), pa.bool_()
        )
        yield batch.select(["node", "other"]).filter(is_match)
