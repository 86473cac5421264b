"""Remove all long duplicate substrings from a corpus using a sparse suffix array.

A window is any substring of `min_length` bytes. Its anchor is the start of its minimizer, the
n-gram with the smallest hash. This depends only on the window's bytes, so identical windows have
the same anchor offset, and only the suffixes at anchors need sorting: about one in 75.

1. Count anchors by n-gram and drop those that occur only once.
2. For each remaining anchor, extract the piece of text covered by its windows.
3. Shuffle pieces with the same n-gram to one task, which sorts their suffixes using hashes,
   verifies the order against the bytes and derives the repeats from it (`suffix_sort`).
4. Salt n-grams that have too many pieces for one group across several groups. Each group splits its
   pieces further, deduplicates them and forwards them to the next pass, keyed by the longer core
   substring their windows share, until the key is the whole window. This avoids skew: a passage
   that appears in a third of all documents is spread over all tasks.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    inline,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)

from patronage.llm import arrays
from patronage.llm.corpus import deduplicate_as_utf8, stored
from patronage.llm.hashing import hash_ngrams
from patronage.llm.suffix_sort import Suffixes, find_long_matches
from patronage.operators.skew import null_safe_join

# `start` is a piece's byte offset in its document; `anchor` is a byte offset relative to `start`.
_ANCHOR_SCHEMA = "doc_id long, key long, start int, anchor int, size int"
# Each output row of a pass is either a repeated span or a piece for the next pass.
_REPEAT_SCHEMA = "doc_id long, repeat_start long, repeat_end long, start int, anchor int, piece binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)
_PIECE_COLUMNS = ["start", "anchor", "piece"]
_SPLIT_FACTOR = 16


def remove_repeats(
    docs: DataFrame, min_length: int = 200, group_size: int = 512
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never cross document boundaries and are matched against the original input. Nothing
    is removed from null, empty or short texts. Rows with a null id are dropped, and duplicate rows
    count as one document rather than as repeats of each other.

    Args:
        docs: documents with `doc_id` and `text` columns.
        min_length: minimum length of a repeat to remove, in UTF-8 bytes.
        group_size: approximate number of pieces sorted together. Only affects load balancing.

    Returns:
        One row per document, with `n_bytes`, `n_removed`, the maximal removed `spans` as byte
        offsets, and the remaining bytes as `kept`. A span can end inside a multi-byte character,
        so `kept` is binary.
    """
    if min_length < 1 or group_size < 2:
        raise ValueError("min_length must be at least 1 and group_size at least 2")
    texts = deduplicate_as_utf8(docs)
    pieces = _extract_candidate_pieces(texts, min_length)
    pass_results, windows_per_piece = [], min_length
    while True:
        windows_per_piece = max(1, windows_per_piece // _SPLIT_FACTOR)
        find_repeats = partial(_find_repeats, min_length, windows_per_piece)
        pass_results.append(
            stored(
                _partition_by_group(pieces, group_size).mapInArrow(
                    find_repeats, _REPEAT_SCHEMA
                )
            )
        )
        pending = pass_results[-1].filter(col("piece").isNotNull())
        if pending.count() == 0:
            break
        pieces = _keep_duplicate_keys(
            pending.withColumn("key", _core_key(min_length, windows_per_piece))
        )

    repeats = (
        reduce(DataFrame.union, pass_results)
        .filter(col("repeat_start").isNotNull())
        .groupBy("doc_id")
        .agg(collect_list(struct("repeat_start", "repeat_end")).alias("repeats"))
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


def _keep_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep rows whose key occurs more than once, adding the key's `count`."""
    return null_safe_join(
        df, df.groupBy("key").count().filter(col("count") > 1), ["key"]
    )


def _extract_candidate_pieces(texts: DataFrame, min_length: int) -> DataFrame:
    anchors = stored(
        texts.mapInArrow(partial(_find_anchors, min_length), _ANCHOR_SCHEMA)
    )
    locations = collect_list(struct("key", "count", "start", "anchor", "size")).alias(
        "places"
    )
    candidates = stored(_keep_duplicate_keys(anchors).groupBy("doc_id").agg(locations))
    pieces = transform(
        "places",
        lambda loc: loc.withField("piece", substring("utf8", loc.start + 1, loc.size)),
    )
    return (
        texts.join(candidates, "doc_id").select("doc_id", inline(pieces)).drop("size")
    )


def _partition_by_group(pieces: DataFrame, group_size: int) -> DataFrame:
    num_groups = ceil(col("count") / group_size)
    salt = pmod(xxhash64("doc_id", "start"), num_groups)
    salted = pieces.select(
        "doc_id",
        *_PIECE_COLUMNS,
        xxhash64("key", salt).alias("group"),
        (num_groups > 1).alias("split"),
    )
    return salted.repartition("group").sortWithinPartitions("group")


def _core_key(min_length: int, windows_per_piece: int) -> Column:
    """Hash the bytes shared by all windows that `_split_pieces` could assign to this piece."""
    part = floor(col("anchor") / windows_per_piece)
    core_start = col("anchor") % windows_per_piece
    core = substring("piece", core_start + 1, min_length - windows_per_piece + 1)
    return xxhash64(part, core)


def _find_anchors(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows that share an anchor."""
    ngram_size = max(1, min_length // 4)
    for chunk in arrays.split_batches(batches, arrays.CHUNK_BYTES // 4):
        data, bounds = arrays.as_bytes(chunk["utf8"])
        if len(data) < min_length:
            continue
        keys = hash_ngrams(data, ngram_size)
        anchor = _sliding_argmin(keys, min_length - ngram_size + 1)
        edges = np.union1d(arrays.group_bounds(anchor), bounds[bounds < len(anchor)])
        doc = np.searchsorted(bounds, edges[:-1], "right") - 1
        size = np.minimum(edges[1:] - 1 + min_length, bounds[doc + 1]) - edges[:-1]
        has_full_window = size >= min_length
        start = edges[:-1][has_full_window]
        doc = doc[has_full_window]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc),
                "key": keys[anchor[start]].view(np.int64),
                "start": (start - bounds[doc]).astype(np.int32),
                "anchor": (anchor[start] - start).astype(np.int32),
                "size": size[has_full_window].astype(np.int32),
            }
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `width` hashes, comparing the high 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.uint32)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `group` so that no group spans two batches."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        groups = batch["group"].to_numpy()
        last_group_start = int(np.searchsorted(groups, groups[-1]))
        carryover = [batch.slice(last_group_start)]
        if last_group_start:
            yield batch.slice(0, last_group_start)
    yield from carryover


def _find_repeats(
    min_length: int, windows_per_piece: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_group(batches):
        content_ids = batch["piece"].dictionary_encode().indices.to_numpy()
        _, unique_idx, counts = np.unique(
            content_ids, return_index=True, return_counts=True
        )
        before, after = _compute_repeat_extents(
            batch, unique_idx, counts[content_ids] > 1, min_length
        )
        anchor = batch["start"].to_numpy() + batch["anchor"].to_numpy()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "repeat_start": anchor - before,
                "repeat_end": anchor + after,
                **{
                    name: pa.nulls(len(batch), batch[name].type)
                    for name in _PIECE_COLUMNS
                },
            }
        ).filter(after > 0)
        next_pass_idx = unique_idx[
            batch["split"].to_numpy(zero_copy_only=False)[unique_idx]
        ]
        yield _split_pieces(batch.take(next_pass_idx), min_length, windows_per_piece)


def _compute_repeat_extents(
    batch: pa.RecordBatch,
    unique_idx: np.ndarray,
    is_duplicate: np.ndarray,
    min_length: int,
) -> np.ndarray:
    """Compute how far each piece's repeated span extends before and after its anchor.

    Duplicate pieces repeat in full, so only the first copy is sorted, and only if its group also
    contains a piece with no duplicates.
    """
    anchor = batch["anchor"].to_numpy().astype(np.int64)
    group = batch["group"].to_numpy()
    suffix_lengths = np.diff(arrays.as_bytes(batch["piece"]).bounds) - anchor
    to_sort = unique_idx[np.isin(group[unique_idx], group[~is_duplicate])]
    data, bounds = arrays.as_bytes(batch["piece"].take(to_sort))
    suffixes = Suffixes(bounds[:-1] + anchor[to_sort], suffix_lengths[to_sort])
    group_bounds = arrays.group_bounds(group[to_sort])
    extents = np.zeros((2, len(batch)), np.int64)
    extents[:, to_sort] = find_long_matches(
        data, suffixes, anchor[to_sort], group_bounds, min_length
    )
    return np.where(is_duplicate, [anchor, suffix_lengths], extents)


def _split_pieces(batch: pa.RecordBatch, min_length: int, width: int) -> pa.RecordBatch:
    """Split each piece by bucketing its windows on the distance from their start to the anchor.

    Identical parts within a group are already known to repeat, so they are deduplicated.
    """
    data, bounds = arrays.as_bytes(batch["piece"])
    max_dist = batch["anchor"].to_numpy().astype(np.int64)
    min_dist = max_dist - (np.diff(bounds) - min_length)
    counts = max_dist // width - min_dist // width + 1
    row = np.repeat(np.arange(len(batch)), counts)
    part = arrays.concat_ranges(min_dist // width, counts)
    anchor = np.minimum(max_dist[row], (part + 1) * width - 1)
    part_offsets = max_dist[row] - anchor
    starts = bounds[row] + part_offsets
    ends = starts + anchor - np.maximum(min_dist[row], part * width) + min_length
    raw = data.tobytes()
    parts = [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    groups = batch["group"].to_numpy()[row].tolist()
    unique_part_idx = dict(zip(zip(groups, parts), range(len(parts))))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row),
            **{
                name: pa.nulls(len(row), pa.int64())
                for name in ("repeat_start", "repeat_end")
            },
            "start": (batch["start"].to_numpy()[row] + part_offsets).astype(np.int32),
            "anchor": anchor.astype(np.int32),
            "piece": pa.array(parts, batch["piece"].type),
        }
    ).take(np.fromiter(unique_part_idx.values(), np.int64))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.split_batches(batches):
        data, bounds = arrays.as_bytes(chunk["utf8"])
        # Leave a one-byte gap after each text so spans from adjacent texts are never merged.
        padded_bounds = bounds + np.arange(len(bounds))
        offset = np.repeat(
            padded_bounds[:-1], chunk["repeats"].value_lengths().fill_null(0)
        )
        starts, ends = arrays.merge_intervals(
            *[
                endpoints.to_numpy() + offset
                for endpoints in chunk["repeats"].flatten().flatten()
            ]
        )
        span_bounds = np.searchsorted(starts, padded_bounds)
        doc = arrays.group_indices(span_bounds)
        n_removed = arrays.group_sums(ends - starts, span_bounds)
        kept_bytes = np.delete(data, arrays.concat_ranges(starts - doc, ends - starts))
        kept_bounds = (bounds - arrays.sizes_to_bounds(n_removed)).astype(np.int32)
        buffers = [None, pa.py_buffer(kept_bounds), pa.py_buffer(kept_bytes)]
        spans = arrays.build_list_array(
            span_bounds,
            start=starts - padded_bounds[doc],
            end=ends - padded_bounds[doc],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(bounds),
                "n_removed": n_removed,
                "spans": spans,
                "kept": pa.Array.from_buffers(pa.binary(), chunk.num_rows, buffers),
            }
        )
