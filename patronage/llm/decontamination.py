"""Detect benchmark contamination in documents using exact and approximate matching.

By the q-gram lemma, a window of w characters and a string within edit distance k of it share at
least w + 1 - q(k + 1) character q-grams, all on k + 1 adjacent diagonals of their alignment
matrix. Shared q-grams are therefore counted in diagonal bands that overlap by k, as in Rasmussen,
Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches over a given length"
(2006). Only windows that reach the threshold in a band are aligned, and only within that band.
The filter has no false negatives. Word-level matching covers quotations that are shorter than a
window or have a long word changed.

The benchmark is broadcast in size-bounded blocks; the documents are never shuffled.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    length,
    md5,
    sort_array,
    struct,
)

from patronage.llm import arrays
from patronage.llm.arrays import TextBatch
from patronage.llm.characters import LazyCharTable, lowercase_code_point
from patronage.llm.corpus import deduplicate_as_utf8, broadcast_model, stored, utf8
from patronage.llm.hashing import hash_to_bucket, hash_ngrams
from patronage.llm.quotations import (
    Matches,
    PhraseIndex,
    find_quotations,
    index_phrases,
)
from patronage.operators.sequence import with_row_position

_SPACE = ord(" ")
_SENTINEL_CODE_POINT = sys.maxunicode + 1
_FILTER_BITS = 23
_HIT_BATCH_SIZE = 1 << 19
_WINDOW_BATCH_SIZE = 1 << 12
_MATCH_SCHEMA = "doc_id long, item_id long, start long, end long, edits long"


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching a passage to a benchmark item.

    Before comparison, texts are lowercased and each run of non-alphanumeric characters is collapsed
    to one space. A passage is an approximate match of a window, an exact match of a word sequence,
    or a whole item with one word substituted, inserted or deleted.

    Attributes:
        window: window length in characters. A shorter item is treated as a single window.
        edits: maximum insertions, deletions and substitutions per window. For shorter items, the
            limit is reduced to preserve the required number of shared q-grams, down to zero.
        gram: q-gram length. Affects performance only.
        shortest_item: minimum item length in characters for approximate matching. Shorter items
            must match exactly and on word boundaries to avoid false positives. When a word is
            changed, at least this many characters of the item must remain.
        words: number of consecutive words in an exact match. Shorter items must match in full.
    """

    window: int = 72
    edits: int = 5
    gram: int = 10
    shortest_item: int = 30
    words: int = 13

    def __post_init__(self) -> None:
        if self.edits < 0 or not 1 <= self.gram <= self.shortest_item:
            raise ValueError(
                "edits cannot be negative, and every item must hold a gram"
            )
        if self.window + 1 - self.gram * (self.edits + 1) < 1:
            raise ValueError("so many edits could destroy every gram of a window")
        if self.words < 1:
            raise ValueError("a run cannot be empty")


class _NgramIndex(NamedTuple):
    """Inverted q-gram index for a block of benchmark items, sorted by hash."""

    item_ids: pa.Array
    items: TextBatch
    window: np.ndarray
    edits: np.ndarray
    hashes: np.ndarray
    hash_bounds: np.ndarray
    gram_items: np.ndarray
    gram_places: np.ndarray
    may_occur: np.ndarray
    phrases: tuple


class _Windows(NamedTuple):
    """Item windows, each with its band's lowest diagonal (document offset minus item offset)."""

    doc: np.ndarray
    item: np.ndarray
    place: np.ndarray
    diagonal: np.ndarray

    def take(self, indices: np.ndarray) -> "_Windows":
        return _Windows(*[field[indices] for field in self])


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchSettings = MatchSettings(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return one row per (document, benchmark item) pair with a matching passage.

    Null and empty texts never match. Documents with a null id are dropped and the rest are
    deduplicated by id. Item ids may be duplicated or null; matches are grouped by id, null included.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        benchmark: DataFrame with `item_id` and `text` columns.
        tolerance: passage matching thresholds.
        block_bytes: maximum bytes of text per broadcast block, which may be exceeded by one item.
            Each block requires one scan of the documents.

    Returns:
        A DataFrame with `doc_id`, `item_id`, the `start` and `end` code point offsets spanning the
        matches in the document (accurate to within the allowed edits), and the minimum `edits`
        across matches. Outside an approximate window match, every character of a changed word
        counts as an edit.
    """
    return _find_passages(deduplicate_as_utf8(docs), benchmark, tolerance, block_bytes)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchSettings = MatchSettings(),
    block_bytes: int = 1 << 21,
) -> DataFrame:
    """Return one row per document with `contaminated` and `passages`. See `find_passages`."""
    texts_df = deduplicate_as_utf8(docs)
    matches_df = _find_passages(texts_df, benchmark, tolerance, block_bytes)
    passages = sort_array(collect_list(struct("item_id", "start", "end", "edits")))
    doc_passages_df = matches_df.groupBy("doc_id").agg(passages.alias("passages"))
    return texts_df.join(doc_passages_df, "doc_id", "left").select(
        "doc_id",
        col("passages").isNotNull().alias("contaminated"),
        coalesce("passages", array()).alias("passages"),
    )


def _find_passages(
    texts_df: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchSettings,
    block_bytes: int,
) -> DataFrame:
    match_dfs = []
    for block_df in _split_benchmark(benchmark, block_bytes):
        broadcast_index = broadcast_model(
            texts_df, _build_index(block_df.collect(), tolerance)
        )
        match_dfs.append(
            stored(
                texts_df.mapInArrow(
                    partial(_search_partition, broadcast_index, tolerance),
                    _MATCH_SCHEMA,
                )
            )
        )
        broadcast_index.destroy()
    return (
        reduce(DataFrame.union, match_dfs)
        .groupBy("doc_id", "item_id")
        .agg(F.min("start"), F.max("end"), F.min("edits"))
        .toDF(*match_dfs[0].columns)
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(col("item_id").cast("long"), utf8()).filter(
        length("utf8") > 0
    )
    total_bytes = items_df.agg(F.sum(length("utf8"))).first()[0] or 0
    if total_bytes <= block_bytes:
        return [items_df]
    with_size_df = stored(items_df.distinct().withColumn("size", length("utf8")))
    with_position_df = stored(
        with_row_position(with_size_df, ["item_id", md5("utf8")], weight="size")
    )
    return [
        with_position_df.filter(col("position").between(start + 1, start + block_bytes))
        for start in range(
            0, with_position_df.agg(F.max("position")).first()[0], block_bytes
        )
    ]


def _normalise_char(character: str) -> int:
    return lowercase_code_point(character) if character.isalnum() else _SPACE


def _normalise(
    texts: TextBatch, char_table: LazyCharTable
) -> tuple[TextBatch, np.ndarray]:
    """Return the normalised texts and the original offset of each retained character."""
    normalised = char_table[texts.units]
    is_word = normalised != _SPACE
    follows_word = np.concatenate([[False], is_word])
    follows_word[texts.bounds] = False
    source_offsets = np.flatnonzero(is_word | follows_word[:-1])
    bounds = np.searchsorted(source_offsets, texts.bounds)
    last_char_idx = bounds[1:][np.diff(bounds) > 0] - 1
    source_offsets = np.delete(
        source_offsets, last_char_idx[~is_word[source_offsets[last_char_idx]]]
    )
    return (
        TextBatch(
            normalised[source_offsets], np.searchsorted(source_offsets, texts.bounds)
        ),
        source_offsets,
    )


def _build_index(rows: list, tolerance: MatchSettings) -> _NgramIndex:
    raw_texts = arrays.as_code_points(
        pa.array([bytes(row.utf8) for row in rows], pa.binary())
    )
    items, _ = _normalise(raw_texts, LazyCharTable(_normalise_char))
    item_lengths = np.diff(items.bounds)
    window_sizes = np.minimum(item_lengths, tolerance.window)
    ngram_counts = np.where(
        item_lengths >= tolerance.shortest_item, item_lengths - tolerance.gram + 1, 0
    )
    ngram_offsets = arrays.concat_ranges(items.bounds[:-1], ngram_counts)
    hashes = hash_ngrams(items.units, tolerance.gram)[ngram_offsets]
    sort_order = np.argsort(hashes)
    hash_bounds = arrays.group_bounds(hashes[sort_order])
    hash_filter = np.zeros(1 << _FILTER_BITS, bool)
    hash_filter[hash_to_bucket(hashes, _FILTER_BITS)] = True
    return _NgramIndex(
        item_ids=pa.array([row.item_id for row in rows], pa.int64()),
        items=items,
        window=window_sizes,
        edits=np.maximum(
            0, tolerance.edits + (window_sizes - tolerance.window) // tolerance.gram
        ),
        hashes=hashes[sort_order][hash_bounds[:-1]],
        hash_bounds=hash_bounds,
        gram_items=arrays.group_indices(arrays.sizes_to_bounds(ngram_counts))[
            sort_order
        ],
        gram_places=ngram_offsets[sort_order],
        may_occur=hash_filter,
        phrases=tuple(index_phrases(items, tolerance.words, tolerance.shortest_item)),
    )


def _search_partition(
    shared: Broadcast, tolerance: MatchSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _NgramIndex(*shared.value)
    char_table = LazyCharTable(_normalise_char)
    for chunk in arrays.split_batches(batches):
        raw_texts = arrays.as_code_points(chunk["utf8"])
        texts, source_offsets = _normalise(raw_texts, char_table)
        quotations = find_quotations(texts, PhraseIndex(*index.phrases))
        for matches in chain(
            _find_approximate_matches(texts, index, tolerance), quotations
        ):
            doc_idx, item_idx = matches.doc, matches.item
            if not len(doc_idx):
                continue
            start = source_offsets[matches.start] - raw_texts.bounds[doc_idx]
            end = source_offsets[matches.end - 1] + 1 - raw_texts.bounds[doc_idx]
            group_starts = arrays.group_bounds(doc_idx, item_idx)[:-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx[group_starts]),
                    "item_id": index.item_ids.take(item_idx[group_starts]),
                    "start": np.minimum.reduceat(start, group_starts),
                    "end": np.maximum.reduceat(end, group_starts),
                    "edits": np.minimum.reduceat(matches.edits, group_starts).astype(
                        np.int64
                    ),
                }
            )


def _find_approximate_matches(
    texts: TextBatch, index: _NgramIndex, tolerance: MatchSettings
) -> Iterator[Matches]:
    for text_offsets, entry_idx in _find_shared_ngrams(texts, index, tolerance):
        candidates = _find_candidate_windows(
            text_offsets, entry_idx, texts, index, tolerance
        )
        for size, windows in _batch_windows_by_size(candidates, index):
            edits, end = _banded_edit_distance(windows, size, texts, index, tolerance)
            start = np.maximum(end - size, texts.bounds[windows.doc])
            end = np.minimum(end, texts.bounds[windows.doc + 1])
            alignments = Matches(windows.doc, windows.item, start, end, edits)
            yield alignments.take(edits <= index.edits[windows.item])


def _find_shared_ngrams(
    texts: TextBatch, index: _NgramIndex, tolerance: MatchSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text offsets paired with the index entries that have the same q-gram hash.

    Hits are yielded in size-bounded batches that overlap, so each match is fully contained in one.
    """
    hashes = hash_ngrams(texts.units, tolerance.gram)
    text_offsets = np.flatnonzero(index.may_occur[hash_to_bucket(hashes, _FILTER_BITS)])
    hash_idx = np.minimum(
        np.searchsorted(index.hashes, hashes[text_offsets]), len(index.hashes) - 1
    )
    is_hit = index.hashes[hash_idx] == hashes[text_offsets]
    text_offsets = text_offsets[is_hit]
    entry_starts = index.hash_bounds[hash_idx[is_hit]]
    counts = index.hash_bounds[hash_idx[is_hit] + 1] - entry_starts
    batch_bounds = arrays.group_bounds(np.cumsum(counts) // _HIT_BATCH_SIZE)
    for start, stop in zip(batch_bounds[:-1], batch_bounds[1:]):
        batch = slice(
            start,
            np.searchsorted(
                text_offsets,
                text_offsets[stop - 1] + tolerance.window + tolerance.edits,
            ),
        )
        yield np.repeat(text_offsets[batch], counts[batch]), arrays.concat_ranges(
            entry_starts[batch], counts[batch]
        )


def _find_candidate_windows(
    text_offsets: np.ndarray,
    entry_idx: np.ndarray,
    texts: TextBatch,
    index: _NgramIndex,
    tolerance: MatchSettings,
) -> _Windows:
    """Return the windows whose hit count within one band meets the q-gram lemma threshold."""
    ngram_size = tolerance.gram
    stride = tolerance.edits + 1
    doc_idx = np.searchsorted(texts.bounds, text_offsets, "right") - 1
    item_idx = index.gram_items[entry_idx]
    item_offsets = index.gram_places[entry_idx]
    band_start = (text_offsets - item_offsets) // stride * stride
    # Each band spans 2 * stride diagonals, so every hit falls in two bands.
    hits = _Windows(
        *np.tile([doc_idx, item_idx, item_offsets], 2),
        np.concatenate([band_start - stride, band_start])
    )
    hits = hits.take(np.lexsort((hits.place, hits.diagonal, hits.item, hits.doc)))
    band_ids = arrays.group_indices(
        arrays.group_bounds(hits.doc, hits.item, hits.diagonal)
    )

    window_sizes = index.window[hits.item]
    last_hit = (
        np.arange(len(band_ids))
        + window_sizes
        - ngram_size * (index.edits[hits.item] + 1)
    )
    first_hit = np.flatnonzero(
        np.append(band_ids, -1)[np.minimum(last_hit, len(band_ids))] == band_ids
    )
    item_start, item_end = (
        index.items.bounds[hits.item[first_hit] + side] for side in (0, 1)
    )
    min_start = np.maximum(
        hits.place[last_hit[first_hit]] + ngram_size - window_sizes[first_hit],
        item_start,
    )
    max_start = np.minimum(hits.place[first_hit], item_end - window_sizes[first_hit])
    # Both bounds are non-decreasing within a band; skip windows covered by the previous hit.
    same_band_idx = (
        np.flatnonzero(band_ids[first_hit][1:] == band_ids[first_hit][:-1]) + 1
    )
    min_start[same_band_idx] = np.maximum(
        min_start[same_band_idx], max_start[same_band_idx - 1] + 1
    )
    counts = np.maximum(max_start - min_start + 1, 0)
    return hits.take(np.repeat(first_hit, counts))._replace(
        place=arrays.concat_ranges(min_start, counts)
    )


def _batch_windows_by_size(
    windows: _Windows, index: _NgramIndex
) -> Iterator[tuple[int, _Windows]]:
    window_sizes = index.window[windows.item]
    for size in np.unique(window_sizes).tolist():
        window_idx = np.flatnonzero(window_sizes == size)
        for start in range(0, len(window_idx), _WINDOW_BATCH_SIZE):
            yield size, windows.take(window_idx[start : start + _WINDOW_BATCH_SIZE])


def _banded_edit_distance(
    windows: _Windows,
    size: int,
    texts: TextBatch,
    index: _NgramIndex,
    tolerance: MatchSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of each window's best substring match in its band.

    `costs` holds the current row of each alignment matrix, indexed by [band diagonal, window].
    """
    band_width = 2 * (tolerance.edits + 1)
    item_chars = index.items.units[windows.place + np.arange(size)[:, None]]
    text_offsets = (
        windows.place + windows.diagonal + np.arange(size + band_width)[:, None]
    )
    in_bounds = (text_offsets >= texts.bounds[windows.doc]) & (
        text_offsets < texts.bounds[windows.doc + 1]
    )
    doc_chars = np.where(
        in_bounds,
        texts.units.take(text_offsets, mode="clip"),
        np.uint32(_SENTINEL_CODE_POINT),
    )
    costs = np.zeros((band_width, len(windows.doc)), np.int16)
    for row in range(size):
        deletion_costs = costs[1:] + 1
        costs += doc_chars[row : row + band_width] != item_chars[row]
        np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
        for shift in (1 << bit for bit in range((band_width - 1).bit_length())):
            np.minimum(costs[shift:], costs[:-shift] + shift, out=costs[shift:])
    return costs.min(axis=0), windows.place + windows.diagonal + size + costs.argmin(
        axis=0
    )
