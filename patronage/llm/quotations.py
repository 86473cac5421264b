"""Find word-level quotations of items in texts. Words are compared by 64-bit hashes.

A quotation is a word n-gram of an item, an entire item shorter than n words, or an entire item with
one word of any length substituted, inserted or deleted. A single edit leaves at least one n-gram of
a long item intact, and the first or last half of a short one. The search therefore looks up n-grams
and halves in an index, then verifies the rest of the item around each matching half.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from patronage.llm import arrays
from patronage.llm.arrays import TextSpans, TextBatch
from patronage.llm.hashing import hash_to_bucket, hash_ngrams, hash_words

_FILTER_BITS = 22
_HIT_BATCH_SIZE = 1 << 14
_RUN, _FIRST_HALF, _LAST_HALF = range(3)


class PhraseIndex(NamedTuple):
    """The items' words, with an index of their n-grams and halves sorted by hash."""

    words: np.ndarray
    word_sizes: np.ndarray
    word_bounds: np.ndarray
    spare_characters: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    kinds: np.ndarray
    may_occur: np.ndarray


class Matches(NamedTuple):
    """Matched spans in the concatenated texts, with the source item of each."""

    doc: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*[field[indexer] for field in self])


def index_phrases(
    items: TextBatch, ngram_size: int, min_unchanged_chars: int
) -> PhraseIndex:
    """Index the items' word n-grams. An edit must leave `min_unchanged_chars` characters intact."""
    words, word_hashes = _tokenize_and_hash(items)
    word_counts = np.diff(words.bounds)
    edit_budgets = np.diff(items.bounds) - min_unchanged_chars
    ngram_counts = np.where(
        word_counts > 0, np.maximum(word_counts - ngram_size, 0) + 1, 0
    )
    ngram_items = arrays.group_indices(arrays.sizes_to_bounds(ngram_counts))
    short_items = np.flatnonzero(
        (word_counts > 1) & (word_counts < 2 * ngram_size) & (edit_budgets >= 0)
    )
    half_lengths = word_counts[short_items] // 2
    lengths = np.concatenate(
        [np.minimum(word_counts[ngram_items], ngram_size), half_lengths, half_lengths]
    )
    half_starts = (
        words.bounds[short_items],
        words.bounds[short_items + 1] - half_lengths,
    )
    starts = np.concatenate(
        [arrays.concat_ranges(words.bounds[:-1], ngram_counts), *half_starts]
    )
    hashes = np.zeros(len(starts), np.uint64)
    for length in np.unique(lengths).tolist():
        hashes[lengths == length] = hash_ngrams(word_hashes, length)[
            starts[lengths == length]
        ]
    order = np.argsort(hashes)
    may_occur = np.zeros(1 << _FILTER_BITS, bool)
    may_occur[hash_to_bucket(hashes, _FILTER_BITS)] = True
    kinds = np.repeat(
        [_RUN, _FIRST_HALF, _LAST_HALF],
        [len(ngram_items), len(short_items), len(short_items)],
    )
    return PhraseIndex(
        words=word_hashes,
        word_sizes=words.ends - words.starts,
        word_bounds=words.bounds,
        spare_characters=edit_budgets,
        lengths=np.unique(lengths),
        hashes=hashes[order],
        items=np.concatenate([ngram_items, short_items, short_items])[order],
        kinds=kinds[order],
        may_occur=may_occur,
    )


def find_quotations(texts: TextBatch, phrases: PhraseIndex) -> Iterator[Matches]:
    """Yield all quotations in batches. Words in `texts` must be separated by single spaces."""
    words, hashes = _tokenize_and_hash(texts)
    for length in phrases.lengths.tolist():
        for pos, entry in _iter_index_hits(hash_ngrams(hashes, length), phrases):
            doc = np.searchsorted(words.bounds, pos, "right") - 1
            hits = Matches(
                doc, phrases.items[entry], pos, pos + length, np.zeros_like(pos)
            )
            kind = phrases.kinds[entry]
            match_batches = [_filter_in_bounds(hits.take(kind == _RUN), words)]
            word_count = (
                phrases.word_bounds[hits.item + 1] - phrases.word_bounds[hits.item]
            )
            for size in (word_count - 1, word_count, word_count + 1):
                start = np.where(kind == _FIRST_HALF, hits.start, hits.end - size)
                candidates = hits._replace(start=start, end=start + size).take(
                    kind != _RUN
                )
                match_batches.append(
                    _filter_single_word_edits(
                        _filter_in_bounds(candidates, words), words, hashes, phrases
                    )
                )
            for batch in match_batches:
                batch = batch.take(np.lexsort((batch.item, batch.doc)))
                yield batch._replace(
                    start=words.starts[batch.start], end=words.ends[batch.end - 1]
                )


def _tokenize_and_hash(texts: TextBatch) -> tuple[TextSpans, np.ndarray]:
    words = arrays.find_runs(texts.units != ord(" "), texts.bounds)
    width = texts.units.itemsize
    byte_spans = TextSpans(words.starts * width, words.ends * width, words.bounds)
    return words, hash_words(texts.units.view(np.uint8), byte_spans)


def _iter_index_hits(
    ngram_hashes: np.ndarray, phrases: PhraseIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    pos = np.flatnonzero(phrases.may_occur[hash_to_bucket(ngram_hashes, _FILTER_BITS)])
    first = np.searchsorted(phrases.hashes, ngram_hashes[pos])
    counts = np.searchsorted(phrases.hashes, ngram_hashes[pos], "right") - first
    pos = pos[counts > 0]
    first = first[counts > 0]
    counts = counts[counts > 0]
    batch_bounds = arrays.group_bounds(np.cumsum(counts) // _HIT_BATCH_SIZE)
    for batch in map(slice, batch_bounds[:-1], batch_bounds[1:]):
        yield np.repeat(pos[batch], counts[batch]), arrays.concat_ranges(
            first[batch], counts[batch]
        )


def _filter_in_bounds(spans: Matches, words: TextSpans) -> Matches:
    """Keep the word spans that do not cross a document boundary."""
    doc_start = words.bounds[spans.doc]
    doc_end = words.bounds[spans.doc + 1]
    return spans.take((spans.start >= doc_start) & (spans.end <= doc_end))


def _filter_single_word_edits(
    spans: Matches, words: TextSpans, hashes: np.ndarray, phrases: PhraseIndex
) -> Matches:
    """Keep spans that differ from their item by one word, setting `edits` to the edit's length."""
    item_start = phrases.word_bounds[spans.item]
    item_end = phrases.word_bounds[spans.item + 1]
    item_len = item_end - item_start
    span_len = spans.end - spans.start
    offsets = np.arange(item_len.max(initial=0))[:, None]

    def count_leading_matches(text_idx: np.ndarray, item_idx: np.ndarray) -> np.ndarray:
        is_equal = hashes.take(text_idx, mode="clip") == phrases.words.take(
            item_idx, mode="clip"
        )
        return np.logical_and.accumulate(is_equal).sum(axis=0)

    min_len = np.minimum(item_len, span_len)
    prefix_len = np.minimum(
        count_leading_matches(spans.start + offsets, item_start + offsets), min_len
    )
    suffix_len = np.minimum(
        count_leading_matches(spans.end - 1 - offsets, item_end - 1 - offsets),
        min_len - prefix_len,
    )
    edit_pos = np.minimum(spans.start + prefix_len, spans.end - 1)
    deleted_chars = phrases.word_sizes.take(item_start + prefix_len, mode="clip") * (
        prefix_len + suffix_len < item_len
    )
    inserted_chars = (words.ends[edit_pos] - words.starts[edit_pos]) * (
        prefix_len + suffix_len < span_len
    )
    is_match = prefix_len + suffix_len == np.maximum(item_len, span_len) - 1
    is_match &= deleted_chars <= phrases.spare_characters[spans.item]
    # A different or extra word at either end is surrounding text, not part of the quotation.
    is_match &= (inserted_chars == 0) | (np.minimum(prefix_len, suffix_len) > 0)
    return spans._replace(
        edits=np.maximum(deleted_chars, inserted_chars) + (item_len != span_len)
    ).take(is_match)
