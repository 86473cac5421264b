"""Language identification for whole documents and for spans of mixed-language text.

A word's script restricts the candidates to languages that use it. Each candidate scores the word
on character unigram, character trigram and whole-word features, with frequencies estimated from
all labelled texts. Viterbi decoding then finds the best language sequence. Each language switch
incurs a penalty, so that a loanword does not start a new span.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.llm import arrays
from patronage.llm.characters import LazyCharTable, lowercase_code_point
from patronage.llm.corpus import doc_id, broadcast_model, utf8
from patronage.llm.counting import count_cells
from patronage.llm.hashing import hash_to_bucket, hash_ngrams, mix64

UNDETERMINED = "und"
# Caps the size of the broadcast model at 64 MiB.
MAX_LANGUAGES = 256

# Unicode script ranges as (first code point, script) pairs.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1780, "Khmer"),
    (0x1800, "other"),
    (0x1E00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x3040, "Kana"),
    (0x3100, "other"),
    (0x3400, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "other"),
    (0x20000, "Han"),
)
_SCRIPTS = sorted({script for _, script in _SCRIPT_RANGES})
# The fraction of a language's words in a script above which it counts as using that script.
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -1e6
_FEATURE_HASH_BITS = 16
# Interpolation weight of the distribution pooled over all languages, which smooths unseen features.
_POOLED_WEIGHT = 0.05

_RESULT_SCHEMA = (
    "doc_id long, lang string, score double, "
    "spans array<struct<start: long, end: long, lang: string>>"
)


class LanguageModel(NamedTuple):
    """Feature log-probabilities and script penalties, with one row per entry in `languages`."""

    languages: list[str]
    feature_scores: np.ndarray
    script_scores: np.ndarray


class _WordFeatures(NamedTuple):
    """Word features for a batch. `by_letter` holds each letter's unigram and trigram, in word order."""

    places: arrays.TextSpans
    scripts: np.ndarray
    by_word: np.ndarray
    by_letter: tuple[np.ndarray, np.ndarray]


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping null labels. Rows are not deduplicated."""
    training_df = labelled.select(col("lang").cast("string"), utf8()).filter(
        col("lang").isNotNull()
    )
    languages = sorted(
        row.lang
        for row in training_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model cannot hold more than {MAX_LANGUAGES} languages")
    width = (1 << _FEATURE_HASH_BITS) + len(_SCRIPTS)
    counts = count_cells(
        training_df,
        partial(_extract_feature_cells, languages, width),
        len(languages) * width,
    )
    feature_counts, script_counts = np.split(
        counts.reshape(-1, width), [1 << _FEATURE_HASH_BITS], axis=1
    )

    language_probs = feature_counts / np.maximum(
        feature_counts.sum(axis=1, keepdims=True), 1
    )
    pooled_probs = (feature_counts.sum(axis=0) + 1) / (
        feature_counts.sum() + (1 << _FEATURE_HASH_BITS)
    )
    feature_scores = np.log(
        (1 - _POOLED_WEIGHT) * language_probs + _POOLED_WEIGHT * pooled_probs
    )
    uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    is_candidate = uses_script | ~uses_script.any(axis=0)
    return LanguageModel(
        languages, feature_scores.astype(np.float32), ~is_candidate * _EXCLUDED_SCORE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 30.0
) -> DataFrame:
    """Predict the language of each document from its text alone.

    Returns one row per input row, including duplicates and null ids. Null texts and texts without
    letters are labelled `und` with score 0, as are all texts if the model has no languages. If no
    language uses a script, all languages remain candidates. Ties go to the language that sorts first.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        model: the model returned by `fit_language_model`.
        switch_penalty: the cost of a language switch, in natural-log units.

    Returns:
        `doc_id`, `spans` (code point ranges and their languages), `lang` (the language whose spans
        cover the most letters) and `score` (the fraction of all letters in that language).
    """
    label_partition = partial(
        _label_partition, broadcast_model(docs, model), switch_penalty
    )
    return docs.select(doc_id(), utf8()).mapInArrow(label_partition, _RESULT_SCHEMA)


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the per-word states that maximise each text's total score minus switch penalties.

    Runs the Viterbi algorithm vectorised across texts. `scores` has one row per word. Words are
    reordered by position, longest texts first, so that each step works on one contiguous slice.
    """
    sizes = np.diff(bounds)
    n_active = np.cumsum(np.bincount(sizes)[:0:-1])[::-1]
    step_bounds = arrays.sizes_to_bounds(n_active)
    starts_by_length = bounds[:-1][np.argsort(-sizes, kind="stable")]
    step_order = starts_by_length[
        arrays.concat_ranges(np.zeros_like(n_active), n_active)
    ] + arrays.group_indices(step_bounds)
    path_scores = scores[step_order].astype(np.float64)
    slices = list(
        zip(
            step_bounds[:-2].tolist(), step_bounds[1:-1].tolist(), n_active[1:].tolist()
        )
    )
    for prev_start, start, count in slices:
        prev_scores = path_scores[prev_start : prev_start + count]
        path_scores[start : start + count] += np.maximum(
            prev_scores, prev_scores.max(1, keepdims=True) - penalty
        )

    states = path_scores.argmax(axis=1)
    keeps_state = (
        path_scores
        >= np.take_along_axis(path_scores, states[:, None], axis=1) - penalty
    )
    row_idx = np.arange(len(states))
    for prev_start, start, count in reversed(slices):
        current_states = states[start : start + count]
        prev_slice = slice(prev_start, prev_start + count)
        np.copyto(
            states[prev_slice],
            current_states,
            where=keeps_state[row_idx[prev_slice], current_states],
        )
    word_states = np.empty_like(states)
    word_states[step_order] = states
    return word_states


def _normalise_letter(character: str) -> int:
    return lowercase_code_point(character) if character.isalpha() else 0


def _script_index(character: str) -> int:
    position = bisect_right(_SCRIPT_RANGES, ord(character), key=lambda entry: entry[0])
    return _SCRIPTS.index(_SCRIPT_RANGES[position - 1][1])


def _extract_word_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _WordFeatures]]:
    letter_table = LazyCharTable(_normalise_letter)
    script_table = LazyCharTable(_script_index)
    for chunk in arrays.split_batches(batches):
        texts = arrays.as_code_points(chunk["utf8"])
        # Insert a separator before each text and after the last so that trigrams never span texts.
        letters = np.insert(letter_table[texts.units], texts.bounds, 0)
        padded_bounds = texts.bounds + np.arange(len(texts.bounds))
        is_letter = letters != 0
        words = arrays.find_runs(is_letter, padded_bounds)
        unigrams = hash_ngrams(letters[is_letter], 1)
        trigrams = hash_ngrams(letters, 3)[is_letter[1:-1]]
        word_hashes = mix64(
            arrays.group_sums(
                trigrams, arrays.sizes_to_bounds(words.ends - words.starts)
            )
        )
        offsets = np.repeat(padded_bounds[:-1] + 1, np.diff(words.bounds))
        yield chunk, _WordFeatures(
            places=arrays.TextSpans(
                words.starts - offsets, words.ends - offsets, words.bounds
            ),
            scripts=script_table[letters[words.starts]],
            by_word=hash_to_bucket(word_hashes, _FEATURE_HASH_BITS),
            by_letter=(
                hash_to_bucket(unigrams, _FEATURE_HASH_BITS),
                hash_to_bucket(trigrams, _FEATURE_HASH_BITS),
            ),
        )


def _extract_feature_cells(
    languages: list[str], width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for chunk, words in _extract_word_features(batches):
        language_idx = (
            pc.index_in(chunk["lang"], pa.array(languages)).to_numpy().astype(np.int64)
        )
        word_row_offsets = np.repeat(language_idx * width, np.diff(words.places.bounds))
        letter_row_offsets = np.repeat(
            word_row_offsets, words.places.ends - words.places.starts
        )
        yield word_row_offsets + words.by_word
        yield word_row_offsets + (1 << _FEATURE_HASH_BITS) + words.scripts
        yield from (letter_row_offsets + features for features in words.by_letter)


def _score_words(words: _WordFeatures, model: LanguageModel) -> np.ndarray:
    word_starts = arrays.sizes_to_bounds(words.places.ends - words.places.starts)[:-1]
    scores = model.script_scores.astype(np.float32).take(words.scripts, axis=1)
    for language_scores, log_probs in zip(scores, model.feature_scores):
        if (language_scores == 0).any():
            letter_scores = sum(
                log_probs.take(features) for features in words.by_letter
            )
            language_scores += log_probs.take(words.by_word) + np.add.reduceat(
                letter_scores, word_starts
            )
    return scores.T


def _label_partition(
    shared: Broadcast, penalty: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = LanguageModel(*shared.value)
    n_languages = len(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])
    # The longest text determines the number of Viterbi steps, so batch as many texts as fit in memory.
    for chunk in arrays.split_batches(
        batches, 32 * arrays.CHUNK_BYTES // max(n_languages, 4)
    ):
        parts = [
            (words.places, _score_words(words, model))
            for _, words in _extract_word_features([chunk])
        ]
        starts = np.concatenate([word_spans.starts for word_spans, _ in parts])
        ends = np.concatenate([word_spans.ends for word_spans, _ in parts])
        bounds = arrays.sizes_to_bounds(
            np.concatenate([np.diff(word_spans.bounds) for word_spans, _ in parts])
        )
        scores = np.concatenate([scores for _, scores in parts])
        states = (
            viterbi_decode(scores, bounds, penalty)
            if n_languages
            else np.zeros(len(starts), np.int64)
        )

        doc_idx = arrays.group_indices(bounds)
        span_bounds = arrays.group_bounds(doc_idx, states)
        span_starts = span_bounds[:-1]
        letter_counts = np.zeros((chunk.num_rows, n_languages + 1))
        np.add.at(
            letter_counts,
            (doc_idx[span_starts], states[span_starts]),
            arrays.group_sums(ends - starts, span_bounds),
        )
        total_letters = letter_counts.sum(axis=1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang": labels.take(
                    np.where(
                        total_letters > 0, letter_counts.argmax(axis=1), n_languages
                    )
                ),
                "score": letter_counts[:, :n_languages].max(axis=1, initial=0)
                / np.maximum(total_letters, 1),
                "spans": arrays.build_list_array(
                    np.searchsorted(span_starts, bounds),
                    start=starts[span_starts],
                    end=ends[span_bounds[1:] - 1],
                    lang=labels.take(states[span_starts]),
                ),
            }
        )
