"""Find licenses and license notices in documents by matching marked-up templates.

Each template (see `license_templates`) is compiled into word-level automata, with a few of its
mandatory words as a trigger phrase. Triggers are located by hash lookup, and the forward and
backward automata run only at those positions. The scan requires no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from patronage.llm import arrays
from patronage.llm.corpus import doc_id, utf8
from patronage.llm.hashing import hash_to_bucket, hash_ngrams, hash_words
from patronage.llm.license_templates import BASE_PHRASES, LICENSE_TEMPLATES

_WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MARKUP_PATTERN = re.compile(rb"<<[^:<>]*:\d+>>|\[|\]|" + _WORD_PATTERN)
_IS_WORD_BYTE = np.array(
    [bool(re.match(_WORD_PATTERN, bytes([byte]))) for byte in range(256)]
)
_TRIGGER_WORDS = 4
_FILTER_BITS = 16

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "base": pa.bool_(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "completeness": pa.float64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)}
)


class _Automaton(NamedTuple):
    """Word-level nondeterministic finite automaton (NFA).

    State i moves to i + 1 on `words[i]` (None is a wildcard) and has epsilon transitions to
    `skips[i]`.
    """

    words: list[bytes | None]
    skips: list[list[int]]

    def run(self, words: Iterator[bytes]) -> tuple[int, int] | None:
        """Find the shortest accepted prefix of `words` that matches the most template words.

        Returns (template words matched, input words consumed), or None if no prefix is accepted.
        """
        match_counts, n_consumed, best = {0: 0}, 0, None
        while match_counts:
            self._follow_skips(match_counts)
            accepted_count = match_counts.pop(len(self.words), -1)
            if accepted_count > (best[0] if best else -1):
                best = accepted_count, n_consumed
            word, n_consumed = next(words, None), n_consumed + 1
            match_counts = {
                state + 1: count + (self.words[state] == word)
                for state, count in match_counts.items()
                if word is not None and self.words[state] in (None, word)
            }
        return best

    def _follow_skips(self, match_counts: dict[int, int]) -> None:
        pending = list(match_counts)
        while pending:
            state = pending.pop()
            for target in self.skips[state]:
                if match_counts[state] > match_counts.get(target, -1):
                    match_counts[target] = match_counts[state]
                    pending.append(target)


class _Template(NamedTuple):
    label: str
    base: bool
    trigger: list[bytes]
    backward: _Automaton
    onward: _Automaton
    n_words: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    base_phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
) -> DataFrame:
    """Find all license template matches in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z is lowercased.
    Returns one row per input row, including duplicates and null ids. A null text has no words.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        templates: (label, markup) pairs.
        base_phrases: additional (label, markup) pairs whose matches are flagged as `base`.

    Returns:
        `doc_id`, `n_words` and `matches`, which may overlap. Each match has a `label`, a zero-based
        `first_word` index, a length `n_words`, and `completeness`: the fraction of the template's
        literal words that matched, including optional ones.
    """
    compiled = [
        _compile_template(label, markup, base=True) for label, markup in base_phrases
    ]
    compiled += [
        _compile_template(label, markup, base=False) for label, markup in templates
    ]
    texts = docs.select(doc_id(), utf8())
    return texts.mapInArrow(partial(_scan, compiled), from_arrow_schema(_RESULT_SCHEMA))


def _compile_template(label: str, markup: str, base: bool) -> _Template:
    tokens = _MARKUP_PATTERN.findall(markup.encode().lower())
    depths = np.cumsum([(token == b"[") - (token == b"]") for token in tokens])
    is_word = np.array(
        [bool(re.fullmatch(_WORD_PATTERN, token)) for token in tokens], bool
    )
    mandatory_runs = arrays.find_runs(
        is_word & (depths == 0), np.array([0, len(tokens)])
    )
    if not len(mandatory_runs.starts) or depths.min() < 0 or depths[-1]:
        raise ValueError(
            f"the template for {label} needs mandatory words and paired brackets"
        )
    trigger_sizes = np.minimum(
        mandatory_runs.ends - mandatory_runs.starts, _TRIGGER_WORDS
    )
    trigger_start = mandatory_runs.starts[trigger_sizes.argmax()]
    return _Template(
        label=label,
        base=base,
        trigger=tokens[trigger_start : trigger_start + trigger_sizes.max()],
        backward=_build_automaton(
            tokens[:trigger_start][::-1], opening=b"]", closing=b"["
        ),
        onward=_build_automaton(tokens[trigger_start:], opening=b"[", closing=b"]"),
        n_words=int(is_word.sum()),
    )


def _build_automaton(tokens: list[bytes], opening: bytes, closing: bytes) -> _Automaton:
    words, skips, bracket_stack = [], [], []
    for token in tokens:
        if token == opening:
            bracket_stack.append(len(words))
        elif token == closing:
            skips.append((bracket_stack.pop(), len(words)))
        elif token.startswith(b"<<"):
            max_words = int(token[:-2].rpartition(b":")[2])
            skips += [
                (len(words) + offset, len(words) + max_words)
                for offset in range(max_words)
            ]
            words += [None] * max_words
        else:
            words.append(token)
    states = range(len(words) + 1)
    return _Automaton(
        words, [[dst for src, dst in skips if src == state] for state in states]
    )


def _tokenize_and_hash(
    lowercased: bytes, bounds: np.ndarray
) -> tuple[arrays.TextSpans, np.ndarray]:
    data = np.frombuffer(lowercased, np.uint8)
    words = arrays.find_runs(_IS_WORD_BYTE.take(data), bounds)
    return words, hash_words(data, words)


def _index_by_trigger(
    templates: list[_Template],
) -> dict[int, dict[int, list[_Template]]]:
    """Index templates by trigger length in words, then by trigger hash."""
    trigger_index: dict[int, dict[int, list[_Template]]] = {}
    for template in templates:
        phrase = b" ".join(template.trigger)
        size = len(template.trigger)
        key = hash_ngrams(
            _tokenize_and_hash(phrase, np.array([0, len(phrase)]))[1], size
        ).item()
        trigger_index.setdefault(size, {}).setdefault(key, []).append(template)
    return trigger_index


def _find_trigger_matches(
    hashes: np.ndarray, trigger_index: dict[int, dict[int, list[_Template]]]
) -> Iterator[tuple[int, _Template]]:
    for size, templates_by_hash in trigger_index.items():
        ngram_hashes = hash_ngrams(hashes, size)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[
            hash_to_bucket(np.array(list(templates_by_hash), np.uint64), _FILTER_BITS)
        ] = True
        positions = np.flatnonzero(
            prefilter[hash_to_bucket(ngram_hashes, _FILTER_BITS)]
        )
        for position, key in zip(positions.tolist(), ngram_hashes[positions].tolist()):
            for template in templates_by_hash.get(key, ()):
                yield position, template


def _iter_word_bytes(
    lowercased: bytes, words: arrays.TextSpans, positions: range
) -> Iterator[bytes]:
    return (
        lowercased[words.starts[position] : words.ends[position]]
        for position in positions
    )


def _scan(
    templates: list[_Template], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trigger_index = _index_by_trigger(templates)
    for chunk in arrays.split_batches(batches):
        data, bounds = arrays.as_bytes(chunk["utf8"])
        lowercased = data.tobytes().lower()
        words, hashes = _tokenize_and_hash(lowercased, bounds)
        matches = [[] for _ in range(chunk.num_rows)]
        for position, template in _find_trigger_matches(hashes, trigger_index):
            doc_idx = np.searchsorted(words.bounds, position, "right") - 1
            doc_start, doc_end = words.bounds[doc_idx : doc_idx + 2].tolist()
            forward = template.onward.run(
                _iter_word_bytes(lowercased, words, range(position, doc_end))
            )
            backward = template.backward.run(
                _iter_word_bytes(lowercased, words, range(doc_start, position)[::-1])
            )
            if forward and backward:
                start = position - doc_start - backward[1]
                size = backward[1] + forward[1]
                completeness = (backward[0] + forward[0]) / template.n_words
                matches[doc_idx].append(
                    (template.label, template.base, start, size, completeness)
                )
        sorted_matches = [
            sorted(doc_matches, key=lambda match: (match[2], match))
            for doc_matches in matches
        ]
        yield pa.record_batch(
            [chunk["doc_id"], np.diff(words.bounds), sorted_matches],
            schema=_RESULT_SCHEMA,
        )
