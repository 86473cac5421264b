"""Test repeat removal against sliding-window counts, and suffix sorting against a byte sort."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from patronage.llm import queries
from patronage.llm.corpus import read_corpus_table
from patronage.llm.repeats import remove_repeats
from patronage.llm.suffix_sort import (
    HashCollision,
    HashedBytes,
    Suffixes,
    find_long_matches,
)
from tests.llm.support import collect_by_doc_id, make_documents, prose


def remove_repeats_brute_force(texts, length):
    """Return each text's removed spans and remaining bytes, found by counting every window."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        data[i : i + length]
        for data in encoded.values()
        for i in range(len(data) - length + 1)
    )
    result = {}
    for doc_id, data in encoded.items():
        mask = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                mask[i : i + length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), mask.__getitem__)
            if is_repeat
        ]
        kept_bytes = np.frombuffer(data, np.uint8)[~mask].tobytes()
        result[doc_id] = [(run[0], run[-1] + 1) for run in runs], kept_bytes
    return result


def collect_spans_and_kept_bytes(df):
    rows = collect_by_doc_id(df)
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows.values())
    return {
        doc_id: ([tuple(span) for span in row.spans], row.kept)
        for doc_id, row in rows.items()
    }


def test_suffix_array_matches_lexicographic_byte_order():
    rng = random.Random(1)
    data = bytes(rng.choices(b"\x00a\xff", k=600))
    starts = np.array([rng.randrange(600) for _ in range(300)])
    lengths = np.array([rng.randint(0, 600 - start) for start in starts])
    suffixes = [data[start : start + length] for start, length in zip(starts, lengths)]
    bounds = np.array([0, 1, 3, 40, 300])
    hashed = HashedBytes(np.frombuffer(data, np.uint8), base=1_234_567)
    order, lcp = hashed.suffix_array(Suffixes(starts, lengths), bounds)
    for start, stop in zip(bounds, bounds[1:]):
        assert [suffixes[i] for i in order[start:stop]] == sorted(suffixes[start:stop])
        assert lcp[start] == -1


def test_detects_and_recovers_from_hash_collisions():
    data = np.frombuffer(b"abba", np.uint8)
    ab, ba = (Suffixes(np.array([start]), np.array([2])) for start in (0, 2))
    with pytest.raises(HashCollision):
        HashedBytes(data, base=1).verified_extension(ab, ba)

    data = np.frombuffer(bytes(random.Random(2).choices(b"ab", k=60)), np.uint8)
    starts = np.arange(0, 60, 3)
    args = data, Suffixes(starts, 60 - starts), starts, np.array([0, 20]), 6
    assert np.array_equal(find_long_matches(*args, prime=211), find_long_matches(*args))


@pytest.mark.parametrize("length, group_size", [(1, 512), (13, 512), (13, 4), (40, 3)])
def test_matches_brute_force_on_two_letter_alphabet(spark, length, group_size):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("aé", [6, 1], k=rng.randrange(150))) for _ in range(40)
    ]
    result = remove_repeats(make_documents(spark, texts), length, group_size)
    assert collect_spans_and_kept_bytes(result) == remove_repeats_brute_force(
        dict(enumerate(texts)), length
    )


def test_length_boundaries_and_high_frequency_passage(spark):
    passage = prose("passage", 90)
    line = prose("line", 20)
    exact = prose("exact")[:200]
    short = prose("short")[:199]
    halves = prose("halves")[:300]
    texts = [
        f"{prose(i, 30)} {passage[i:]} {line} {prose(-i, 30)}" for i in range(1, 120)
    ]
    texts += [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        "x" * 200,
        "y" * 201,
    ]
    texts += [halves[:150], halves[150:], halves, f"{prose('own')}|{prose('own')}"]
    expected = remove_repeats_brute_force(dict(enumerate(texts)), 200)
    assert (
        collect_spans_and_kept_bytes(
            remove_repeats(make_documents(spark, texts), group_size=8)
        )
        == expected
    )
    spans = [expected[i][0] for i in range(119, 128)]
    assert spans == [[(1, 201)], [(1, 201)], [], [], [], [(0, 201)], [], [], []]


def test_handles_edge_case_and_empty_input(odd, odd_rows, nothing):
    texts = {doc_id: text for doc_id, text in odd_rows if doc_id is not None}
    actual = collect_spans_and_kept_bytes(remove_repeats(odd))
    assert actual == remove_repeats_brute_force(texts, 200)
    assert actual[4][1] == b"" and actual[6][0] == []
    assert remove_repeats(nothing).collect() == []


def test_repeated_passages_query(spark, shop):
    texts = {row.doc_id: row.text for row in read_corpus_table(spark, shop).collect()}
    expected = {
        doc_id: (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in remove_repeats_brute_force(
            texts, 200
        ).items()
        for size in [len(texts[doc_id].encode())]
    }
    assert collect_by_doc_id(queries.repeated_passages(spark, shop)) == expected
