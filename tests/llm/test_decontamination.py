"""Test benchmark passage matching against brute-force alignment of every window and document."""

import random
import re

import numpy as np
import pytest

from patronage.llm import queries
from patronage.llm.corpus import read_corpus_table
from patronage.llm.decontamination import (
    MatchSettings,
    find_passages,
    flag_contaminated,
)
from tests.llm.support import collect_by_doc_id, make_documents, prose, table


def make_benchmark(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def normalise_text(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def min_substring_edit_distance(window, text):
    """Return the minimum edit distance between `window` and any substring of `text`."""
    chars = np.array(list(text), str)
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in window:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def apply_random_edits(text, num_edits, rng, alphabet):
    """Return a synthetic copy of `text` with random character edits."""
    chars = list(text)
    for _ in range(num_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices(
            alphabet, k=rng.randint(0, 1)
        )
    return "".join(chars)


@pytest.mark.parametrize("block_bytes", [1 << 20, 90])
def test_candidate_filter_has_no_false_negatives(spark, block_bytes):
    rng = random.Random(5)
    match_settings = MatchSettings(window=20, edits=3, gram=4, shortest_item=10)

    def random_text(size):
        return "".join(rng.choices("abcd", k=size))

    items = [random_text(size) for size in (9, 10, 15, 19, 20, 26, 40)] + ["ab" * 12]
    texts = [
        random_text(rng.randrange(9))
        + apply_random_edits(rng.choice(items), rng.randrange(9), rng, "abcd")[
            rng.randrange(4) :
        ]
        + random_text(rng.randrange(9))
        for _ in range(150)
    ]
    expected = {}
    for item_id, item in list(enumerate(items))[1:]:
        size = min(len(item), 20)
        windows = {item[i : i + size] for i in range(len(item) - size + 1)}
        for doc_id, text in enumerate(texts):
            edits = min(min_substring_edit_distance(window, text) for window in windows)
            if edits <= {10: 0, 15: 1, 19: 2, 20: 3}[size]:
                expected[doc_id, item_id] = edits
    items = make_benchmark(spark, list(enumerate(items)))
    actual = find_passages(
        make_documents(spark, texts), items, match_settings, block_bytes
    ).collect()
    assert {(row.doc_id, row.item_id): row.edits for row in actual} == expected
    assert set(expected.values()) == {0, 1, 2, 3}


def test_flags_reformatted_edited_and_partial_passages(spark):
    item = prose("item", 50)
    prefix = "Ünrelated 😀 " + prose("before", 30)
    texts = [
        f"{prefix}\n{item}\n{prose('after')}",
        item.upper().replace(" ", " ,\n "),
        apply_random_edits(item, len(item) // 16, random.Random(1), "xyz"),
        prose("part") + item[100:190],
        prose("too little") + item[100:150],
        prose("clean"),
    ]
    actual = collect_by_doc_id(
        flag_contaminated(
            make_documents(spark, texts), make_benchmark(spark, [(7, item)])
        )
    )
    assert [actual[i].contaminated for i in range(6)] == [True] * 4 + [False] * 2
    (passage,) = actual[0].passages
    assert (passage.item_id, passage.edits) == (7, 0)
    assert texts[0][passage.start : passage.end].strip(".") == item.strip(".")


def test_short_items_match_verbatim_on_word_boundaries(spark):
    items = make_benchmark(spark, [(1, "What is 7 x 8?"), (2, "Élan")])
    texts = [
        "So: WHAT is 7 x 8, then?",
        "somewhat is 7 x 8",
        "what is 7 x 81",
        "élan",
        "élans",
    ]
    actual = find_passages(
        make_documents(spark, [*texts, "what is 7 x 9"]), items
    ).collect()
    assert sorted(actual) == [(0, 1, 4, 17, 0), (3, 2, 0, 4, 0)]


def test_thirteen_word_overlap_matches_regardless_of_character_length(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(words[i : i + size]) for size in (13, 12) for i in range(28)]
    actual = find_passages(
        make_documents(spark, texts), make_benchmark(spark, [(1, " ".join(words))])
    )
    assert sorted(actual.collect()) == [(i, 1, 0, len(texts[i]), 0) for i in range(28)]


def test_full_item_matches_with_one_word_edit(spark):
    """The item and its corrupted copies are synthetic. The last copy has two words replaced."""
    words = [letter * 9 for letter in "abcdefg"]
    new_word = "z" * 20
    copies = [
        words[:i] + inserted + words[i + num_deleted :]
        for i in range(7)
        for inserted, num_deleted in (([new_word], 1), ([new_word], 0), ([], 1))
    ]
    copies.append([new_word if i in (3, 5) else word for i, word in enumerate(words)])
    docs = make_documents(spark, [" ".join(copy) for copy in copies])
    actual = collect_by_doc_id(
        find_passages(docs, make_benchmark(spark, [(1, " ".join(words))]))
    )
    assert actual.keys() == set(range(21))
    assert actual[9] == (9, 1, 0, 80, 20)


def test_handles_texts_with_many_shared_ngrams(spark):
    items = make_benchmark(spark, [(1, "ab" * 60), (2, "ab" * 20 + "cd" * 30)])
    actual = find_passages(
        make_documents(spark, ["ab" * 6000, "cd" * 20]), items
    ).collect()
    assert actual == [(0, 1, 0, 12000, 0)]


def test_handles_edge_case_rows(spark, odd, odd_rows, nothing):
    duplicate_prefix = prose("twin")[:200]
    long_suffix = prose("long", 150_000)[-100:]
    items = make_benchmark(
        spark,
        [
            (1, duplicate_prefix),
            (1, duplicate_prefix),
            (None, long_suffix),
            (2, None),
            (3, ""),
            (4, "ba"),
        ],
    )
    actual = collect_by_doc_id(flag_contaminated(odd, items))
    assert len(actual) == 9
    leaks = {
        doc_id: [passage.item_id for passage in row.passages]
        for doc_id, row in actual.items()
        if row.passages
    }
    expected = {3: [None], 4: [1], 5: [1]}
    for doc_id, text in dict(odd_rows).items():
        if doc_id is not None and "ba" in normalise_text(text or "").split():
            expected.setdefault(doc_id, []).append(4)
    assert leaks == expected
    assert flag_contaminated(nothing, items).collect() == []
    assert find_passages(odd, make_benchmark(spark, [])).collect() == []


def test_benchmark_leaks_query(spark, shop):
    items = [
        normalise_text(row.text)
        for row in read_corpus_table(spark, shop, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalise_text(row.text)
        for row in read_corpus_table(spark, shop).collect()
    }
    full_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    windows = [item[i : i + 30] for item in items for i in range(0, len(item) - 30, 10)]
    overlap_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(window in text for window in windows)
    }
    actual = collect_by_doc_id(queries.benchmark_leaks(spark, shop))
    assert actual.keys() == texts.keys()
    assert (
        set()
        < full_match_ids
        <= {doc_id for doc_id, row in actual.items() if row.contaminated}
        <= overlap_ids
    )
