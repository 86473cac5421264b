"""Test near-duplicate clustering against all-pairs comparison, and check sketch statistics."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import arrays, queries, sketching
from patronage.llm.corpus import read_corpus_table
from patronage.llm.hashing import mix64
from patronage.llm.near_duplicates import SimilaritySettings, near_duplicate_groups
from tests.llm.support import (
    collect_by_doc_id,
    reference_components,
    make_documents,
    prose,
)


def brute_force_clusters(texts, size):
    shingles = {}
    for doc_id, text in texts.items():
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - size + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[i : i + size]) for i in starts}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        if 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]
    roots = reference_components(shingles, edges)
    return {
        doc_id: (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    }


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [
            f"edit{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    num_trials = 200
    num_bins = 64
    num_exclusive = size // 5
    elements = mix64(np.arange(num_trials * size, dtype=np.uint64)).reshape(
        num_trials, size
    )
    sketches_a, sketches_b = (
        sketching.compute_sketches(
            arrays.TextBatch(
                subset.ravel(), np.arange(num_trials + 1) * subset.shape[1]
            ),
            num_bins,
        )
        for subset in (elements[:, num_exclusive:], elements[:, :-num_exclusive])
    )
    assert sketches_a.max() < 2**64 - 1
    agreement = (sketches_a == sketches_b).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.6, abs=0.015)
    assert agreement.std() <= 1.15 * (0.6 * 0.4 / num_bins) ** 0.5


def test_sketch_is_independent_of_other_texts_in_batch():
    def sketch_texts(*texts):
        hashes = sketching.shingle_hashes(
            arrays.as_bytes(pa.array(texts, pa.binary())), 5
        )
        return sketching.compute_sketches(hashes, 40)

    texts = [b"one", prose(1).encode(), b"", b"two words"]
    assert np.array_equal(
        sketch_texts(*texts), np.vstack([sketch_texts(text) for text in texts])
    )


def test_similarity_threshold_case_folding_and_short_texts(spark):
    words = [f"w{i}" for i in range(104)]
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        "A\tb",
        "a b",
        "É",
        "é",
    ]
    actual = collect_by_doc_id(near_duplicate_groups(make_documents(spark, texts)))
    assert [actual[i].component_id for i in range(7)] == [0, 0, 2, 3, 3, 5, 6]
    assert actual == brute_force_clusters(dict(enumerate(texts)), 5)


@pytest.mark.parametrize("bins_per_band", [5, 1])
def test_clusters_variants_edit_chains_and_boilerplate(spark, bins_per_band):
    """With one bin per band, LSH buckets are large and their representatives miss many edges."""
    rng = random.Random(3)
    boilerplate = prose("boilerplate", 80)
    texts = [
        apply_random_edits(prose("family"), rng.randint(0, 7), rng) for _ in range(300)
    ]
    texts += [apply_random_edits(prose("no centre"), 3, rng) for _ in range(100)]
    texts += [f"{boilerplate} {prose(i % 90, 8 + i % 23)}" for i in range(200)]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    rng.shuffle(texts)
    result = near_duplicate_groups(
        make_documents(spark, texts), SimilaritySettings(bins_per_band=bins_per_band)
    )
    assert collect_by_doc_id(result) == brute_force_clusters(dict(enumerate(texts)), 5)


def test_handles_edge_case_rows(odd, odd_rows, nothing):
    actual = collect_by_doc_id(near_duplicate_groups(odd))
    assert actual == brute_force_clusters(
        {doc_id: text for doc_id, text in odd_rows if doc_id is not None}, 5
    )
    assert [doc_id for doc_id, row in actual.items() if not row.kept] == [5]
    assert near_duplicate_groups(nothing).collect() == []


def test_near_duplicates_query(spark, shop):
    texts = {row.doc_id: row.text for row in read_corpus_table(spark, shop).collect()}
    assert collect_by_doc_id(
        queries.near_duplicates(spark, shop)
    ) == brute_force_clusters(texts, 4)
