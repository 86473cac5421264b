"""Test SimHash against a per-bit reference, and neighbour search against all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql.functions import xxhash64

from patronage.llm.fingerprints import cluster_by_fingerprint, find_neighbours, simhash
from tests.llm.support import (
    collect_by_doc_id,
    reference_components,
    make_documents,
    prose,
    table,
)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_simhash_bits_match_weighted_majority(spark):
    texts = [prose(1), "Tie it", "Über-größe 12 über EXTRAORDINARILY", "..."]
    word_sets = [set(re.findall(r"[^\W_]+", text.lower())) for text in texts]
    vocab_df = table(
        spark, [(word,) for word in set().union(*word_sets)], word="string"
    )
    hashes = dict(vocab_df.select("word", xxhash64("word")).collect())

    def weighted_sum(words, bit):
        return sum(
            min(len(word), 12) * (1 if hashes[word] >> bit & 1 else -1)
            for word in words
        )

    expected = [
        to_signed_int64(sum((weighted_sum(words, bit) > 0) << bit for bit in range(64)))
        for words in word_sets
    ]
    assert dict(simhash(make_documents(spark, texts)).collect()) == dict(
        enumerate(expected)
    )


@pytest.mark.parametrize("radius, cell_size", [(3, 256), (3, 5), (1, 256), (5, 40)])
def test_finds_all_neighbours_within_hamming_radius(spark, radius, cell_size):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(600)
    ]
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    expected = {
        a: sorted({b for b in fingerprints if 0 < hamming_distance(a, b) <= radius})
        for a in fingerprints
    }
    df = table(
        spark, [(value,) for value in [*fingerprints, None]], fingerprint="int64"
    )
    actual = dict(find_neighbours(df, radius, cell_size).collect())
    assert actual == {
        value: neighbours for value, neighbours in expected.items() if neighbours
    }


def test_clusters_only_near_duplicates(spark):
    texts = [f"{prose(i % 10, 800)} addition{i}" for i in range(40)]
    rows = collect_by_doc_id(cluster_by_fingerprint(make_documents(spark, texts)))
    pairs = combinations(rows, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(rows[a].fingerprint, rows[b].fingerprint) <= 3
    ]
    assert {
        doc_id: row.class_id for doc_id, row in rows.items()
    } == reference_components(rows, edges)
    assert all(row.class_id % 10 == doc_id % 10 for doc_id, row in rows.items())
    assert len({row.class_id for row in rows.values()}) <= 12


def test_handles_edge_case_rows(spark, odd, nothing):
    fingerprints = dict(simhash(odd).collect())
    assert (
        len(fingerprints) == 10
        and fingerprints[0] == fingerprints[1] == fingerprints[2] == 0
    )
    assert (
        fingerprints[6]
        == simhash(make_documents(spark, [prose("repeated")])).first().fingerprint
    )
    clusters = {
        doc_id: row.class_id
        for doc_id, row in collect_by_doc_id(cluster_by_fingerprint(odd)).items()
    }
    assert clusters == {
        0: 0,
        1: 0,
        2: 0,
        3: 3,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        -(2**63): -(2**63),
    }
    assert cluster_by_fingerprint(nothing).collect() == []
