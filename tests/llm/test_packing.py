"""Test sequence packing: hand-computed bins, round-trip decoding, and token counts."""

import random
from collections import defaultdict

import pytest
import tiktoken

from patronage.llm import queries
from patronage.llm.corpus import read_corpus_table
from patronage.llm.packing import (
    pack_best_fit,
    fill_sequences,
    plan_sequences,
    estimate_sequence_costs,
)
from patronage.llm.tokens import SPLIT_PATTERN, count_tokens, encode, read_vocabulary
from tests.llm.support import make_documents, prose, table


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )


def validate_plan_and_get_utilization(plan, lengths, capacities):
    """Assert that a plan packs every token exactly once, and return its capacity utilization."""
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in plan.collect():
        by_document[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
        by_sequence[chunk.sequence_id, chunk.capacity].append(
            (chunk.offset, chunk.n_tokens)
        )
    max_capacity = max(capacities)
    assert {doc_id: sorted(chunks) for doc_id, chunks in by_document.items()} == {
        doc_id: [
            (start, min(max_capacity, size - start))
            for start in range(0, size, max_capacity)
        ]
        for doc_id, size in lengths.items()
    }
    assert len({sequence_id for sequence_id, _ in by_sequence}) == len(by_sequence)
    for (_, capacity), chunks in by_sequence.items():
        used_tokens = 0
        for offset, size in sorted(chunks):
            assert offset == used_tokens
            used_tokens += size
        assert capacity == min(
            candidate for candidate in capacities if candidate >= used_tokens
        )
    return sum(lengths.values()) / sum(capacity for _, capacity in by_sequence)


def test_best_fit_picks_tightest_bin_opens_cheapest_and_downsizes():
    costs = {4: 6, 10: 10, 16: 24}
    assert pack_best_fit([13, 8, 5, 3, 2], costs) == (
        [0, 1, 2, 0, 1],
        [0, 0, 0, 13, 8],
        [16, 10, 10],
    )
    assert pack_best_fit([9, 3], costs) == ([0, 1], [0, 0], [10, 4])
    assert pack_best_fit([6, 6, 6], {6: 9, 10: 10}) == ([0, 1, 2], [0, 0, 0], [6, 6, 6])


def test_multi_group_plan_with_ties_is_efficient_and_deterministic(spark):
    rng = random.Random(1)
    lengths = {
        i: int(rng.lognormvariate(6, 1.3)) + 1 if i % 3 else 700 for i in range(3000)
    }
    invalid_rows = [(None, 5), (-1, None), (-2, 0)]
    lengths_df = table(
        spark, [*lengths.items(), *invalid_rows], doc_id="int64", n_tokens="int64"
    )
    plan = plan_sequences(lengths_df, group_size=500)
    assert (
        validate_plan_and_get_utilization(plan, lengths, estimate_sequence_costs())
        > 0.97
    )
    assert set(plan.collect()) == set(
        plan_sequences(lengths_df.repartition(5), None, 500).collect()
    )


def test_token_counts_match_full_text_encoding(spark, vocabulary, encoding):
    rng = random.Random(2)
    parts = [*"  \n\t\xa0 \x85\x1cé字!", "  ", "'s", "the", "12"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)]
    counts = dict(count_tokens(make_documents(spark, texts), vocabulary).collect())
    assert counts == {
        i: len(encoding.encode_ordinary(text)) + 1 for i, text in enumerate(texts)
    }


def test_packed_sequences_decode_to_original_texts(spark, vocabulary, encoding):
    texts = [prose(i, i * 3) for i in range(30)] + ["<|endoftext|> 😀"]
    docs = make_documents(spark, texts)
    plan = plan_sequences(
        count_tokens(docs, vocabulary), estimate_sequence_costs([16, 64])
    )
    packed_rows = fill_sequences(plan, encode(docs, vocabulary)).collect()
    assert all(len(row.tokens) == row.capacity for row in packed_rows)
    sequences = {row.sequence_id: row.tokens for row in packed_rows}
    tokens = defaultdict(list)
    for chunk in sorted(plan.collect()):
        tokens[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.n_tokens
        ]
    assert [encoding.decode(tokens[i][:-1]) for i in range(len(texts))] == texts


def test_handles_edge_case_and_empty_input(
    odd, odd_rows, nothing, vocabulary, encoding
):
    texts = {doc_id: text or "" for doc_id, text in odd_rows if doc_id is not None}
    lengths = {
        doc_id: len(encoding.encode_ordinary(text)) + 1
        for doc_id, text in texts.items()
    }
    validate_plan_and_get_utilization(
        plan_sequences(count_tokens(odd, vocabulary)),
        lengths,
        estimate_sequence_costs(),
    )
    assert plan_sequences(count_tokens(nothing, vocabulary)).collect() == []


def test_packed_sequences_query(spark, shop, encoding):
    rows = read_corpus_table(spark, shop).collect()
    lengths = {row.doc_id: len(encoding.encode_ordinary(row.text)) + 1 for row in rows}
    assert (
        validate_plan_and_get_utilization(
            queries.packed_sequences(spark, shop), lengths, estimate_sequence_costs()
        )
        > 0.99
    )
