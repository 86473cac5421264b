"""Test sharding: balance, co-location of duplicates, and data movement when rebalancing."""

import zlib
from collections import Counter, defaultdict

import pytest

from patronage.llm import queries
from patronage.llm.corpus import read_corpus_table
from patronage.llm.sharding import SlotMap, balance_shards, shard_manifest, write_shards
from tests.llm.support import collect_by_doc_id, make_documents, prose


def compute_shard_imbalance(rows, num_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(num_shards))
    return (
        (max(shard_sizes.values()) - min(shard_sizes.values()))
        * num_shards
        / shard_sizes.total()
    )


def has_contiguous_positions(rows, column):
    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row[column])
    return all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus: a third of the rows share one text, the rest are duplicate pairs."""
    texts = [
        prose(i // 3, 5 + i // 3 % 40) if i % 3 else prose("hot", 20)
        for i in range(6000)
    ]
    return make_documents(spark, texts)


def test_splits_skewed_group_and_colocates_small_groups(corpus, target):
    rows = collect_by_doc_id(shard_manifest(corpus, balance_shards(corpus, target, 10)))
    assert compute_shard_imbalance(
        rows.values(), 10
    ) <= 0.01 and has_contiguous_positions(rows.values(), "position")
    assert len({rows[i].shard for i in range(0, 6000, 3)}) == 10
    assert sum(rows[i].shard != rows[i + 1].shard for i in range(1, 6000, 3)) <= 1


def test_rebalancing_limits_data_movement_and_retains_old_versions(
    spark, corpus, target
):
    initial = balance_shards(corpus, target, 10)
    assert balance_shards(corpus, target, 10) == initial
    scaled_up = balance_shards(corpus, target, 11)
    before, after = (
        collect_by_doc_id(shard_manifest(corpus, slot_map))
        for slot_map in (initial, scaled_up)
    )
    moved = [row for doc_id, row in after.items() if row.shard != before[doc_id].shard]
    assert sum(row.size for row in moved) <= 1.05 / 11 * sum(
        row.size for row in after.values()
    )
    assert compute_shard_imbalance(after.values(), 11) <= 0.01

    scaled_down = balance_shards(corpus, target, 4)
    assert (
        compute_shard_imbalance(shard_manifest(corpus, scaled_down).collect(), 4)
        <= 0.01
    )
    versions = [SlotMap.load(spark, target, version) for version in (1, 2, 3, None, 4)]
    assert versions == [initial, scaled_up, scaled_down, scaled_down, None]


def test_manifest_and_written_shards_handle_edge_cases(
    spark, odd, odd_rows, nothing, tmp_path
):
    slot_map = balance_shards(odd, f"{tmp_path}/map", 3)
    manifest = shard_manifest(odd, slot_map).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in odd_rows]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter(
        row[:3] for row in manifest
    ) == expected and has_contiguous_positions(manifest, "position")

    write_shards(odd, slot_map, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards").collect()
    assert Counter(row.record for row in written) == Counter(odd.collect())
    assignments = Counter((row.doc_id, row.shard) for row in manifest)
    assert Counter((row.record.doc_id, row.shard) for row in written) == assignments
    assert (
        shard_manifest(
            nothing, balance_shards(nothing, f"{tmp_path}/none", 3)
        ).collect()
        == []
    )


def test_shard_layout_query(spark, shop):
    rows = collect_by_doc_id(queries.shard_layout(spark, shop))
    for doc in read_corpus_table(spark, shop).collect():
        data = doc.text.encode()
        assert rows[doc.doc_id][1:4] == (len(data) + 8, zlib.crc32(data), "bytes")
    assert compute_shard_imbalance(
        rows.values(), 24
    ) <= 0.01 and has_contiguous_positions(rows.values(), "slot")
