"""Tests for the table store and scratch folder management."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, inline, lit, struct

from patronage.sources.scratch import (
    materialize,
    release_scratch,
    allocate_scratch_folder,
)
from patronage.sources.store import TableStore
from tests.support.compare import to_multiset


def create_key_value_df(spark, entries):
    rows = [
        struct(lit(key).cast("int").alias("key"), lit(value).alias("value"))
        for key, value in entries.items()
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def test_replace_overwrites_rows_but_retains_old_files(spark, target):
    store = TableStore(spark, target)
    old_df = store.replace("t", create_key_value_df(spark, {1: 1}))
    (old_folder,) = store.folders("t")
    store.replace("t", create_key_value_df(spark, {2: 2}))
    assert TableStore(spark, target).read("t").collect() == [(2, 2)]
    assert old_df.collect() == [(1, 1)]
    assert store.unused_folders() == [old_folder]


def test_failed_transaction_rolls_back_all_changes(spark, target):
    store = TableStore(spark, target)
    store.replace("t", create_key_value_df(spark, {1: 1}))
    with pytest.raises(InterruptedError), store.transaction():
        store.append("t", create_key_value_df(spark, {2: 2}))
        store.replace("u", create_key_value_df(spark, {3: 3}))
        store.set_note("done", True)
        raise InterruptedError
    for reader in (store, TableStore(spark, target)):
        assert (reader.tables, reader.note("done")) == (["t"], None)
        assert reader.read("t").collect() == [(1, 1)]


def test_random_upserts_and_deletes_match_reference_dict(spark, target):
    rng, keys = random.Random(0), [None, *range(12)]
    store, expected = TableStore(spark, target), dict.fromkeys(keys, -1)
    store.replace("t", create_key_value_df(spark, expected))
    for batch_id in range(20):
        entries = dict.fromkeys(rng.sample(keys, 2), batch_id)
        if batch_id % 3:
            store.upsert("t", create_key_value_df(spark, entries), ["key"])
            expected |= entries
        else:
            store.retract("t", create_key_value_df(spark, entries).select("key"))
            expected = {
                key: value for key, value in expected.items() if key not in entries
            }
    assert to_multiset(TableStore(spark, target).read("t")) == to_multiset(
        expected.items()
    )
    assert len(store.folders("t")) < 8

    store.compact()
    (folder,) = store.folders("t")
    assert to_multiset(spark.read.parquet(folder)) == to_multiset(expected.items())


def test_concurrent_writer_is_rejected(spark, target):
    first_writer = TableStore(spark, target)
    second_writer = TableStore(spark, target)
    first_writer.set_note("writer", 1)
    with pytest.raises(FileExistsError):
        second_writer.set_note("writer", 2)
    assert TableStore(spark, target).note("writer") == 1


def test_upsert_rejects_different_merge_key(spark, target):
    store = TableStore(spark, target)
    store.upsert("t", create_key_value_df(spark, {1: 1}), ["key"])
    with pytest.raises(ValueError, match="changed by"):
        store.upsert("t", create_key_value_df(spark, {1: 1}), ["value"])


def test_rekey_preserves_earlier_upserts(spark, target):
    store = TableStore(spark, target)
    store.replace("t", create_key_value_df(spark, {1: 1, 2: 2}))
    store.upsert("t", create_key_value_df(spark, {1: 7}), ["key"])
    store.rekey("t", ["value"])
    store.upsert("t", create_key_value_df(spark, {3: 2}), ["value"])
    assert to_multiset(store.read("t")) == to_multiset([(1, 7), (3, 2)])


def test_materialize_writes_to_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert written_files and all(
        f"/{Path(checkpoint_dir).name}/" in file for file in written_files
    )


def test_release_scratch_deletes_only_current_process_folders(spark):
    scratch_folder = Path(
        materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    ).parent
    unrelated_folder = scratch_folder.with_name("not-ours")
    unrelated_folder.mkdir()
    release_scratch(spark)
    assert unrelated_folder.exists() and not scratch_folder.exists()


def test_scratch_allocation_on_cluster_requires_checkpoint_dir():
    mock_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        allocate_scratch_folder(
            SimpleNamespace(sparkContext=mock_context, conf={}), "rows"
        )
