"""Tests for the Bloom filter that prunes rows before a shuffle join."""

from pyspark.sql.functions import col, lit, nullif

from patronage.operators import sieve
from patronage.sources.store import TableStore
from tests.support.compare import to_multiset


def create_keys_df(spark, step=1):
    return spark.range(0, 3000, step).select(nullif("id", lit(0)).alias("key"))


def test_bloom_filter_matches_null_keys_and_narrower_key_types(spark):
    df = create_keys_df(spark)
    keys_df = create_keys_df(spark, 10).select(col("key").cast("int"))
    assert to_multiset(sieve.apply_bloom_filter(df, keys_df)) == to_multiset(keys_df)


def test_reads_are_exact_when_bloom_filter_is_saturated(spark, target, monkeypatch):
    monkeypatch.setattr(sieve, "_BLOCKS", 1)
    store = TableStore(spark, target)
    store.replace("t", create_keys_df(spark).union(create_keys_df(spark)))
    store.retract("t", create_keys_df(spark, 2))
    assert to_multiset(store.read("t")) == to_multiset(
        [(key,) for key in range(1, 3000, 2)] * 2
    )
    matched_df = store.read_matching("t", create_keys_df(spark, 3))
    assert to_multiset(matched_df) == to_multiset(
        [(key,) for key in range(3, 3000, 6)] * 2
    )
