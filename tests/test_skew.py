"""Tests that skew-aware operators match their standard equivalents and distribute work across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    explode,
    lag,
    lit,
    ntile,
    nullif,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from patronage.operators import orders
from patronage.operators.components import connected_components
from patronage.operators.insights import assign_revenue_buckets, get_top_ltv_customers
from patronage.operators.ranks import with_mean_ranks
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import hot_keys, null_safe_join
from patronage.sources.scratch import materialize
from patronage.sources.tables import read_lines
from tests.support.compare import assert_matches_sql, to_multiset
from tests.support.tables import create_source_df, make_order_line

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and another third have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, "hot").when(
        row_id % 3 == 1, (row_id % 900).cast("string")
    )
    value = when(row_id % 7 != 0, row_id % 50)
    df = spark.range(NUM_ROWS, numPartitions=8)
    return materialize(
        df.withColumns({"key": key, "value": value, "weight": row_id % 4})
    )


def largest_task_share(df):
    partition_sizes = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max("position")).collect()
    )
    return max(size for _, size, _ in partition_sizes) / NUM_ROWS


@pytest.mark.parametrize("per", ["key", None])
@pytest.mark.parametrize("weight", ["weight", None])
def test_row_position_matches_window_functions(skewed, per, weight):
    window = Window.partitionBy([per] if per else []).orderBy("value", "id")
    position = F.sum(weight).over(window) if weight else row_number().over(window)
    expected_df = skewed.select(
        "*", position, lag("value").over(window), lag("id").over(window)
    )
    assert to_multiset(
        with_row_position(skewed, ["value", "id"], per, weight, ["value", "id"])
    ) == to_multiset(expected_df)


def test_row_position_distributes_hot_keys_across_tasks(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert largest_task_share(with_row_position(skewed, ["id"], "key")) < 0.25


def test_row_position_with_many_shuffle_partitions(spark, settings):
    df = materialize(spark.range(600_000))
    settings({"spark.sql.shuffle.partitions": "2500"})
    assert with_row_position(df, ["id"]).filter("position != id + 1").count() == 0


def test_null_safe_join_triggers_aqe_skew_join(skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == NUM_ROWS
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_returns_only_skewed_keys(skewed):
    assert set(hot_keys(skewed, "key")) == {"hot", None}
    assert hot_keys(skewed, "id") == []
    assert hot_keys(skewed.limit(0), "key") == []


def test_skewed_order_plan_matches_reference_totals(spark, messy, monkeypatch):
    monkeypatch.setattr(
        orders, "hot_keys", lambda df, key: ["", *[f"O{n}" for n in range(200)]]
    )
    assert_matches_sql(
        orders.order_level_base(read_lines(spark, messy)), messy, "order_level_base"
    )


def test_duplicate_lines_do_not_cause_join_explosion(spark):
    num_copies = 200_000
    duplicates_df = create_source_df(
        spark, [make_order_line("A", "O1", 0, "1.00")]
    ).withColumn("copy", explode(sequence(lit(1), lit(num_copies))))
    (order,) = orders.order_level_base(duplicates_df).collect()
    assert order.order_revenue == num_copies * num_copies


@pytest.mark.parametrize(
    ("rows", "buckets"), [(0, 5), (3, 5), (6, 5), (2003, 7), (40, 1)]
)
def test_revenue_buckets_match_ntile(spark, rows, buckets):
    summary_df = spark.range(rows).select(
        (col("id") % 3).cast("string").alias("customer_id"),
        nullif(col("id") % 4, lit(2)).cast("decimal(30,2)").alias("total_revenue"),
    )
    window = Window.orderBy(desc_nulls_first("total_revenue"), "customer_id")
    expected = summary_df.select("*", ntile(buckets).over(window)).collect()
    assert to_multiset(assign_revenue_buckets(summary_df, buckets)) == to_multiset(
        expected
    )
    assert to_multiset(get_top_ltv_customers(summary_df, buckets)) == to_multiset(
        row for row in expected if row[2] == 1
    )


def test_top_quintile_is_exact_beyond_sketch_capacity(spark):
    summary_df = spark.range(200_003).selectExpr(
        "string(id) customer_id", "decimal(id) total_revenue"
    )
    top_quintile_stats = (
        get_top_ltv_customers(summary_df)
        .agg(count("*"), F.min("total_revenue"))
        .first()
    )
    assert top_quintile_stats == (40_001, 160_002)


def test_tied_values_get_mean_rank(spark):
    scores_df = spark.createDataFrame([5, 1, 5, 9, 5, 1], "int").toDF("score")
    assert to_multiset(with_mean_ranks(scores_df, ["score"])) == {
        (1, 1.5): 2,
        (5, 4.0): 3,
        (9, 6.0): 1,
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 900)],
        (7000, 7000),
    ]
    roots_df = connected_components(
        spark.createDataFrame(edges + edges[:5], "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 200)]
    expected += [(node, 500) for node in (*range(501, 900), 999)]
    assert sorted(roots_df.collect()) == expected
