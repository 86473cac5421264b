"""Tests that compare sketch estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from patronage.operators import sketches
from patronage.queries import retention, sql, value
from tests.support.compare import run_duckdb_query, to_multiset
from tests.support.tables import day

EXACT_BUYERS_SQL = """
    SELECT period, count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
    FROM (
        SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) period
        FROM order_lines
        WHERE order_date IS NOT NULL
    )
    GROUP BY period
"""


@pytest.mark.parametrize("data", ["messy", "shop", "empty"])
def test_low_cardinality_buyer_estimates_are_exact(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, exact_counts = run_duckdb_query(data_dir, EXACT_BUYERS_SQL)
    assert to_multiset(
        retention.approx_distinct_buyers(spark, data_dir)
    ) == to_multiset(exact_counts)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(300_000, numPartitions=1).select(
        lit(day(0)).alias("order_date"),
        (col("id") % 20_000).cast("string").alias("customer_id"),
        col("id").cast("string").alias("order_id"),
    )
    estimates_df = sketches.estimate_distinct_buyers(lines_df).drop("line_count")
    estimates_with_duplicates_df = sketches.estimate_distinct_buyers(
        lines_df.union(lines_df).repartition(7)
    ).drop("line_count")
    assert to_multiset(estimates_df) == to_multiset(estimates_with_duplicates_df)
    for _, buyer_count, order_count in estimates_df.collect():
        assert (buyer_count, order_count) == pytest.approx((20_000, 300_000), rel=0.03)


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_ltv_percentiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, rows = run_duckdb_query(
        data_dir, f"SELECT total_revenue FROM ({sql.statement('customer_figures')})"
    )
    revenues = sorted(revenue for (revenue,) in rows if revenue is not None)
    estimates = sorted(value.approx_ltv_cutoffs(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [
        (p, len(revenues)) for p in sketches.LTV_PERCENTILES
    ]
    for percentile, count, cutoff in estimates:
        ranks = range(
            bisect_left(revenues, cutoff) + 1, bisect_right(revenues, cutoff) + 1
        )
        assert any(
            abs(rank - percentile * count / 100) <= 0.001 * count + 1 for rank in ranks
        )


def test_empty_input_returns_no_ltv_percentiles(spark, empty):
    assert value.approx_ltv_cutoffs(spark, empty).collect() == []


def test_ltv_percentiles_preserve_decimal_precision_for_large_values(spark):
    large_revenue = Decimal("900600099909939.99")
    totals_df = (
        spark.range(1)
        .select(lit("A"), lit(large_revenue))
        .toDF("customer_id", "total_revenue")
    )
    assert {
        row.ltv_cutoff for row in sketches.estimate_ltv_percentiles(totals_df).collect()
    } == {large_revenue}
