"""Business metrics derived from the behaviour summary.

Metrics count summary rows, so a customer with several names or segments counts once for each.
Those that need only order counts and status also accept the dimension, which has the same rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    percentile_approx,
)

from patronage.functions.exact import (
    AMOUNT_SHARE_TYPE,
    percent,
    rounded_mean,
    rounded_ratio,
    total,
)
from patronage.functions.labels import CHURNED, HIGH_VALUE
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import null_safe_join
from patronage.schema import MEAN_DAYS_TYPE, money_type
from patronage.sources.scratch import materialize

_PERCENTILE_ACCURACY = 10_000


def assign_revenue_buckets(summary: DataFrame, buckets: int = 5) -> DataFrame:
    """Assign rows to equal-sized buckets by descending revenue, like a distributed `ntile`.

    Null revenue ranks first, ties are broken by customer id, and larger buckets come first.
    """
    _validate_bucket_count(buckets)
    ranking_input = _materialize_ranking_input(summary)
    row_count = ranking_input.count()
    bucket_size, remainder = divmod(row_count, buckets)
    boundaries = [
        bucket * bucket_size + min(bucket, remainder) for bucket in range(1, buckets)
    ]
    bucket = sum(
        ((col("position") > boundary).cast("int") for boundary in boundaries), lit(1)
    )
    ranked = _rank_by_revenue(ranking_input, row_count)
    return ranked.select("customer_id", "total_revenue", bucket.alias("revenue_bucket"))


def get_top_ltv_customers(summary: DataFrame, buckets: int = 5) -> DataFrame:
    """Return the first revenue bucket, by default the top 20% by lifetime value.

    Approximate percentiles give a range around the revenue cutoff. Rows with lower revenue are
    filtered out early, rows with higher revenue are kept without a shuffle, and only rows within
    the range are ranked. `summary` is scanned twice, so pass a materialized table.
    """
    _validate_bucket_count(buckets)
    sort_key = coalesce(-col("total_revenue").cast("double"), lit(-math.inf))
    probabilities = [
        min(1.0, max(0.0, 1 / buckets + sign * 3 / _PERCENTILE_ACCURACY))
        for sign in (-1, 1)
    ]
    percentiles = percentile_approx(sort_key, probabilities, _PERCENTILE_ACCURACY)
    row_count, bounds = summary.agg(count("*"), percentiles).first()
    lower, upper = bounds or (0, 0)
    candidates = _materialize_ranking_input(summary.filter(sort_key <= upper))
    is_above_range = sort_key < lower
    is_in_range = sort_key.between(lower, upper)
    above_count, in_range_count = candidates.agg(
        count_if(is_above_range), count_if(is_in_range)
    ).first()
    remaining_count = -(-row_count // buckets) - above_count
    top_in_range = _rank_by_revenue(
        candidates.filter(is_in_range), in_range_count
    ).filter(col("position") <= remaining_count)
    top_customers = candidates.filter(is_above_range).union(
        top_in_range.drop("position")
    )
    return top_customers.select(
        "customer_id", "total_revenue", lit(1).alias("revenue_bucket")
    )


def compute_revenue_concentration(summary: DataFrame, buckets: int = 5) -> DataFrame:
    """Compute each revenue bucket's individual and cumulative share of total revenue."""
    per_bucket = (
        assign_revenue_buckets(summary, buckets)
        .groupBy("revenue_bucket")
        .agg(
            count("*").alias("customers"),
            total("total_revenue", money_type(38)).alias("revenue"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per bucket.
    grand_total = F.sum("revenue").over(Window.partitionBy())
    cumulative_revenue = F.sum("revenue").over(Window.orderBy("revenue_bucket"))
    return per_bucket.withColumns(
        {"overall": grand_total, "so_far": cumulative_revenue}
    ).select(
        *per_bucket.columns,
        percent(col("revenue"), col("overall"), AMOUNT_SHARE_TYPE).alias("revenue_pct"),
        percent(col("so_far"), col("overall"), AMOUNT_SHARE_TYPE).alias(
            "cumulative_pct"
        ),
    )


def count_one_time_buyers(summary: DataFrame) -> DataFrame:
    """Count the customers who ordered exactly once."""
    return one_time_buyer_share(summary).select("one_time_customers")


def one_time_buyer_share(summary: DataFrame) -> DataFrame:
    """Compute the count and percentage of customers who ordered exactly once."""
    return _compute_share(
        summary, col("total_orders") == 1, "one_time_customers", "one_time_pct"
    )


def first_purchase_churn(summary: DataFrame) -> DataFrame:
    """Compute the count and percentage of customers who churned after a single order."""
    churned_after_first = (col("total_orders") == 1) & (
        col("customer_status") == CHURNED
    )
    return _compute_share(
        summary, churned_after_first, "churned_after_first", "churned_pct"
    )


def status_distribution(summary: DataFrame) -> DataFrame:
    """Count active and churned customers."""
    return summary.groupBy("customer_status").agg(count("*").alias("customers"))


def compute_purchase_gap_by_value_segment(summary: DataFrame) -> DataFrame:
    """Compute the unweighted mean of customers' average purchase gaps per value segment."""
    avg_gap = rounded_mean("avg_days_between_orders", MEAN_DAYS_TYPE)
    return summary.groupBy("value_segment").agg(avg_gap.alias("avg_purchase_gap"))


def compute_ltv_by_segment(summary: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Compute the mean lifetime value per market segment.

    Each customer is weighted by their summary row count times their dimension row count in the
    segment. Multiplying the counts avoids the fan-out of a many-to-many join.
    """
    variant_counts = dim_customers.groupBy("customer_id", "segment").agg(
        count("*").alias("listings")
    )
    customer_revenue = summary.groupBy("customer_id").agg(
        F.sum("total_revenue").alias("revenue"),
        count("total_revenue").alias("valued_rows"),
    )
    weighted_revenue = F.sum(col("revenue") * col("listings"))
    total_weight = F.sum(col("valued_rows").cast("decimal(19,0)") * col("listings"))
    return (
        null_safe_join(variant_counts, customer_revenue, ["customer_id"])
        .groupBy("segment")
        .agg(
            rounded_ratio(weighted_revenue, total_weight, money_type(30)).alias(
                "avg_ltv"
            )
        )
    )


def get_churned_high_value_customers(summary: DataFrame) -> DataFrame:
    """Return the high-value customers who have churned."""
    return summary.filter(
        (col("value_segment") == HIGH_VALUE) & (col("customer_status") == CHURNED)
    )


def _compute_share(
    summary: DataFrame, condition: Column, count_col: str, share_col: str
) -> DataFrame:
    counts = summary.agg(
        count("*").alias("customers"), count_if(condition).alias(count_col)
    )
    return counts.withColumn(share_col, percent(col(count_col), col("customers")))


def _validate_bucket_count(buckets: int) -> None:
    if buckets < 1:
        raise ValueError(f"buckets must be positive, got {buckets}")


def _materialize_ranking_input(summary: DataFrame) -> DataFrame:
    # A unique tiebreaker lets even a long run of identical rows be split across partitions.
    tiebreaker = monotonically_increasing_id().alias("serial")
    return materialize(summary.select("customer_id", "total_revenue", tiebreaker))


def _rank_by_revenue(df: DataFrame, row_count: int) -> DataFrame:
    return with_row_position(
        df, [-col("total_revenue"), "customer_id", "serial"], count=row_count
    )
