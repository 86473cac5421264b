"""Customer scoring, ranking and segmentation by value. Each customer is counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    lit,
    row_number,
    unix_date,
    when,
)

from patronage.functions.exact import AMOUNT_SHARE_TYPE, percent, rounded_ratio, total
from patronage.functions.labels import (
    ACTIVE,
    HIGH_VALUE,
    churn_date,
    customer_status,
    value_segment,
)
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.customers import with_anchor_date
from patronage.operators.ranks import compute_quantile_cutoffs
from patronage.operators.skew import null_safe_join
from patronage.schema import money_type
from patronage.sources.scratch import materialize

_NEW_CUSTOMER_LABEL = "New"


def overdue_high_value(
    profiles: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return active high-value customers idle for longer than their average gap between orders."""
    idle_days = datediff("anchor", "last_order_date")
    return profiles.filter(
        (col("value_segment") == HIGH_VALUE)
        & (col("customer_status") == ACTIVE)
        & (idle_days > col("avg_days_between_orders"))
    ).select(
        "customer_id",
        "total_revenue",
        "avg_days_between_orders",
        "last_order_date",
        idle_days.alias("idle_days"),
        churn_date("last_order_date", limits).alias("churn_date"),
    )


def rfm_scores(totals: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score recency, frequency and monetary value by quantile, from 1 (worst) to `num_buckets`.

    The exact quantile cutoffs are computed first, so scoring itself needs no shuffle and equal
    values get equal scores.
    """
    customers = totals.filter(
        all_not_null("customer_id", "last_order_date", "total_revenue")
    )
    measures = {
        "recency_score": unix_date("last_order_date"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_revenue"),
    }
    measure_cols = [
        value.cast(money_type(30)).alias(name) for name, value in measures.items()
    ]
    cutoffs = compute_quantile_cutoffs(customers.select(measure_cols), num_buckets)
    return customers.select(
        "customer_id",
        "last_order_date",
        "total_orders",
        "total_revenue",
        *[
            sum(
                ((value > cutoff).cast("int") for cutoff in cutoffs[name]), lit(1)
            ).alias(name)
            for name, value in measures.items()
        ],
    )


def compute_value_tier_migration(
    orders: DataFrame, limits: Limits = DEFAULT_LIMITS, days: int = 365
) -> DataFrame:
    """Summarize customer tier and status transitions over the `days` days up to the anchor date."""
    orders = materialize(orders.select("customer_id", "order_date", "order_revenue"))
    baseline_date = date_sub("anchor", days)
    in_baseline = coalesce(col("order_date") <= baseline_date, lit(False))
    customers = (
        with_anchor_date(orders, "order_date")
        .groupBy("customer_id", "anchor")
        .agg(
            F.sum("order_revenue").alias("revenue"),
            F.max("order_date").alias("last_order"),
            total(when(in_baseline, col("order_revenue")), money_type(30)).alias(
                "old_revenue"
            ),
            F.max(when(in_baseline, col("order_date"))).alias("old_last_order"),
        )
    )

    def default_to_new(label: Column) -> Column:
        return when(all_not_null("old_last_order"), label).otherwise(
            _NEW_CUSTOMER_LABEL
        )

    return customers.groupBy(
        default_to_new(value_segment(col("old_revenue"), limits)).alias("from_tier"),
        default_to_new(customer_status("old_last_order", baseline_date, limits)).alias(
            "from_status"
        ),
        value_segment(col("revenue"), limits).alias("to_tier"),
        customer_status("last_order", "anchor", limits).alias("to_status"),
    ).agg(
        count("*").alias("customers"),
        total(col("revenue") - col("old_revenue"), money_type(30)).alias(
            "added_revenue"
        ),
    )


def top_customers_per_segment(
    customers: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each market segment's `top_n` customers by revenue, with their share of its revenue.

    Spark applies the rank limit before the shuffle, so no task has to receive an entire segment.
    """
    members = _join_segments_to_profiles(customers, profiles).filter(
        all_not_null("total_revenue")
    )
    window = Window.partitionBy("segment").orderBy(desc("total_revenue"), "customer_id")
    top_customers = members.withColumn(
        "segment_rank", row_number().over(window)
    ).filter(col("segment_rank") <= top_n)
    segment_totals = members.groupBy("segment").agg(
        F.sum("total_revenue").alias("of_segment")
    )
    return null_safe_join(top_customers, segment_totals, ["segment"]).select(
        "segment",
        "segment_rank",
        "customer_id",
        "total_revenue",
        "customer_status",
        percent(col("total_revenue"), col("of_segment"), AMOUNT_SHARE_TYPE).alias(
            "revenue_pct"
        ),
    )


def customer_value_cube(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate customer counts and lifetime value by segment, tier and status, with all subtotals.

    A customer can belong to several segments, so cross-segment totals are computed separately.
    Tier and status are additive, so their subtotals are rolled up from the finest grain.
    """
    segment_cols = ["all_segments", "segment"]
    label_cols = ["value_segment", "customer_status"]
    base_cells = (
        _join_segments_to_profiles(customers, profiles)
        .withColumn("all_segments", lit(False))
        .unionByName(
            profiles.withColumn("all_segments", lit(True)), allowMissingColumns=True
        )
        .groupBy(*segment_cols, *label_cols)
        .agg(count("*").alias("customers"), F.sum("total_revenue").alias("revenue"))
    )
    grouping_sets = [
        segment_cols + label_cols,
        *[[*segment_cols, name] for name in label_cols],
        segment_cols,
    ]
    return (
        base_cells.groupingSets(grouping_sets, *segment_cols, *label_cols)
        .agg(
            F.sum("customers").alias("customers"),
            total("revenue", money_type(38)).alias("revenue"),
        )
        .withColumn(
            "avg_ltv", rounded_ratio(col("revenue"), col("customers"), money_type(30))
        )
    )


def detect_profile_changes(
    old_profiles: DataFrame, new_profiles: DataFrame
) -> DataFrame:
    """Return customers in `new_profiles` who are new or whose status or value tier changed."""
    columns_by_suffix = {
        "status": "customer_status",
        "value_segment": "value_segment",
        "revenue": "total_revenue",
    }
    joined = new_profiles.alias("new").join(
        old_profiles.alias("old"), "customer_id", "left"
    )
    same_status = col("old_status").eqNullSafe(col("new_status"))
    same_tier = col("old_value_segment").eqNullSafe(col("new_value_segment"))
    return joined.select(
        "customer_id",
        *[
            col(f"{side}.{column}").alias(f"{side}_{suffix}")
            for suffix, column in columns_by_suffix.items()
            for side in ("old", "new")
        ],
    ).filter(~(same_status & same_tier))


def _join_segments_to_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    return (
        customers.select("customer_id", "segment")
        .distinct()
        .join(profiles, "customer_id")
    )
