"""Repeat purchase analysis: funnels, purchase gaps, win-back rates and next-order transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lead,
    lit,
    min_by,
    pmod,
    product,
    sequence,
    struct,
    when,
    xxhash64,
)

from patronage.functions.exact import percent, rounded_mean
from patronage.functions.labels import value_segment
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.activity import aggregate_daily_orders
from patronage.operators.customers import with_anchor_date
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import null_safe_join, get_shuffle_partitions
from patronage.schema import MEAN_DAYS_TYPE, money_type
from patronage.sources.scratch import materialize

GAP_PERCENTILES = (25, 50, 75, 90, 99)
WINBACK_HORIZONS = (30, 90, 180, 365)
_PAIRS_PER_SALT = 50_000


def repeat_purchase_funnel(facts: DataFrame) -> DataFrame:
    """Return customer counts, repeat rate, and average order value and gap per order number.

    A single reseller can make the funnel as large as the input, so this avoids a window. Each fact
    row is counted under its own order number and as a continuation of the previous one.
    """
    is_current = col("steps_back") == 0
    reached = count_if(is_current)
    continued = count_if(~is_current)
    return (
        facts.filter(all_not_null("customer_id"))
        .withColumn("steps_back", explode(lit([0, 1])))
        .withColumn("order_number", col("order_number") - col("steps_back"))
        .filter(col("order_number") > 0)
        .groupBy("order_number")
        .agg(
            reached.alias("customers"),
            continued.alias("continued_customers"),
            percent(continued, reached).alias("continued_pct"),
            rounded_mean(when(is_current, col("order_revenue")), money_type(20)).alias(
                "avg_order_value"
            ),
            rounded_mean(
                when(is_current, col("days_since_last_order")), MEAN_DAYS_TYPE
            ).alias("avg_gap_days"),
        )
    )


def purchase_gap_percentiles(
    orders: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    percentiles: Sequence[int] = GAP_PERCENTILES,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the days between orders, per value tier.

    Gaps are whole days, so percentiles come from a histogram whose size is bounded by the date range.
    """
    lifetime_value = F.sum("revenue").over(Window.partitionBy("customer_id"))
    daily_gaps = array(
        struct("gap", lit(1).alias("times")),
        struct(lit(0).alias("gap"), (col("orders") - 1).alias("times")),
    )
    histogram = (
        aggregate_daily_orders(orders.filter(all_not_null("customer_id")))
        .withColumn("value_segment", value_segment(lifetime_value, limits))
        .filter(all_not_null("order_date"))
        .select("value_segment", inline(daily_gaps))
        .filter(all_not_null("gap") & (col("times") > 0))
        .groupBy("value_segment", "gap")
        .agg(F.sum("times").alias("times"))
    )
    window = Window.partitionBy("value_segment")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("times").over(window.orderBy("gap")),
            "gap_count": F.sum("times").over(window),
        }
    )
    rank = col("rank")
    gap_count = col("gap_count")
    gap = col("gap")
    return ranked.groupBy("value_segment", "gap_count").agg(
        *[
            F.min(when(rank * 100 >= gap_count * p, gap)).alias(f"p{p}")
            for p in percentiles
        ],
        F.max(gap).alias("max_gap"),
    )


def second_order_survival(orders: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for time to second order.

    Customers without a second dated order are censored at the anchor date.
    """
    customers = materialize(
        aggregate_daily_orders(orders.filter(all_not_null("order_date")))
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            min_by("orders", "order_date").alias("first_day_orders"),
            min_by("gap", when(all_not_null("gap"), col("order_date"))).alias(
                "first_gap"
            ),
        )
    )
    days_to_reorder = when(col("first_day_orders") > 1, 0).otherwise(col("first_gap"))
    durations = (
        with_anchor_date(customers)
        .withColumn(
            "duration_days",
            coalesce(days_to_reorder, datediff("anchor", "last_order_date")),
        )
        .groupBy("duration_days")
        .agg(
            count(days_to_reorder).alias("reordered"),
            count_if(days_to_reorder.isNull()).alias("censored"),
        )
    )
    # These unpartitioned windows only process one row per distinct duration in days.
    customer_count = col("reordered") + col("censored")
    at_risk = F.sum(customer_count).over(Window.orderBy(desc("duration_days")))
    conditional_survival = 1 - col("reordered") / col("at_risk")
    return durations.select(
        "duration_days", at_risk.alias("at_risk"), "reordered", "censored"
    ).withColumn(
        "survival", product(conditional_survival).over(Window.orderBy("duration_days"))
    )


def winback_rate_by_tier(
    orders: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    horizons: Sequence[int] = WINBACK_HORIZONS,
) -> DataFrame:
    """Compute the win-back rate for each horizon in days, by value tier at the time of churn.

    A churn event counts toward a horizon only if the data covers that entire horizon, so recent
    churn does not bias the rate downward. A customer is counted once per churn event.
    """
    window = Window.partitionBy("customer_id").orderBy("order_date")
    days_churned = (
        datediff(lead("order_date").over(window), "order_date") - limits.churn_days
    )
    inactive_periods = materialize(
        aggregate_daily_orders(orders.filter(all_not_null("order_date")))
        .select(
            "customer_id",
            "order_date",
            value_segment(F.sum("revenue").over(window), limits).alias("value_segment"),
            days_churned.alias("days_churned"),
        )
        .filter(~all_not_null("days_churned") | (col("days_churned") > 0))
    )
    horizon = col("within_days")
    churn_count = count("*")
    winback_count = count_if(col("days_churned") <= horizon)
    return (
        with_anchor_date(inactive_periods, "order_date")
        .withColumn("within_days", explode(lit(list(horizons))))
        .filter(datediff("anchor", "order_date") >= horizon + limits.churn_days)
        .groupBy("value_segment", horizon)
        .agg(
            churn_count.alias("lapses"),
            winback_count.alias("returns"),
            percent(winback_count, churn_count).alias("return_pct"),
        )
    )


def count_next_order_transitions(lines: DataFrame) -> DataFrame:
    """Count sub-category transitions between each customer's consecutive orders.

    Orders with many sub-categories produce many pairs, so the join is salted in proportion to the
    pair count.
    """
    order_key = ["customer_id", "order_id"]
    purchases = materialize(
        lines.filter(all_not_null(*order_key, "order_date", "sub_category"))
        .groupBy(*order_key, "sub_category")
        .agg(F.min("order_date").alias("order_date"))
    )
    orders = materialize(
        purchases.groupBy(order_key).agg(
            F.min("order_date").alias("day"), count("*").alias("width")
        )
    )
    numbered = with_row_position(
        orders, ["day", "order_id"], order_key[0], previous=["order_id", "width"]
    )
    num_salts = ceil(col("width") * col("previous_width") / _PAIRS_PER_SALT).alias(
        "salts"
    )
    order_pairs = materialize(
        numbered.select(*order_key, "previous_order_id", num_salts).filter(
            all_not_null("salts")
        )
    )

    from_purchases = purchases.toDF(
        "customer_id", "previous_order_id", "from_sub_category", "order_date"
    )
    sources = materialize(
        null_safe_join(
            order_pairs, from_purchases, ["customer_id", "previous_order_id"]
        )
    )
    salted_sources = sources.withColumn(
        "salt", pmod(xxhash64("from_sub_category"), "salts")
    )
    exploded_salt = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    to_purchases = purchases.withColumnRenamed("sub_category", "to_sub_category")
    targets = null_safe_join(order_pairs, to_purchases, order_key).select(
        *order_key, exploded_salt, "to_sub_category"
    )
    transitions = (
        salted_sources.repartition(get_shuffle_partitions(lines), *order_key, "salt")
        .join(targets.hint("merge"), [*order_key, "salt"])
        .groupBy("from_sub_category", "to_sub_category")
        .agg(
            count("*").alias("step_count"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    source_counts = sources.groupBy("from_sub_category").count()
    return null_safe_join(transitions, source_counts, ["from_sub_category"]).select(
        *transitions.columns, percent(col("step_count"), col("count")).alias("step_pct")
    )
