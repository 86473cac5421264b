"""Customer activity over time, based on applying the churn rule to the full history.

Each report first aggregates to one row per customer and day or month. This bounds each customer's
window partition by the date range, regardless of how many order lines they have.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from patronage.functions.exact import total
from patronage.functions.labels import churn_date, is_active
from patronage.functions.months import month_index, month_start
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.customers import with_anchor_date
from patronage.operators.reshape import fill_missing_periods
from patronage.schema import money_type
from patronage.sources.scratch import materialize

CANDIDATE_CHURN_DAYS = (30, 60, 90, 120, 180, 365)


def filter_valid_purchases(df: DataFrame) -> DataFrame:
    """Keep lines or orders with a non-null customer and order date."""
    return df.filter(all_not_null("customer_id", "order_date"))


def aggregate_daily_orders(orders: DataFrame) -> DataFrame:
    """Aggregate to one row per customer and order date, including guest and undated orders.

    `orders` and `revenue` are daily totals. `gap` is the days since the previous order date and
    applies to the day's first order; any further orders that day have a gap of zero.
    """
    previous_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        orders.groupBy("customer_id", "order_date")
        .agg(count("*").alias("orders"), F.sum("order_revenue").alias("revenue"))
        .withColumn("gap", datediff("order_date", previous_date))
    )


def daily_active_customers(
    lines: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count buyers, active and churned customers for each day from the first purchase to the last.

    Status changes are counted per day and accumulated as running totals, which avoids exploding
    each customer into one row per calendar day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    day = col("day")
    daily_changes = (
        filter_valid_purchases(lines)
        .select("customer_id", unix_date("order_date").alias("day"))
        .distinct()
        .select(
            day,
            (day - lag(day).over(customer_window)).alias("idle_before"),
            (lead(day).over(customer_window) - day).alias("idle_after"),
        )
        .groupBy(day)
        .agg(
            count("*").alias("buyers"),
            count_if(~all_not_null("idle_before")).alias("new"),
            count_if(col("idle_before") <= limits.churn_days).alias("were_active"),
            count_if(col("idle_after") <= limits.churn_days).alias("stay_active"),
        )
    )
    cumulative_window = Window.orderBy(day)
    expired_window = cumulative_window.rangeBetween(
        Window.unboundedPreceding, -limits.churn_days - 1
    )
    activations = F.sum(col("buyers") - col("were_active")).over(cumulative_window)
    churn_events = F.sum(col("buyers") - col("stay_active")).over(expired_window)
    active = activations - coalesce(churn_events, lit(0))
    return fill_missing_periods(daily_changes, "day").select(
        date_from_unix_date(day).alias("as_of_date"),
        "buyers",
        active.alias("active_customers"),
        (F.sum("new").over(cumulative_window) - active).alias("churned_customers"),
    )


def monthly_lifecycle_flows(
    lines: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Count new, retained, reactivated and lost customers per month.

    Status is evaluated at each month end, or on the latest date for the final month.
    """
    if limits.churn_days < 30:
        raise ValueError("monthly flows need a churn limit of at least 30 days")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    churn_month = month_index(churn_date("last_day", limits))
    flows_by_last_day = (
        filter_valid_purchases(lines)
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.max("order_date").alias("last_day"))
        .select(
            "last_day",
            lag(month).over(customer_window).isNull().alias("new"),
            (lag(churn_month).over(customer_window) < month).alias("reactivated"),
            coalesce(lead(month).over(customer_window) > churn_month, lit(True)).alias(
                "lost"
            ),
        )
        .groupBy("last_day")
        .agg(*[count_if(flow).alias(flow) for flow in ("new", "reactivated", "lost")])
        .withColumn("latest", F.max("last_day").over(Window.partitionBy()))
    )
    # Each purchase day emits two events: one on that day and one when its buyers would churn.
    event_dates = explode(array("last_day", churn_date("last_day", limits)))
    is_purchase_day = col("day") == col("last_day")
    monthly_flows = (
        flows_by_last_day.withColumn("day", event_dates)
        .filter(col("day") <= col("latest"))
        .groupBy(month_index("day").alias("month"))
        .agg(
            F.sum(when(is_purchase_day, col("new")).otherwise(0)).alias("new"),
            F.sum(when(is_purchase_day, col("reactivated")).otherwise(0)).alias(
                "reactivated"
            ),
            F.sum(when(is_purchase_day, 0).otherwise(col("lost"))).alias("lost"),
        )
    )
    cumulative_window = Window.orderBy(month)
    activations = col("new") + col("reactivated")
    active = F.sum(activations - col("lost")).over(cumulative_window)
    return fill_missing_periods(monthly_flows, "month").select(
        month_start(month).alias("month_start"),
        col("new").alias("new_customers"),
        (active - activations).alias("retained_customers"),
        col("reactivated").alias("reactivated_customers"),
        col("lost").alias("lost_customers"),
        active.alias("active_customers"),
        (F.sum("new").over(cumulative_window) - active).alias("churned_customers"),
    )


def sessionize_orders(orders: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Split each customer's dated orders into sessions at gaps above the churn threshold."""
    churn_gap = when(col("gap") > limits.churn_days, col("gap"))
    session_index = count(churn_gap).over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    sessions = materialize(
        aggregate_daily_orders(orders.filter(all_not_null("order_date")))
        .withColumn("spell_no", (session_index + 1).cast("int"))
        .groupBy("customer_id", "spell_no")
        .agg(
            F.min("order_date").alias("start_date"),
            F.max("order_date").alias("end_date"),
            F.sum("orders").alias("order_count"),
            total("revenue", money_type(30)).alias("revenue"),
            F.max(churn_gap).alias("idle_days_before"),
        )
    )
    is_open = is_active("end_date", "anchor", limits.churn_days)
    return with_anchor_date(sessions, "end_date").select(
        *sessions.columns, is_open.alias("is_open")
    )


def churn_window_sensitivity(
    orders: DataFrame, thresholds: Sequence[int] = CANDIDATE_CHURN_DAYS
) -> DataFrame:
    """Summarise current churn and past reactivations for each candidate churn threshold."""
    customers = materialize(
        aggregate_daily_orders(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.sum("revenue").alias("revenue"),
            F.max("gap").alias("longest_gap"),
        )
    )
    metrics = []
    for churn_days in thresholds:
        active = is_active("last_order_date", "anchor", churn_days)
        metrics.append(
            struct(
                lit(churn_days).alias("churn_days"),
                count_if(active).alias("active_customers"),
                count_if(~active).alias("churned_customers"),
                total(when(~active, col("revenue")), money_type(30)).alias(
                    "churned_revenue"
                ),
                count_if(col("longest_gap") > churn_days).alias("returned_customers"),
            )
        )
    return (
        with_anchor_date(customers)
        .agg(array(*metrics).alias("rows"))
        .select(inline("rows"))
    )
