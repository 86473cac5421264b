"""Running totals of the order-line feed. Each message is counted once, however late it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.exact import rounded_ratio, total
from patronage.functions.labels import value_segment
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.orders import order_aggregates
from patronage.schema import money_type
from patronage.streaming.outputs import start_upserts
from patronage.streaming.spread import deduplicate_stream

ORDER_TOTALS = "order_totals"
CUSTOMER_SUMMARY = "customer_summary"
DAILY_REVENUE = "daily_revenue"


def start_order_totals(
    feed: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated totals per customer and order in `ORDER_TOTALS`."""
    key_cols = ["customer_id", "order_id"]
    measure_cols = ["sales", "quantity", "discount", "profit"]
    totals = (
        _deduplicate_messages(
            feed.filter(all_not_null("order_id")),
            *key_cols,
            "order_date",
            *measure_cols,
        )
        .groupBy(key_cols)
        .agg(
            F.min("order_date").alias("order_date"),
            *order_aggregates(),
            count("*").alias("line_count"),
        )
    )
    return start_upserts(totals, ORDER_TOTALS, key_cols, target, interval)


def start_daily_revenue(
    feed: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain total and late-arriving revenue per order date and segment in `DAILY_REVENUE`."""
    key_cols = ["order_date", "segment"]
    is_late = datediff("sent_at", "order_date") > 0
    daily_totals = (
        _deduplicate_messages(
            feed.filter(all_not_null("order_date")),
            *key_cols,
            "sent_at",
            "sales",
            "profit",
        )
        .groupBy(key_cols)
        .agg(
            count("*").alias("line_count"),
            total("sales", money_type(20)).alias("revenue"),
            total("profit", money_type(20)).alias("profit"),
            count_if(is_late).alias("late_lines"),
            total(when(is_late, col("sales")), money_type(20)).alias("late_revenue"),
        )
    )
    return start_upserts(daily_totals, DAILY_REVENUE, key_cols, target, interval)


def start_customer_summary(
    feed: DataFrame,
    target: str,
    interval: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Maintain per-customer order count, revenue, dates and value segment in `CUSTOMER_SUMMARY`."""
    revenue = col("total_revenue")
    summary = aggregate_running_customer_totals(feed).select(
        "customer_id",
        "total_orders",
        revenue,
        rounded_ratio(revenue, col("total_orders"), money_type(20)).alias(
            "avg_order_value"
        ),
        "first_order_date",
        "last_order_date",
        value_segment(revenue, limits).alias("value_segment"),
    )
    return start_upserts(summary, CUSTOMER_SUMMARY, ["customer_id"], target, interval)


def aggregate_running_customer_totals(
    feed: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute each customer's exact order count, revenue, and first and last order dates.

    Streaming does not support distinct counts, and a set of order IDs would grow without bound in
    one customer's state. Instead, each line also emits a marker row for its order. A single
    deduplication keeps one line per message and one marker per order, and the markers are counted.

    Args:
        feed: the stream of messages.
        passthrough_cols: additional columns, constant per customer, to include in the result.
    """
    is_marker = col("is_marker")
    lines_and_markers = (
        feed.filter(all_not_null("customer_id", "order_id"))
        .withColumn("is_marker", explode(lit([False, True])))
        .select(
            "customer_id",
            *passthrough_cols,
            when(is_marker, col("order_id")).alias("order_id"),
            *[
                when(~is_marker, col(name)).alias(name)
                for name in ("message_id", "order_date", "sales")
            ],
        )
    )
    return (
        deduplicate_stream(lines_and_markers, ["message_id", "customer_id", "order_id"])
        .groupBy("customer_id", *passthrough_cols)
        .agg(
            count("order_id").alias("total_orders"),
            total("sales", money_type(30)).alias("total_revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _deduplicate_messages(feed: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(feed.select("message_id", *columns), ["message_id"])
