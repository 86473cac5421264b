"""Build the customer dimension and the behaviour summary from customer orders.

Churn is measured against the *anchor date*: the latest date of any order, including guest orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

from patronage.functions.exact import rounded_ratio
from patronage.functions.labels import customer_status, value_segment
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.entities import CUSTOMERS
from patronage.schema import MEAN_DAYS_TYPE, money_type

LIFESPAN_COLUMNS = ["first_order_date", "last_order_date", "total_orders"]
SUMMARY_COLUMNS = [
    "customer_id",
    "total_orders",
    "total_revenue",
    "avg_order_value",
    "avg_days_between_orders",
    "first_order_date",
    "last_order_date",
    "customer_status",
    "value_segment",
]


def aggregate_customer_totals(
    orders: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate the order-level or fact table to one row per customer, plus one for all guests.

    This single partial aggregation feeds both the dimension and the summary, so neither has to
    sort a customer's orders. `extra_aggregates` are computed in the same pass.
    """
    aggregates = _customer_aggregates(
        col("order_date"), col("order_revenue"), count("*")
    )
    return orders.groupBy("customer_id").agg(*aggregates, *extra_aggregates)


def previous_totals_struct() -> Column:
    """Return an aggregate struct of a customer's pre-load totals, or null if they had no orders.

    Requires an order-level table built with the `earlier` predicate.
    """
    order_date = when(col("is_earlier"), col("order_date"))
    order_count = count_if("is_earlier")
    return when(
        order_count > 0,
        struct(*_customer_aggregates(order_date, col("earlier_revenue"), order_count)),
    )


def with_anchor_date(df: DataFrame, date_col: str = "last_order_date") -> DataFrame:
    """Drop guest rows and add `anchor`, the maximum `date_col` over all input rows.

    `df` is scanned twice, so pass a materialized table.
    """
    return df.filter(all_not_null("customer_id")).withColumn(
        "anchor", df.agg(F.max(date_col)).scalar()
    )


def dim_customers(
    customers: DataFrame,
    totals: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    as_of: date | None = None,
) -> DataFrame:
    """Build the customer dimension: one row per name and segment of each customer with an order.

    Age and status are measured against `as_of`, which defaults to the anchor date and does not
    filter orders.
    """
    reference_date = col("anchor") if as_of is None else lit(as_of)
    return customers.join(with_anchor_date(totals), "customer_id").select(
        *CUSTOMERS.columns,
        *LIFESPAN_COLUMNS,
        datediff(reference_date, "first_order_date").alias("customer_age_days"),
        customer_status("last_order_date", reference_date, limits).alias(
            "customer_status"
        ),
    )


def build_customer_profiles(
    totals: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Add the anchor date, averages, status and value segment to each customer's totals."""
    return with_anchor_date(totals).withColumns(
        {
            **_mean_columns(money_type(20), MEAN_DAYS_TYPE),
            "customer_status": customer_status("last_order_date", "anchor", limits),
            "value_segment": value_segment(col("total_revenue"), limits),
        }
    )


def with_precise_means(profiles: DataFrame) -> DataFrame:
    """Recompute average order value and average days between orders to six decimal places."""
    return profiles.withColumns(_mean_columns(DecimalType(24, 6), DecimalType(16, 6)))


def build_behavior_summary(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the behaviour summary, repeating a customer's profile for each dimension row."""
    return customers.join(profiles, "customer_id").select(SUMMARY_COLUMNS)


def build_deduplicated_orders(lines: DataFrame) -> DataFrame:
    """Deduplicate lines and aggregate by customer and order, using the earliest line date."""
    return (
        lines.filter(all_not_null("customer_id", "order_id"))
        .distinct()
        .groupBy("customer_id", "order_id")
        .agg(
            F.min("order_date").alias("order_date"),
            coalesce(F.sum("sales"), lit(0)).alias("order_revenue"),
        )
    )


def aggregate_deduplicated_totals(lines: DataFrame) -> DataFrame:
    """Compute deduplicated customer totals. The guest row holds only the latest line date."""
    latest_date = lines.agg(F.max("order_date").alias("last_order_date"))
    return aggregate_customer_totals(build_deduplicated_orders(lines)).unionByName(
        latest_date, allowMissingColumns=True
    )


def _customer_aggregates(
    order_date: Column, revenue: Column, order_count: Column
) -> list[Column]:
    return [
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
        order_count.alias("total_orders"),
        count(order_date).alias("dated_orders"),
        count(revenue).alias("priced_orders"),
        F.sum(revenue).cast(money_type(30)).alias("total_revenue"),
    ]


def _mean_columns(
    order_value_type: DecimalType, gap_type: DecimalType
) -> dict[str, Column]:
    # The gaps between a customer's dated orders add up to the span from the first to the last.
    span_days = datediff("last_order_date", "first_order_date")
    return {
        "avg_order_value": rounded_ratio(
            col("total_revenue"), col("priced_orders"), order_value_type
        ),
        "avg_days_between_orders": rounded_ratio(
            span_days, col("dated_orders") - 1, gap_type
        ),
    }
