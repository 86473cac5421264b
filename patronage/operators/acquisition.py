"""Customer retention and lifetime value by first-order characteristics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)

from patronage.functions.exact import rounded_mean
from patronage.functions.labels import CHURNED
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.customers import (
    build_customer_profiles,
    aggregate_customer_totals,
)
from patronage.operators.orders import order_sort_key
from patronage.schema import money_type
from patronage.sources.scratch import materialize

FIRST_ORDER_ATTRIBUTES = ("category", "ship_mode", "region")


def first_discount_outcomes(
    orders: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute retention and lifetime value by first-order discount, in 10% bands."""
    revenue = col("order_revenue")
    clamped_discount = least(greatest("discount_amount", lit(0)), revenue)
    band_index = call_function("div", clamped_discount * 10, revenue)
    band = when((revenue > 0) & all_not_null("discount_amount"), band_index * 10).cast(
        "int"
    )
    return (
        _build_profiles_with_first_order(orders, limits)
        .groupBy(band.alias("discount_band"))
        .agg(*_retention_aggregates())
    )


def compute_retention_by_first_order_attribute(
    lines: DataFrame,
    orders: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    attributes: Sequence[str] = FIRST_ORDER_ATTRIBUTES,
) -> DataFrame:
    """Compute retention and lifetime value for each attribute value on the first order."""
    profiles = _build_profiles_with_first_order(orders, limits)
    id_cols = ["customer_id", "total_orders", "customer_status", "total_revenue"]
    return (
        lines.select("customer_id", "order_id", *attributes)
        .join(profiles, ["customer_id", "order_id"])
        .unpivot(id_cols, list(attributes), "attribute_name", "attribute_value")
        .distinct()
        .groupBy("attribute_name", "attribute_value")
        .agg(*_retention_aggregates())
    )


def _build_profiles_with_first_order(orders: DataFrame, limits: Limits) -> DataFrame:
    first_order = F.min(struct(*order_sort_key(), "order_revenue", "discount_amount"))
    totals = materialize(
        aggregate_customer_totals(orders, first_order.alias("first_order"))
    )
    return build_customer_profiles(totals, limits).select("*", "first_order.*")


def _retention_aggregates() -> list[Column]:
    return [
        count("*").alias("customers"),
        count_if(col("total_orders") > 1).alias("repeat_customers"),
        count_if(col("customer_status") == CHURNED).alias("churned_customers"),
        rounded_mean("total_revenue", money_type(30)).alias("avg_ltv"),
    ]
