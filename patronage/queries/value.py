"""Customer lifetime value, segmentation and revenue distribution queries."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import accounts, acquisition, insights, segmentation, sketches
from patronage.operators.orders import BASE_INPUT_COLUMNS
from patronage.plans.concurrent import run_concurrently
from patronage.queries.context import (
    DataSource,
    get_layers,
    load_order_lines,
    load_source_table,
)
from patronage.sources.scratch import materialize


def top_ltv_customers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top quintile of customers by lifetime value."""
    revenues = get_layers(spark, data).summary.select("customer_id", "total_revenue")
    return insights.get_top_ltv_customers(materialize(revenues))


def revenue_concentration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the revenue share of each customer quintile."""
    return insights.compute_revenue_concentration(get_layers(spark, data).summary)


def ltv_by_segment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute mean lifetime value per market segment."""
    layers = get_layers(spark, data)
    return insights.compute_ltv_by_segment(layers.summary, layers.dimension)


def purchase_gap_by_value_segment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the mean purchase gap per value tier to compare purchase frequency."""
    return insights.compute_purchase_gap_by_value_segment(
        get_layers(spark, data).summary
    )


def at_risk_high_value(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return high-value customers who have already churned."""
    return insights.get_churned_high_value_customers(get_layers(spark, data).summary)


def overdue_high_value(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return active high-value customers who have exceeded their usual purchase gap."""
    layers = get_layers(spark, data)
    return segmentation.overdue_high_value(layers.profiles, layers.limits)


def rfm_scores(spark: SparkSession, data: DataSource) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and lifetime value."""
    return segmentation.rfm_scores(get_layers(spark, data).totals)


def value_tier_migration(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute customer migration between value tiers and statuses over the last year."""
    layers = get_layers(spark, data)
    return segmentation.compute_value_tier_migration(layers.base, layers.limits)


def top_customers_per_segment(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the top ten customers by value per market segment, with their share of its revenue."""
    layers = get_layers(spark, data)
    return segmentation.top_customers_per_segment(layers.customers, layers.profiles)


def customer_value_cube(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate customer count and lifetime value by segment, tier and status, with subtotals."""
    layers = get_layers(spark, data)
    return segmentation.customer_value_cube(layers.customers, layers.profiles)


def approx_ltv_cutoffs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate lifetime value percentiles to help set the value tier thresholds."""
    return sketches.estimate_ltv_percentiles(get_layers(spark, data).totals)


def first_discount_outcomes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute retention and lifetime value by first-order discount."""
    layers = get_layers(spark, data)
    return acquisition.first_discount_outcomes(layers.base, layers.limits)


def first_order_drivers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute retention and lifetime value by first-order category, shipping and region."""
    layers = get_layers(spark, data)
    return acquisition.compute_retention_by_first_order_attribute(
        layers.lines, layers.base, layers.limits
    )


def summary_change_report(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return customers who are new or whose status or tier changes after applying the feed."""
    old_layers = get_layers(spark, data)
    messages = load_source_table(spark, data, "line_feed").select(
        "message_id", *BASE_INPUT_COLUMNS
    )
    feed_lines = materialize(messages.distinct().drop("message_id"))
    new_layers = old_layers.with_lines(feed_lines)
    old_profiles, new_profiles = run_concurrently(
        spark, lambda: old_layers.profiles, lambda: new_layers.profiles
    )
    return segmentation.detect_profile_changes(old_profiles, new_profiles)


def linked_customer_accounts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Link accounts by buyer so that duplicate accounts are not counted as new customers."""
    return accounts.linked_accounts(load_order_lines(spark, data))
