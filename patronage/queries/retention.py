"""Customer retention, churn and win-back queries."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import (
    activity,
    baskets,
    cohorts,
    insights,
    repurchase,
    sketches,
)
from patronage.queries.context import DataSource, get_layers, load_order_lines


def status_distribution(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count active and churned customers."""
    return insights.status_distribution(get_layers(spark, data).dimension_alone)


def one_time_buyers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count customers with exactly one order."""
    return insights.count_one_time_buyers(get_layers(spark, data).dimension_alone)


def one_time_buyer_share(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the percentage of customers with exactly one order."""
    return insights.one_time_buyer_share(get_layers(spark, data).dimension_alone)


def first_purchase_churn(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the percentage of customers who churned after a single order."""
    return insights.first_purchase_churn(get_layers(spark, data).dimension_alone)


def cohort_retention(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the share of each monthly cohort that orders again in each subsequent month."""
    return cohorts.cohort_retention(get_layers(spark, data).base)


def cohort_ltv_curve(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute cumulative lifetime value per customer by cohort and month."""
    return cohorts.cohort_ltv_curve(get_layers(spark, data).base)


def new_vs_repeat_revenue(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute monthly revenue, discounts and profit for first, repeat and guest orders."""
    return cohorts.new_vs_repeat_revenue(get_layers(spark, data).base)


def monthly_lifecycle_flows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count new, retained, reactivated and churned customers per month."""
    layers = get_layers(spark, data)
    return activity.monthly_lifecycle_flows(layers.lines, layers.limits)


def daily_active_customers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute exact daily counts of buyers, active and churned customers over the full history."""
    layers = get_layers(spark, data)
    return activity.daily_active_customers(layers.lines, layers.limits)


def approx_distinct_buyers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate distinct buyer and order counts per month, per year and overall."""
    return sketches.estimate_distinct_buyers(load_order_lines(spark, data))


def customer_activity_spells(spark: SparkSession, data: DataSource) -> DataFrame:
    """Sessionize each customer's orders, splitting on gaps longer than the churn threshold."""
    layers = get_layers(spark, data)
    return activity.sessionize_orders(layers.base, layers.limits)


def churn_window_sensitivity(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compare six churn thresholds, including the customers each would flag prematurely."""
    return activity.churn_window_sensitivity(get_layers(spark, data).base)


def repeat_purchase_funnel(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count customers converting from each purchase to the next, with order value and gap."""
    return repurchase.repeat_purchase_funnel(get_layers(spark, data).facts)


def purchase_gap_percentiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute exact percentiles of days between orders per value tier.

    Percentiles show the spread that a mean alone would hide.
    """
    layers = get_layers(spark, data)
    return repurchase.purchase_gap_percentiles(layers.base, layers.limits)


def second_order_survival(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the survival curve for time to second order, accounting for right-censoring."""
    return repurchase.second_order_survival(get_layers(spark, data).base)


def winback_rate_by_tier(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the win-back rate of churned customers per tier, as a baseline for campaigns."""
    layers = get_layers(spark, data)
    return repurchase.winback_rate_by_tier(layers.base, layers.limits)


def next_order_transitions(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count sub-category transitions between customers' consecutive orders."""
    return repurchase.count_next_order_transitions(load_order_lines(spark, data))


def frequent_product_sets(spark: SparkSession, data: DataSource) -> DataFrame:
    """Mine all frequent product itemsets from orders, for bundles and win-back offers."""
    return baskets.mine_frequent_itemsets(load_order_lines(spark, data))
