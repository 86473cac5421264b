"""Queries that build the star schema tables from typed order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import customers, dimensions, entities, orders, quality
from patronage.plans import catalog, steps
from patronage.queries.context import (
    DataSource,
    get_layers,
    get_limits,
    load_order_lines,
    open_store,
)
from patronage.sources.scratch import materialize

REPORTING_DATE = date(2025, 1, 31)


def entity_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return distinct order headers with their dates, ship mode and destination."""
    return entities.ORDERS.of(load_order_lines(spark, data))


def entity_customers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per distinct customer ID, name and market segment."""
    return entities.CUSTOMERS.of(load_order_lines(spark, data))


def entity_products(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return one row per distinct product ID, name, category and sub-category."""
    return entities.PRODUCTS.of(load_order_lines(spark, data))


def entity_order_items(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the order, product and four measures of each line, preserving duplicates."""
    return entities.ORDER_ITEMS.of(load_order_lines(spark, data))


def entity_counts(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Write the four entity tables and return their stored row counts."""
    store = open_store(spark, target)
    steps.store_entities(store, load_order_lines(spark, data))
    entity_dfs = {
        entity.name: store.read(table)
        for table, entity in catalog.ENTITY_TABLES.items()
    }
    return quality.count_table_rows_wide(entity_dfs)


def order_level_base(spark: SparkSession, data: DataSource) -> DataFrame:
    """Aggregate revenue, units, discount and profit per customer order.

    The over-counting in the figures of record is preserved.
    """
    return get_layers(spark, data).base


def fact_customer_orders(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Write and validate the customer order fact table, with purchase sequence numbers and gaps."""
    store = open_store(spark, target)
    with store.transaction():
        return steps.store_facts(
            store, store.replace(catalog.BASE, get_layers(spark, data).base)
        )


def dataset_last_date(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest date in the fact table, used as the reference date for churn."""
    return orders.dataset_last_date(load_order_lines(spark, data))


def dim_customers(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Write the customer dimension, with age and status as of the dataset's latest date."""
    layers = get_layers(spark, data)
    store = open_store(spark, target)
    return steps.store_dimension(
        store, layers.customers, layers.lifespans, layers.limits
    )


def dim_customers_as_of(
    spark: SparkSession, data: DataSource, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build the customer dimension, with age and status as of the given date."""
    layers = get_layers(spark, data)
    return customers.dim_customers(
        layers.customers, layers.lifespans, layers.limits, as_of
    )


def customer_behavior_summary(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Write each customer's lifetime value, order value, purchase gap, status and value tier."""
    layers = get_layers(spark, data)
    store = open_store(spark, target)
    return steps.store_summary(store, layers.customers, layers.totals, layers.limits)


def behavior_summary_unrounded(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the behavior summary with both means at six decimal places for downstream use."""
    layers = get_layers(spark, data)
    profiles = customers.with_precise_means(layers.profiles)
    return customers.build_behavior_summary(layers.customers, profiles)


def customer_summary_corrected(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the behavior summary, counting each customer, order and line exactly once."""
    totals = materialize(
        customers.aggregate_deduplicated_totals(load_order_lines(spark, data))
    )
    profiles = customers.build_customer_profiles(totals, get_limits(spark, data))
    return profiles.select(customers.SUMMARY_COLUMNS)


def customer_attribute_history(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the effective-dated history of each customer's name and segment."""
    return dimensions.customer_attribute_history(load_order_lines(spark, data))


def dim_products(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the product dimension: one row per product with revenue, buyers and repeat buyers."""
    return dimensions.dim_products(load_order_lines(spark, data))
