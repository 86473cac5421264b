"""Data quality checks and inspection queries for the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import entities, orders, quality, sketches, staging
from patronage.operators.reshape import union_all
from patronage.plans import catalog, steps
from patronage.plans.layers import Layers
from patronage.queries.context import (
    DataSource,
    get_layers,
    load_order_lines,
    open_store,
    load_source_table,
)
from patronage.sources.scratch import materialize


def layer_row_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the rows in each layer, from the landing table to the summary."""
    landed = load_source_table(spark, data, "landed_lines")
    staged = staging.stage_strict(
        landed, materialize(staging.find_rejected_loads(landed))
    )
    layers = Layers(
        materialize(staged.drop(*entities.PRODUCTS.attributes)), share_base=True
    )
    return quality.count_table_rows(
        {
            "raw": landed,
            "staging": layers.lines,
            "customers": layers.customers,
            "base": layers.base,
            "fact": layers.facts,
            "dimension": layers.dimension,
            "summary": layers.summary,
        }
    )


def preview(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return a few rows from each of five layers as JSON for quick inspection."""
    layers = get_layers(spark, data, share_base=True)
    return union_all(
        [
            quality.preview_table("staging", layers.lines, 5),
            quality.preview_table("orders", entities.ORDERS.of(layers.lines), 5),
            quality.preview_table("base", layers.base, 50),
            quality.preview_table("dimension", layers.dimension, 50),
            quality.preview_table("summary", layers.summary, 100),
        ]
    )


def null_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count null order dates and null sales amounts in the typed order lines."""
    return quality.audit_nulls(load_order_lines(spark, data))


def duplicate_grain_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the customer-order pairs that have more than one fact row."""
    return quality.find_duplicate_orders(get_layers(spark, data).base)


def first_order_gap_check(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Write the fact table, count first orders with a gap, and record them as violations."""
    store = open_store(spark, target)
    with store.transaction():
        facts = store.replace(catalog.FACTS, get_layers(spark, data).facts)
        store.replace(
            catalog.FIRST_ORDERS_WITH_GAP, quality.find_first_orders_with_gap(facts)
        )
    steps.log_violations(store, catalog.FIRST_ORDERS_WITH_GAP)
    return quality.check_first_order_gaps(facts)


def dim_status_counts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the active and churned rows in the customer dimension."""
    return quality.count_by_status(get_layers(spark, data).dimension_alone)


def entity_grain_audit(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the keys that violate uniqueness in each entity table."""
    lines = load_order_lines(spark, data)
    return union_all(
        quality.audit_grain(entity, entity.of(lines)) for entity in entities.ENTITIES
    )


def order_totals_reconciled(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return actual order totals, the warehouse's overcounted revenue, and their difference."""
    layers = get_layers(spark, data)
    return orders.reconcile_orders(layers.lines, layers.base)


def revenue_by_layer(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return total revenue by layer, showing losses from null keys and inflation from duplicates."""
    layers = get_layers(spark, data)
    return quality.reconcile_revenue_by_layer(
        layers.lines, layers.totals, layers.summary
    )


def overcount_by_cause(spark: SparkSession, data: DataSource) -> DataFrame:
    """Break down misstated order revenue by root cause to help prioritize fixes."""
    layers = get_layers(spark, data)
    return quality.overcount_by_cause(layers.lines, layers.base)


def approx_heavy_keys(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the customers, products and postal codes that appear in at least 0.5% of lines."""
    return sketches.find_heavy_hitters(load_order_lines(spark, data))
