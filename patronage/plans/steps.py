"""Individual warehouse build steps. Each overwrites its tables in a single commit."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit

from patronage.functions.labels import ACTIVE, CHURNED
from patronage.limits import Limits
from patronage.operators import customers, landing, orders, quality, staging
from patronage.operators.skew import get_shuffle_partitions
from patronage.plans import catalog
from patronage.plans.concurrent import run_concurrently
from patronage.sources.store import TableStore

log = logging.getLogger(__name__)

_MAX_LOGGED_VIOLATIONS = 10
# Each batch writes one file per bucket, and Spark launches a job to list more than 32 directories.
# Above that threshold, the bucket count grows much more slowly than the shuffle partition count.
_MIN_BUCKETS = 32
_TASKS_PER_BUCKET = 16


def hash_partition_expr(df: DataFrame, key: str) -> str:
    """Return a hash partitioning expression, so a refresh reads only the affected partitions."""
    shuffle_partitions = get_shuffle_partitions(df)
    num_buckets = max(
        min(shuffle_partitions, _MIN_BUCKETS), shuffle_partitions // _TASKS_PER_BUCKET
    )
    return f"pmod(xxhash64({key}), {num_buckets})"


def replace_tables(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Overwrite independent tables concurrently in one transaction."""
    with store.transaction():
        run_concurrently(
            store.spark, *[partial(store.replace, *table) for table in tables.items()]
        )


def log_violations(store: TableStore, table: str) -> None:
    """Log a warning with the first rows of a violations table. The table holds the full list."""
    if violations := store.read(table).take(_MAX_LOGGED_VIOLATIONS):
        preview = "; ".join(str(row.asDict()) for row in violations)
        log.warning("%s in %s begins: %s", table, store.root, preview)


def land_records(
    store: TableStore, records: DataFrame, separator: str = ","
) -> DataFrame:
    """Write the landing table and record the files rejected for corrupt records."""
    with store.transaction():
        corrupt_files = landing.find_rejected_files(records, separator)
        rejected = _record_rejections(
            store, catalog.REJECTED_FILES, corrupt_files, "file_id"
        )
        return store.replace(
            catalog.LANDING, landing.build_landing_table(records, rejected, separator)
        )


def stage_landed(
    store: TableStore,
    landed: DataFrame,
    month_first: bool = False,
    by_order: bool = False,
) -> DataFrame:
    """Write the staging table and record the loads rejected for malformed values."""
    with store.transaction():
        malformed_loads = staging.find_rejected_loads(landed, month_first)
        rejected = _record_rejections(
            store, catalog.REJECTED_LOADS, malformed_loads, "load_id"
        )
        lines = staging.stage_strict(landed, rejected, month_first)
        return (
            store_staging_table(store, lines)
            if by_order
            else store.replace(catalog.STAGING, lines)
        )


def store_staging_table(store: TableStore, lines: DataFrame) -> DataFrame:
    """Write typed lines to the warehouse's staging table, hash-partitioned by order ID."""
    return store.replace(catalog.STAGING, lines, hash_partition_expr(lines, "order_id"))


def store_entities(store: TableStore, lines: DataFrame) -> None:
    """Write the order, customer, product and order-item tables."""
    replace_tables(
        store,
        {name: entity.of(lines) for name, entity in catalog.ENTITY_TABLES.items()},
    )


def store_base(store: TableStore, lines: DataFrame) -> DataFrame:
    """Write the warehouse's order-level table, hash-partitioned by customer ID."""
    base = orders.order_level_base(lines)
    return store.replace(catalog.BASE, base, hash_partition_expr(base, "customer_id"))


def store_facts(store: TableStore, base: DataFrame) -> DataFrame:
    """Write the fact, customer totals and violations tables from the stored order-level table."""
    row_count = store.read_to_count(catalog.BASE)[catalog.BASE].count()
    with store.transaction():
        facts = store.replace(catalog.FACTS, orders.build_order_facts(base, row_count))
        derived_tables = {
            catalog.CUSTOMER_TOTALS: customers.aggregate_customer_totals(facts),
            catalog.DUPLICATE_ORDERS: quality.find_duplicate_orders(facts),
            catalog.FIRST_ORDERS_WITH_GAP: quality.find_first_orders_with_gap(facts),
        }
        replace_tables(store, derived_tables)
    log_violations(store, catalog.DUPLICATE_ORDERS)
    log_violations(store, catalog.FIRST_ORDERS_WITH_GAP)
    return facts


def store_dimension(
    store: TableStore, variants: DataFrame, totals: DataFrame, limits: Limits
) -> DataFrame:
    """Write the customer dimension and a report of row counts by status as of the anchor date."""
    with store.transaction():
        dim_customers = customers.dim_customers(variants, totals, limits)
        dimension = store.replace(catalog.DIMENSION, dim_customers)
        anchor_date = F.max(date_add("first_order_date", "customer_age_days")).alias(
            "anchor_date"
        )
        status = col("customer_status")
        counts = [
            count_if(status == name).alias(name.lower()) for name in (ACTIVE, CHURNED)
        ]
        store.replace(catalog.STATUS_REPORT, dimension.agg(anchor_date, *counts))
    return dimension


def store_summary(
    store: TableStore, variants: DataFrame, totals: DataFrame, limits: Limits
) -> DataFrame:
    """Write the behaviour summary."""
    profiles = customers.build_customer_profiles(totals, limits)
    return store.replace(
        catalog.SUMMARY, customers.build_behavior_summary(variants, profiles)
    )


def store_audit(store: TableStore) -> DataFrame:
    """Write one audit row with layer and violation row counts, plus staging null counts."""
    names = [
        name
        for name in (*catalog.WAREHOUSE_TABLES, *catalog.VIOLATION_TABLES)
        if name in store
    ]
    tables = store.read_to_count(*names)
    return store.replace(
        catalog.BUILD_AUDIT, quality.build_audit(tables, catalog.STAGING)
    )


def store_metrics(store: TableStore, table: str, *metric_groups: NamedTuple) -> None:
    """Write a single-row report with one column per field. Undefined metrics are null."""
    metrics = {
        name: value
        for group in metric_groups
        for name, value in group._asdict().items()
    }
    columns = [
        (lit(None).cast("double") if value is None else lit(value)).alias(name)
        for name, value in metrics.items()
    ]
    store.replace(table, store.spark.range(1, numPartitions=1).select(columns))
    log.info("%s in %s: %s", table, store.root, metrics)


def _record_rejections(
    store: TableStore, table: str, rejected: DataFrame, join_key: str
) -> DataFrame:
    """Write and log rejections, adding the source file path if the build read from files."""
    if catalog.EXPORT_FILES in store:
        paths = store.read(catalog.EXPORT_FILES).withColumnRenamed("file_id", join_key)
        rejected = rejected.join(paths, join_key, "left")
    stored = store.replace(table, rejected)
    log_violations(store, table)
    return stored
