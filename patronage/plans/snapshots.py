"""Month-end snapshots of each customer's lifetime value, status and value tier."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    last_day,
    lead,
    least,
    lit,
    sequence,
)

from patronage.functions.labels import customer_status, value_segment
from patronage.functions.months import month_index, month_start
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.operators.customers import with_anchor_date
from patronage.plans import catalog
from patronage.schema import money_type
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore


def build_month_end_snapshots(
    orders: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Build a month-end snapshot per customer for every `month` since their first order.

    The final snapshot is taken as of the latest order date in the data. Orders are pre-aggregated
    by month, so each customer's window partition has at most one row per month.
    """
    monthly_totals = materialize(
        orders.filter(all_not_null("order_date"))
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(
            count("*").alias("orders"),
            F.sum("order_revenue").alias("revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = with_anchor_date(monthly_totals).withColumns(
        {
            "total_orders": F.sum("orders").over(customer_window),
            "total_revenue": F.sum("revenue")
            .over(customer_window)
            .cast(money_type(30)),
            "until": coalesce(
                lead("month").over(customer_window) - 1, month_index("anchor")
            ),
        }
    )
    snapshot_date = least(last_day(month_start(col("month"))), "anchor")
    return running_totals.withColumn(
        "month", explode(sequence("month", "until"))
    ).select(
        "month",
        snapshot_date.alias("snapshot_date"),
        "customer_id",
        "total_orders",
        "total_revenue",
        "last_order_date",
        customer_status("last_order_date", snapshot_date, limits).alias(
            "customer_status"
        ),
        value_segment(col("total_revenue"), limits).alias("value_segment"),
    )


def backfill_snapshots(
    store: TableStore,
    orders: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    months: Sequence[date] | None = None,
) -> None:
    """Overwrite all snapshots, or only those for the months containing the given dates."""
    snapshots = build_month_end_snapshots(orders, limits)
    if months is None:
        store.replace(catalog.SNAPSHOTS, snapshots, partition="month")
        return
    with store.transaction():
        store.create(catalog.SNAPSHOTS, snapshots.schema, partition="month")
        backfill_months = store.retract(
            catalog.SNAPSHOTS, _build_months_df(store, months)
        )
        store.append(
            catalog.SNAPSHOTS, snapshots.join(backfill_months, "month", "left_semi")
        )


def read_snapshots(
    store: TableStore, months: Sequence[date] | None = None
) -> DataFrame:
    """Read all snapshots, or only those for the given months using partition pruning."""
    partition_filter = None if months is None else _build_months_df(store, months)
    return store.read(catalog.SNAPSHOTS, partition_filter).drop("month")


def _build_months_df(store: TableStore, dates: Sequence[date]) -> DataFrame:
    month_indexes = array([month_index(lit(day)) for day in dates]).cast("array<int>")
    return store.spark.range(1).select(explode(month_indexes).alias("month"))
