"""Streaming churn alerts for inactive customers and win-back alerts for returning ones."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.labels import churn_date
from patronage.functions.nulls import all_not_null
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.schema import money_type
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore
from patronage.streaming.outputs import start, start_upserts
from patronage.streaming.spread import join_stored
from patronage.streaming.totals import aggregate_running_customer_totals

CHURN_ALERTS = "churn_alerts"
WINBACK_ALERTS = "winback_alerts"

_PURCHASE_DAYS = "purchase_days"
_WATCH_LIST = "watch_list"
_CLOCK_KEY = "clock"
_LAST_DAY_PARTITION_EXPR = "unix_date(last_day) div 14"


def start_churn_alerts(
    feed: DataFrame,
    target: str,
    interval: str | None = None,
    limits: Limits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Maintain one alert in `CHURN_ALERTS` per inactivity gap longer than the churn threshold.

    Gaps are measured in event time (the latest order date seen), never wall-clock time. The state
    per customer is a set of purchase dates, so it has at most one entry per calendar day and is
    unaffected by duplicate deliveries.
    """
    histories = (
        feed.filter(all_not_null("order_date"))
        .groupBy("customer_id")
        .agg(sort_array(collect_set("order_date")).alias("days"))
        .withColumn("last_day", array_max("days"))
    )
    store = TableStore(feed.sparkSession, target)
    store.create(_PURCHASE_DAYS, histories.schema, partition=_LAST_DAY_PARTITION_EXPR)
    store.create(
        CHURN_ALERTS, _find_churn_gaps(histories, col("last_day"), limits).schema
    )
    process_batch = partial(_revise_churn_alerts, store, limits)
    writer = histories.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(feed.sparkSession, writer, target, interval)


def start_winback_alerts(
    feed: DataFrame, target: str, interval: str | None = None, *, watch_list: DataFrame
) -> StreamingQuery:
    """Maintain one alert in `WINBACK_ALERTS` per watch-list customer who has ordered again.

    `watch_list` has the `customer_id`, `last_order_date` and `total_revenue` of the customers to
    monitor. It is persisted on the first run and is not updated afterwards.
    """
    store = TableStore(feed.sparkSession, target)
    if _WATCH_LIST not in store:
        watched = watch_list.select(
            "customer_id", "last_order_date", "total_revenue"
        ).distinct()
        store.replace(
            _WATCH_LIST, watched.toDF("customer_id", "silent_since", "lifetime_value")
        )
    valid_lines = feed.filter(all_not_null("customer_id", "order_date")).select(
        "message_id", "customer_id", "order_id", "order_date", "sales"
    )
    winback_lines = join_stored(
        valid_lines, store.read(_WATCH_LIST), "customer_id"
    ).filter(~all_not_null("silent_since") | (col("order_date") > col("silent_since")))
    alerts = aggregate_running_customer_totals(
        winback_lines, "silent_since", "lifetime_value"
    ).select(
        "customer_id",
        col("silent_since").alias("last_order_date"),
        col("lifetime_value").alias("total_revenue"),
        col("first_order_date").alias("returned_date"),
        col("total_orders").alias("new_orders"),
        col("total_revenue").cast(money_type(20)).alias("new_revenue"),
    )
    return start_upserts(alerts, WINBACK_ALERTS, ["customer_id"], target, interval)


def _revise_churn_alerts(
    store: TableStore, limits: Limits, histories: DataFrame, _batch_id: int
) -> None:
    """Recompute alerts for customers who have new order lines or have just churned."""
    with store.transaction():
        changed = store.upsert(_PURCHASE_DAYS, histories, ["customer_id"])
        stored_date = store.note(_CLOCK_KEY)
        prev_clock = lit(stored_date).cast("date")
        (latest_date,) = changed.agg(
            greatest(F.max("last_day"), prev_clock).cast("string")
        ).first()
        clock = lit(latest_date).cast("date")
        affected = changed
        if stored_date not in (None, latest_date):
            affected = materialize(
                changed.union(
                    _find_newly_churned(store, prev_clock, clock, limits)
                ).distinct()
            )
        store.retract(CHURN_ALERTS, affected.select("customer_id"))
        store.append(CHURN_ALERTS, _find_churn_gaps(affected, clock, limits))
        store.set_note(_CLOCK_KEY, latest_date)


def _find_newly_churned(
    store: TableStore, prev_clock: Column, clock: Column, limits: Limits
) -> DataFrame:
    """Return customers who churned as event time advanced, pruning partitions by `last_day`."""
    start_date = date_sub(prev_clock, limits.churn_days)
    end_date = date_sub(clock, limits.churn_days + 1)
    days = store.spark.range(1).select(
        explode(sequence(start_date, end_date)).alias("last_day")
    )
    return store.read(_PURCHASE_DAYS, near=days).filter(
        col("last_day").between(start_date, end_date)
    )


def _find_churn_gaps(histories: DataFrame, clock: Column, limits: Limits) -> DataFrame:
    """Return the purchase dates followed by an inactivity gap longer than the churn threshold."""
    gaps = transform(
        "days",
        lambda day, i: struct(
            day.alias("last_order_date"),
            churn_date(day, limits).alias("churn_date"),
            get("days", i + 1).alias("returned_date"),
        ),
    )
    return (
        histories.filter(all_not_null("customer_id"))
        .select("customer_id", clock.alias("clock"), inline(gaps))
        .filter(col("churn_date") <= coalesce("returned_date", "clock"))
        .drop("clock")
    )
