"""Queries that run a streaming job over a full source table and return its output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.operators import insights, triage
from patronage.queries.context import (
    DataSource,
    get_layers,
    get_limits,
    get_table_path,
    resolve_target,
)
from patronage.sources.store import TableStore
from patronage.streaming import alerts, intake, totals
from patronage.streaming.inputs import replay_as_stream


def stream_csv_staging(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Parse, cast and stage incoming export records, quarantining invalid ones."""
    target = _catch_up(spark, data, "export_records", intake.start_csv_staging, target)
    return triage.get_valid_lines(intake.read_triaged_records(spark, target))


def stream_line_dedup(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Deduplicate redelivered feed messages so that each is ingested exactly once."""
    target = _catch_up(spark, data, "line_feed", intake.start_message_landing, target)
    return intake.read_landed_messages(spark, target)


def stream_order_totals(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Incrementally update order totals as order lines arrive."""
    target = _catch_up(spark, data, "line_feed", totals.start_order_totals, target)
    return TableStore(spark, target).read(totals.ORDER_TOTALS)


def stream_customer_summary(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Update each customer's order count, revenue, dates and value tier from the feed."""
    start = partial(totals.start_customer_summary, limits=get_limits(spark, data))
    target = _catch_up(spark, data, "line_feed", start, target)
    return TableStore(spark, target).read(totals.CUSTOMER_SUMMARY)


def stream_daily_revenue(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Update daily revenue per market segment, restating past days for late-arriving lines."""
    target = _catch_up(spark, data, "line_feed", totals.start_daily_revenue, target)
    return TableStore(spark, target).read(totals.DAILY_REVENUE)


def stream_churn_alerts(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Emit an alert whenever a customer in the feed is inactive beyond the churn threshold."""
    start = partial(alerts.start_churn_alerts, limits=get_limits(spark, data))
    target = _catch_up(spark, data, "line_feed", start, target)
    return TableStore(spark, target).read(alerts.CHURN_ALERTS)


def stream_winback_alerts(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Emit an alert when a churned high-value customer from the historical data orders again."""
    watch_list = insights.get_churned_high_value_customers(
        get_layers(spark, data).profiles
    )
    start = partial(alerts.start_winback_alerts, watch_list=watch_list)
    target = _catch_up(spark, data, "line_feed", start, target)
    return TableStore(spark, target).read(alerts.WINBACK_ALERTS)


def _catch_up(
    spark: SparkSession,
    data: DataSource,
    table: str,
    start: Callable[[DataFrame, str], StreamingQuery],
    target: str | None,
) -> str:
    """Run a streaming job until it has processed the whole table, and return its target folder."""
    target = resolve_target(spark, target)
    start(
        replay_as_stream(spark, get_table_path(data, table), table, target), target
    ).awaitTermination()
    return target
