"""Streaming ingestion jobs. Spark's file sink appends each micro-batch exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff
from pyspark.sql.streaming import StreamingQuery

from patronage.operators.triage import classify_records
from patronage.schema import SOURCE_SCHEMAS
from patronage.sources.tables import create_empty_df
from patronage.streaming.outputs import start
from patronage.streaming.spread import deduplicate_stream


def start_csv_staging(
    records: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Parse export records into typed columns as they arrive.

    The output is partitioned by outcome, so a single pass and commit write both the staging table
    and the quarantine, and every record ends up in exactly one of them.
    """
    writer = (
        classify_records(records).writeStream.format("parquet").partitionBy("outcome")
    )
    return start(
        records.sparkSession,
        writer.option("path", f"{target}/records"),
        target,
        interval,
    )


def read_triaged_records(spark: SparkSession, target: str) -> DataFrame:
    """Read all records written by `start_csv_staging`, both valid and quarantined."""
    schema = classify_records(
        create_empty_df(spark, SOURCE_SCHEMAS["export_records"])
    ).schema
    return spark.read.schema(schema).parquet(f"{target}/records")


def start_message_landing(
    feed: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed by `message_id` and write it with a `days_late` column."""
    writer = _with_days_late(
        deduplicate_stream(feed, ["message_id"])
    ).writeStream.format("parquet")
    return start(
        feed.sparkSession, writer.option("path", f"{target}/messages"), target, interval
    )


def read_landed_messages(spark: SparkSession, target: str) -> DataFrame:
    """Read all messages written by `start_message_landing`."""
    schema = _with_days_late(create_empty_df(spark, SOURCE_SCHEMAS["line_feed"])).schema
    return spark.read.schema(schema).parquet(f"{target}/messages")


def _with_days_late(messages: DataFrame) -> DataFrame:
    return messages.withColumn("days_late", datediff("sent_at", "order_date"))
