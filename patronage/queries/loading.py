"""Ingestion queries that turn raw export records into typed order lines."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators import staging
from patronage.plans import steps
from patronage.plans.quarantine import load_with_quarantine
from patronage.queries.context import DataSource, open_store, load_source_table


def ingest_raw_csv(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Land the exports as raw strings, rejecting an entire file if any record is corrupt."""
    records = load_source_table(spark, data, "export_records")
    landed = steps.land_records(open_store(spark, target), records)
    return landed.withColumnRenamed("load_id", "file_id")


def stage_clean(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Stage the landing data with strict typing, rejecting an entire load on any malformed value."""
    return steps.stage_landed(
        open_store(spark, target), load_source_table(spark, data, "landed_lines")
    )


def stage_tolerant(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cast the landing data without dropping rows. Malformed values are set to null and flagged."""
    return staging.stage_tolerant(load_source_table(spark, data, "landed_lines"))


def landing_column_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Profile each landing column per load to detect bad exports before staging."""
    return staging.profile_columns(load_source_table(spark, data, "landed_lines"))


def csv_load_quarantine(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Load valid export records, quarantine invalid ones, and return the per-file audit."""
    records = load_source_table(spark, data, "export_records")
    return load_with_quarantine(open_store(spark, target), records)
