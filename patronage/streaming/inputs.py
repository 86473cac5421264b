"""Streaming readers for source tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from patronage.schema import SOURCE_SCHEMAS
from patronage.sources.store import TableStore
from patronage.sources.tables import read_with_schema

MAX_FILES_PER_BATCH = 2_000

_ROWS_PER_FILE = 30_000
# By default Spark ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using a source table's schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(str(path))


def replay_as_stream(
    spark: SparkSession, path: str, table: str, target: str, num_batches: int = 3
) -> DataFrame:
    """Replay an existing source table as a stream of micro-batches to backfill a job.

    A micro-batch consists of whole files. A table with enough files is read in place. Otherwise
    it is first repartitioned into a copy under `target`, written only once so that a restart
    sees the same files.
    """
    df = read_with_schema(spark, path, table)
    if len(df.inputFiles()) < num_batches:
        staging_store = TableStore(spark, f"{target}/inbox")
        if table not in staging_store:
            files_per_batch = 1 + df.count() // (num_batches * _ROWS_PER_FILE)
            staging_store.replace(table, df.repartition(num_batches * files_per_batch))
        (path,) = staging_store.folders(table)
        df = staging_store.read(table)
    files_per_trigger = math.ceil(len(df.inputFiles()) / num_batches)
    return read_parquet_stream(
        spark, path, table, min(files_per_trigger, MAX_FILES_PER_BATCH)
    )
