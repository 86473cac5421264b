"""Helpers for reading corpus tables and preparing documents for the operators."""

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json

from patronage.sources.scratch import materialize
from patronage.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels` or `benchmark` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def utf8() -> Column:
    """Return the document text as a binary column named `utf8`."""
    return text_or_empty().cast("binary").alias("utf8")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, dropping rows with a null id.

    For duplicate ids, the row with the lexicographically greatest text is kept, with the remaining
    columns as tiebreakers. Texts are shuffled only if there are duplicate ids.
    """
    valid_df = docs.withColumn("doc_id", doc_id()).filter(col("doc_id").isNotNull())
    max_rows_per_id = valid_df.groupBy("doc_id").count().agg(F.max("count")).first()[0]
    if (max_rows_per_id or 0) <= 1:
        return valid_df
    row = struct("*")
    max_row = max_by(row, struct("text", to_json(row))).alias("row")
    return valid_df.groupBy("doc_id").agg(max_row).select("row.*")


def deduplicate_as_utf8(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and return the `doc_id` and `utf8` columns."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select("doc_id", utf8())


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared scratch directory with shuffle file cleanup enabled.

    Otherwise every shuffled copy of the corpus would stay on disk until garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_model(df: DataFrame, model: tuple) -> Broadcast:
    """Broadcast a model as a plain tuple so executors can deserialize it without its class."""
    return df.sparkSession.sparkContext.broadcast(tuple(model))
