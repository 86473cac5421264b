"""Load CSV exports from multiple shops, each with its own dialect, into one staging table."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from patronage.dialect import DEFAULT_DIALECT, Dialect
from patronage.operators import landing, staging
from patronage.operators.reshape import union_all
from patronage.operators.skew import null_safe_join
from patronage.plans import catalog, steps
from patronage.plans.concurrent import run_concurrently
from patronage.sources.csv_files import list_csv_files, read_csv_records
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore


class ExportSource(NamedTuple):
    """A set of CSV files that share a dialect. Each file is one load.

    Attributes:
        path: a directory or glob pattern.
        dialect: the CSV dialect of the files.
        load_id: a regular expression whose first group captures the load ID from a file path.
    """

    path: str
    dialect: Dialect = DEFAULT_DIALECT
    load_id: str = r"(\d+)[^/\d]*$"


def load_exports(store: TableStore, sources: Sequence[ExportSource]) -> None:
    """Overwrite the staging table from the source files and record any rejection reasons.

    A corrupt record, invalid UTF-8 or a malformed value causes the entire file to be rejected.
    """
    results = run_concurrently(
        store.spark,
        *[partial(_stage_source, store.spark, source) for source in sources],
    )
    table_names = catalog.STAGING, catalog.REJECTED_FILES, catalog.REJECTED_LOADS
    steps.replace_tables(
        store, {name: union_all(dfs) for name, dfs in zip(table_names, zip(*results))}
    )


def read_loads(store: TableStore) -> DataFrame:
    """Return the staged lines plus one null-filled row, flagged `refused`, per rejected load."""
    lines = store.read(catalog.STAGING)
    accepted = lines.select("load_id", lit(False).alias("refused"), *lines.columns[1:])
    rejected_files = store.read(catalog.REJECTED_FILES)
    rejected_loads = store.read(catalog.REJECTED_LOADS)
    rejected = rejected_loads.select("load_id").union(rejected_files.select("file_id"))
    return accepted.unionByName(rejected.withColumn("refused", lit(True)), True)


def _stage_source(
    spark: SparkSession, source: ExportSource
) -> tuple[DataFrame, DataFrame, DataFrame]:
    separator = source.dialect.separator
    month_first = source.dialect.month_first
    load_id = regexp_extract("path", source.load_id, 1).try_cast("long")
    files = materialize(
        list_csv_files(spark, source.path).withColumn("load_id", load_id)
    )
    if unmatched_file := files.filter(col("load_id").isNull()).first():
        raise ValueError(f"{source.load_id} finds no load id in {unmatched_file.path}")
    records = materialize(
        null_safe_join(
            read_csv_records(spark, source.path, separator), files, ["file_id"]
        ).select(col("load_id").alias("file_id"), "record_no", "record_text")
    )
    rejected_files = materialize(landing.find_rejected_files(records, separator))
    landed = materialize(
        landing.build_landing_table(records, rejected_files, separator)
    )
    rejected_loads = materialize(staging.find_rejected_loads(landed, month_first))
    return (
        staging.stage_strict(landed, rejected_loads, month_first),
        rejected_files,
        rejected_loads,
    )
