"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from patronage.sources import files

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_scratch_folders: list[str] = []


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Allocate a unique path in this application's scratch directory on shared storage."""
    parent = f"{_get_shared_folder(spark)}/patronage-{spark.sparkContext.applicationId}"
    folder = files.allocate_folder(parent, f"{prefix}-")
    _scratch_folders.append(folder)
    return folder


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders. DataFrames backed by them become unreadable."""
    files.remove_owned_folders(spark, _scratch_folders)
    _scratch_folders.clear()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and lets Spark plan downstream joins from the actual data size.
    """
    spark = df.sparkSession
    path = allocate_scratch_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {_SHARED_FOLDER_SETTING} to a folder all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="patronage-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")
