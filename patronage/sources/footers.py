"""Read row and null counts from Parquet footers without scanning the data."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    # Aggregate pushdown requires the DataSource V2 Parquet reader.
    "spark.sql.sources.useV1SourceList": "",
    # An isolated class loader would make each new session recompile the same code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the config of `spark` and pushes `count` down to footers."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in (spark.conf.getAll | _SETTINGS).items():
        if defaults.get(key) != value:
            session.conf.set(key, value)
    return session
