"""Read source tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from patronage.schema import SOURCE_SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at `path` using a source table's schema.

    Raise ValueError for missing columns, which Spark would otherwise silently fill with nulls.
    """
    schema = SOURCE_SCHEMAS[table]
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_columns := [
        name for name in schema.fieldNames() if name not in actual_columns
    ]:
        raise ValueError(
            f"{path} is no {table} table: it lacks {', '.join(missing_columns)}"
        )
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed order line history from `data_dir`."""
    return read_table(spark, data_dir, "order_lines")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)
