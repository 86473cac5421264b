"""Build small source tables."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from patronage.schema import SOURCE_SCHEMAS


def day(offset):
    """Return the date `offset` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=offset)


def make_order_line(
    customer, order, day_offset, sales="10.00", product="P1", **overrides
):
    """Build an order line dated `day(day_offset)`. Unspecified columns are null."""
    return {
        "customer_id": customer,
        "order_id": order,
        "order_date": None if day_offset is None else day(day_offset),
        "sales": None if sales is None else Decimal(sales),
        "product_id": product,
        **overrides,
    }


def to_arrow_table(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SOURCE_SCHEMAS[table]))


def create_source_df(spark, rows, table="order_lines"):
    """Create a DataFrame from `rows` using a source table's schema."""
    return spark.createDataFrame(to_arrow_table(table, rows), SOURCE_SCHEMAS[table])


def write_parquet_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)
    return str(path)


def write_tables(data_dir, **tables):
    """Write every source table to `data_dir` as Parquet. Unspecified tables are empty."""
    for name in SOURCE_SCHEMAS:
        write_parquet_file(
            Path(data_dir, f"{name}.parquet"), name, tables.get(name, [])
        )
    return str(data_dir)


def read_rows(data_dir, table="order_lines"):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
