"""Shared helpers that resolve inputs, thresholds and output locations for the built-in queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.plans.layers import Layers, StoredLayers
from patronage.plans.warehouse import (
    Source,
    SourceKind,
    open_warehouse,
    read_stored_limits,
)
from patronage.sources.scratch import allocate_scratch_folder
from patronage.sources.store import TableStore
from patronage.sources.tables import read_with_schema, table_path


@dataclass(frozen=True)
class Shop:
    """Data source configuration for one shop, for queries that need more than a source directory.

    Attributes:
        folder: the directory of source tables.
        warehouse: the path to a built warehouse, whose stored tables are used instead of the
            source order lines and everything derived from them.
        limits: the churn and value thresholds. Defaults to the warehouse's thresholds, or to
            `DEFAULT_LIMITS` if there is no warehouse.
    """

    folder: str | None = None
    warehouse: str | None = None
    limits: Limits | None = None


DataSource = Shop | str


def as_shop(data: DataSource) -> Shop:
    """Return the data source as a `Shop`, wrapping it if it is a directory path."""
    return data if isinstance(data, Shop) else Shop(str(data))


def get_limits(spark: SparkSession, data: DataSource) -> Limits:
    """Return the shop's thresholds, falling back to the warehouse's and then the defaults."""
    shop = as_shop(data)
    if shop.limits is None and shop.warehouse:
        return read_stored_limits(open_warehouse(spark, shop.warehouse))
    return shop.limits or DEFAULT_LIMITS


def get_layers(
    spark: SparkSession, data: DataSource, *, share_base: bool = False
) -> Layers:
    """Return the stored layers if a warehouse is set, otherwise derive them from the order lines."""
    if warehouse := as_shop(data).warehouse:
        return StoredLayers(open_warehouse(spark, warehouse), get_limits(spark, data))
    lines = load_source_table(spark, data, "order_lines")
    return Layers(lines, get_limits(spark, data), share_base=share_base)


def load_order_lines(spark: SparkSession, data: DataSource) -> DataFrame:
    """Load the typed order lines."""
    return get_layers(spark, data).lines


def load_source_table(spark: SparkSession, data: DataSource, table: str) -> DataFrame:
    """Load a source table by name."""
    return read_with_schema(spark, get_table_path(data, table), table)


def get_table_path(data: DataSource, table: str) -> str:
    """Return the path to a source table."""
    if (folder := as_shop(data).folder) is None:
        raise ValueError(
            f"this query reads {table}, so it needs a folder of source tables"
        )
    return table_path(folder, table)


def get_build_source(data: DataSource, kind: SourceKind) -> Source:
    """Return a build `Source` for the source table of the given kind."""
    return Source(get_table_path(data, kind), kind)


def resolve_target(spark: SparkSession, target: str | None) -> str:
    """Return `target`, or allocate a new scratch directory if it is not set."""
    return target or allocate_scratch_folder(spark, "tables")


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the table store at `target`, or in a new scratch directory if it is not set."""
    return TableStore(spark, resolve_target(spark, target))
