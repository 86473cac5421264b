"""Parse raw landing data into typed order lines. Dates are day-first unless `month_first` is set."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    struct,
    when,
)

from patronage.functions.parsing import convert_to, parse_as
from patronage.schema import LINE_COLUMNS, LINE_TYPES, TYPED_COLUMNS


def stage_tolerant(landing_df: DataFrame, month_first: bool = False) -> DataFrame:
    """Parse every line. Malformed values become null, and `reject_reason` lists their columns."""
    parsed_df = landing_df.withColumns(
        {
            f"_typed_{name}": parse_as(col(name), LINE_TYPES[name], month_first)
            for name in TYPED_COLUMNS
        }
    )
    malformed_cols = [
        when(col(name).isNotNull() & col(f"_typed_{name}").isNull(), name)
        for name in TYPED_COLUMNS
    ]
    return parsed_df.select(
        *[
            col(f"_typed_{name}").alias(name) if name in TYPED_COLUMNS else name
            for name in landing_df.columns
        ],
        nullif(concat_ws(",", *malformed_cols), lit("")).alias("reject_reason"),
    )


def find_rejected_loads(landing_df: DataFrame, month_first: bool = False) -> DataFrame:
    """Return one row per load containing malformed values, with an example column and value."""
    parse_errors = [
        when(
            _is_malformed(col(name), name, month_first),
            struct(lit(name).alias("column_name"), col(name).alias("value")),
        )
        for name in TYPED_COLUMNS
    ]
    return (
        landing_df.select("load_id", coalesce(*parse_errors).alias("offence"))
        .filter(col("offence").isNotNull())
        .groupBy("load_id")
        .agg(count("*").alias("malformed_lines"), F.min("offence").alias("offence"))
        .select("load_id", "malformed_lines", "offence.*")
    )


def stage_strict(
    landing_df: DataFrame, rejected_loads: DataFrame, month_first: bool = False
) -> DataFrame:
    """Return typed lines for all loads not in `rejected_loads` (see `find_rejected_loads`)."""
    return landing_df.join(rejected_loads, "load_id", "left_anti").withColumns(
        {
            name: convert_to(col(name), LINE_TYPES[name], month_first)
            for name in TYPED_COLUMNS
        }
    )


def profile_columns(landing_df: DataFrame) -> DataFrame:
    """Return null, empty, malformed and distinct counts and maximum length per load and column.

    Rows are aggregated into value counts first, so each distinct value is parsed once per load.
    """
    value_counts = (
        landing_df.unpivot("load_id", LINE_COLUMNS, "column_name", "value")
        .groupBy("load_id", "column_name", "value")
        .count()
    )
    value = col("value")
    is_malformed = reduce(
        or_,
        [
            (col("column_name") == name) & _is_malformed(value, name)
            for name in TYPED_COLUMNS
        ],
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("load_id", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_values"),
        count_rows_where(value == "").alias("empty_values"),
        count_rows_where(is_malformed).alias("malformed_values"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
    )


def _is_malformed(raw_value: Column, name: str, month_first: bool = False) -> Column:
    return (
        raw_value.isNotNull()
        & parse_as(raw_value, LINE_TYPES[name], month_first).isNull()
    )
