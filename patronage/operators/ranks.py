"""Exact ranks and order statistics over entire columns.

Rows are aggregated into value counts first, so each distinct value is ranked only once.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when

from patronage.operators.sequence import with_row_position
from patronage.sources.scratch import materialize


def compute_quantile_cutoffs(df: DataFrame, num_buckets: int) -> dict[str, list[Any]]:
    """Return the cutoffs that split each column into `num_buckets` equal-frequency buckets.

    Cutoffs are the upper bounds of all but the last bucket. The columns must share one type and
    contain no nulls.
    """
    row_count = df.count()
    cutoff_exprs = [
        F.min(when(col("position") * num_buckets >= row_count * bucket, col("value")))
        for bucket in range(1, num_buckets)
    ]
    cutoffs = dict(
        _compute_cumulative_counts(df)
        .groupBy("measure")
        .agg(array(*cutoff_exprs))
        .collect()
    )
    return {name: cutoffs.get(name, []) for name in df.columns}


def with_mean_ranks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<name>_rank` for numeric columns without nulls. Ties share their mean rank."""
    values = df.select([col(name).cast("double") for name in columns])
    rank = col("position") - (col("count") - 1) / 2
    ranks = materialize(
        _compute_cumulative_counts(values).select(
            "measure", "value", rank.alias("rank")
        )
    )
    for name in columns:
        col_ranks = ranks.filter(col("measure") == name).withColumnRenamed(
            "rank", f"{name}_rank"
        )
        df = df.join(col_ranks, col(name).cast("double") == col("value")).drop(
            "measure", "value"
        )
    return df


def _compute_cumulative_counts(df: DataFrame) -> DataFrame:
    """Return each column's distinct values with their count and cumulative count (`position`)."""
    unpivoted = df.unpivot([], df.columns, "measure", "value")
    histogram = materialize(unpivoted.groupBy("measure", "value").count())
    return with_row_position(histogram, by=["value"], per="measure", weight="count")
