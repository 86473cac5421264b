"""DataFrame reshaping helpers shared by several reports."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, posexplode, sequence, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def fill_missing_periods(
    df: DataFrame, period_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add a row of zeros for each missing period, up to the latest period of any group.

    `period_col` is an integer day or month index. The input must already be aggregated to one row
    per group and period, so its size is bounded by the date range rather than the data volume.
    """
    next_period = lead(period_col).over(Window.partitionBy(*per).orderBy(period_col))
    max_period = F.max(period_col).over(Window.partitionBy())
    measures = [name for name in df.columns if name not in (*per, period_col)]
    exploded = df.withColumn("_until", coalesce(next_period - 1, max_period)).select(
        *per,
        *measures,
        posexplode(sequence(period_col, "_until")).alias("_step", period_col)
    )
    is_original = col("_step") == 0
    return exploded.select(
        *per,
        period_col,
        *[when(is_original, col(name)).otherwise(0).alias(name) for name in measures]
    )
