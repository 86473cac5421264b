"""Row numbering within groups, including groups far too large for a single task.

A window sorts each group in a single task. This module samples the data to find large groups and
range boundaries that split them into roughly equal slices, then numbers each slice with a window.
An offset table with one row per slice supplies the preceding count and lag values. The boundaries
affect load balancing but never the result.
"""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lag,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from patronage.functions.once import evaluate_once
from patronage.operators.skew import null_safe_join, get_shuffle_partitions

_SLICES_PER_TASK = 16
# Caps the size of the sample, boundary list and broadcast table regardless of data volume.
_MAX_BOUNDARIES = 32_767
_SAMPLES_PER_SLICE = 16


class _SliceBoundary(NamedTuple):
    """A slice's JSON-encoded start key and the group that key belongs to."""

    key: str
    group: Any


def with_row_position(
    df: DataFrame,
    by: Sequence[Column | str],
    per: str | None = None,
    weight: str | None = None,
    previous: Sequence[str] = (),
    count: int | None = None,
) -> DataFrame:
    """Add each row's 1-based `position` within its group.

    The input is shuffled once but scanned several times, so pass a materialized table.

    Args:
        df: the rows to number.
        by: the ascending sort key, nulls first. It should be unique within a group.
        per: the column to group by, or None to number all rows in one sequence.
        weight: a column of row weights. If set, `position` is their inclusive running total.
        previous: columns whose value on the preceding row is added as `previous_<name>`.
        count: the row count, if known. Passing it saves a scan.
    """
    keyed_df = df.withColumn("_group", col(per) if per else lit(0)).withColumn(
        "_key", struct("_group", *by)
    )
    boundaries = _sample_boundaries(keyed_df, df.count() if count is None else count)
    slice_key = [per, "_slice"] if per else ["_slice"]

    window = Window.partitionBy(slice_key).orderBy(*by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = _with_slice_id(keyed_df, boundaries).select(
        *df.columns,
        "_slice",
        row_number().over(window).alias("_row"),
        *(
            [F.sum(weight).over(running_window).alias("_weight_so_far")]
            if weight
            else []
        ),
        *[lag(name).over(window).alias(f"_lag_{name}") for name in previous],
    )

    large_groups = _with_slice_id(
        keyed_df.filter(_is_in_sliced_group(boundaries)), boundaries
    )
    offsets = _compute_slice_offsets(large_groups, slice_key, weight, previous)
    position_in_slice = col("_weight_so_far" if weight else "_row")
    return null_safe_join(numbered, broadcast(offsets), slice_key, "left").select(
        *df.columns,
        (position_in_slice + coalesce("_weight_before", lit(0))).alias("position"),
        *[
            when(col("_row") == 1, col(f"_carried_{name}"))
            .otherwise(col(f"_lag_{name}"))
            .alias(f"previous_{name}")
            for name in previous
        ],
    )


def _sample_boundaries(keyed_df: DataFrame, row_count: int) -> list[_SliceBoundary]:
    """Return sorted, evenly spaced sample keys from groups large enough to fill a slice."""
    num_slices = min(
        _SLICES_PER_TASK * get_shuffle_partitions(keyed_df), _MAX_BOUNDARIES
    )
    fraction = min(1.0, num_slices * _SAMPLES_PER_SLICE / max(row_count, 1))
    sample = keyed_df.select("_key").sample(fraction, seed=0)

    def is_boundary(key: Column, index: Column) -> Column:
        start_key = get("keys", index - _SAMPLES_PER_SLICE)
        return (
            (index > 0)
            & (index % _SAMPLES_PER_SLICE == 0)
            & key["_group"].eqNullSafe(start_key["_group"])
        )

    boundaries = (
        sample.agg(sort_array(collect_list("_key")).alias("keys"))
        .select(explode(F.filter("keys", is_boundary)).alias("cut"))
        .select(to_json("cut"), "cut._group")
    )
    return [_SliceBoundary(*row) for row in boundaries.take(_MAX_BOUNDARIES)]


def _with_slice_id(keyed_df: DataFrame, boundaries: list[_SliceBoundary]) -> DataFrame:
    """Add `_slice`, the number of boundaries less than or equal to the row's key.

    The binary search resolves one bit per projection, which keeps it within whole-stage codegen.
    Each step embeds only the boundaries at its level of the search tree.
    """
    keys_type = ArrayType(keyed_df.schema["_key"].dataType)
    slice_id = col("_slice")
    sliced_df = keyed_df.withColumn("_slice", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        level_keys = ",".join(
            boundary.key for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        in_upper_half = get(
            from_json(lit(f"[{level_keys}]"), keys_type), slice_id
        ) <= col("_key")
        sliced_df = sliced_df.withColumn(
            "_slice", slice_id * 2 + when(in_upper_half, 1).otherwise(0)
        )
    return sliced_df.withColumn("_slice", evaluate_once(slice_id))


def _is_in_sliced_group(boundaries: list[_SliceBoundary]) -> Column:
    groups = {boundary.group for boundary in boundaries}
    in_groups = col("_group").isin(sorted(groups - {None}))
    return in_groups | col("_group").isNull() if None in groups else in_groups


def _compute_slice_offsets(
    sliced_df: DataFrame,
    slice_key: list[str],
    weight: str | None,
    previous: Sequence[str],
) -> DataFrame:
    """Return each slice's weight offset within its group and the previous slice's last values."""
    slice_stats = sliced_df.groupBy(slice_key).agg(
        (F.sum(weight) if weight else F.count("*")).alias("_weight"),
        *[max_by(name, "_key").alias(name) for name in previous],
    )
    window = Window.partitionBy(slice_key[:-1]).orderBy("_slice")
    return slice_stats.select(
        *slice_key,
        (F.sum("_weight").over(window) - col("_weight")).alias("_weight_before"),
        *[lag(name).over(window).alias(f"_carried_{name}") for name in previous],
    )
