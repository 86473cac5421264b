"""Aggregate hashed feature counts across a corpus into a fixed-size array."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CellExtractor = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def count_cells(df: DataFrame, cells_of: CellExtractor, size: int) -> np.ndarray:
    """Count occurrences of each cell index in `[0, size)` that `cells_of` yields for `df`.

    Counts are pre-aggregated per partition, and only the totals are collected to the driver.
    """
    partial_counts_df = df.mapInArrow(
        partial(_count_partition_cells, cells_of, size), "cell long, count long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(size, np.int64)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_partition_cells(
    cells_of: CellExtractor, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for cells in cells_of(batches):
        np.add.at(counts, cells, 1)
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})
