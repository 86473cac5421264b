"""Streaming operators that handle key skew explicitly, since AQE does not apply to streams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from patronage.operators.skew import salted_join, get_shuffle_partitions

_MAX_BROADCAST_BYTES = 64 * 2**20
_MIN_SALTS = 16
# The static table is replicated once per salt, so spread a hot key over only some of the tasks.
_TASKS_PER_SALT = 8


def deduplicate_stream(stream: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate a stream by key without a watermark. The state has one entry per key."""
    return deduplicate_within_batches(stream, key).dropDuplicates(key)


def deduplicate_within_batches(df: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, without a shuffle or state.

    Streaming deduplication has no map-side combine, so a burst of duplicates would all be
    shuffled to one task. This step reduces them to about one in ten thousand.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key)).append_column(
                "_at", [np.arange(len(batch))]
            )
            groups = indexed.group_by(key, use_threads=False).aggregate(
                [("_at", "min")]
            )
            yield batch.take(groups["_at_min"].to_numpy())

    return df.mapInArrow(keep_first_per_key, df.schema)


def join_stored(
    stream: DataFrame,
    table: DataFrame,
    key: str,
    broadcast_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a stream to a static table: broadcast if its measured size is small, otherwise salt."""
    (size_bytes,) = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= broadcast_bytes:
        return stream.join(broadcast(table), key)
    num_salts = max(_MIN_SALTS, get_shuffle_partitions(stream) // _TASKS_PER_SALT)
    return salted_join(stream, table, key, struct(*stream.columns), num_salts)
