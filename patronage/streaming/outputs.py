"""Helpers for starting checkpointed, restartable streaming queries.

Every job stores its checkpoint and tables under one `target` directory, and resumes from the
checkpoint when restarted with that directory. With an `interval` such as "1 minute" it runs until
stopped; without one it processes all available input and terminates.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.sources.scratch import is_local_mode
from patronage.sources.store import TableStore

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under `target`."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", f"{target}/checkpoint").trigger(
        **trigger
    )
    with _use_state_store_defaults(spark):
        return writer.start()


def start_upserts(
    updates: DataFrame,
    table: str,
    key_cols: list[str],
    target: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts a streaming aggregate into a stored table.

    Each micro-batch writes only the rows that changed. They hold totals rather than increments,
    so replaying a batch after a restart is idempotent.
    """
    store = TableStore(updates.sparkSession, target)
    store.create(table, updates.schema)

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store.upsert(table, batch_df, key_cols)

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(updates.sparkSession, writer, target, interval)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults while a query starts, unless the session already sets them.

    There is no watermark, so state never expires. RocksDB keeps it off-heap, and changelog
    checkpointing keeps each checkpoint proportional to the batch size. Each state partition costs
    one commit per batch, so local mode uses one partition per core.
    """
    defaults = {
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
