"""Hot key detection and joins that handle data skew."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

_SKEW_SAMPLE_FRACTION = 0.01
# Keys with at most this many sampled rows may be sampling noise, and are cheap to process anyway.
_MIN_HOT_KEY_SAMPLES = 20


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str) -> list[Any]:
    """Return keys estimated, by sampling, to exceed a quarter of the average shuffle partition size.

    The result has fewer than four keys per shuffle partition, regardless of data volume.
    """
    key_counts = (
        df.select(key).sample(_SKEW_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    max_count, sample_size = key_counts.agg(F.max("count"), F.sum("count")).first()
    threshold = max(
        _MIN_HOT_KEY_SAMPLES, (sample_size or 0) // (4 * get_shuffle_partitions(df))
    )
    if (max_count or 0) <= threshold:
        return []
    return [value for value, _ in key_counts.filter(col("count") > threshold).collect()]


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `join_keys` using null-safe equality, keeping only the left side's key columns.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides are shuffled for
    the join itself. Null-safe equality forces that even if `right` was just grouped by the keys.
    """
    aliases = {name: f"_other_{name}" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_key: str, salt_by: Column, num_salts: int
) -> DataFrame:
    """Inner join on `join_key`, salting `left` by `salt_by` to spread each key across tasks.

    `right` is replicated once per salt. Use this for skew that AQE cannot detect: streaming joins
    and joins whose output is far larger than their input.
    """
    salted = left.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated = right.withColumn(
        "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    salted = salted.repartition(get_shuffle_partitions(left), join_key, "_salt")
    return salted.join(replicated.hint("merge"), [join_key, "_salt"]).drop("_salt")
