"""Partition a corpus into shards of nearly equal byte size using a fixed set of virtual slots.

Records are hashed to slots by text, so duplicates are co-located. Bytes are summed per slot, and
a small map assigns each slot to a shard. When the corpus or the number of shards changes, a new
version of the map reassigns only the slots needed to rebalance, and no other records move.

A slot larger than an average shard, such as one skewed by a huge group of duplicates, is marked as
scattered: its records are hashed by id instead. Records are processed only by Spark built-ins.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from patronage.llm.corpus import doc_id, stored, text_or_empty
from patronage.operators.sequence import with_row_position
from patronage.sources import files

# Bytes per record for its id, in addition to the text.
RECORD_OVERHEAD = 8


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to shards."""

    version: int
    shards: int
    shard_of_slot: list[int]
    scattered: list[int]

    def slot(self) -> Column:
        """Return the virtual slot of a record with `doc_id` and `text`."""
        return _assign_slot(len(self.shard_of_slot), self.scattered)

    def shard(self, slot: Column) -> Column:
        """Look up the shard assigned to a virtual slot."""
        return get(from_json(lit(json.dumps(self.shard_of_slot)), "array<int>"), slot)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to `folder`. Existing versions are retained and never overwritten."""
        files.write_text_atomically(
            spark, f"{folder}/{self.version:08d}.json", json.dumps(asdict(self))
        )

    @staticmethod
    def load(
        spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load a saved version, by default the latest. Return None if it does not exist."""
        suffix = ".json" if version is None else f"{version:08d}.json"
        names = [
            name for name in files.list_names(spark, folder) if name.endswith(suffix)
        ]
        if not names:
            return None
        return SlotMap(**json.loads(files.read_text(spark, f"{folder}/{names[-1]}")))


def balance_shards(
    docs: DataFrame,
    folder: str,
    shards: int,
    slots: int = 8192,
    tolerance: float = 0.01,
) -> SlotMap:
    """Balance slots across shards by size, and save the map as a new version in `folder`.

    Every row counts, including duplicates. A null text has the same size as an empty one. If no
    rebalancing is needed, the latest version is returned unchanged.

    Args:
        docs: `doc_id` and `text`.
        folder: the directory that stores the slot map versions.
        shards: the number of shards, which may differ from that of the latest version.
        slots: the number of virtual slots. It is fixed by the first version.
        tolerance: slots are not moved while the largest and smallest shards differ by at most
            this fraction of the mean shard size.
    """
    latest = SlotMap.load(docs.sparkSession, folder)
    assignments = list(latest.shard_of_slot) if latest else [-1] * slots
    if not 1 <= shards <= len(assignments):
        raise ValueError(
            f"the number of shards must lie between 1 and {len(assignments)}"
        )
    scattered = latest.scattered if latest else []
    slot_sizes = _bytes_per_slot(docs, len(assignments), scattered)
    mean_shard_size = sum(slot_sizes) / shards
    skewed_slots = {
        slot for slot, size in enumerate(slot_sizes) if size > mean_shard_size
    }
    if skewed_slots - set(scattered):
        scattered = sorted(skewed_slots.union(scattered))
        slot_sizes = _bytes_per_slot(docs, len(assignments), scattered)

    assignments = _rebalance_slots(
        assignments, slot_sizes, shards, slack=tolerance * mean_shard_size
    )
    if latest == SlotMap(
        latest.version if latest else 0, shards, assignments, scattered
    ):
        return latest
    updated = SlotMap(
        latest.version + 1 if latest else 1, shards, assignments, scattered
    )
    updated.save(docs.sparkSession, folder)
    return updated


def shard_manifest(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Build a manifest of record locations without shuffling any text.

    The output has one row per input row, including duplicates and rows with null ids.

    Returns:
        `doc_id`, `size`, the `checksum` (CRC-32) of the text, `virtual_slot`, `shard`, and the
        consecutive 0-based `position` within the shard, ordered by slot and then by id.
    """
    records = docs.select(
        doc_id(),
        _record_size().alias("size"),
        crc32(text_or_empty().cast("binary")).alias("checksum"),
        slot_map.slot().alias("virtual_slot"),
    )
    assigned = stored(records.withColumn("shard", slot_map.shard(col("virtual_slot"))))
    numbered = with_row_position(
        assigned, ["virtual_slot", "doc_id", "checksum", "size"], per="shard"
    )
    return numbered.withColumn("position", col("position") - 1)


def write_shards(docs: DataFrame, slot_map: SlotMap, output_path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with input columns nested in `record`."""
    assigned = docs.select(
        slot_map.slot().alias("virtual_slot"), struct("*").alias("record")
    )
    assigned = assigned.withColumn("shard", slot_map.shard(col("virtual_slot")))
    sort_keys = ["shard", "virtual_slot", "record.doc_id"]
    sorted_records = assigned.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_records.write.partitionBy("shard").parquet(output_path)


def _record_size() -> Column:
    return octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD


def _assign_slot(num_slots: int, scattered: list[int]) -> Column:
    text_slot, id_slot = (
        pmod(xxhash64(key), lit(num_slots)) for key in (text_or_empty(), doc_id())
    )
    return when(text_slot.isin(scattered), id_slot).otherwise(text_slot).cast("int")


def _bytes_per_slot(docs: DataFrame, num_slots: int, scattered: list[int]) -> list[int]:
    slot_sizes = dict(
        docs.groupBy(_assign_slot(num_slots, scattered))
        .agg(F.sum(_record_size()))
        .collect()
    )
    return [slot_sizes.get(slot, 0) for slot in range(num_slots)]


def _rebalance_slots(
    assignments: list[int], slot_sizes: list[int], num_shards: int, slack: float
) -> list[int]:
    """Place unassigned slots on the least loaded shards, then greedily move slots to reduce skew."""
    slots_by_shard: list[set[int]] = [set() for _ in range(num_shards)]
    loads = [0] * num_shards

    def assign(slot: int, shard: int) -> None:
        assignments[slot] = shard
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_sizes[slot]

    def find_least_loaded() -> int:
        return min(
            range(num_shards),
            key=lambda shard: (loads[shard], len(slots_by_shard[shard])),
        )

    unassigned = []
    for slot, shard in enumerate(assignments):
        if 0 <= shard < num_shards:
            assign(slot, shard)
        else:
            unassigned.append(slot)
    for slot in sorted(unassigned, key=lambda slot: -slot_sizes[slot]):
        assign(slot, find_least_loaded() if slot_sizes[slot] else slot % num_shards)

    source_shards = set(range(num_shards))
    while source_shards:
        source, target = (
            max(source_shards, key=lambda shard: (loads[shard], shard)),
            find_least_loaded(),
        )
        imbalance = loads[source] - loads[target]
        movable = [
            slot for slot in slots_by_shard[source] if 0 < slot_sizes[slot] < imbalance
        ]
        if imbalance <= slack or not movable:
            source_shards.remove(source)
            continue
        slot = min(
            movable, key=lambda slot: (abs(imbalance - 2 * slot_sizes[slot]), slot)
        )
        slots_by_shard[source].remove(slot)
        loads[source] -= slot_sizes[slot]
        assign(slot, target)
    return assignments
