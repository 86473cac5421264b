"""Named Parquet tables under one root folder, with atomic multi-table commits.

Overwriting a Parquet folder in place leaves a partial table if the job fails. Instead, every
write goes to a new folder, and a small versioned commit file records which folders make up
each table. No data is deleted until `remove_unused` is called.
"""

import copy
import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from patronage.operators.sieve import apply_bloom_filter
from patronage.operators.skew import null_safe_join
from patronage.sources import files
from patronage.sources.footers import get_count_pushdown_session
from patronage.sources.tables import create_empty_df

_COMMITS_DIR = "_commits"
_PARTITION = "partition"
# Number of same-rank parts to compact into one, which keeps the part count logarithmic.
_COMPACTION_FAN_IN = 8


class _TablePart(NamedTuple):
    """A data folder (`rows`), a tombstone folder (`hides`), or both.

    Tombstones are keys that mark matching rows in earlier parts as deleted.
    """

    rows: str | None
    hides: str | None
    rank: int


class TableStore:
    """The tables under `root` at the latest commit, or a read-only snapshot at an older `version`.

    Only one writer at a time is supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        filenames = files.list_names(spark, f"{self.root}/{_COMMITS_DIR}")
        versions = [
            int(name.removesuffix(".json"))
            for name in filenames
            if name.endswith(".json")
        ]
        self.version = version or max(versions, default=0)
        self.is_latest = self.version == max(versions, default=0)
        self._state: dict[str, dict] = {"tables": {}, "notes": {}}
        if self.version:
            self._state = json.loads(
                files.read_text(spark, self._commit_file(self.version))
            )
        self._in_transaction = False

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def tables(self) -> list[str]:
        """The names of all tables."""
        return list(self._state["tables"])

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit the block's changes atomically on exit, or roll them back on failure."""
        if self._in_transaction:
            yield
            return
        previous_state = copy.deepcopy(self._state)
        self._in_transaction = True
        try:
            yield
            if self._state != previous_state:
                commit_path = self._commit_file(self.version + 1)
                files.write_text_atomically(
                    self.spark, commit_path, json.dumps(self._state)
                )
                self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned DataFrame.

        If `near` is given, prune the scan to the partitions that its rows map to.
        """
        return self._visible_rows(
            name, self._parts(name), self._partitions_near(name, near)
        )

    def read_around(
        self, name: str, keys: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows that pass a null-safe Bloom filter on `keys`.

        The result may include false positives. Filtered-out rows are never shuffled.
        Partitions are pruned using `near` if given, otherwise using `keys`.
        """
        partitions = self._partitions_near(name, keys if near is None else near)
        return self._visible_rows(name, self._parts(name), partitions, wanted=keys)

    def read_matching(
        self, name: str, keys: DataFrame, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows matching `keys`, like `read_around` but without false positives."""
        return null_safe_join(
            self.read_around(name, keys, near), keys, keys.columns, "left_semi"
        )

    def read_to_count(self, *names: str) -> dict[str, DataFrame]:
        """Return DataFrames by table name, with `count` pushed down to the Parquet footers.

        Tables with tombstones still require a scan. The DataFrames belong to a separate session.
        """
        reader = copy.copy(self)
        reader.spark = get_count_pushdown_session(self.spark)
        return {name: reader.read(name) for name in names}

    def create(
        self, name: str, schema: StructType, partition: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist.

        `partition` is a low-cardinality integer SQL expression used to partition the files.
        """
        with self.transaction():
            metadata = {
                "schema": schema.jsonValue(),
                "key": None,
                "parts": [],
                "partition": partition,
            }
            self._state["tables"].setdefault(name, metadata)

    def drop(self, *names: str) -> None:
        """Drop the given tables if they exist, leaving their data files in place."""
        with self.transaction():
            for name in names:
                self._state["tables"].pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, partition: str | None = None
    ) -> DataFrame:
        """Overwrite the table with `rows` and return them as stored."""
        with self.transaction():
            self.drop(name)
            self.create(name, rows.schema, partition)
            self._add(name, _TablePart(self._write(name, rows), hides=None, rank=0))
        return self.read(name)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` and return them as stored. Missing columns are read as null."""
        with self.transaction():
            self.create(name, rows.schema)
            folder = self._write(name, rows)
            self._add(name, _TablePart(folder, hides=None, rank=1))
        return self._scan(name, folder)

    def upsert(self, name: str, rows: DataFrame, key_columns: list[str]) -> DataFrame:
        """Upsert `rows` on `key_columns` and return them as stored."""
        with self.transaction():
            self.create(name, rows.schema)
            self._use_key(name, key_columns)
            folder = self._write(name, rows)
            self._add(name, _TablePart(folder, hides=folder, rank=1))
        return self._scan(name, folder)

    def retract(self, name: str, keys: DataFrame) -> DataFrame:
        """Delete the rows matching `keys` and return the distinct keys as stored."""
        with self.transaction():
            self._use_key(name, keys.columns)
            folder = self._write(name, keys.distinct(), only_keys=True)
            self._add(name, _TablePart(rows=None, hides=folder, rank=1))
        return self._scan(name, folder).select(keys.columns)

    def compact(self, *names: str) -> None:
        """Rewrite tables that have tombstones so reads need no join. Defaults to all tables."""
        for name in names or self.tables:
            if any(part.hides for part in self._parts(name)[1:]):
                self.replace(name, self.read(name), self._table(name).get("partition"))

    def rekey(self, name: str, key_columns: list[str]) -> None:
        """Allow `key_columns` as the merge key, rewriting the table if it uses a different one."""
        if self._table(name)["key"] not in (None, key_columns):
            self.replace(name, self.read(name), self._table(name).get("partition"))

    def note(self, name: str) -> Any:
        """Return the job progress metadata stored under `name`, or None if unset."""
        return self._state["notes"].get(name)

    def set_note(self, name: str, value: Any) -> None:
        """Set a JSON-serializable metadata value, committed atomically with the transaction."""
        with self.transaction():
            self._state["notes"][name] = value

    def folders(self, name: str) -> list[str]:
        """List the table's data folders, which may still contain deleted or superseded rows."""
        return [self._path(name, part.rows) for part in self._parts(name) if part.rows]

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by superseded versions and uncommitted writes."""
        unused = []
        for name in files.list_names(self.spark, f"{self.root}/tables"):
            parts = self._parts(name) if name in self else []
            referenced = {
                folder for part in parts for folder in (part.rows, part.hides)
            }
            existing = files.list_names(self.spark, f"{self.root}/tables/{name}")
            unused += [
                self._path(name, folder)
                for folder in existing
                if folder not in referenced
            ]
        return unused

    def remove_unused(self) -> list[str]:
        """Delete the unreferenced folders written by this process and return their paths.

        Earlier versions become unreadable. Folders written by other processes are not deleted.
        """
        return files.remove_owned_folders(
            self.spark, TableStore(self.spark, self.root).unused_folders()
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/{_COMMITS_DIR}/{version:012d}.json"

    def _path(self, name: str, folder: str) -> str:
        return f"{self.root}/tables/{name}/{folder}"

    def _table(self, name: str) -> dict:
        if name not in self:
            raise KeyError(f"{self.root} holds no table {name}")
        return self._state["tables"][name]

    def _parts(self, name: str) -> list[_TablePart]:
        return [_TablePart(**part) for part in self._table(name)["parts"]]

    def _partitions_near(self, name: str, rows: DataFrame | None) -> set[int] | None:
        if rows is None or not (partition_expr := self._table(name).get("partition")):
            return None
        return {row[0] for row in rows.selectExpr(partition_expr).distinct().collect()}

    def _use_key(self, name: str, key_columns: list[str]) -> None:
        table = self._table(name)
        if table["key"] not in (None, key_columns):
            raise ValueError(
                f"{name} is changed by {table['key']}, not by {key_columns}"
            )
        table["key"] = key_columns

    def _write(self, name: str, rows: DataFrame, only_keys: bool = False) -> str:
        path = files.allocate_folder(f"{self.root}/tables/{name}")
        if only_keys or not (partition_expr := self._table(name).get("partition")):
            rows.write.parquet(path)
        else:
            # Rebalance to split large partitions across multiple tasks and files.
            rebalanced = rows.withColumn(_PARTITION, expr(partition_expr)).hint(
                "rebalance", _PARTITION
            )
            rebalanced.write.partitionBy(_PARTITION).parquet(path)
        return path.rpartition("/")[2]

    def _scan(
        self, name: str, *folders: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(self._table(name)["schema"])
        paths = [self._path(name, folder) for folder in folders]
        if partitions is not None:
            paths = [
                subpath
                for path in paths
                for subpath in self._paths_within(path, partitions)
            ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _paths_within(self, path: str, partitions: Collection[int]) -> list[str]:
        """Return the paths of the requested partitions, or just `path` if none can be pruned."""
        requested = {f"{_PARTITION}={value}" for value in partitions}
        existing = {
            subdir
            for subdir in files.list_names(self.spark, path)
            if subdir.startswith(_PARTITION)
        }
        if existing and existing <= requested:
            return [path]
        return [f"{path}/{subdir}" for subdir in sorted(existing & requested)]

    def _add(self, name: str, part: _TablePart) -> None:
        parts = [*self._parts(name), part]
        while (
            len(parts) >= _COMPACTION_FAN_IN
            and parts[-_COMPACTION_FAN_IN].rank == parts[-1].rank
        ):
            parts[-_COMPACTION_FAN_IN:] = [
                self._fold(name, parts[-_COMPACTION_FAN_IN:])
            ]
        self._table(name)["parts"] = [part._asdict() for part in parts]

    def _fold(self, name: str, parts: list[_TablePart]) -> _TablePart:
        data_folder = self._write(name, self._visible_rows(name, parts))
        tombstone_folder = None
        if folders := [part.hides for part in parts if part.hides]:
            keys = self._scan(name, *folders).select(self._table(name)["key"])
            tombstone_folder = self._write(name, keys.distinct(), only_keys=True)
        return _TablePart(data_folder, tombstone_folder, parts[0].rank + 1)

    def _visible_rows(
        self,
        name: str,
        parts: list[_TablePart],
        partitions: Collection[int] | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Merge parts on read, dropping rows that match a tombstone in a later part.

        If `wanted` is given, prefilter the rows with a Bloom filter on those keys.
        """
        data_folders = {i: part.rows for i, part in enumerate(parts) if part.rows}
        tombstone_folders = {
            i: part.hides for i, part in enumerate(parts) if part.hides and i > 0
        }
        if not data_folders or not tombstone_folders:
            rows = self._scan(name, *data_folders.values(), partitions=partitions)
            return rows if wanted is None else apply_bloom_filter(rows, wanted)

        def scan_with_part_index(
            folders: dict[int, str], partitions: Collection[int] | None
        ) -> DataFrame:
            scans = [
                self._scan(name, folder, partitions=partitions).withColumn(
                    "_part", lit(i)
                )
                for i, folder in folders.items()
            ]
            return reduce(DataFrame.union, scans)

        rows = scan_with_part_index(data_folders, partitions)
        tombstones = scan_with_part_index(tombstone_folders, None)
        if wanted is not None:
            rows = apply_bloom_filter(rows, wanted)
        key_columns = self._table(name)["key"]
        tombstones = tombstones.select(
            [col(c).alias(f"_hidden_{c}") for c in (*key_columns, "_part")]
        )
        key_conditions = [
            col(column).eqNullSafe(col(f"_hidden_{column}")) for column in key_columns
        ]
        precedes_tombstone = col("_part") < col("_hidden__part")
        return rows.join(
            tombstones, [*key_conditions, precedes_tombstone], "left_anti"
        ).drop("_part")
