"""Build, resume, audit and publish the ten-table warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from enum import StrEnum
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import SparkSession

from patronage.dialect import DEFAULT_DIALECT, Dialect
from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.plans import catalog, steps
from patronage.plans.concurrent import run_concurrently
from patronage.sources import files
from patronage.sources.csv_files import list_csv_files, read_csv_records
from patronage.sources.store import TableStore
from patronage.sources.tables import read_with_schema

log = logging.getLogger(__name__)

_FINISHED_STEPS_KEY = "finished_steps"
_LIMITS_KEY = "limits"
_LAST_FINISHED_VERSION_KEY = "last_finished_version"


class SourceKind(StrEnum):
    """Supported input formats for a build's order lines. All except CSV are Parquet tables."""

    CSV = "csv"
    RECORDS = "export_records"
    LANDED = "landed_lines"
    TYPED = "order_lines"


@dataclass(frozen=True)
class Source:
    """The input to a build. Typed lines are staged as is, without creating a landing table."""

    path: str
    kind: SourceKind = SourceKind.CSV
    dialect: Dialect = DEFAULT_DIALECT


class _Step(NamedTuple):
    """A build step: its main output table, the function to run, and its dependencies.

    A step that does not depend on the previous one sets `alongside` to run concurrently with it.
    """

    table: str
    run: Callable[..., object]
    inputs: tuple[str, ...] = ()
    settings: str = ""
    alongside: bool = False


def build_warehouse(
    spark: SparkSession,
    source: Source,
    target: str,
    limits: Limits = DEFAULT_LIMITS,
    *,
    resume: bool = False,
    stop_after: str | None = None,
) -> TableStore:
    """Build the warehouse under `target`, replacing any previous build.

    Each step commits its tables atomically with its completion marker, so an interrupted run
    never exposes a partially written table. `open_warehouse` keeps serving the previous build
    until the final step commits. That step also writes the `build_audit` table.

    Args:
        spark: the Spark session.
        source: the source of the order lines.
        target: the warehouse directory.
        limits: the churn and value thresholds.
        resume: reuse tables already built from the same input files and thresholds.
        stop_after: the table after which to stop, for a partial build.
    """
    store = TableStore(spark, target)
    plan = _plan_source_steps(spark, source) + _plan_model_steps(limits)
    if stop_after is not None:
        tables = [step.table for step in plan]
        if stop_after not in tables:
            raise ValueError(
                f"a build can stop after one of {tables}, not after {stop_after}"
            )
        plan = plan[: tables.index(stop_after) + 1]

    last_finished_version = (
        store.version if _is_finished(store) else store.note(_LAST_FINISHED_VERSION_KEY)
    )
    finished_steps = (store.note(_FINISHED_STEPS_KEY) or []) if resume else []
    planned_steps = [[step.table, step.settings] for step in plan]
    next_index = sum(
        finished_steps[:count] == planned_steps[:count]
        for count in range(1, len(plan) + 1)
    )
    while next_index < len(plan):
        ready_steps = [
            plan[next_index],
            *takewhile(lambda step: step.alongside, plan[next_index + 1 :]),
        ]
        next_index += len(ready_steps)
        log.info("building %s", " and ".join(step.table for step in ready_steps))
        with store.transaction():
            run_concurrently(
                spark,
                *[
                    partial(s.run, store, *map(store.read, s.inputs))
                    for s in ready_steps
                ],
            )
            store.set_note(_FINISHED_STEPS_KEY, planned_steps[:next_index])
            store.set_note(_LIMITS_KEY, _serialize_limits(limits))
            store.set_note(_LAST_FINISHED_VERSION_KEY, last_finished_version)
            if _is_finished(store):
                steps.store_audit(store)
    return store


def open_warehouse(
    spark: SparkSession, target: str, *, to_change: bool = False
) -> TableStore:
    """Open the last finished build under `target`, even if a rebuild is running or interrupted.

    Opening for writes (`to_change`) fails during an unfinished rebuild, because the rebuild
    would overwrite the changes.
    """
    store = TableStore(spark, target)
    if _is_finished(store):
        return store
    if not store.note(_LAST_FINISHED_VERSION_KEY):
        raise ValueError(
            f"{target} holds no finished build; run or resume the build first"
        )
    if to_change:
        raise ValueError(f"{target} is being rebuilt; finish or resume the build first")
    return TableStore(spark, target, store.note(_LAST_FINISHED_VERSION_KEY))


def read_stored_limits(store: TableStore) -> Limits:
    """Return the thresholds the warehouse was built with."""
    churn_days, high_value, mid_value = store.note(_LIMITS_KEY).split()
    return Limits(int(churn_days), Decimal(high_value), Decimal(mid_value))


def vacuum_warehouse(spark: SparkSession, target: str) -> list[str]:
    """Delete the files this process wrote for superseded builds and refreshes.

    Only call this when no job is reading an older version. Returns the unreferenced directories
    that were kept because other processes wrote them.
    """
    store = open_warehouse(spark, target, to_change=True)
    store.remove_unused()
    return store.unused_folders()


def publish_views(spark: SparkSession, target: str) -> list[str]:
    """Register a finished warehouse's tables, violations and reports as temp views for `spark.sql`.

    The views read the stored files, so any session can call this without a rebuild. They stay
    pinned to the build they were created from, even while a newer one runs.
    """
    store = open_warehouse(spark, target)
    public_tables = (
        *catalog.WAREHOUSE_TABLES,
        *catalog.VIOLATION_TABLES,
        *catalog.REPORT_TABLES,
    )
    view_names = [name for name in public_tables if name in store]
    for name in view_names:
        store.read(name).createOrReplaceTempView(name)
    return view_names


def _plan_source_steps(spark: SparkSession, source: Source) -> list[_Step]:
    ingest = partial(_ingest_source, source=source)
    source_fingerprint = (
        f"{source.kind} {source.dialect} {files.fingerprint(spark, source.path)}"
    )
    if source.kind == SourceKind.TYPED:
        return [_Step(catalog.STAGING, ingest, settings=source_fingerprint)]
    stage = partial(
        steps.stage_landed, month_first=source.dialect.month_first, by_order=True
    )
    return [
        _Step(catalog.LANDING, ingest, settings=source_fingerprint),
        _Step(catalog.STAGING, stage, (catalog.LANDING,)),
    ]


def _plan_model_steps(limits: Limits) -> list[_Step]:
    customer_tables = (catalog.CUSTOMERS, catalog.CUSTOMER_TOTALS)
    store_dimension = partial(steps.store_dimension, limits=limits)
    store_summary = partial(steps.store_summary, limits=limits)
    return [
        _Step(catalog.BASE, steps.store_base, (catalog.STAGING,)),
        _Step(catalog.FACTS, steps.store_facts, (catalog.BASE,)),
        _Step(
            catalog.CUSTOMERS, steps.store_entities, (catalog.STAGING,), alongside=True
        ),
        _Step(
            catalog.DIMENSION, store_dimension, customer_tables, str(limits.churn_days)
        ),
        _Step(
            catalog.SUMMARY,
            store_summary,
            customer_tables,
            _serialize_limits(limits),
            alongside=True,
        ),
    ]


def _ingest_source(store: TableStore, source: Source) -> None:
    """Drop all existing tables and ingest the source as the warehouse's first table."""
    spark = store.spark
    separator = source.dialect.separator
    store.drop(*store.tables)
    match source.kind:
        case SourceKind.CSV:
            store.replace(catalog.EXPORT_FILES, list_csv_files(spark, source.path))
            steps.land_records(
                store, read_csv_records(spark, source.path, separator), separator
            )
        case SourceKind.RECORDS:
            steps.land_records(
                store, read_with_schema(spark, source.path, source.kind), separator
            )
        case SourceKind.LANDED:
            store.replace(
                catalog.LANDING, read_with_schema(spark, source.path, source.kind)
            )
        case SourceKind.TYPED:
            steps.store_staging_table(
                store, read_with_schema(spark, source.path, source.kind)
            )
        case _:
            raise ValueError(f"unknown kind of source: {source.kind}")


def _is_finished(store: TableStore) -> bool:
    return catalog.SUMMARY in dict(store.note(_FINISHED_STEPS_KEY) or [])


def _serialize_limits(limits: Limits) -> str:
    return f"{limits.churn_days} {limits.high_value} {limits.mid_value}"
