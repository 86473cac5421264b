"""Permissive ingestion: load valid records and quarantine invalid ones."""

from functools import partial

from pyspark.sql import DataFrame

from patronage.operators import triage
from patronage.plans import catalog
from patronage.plans.concurrent import run_concurrently
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore


def load_with_quarantine(store: TableStore, records: DataFrame) -> DataFrame:
    """Load new files and return the audit rows for all loaded files.

    A file's typed lines, quarantined records and audit row are committed atomically. Files
    already in the audit table are skipped, so the load is idempotent.
    """
    if catalog.FILE_AUDIT in store:
        records = records.join(store.read(catalog.FILE_AUDIT), "file_id", "left_anti")
    classified = materialize(triage.classify_records(records))
    with store.transaction():
        loaded, quarantined = run_concurrently(
            store.spark,
            partial(
                store.append, catalog.LOADED_LINES, triage.get_valid_lines(classified)
            ),
            partial(
                store.append,
                catalog.QUARANTINED_RECORDS,
                triage.get_quarantined_records(classified),
            ),
        )
        store.append(
            catalog.FILE_AUDIT, triage.build_file_audit(records, loaded, quarantined)
        )
    return store.read(catalog.FILE_AUDIT)
