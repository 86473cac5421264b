"""Tests for building, resuming, auditing and publishing the stored warehouse."""

import json
import shutil
from pathlib import Path

import pytest
from patronage.operators import customers
from patronage.plans import catalog
from patronage.plans.quarantine import load_with_quarantine
from patronage.plans.warehouse import (
    SourceKind,
    build_warehouse,
    open_warehouse,
    publish_views,
)
from patronage.queries import checks, modelling, sql
from patronage.queries.context import get_build_source
from patronage.sources.store import TableStore
from patronage.sources.tables import read_table
from tests.support.compare import run_duckdb_query, assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def exports(messy):
    return get_build_source(messy, SourceKind.RECORDS)


def read_warehouse_tables(store):
    return {name: to_multiset(store.read(name)) for name in catalog.WAREHOUSE_TABLES}


def get_rewritten_tables(before, after):
    unchanged_tables = [
        name for name in before.tables if before.folders(name) == after.folders(name)
    ]
    return set(catalog.WAREHOUSE_TABLES) - set(unchanged_tables)


def test_dimension_reports_anchor_date_and_status_counts(spark, messy, target):
    modelling.dim_customers(spark, messy, target)
    ((anchor_date,),) = run_duckdb_query(messy, sql.statement("dataset_last_date"))[1]
    status_counts = dict(run_duckdb_query(messy, sql.statement("dim_status_counts"))[1])
    report_rows = TableStore(spark, target).read(catalog.STATUS_REPORT).collect()
    assert report_rows == [
        (anchor_date, status_counts["Active"], status_counts["Churned"])
    ]


def test_reloading_files_is_idempotent(spark, messy, target):
    store = TableStore(spark, target)
    records_df = read_table(spark, messy, "export_records")
    load_with_quarantine(store, records_df.filter("file_id IN (0, 2, 7)"))
    assert_matches_sql(
        load_with_quarantine(store, records_df), messy, "csv_load_quarantine"
    )
    assert_matches_sql(store.read(catalog.LOADED_LINES), messy, "stream_csv_staging")
    not_loaded_df = records_df.filter("record_no > 1").join(
        store.read(catalog.LOADED_LINES), ["file_id", "record_no"], "left_anti"
    )
    quarantined_df = store.read(catalog.QUARANTINED_RECORDS).filter(
        "reason IS NOT NULL"
    )
    assert to_multiset(quarantined_df.select(records_df.columns)) == to_multiset(
        not_loaded_df
    )


def test_preview_returns_subset_of_each_layer(spark, messy):
    preview_rows = checks.preview(spark, messy).collect()
    layers = {
        "staging": ("FROM order_lines", 5),
        "orders": (sql.statement("entity_orders"), 5),
        "base": (sql.statement("order_level_base"), 50),
        "dimension": (sql.statement("dim_customers"), 50),
        "summary": (sql.statement("customer_behavior_summary"), 100),
    }
    for name, (statement, row_limit) in layers.items():
        columns, reference_rows = run_duckdb_query(messy, statement)
        layer_rows = [row for row in preview_rows if row.table_name == name]
        assert sorted(row.row_no for row in layer_rows) == list(
            range(1, min(row_limit, len(reference_rows)) + 1)
        )
        parsed_rows = [json.loads(row.row_json, parse_float=str) for row in layer_rows]
        actual_rows = to_multiset(
            [str(fields.get(column)) for column, _ in columns] for fields in parsed_rows
        )
        assert actual_rows <= to_multiset(
            [str(value) for value in row] for row in reference_rows
        )
