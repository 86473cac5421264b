"""Tests that row counts are exact and do not require rescanning stored tables."""

from patronage.operators.insights import get_top_ltv_customers
from patronage.plans import catalog, steps
from patronage.sources.footers import get_count_pushdown_session
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore
from tests.support.plans import record_plans
from tests.support.tables import create_source_df, make_order_line

LINES = 50 * [
    make_order_line("A", "O1", 0),
    make_order_line("A", "O2", None),
    make_order_line(None, None, None, sales=None, product=None),
]


def test_audit_counts_rows_and_nulls_without_full_scan(spark, target, monkeypatch):
    store = TableStore(spark, target)
    steps.store_entities(
        store, steps.store_staging_table(store, create_source_df(spark, LINES))
    )
    store.replace(catalog.DUPLICATE_ORDERS, create_source_df(spark, []))
    plans = record_plans(monkeypatch)
    assert steps.store_audit(store).first().asDict() == {
        catalog.STAGING: 150,
        catalog.ORDERS: 3,
        catalog.CUSTOMERS: 2,
        catalog.PRODUCTS: 2,
        catalog.ORDER_ITEMS: 150,
        catalog.DUPLICATE_ORDERS: 0,
        "null_order_dates": 100,
        "null_sales": 50,
    }
    assert 0 < plans.scanned_rows() < len(LINES)


def test_audit_excludes_retracted_lines(spark, target):
    store = TableStore(spark, target)
    lines_df = steps.store_staging_table(store, create_source_df(spark, LINES))
    store.retract(
        catalog.STAGING, lines_df.select("order_id").filter("order_id IS NULL")
    )
    store.append(catalog.STAGING, create_source_df(spark, LINES[:3]))
    assert steps.store_audit(store).first() == (103, 52, 1)


def test_count_pushdown_session_inherits_config_without_modifying_parent(
    spark, settings
):
    settings({"spark.sql.files.maxPartitionBytes": "7m"})
    original_conf = spark.conf.getAll
    assert (
        get_count_pushdown_session(spark).conf.get("spark.sql.files.maxPartitionBytes")
        == "7m"
    )
    assert spark.conf.getAll == original_conf


def test_top_quintile_rescans_only_candidate_rows(spark, monkeypatch):
    customers_df = spark.range(5000).selectExpr(
        "string(id) customer_id", "decimal(id) total_revenue"
    )
    summary_df = materialize(customers_df)
    plans = record_plans(monkeypatch)
    assert len(get_top_ltv_customers(summary_df).collect()) == 1000
    assert plans.scanned_rows() < 4 * 5000
