"""Tests for the reports on a small dataset, with all expected values calculated by hand.

The latest order is a guest order on day 120 (1 May). Customer A orders on days 0, 0 and 91, totalling
exactly 3000. B has been inactive for exactly 90 days and C for 91. D has null order date and sales.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from patronage import Limits, cli
from patronage.operators import accounts, quality, repurchase, segmentation
from patronage.plans import catalog, snapshots
from patronage.plans.warehouse import SourceKind, build_warehouse
from patronage.queries import Shop
from patronage.queries.context import get_build_source
from patronage.queries.registry import QUERIES
from patronage.sources.store import TableStore
from tests.support.compare import to_multiset
from tests.support.plans import record_plans
from tests.support.tables import day, create_source_df, make_order_line, write_tables

JAN, FEB, MAR, APR, MAY = (date(2023, month, 1) for month in range(1, 6))
HIGH = "High Value"
MID = "Mid Value"
LOW = "Low Value"
ACTIVE, CHURNED = "Active", "Churned"
D = Decimal

LINES = [
    make_order_line(
        "A",
        "O1",
        0,
        "1000",
        segment="Home",
        discount=D("0.29"),
        category="Ink",
        row_id=1,
    ),
    make_order_line("A", "O2", 0, "500", segment="Home", category="Ink", row_id=2),
    make_order_line("A", "O3", 91, "1500", "P2", segment="Firm", row_id=3),
    make_order_line("B", "O4", 30, "200", segment="Home", category="Pens"),
    make_order_line("B", "O4", 30, "300", segment="Home", category="Pens"),
    make_order_line("C", "O5", 29, "999.99", "P2", segment="Home", discount=D("0")),
    make_order_line("C", "O5", 29, "5", None, segment="Home"),
    make_order_line("D", "O6", None, None, "P2"),
    make_order_line(None, "O7", 120, "10", "P2"),
]
FEED_MESSAGES = [
    make_order_line("C", "O8", 121, "0.01", message_id=1, sent_at=datetime(2025, 1, 1))
] * 2

EXPECTED_REPORTS = {
    "one_time_buyer_share": [(5, 3, 60)],
    "first_purchase_churn": [(5, 2, 40)],
    "cohort_retention": [(JAN, 0, 3, 3, 100), (JAN, 3, 3, 1, D("33.33"))],
    "cohort_ltv_curve": [
        (JAN, 0, 3, D("3499.99"), D("3499.99"), D("1166.66")),
        (JAN, 1, 3, 0, D("3499.99"), D("1166.66")),
        (JAN, 2, 3, 0, D("3499.99"), D("1166.66")),
        (JAN, 3, 3, 1500, D("4999.99"), D("1666.66")),
    ],
    "new_vs_repeat_revenue": [
        (JAN, "first", 3, 3, D("2999.99"), 290, 0, D("85.71")),
        (JAN, "repeat", 1, 1, 500, 0, 0, D("14.29")),
        (APR, "repeat", 1, 1, 1500, 0, 0, 100),
        (MAY, "guest", 1, 0, 10, 0, 0, 100),
    ],
    "entity_grain_audit": [
        ("orders", 7, 7, 0),
        ("customers", 6, 5, 1),
        ("products", 4, 3, 1),
        ("order_items", 9, 8, 1),
    ],
    "order_totals_reconciled": [
        ("A", "O1", day(0), 1000, None, 290, None, 1000, 0),
        ("A", "O2", day(0), 500, None, None, None, 500, 0),
        ("A", "O3", day(91), 1500, None, None, None, 1500, 0),
        ("B", "O4", day(30), 500, None, None, None, 1000, 500),
        ("C", "O5", day(29), D("1004.99"), None, 0, None, D("999.99"), -5),
        ("D", "O6", None, None, None, None, None, None, None),
        (None, "O7", day(120), 10, None, None, None, 10, 0),
    ],
    "overcount_by_cause": [
        (False, False, False, 5, 3010, 3010, 0),
        (False, True, False, 1, 500, 1000, 500),
        (False, False, True, 1, D("1004.99"), D("999.99"), -5),
    ],
    "daily_active_customers": [
        (
            day(offset),
            int(offset in (0, 29, 30, 91)),
            1 + (offset >= 29) + (offset >= 30),
            0,
        )
        for offset in range(92)
    ],
    "monthly_lifecycle_flows": [
        (JAN, 3, 0, 0, 0, 3, 0),
        *[(month, 0, 3, 0, 0, 3, 0) for month in (FEB, MAR, APR)],
    ],
    "customer_activity_spells": [
        ("A", 1, day(0), day(0), 2, 1500, None, False),
        ("A", 2, day(91), day(91), 1, 1500, 91, True),
        ("B", 1, day(30), day(30), 1, 1000, None, True),
        ("C", 1, day(29), day(29), 1, D("999.99"), None, False),
    ],
    "churn_window_sensitivity": [
        (30, 1, 3, D("1999.99"), 1),
        (60, 1, 3, D("1999.99"), 1),
        (90, 2, 2, D("999.99"), 1),
        *[(days, 3, 1, 0, 0) for days in (120, 180, 365)],
    ],
    "repeat_purchase_funnel": [
        (1, 4, 1, 25, 1000, None),
        (2, 1, 1, 100, 500, 0),
        (3, 1, 0, 0, 1500, 91),
    ],
    "purchase_gap_percentiles": [(HIGH, 2, 0, 0, 91, 91, 91, 91)],
    "second_order_survival": [
        (0, 3, 1, 0, 2 / 3),
        (90, 2, 0, 1, 2 / 3),
        (91, 1, 0, 1, 2 / 3),
    ],
    "winback_rate_by_tier": [(MID, 30, 1, 1, 100)],
    "rfm_scores": [
        ("A", day(91), 3, 3000, 4, 4, 4),
        ("B", day(30), 1, 1000, 2, 1, 2),
        ("C", day(29), 1, D("999.99"), 1, 1, 1),
    ],
    "top_customers_per_segment": [
        ("Firm", 1, "A", 3000, ACTIVE, 100),
        ("Home", 1, "A", 3000, ACTIVE, 60),
        ("Home", 2, "B", 1000, ACTIVE, 20),
        ("Home", 3, "C", D("999.99"), CHURNED, 20),
    ],
    "summary_change_report": [
        ("B", ACTIVE, CHURNED, MID, MID, 1000, 1000),
        ("C", CHURNED, ACTIVE, LOW, MID, D("999.99"), 1000),
    ],
    "first_discount_outcomes": [
        (20, 1, 1, 0, 3000),
        (0, 1, 0, 1, D("999.99")),
        (None, 2, 0, 1, 1000),
    ],
    "first_order_drivers": [
        ("category", "Ink", 1, 1, 0, 3000),
        ("category", "Pens", 1, 0, 0, 1000),
        ("category", None, 2, 0, 2, D("999.99")),
        ("ship_mode", None, 4, 1, 2, D("1666.66")),
        ("region", None, 4, 1, 2, D("1666.66")),
    ],
    "customer_attribute_history": [
        ("A", 1, None, "Home", day(0), day(91), False),
        ("A", 2, None, "Firm", day(91), None, True),
        ("B", 1, None, "Home", day(30), None, True),
        ("C", 1, None, "Home", day(29), None, True),
    ],
    "dim_products": [
        ("P1", None, "Ink", None, 2, day(0), day(30), 2000, 2, 1),
        ("P2", None, None, None, 1, day(29), day(120), D("2509.99"), 3, 0),
    ],
}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("tiny"), order_lines=LINES, line_feed=FEED_MESSAGES
    )
    warehouse = build_warehouse(
        spark, get_build_source(data_dir, SourceKind.TYPED), f"{data_dir}/warehouse"
    )
    return Shop(data_dir, warehouse.root)


@pytest.fixture(scope="module")
def facts(spark, tiny):
    return TableStore(spark, tiny.warehouse).read(catalog.FACTS)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, tiny, name):
    assert to_multiset(QUERIES[name](spark, tiny)) == to_multiset(
        EXPECTED_REPORTS[name]
    )


def test_cube_counts_multi_segment_customer_once(spark, tiny):
    cells = {
        row[:4]: row[4:]
        for row in QUERIES["customer_value_cube"](spark, tiny).collect()
    }
    assert cells[True, None, None, None] == (4, D("4999.99"), 1250)
    assert cells[False, None, None, None] == (1, 0, 0)
    assert cells[False, "Home", None, ACTIVE] == (2, 4000, 2000)
    assert (
        cells[True, None, HIGH, ACTIVE]
        == cells[False, "Firm", None, None]
        == (1, 3000, 3000)
    )


def test_tier_migration_includes_cutoff_date_in_prior_period(facts):
    assert to_multiset(segmentation.compute_value_tier_migration(facts, days=91)) == {
        (MID, ACTIVE, HIGH, ACTIVE, 1, 1500): 1,
        ("New", "New", MID, ACTIVE, 1, 1000): 1,
        (LOW, ACTIVE, LOW, CHURNED, 1, 0): 1,
        ("New", "New", LOW, CHURNED, 1, 0): 1,
    }


def test_overdue_requires_exceeding_typical_purchase_gap(spark, tmp_path):
    order_days = {"on time": (0, 50), "late": (0, 49), "latest": (100,)}
    rows = [
        make_order_line(customer_id, f"{customer_id}{order_day}", order_day, "1500")
        for customer_id in order_days
        for order_day in order_days[customer_id]
    ]
    overdue_df = QUERIES["overdue_high_value"](
        spark, write_tables(tmp_path, order_lines=rows)
    )
    assert overdue_df.collect() == [("late", 3000, 49, day(49), 51, day(140))]


def test_detects_first_order_with_purchase_gap(facts):
    invalid_facts_df = facts.withColumn("is_first_order", col("order_number") != 2)
    assert quality.check_first_order_gaps(invalid_facts_df).collect() == [(7, 6, 1)]
    assert [
        row.order_id
        for row in quality.find_first_orders_with_gap(invalid_facts_df).collect()
    ] == ["O3"]


def test_reports_apply_custom_churn_threshold(spark, tiny, target):
    short_window_shop = Shop(warehouse=tiny.warehouse, limits=Limits(churn_days=30))
    assert sorted(
        QUERIES["monthly_lifecycle_flows"](spark, short_window_shop).collect()
    ) == [
        (JAN, 3, 0, 0, 0, 3, 0),
        (FEB, 0, 2, 0, 1, 2, 1),
        (MAR, 0, 0, 0, 2, 0, 3),
        (APR, 0, 0, 1, 0, 1, 2),
    ]
    options = ["--warehouse", tiny.warehouse, "--churn-days", "120", "--output", target]
    cli.main(["query", "status_distribution", *options])
    assert dict(spark.read.parquet(target).collect()) == {ACTIVE: 4, CHURNED: 1}


def test_warehouse_cohort_query_does_not_scan_order_lines(spark, tiny, monkeypatch):
    plans = record_plans(monkeypatch)
    QUERIES["cohort_retention"](spark, tiny).collect()
    scanned_tables = {
        file.split("/tables/")[1].split("/")[0] for file in plans.stored_files
    }
    assert scanned_tables == {catalog.BASE}


def test_overwrites_and_reads_single_snapshot_partition(spark, facts, target):
    store = TableStore(spark, target)
    snapshots.backfill_snapshots(store, facts)
    original_rows = to_multiset(snapshots.read_snapshots(store))
    assert (
        MAY,
        "B",
        1,
        1000,
        day(30),
        ACTIVE,
        MID,
    ) in original_rows and original_rows.total() == 15

    snapshots.backfill_snapshots(store, facts.filter("customer_id = 'A'"), months=[FEB])
    february_df = snapshots.read_snapshots(store, [FEB])
    assert february_df.collect() == [
        (date(2023, 2, 28), "A", 2, 1500, day(0), ACTIVE, MID)
    ]
    assert (
        len({file.split("/")[-2] for file in february_df.inputFiles() if "=" in file})
        == 1
    )
    other_month_rows = to_multiset(row for row in original_rows if row[0].month != 2)
    assert to_multiset(
        snapshots.read_snapshots(store)
    ) == other_month_rows + to_multiset(february_df)


def test_account_linking_ignores_case_and_spaces_in_greek_names(spark):
    names = {"A": "ΝΙΚΟΣ ΠΑΠΑΣ", "B": "Νικος Παπας", "C": "ΝΙΚΟΣΠΑΠΑΣ"}
    rows = [
        make_order_line(
            customer_id, customer_id, 0, customer_name=name, postal_code="1"
        )
        for customer_id, name in names.items()
    ]
    assert {
        row.group_id
        for row in accounts.linked_accounts(create_source_df(spark, rows)).collect()
    } == {"A"}


def test_counts_transitions_between_orders_with_many_subcategories(spark):
    rows = [
        make_order_line("A", f"O{order_day}", order_day, sub_category=f"S{n}")
        for order_day in (0, 1)
        for n in range(1200)
    ]
    transitions_df = repurchase.count_next_order_transitions(
        create_source_df(spark, rows)
    )
    metric_counts = (
        transitions_df.groupBy("step_count", "customers", "step_pct").count().collect()
    )
    assert metric_counts == [(1, 1, 100, 1200**2)]
