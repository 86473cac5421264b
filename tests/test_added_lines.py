"""Test that pre- and post-load totals computed in one pass match two separate passes."""

import pytest

from patronage.operators import orders
from patronage.plans.layers import Layers
from patronage.plans.warehouse import SourceKind, build_warehouse
from patronage.queries import value
from tests.support.compare import to_multiset
from tests.support.plans import record_plans
from tests.support.tables import create_source_df, make_order_line, write_tables

EXISTING_LINES = [
    make_order_line("A", "repeated", 0),
    make_order_line("A", "repeated", 0),
    make_order_line("B", "redated", 1),
    make_order_line("C", "shared", 2),
    make_order_line("D", "no product", 3, product=None),
    make_order_line("E", "no amount", None, sales=None),
    make_order_line("F", None, 4),
    make_order_line("", "", 4, product=""),
    make_order_line(None, "guest", 5),
]
ADDED_LINES = [
    make_order_line("A", "repeated", 0),
    make_order_line("A", "repeated", 0, "1.00", ship_mode="Air"),
    make_order_line("B", "redated", 200, product=None),
    make_order_line("G", "shared", 2, "5.00"),
    make_order_line("D", "no product", 6),
    make_order_line("E", "no amount", None),
    make_order_line("H", None, 300),
    make_order_line(None, "another guest", 250),
]


@pytest.mark.parametrize(
    "huge", [[], [row["order_id"] for row in EXISTING_LINES if row["order_id"]]]
)
def test_appending_to_existing_orders_preserves_previous_totals(
    spark, huge, monkeypatch
):
    expected = [
        to_multiset(Layers(create_source_df(spark, lines)).totals)
        for lines in (EXISTING_LINES, EXISTING_LINES + ADDED_LINES)
    ]
    monkeypatch.setattr(orders, "hot_keys", lambda df, key: huge)
    before = Layers(create_source_df(spark, EXISTING_LINES))
    after = before.with_lines(
        create_source_df(spark, ADDED_LINES).select(orders.BASE_INPUT_COLUMNS)
    )
    assert [to_multiset(before.totals), to_multiset(after.totals)] == expected


def test_empty_feed_produces_empty_change_report(spark, tmp_path):
    assert value.summary_change_report(
        spark, write_tables(tmp_path, order_lines=EXISTING_LINES)
    ).isEmpty()


@pytest.mark.parametrize("huge", [[], ["shared"]])
def test_default_rollup_does_not_compute_previous_state(spark, huge, monkeypatch):
    monkeypatch.setattr(orders, "hot_keys", lambda df, key: huge)
    plans = record_plans(monkeypatch)
    orders.order_level_base(create_source_df(spark, EXISTING_LINES)).collect()
    assert plans.text and "earlier" not in plans.text
