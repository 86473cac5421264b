"""End-to-end tests on a small synthetic CSV export with hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from patronage.operators import customers, insights
from patronage.plans import catalog
from patronage.plans.layers import Layers
from patronage.plans.warehouse import Source, build_warehouse
from patronage.schema import LINE_COLUMNS
from tests.support.compare import to_multiset

SEGMENTS = {
    "K1": "Trade",
    "K2": "Home",
    "K3": "Home",
    "K4": "Club",
    "K5": "Trade",
    "K6": "Trade",
}
# (customer_id, order_id, order_date, product_id, sales). The anchor date is 2020-12-31.
LINES = [
    ("K1", "O01", "01-01-2020", "P1", "1000.00"),
    ("K1", "O01", "01-01-2020", "P2", "500.00"),
    ("K1", "O02", "11-01-2020", "P1", "1500.00"),
    ("K2", "O03", "01-10-2020", "P1", "999.99"),
    ("K2", "O04", "02-10-2020", "P1", "2000.00"),
    ("K3", "O05", "01-10-2020", "P1", "1000.00"),
    ("K4", "O07", "30-12-2020", "P3", "200.00"),
    ("K4", "O06", "30-12-2020", "P3", "200.00"),
    ("K4", "O08", "30-12-2020", "P3", "200.00"),
    ("K4", "O09", "30-12-2020", "P3", "200.00"),
    ("K4", "O10", "31-12-2020", "P3", "199.99"),
    ("K5", "O11", "15-06-2020", "P3", "100.00"),
    ("K5", "O11", "15-06-2020", "P3", "200.00"),
    ("K6", "O12", "28-02-2020", "P1", "2000.00"),
    ("K6", "O13", "1-3-2020", "P1", "1500.005"),
    ("K6", "O14", "01-12-2020", "P1", "500.00"),
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    records = [
        f"{row_id},{order_id},{order_date},{order_date},Air,{customer_id},Name {customer_id},{SEGMENTS[customer_id]},Aland,Town,"
        f'North,02108,East,{product_id},Tech,Screens,"Screen,\n27"" wide",{sales},1,0.10,-1.005'
        for row_id, (customer_id, order_id, order_date, product_id, sales) in enumerate(
            LINES, start=1
        )
    ]
    export_path = tmp_path_factory.mktemp("exports") / "sales.csv"
    export_path.write_text("\n".join([",".join(LINE_COLUMNS), *records, ""]))
    return build_warehouse(
        spark, Source(str(export_path)), str(tmp_path_factory.mktemp("warehouse"))
    )


def collect_as_strings(df):
    return sorted(" ".join(str(value) for value in row) for row in df.collect())


def create_layers_with_edit(store, row_id, column, value):
    updated_col = when(col("row_id") == row_id, value).otherwise(col(column))
    return Layers(store.read(catalog.STAGING).withColumn(column, updated_col))


def test_text_is_staged_unchanged(store):
    staged_df = store.read(catalog.STAGING).select(
        "postal_code", "product_name", "profit"
    )
    assert to_multiset(staged_df) == {
        ("02108", 'Screen,\n27" wide', Decimal("-1.01")): 16
    }


def test_same_day_orders_are_sequenced_by_order_id(store):
    facts_df = store.read(catalog.FACTS).filter("customer_id = 'K4'")
    actual_df = facts_df.select("order_id", "order_number", "days_since_last_order")
    assert collect_as_strings(actual_df) == [
        "O06 1 None",
        "O07 2 0",
        "O08 3 0",
        "O09 4 0",
        "O10 5 1",
    ]


def test_summary_handles_threshold_and_rounding_boundaries(store):
    assert collect_as_strings(
        store.read(catalog.SUMMARY).drop("first_order_date", "last_order_date")
    ) == [
        "K1 2 3000.00 1500.00 10.0 Churned High Value",
        "K2 2 2999.99 1500.00 1.0 Active Mid Value",
        "K3 1 1000.00 1000.00 None Churned Mid Value",
        "K4 5 999.99 200.00 0.3 Active Low Value",
        "K5 1 600.00 600.00 None Churned Low Value",
        "K6 3 4000.01 1333.34 138.5 Active High Value",
    ]


def test_customer_at_churn_threshold_churns_one_day_later(store):
    input_dfs = store.read(catalog.CUSTOMERS), store.read(catalog.CUSTOMER_TOTALS)
    next_day_df = customers.dim_customers(*input_dfs, as_of=date(2021, 1, 1)).filter(
        "customer_id = 'K2'"
    )
    assert collect_as_strings(
        next_day_df.select("customer_age_days", "customer_status")
    ) == ["92 Churned"]


@pytest.mark.parametrize(
    ("row_id", "column", "value", "expected"),
    [
        (2, "ship_date", date(2020, 1, 4), ["2 4500.00 10.0"]),
        (2, "order_date", date(2020, 1, 2), ["3 4500.00 5.0"]),
        (3, "order_date", None, ["2 3000.00 None"]),
        (3, "product_id", None, ["1 1500.00 None"]),
        (3, "customer_name", "Other", ["2 3000.00 10.0"] * 2),
    ],
)
def test_null_or_inconsistent_value_affects_customer_summary(
    store, row_id, column, value, expected
):
    summary_df = create_layers_with_edit(store, row_id, column, value).summary.filter(
        "customer_id = 'K1'"
    )
    metrics_df = summary_df.select(
        "total_orders", "total_revenue", "avg_days_between_orders"
    )
    assert collect_as_strings(metrics_df) == expected


def test_guest_order_still_sets_anchor_date(store):
    summary_df = create_layers_with_edit(store, 11, "customer_id", None).summary
    assert summary_df.filter("customer_id = 'K3'").first().customer_status == "Churned"


def test_null_revenue_ranks_first(store):
    top_customers_df = insights.get_top_ltv_customers(
        create_layers_with_edit(store, 6, "sales", None).summary
    )
    assert collect_as_strings(top_customers_df) == ["K3 None 1", "K6 4000.01 1"]
