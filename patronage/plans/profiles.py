"""Build one profile per customer by running the built-in analyses on an existing warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, trunc

from patronage.operators import activity, insights, segmentation
from patronage.plans import catalog
from patronage.plans.concurrent import run_concurrently
from patronage.plans.layers import StoredLayers
from patronage.plans.warehouse import open_warehouse


def publish_profiles(spark: SparkSession, warehouse_path: str) -> DataFrame:
    """Overwrite the warehouse's customer profiles and return the stored table.

    The analyses use the thresholds the warehouse was built with and do not scan the order lines.
    """
    store = open_warehouse(spark, warehouse_path, to_change=True)
    layers = StoredLayers(store)
    rfm_scores, sessions, top_customers = run_concurrently(
        spark,
        lambda: segmentation.rfm_scores(layers.totals),
        lambda: activity.sessionize_orders(layers.facts, layers.limits),
        lambda: insights.get_top_ltv_customers(layers.summary),
    )
    overdue_customers = segmentation.overdue_high_value(layers.profiles, layers.limits)
    profiles = layers.summary.select(
        "customer_id",
        "total_orders",
        "total_revenue",
        "customer_status",
        "value_segment",
        trunc("first_order_date", "month").alias("cohort_month"),
    ).distinct()
    for features in (
        rfm_scores.select(
            "customer_id", "recency_score", "frequency_score", "monetary_score"
        ),
        overdue_customers.select("customer_id", "churn_date"),
        sessions.groupBy("customer_id").agg(count("*").alias("spell_count")),
        top_customers.select("customer_id", lit(True).alias("is_top_ltv")).distinct(),
    ):
        profiles = profiles.join(features, "customer_id", "left")
    return store.replace(
        catalog.PROFILES, profiles.fillna({"spell_count": 0, "is_top_ltv": False})
    )
