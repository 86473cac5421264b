"""Models trained on purchase history. Those with a holdout set also write evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from patronage.models import alive, churn, clusters, forecast, recommend, state_value
from patronage.plans import catalog, steps
from patronage.queries.context import (
    DataSource,
    get_limits,
    load_order_lines,
    open_store,
)


def churn_prediction(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Predict each customer's churn probability and evaluate on the latest churn window."""
    predictions, training = churn.predict_churn(
        load_order_lines(spark, data), get_limits(spark, data)
    )
    metrics = churn.churn_quality(predictions)
    steps.store_metrics(
        open_store(spark, target), catalog.CHURN_QUALITY, metrics, training
    )
    return predictions


def ltv_forecast(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Forecast one year of revenue per customer and evaluate on the latest year."""
    forecasts, training = forecast.forecast_revenue(load_order_lines(spark, data))
    metrics = forecast.forecast_quality(forecasts)
    steps.store_metrics(
        open_store(spark, target), catalog.FORECAST_QUALITY, metrics, training
    )
    return forecasts


def next_product_recommendations(
    spark: SparkSession, data: DataSource, target: str | None = None
) -> DataFrame:
    """Recommend ten new products to each customer and evaluate on the latest orders."""
    rule_settings = recommend.RuleSettings()
    recommendations, metrics = recommend.recommend_products(
        load_order_lines(spark, data), rules=rule_settings
    )
    steps.store_metrics(
        open_store(spark, target), catalog.OFFER_QUALITY, metrics, rule_settings
    )
    return recommendations


def customer_alive_probability(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate each customer's probability of being active, without a fixed churn threshold."""
    return alive.alive_probabilities(load_order_lines(spark, data))


def customer_behavior_clusters(spark: SparkSession, data: DataSource) -> DataFrame:
    """Cluster customers into five groups by recency, frequency and monetary value."""
    return clusters.behavior_clusters(load_order_lines(spark, data))


def lifecycle_state_value(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate future customer value by months of inactivity."""
    return state_value.lifecycle_state_value(load_order_lines(spark, data))
