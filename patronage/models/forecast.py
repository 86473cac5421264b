"""Forecast each customer's revenue for one year and backtest on the latest year.

The forecast is the purchase probability times the customer's spending rate, calibrated to match
the previous year's total. It is linear in that rate, which avoids extreme extrapolation for
outliers such as very large resellers.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, covar_pop, stddev_pop, try_divide

from patronage.models.history import (
    DAYS_PER_YEAR,
    History,
    Predictions,
    fit_purchase_probability,
    non_negative_revenue,
)
from patronage.operators.ranks import with_mean_ranks
from patronage.sources.scratch import materialize


class ForecastQuality(NamedTuple):
    """Metrics for the forecast and a prior-year revenue baseline. Undefined metrics are None."""

    rank_correlation: float | None
    rank_correlation_of_recent_revenue: float | None
    predicted_over_actual_total: float | None


def forecast_revenue(lines: DataFrame) -> Predictions:
    """Hold out the latest year and return each customer's recent, actual and predicted revenue."""
    history = History.of(lines)
    cutoff = history.last_day - DAYS_PER_YEAR
    lookback = history.training_horizon(cutoff, DAYS_PER_YEAR)
    examples = materialize(history.snapshot(cutoff - lookback, lookback))
    probability, summary = fit_purchase_probability(examples, lookback, DAYS_PER_YEAR)
    forecasts = history.snapshot(cutoff, DAYS_PER_YEAR).select(
        "customer_id",
        col("year_revenue").alias("recent_revenue"),
        col("later_revenue").alias("actual_revenue"),
        (_fit_daily_revenue(examples, probability, lookback) * DAYS_PER_YEAR).alias(
            "predicted_revenue"
        ),
    )
    return Predictions(materialize(forecasts), summary)


def forecast_quality(forecasts: DataFrame) -> ForecastQuality:
    """Compute Spearman correlations and the predicted-to-actual ratio for the holdout year."""

    def rank_correlation(col_name: str) -> Column:
        ranks = f"{col_name}_rank", "actual_revenue_rank"
        return try_divide(
            covar_pop(*ranks), stddev_pop(ranks[0]) * stddev_pop(ranks[1])
        )

    ranked = with_mean_ranks(
        forecasts, ["predicted_revenue", "recent_revenue", "actual_revenue"]
    )
    metrics = ranked.agg(
        rank_correlation("predicted_revenue"),
        rank_correlation("recent_revenue"),
        try_divide(F.sum("predicted_revenue"), F.sum("actual_revenue")),
    )
    return ForecastQuality(*metrics.first())


def _fit_daily_revenue(
    examples: DataFrame, probability: Column, horizon: int
) -> Column:
    """Fit an expected daily revenue expression on a snapshot with `horizon` days of outcomes."""
    revenue, purchase_days = examples.agg(
        F.sum(non_negative_revenue()), F.sum("purchase_days")
    ).first()
    avg_purchase_value = float(revenue) / purchase_days if purchase_days else 0.0
    unscaled = probability * _smoothed_spending_rate(avg_purchase_value)
    expected, actual = examples.agg(
        F.sum((unscaled * horizon).cast("decimal(28,6)")), F.sum("later_revenue")
    ).first()
    return unscaled * (float(actual / expected) if expected and actual > 0 else 1.0)


def _smoothed_spending_rate(avg_purchase_value: float) -> Column:
    """Return recency-weighted daily revenue, with a prior of one average purchase per half year."""
    decayed_age = (1 - F.pow(0.5, (col("age_days") + 1) / DAYS_PER_YEAR)) * (
        DAYS_PER_YEAR / math.log(2)
    )
    purchases_per_day = (col("days_faded_yearly") + 1) / (
        decayed_age + DAYS_PER_YEAR / 2
    )
    purchase_value = (non_negative_revenue().cast("double") + avg_purchase_value) / (
        col("purchase_days") + 1
    )
    return purchases_per_day * purchase_value
