"""Predict which customers make no purchase in a churn window, and backtest on the latest window."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, var_pop

from patronage.limits import DEFAULT_LIMITS, Limits
from patronage.models.history import History, Predictions, fit_purchase_probability
from patronage.operators.ranks import with_mean_ranks
from patronage.sources.scratch import materialize


class ChurnQuality(NamedTuple):
    """Metrics for the model and two baselines. A metric is None if undefined for the outcomes."""

    auc: float | None
    auc_of_idle_days: float | None
    squared_error: float | None
    squared_error_of_best_constant: float | None


def predict_churn(lines: DataFrame, limits: Limits = DEFAULT_LIMITS) -> Predictions:
    """Return each customer's probability of no purchase from the cut-off on, and the actual outcome.

    The cut-off is `limits.churn_days` before the latest date. The model is trained on the preceding
    window of the same length, so later order lines cannot leak into the predictions. If the history
    only allows a shorter training window, the probability is extrapolated to the full horizon.
    """
    history = History.of(lines)
    horizon = limits.churn_days + 1
    snapshot_day = history.last_day - horizon
    lookback = history.training_horizon(snapshot_day, horizon)
    examples = materialize(history.snapshot(snapshot_day - lookback, lookback))
    purchase_probability, training = fit_purchase_probability(
        examples, lookback, horizon
    )
    predictions = history.snapshot(snapshot_day, horizon).select(
        "customer_id",
        (col("idle_days") + 1).alias("idle_days"),
        (~col("bought_later")).alias("churned"),
        (1 - purchase_probability).alias("churn_probability"),
    )
    return Predictions(materialize(predictions), training)


def churn_quality(predictions: DataFrame) -> ChurnQuality:
    """Compute the exact ROC AUC and the mean squared error on the held-out window."""
    churned = col("churned").cast("double")
    num_churned = F.sum(churned)
    num_retained = F.sum(1 - churned)

    def auc(score_column: str) -> Column:
        rank_sum = F.sum(churned * col(f"{score_column}_rank"))
        return try_divide(
            rank_sum - num_churned * (num_churned + 1) / 2, num_churned * num_retained
        )

    metrics = with_mean_ranks(predictions, ["churn_probability", "idle_days"]).agg(
        auc("churn_probability"),
        auc("idle_days"),
        avg((col("churn_probability") - churned) ** 2),
        var_pop(churned),
    )
    return ChurnQuality(*metrics.first())
