"""Point-in-time purchase history snapshots and a repeat purchase probability model.

Days are numbered from 1970-01-01. All sums are exact, so a customer's features do not depend on
how the data is partitioned.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    unix_date,
    when,
)

from patronage.functions.exact import total
from patronage.operators.activity import filter_valid_purchases
from patronage.schema import money_type
from patronage.sources.scratch import materialize

DAYS_PER_QUARTER = 90
DAYS_PER_YEAR = 365

_L2_PENALTY = 1e-3
# Rounding the coefficients removes floating-point noise caused by summation order.
_COEFFICIENT_DECIMALS = 5


class TrainingSummary(NamedTuple):
    """Training metadata for the purchase probability model.

    Attributes:
        horizon_days: the prediction horizon in days.
        training_days: the label window in days; shorter than the horizon if the history is short.
        training_customers: the number of customers in the training set.
        is_fitted: false if all labels were identical, so the fallback heuristic was used.
    """

    horizon_days: int
    training_days: int
    training_customers: int
    is_fitted: bool


class Predictions(NamedTuple):
    """Per-customer predictions and the model's training summary."""

    rows: DataFrame
    training: TrainingSummary


@dataclass(frozen=True)
class History:
    """A materialized table of `sales` per customer and purchase `day`, with its date range."""

    days: DataFrame
    first_day: int
    last_day: int

    @classmethod
    def of(cls, lines: DataFrame) -> "History":
        """Build the history from order lines with a non-null customer and date."""
        daily_sales = materialize(
            filter_valid_purchases(lines)
            .groupBy("customer_id", unix_date("order_date").alias("day"))
            .agg(total("sales", money_type(20)).alias("sales"))
        )
        first_day, last_day = daily_sales.agg(F.min("day"), F.max("day")).first()
        return cls(daily_sales, first_day or 0, last_day or 0)

    def snapshot(self, as_of_day: int, horizon: int) -> DataFrame:
        """Return each customer's features at the end of `as_of_day` and their later outcomes.

        Only `bought_later` and `later_revenue` use future data, covering the next `horizon` days.
        """
        age = as_of_day - col("day")
        is_past = age >= 0

        def decayed_purchase_days(half_life: int) -> Column:
            weight = F.pow(0.5, age / half_life).cast("decimal(8,7)")
            return F.sum(when(is_past, weight)).cast("double")

        return (
            self.days.filter(col("day") <= as_of_day + horizon)
            .groupBy("customer_id")
            .agg(
                count_if(is_past).alias("purchase_days"),
                F.min(when(is_past, age)).alias("idle_days"),
                F.max(when(is_past, age)).alias("age_days"),
                decayed_purchase_days(DAYS_PER_QUARTER).alias("days_faded_quarterly"),
                decayed_purchase_days(DAYS_PER_YEAR).alias("days_faded_yearly"),
                total(when(is_past, col("sales")), money_type(20)).alias("revenue"),
                total(
                    when(is_past & (age < DAYS_PER_YEAR), col("sales")), money_type(20)
                ).alias("year_revenue"),
                bool_or(~is_past).alias("bought_later"),
                total(when(~is_past, col("sales")), money_type(20)).alias(
                    "later_revenue"
                ),
            )
            .filter(col("purchase_days") > 0)
        )

    def training_horizon(self, as_of_day: int, horizon: int) -> int:
        """Return the number of label days up to `as_of_day`, reserving as many for features."""
        return max(1, min(horizon, (as_of_day - self.first_day) // 2))


def fit_purchase_probability(
    examples: DataFrame, label_days: int, horizon: int
) -> tuple[Column, TrainingSummary]:
    """Fit a logistic regression for `bought_later` on a materialized snapshot.

    The snapshot's labels cover `label_days` days. The result is the probability of a purchase
    within `horizon` days at the same rate, as an expression that applies to any snapshot.
    """
    num_customers, num_buyers = examples.agg(
        count("*"), count_if("bought_later")
    ).first()
    summary = TrainingSummary(
        horizon, label_days, num_customers, is_fitted=0 < num_buyers < num_customers
    )
    if not summary.is_fitted:
        return _fallback_probability(), summary
    features = _build_features()
    labelled = examples.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought_later").cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=_L2_PENALTY).fit(
        labelled
    )
    log_odds = lit(round(model.intercept, _COEFFICIENT_DECIMALS))
    for feature, coefficient in zip(features, model.coefficients.toArray().tolist()):
        log_odds += feature * round(coefficient, _COEFFICIENT_DECIMALS)
    return 1 - F.pow(1 + exp(log_odds), -horizon / label_days), summary


def non_negative_revenue() -> Column:
    """Return a customer's revenue with negative values clamped to zero."""
    return greatest("revenue", lit(0))


def _build_features() -> list[Column]:
    return [
        log1p("idle_days"),
        log1p("age_days"),
        log("purchase_days"),
        log1p("days_faded_quarterly"),
        log1p("days_faded_yearly"),
        log1p(_idle_gap_ratio()),
        log1p(non_negative_revenue().cast("double") / col("purchase_days")),
    ]


def _idle_gap_ratio() -> Column:
    """Return idle days divided by the customer's mean purchase gap, with a one-quarter prior."""
    avg_gap = (col("age_days") - col("idle_days") + DAYS_PER_QUARTER) / col(
        "purchase_days"
    )
    return col("idle_days") / avg_gap


def _fallback_probability() -> Column:
    """Return the heuristic used when a label class is missing: 0.5 after one idle quarter."""
    return DAYS_PER_QUARTER / (DAYS_PER_QUARTER + col("idle_days"))
