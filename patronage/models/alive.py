"""Estimate the probability that an inactive customer has not churned, using the BG/NBD model.

See Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005). Purchase rates follow a
gamma(r, alpha) distribution, and the dropout probability after a purchase follows beta(a, b).
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    posexplode,
    when,
)

from patronage.models.literals import matrix_literal
from patronage.models.maximize import Objective, maximize
from patronage.operators.activity import filter_valid_purchases
from patronage.operators.customers import with_anchor_date
from patronage.sources.scratch import materialize

PARAMETER_COLUMNS = ("param_r", "param_alpha", "param_a", "param_b")

_STATISTIC_COLUMNS = ["repeat_days", "recency_days", "age_days"]
_STARTING_VALUES = ((0.2, 1.0), (3.0, 30.0, 300.0), (0.3, 1.5), (0.5, 5.0))
_LOG_BOUND = 18.0


def alive_probabilities(lines: DataFrame) -> DataFrame:
    """Return each customer's purchase statistics, the fitted parameters and `alive_probability`."""
    customers = _purchase_statistics(lines)
    parameters = [lit(value) for value in _fit_parameters(customers)]
    p_alive = when(
        col("repeat_days") > 0, 1 / (1 + exp(_dropout_log_odds(*parameters)))
    )
    return customers.withColumns(dict(zip(PARAMETER_COLUMNS, parameters))).withColumn(
        "alive_probability", p_alive.otherwise(1.0)
    )


def _purchase_statistics(lines: DataFrame) -> DataFrame:
    purchase_summary = materialize(
        filter_valid_purchases(lines)
        .select("customer_id", "order_date")
        .distinct()
        .groupBy("customer_id")
        .agg(
            (count("*") - 1).cast("int").alias("repeat_days"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    return with_anchor_date(purchase_summary).select(
        "customer_id",
        "repeat_days",
        datediff("last_order_date", "first_order_date").alias("recency_days"),
        datediff("anchor", "first_order_date").alias("age_days"),
    )


def _fit_parameters(customers: DataFrame) -> list[float]:
    """Fit the maximum-likelihood parameters over all customers, optimising in log space."""
    statistic_counts = materialize(customers.groupBy(_STATISTIC_COLUMNS).count())
    if statistic_counts.isEmpty():
        return [1.0] * len(PARAMETER_COLUMNS)
    initial_points = np.log(list(product(*_STARTING_VALUES)))
    return np.exp(
        maximize(_mean_log_likelihood(statistic_counts), initial_points, _LOG_BOUND)
    ).tolist()


def _mean_log_likelihood(statistic_counts: DataFrame) -> Objective:
    """Build the objective from customer counts per distinct combination of purchase statistics.

    Spark sums the time-dependent terms. The gamma function terms depend only on the number of
    repeat days, so they are computed from its histogram, which has at most one entry per calendar day.
    """
    repeats, counts = np.array(
        statistic_counts.groupBy("repeat_days").sum("count").collect()
    ).T
    num_customers = counts.sum()
    tail_counts = num_customers - np.cumsum(np.bincount(repeats, weights=counts))
    k = np.arange(len(tail_counts))
    time_term_sum = F.sum(
        col("count") * _log_likelihood_time_terms(*[col("trial")[i] for i in range(4)])
    )

    def evaluate(log_parameters: np.ndarray) -> np.ndarray:
        trials = np.exp(log_parameters)
        exploded = statistic_counts.select(
            "*", posexplode(matrix_literal(trials)).alias("at", "trial")
        )
        time_terms = [
            value
            for _, value in sorted(exploded.groupBy("at").agg(time_term_sum).collect())
        ]
        gamma_terms = [
            tail_counts @ np.log((r + k) * (b + k) / (a + b + k))
            for r, _, a, b in trials
        ]
        return np.add(time_terms, gamma_terms) / num_customers

    return evaluate


def _log_likelihood_time_terms(
    r: Column, alpha: Column, a: Column, b: Column
) -> Column:
    repeats = col("repeat_days")
    age = col("age_days")
    alive_term = -r * log1p(age / alpha) - repeats * log(alpha + age)
    log_odds = _dropout_log_odds(r, alpha, a, b)
    # Numerically stable softplus: computes log(1 + exp(log_odds)) without overflow.
    dropout_term = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return alive_term + when(repeats > 0, dropout_term).otherwise(0.0)


def _dropout_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    repeats, recency, age = (col(name) for name in _STATISTIC_COLUMNS)
    inactivity_term = log1p((age - recency) / (alpha + recency))
    return log(a / (b + (repeats - 1))) + (r + repeats) * inactivity_term
