"""Tests that compare the unsupervised models with brute-force reference implementations."""

from collections import Counter, defaultdict
from math import lgamma, log

import numpy as np
import pytest

from patronage.models.alive import alive_probabilities
from patronage.models.clusters import behavior_clusters
from patronage.models.maximize import maximize
from patronage.models.state_value import lifecycle_state_value
from patronage.queries import predictions
from tests.support.history import load_dated_lines
from tests.support.tables import create_source_df, make_order_line


def mean_log_likelihood(pattern_counts, r, alpha, a, b):
    def log_beta(p, q):
        return lgamma(p) + lgamma(q) - lgamma(p + q)

    total = 0.0
    for (x, recency, age), count in pattern_counts.items():
        log_term = log_beta(a, b + x) - (r + x) * log(alpha + age)
        if x:
            log_dropout_term = log_beta(a + 1, b + x - 1) - (r + x) * log(
                alpha + recency
            )
            log_term = np.logaddexp(log_term, log_dropout_term)
        total += count * (
            log_term + lgamma(r + x) - lgamma(r) + r * log(alpha) - log_beta(a, b)
        )
    return total / pattern_counts.total()


def standardise_features(rows):
    log_features = np.log1p(
        [
            [idle_days, order_days, max(float(revenue), 0)]
            for _, idle_days, order_days, revenue, _ in rows
        ]
    )
    non_constant = log_features[:, np.ptp(log_features, axis=0) > 0]
    return (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)


def squared_distances_to_centroids(points, labels):
    centroids = [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def find_lowest_kmeans_cost(points, rng):
    costs = []
    for _ in range(40):
        initial_centroids = rng.choice(points, 5, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = squared_distances_to_centroids(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_alive_model_maximizes_likelihood(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = predictions.customer_alive_probability(spark, data_dir).collect()
    ages_by_customer = load_dated_lines(data_dir).groupby("customer_id").age.agg(set)
    expected = {
        customer_id: (len(ages) - 1, max(ages) - min(ages), max(ages))
        for customer_id, ages in ages_by_customer.items()
    }
    assert {row[0]: row[1:4] for row in rows} == expected

    (params,) = {row[4:8] for row in rows}
    r, alpha, a, b = params
    for _, x, recency, age, *_, alive_probability in rows:
        odds = (
            a / (b + x - 1) * ((alpha + age) / (alpha + recency)) ** (r + x) if x else 0
        )
        assert alive_probability == pytest.approx(1 / (1 + odds))

    pattern_counts = Counter(expected.values())
    rng = np.random.default_rng(0)
    best_log_likelihood = fitted_log_likelihood = mean_log_likelihood(
        pattern_counts, *params
    )
    for _ in range(400):
        trial_params = params * np.exp(rng.normal(0, rng.choice([0.02, 0.2, 1]), 4))
        if (
            log_likelihood := mean_log_likelihood(pattern_counts, *trial_params)
        ) > best_log_likelihood:
            best_log_likelihood = log_likelihood
            params = trial_params
    assert best_log_likelihood - fitted_log_likelihood < 1e-4


@pytest.mark.parametrize(
    "days",
    [
        {},
        {"once": [0], "later": [9]},
        {"daily": range(1500), "gone": range(700), "once": [3]},
    ],
)
def test_alive_probability_handles_extreme_purchase_histories(spark, days):
    lines_df = create_source_df(
        spark,
        [
            make_order_line(customer_id, "O1", order_day)
            for customer_id, order_days in days.items()
            for order_day in order_days
        ],
    )
    probabilities = {
        row[0]: row.alive_probability for row in alive_probabilities(lines_df).collect()
    }
    assert probabilities == pytest.approx(
        {customer_id: float(customer_id != "gone") for customer_id in days}, abs=0.01
    )


def test_maximize_converges_on_rosenbrock_function():
    def negative_rosenbrock(points):
        x, y = points.T
        return -((1 - x) ** 2) - 100 * (y - x**2) ** 2

    assert maximize(
        negative_rosenbrock, np.array([[-1.2, 1.0]]), bound=5
    ) == pytest.approx([1, 1], abs=0.01)


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_clustering_cost_is_close_to_reference_kmeans(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = predictions.customer_behavior_clusters(spark, data_dir).collect()
    assert {row[0]: row[1:4] for row in rows} == {
        customer_id: (
            customer_pdf.age.min(),
            customer_pdf.age.nunique(),
            customer_pdf.sales.sum(),
        )
        for customer_id, customer_pdf in load_dated_lines(data_dir).groupby(
            "customer_id"
        )
    }
    points = standardise_features(rows)
    labels = np.array([row.cluster_id for row in rows])
    assert set(labels) == set(range(5))
    distances = squared_distances_to_centroids(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    cost = distances[np.arange(len(rows)), labels].sum()
    assert cost <= 1.03 * find_lowest_kmeans_cost(points, np.random.default_rng(0))


@pytest.mark.parametrize(
    "amounts",
    [
        [],
        ["5", "5"],
        ["1", "2", "2"],
        ["1", "900.01", "900.02", "900.03", "900.04", "1"],
    ],
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, amounts):
    lines_df = create_source_df(
        spark,
        [make_order_line(f"C{i}", "O1", 0, amount) for i, amount in enumerate(amounts)],
    )
    assignments = {
        (row.revenue, row.cluster_id) for row in behavior_clusters(lines_df).collect()
    }
    assert sorted(cluster_id for _, cluster_id in assignments) == list(
        range(len(set(amounts)))
    )


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_state_values_satisfy_bellman_equation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    lines_pdf = load_dated_lines(data_dir)
    transitions = defaultdict(list)
    for _, customer_pdf in lines_pdf.groupby("customer_id"):
        monthly_sales = customer_pdf.groupby("month").sales.sum().to_dict()
        state = 0
        for month in range(min(monthly_sales) + 1, lines_pdf.month.max() + 1):
            next_state = 0 if month in monthly_sales else min(state + 1, 12)
            transitions[state].append((next_state, float(monthly_sales.get(month, 0))))
            state = next_state

    rows = predictions.lifecycle_state_value(spark, data_dir).collect()
    state_values = {row.idle_months: row.expected_value for row in rows}
    assert state_values.keys() == transitions.keys()
    for state, *metrics in rows:
        next_states, revenues = np.array(transitions[state]).T
        expected_value = revenues.mean() + 0.99 * np.mean(
            [state_values.get(successor, 0) for successor in next_states]
        )
        assert metrics == pytest.approx(
            [
                len(next_states),
                (next_states == 0).mean(),
                revenues.mean(),
                expected_value,
            ]
        )


def test_state_without_outgoing_transitions_has_zero_value(spark):
    lines_df = create_source_df(
        spark,
        [
            make_order_line("A", "O1", 0),
            make_order_line("A", "O2", 31, "30"),
            make_order_line("B", "O3", 0),
        ],
    )
    (row,) = lifecycle_state_value(lines_df).collect()
    assert tuple(row) == pytest.approx((0, 2, 0.5, 15.0, 15 / (1 - 0.99 / 2)))
    assert lifecycle_state_value(lines_df.limit(0)).collect() == []
