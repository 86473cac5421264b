"""Tests for the supervised models on holdout data, with every metric recomputed in pandas."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, when

from patronage.models import churn, forecast, recommend
from patronage.plans import catalog
from patronage.queries.registry import QUERIES
from patronage.sources.store import TableStore
from patronage.sources.tables import read_lines
from tests.support.history import load_dated_lines
from tests.support.plans import record_plans
from tests.support.tables import create_source_df, make_order_line


def to_pandas_by_customer(df):
    pdf = pd.DataFrame(df.collect(), columns=df.columns)
    return pdf.set_index("customer_id").sort_index()


def auc(scores, labels):
    margins = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(margins).mean() + 1) / 2


def perturb_future_lines(lines_df, holdout_days):
    """Overwrite customer, product and sales with constants for the last `holdout_days` days."""
    latest_date = (
        lines_df.dropna(subset=["customer_id", "product_id"])
        .agg(F.max("order_date"))
        .first()[0]
    )
    is_holdout = datediff(lit(latest_date), "order_date").between(0, holdout_days - 1)
    overrides = {
        "customer_id": "someone",
        "product_id": "something",
        "sales": Decimal("1.00"),
    }
    perturbed_cols = {
        name: when(is_holdout, value).otherwise(col(name))
        for name, value in overrides.items()
    }
    return lines_df.withColumns(perturbed_cols).repartition(5)


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_churn_prediction(spark, request, data):
    data_dir = request.getfixturevalue(data)
    predictions_df, _ = churn.predict_churn(read_lines(spark, data_dir))
    predictions_pdf = to_pandas_by_customer(predictions_df)
    lines_pdf = load_dated_lines(data_dir)
    expected_idle_days = (
        lines_pdf[lines_pdf.age > 90].groupby("customer_id").age.min() - 90
    )
    assert predictions_pdf.idle_days.to_dict() == expected_idle_days.to_dict()
    assert list(predictions_pdf.churned) == list(
        ~predictions_pdf.index.isin(lines_pdf[lines_pdf.age <= 90].customer_id)
    )
    assert predictions_pdf.churn_probability.between(0, 1).all()

    metrics = churn.churn_quality(predictions_df)
    assert metrics == pytest.approx(
        (
            auc(predictions_pdf.churn_probability, predictions_pdf.churned),
            auc(predictions_pdf.idle_days, predictions_pdf.churned),
            ((predictions_pdf.churn_probability - predictions_pdf.churned) ** 2).mean(),
            predictions_pdf.churned.var(ddof=0),
        )
    )
    if len(predictions_pdf) >= 1000:
        assert metrics.auc > metrics.auc_of_idle_days
        assert metrics.squared_error < metrics.squared_error_of_best_constant


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_revenue_forecast(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecasts_df, _ = forecast.forecast_revenue(read_lines(spark, data_dir))
    forecasts_pdf = to_pandas_by_customer(forecasts_df)
    lines_pdf = load_dated_lines(data_dir)
    assert set(forecasts_pdf.index) == set(lines_pdf[lines_pdf.age >= 365].customer_id)
    for column, age_range in {
        "recent_revenue": (365, 729),
        "actual_revenue": (0, 364),
    }.items():
        expected_revenue = (
            lines_pdf[lines_pdf.age.between(*age_range)]
            .groupby("customer_id")
            .sales.sum()
        )
        assert list(forecasts_pdf[column]) == list(
            expected_revenue.reindex(forecasts_pdf.index, fill_value=0)
        )
    assert (
        np.isfinite(forecasts_pdf.predicted_revenue)
        & (forecasts_pdf.predicted_revenue >= 0)
    ).all()

    metrics = forecast.forecast_quality(forecasts_df)
    forecasts_pdf = forecasts_pdf.astype(float)
    spearman = forecasts_pdf.rank().corr().actual_revenue
    ratio = forecasts_pdf.predicted_revenue.sum() / forecasts_pdf.actual_revenue.sum()
    assert metrics == pytest.approx(
        (spearman.predicted_revenue, spearman.recent_revenue, ratio)
    )
    if len(forecasts_pdf) >= 1000:
        assert metrics.rank_correlation > metrics.rank_correlation_of_recent_revenue
        assert 0.8 < ratio < 1.25


@pytest.mark.parametrize("data", ["messy", "shop"])
def test_recommendations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    recommendations_df, metrics = recommend.recommend_products(
        read_lines(spark, data_dir)
    )
    lines_pdf = load_dated_lines(data_dir, "product_id")
    training_pdf = lines_pdf[lines_pdf.age > 90]
    holdout_purchases = set(
        zip(
            lines_pdf[lines_pdf.age <= 90].customer_id,
            lines_pdf[lines_pdf.age <= 90].product_id,
        )
    )
    buyer_counts = training_pdf.groupby("product_id").customer_id.nunique()
    products_by_popularity = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = {customer: [] for customer in training_pdf.customer_id}
    for customer, rank, product, bought_later in sorted(recommendations_df.collect()):
        recommended[customer].append(product)
        assert (rank, bought_later) == (
            len(recommended[customer]),
            (customer, product) in holdout_purchases,
        )
    hits = baseline_hits = 0
    for customer, purchased in (
        training_pdf.groupby("customer_id").product_id.agg(set).items()
    ):
        candidates = [
            product for product in products_by_popularity if product not in purchased
        ]
        assert len(set(recommended[customer]) & set(candidates)) == min(
            10, len(candidates)
        )
        assert len(recommended[customer]) == min(10, len(candidates))
        hits += sum(
            (customer, product) in holdout_purchases
            for product in recommended[customer]
        )
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in candidates[:10]
        )
    assert metrics == (hits, baseline_hits)
    if len(recommended) >= 1000:
        assert hits > 1.3 * baseline_hits


def create_overlapping_histories(spark):
    """Generate 20 purchases from 60 products for each of 400 customers, plus one much later purchase."""
    return spark.range(8001).selectExpr(
        "string(id % 400) AS customer_id",
        "string(pmod(hash(id), 60)) AS product_id",
        "date_add(DATE '2024-01-01', int(if(id < 8000, id DIV 400, 300))) AS order_date",
    )


def test_candidates_are_not_shuffled(spark, settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = create_overlapping_histories(spark)
    plans = record_plans(monkeypatch)
    assert recommend.recommend_products(lines_df).offers.count() == 4000
    assert plans.shuffled_rows() < 10 * lines_df.count()


def test_splitting_hot_keys_does_not_change_recommendations(spark, monkeypatch):
    lines_df = create_overlapping_histories(spark)
    unsplit_result = recommend.recommend_products(lines_df)
    monkeypatch.setattr(recommend, "_STRETCH", 7)
    monkeypatch.setattr(recommend, "hot_keys", lambda *_args: ["0", "1"])
    split_result = recommend.recommend_products(lines_df)
    assert sorted(split_result.offers.collect()) == sorted(
        unsplit_result.offers.collect()
    )
    assert split_result.quality == unsplit_result.quality


@pytest.mark.parametrize(
    ("model", "held_out_days", "outcome"),
    [
        (churn.predict_churn, 91, "churned"),
        (forecast.forecast_revenue, 365, "actual_revenue"),
        (recommend.recommend_products, 91, "bought_later"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, shop, model, held_out_days, outcome
):
    lines_df = read_lines(spark, shop)
    perturbed_df = perturb_future_lines(lines_df, held_out_days)
    (expected_df, _), (actual_df, _) = model(lines_df), model(perturbed_df)
    assert set(expected_df.drop(outcome).collect()) == set(
        actual_df.drop(outcome).collect()
    )


@pytest.mark.parametrize("days", [[], [0], [0, 400], [0, 1, 2, 3, 400]])
def test_models_handle_insufficient_training_history(spark, days):
    lines_df = create_source_df(
        spark,
        [
            make_order_line("A", f"O{order_day}", order_day, sales=None)
            for order_day in days
        ],
    )
    expected_count = int(len(days) > 1)
    predictions_df, training_summary = churn.predict_churn(lines_df)
    forecasts_df = forecast.forecast_revenue(lines_df).rows
    assert not training_summary.is_fitted
    assert (
        predictions_df.where("churn_probability BETWEEN 0 AND 1").count()
        == expected_count
    )
    assert forecasts_df.where("predicted_revenue = 0").count() == expected_count
    assert churn.churn_quality(predictions_df).auc is None
    assert forecast.forecast_quality(forecasts_df).rank_correlation is None
    assert recommend.recommend_products(lines_df).offers.collect() == []


@pytest.mark.parametrize(
    "days_of_stayer", [(0, 250, 700, 900, 1000), range(0, 1001, 10)]
)
def test_models_fit_with_two_customers(spark, days_of_stayer):
    lines_df = create_source_df(
        spark,
        [
            make_order_line("gone", "O", 0),
            *[make_order_line("stays", "O", order_day) for order_day in days_of_stayer],
        ],
    )
    churn_probability = to_pandas_by_customer(
        churn.predict_churn(lines_df).rows
    ).churn_probability
    predicted_revenue = to_pandas_by_customer(
        forecast.forecast_revenue(lines_df).rows
    ).predicted_revenue
    assert 0 <= churn_probability.stays < churn_probability.gone <= 1
    assert 0 <= predicted_revenue.gone < predicted_revenue.stays


def test_identical_features_predict_observed_churn_rate(spark):
    rows = [make_order_line(customer_id, "O", 0) for customer_id in "ABCD"] + [
        make_order_line("A", "O", 250),
        make_order_line("A", "O", 400),
    ]
    predictions_pdf = to_pandas_by_customer(
        churn.predict_churn(create_source_df(spark, rows)).rows
    )
    assert list(predictions_pdf.churn_probability[1:]) == pytest.approx(
        [0.75] * 3, abs=0.01
    )


def test_short_history_churn_probability_is_extrapolated_to_full_window(spark):
    rows = [make_order_line(customer_id, "O", 0) for customer_id in "ABCD"] + [
        make_order_line("A", "O", 20),
        make_order_line("A", "O", 117),
    ]
    predictions_df, training_summary = churn.predict_churn(
        create_source_df(spark, rows)
    )
    assert training_summary == (91, 13, 4, True)
    probabilities = to_pandas_by_customer(predictions_df).churn_probability[1:]
    assert list(probabilities) == pytest.approx([0.75**7] * 3, abs=0.01)


@pytest.mark.parametrize(
    ("name", "table", "figures"),
    [
        (
            "churn_prediction",
            catalog.CHURN_QUALITY,
            ["auc", "training_days", "is_fitted"],
        ),
        (
            "ltv_forecast",
            catalog.FORECAST_QUALITY,
            ["predicted_over_actual_total", "is_fitted"],
        ),
        ("next_product_recommendations", catalog.OFFER_QUALITY, ["hits", "reach"]),
    ],
)
def test_queries_store_evaluation_metrics(spark, shop, target, name, table, figures):
    assert QUERIES[name](spark, shop, target).count() > 0
    (report,) = TableStore(spark, target).read(table).collect()
    assert all(report[metric] > 0 for metric in figures)
