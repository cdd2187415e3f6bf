"""Tests for model accuracy on held-out sample data and valid output on edge-case data."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyward.models.anomalies import score_anomalies
from tallyward.models.clusters import cluster_customers
from tallyward.models.forecast import forecast_revenue, forecast_totals
from tallyward.models.prices import estimate_prices
from tallyward.models.segments import predict_segments
from tallyward.queries import estimates
from tallyward.schema import DIMENSION_SCHEMA
from tallyward.sources.tables import create_local_table, read_table
from tests.helpers import collect_sorted_tuples, make_stored_visits, visit
from tests.sql_check import connect_duckdb


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_segment_model_beats_majority_class_baseline(spark, sample_dir):
    rows = estimates.predict_customer_segment(spark, sample_dir).collect()
    label_counts = Counter(row.known_segment for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    accuracy = np.mean(
        [row.predicted_segment == row.known_segment for row in test_rows]
    )
    baseline_accuracy = np.mean(
        [
            row.known_segment == max(label_counts, key=label_counts.get)
            for row in test_rows
        ]
    )
    assert accuracy >= baseline_accuracy + 0.25
    assert np.mean([row.confidence for row in test_rows]) == pytest.approx(
        accuracy, abs=0.12
    )
    assert all(
        row.predicted_segment in label_counts and 0 <= row.confidence <= 1
        for row in rows
    )


def test_held_out_and_conflicting_labels_are_excluded_from_training(spark):
    visits_df = make_stored_visits(spark, *map(visit, [" 1", "10", "2", "3", "", None]))
    labels = [
        ("10", "Held out"),
        ("2", "One"),
        ("2", "Other"),
        ("1", "Ouro"),
        ("1", None),
    ]
    predictions_df = predict_segments(
        visits_df, create_local_table(spark, labels, DIMENSION_SCHEMA)
    )
    assert collect_sorted_tuples(predictions_df, *predictions_df.columns) == [
        ("1", "train", "Ouro", "Ouro", 1),
        ("10", "test", "Held out", "Ouro", 1),
        ("2", "unlabelled", None, "Ouro", 1),
        ("3", "unlabelled", None, "Ouro", 1),
    ]
    untrained_df = predict_segments(
        visits_df, create_local_table(spark, labels[:3], DIMENSION_SCHEMA)
    )
    assert (
        collect_sorted_tuples(untrained_df, "predicted_segment", "confidence")
        == [(None, None)] * 4
    )


def test_price_model_beats_procedure_median_baseline(spark, sample_dir):
    procedures_df = read_table(spark, sample_dir, "stored_visits").select(
        "id", "procedimento"
    )
    prices_pdf = (
        estimates.estimate_unit_price(spark, sample_dir)
        .join(procedures_df, "id")
        .toPandas()
    )
    prices_pdf["price"] = prices_pdf.preco_unitario.astype(float)
    train_pdf = prices_pdf[prices_pdf.role == "train"]
    test_pdf = prices_pdf[prices_pdf.role == "test"]
    medians = train_pdf.groupby("procedimento").price.median()
    baseline = test_pdf.procedimento.map(medians).fillna(train_pdf.price.median())

    def median_relative_error(predictions):
        return (abs(predictions - test_pdf.price) / test_pdf.price).median()

    assert median_relative_error(
        test_pdf.estimated_price
    ) <= 0.5 * median_relative_error(baseline)
    assert (
        np.isfinite(prices_pdf.estimated_price).all()
        and (prices_pdf.estimated_price > 0).all()
    )


def test_price_model_fits_on_training_rows_only(spark):
    unseen_visit = visit("c", None, day=None, insurer=None, procedure="new")
    visits_df = make_stored_visits(
        spark, visit("a", 20), visit("b", 9999), unseen_visit
    ).replace(10, 11, "id")
    assert collect_sorted_tuples(
        estimate_prices(visits_df), "role", "estimated_price"
    ) == [(role, pytest.approx(20)) for role in ("missing", "test", "train")]
    assert (
        collect_sorted_tuples(
            estimate_prices(visits_df.where("id > 11")), "estimated_price"
        )
        == [(None,)] * 2
    )


def test_forecast_beats_naive_last_month_baseline(spark, large_dir):
    rows = estimates.forecast_insurer_revenue(spark, large_dir).collect()
    total_abs_error = sum(abs(row.forecast - float(row.actual)) for row in rows)
    assert total_abs_error < sum(abs(row.baseline - row.actual) for row in rows)


def test_forecast_ignores_future_and_undated_rows(spark, odd_dir):
    visits_df = read_table(spark, odd_dir, "stored_visits")
    cutoff = date(2025, 12, 1)
    history_df = visits_df.where(F.col("data_atend") < cutoff)
    all_rows_forecasts, history_forecasts = (
        {row[:2]: row.forecast for row in forecast_revenue(df, cutoff).collect()}
        for df in (visits_df, history_df)
    )
    assert all_rows_forecasts == pytest.approx(history_forecasts)
    assert all(0 <= forecast < math.inf for forecast in history_forecasts.values())


def test_forecast_actuals_and_baseline_match_sql(spark, odd_dir):
    query = """SELECT operadora, mes,
            coalesce(sum(receita) FILTER (WHERE date_trunc('month', data_atend) = mes), 0),
            coalesce(sum(receita) FILTER (WHERE strftime(data_atend, '%Y%m') = '202511'), 0)
        FROM (SELECT *, unnest(['2025-12-01', '2026-01-01', '2026-02-01'])::DATE AS mes
            FROM stored_visits)
        GROUP BY ALL HAVING min(data_atend) < DATE '2025-12-01'"""
    rows = estimates.forecast_insurer_revenue(spark, odd_dir).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        connect_duckdb(odd_dir).sql(query).fetchall()
    )


def test_forecast_totals_handles_trend_seasonality_and_sparse_history():
    def expected_total(month):
        return 1000 * 1.01**month * (1 + 0.2 * math.cos(month * math.pi / 6))

    history = {month: expected_total(month) for month in range(-36, 0)} | {-1500: 5.0}
    assert forecast_totals(history, 3) == pytest.approx(
        [expected_total(n) for n in range(3)], rel=0.03
    )
    assert forecast_totals({-900: 7.0}, 2) == pytest.approx([7, 7])
    assert forecast_totals({-1: -7.0}, 1) == forecast_totals({}, 1) == [0]


def test_clusters_are_compact_and_converged(spark, sample_dir):
    clusters_pdf = estimates.cluster_customers(spark, sample_dir).toPandas()
    revenue = clusters_pdf.receita.astype(float).clip(lower=0)
    features = np.column_stack(
        [np.log1p(clusters_pdf.visit_count), np.log1p(revenue), clusters_pdf.idle_days]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(clusters_pdf.cluster_no) == {1, 2, 3, 4}
    assignments = clusters_pdf.cluster_no.to_numpy() - 1
    centroids = np.array(
        [features[assignments == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_cluster = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_cluster == assignments).mean() >= 0.97
    assert ((features - centroids[assignments]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_clustering_handles_fewer_customers_than_clusters(spark):
    latest_visit = visit("b", None, day=date(2024, 1, 13))
    visits_df = make_stored_visits(
        spark, visit("a", -5), latest_visit, visit(""), visit("c", day=None)
    )
    clusters_df = cluster_customers(visits_df)
    assert collect_sorted_tuples(clusters_df, *clusters_df.columns[:4]) == [
        ("a", 1, -5, 3),
        ("b", 1, 0, 0),
    ]
    assert {row.cluster_no for row in clusters_df.collect()} <= {1, 2, 3, 4}
    assert (
        cluster_customers(visits_df.where("cliente_id = 'a'")).first().cluster_no == 1
    )


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(2)

    def make_visit(
        procedure_index, insurer=None, quantity=1, price_factor=1, revenue_factor=1
    ):
        price = round(
            Decimal(
                (procedure_index + 1) * 100 * rng.uniform(0.95, 1.05) * price_factor
            ),
            2,
        )
        labels = (
            f"O{procedure_index if insurer is None else insurer}",
            f"P{procedure_index}",
            "A",
        )
        return (
            date(2024, 1, 10),
            "c",
            *labels,
            quantity,
            price,
            quantity * price * revenue_factor,
        )

    anomalies = {
        "price": make_visit(0, price_factor=10),
        "quantity": make_visit(1, quantity=60),
        "revenue": make_visit(2, revenue_factor=-1),
        "pairing": make_visit(0, insurer=1),
    }
    normal_visits = [
        make_visit(i % 3, quantity=rng.choice([1, 1, 2])) for i in range(900)
    ]
    scored_df = score_anomalies(
        make_stored_visits(spark, *anomalies.values(), *normal_visits)
    )
    top_df = scored_df.orderBy(F.desc("score")).limit(4)
    assert collect_sorted_tuples(top_df, "id", "main_reason") == list(
        zip((10, 20, 30, 40), anomalies)
    )


def test_every_visit_gets_a_finite_score(spark, odd_dir):
    rows = estimates.score_billing_anomalies(spark, odd_dir).collect()
    ids = collect_sorted_tuples(read_table(spark, odd_dir, "stored_visits"), "id")
    assert sorted(row[:1] for row in rows) == ids
    assert all(0 <= row.score < math.inf for row in rows)
