"""Sketch, sampling and model queries, validated against error bounds instead of reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyward.models import anomalies, clusters, forecast, prices, segments
from tallyward.operators.sampling import stratified_sample
from tallyward.queries.standard import (
    read_cleaned_dimension,
    read_cleaned_feed,
    new_reports,
)
from tallyward.reports import estimates
from tallyward.sources.tables import read_feed, read_table

FIRST_FORECAST_MONTH = date(2025, 12, 1)


def _read_stored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_visits")


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue percentiles for the stored visits, per month and overall."""
    return estimates.estimate_revenue_percentiles(_read_stored_visits(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each insurer's distinct customers by month, year and overall from persisted sketches."""
    sketches_df = estimates.build_customer_sketches(
        _read_stored_visits(spark, data_dir)
    )
    return estimates.estimate_distinct_customers(
        new_reports(spark).publish("customer_sketches", sketches_df)
    )


def approx_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of feed rows that deduplication would remove per month."""
    return estimates.estimate_duplicates(read_cleaned_feed(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, insurers and procedures that appear in at least 1% of feed rows."""
    columns = ["cliente_id", "operadora", "procedimento"]
    return estimates.find_heavy_hitters(read_feed(spark, data_dir), columns)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of stored visits, stratified to include every insurer."""
    visits_df = _read_stored_visits(spark, data_dir).select(
        "id", "operadora", "data_atend", "receita"
    )
    return stratified_sample(visits_df, "operadora", "id", one_in=50)


def predict_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each billed customer's segment, training on customers with a known segment."""
    return segments.predict_segments(
        _read_stored_visits(spark, data_dir), read_cleaned_dimension(spark, data_dir)
    )


def estimate_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical unit price for each stored visit, including those with a missing price."""
    return prices.estimate_prices(_read_stored_visits(spark, data_dir))


def forecast_insurer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a three-month revenue forecast per insurer, alongside actual billed revenue."""
    return forecast.forecast_revenue(
        _read_stored_visits(spark, data_dir), FIRST_FORECAST_MONTH
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four clusters by billing recency, frequency and monetary value (RFM)."""
    return clusters.cluster_customers(_read_stored_visits(spark, data_dir))


def score_billing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and its main contributing factor for each stored visit."""
    return anomalies.score_anomalies(_read_stored_visits(spark, data_dir))
