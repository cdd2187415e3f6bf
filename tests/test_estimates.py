"""Check that sketches and samples match exact results within their error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyward.queries import estimates
from tallyward.queries import sql_rules as sql
from tallyward.reports.estimates import estimate_duplicates, find_heavy_hitters
from tests.sql_check import connect_duckdb


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_query(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def test_revenue_percentiles(spark, data_dir):
    query = f"""SELECT mes, list_sort(list(coalesce(receita, 0)::DOUBLE))
        FROM (SELECT unnest([{sql.MONTH}, 'all']) AS mes, receita FROM stored_visits)
        GROUP BY mes"""
    amounts = dict(run_reference_query(data_dir, query))
    rows = estimates.approx_revenue_percentiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (m, len(a)) for m, a in amounts.items()
    )
    for month, count, *percentiles in rows:
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                amounts[month][min_rank - 1] <= estimate <= amounts[month][max_rank - 1]
            )


def test_distinct_customers(spark, data_dir):
    query = f"""SELECT (operadora, span, count(*)), count(DISTINCT cliente_id) FROM (
            SELECT *, unnest([{sql.MONTH}, strftime(data_atend, '%Y'), 'all']) AS span
            FROM stored_visits WHERE data_atend IS NOT NULL AND cliente_id <> '')
        GROUP BY operadora, span"""
    exact_counts = dict(run_reference_query(data_dir, query))
    rows = estimates.approx_distinct_customers(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(exact_counts.keys())
    assert all(
        row.customers == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
        for row in rows
    )


def test_duplicate_count(spark, data_dir):
    query = f"""WITH {sql.FEED_CTES} SELECT (mes, count(*)), count(DISTINCT ({sql.KEY_COLUMNS}))
        FROM (SELECT *, {sql.MONTH} AS mes FROM cleaned) GROUP BY mes"""
    exact_counts = dict(run_reference_query(data_dir, query))
    rows = estimates.approx_duplicate_count(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        assert row.visit_count == pytest.approx(exact_counts[row[:2]], rel=0.03, abs=2)
        assert 0 <= row.duplicates == row.row_count - row.visit_count


def test_duplicate_count_when_cardinality_exceeds_sketch_exact_mode(spark):
    cleaned_df = spark.range(600_000).selectExpr(
        "DATE '2024-01-01' AS data_atend",
        "string(id DIV 2) AS cliente_id",
        "'P' AS procedimento",
    )
    assert estimate_duplicates(cleaned_df).first().visit_count == pytest.approx(
        300_000, rel=0.03
    )


def test_heavy_hitters(spark, data_dir):
    query = f"""WITH {sql.FEED_CTES} SELECT (field, label), count(*)
        FROM typed UNPIVOT (label FOR field IN (cliente_id, operadora, procedimento))
        GROUP BY field, label"""
    exact_counts = dict(run_reference_query(data_dir, query))
    ((total,),) = run_reference_query(data_dir, "SELECT count(*) FROM feed_rows")
    approx_counts = {
        row[:2]: row[2]
        for row in estimates.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert approx_counts.keys() >= {
        value for value, count in exact_counts.items() if count >= 0.01 * total
    }
    for value, estimate in approx_counts.items():
        assert (
            exact_counts[value] >= 0.008 * total
            and abs(estimate - exact_counts[value]) <= 0.001 * total
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    label = (
        F.when(bucket < 10, "one percent")
        .when(bucket < 17, "too rare")
        .when(bucket < 300, "NA")
    )
    feed_df = spark.range(300_000).select(
        F.coalesce(label, F.col("id").cast("string")).alias("x")
    )
    (heavy_hitter,) = find_heavy_hitters(feed_df, ["x"]).collect()
    assert (
        heavy_hitter.label == "one percent"
        and abs(heavy_hitter.row_count - 3000) <= 300
    )


def test_audit_sample(spark, data_dir):
    query = """SELECT id, operadora, data_atend, receita,
        count(*) OVER (PARTITION BY operadora) AS n, (n + 49) // 50 FROM stored_visits"""
    population = set(run_reference_query(data_dir, query))
    sample = estimates.audit_sample(spark, data_dir).collect()
    assert len(set(sample)) == len(sample) and set(sample) <= population
    assert Counter(row.operadora for row in sample) == {
        row[1]: row[-1] for row in population
    }
