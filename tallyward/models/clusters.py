"""Customer clustering by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.ranking import sum_revenue
from tallyward.workspace import materialize, run_concurrently

# K-means can converge to a poor local optimum, so it is run once per seed.
_SEEDS = (1, 2, 3)
# Convergence threshold: the largest centroid movement, in standard deviations.
_TOLERANCE = 0.01


def cluster_customers(visits: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each customer a ``cluster_no`` by k-means on log visits, log revenue and idle days."""
    last_visit = F.max(F.unix_date("data_atend")).alias("last_visit")
    customers = materialize(
        visits.filter("data_atend IS NOT NULL AND cliente_id != ''")
        .groupBy("cliente_id")
        .agg(F.count("*").alias("visit_count"), sum_revenue(), last_visit),
        "customers",
    )
    # After standardization, the negated last visit date is equivalent to idle days.
    features = [
        F.log1p("visit_count"),
        F.log1p(F.greatest("receita", F.lit(0))),
        -F.col("last_visit"),
    ]
    last_day, *moments = customers.agg(
        F.max("last_visit"), *(F.array(F.avg(f), F.stddev_pop(f)) for f in features)
    ).first()
    idle_days = (F.lit(last_day) - F.col("last_visit")).alias("idle_days")
    output_cols = ["cliente_id", "visit_count", "receita", idle_days]
    if last_day is None:
        return customers.select(*output_cols, F.lit(1).alias("cluster_no"))

    scaled = [
        (value - mean) / (stddev or 1)
        for value, (mean, stddev) in zip(features, moments)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    # The default block solver fails if there are fewer distinct points than clusters.
    kmeans = partial(KMeans, k=num_clusters, tol=_TOLERANCE, maxIter=100, solver="row")
    fit_tasks = (partial(kmeans(seed=seed).fit, features_df) for seed in _SEEDS)
    models = run_concurrently(visits.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(
        *output_cols, (F.col("prediction") + 1).alias("cluster_no")
    )
