"""Customer segment prediction from billing history.

The model is multinomial naive Bayes over the category, insurer and quantity of a customer's visits.
A customer's visits are not independent: most people stay with one insurer, so repeat visits add
little information. Counts are therefore divided by the design effect
``1 + (visits - 1) * correlation``, with the correlation estimated from the data for each feature
type (the ``aspect`` column).

Training and scoring use sum aggregations, with no iteration and no per-customer lists of visits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import zero_if_null
from tallyward.functions.text import trimmed
from tallyward.operators.joins import lookup_join
from tallyward.workspace import materialize, run_concurrently

# Labelled customers whose id ends in one of these digits are held out to measure accuracy.
_HOLDOUT_ID_SUFFIXES = ("0", "5")
# Additive smoothing: pseudo-observations per feature that favour no segment.
_SMOOTHING_PSEUDOCOUNT = 20
MAX_SEGMENTS = 200

_CUSTOMER_COLUMNS = ("cliente_id", "role", "known_segment")
_FEATURE_COLUMNS = ("aspect", "value")


def _assign_customer_roles(visits: DataFrame, dimension: DataFrame) -> DataFrame:
    known_segments = (
        dimension.groupBy("cliente_id")
        .agg(F.min("segmento").alias("known_segment"), F.max("segmento").alias("other"))
        .filter("known_segment = other")
        .drop("other")
    )
    role = (
        F.when(F.col("known_segment").isNull(), "unlabelled")
        .when(F.substring("cliente_id", -1, 1).isin(*_HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    visit_counts = visits.groupBy("cliente_id").agg(
        F.count("*").cast("double").alias("visits")
    )
    return visit_counts.join(known_segments, "cliente_id", "left").withColumn(
        "role", role
    )


def _count_features(visits: DataFrame) -> DataFrame:
    quantity_bucket = F.round(2 * F.log2(F.greatest("qtde", F.lit(0.5)))).cast("string")
    return (
        visits.withColumn("qtde", quantity_bucket)
        .unpivot("cliente_id", ["categoria", "operadora", "qtde"], *_FEATURE_COLUMNS)
        .groupBy("cliente_id", *_FEATURE_COLUMNS)
        .count()
    )


def _estimate_correlations(features: DataFrame) -> dict[str, float]:
    """Estimate intraclass correlation per ``aspect`` from within- and between-customer agreement."""
    share = F.expr("count / visits")
    feature_stats = features.groupBy(*_FEATURE_COLUMNS).agg(
        F.sum(share).alias("customers"),
        F.sum(F.when(F.col("visits") > 1, share)).alias("returning"),
        F.sum(share * F.expr("try_divide(count - 1, visits - 1)")).alias("agreeing"),
    )
    within = F.try_divide(F.sum("agreeing"), F.sum("returning"))
    between = F.sum(F.pow("customers", 2)) / F.pow(F.sum("customers"), 2)
    correlation = F.greatest(F.try_divide(within - between, 1 - between), F.lit(0.0))
    return dict(feature_stats.groupBy("aspect").agg(correlation).collect())


def _compute_log_lifts(train_df: DataFrame, segments: Sequence[str]) -> DataFrame:
    """Compute ``lifts`` per feature: the log ratio of its likelihood in each segment to overall."""
    counts = [
        F.sum(F.when(F.col("known_segment") == name, F.col("weight")))
        for name in segments
    ]
    total = F.sum("weight")
    shares = train_df.groupBy("aspect").agg(
        F.array(*(c / total for c in counts)).alias("shares")
    )
    features = train_df.groupBy(*_FEATURE_COLUMNS).agg(
        F.array(*counts).alias("seen"), total.alias("overall")
    )

    def log_lift(segment_count: Column, share: Column) -> Column:
        smoothed_count = zero_if_null(segment_count) / share + _SMOOTHING_PSEUDOCOUNT
        return F.log(smoothed_count / (F.col("overall") + _SMOOTHING_PSEUDOCOUNT))

    lifts = F.zip_with("seen", "shares", log_lift)
    return features.join(F.broadcast(shares), "aspect").select(
        *_FEATURE_COLUMNS, lifts.alias("lifts")
    )


def predict_segments(visits: DataFrame, dimension: DataFrame) -> DataFrame:
    """Predict each billed customer's most likely segment, using labels from a cleaned dimension.

    ``role`` indicates whether the customer's ``known_segment`` was used for training, held out for
    testing, or absent. The prediction and its ``confidence`` are null only if there is no training
    data. The model computes one score per segment, so more than ``MAX_SEGMENTS`` segments raise
    ``ValueError``.
    """
    valid_visits = visits.withColumn("cliente_id", trimmed("cliente_id")).filter(
        "cliente_id != ''"
    )
    customers = _assign_customer_roles(valid_visits, dimension)
    features = materialize(
        _count_features(valid_visits).join(customers, "cliente_id"), "traits"
    )
    by_segment = features.filter("role = 'train'").groupBy("known_segment")
    correlations, segment_sizes = run_concurrently(
        visits.sparkSession,
        lambda: _estimate_correlations(features),
        lambda: dict(
            sorted(
                by_segment.agg(F.count_distinct("cliente_id")).take(MAX_SEGMENTS + 1)
            )
        ),
    )
    if len(segment_sizes) > MAX_SEGMENTS:
        raise ValueError(
            f"over {MAX_SEGMENTS} segments: the column holds no plan tiers"
        )
    if not segment_sizes:
        null_predictions = [
            "string(NULL) AS predicted_segment",
            "double(NULL) AS confidence",
        ]
        return customers.selectExpr(*_CUSTOMER_COLUMNS, *null_predictions)

    correlation = F.coalesce(
        *(F.when(F.col("aspect") == a, c) for a, c in correlations.items())
    )
    design_effect = 1 + (F.col("visits") - 1) * correlation
    weighted = features.withColumn("weight", F.col("count") / design_effect)
    model = materialize(
        _compute_log_lifts(weighted.filter("role = 'train'"), list(segment_sizes)),
        "lifts",
    )
    scores = [
        math.log(size) + F.sum(F.col("weight") * zero_if_null(F.get("lifts", index)))
        for index, size in enumerate(segment_sizes.values())
    ]
    max_score = F.array_max("scores")
    predicted = F.element_at(
        F.lit(list(segment_sizes)), F.array_position("scores", max_score).cast("int")
    )
    normalizer = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        lookup_join(weighted, model, _FEATURE_COLUMNS, ["cliente_id"])
        .groupBy(*_CUSTOMER_COLUMNS)
        .agg(F.array(*scores).alias("scores"))
        .select(
            *_CUSTOMER_COLUMNS,
            predicted.alias("predicted_segment"),
            (1 / normalizer).alias("confidence"),
        )
    )
