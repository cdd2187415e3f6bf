"""Anomaly scores for stored visits, used to prioritize manual review.

Each feature of a visit is converted to a z-score against its baseline and scored as
``ln(1 + z^2)``. This is the surprisal under a heavy-tailed distribution, so the feature scores can
be summed without a single outlier dominating the total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.models.prices import PriceModel
from tallyward.operators.joins import lookup_join
from tallyward.workspace import materialize, run_concurrently

# Lower bounds on the log-scale spreads, so tiny differences in near-constant data are not flagged.
_MIN_AMOUNT_SPREAD = 0.05
_MIN_QUANTITY_SPREAD = 0.25
# Converts a median absolute deviation to a standard deviation.
_MAD_SCALE_FACTOR = 1.4826
# Fallback z-score for a feature that cannot be computed because a value is null or zero.
_DEFAULT_Z_SCORE = 3.0


def _deviation_score(z_score: Column) -> Column:
    return F.log1p(F.pow(F.coalesce(z_score, F.lit(_DEFAULT_Z_SCORE)), 2))


def _compute_pair_baselines(visits: DataFrame) -> DataFrame:
    """Compute each insurer-procedure pair's rarity and its procedure's log-quantity statistics."""
    log_quantity = F.log("qtde")
    pair_stats = materialize(
        visits.groupBy("operadora", "procedimento").agg(
            F.count("*").alias("pair_rows"),
            F.count(log_quantity).alias("counted"),
            F.sum(log_quantity).alias("total"),
            F.sum(log_quantity * log_quantity).alias("squares"),
        ),
        "pairs",
    )
    mean = F.try_divide(F.sum("total"), F.sum("counted"))
    variance = F.try_divide(F.sum("squares"), F.sum("counted")) - mean * mean
    procedure_stats = pair_stats.groupBy("procedimento").agg(
        F.sum("pair_rows").alias("procedure_rows"),
        mean.alias("usual_quantity"),
        F.sqrt(F.greatest(variance, F.lit(_MIN_QUANTITY_SPREAD**2))).alias(
            "quantity_spread"
        ),
    )
    insurer_stats = pair_stats.groupBy("operadora").agg(
        F.sum("pair_rows").alias("insurer_rows")
    )
    total_rows = pair_stats.agg(F.sum("pair_rows")).scalar()
    expected_rows = F.col("procedure_rows") / total_rows * F.col("insurer_rows")
    rarity = F.sqrt(F.greatest(expected_rows / F.col("pair_rows") - 1, F.lit(0.0)))
    enriched_pairs = lookup_join(
        pair_stats, procedure_stats, ["procedimento"], ["operadora"]
    )
    return lookup_join(
        enriched_pairs, insurer_stats, ["operadora"], ["procedimento"]
    ).select(
        "operadora",
        "procedimento",
        "usual_quantity",
        "quantity_spread",
        rarity.alias("rarity"),
    )


def score_anomalies(visits: DataFrame) -> DataFrame:
    """Return each visit's ``score``, four feature scores, and top feature as ``main_reason``.

    ``price`` compares the unit price with the price model, ``quantity`` compares the quantity with
    the procedure's baseline, and ``revenue`` compares the revenue with quantity times unit price.
    ``pairing`` is high if the insurer is billed for the procedure far less often than their
    marginal frequencies predict.
    """
    model, baselines = run_concurrently(
        visits.sparkSession,
        lambda: PriceModel.fit(visits),
        lambda: materialize(_compute_pair_baselines(visits), "norms"),
    )
    price_residual = F.log("preco_unitario") - F.col("usual_log_price")
    price_spread = max(model.median_error() * _MAD_SCALE_FACTOR, _MIN_AMOUNT_SPREAD)
    # asinh behaves like a log transform but also handles zeros and negative values (refunds).
    revenue_residual = F.asinh("receita") - F.asinh(
        F.col("qtde") * F.col("preco_unitario")
    )
    z_scores = {
        "price": price_residual / price_spread,
        "quantity": (F.log("qtde") - F.col("usual_quantity"))
        / F.col("quantity_spread"),
        "revenue": F.when(
            F.expr("qtde * preco_unitario > 0"), revenue_residual / _MIN_AMOUNT_SPREAD
        ),
        "pairing": F.col("rarity"),
    }
    feature_scores = {feature: F.col(f"{feature}_score") for feature in z_scores}
    top_feature = F.greatest(
        *(
            F.struct(score.alias("size"), F.lit(feature).alias("aspect"))
            for feature, score in feature_scores.items()
        )
    )
    return (
        lookup_join(
            model.apply(visits), baselines, ["operadora", "procedimento"], ["id"]
        )
        .withColumns(
            {f"{feature}_score": _deviation_score(z) for feature, z in z_scores.items()}
        )
        .select(
            *("id", "operadora", "procedimento", "qtde", "preco_unitario", "receita"),
            *feature_scores.values(),
            sum(feature_scores.values()).alias("score"),
            top_feature.aspect.alias("main_reason"),
        )
    )
