"""Model of the expected unit price of a visit.

A price is modelled as a baseline price times one factor each for its procedure, category, insurer
and month. The factors are fitted by median polish on log prices: each in turn is set to the median
residual given the others. Medians are robust to outliers such as misplaced digits.

The visits are scanned once to build a histogram of prices, in 1% bins, for each combination of
labels. All fitting is done on that histogram.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_start
from tallyward.functions.numbers import zero_if_null
from tallyward.operators.joins import lookup_join
from tallyward.workspace import materialize

_FACTORS = ("procedimento", "categoria", "operadora", "_month")
# Procedure explains the most variance, so it is fitted first and refitted after the others.
_FITTING_ORDER = (*_FACTORS, "procedimento")
# Ids divisible by this value are held out to measure accuracy.
_HOLDOUT_MODULUS = 5


def _weighted_median(log_amount: Column) -> Column:
    """Return the count-weighted median, rounding to three decimals to bound the aggregate state."""
    return F.percentile(F.rint(log_amount * 1000), 0.5, F.col("count")) / 1000


@dataclass(frozen=True)
class PriceModel:
    """A fitted price model. ``typical`` is the mean log price, or None without training data."""

    counts: DataFrame
    typical: float | None
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, visits: DataFrame) -> PriceModel:
        log_price = F.log("preco_unitario")
        counts = materialize(
            _with_month(visits.filter("preco_unitario > 0"))
            .groupBy(*_FACTORS, F.rint(log_price * 100).alias("band"))
            .agg(F.count("*").alias("count"), F.avg(log_price).alias("log_price")),
            "price-counts",
        )
        (mean_log_price,) = counts.selectExpr(
            "sum(log_price * count) / sum(count)"
        ).first()
        model = cls(counts, mean_log_price, {})
        # Shrink the effects of rare labels toward zero.
        effect = (
            _weighted_median(F.col("residual"))
            * F.sum("count")
            / (F.sum("count") + 0.25)
        )
        for factor in _FITTING_ORDER:
            other_effects = {
                name: df for name, df in model.effects.items() if name != factor
            }
            by_label = (
                replace(model, effects=other_effects)._residuals().groupBy(factor)
            )
            effects_df = materialize(by_label.agg(effect.alias("_effect")), "effects")
            model = replace(model, effects={**other_effects, factor: effects_df})
        return model

    def apply(self, visits: DataFrame) -> DataFrame:
        """Add the predicted ``usual_log_price``. Labels unseen in training have no effect."""
        return self._predict(_with_month(visits), ["id"]).drop("_month")

    def median_error(self) -> float:
        """Return the median absolute residual of the training log prices."""
        return (
            self._residuals().agg(_weighted_median(F.abs("residual"))).first()[0] or 0.0
        )

    def _residuals(self) -> DataFrame:
        predictions = self._predict(self.counts, [*_FACTORS, "band"])
        return predictions.withColumn("residual", F.expr("log_price - usual_log_price"))

    def _predict(self, df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
        df = df.withColumn("usual_log_price", F.lit(self.typical).cast("double"))
        adjusted = F.col("usual_log_price") + zero_if_null("_effect")
        for factor, effects_df in self.effects.items():
            joined = lookup_join(df, effects_df, [factor], salt_cols)
            df = joined.withColumn("usual_log_price", adjusted).drop("_effect")
        return df


def _with_month(visits: DataFrame) -> DataFrame:
    return visits.withColumn("_month", month_start("data_atend"))


def estimate_prices(visits: DataFrame) -> DataFrame:
    """Return an ``estimated_price`` for every visit, fitted on rows whose ``role`` is ``train``.

    Rows without a positive price are ``missing``; ``test`` rows are held out for evaluation.
    """
    is_holdout = F.pmod("id", _HOLDOUT_MODULUS) == 0
    split_role = F.when(is_holdout, "test").otherwise("train")
    df = visits.withColumn(
        "role", F.when(F.col("preco_unitario") > 0, split_role).otherwise("missing")
    )
    predictions = PriceModel.fit(df.filter("role = 'train'")).apply(df)
    return predictions.select(
        "id",
        "role",
        "preco_unitario",
        F.exp("usual_log_price").alias("estimated_price"),
    )
