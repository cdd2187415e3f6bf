"""Top-down forecast of monthly revenue per insurer.

A single insurer's series is too noisy to show seasonality, but the total over all insurers is not.
Trend and seasonality are therefore fitted to the monthly totals, and the forecast is allocated to
insurers by their recent revenue share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_number
from tallyward.functions.numbers import sum_where
from tallyward.operators.ranking import sum_revenue
from tallyward.schema import MONEY_SUM_TYPE
from tallyward.workspace import materialize

# Half-lives, in months, of the exponential recency weights.
_SEASON_HALF_LIFE = 24
_SHARE_HALF_LIFE = 9
# Ridge penalties that shrink trend and seasonality toward zero when history is short.
_TREND_PENALTY = 0.25
_SEASON_PENALTY = 0.1


def forecast_totals(history: Mapping[int, float], horizon: int) -> list[float]:
    """Forecast totals for months 0 to ``horizon - 1`` from the totals at negative month offsets.

    Fits a weighted ridge regression of log revenue on time and month of year. Nearly empty months,
    such as those created by placeholder dates, are down-weighted in proportion to their revenue.
    """
    months = np.array([month for month, total in history.items() if total > 0])
    if not months.size:
        return [0.0] * horizon
    totals = np.array([history[month] for month in months])
    latest_month = months.max()

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        years = np.minimum(offsets - latest_month, 12) / 12
        return np.column_stack([np.ones(len(offsets)), years, np.eye(12)[offsets % 12]])

    recency_weights = 0.5 ** ((latest_month - months) / _SEASON_HALF_LIFE)
    weighted = (
        build_design_matrix(months).T
        * recency_weights
        * np.minimum(1, totals / np.median(totals))
    )
    penalty = np.diag([0, _TREND_PENALTY, *[_SEASON_PENALTY] * 12])
    coefs = np.linalg.solve(
        weighted @ build_design_matrix(months) + penalty, weighted @ np.log(totals)
    )
    return np.exp(build_design_matrix(np.arange(horizon)) @ coefs).tolist()


def forecast_revenue(
    visits: DataFrame, first_month: date, horizon: int = 3
) -> DataFrame:
    """Return each insurer's monthly ``forecast`` from ``first_month`` on, fitted on earlier months.

    ``actual`` is the revenue billed in the forecast month, and ``baseline`` is the revenue in the
    month before ``first_month``. Only one total per calendar month is collected to the driver.
    """
    month = F.col("month")
    amount = F.col("receita").cast("double")
    month_offset = month_number("data_atend") - month_number(F.lit(first_month))
    monthly = materialize(
        visits.withColumn("month", month_offset)
        .filter(month < horizon)
        .groupBy("operadora", "month")
        .agg(sum_revenue()),
        "monthly",
    )
    history = (
        monthly.filter(month < 0).groupBy("month").agg(F.sum("receita").cast("double"))
    )
    totals = forecast_totals(dict(sorted(history.collect())), horizon)

    def sum_month_revenue(offset: int) -> Column:
        return sum_where(month == offset, "receita").cast(MONEY_SUM_TYPE)

    decayed_revenue = F.sum(
        F.when(month < 0, amount * F.pow(2.0, month / _SHARE_HALF_LIFE))
    )
    insurers = (
        monthly.groupBy("operadora")
        .agg(
            F.min("month").alias("first"),
            F.greatest(decayed_revenue, F.lit(0.0)).alias("weight"),
            sum_month_revenue(-1).alias("baseline"),
            F.array(*map(sum_month_revenue, range(horizon))).alias("actuals"),
        )
        .filter("first < 0")
    )
    share = F.zeroifnull(F.try_divide("weight", insurers.agg(F.sum("weight")).scalar()))
    return insurers.select(
        "*", F.posexplode("actuals").alias("month", "actual")
    ).select(
        "operadora",
        F.add_months(F.lit(first_month.replace(day=1)), month).alias("mes"),
        "actual",
        "baseline",
        (share * F.get(F.lit(totals), month)).alias("forecast"),
    )
