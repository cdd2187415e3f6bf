"""Approximate aggregates from fixed-size sketches, each needing one scan and minimal shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import month_label, month_start
from tallyward.functions.numbers import zero_if_null
from tallyward.functions.text import clean_text
from tallyward.schema import VISIT_KEY

# A HyperLogLog sketch of 2^k registers has a standard error of 1.04 / sqrt(2^k).
_CUSTOMER_SKETCH_BITS = 14
_VISIT_SKETCH_BITS = 16
# A percentile's rank error is at most the row count divided by this value.
_PERCENTILE_ACCURACY = 2000
# A frequent value's count error is at most 3.5 times the row count divided by this value.
_MAX_TRACKED_VALUES = 10_000


def _estimate_distinct_count(sketch: Column, row_count: Column) -> Column:
    """Return the sketch's distinct count estimate, clamped between 1 and ``row_count``."""
    return F.least(F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)), row_count)


def estimate_revenue_percentiles(visits: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th revenue percentiles per month and overall (``all``)."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    amount = zero_if_null("receita").cast("double")
    period_label = F.when(F.grouping("month") == 1, "all").otherwise(
        month_label("month")
    )
    return (
        visits.withColumn("month", month_start("data_atend"))
        .rollup("month")
        .agg(
            period_label.alias("mes"),
            F.count("*").alias("row_count"),
            F.percentile_approx(
                amount, list(quantiles.values()), _PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .select(
            "mes",
            "row_count",
            *(F.get("found", i).alias(name) for i, name in enumerate(quantiles)),
        )
    )


def build_customer_sketches(visits: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch (at most 16 kB) of customer ids for each insurer and month."""
    return (
        visits.filter("data_atend IS NOT NULL AND cliente_id != ''")
        .groupBy("operadora", month_start("data_atend").alias("mes"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("cliente_id", _CUSTOMER_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate each insurer's distinct customers by month, year and overall."""
    month = month_label("mes")
    periods = F.array(month, F.substring(month, 1, 4), F.lit("all"))
    row_count = F.sum("row_count")
    return (
        sketches.withColumn("time_span", F.explode(periods))
        .groupBy("operadora", "time_span")
        .agg(
            row_count.alias("row_count"),
            _estimate_distinct_count(F.hll_union_agg("sketch"), row_count).alias(
                "customers"
            ),
        )
    )


def estimate_duplicates(cleaned_feed: DataFrame) -> DataFrame:
    """Estimate how many rows deduplication would remove in each service month."""
    # xxhash64 skips nulls, so include a null flag for each key column to avoid collisions.
    key_hash = F.xxhash64(*VISIT_KEY, *(F.isnull(column) for column in VISIT_KEY))
    visit_count = _estimate_distinct_count(
        F.hll_sketch_agg(key_hash, _VISIT_SKETCH_BITS), F.count("*")
    )
    return (
        cleaned_feed.groupBy(month_start("data_atend").alias("mes"))
        .agg(F.count("*").alias("row_count"), visit_count.alias("visit_count"))
        .withColumns(
            {"mes": month_label("mes"), "duplicates": F.expr("row_count - visit_count")}
        )
    )


def find_heavy_hitters(
    feed: DataFrame, fields: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values of each raw field that occur in roughly ``min_share`` of the rows or more.

    The threshold is set 10% below ``min_share`` so that sketch error causes no false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    aggregations = [
        F.expr(
            f"approx_top_k(label, {top_k}, {max(top_k, _MAX_TRACKED_VALUES)})"
        ).alias("frequent"),
        F.count("*").alias("rows"),
    ]
    return (
        feed.select(*(clean_text(field).alias(field) for field in fields))
        .unpivot([], list(fields), "field_name", "label")
        .groupBy("field_name")
        .agg(*aggregations)
        .select("field_name", "rows", F.inline("frequent").alias("label", "row_count"))
        .filter(
            F.col("label").isNotNull()
            & (F.col("row_count") >= F.col("rows") * threshold)
        )
        .drop("rows")
    )
