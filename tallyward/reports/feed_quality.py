"""Data quality reports on the delivered files and the effects of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import parse_date
from tallyward.functions.fields import split_fields
from tallyward.functions.numbers import zero_if_null, parse_amount, sum_where
from tallyward.functions.text import clean_text, top_level_folder, strip_white_space
from tallyward.operators.cleaning import (
    defect_counters,
    repair_amounts,
    coerce_fields,
    coerce_for_loader,
)
from tallyward.operators.filters import Filters
from tallyward.operators.fuzzy import find_nearest_names
from tallyward.operators.joins import lookup_join
from tallyward.operators.recode import get_valid_mappings
from tallyward.operators.tuning import with_columns_no_pushdown
from tallyward.operators.validation import exceeds_length_limits
from tallyward.schema import FEED_HEADERS, MONEY_TYPE, NUMBER_COLUMNS, VISIT_KEY
from tallyward.sources.delimited import read_blocks
from tallyward.sources.files import FileSet
from tallyward.workspace import materialize


def detect_header_drift(files: FileSet) -> DataFrame:
    """Report how each file's header and field counts differ from the expected schema."""
    field_count_diffs = F.transform(
        "lines", lambda line: F.size(split_fields(line, "delimiter")) - F.size("names")
    )
    expected = F.lit(list(FEED_HEADERS.values()))
    actual = F.col("trimmed_names")
    extra_columns = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    is_reordered = F.array_intersect(actual, expected) != F.array_intersect(
        expected, actual
    )
    return (
        read_blocks(files)
        .withColumn("surplus", field_count_diffs)
        .groupBy("file_path", "names")
        .agg(
            F.sum(F.size(F.filter("surplus", lambda diff: diff < 0))).alias(
                "short_records"
            ),
            F.sum(F.size(F.filter("surplus", lambda diff: diff > 0))).alias(
                "long_records"
            ),
        )
        .withColumn("trimmed_names", F.transform("names", strip_white_space))
        .select(
            "file_path",
            F.array_join(F.array_except(expected, actual), ",").alias(
                "missing_columns"
            ),
            F.size(extra_columns).alias("extra_columns"),
            (actual != F.col("names")).alias("padded"),
            is_reordered.alias("reordered"),
            "short_records",
            "long_records",
        )
    )


def count_quality_issues(feed: DataFrame) -> DataFrame:
    """Count the rows in each file that the report rules drop or repair, before any filtering."""
    imputed_count = F.count_if(
        F.col("data_atend").isNotNull() & F.col("receita").isNull()
    )
    by_file = coerce_fields(feed).groupBy("file_path")
    return by_file.agg(
        *defect_counters().values(), imputed_count.alias("imputed_receita")
    )


def profile_columns(feed: DataFrame) -> DataFrame:
    """Profile each field by source folder.

    Reports missing, padded, distinct and unparseable value counts, and the maximum length.
    Raw values are pre-aggregated, so each distinct value is trimmed and parsed only once.
    """
    field, value = F.col("field_name"), F.col("value")
    is_unparseable = F.when(field == "data_atend", parse_date(value).isNull()).when(
        field.isin(*NUMBER_COLUMNS), parse_amount(value).isNull()
    )
    return (
        feed.withColumn("folder", top_level_folder("file_path"))
        .unpivot("folder", list(FEED_HEADERS), "field_name", "raw")
        .groupBy("folder", "field_name", "raw")
        .count()
        .withColumn("value", clean_text("raw"))
        .groupBy("folder", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(value.isNull(), "count").alias("missing_count"),
            sum_where(value != F.col("raw"), "count").alias("padded_count"),
            F.count_distinct(value).alias("distinct_count"),
            zero_if_null(F.max(F.length(value))).alias("max_length"),
            sum_where(value.isNotNull() & is_unparseable, "count").alias(
                "unreadable_count"
            ),
        )
    )


def dry_run_loader(feed: DataFrame) -> DataFrame:
    """Report the bulk loader's row counts and validation failures per file, without loading."""
    has_valid_date = F.col("data_atend").isNotNull()
    persisted_count = F.expr(
        "if(repeated_keys = 0 AND overlong_rows = 0, linhas_consideradas, 0)"
    )
    return (
        coerce_for_loader(feed)
        .groupBy("file_path", *VISIT_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(has_valid_date & exceeds_length_limits()).alias("overlong"),
        )
        .groupBy("file_path")
        .agg(
            F.sum("copies").alias("linhas_lidas"),
            sum_where(has_valid_date, "copies").alias("linhas_consideradas"),
            F.count_if(has_valid_date & (F.col("copies") > 1)).alias("repeated_keys"),
            F.sum("overlong").alias("overlong_rows"),
        )
        .withColumn("linhas_persistidas", persisted_count)
    )


def compute_row_dispositions(feed: DataFrame, filters: Filters) -> DataFrame:
    """Return each ``seq`` with its ``disposition`` and its visit's ``kept_seq``.

    ``kept_seq`` is null for rows rejected before deduplication. Only keys are staged, and only
    duplicated keys are joined back to them. The result is materialized.
    """
    rejection_reason = F.when(F.col("data_atend").isNull(), "invalid_date")
    for reason, predicate in filters.tests().items():
        rejection_reason = rejection_reason.when(~predicate.eqNullSafe(True), reason)
    keys = coerce_fields(feed).select(
        "seq", *VISIT_KEY, rejection_reason.alias("reason")
    )
    staged_keys = materialize(keys, "screened")
    candidates = staged_keys.filter("reason IS NULL")
    duplicate_keys = materialize(
        candidates.groupBy(*VISIT_KEY)
        .agg(F.max("seq").alias("last_seq"), F.count("*").alias("versions"))
        .filter("versions > 1"),
        "resent",
    )
    dedup_results = lookup_join(
        candidates, duplicate_keys, VISIT_KEY, ["seq"]
    ).selectExpr(
        "seq",
        "if(seq < last_seq, 'superseded', 'kept') AS disposition",
        "coalesce(last_seq, seq) AS kept_seq",
    )
    rejected = staged_keys.filter("reason IS NOT NULL").selectExpr(
        "seq", "reason AS disposition"
    )
    return materialize(
        dedup_results.unionByName(rejected, allowMissingColumns=True), "dispositions"
    )


def get_dropped_rows(feed: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Return the raw rows that were dropped, with their ``disposition`` and ``kept_seq``."""
    return feed.join(dispositions.filter("disposition != 'kept'"), "seq")


def find_cleaning_mismatches(feed: DataFrame) -> DataFrame:
    """Return the rows for which the report rules and the loader rules produce different revenue."""
    revenue = F.when(F.col("data_atend").isNotNull(), F.col("receita").cast(MONEY_TYPE))
    report_cleaned = repair_amounts(
        coerce_fields(feed.withColumn("raw", F.struct(*feed.columns)))
    )
    with_report_revenue = with_columns_no_pushdown(
        report_cleaned, {"report_receita": revenue}
    )
    loader_cleaned = coerce_for_loader(
        with_report_revenue.select("raw.*", "report_receita")
    )
    return (
        with_columns_no_pushdown(loader_cleaned, {"loader_receita": revenue})
        .filter("report_receita IS DISTINCT FROM loader_receita")
        .select("seq", "report_receita", "loader_receita")
    )


def suggest_mappings(
    feed: DataFrame,
    mapping: DataFrame,
    column: str = "operadora",
    max_distance: int = 3,
) -> DataFrame:
    """Return spellings missing from the mapping table, each fuzzy-matched to its nearest target."""
    valid_mappings = get_valid_mappings(mapping)
    known_names = valid_mappings.select(
        F.explode(F.array(F.lower("de"), F.lower("para"))).alias("known")
    )
    unmapped = materialize(
        feed.groupBy(column)
        .count()
        .groupBy(clean_text(column).alias("spelling"))
        .agg(F.sum("count").alias("row_count")),
        "spellings",
    ).filter("spelling != ''")
    unmapped = unmapped.join(
        known_names, F.lower("spelling") == F.col("known"), "left_anti"
    )
    best_matches = find_nearest_names(
        unmapped, valid_mappings.selectExpr("para AS name"), max_distance
    )
    return unmapped.join(best_matches, "spelling", "left").withColumnRenamed(
        "name", "suggestion"
    )
