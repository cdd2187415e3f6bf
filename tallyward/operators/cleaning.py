"""Two sets of cleaning rules that parse raw feed strings into typed visits.

The *report* rules keep unknown values as null and accept dates with a time or padding. The *loader*
rules are stricter about dates, accept decimal commas and fill all nulls. Both work row by row, so
they apply to batches and streams alike, and both pass other columns through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import parse_date, parse_exported_date, parse_plain_date
from tallyward.functions.numbers import (
    round_to_cents,
    clamp_non_negative,
    parse_amount,
    parse_comma_amount,
    line_total,
    truncate_to_int,
)
from tallyward.functions.text import DEFAULT_LABEL, clean_text, text_or_default
from tallyward.operators.tuning import with_columns_no_pushdown
from tallyward.schema import LABEL_COLUMNS, NUMBER_COLUMNS, VISIT_COLUMNS

# Defaults that the loader stores for null or empty labels.
LOADER_DEFAULTS = {
    "cliente_id": "",
    "operadora": DEFAULT_LABEL,
    "procedimento": DEFAULT_LABEL,
    "categoria": DEFAULT_LABEL,
}
# Revenue strings that the loader treats as missing and imputes. Other unparseable values become 0.
LOADER_MISSING_REVENUE = ("", "NA")


def coerce_dates(raw_df: DataFrame, extended_formats: bool = False) -> DataFrame:
    """Parse the service date, with or without a time. Invalid dates become null."""
    parse = parse_exported_date if extended_formats else parse_date
    return with_columns_no_pushdown(raw_df, {"data_atend": parse("data_atend")})


def coerce_numbers(raw_df: DataFrame) -> DataFrame:
    """Parse quantity, price and revenue. Invalid values, including decimal commas, become null."""
    return raw_df.withColumns({name: parse_amount(name) for name in NUMBER_COLUMNS})


def trim_labels(raw_df: DataFrame) -> DataFrame:
    """Trim the five labels and nullify missing-value tokens, preserving case and leading zeros."""
    return raw_df.withColumns({name: clean_text(name) for name in LABEL_COLUMNS})


def coerce_fields(raw_df: DataFrame, extended_date_formats: bool = False) -> DataFrame:
    """Parse all nine fields using the report rules, without dropping rows or repairing values."""
    return trim_labels(coerce_numbers(coerce_dates(raw_df, extended_date_formats)))


def drop_invalid_dates(typed_df: DataFrame) -> DataFrame:
    return typed_df.filter(F.col("data_atend").isNotNull())


def clamp_negatives(typed_df: DataFrame) -> DataFrame:
    """Clamp negative quantities and prices to 0. Negative revenue is a refund and is preserved."""
    return typed_df.withColumns(
        {name: clamp_non_negative(name) for name in ("qtde", "preco_unitario")}
    )


def impute_revenue(typed_df: DataFrame) -> DataFrame:
    """Fill null revenue with quantity times price, and flag those rows in ``imputed``."""
    revenue = F.coalesce("receita", line_total("qtde", "preco_unitario"))
    return typed_df.withColumns(
        {"imputed": F.col("receita").isNull(), "receita": revenue}
    )


def repair_amounts(typed_df: DataFrame) -> DataFrame:
    """Clamp negatives before imputing revenue, so that two negative factors give 0."""
    return impute_revenue(clamp_negatives(typed_df))


def clean_for_reports(raw_df: DataFrame) -> DataFrame:
    """Apply all report cleaning rules."""
    return repair_amounts(drop_invalid_dates(coerce_fields(raw_df)))


def defect_counters() -> dict[str, Column]:
    """Return aggregates that count the ``coerce_fields`` rows the report rules drop or repair."""
    has_valid_date = F.col("data_atend").isNotNull()
    counters = {
        "row_count": F.count("*"),
        "invalid_dates": F.count_if(~has_valid_date),
        "negative_qtde": F.count_if(has_valid_date & (F.col("qtde") < 0)),
        "negative_preco": F.count_if(has_valid_date & (F.col("preco_unitario") < 0)),
    }
    return {name: counter.alias(name) for name, counter in counters.items()}


def fill_default_labels(raw_df: DataFrame) -> DataFrame:
    """Fill null or empty labels with loader defaults, then trim, so whitespace becomes ``''``."""
    return raw_df.withColumns(
        {
            name: text_or_default(name, default)
            for name, default in LOADER_DEFAULTS.items()
        }
    )


def coerce_for_loader(raw_df: DataFrame) -> DataFrame:
    """Parse and repair using the loader rules. Rows the loader would drop get a null date."""
    has_revenue = ~F.col("receita").isin(*LOADER_MISSING_REVENUE)
    dated_df = with_columns_no_pushdown(
        raw_df, {"data_atend": parse_plain_date("data_atend")}
    )
    typed_df = fill_default_labels(dated_df).withColumns(
        {
            "qtde": truncate_to_int(parse_comma_amount("qtde")),
            "preco_unitario": parse_comma_amount("preco_unitario"),
            "receita": F.when(has_revenue, parse_comma_amount("receita")),
        }
    )
    return _cast_to_storage_types(repair_amounts(typed_df)).drop("imputed")


def clean_for_loader(raw_df: DataFrame) -> DataFrame:
    """Apply all loader cleaning rules."""
    return drop_invalid_dates(coerce_for_loader(raw_df))


def _cast_to_storage_types(cleaned_df: DataFrame) -> DataFrame:
    money_cols = {name: round_to_cents(name) for name in ("preco_unitario", "receita")}
    return cleaned_df.withColumns({"qtde": truncate_to_int("qtde"), **money_cols})


def project_for_storage(cleaned_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project rows with a valid date onto the storage schema, plus ``extra_cols``.

    Null numbers become 0, quantities are truncated to integers and money is rounded to cents.
    """
    return _cast_to_storage_types(drop_invalid_dates(cleaned_df)).select(
        *VISIT_COLUMNS, *extra_cols
    )
