"""Configuration for a pipeline run."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import SparkSession

from tallyward.operators.filters import Filters
from tallyward.operators.recode import InlineRecoding, Recoding, TableRecoding
from tallyward.schema import FEED_HEADERS, INBOX_FOLDERS, MAPPING_HEADERS
from tallyward.sources.delimited import read_lookup

DEFAULT_CURRENCY = "R$"
DEFAULT_DASHBOARD_GROUP = "ClienteIdSegmento"
DEFAULT_DASHBOARD_SERIES = 5


class LoadMode(StrEnum):
    """Write mode for loading the stored table."""

    APPEND = "append"
    TRUNCATE = "truncate"
    MERGE = "merge"

    @classmethod
    def choose(cls, *candidates: str | None) -> LoadMode:
        """Parse the first non-empty candidate, ignoring case. Default to append if missing or unknown."""
        requested = next(filter(None, candidates), cls.APPEND).lower()
        return next((mode for mode in cls if mode == requested), cls.APPEND)


@dataclass(frozen=True)
class Settings:
    filters: Filters = Filters()
    currency: str = DEFAULT_CURRENCY
    dashboard_group: str = DEFAULT_DASHBOARD_GROUP
    dashboard_series: int = DEFAULT_DASHBOARD_SERIES
    load_mode: str | None = None
    recodings: tuple[Recoding, ...] = ()
    folders: tuple[str, ...] = INBOX_FOLDERS
    # For spreadsheet and database exports: multiline quoted fields and additional timestamp formats.
    multiline: bool = False
    more_date_forms: bool = False

    @classmethod
    def from_mapping(
        cls, spark: SparkSession, raw_config: Mapping[str, Any]
    ) -> Settings:
        """Build settings from a parsed settings file or a saved settings row. Nulls use the default."""
        config = {key: value for key, value in raw_config.items() if value is not None}
        return cls(
            filters=Filters(
                start=config.get("periodo_inicio"),
                end=config.get("periodo_fim"),
                states=_drop_nulls(config.get("uf_incluir", ())),
                categories=_drop_nulls(config.get("categoria_incluir", ())),
            ),
            currency=config.get("moeda", DEFAULT_CURRENCY),
            dashboard_group=config.get("dashboard_group", DEFAULT_DASHBOARD_GROUP),
            dashboard_series=config.get("dashboard_top_n", DEFAULT_DASHBOARD_SERIES),
            load_mode=config.get("load_mode"),
            recodings=tuple(
                _parse_recoding(spark, entry) for entry in config.get("recodings", ())
            ),
            folders=tuple(config.get("folders", INBOX_FOLDERS)),
            multiline=config.get("multiline", False),
            more_date_forms=config.get("more_date_forms", False),
        )


def _drop_nulls(values: Iterable[str | None]) -> tuple[str, ...]:
    return tuple(value for value in values if value is not None)


def _parse_recoding(spark: SparkSession, entry: Mapping[str, Any]) -> Recoding:
    column_by_header = {header: column for column, header in FEED_HEADERS.items()}
    column = column_by_header.get(entry["column"], entry["column"])
    if "map" in entry:
        return InlineRecoding(column, entry["map"])
    return TableRecoding(
        column,
        read_lookup(spark, entry["file"], MAPPING_HEADERS),
        ignore_case=entry.get("case_insensitive", True),
        strip=entry.get("strip", True),
    )
