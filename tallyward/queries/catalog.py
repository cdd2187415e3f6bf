"""Registry of built-in queries by name, with their SQL text where available."""

from __future__ import annotations

import inspect

from tallyward.queries import (
    cleaning,
    detail_reports,
    estimates,
    ingest,
    loads,
    lookups,
    quality,
    refresh,
    store_reports,
    streams,
)

_MODULES = (
    refresh,
    ingest,
    cleaning,
    lookups,
    loads,
    detail_reports,
    store_reports,
    quality,
    streams,
    estimates,
)

# Every public function defined in these modules is registered as a query.
QUERIES = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}

SQL = {
    name: text
    for name, function in QUERIES.items()
    if (text := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
