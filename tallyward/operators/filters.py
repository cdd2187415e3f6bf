"""Report filters for date range, state and category."""

from __future__ import annotations

import operator
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.functions.dates import date_literal, parse_date


@dataclass(frozen=True)
class Filters:
    """Criteria that select the visits in a report. Unset filters match all rows.

    ``start`` and ``end`` are inclusive. Strings are parsed like feed dates and ignored if invalid.
    ``states`` and ``categories`` use exact, case-sensitive matching.
    """

    start: date | str | None = None
    end: date | str | None = None
    states: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()

    def tests(self) -> dict[str, Column]:
        """Return the predicates in the order they apply, keyed by exclusion reason."""
        return {
            "out_of_period": _date_bound_predicate(operator.ge, self.start)
            & _date_bound_predicate(operator.le, self.end),
            "state_excluded": _isin_predicate("uf", self.states),
            "category_excluded": _isin_predicate("categoria", self.categories),
        }

    def condition(self) -> Column:
        return reduce(operator.and_, self.tests().values())

    def apply(self, visits: DataFrame) -> DataFrame:
        return visits.filter(self.condition())


def _date_bound_predicate(compare, bound: date | str | None) -> Column:
    """Build a service date predicate that can be pushed down after constant folding."""
    if bound is None:
        return F.lit(True)
    if isinstance(bound, date):
        return compare(F.col("data_atend"), date_literal(bound))
    parsed_bound = parse_date(F.lit(bound))
    return parsed_bound.isNull() | compare(F.col("data_atend"), parsed_bound)


def _isin_predicate(column: str, values: tuple[str, ...]) -> Column:
    return F.col(column).isin(*values) if values else F.lit(True)
