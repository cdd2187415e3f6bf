"""Gibbs sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through its table counts, so these are sampled
directly (Chen, Du and Buntine, ECML 2011). The total weight of all arrangements of ``c`` customers
at ``t`` tables is the generalized Stirling number S(c, t). Each dish therefore needs only one
number, regardless of its customer count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tallyward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

_STIRLING_TABLE_SIZE = 256
# Beyond this many standard deviations from the mode, a conditional's mass is negligible in float64.
_RANGE_STDDEVS = 9


class StirlingRatios:
    """Compute log(S(c, t + 1) / S(c, t)) for 1 <= t < c.

    Small ``c`` uses the exact recurrence. Larger ``c`` approximates the ratio as f(z) / t at the
    saddle point of the generating function, where f(z) = (1 - (1 - z)^d) / d. The approximation
    error is O(1 / t).
    """

    def __init__(self, discount: float):
        self.discount = discount
        log_stirling = np.zeros(1)
        self._exact = np.zeros((_STIRLING_TABLE_SIZE + 1, _STIRLING_TABLE_SIZE + 1))
        for num_customers in range(1, _STIRLING_TABLE_SIZE):
            log_existing_table = log_stirling + np.log(
                num_customers - discount * np.arange(1, num_customers + 1)
            )
            log_stirling = np.logaddexp(
                np.append(log_existing_table, -np.inf), np.append(-np.inf, log_stirling)
            )
            self._exact[num_customers + 1, 1 : num_customers + 1] = np.diff(
                log_stirling
            )

        logits = np.linspace(-40, 600, 12_801)
        log_z = -np.logaddexp(0, -logits)
        log_one_minus_z = -np.logaddexp(0, logits)
        self._log_f = np.log(-np.expm1(discount * log_one_minus_z) / discount)
        log_sizes = log_z + (discount - 1) * log_one_minus_z - self._log_f
        self._log_table_size = np.maximum.accumulate(log_sizes)

    def __call__(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        ratios = self._exact[
            np.minimum(customers, _STIRLING_TABLE_SIZE),
            np.minimum(tables, _STIRLING_TABLE_SIZE),
        ]
        large = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
        log_size = np.log(customers[large] / (tables[large] + 0.5))
        ratios[large] = np.interp(log_size, self._log_table_size, self._log_f)
        ratios[large] -= np.log(tables[large])
        return ratios


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ratios: StirlingRatios,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count from its full conditional distribution.

    ``new_table_weight(dishes, tables)`` returns the factor by which the rest of the model's
    probability changes when those dishes go from ``tables`` to ``tables + 1`` tables.
    """

    def log_odds(dishes: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return ratios(customers[dishes], tables) + np.log(
            new_table_weight(dishes, tables)
        )

    dishes = np.flatnonzero(customers > 1)
    min_tables, max_tables = _get_sampling_range(
        dishes, customers[dishes], log_odds, ratios.discount
    )
    offsets = lengths_to_offsets(max_tables - min_tables + 1)
    segment_ids = offsets_to_segment_ids(offsets)
    tables = concat_ranges(min_tables, max_tables - min_tables + 1)
    # Each dish's log weights have a constant offset, which subtracting their maximum removes.
    log_weights = np.cumsum(log_odds(dishes[segment_ids], np.maximum(tables - 1, 1)))
    log_weights -= np.maximum.reduceat(log_weights, offsets[:-1])[segment_ids]
    cumulative = np.append(0, np.cumsum(np.exp(log_weights)))
    draws = rng.uniform(cumulative[offsets[:-1]], cumulative[offsets[1:]])
    sampled_indices = np.clip(
        np.searchsorted(cumulative, draws) - 1, offsets[:-1], offsets[1:] - 1
    )

    table_counts = np.minimum(customers, 1)
    table_counts[dishes] = tables[sampled_indices]
    return table_counts


def _get_sampling_range(
    dishes: np.ndarray, customers: np.ndarray, log_odds: Callable, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive range of table counts to sample from for each dish.

    Dishes with few customers use the full range; the others use a window around the mode.
    """
    min_tables = np.ones_like(customers)
    max_tables = customers.copy()
    large = np.flatnonzero(customers > _STIRLING_TABLE_SIZE)
    low, high = min_tables[large], max_tables[large]
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_increasing = log_odds(dishes[large[active]], mid) > 0
        low[active[is_increasing]], high[active[~is_increasing]] = (
            mid[is_increasing] + 1,
            mid[~is_increasing],
        )
    radius = np.ceil(_RANGE_STDDEVS * np.sqrt(low / (1 - discount))).astype(np.int64)
    min_tables[large], max_tables[large] = np.maximum(low - radius, 1), np.minimum(
        low + radius, max_tables[large]
    )
    return min_tables, max_tables
