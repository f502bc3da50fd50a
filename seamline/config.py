"""Frozen job parameters.

Every job reads its tunables from one ``Params`` value so that a run is fully
described by its inputs and this object; nothing reads the wall clock.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # restock decision
    restock_lead_days: int = 60
    restock_horizon_days: int = 120
    # demand estimator
    velocity_half_life_days: int = 60
    velocity_prior_units: float = 3.0
    season_prior_units: float = 10.0
    index_prior_units: float = 10.0
    kept_prior_units: float = 10.0
    velocity_min_units: int = 10
    season_index_clamp: tuple[float, float] = (0.5, 1.5)
    season_min_coverage: float = 0.5
    season_min_weighted_days: float = 30.0
    # incremental restatement of the order-line fact
    fct_order_lines_lookback_days: int = 30
    # cancellation rules: days an order waits at a pickup point
    pickup_storage_days: int = 7
    # business calendar: Moscow wall-clock dates (UTC+3, no daylight saving)
    business_utc_offset_hours: int = 3
    # explicit "today" for checks that look back from now
    as_of: dt.date = dt.date(2025, 10, 1)
    as_of_time: dt.datetime = dt.datetime(2025, 10, 1, 12, 0, 0)
    # size vocabulary of sized product types, in size order
    sizes: tuple[str, ...] = ("S", "M", "L", "XL")
    # calendar dimension
    calendar_start: dt.date = dt.date(2024, 1, 1)
    calendar_days_ahead: int = 62
    # source freshness thresholds in days: (warn, error)
    freshness_default: tuple[int, int] = (2, 7)
    freshness_overrides: tuple[tuple[str, tuple[int, int]], ...] = (("stock_reports", (1, 3)),)

    def freshness(self, table: str) -> tuple[int, int]:
        return dict(self.freshness_overrides).get(table, self.freshness_default)
