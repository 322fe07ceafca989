"""Business rule configuration passed to jobs and queries."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit

# Default reporting period for the named queries: the start date, the last date with complete
# data for every feed, and the report date.
HISTORY_START = date(2024, 1, 1)
LAST_FULL_DAY = date(2025, 6, 24)
AS_OF = date(2025, 6, 30)


class Rule(NamedTuple):
    """A rule that assigns ``tag`` to paid orders whose product category contains ``keyword``."""

    keyword: str
    tag: str


@dataclass(frozen=True)
class Settings:
    """Settings for currency conversion, campaign attribution and lookback windows.

    Attributes:
        rub_per_usd: Fixed exchange rate for feeds billed in USD.
        paid_channels: The ``utm_source`` values whose orders are attributed to campaigns.
        rules: Attribution rules; the first match wins.
        refresh_days: Days before the run date for which a refresh recomputes sales and the mart.
        first_load_days: Days of history to backfill on a feed's initial load.
        overlap_days: Already loaded days that each load rereads to pick up restated data.
        google_campaign_tag: Tag for Google rows, which arrive without one. ``None`` derives it
            from the campaign name.
        archived_before: Archive cutoff. Raw rows for earlier dates have been removed, so rebuilds
            and verification of the derived tables skip those dates.
    """

    rub_per_usd: Decimal = Decimal(90)
    paid_channels: tuple[str, ...] = ("google", "yandex", "facebook")
    rules: tuple[Rule, ...] = (
        Rule("solar", "brand_solar"),
        Rule("smart", "brand_smarthome"),
        Rule("heating", "brand_heating"),
    )
    refresh_days: int = 7
    first_load_days: int = 30
    overlap_days: int = 0
    google_campaign_tag: str | None = "brand_solar"
    archived_before: date | None = None

    def __post_init__(self) -> None:
        if self.rub_per_usd <= 0:
            raise ValueError("rub_per_usd must be positive")
        if not self.paid_channels or not self.rules:
            raise ValueError("there must be at least one paid channel and one rule")
        if min(self.refresh_days, self.first_load_days, self.overlap_days) < 0:
            raise ValueError("numbers of days must not be negative")

    @property
    def tags(self) -> tuple[str, ...]:
        """The distinct tags that the attribution rules can assign."""
        return tuple(dict.fromkeys(rule.tag for rule in self.rules))

    def is_live(self, day: date | None) -> bool:
        """Return True if ``day`` has not been archived. The null date is never archived."""
        return None in (day, self.archived_before) or day >= self.archived_before

    def live(self, date_column: str) -> Column:
        """Return the :meth:`is_live` predicate as a column expression."""
        if self.archived_before is None:
            return lit(True)
        return isnull(date_column) | (col(date_column) >= self.archived_before)

    def refresh_start(self, as_of: date) -> date:
        """Return the earliest date recomputed by a refresh on ``as_of``."""
        return as_of - timedelta(days=self.refresh_days)

    def load_start(self, last_loaded_date: date | None, as_of: date) -> date:
        """Return the start date for a load on ``as_of``, given the table's latest date."""
        if last_loaded_date is None:
            return as_of - timedelta(days=self.first_load_days)
        return last_loaded_date + timedelta(days=1 - self.overlap_days)

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file, using defaults for missing keys."""
        values = tomllib.loads(
            Path(path).read_text(encoding="utf-8"), parse_float=Decimal
        )
        converters = {
            "rub_per_usd": Decimal,
            "paid_channels": tuple,
            "rules": lambda rules: tuple(Rule(**rule) for rule in rules),
            "google_campaign_tag": lambda tag: tag or None,
        }
        for name in values.keys() & converters.keys():
            values[name] = converters[name](values[name])
        return cls(**values)


DEFAULT_SETTINGS = Settings()
