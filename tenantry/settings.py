"""Report configuration: dates, input files and business thresholds.

Reports never read the system clock, so results are deterministic for the same settings and data.
"""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from pathlib import Path

from tenantry.functions.dates import get_week_bounds, get_week_start


@dataclass(frozen=True)
class Settings:
    """Run-specific and business-specific configuration."""

    # Reference date for idle times and contract ends; also the date of the latest landing partition.
    run_date: date = date(2026, 11, 21)
    # Snapshot date for weekly reports, normally the Wednesday that ends the week.
    report_date: date = date(2026, 11, 18)
    # Snapshot date for the published signup trend.
    trend_date: date = date(2026, 10, 15)
    # Start of the weekly signup series. Fixed across years so that published weeks stay comparable.
    weekly_series_start: date = date(2026, 1, 1)
    # If true, a missing snapshot fails the report; otherwise it warns and shows no accounts for that day.
    require_snapshots: bool = False

    # CSV overrides for the stored account export and ledger, plus additional review queue verdicts.
    export_file: str | None = None
    ledger_files: Sequence[str] = ()
    verdict_files: Sequence[str] = ()

    # Earliest available date in each source.
    recent_feed_start: date = date(2026, 1, 26)
    full_feed_start: date = date(2026, 9, 15)
    event_history_start: date = date(2016, 1, 1)

    # Known data quality issues in the 90-day feed: days with incorrect plans, and periods missing the trial flag.
    skipped_days: tuple[date, ...] = (date(2026, 7, 29),)
    trial_flag_outages: tuple[tuple[date, date], ...] = (
        (date(2026, 6, 30), date(2026, 7, 21)),
    )

    # The funnel's observation window starts after the last outage.
    funnel_observation_start: date = date(2026, 7, 25)
    funnel_weeks: int = 12
    funnel_maturity_days: int = 21

    # Values that identify internal test accounts.
    test_keywords: tuple[str, ...] = ("테스트",)
    test_numbers: tuple[str, ...] = ("0000000000",)
    test_codes: tuple[str, ...] = ()

    # If true, placeholder names can match accounts that share a login and generate review candidates.
    match_generic_names: bool = True
    # If true, a company that never logged in is idle since the Unix epoch; otherwise its idle time is unknown.
    idle_since_epoch: bool = True
    # If true, backfill earlier days from the full feed's first day; otherwise accounts are unpaid and idle on them.
    substitute_early_states: bool = True

    trial_days: int = 14
    recent_feed_days: int = 90
    # Minimum trips in two weeks to keep an unpaid account that matches a paid one.
    active_trips_2w: int = 14
    # A repeat signup after this many idle days counts as a returning company, not a duplicate.
    returning_gap_days: int = 30
    # Milestones reached within this many days of signup count as early adoption.
    activation_days: int = 30
    # A term counts as renewed if the next one begins within this many days of its end.
    renewal_grace_days: int = 30

    free_mail_domains: tuple[str, ...] = (
        "freemail.example",
        "postbox.example",
        "webmail.example",
    )
    admin_url_prefix: str = "https://admin.example/company?seq="

    @property
    def yesterday(self) -> date:
        """The last complete day before the run date."""
        return self.run_date - timedelta(days=1)

    @property
    def report_week(self) -> date:
        """The Thursday that starts the week of the report date."""
        return get_week_start(self.report_date)

    @property
    def year_start(self) -> date:
        """January 1 of the report date's year."""
        return self.report_date.replace(month=1, day=1)

    def reported_days(self, week: date | None = None) -> tuple[date, date]:
        """Return the first and last day of ``week`` (default: the report week); raise if after the report date."""
        if week and week > self.report_date:
            raise ValueError(
                f"The snapshot of {self.report_date} is older than the week of {week}"
            )
        return get_week_bounds(week or self.report_week)

    def on_day(self, run_date: date) -> Settings:
        """Return a copy for ``run_date`` that reports on the last complete week before it."""
        return replace(
            self,
            run_date=run_date,
            report_date=get_week_start(run_date) - timedelta(days=1),
        )

    def using(self, **overrides: object) -> Settings:
        """Return a copy with the given fields overridden, ignoring ``None`` values."""
        return replace(
            self,
            **{name: value for name, value in overrides.items() if value is not None},
        )

    @classmethod
    def from_toml(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file keyed by field name; unknown keys raise an error."""
        return cls.from_values(tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @classmethod
    def from_values(cls, values: Mapping[str, object]) -> Settings:
        """Build settings from a mapping keyed by field name, converting lists to tuples."""
        return cls(**{name: _lists_to_tuples(value) for name, value in values.items()})


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULTS = Settings()
