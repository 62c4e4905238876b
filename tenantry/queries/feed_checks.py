"""Data quality checks for the daily snapshot feeds and their loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenantry.functions.columns import derive_columns, first_match
from tenantry.operators.joins import union_with_label
from tenantry.operators.profiling import profile_columns
from tenantry.plans import feed_checks as checks
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.schemas import (
    DAILY_FEEDS,
    FULL_FEED,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_FLAG_COLUMNS,
    SnapshotFeed,
)
from tenantry.sources.snapshots import conform_snapshots, daily
from tenantry.sources.warehouse import open_source, resolve_results_warehouse


def counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decreases in running totals and trips missing from the daily counts, per feed and day."""
    return checks.audit_counters(_union_feeds(open_source(spark, data_dir).snapshots))


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, low-volume and late snapshots in both feeds by comparing each day with adjacent days."""
    return checks.check_completeness(_union_feeds(open_source(spark, data_dir).uploads))


def snapshot_value_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts with invalid trip times or distances, per feed and day."""
    return checks.count_value_anomalies(
        _union_feeds(open_source(spark, data_dir).snapshots)
    )


def snapshot_column_profile(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str] = tuple(feed.name for feed in DAILY_FEEDS),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Profile every snapshot column per feed and day to detect blank, constant or out-of-range values.

    Covers the same rows that a load retains, but columns keep their raw names and flags remain integers.
    """
    valid_feed_names = [feed.name for feed in DAILY_FEEDS]
    if not feeds or not set(feeds) <= set(valid_feed_names):
        raise ValueError(
            f"Name one or more of the feeds {valid_feed_names}, not {feeds!r}"
        )
    source = open_source(spark, data_dir)
    raw_feeds = [SnapshotFeed(name, SNAPSHOT_COLUMNS) for name in feeds]
    snapshots = union_with_label(
        "feed",
        {
            feed.name: daily(conform_snapshots(source.uploads(feed), feed))
            for feed in raw_feeds
        },
    )
    if first_day:
        snapshots = snapshots.where(col("snapshot_date") >= first_day)
    if last_day:
        snapshots = snapshots.where(col("snapshot_date") <= last_day)
    return profile_columns(snapshots.drop("source_dt"), ["feed", "snapshot_date"])


def population_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return accounts added to or removed from the full feed, flagging test accounts so they aren't read as churn."""
    source = open_source(spark, data_dir)
    return checks.population_change(
        source.snapshots(FULL_FEED), source.deliveries(FULL_FEED), settings
    )


def rejected_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uploaded rows that loads reject for a null ``company_code``, for the feed owner to investigate."""
    rejected = _union_feeds(open_source(spark, data_dir).uploads).where(
        "company_code IS NULL"
    )
    return rejected.select("feed", "dt", "snapshot_date", "sequence_id", "company_name")


def snapshot_load_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Append an audit record to the run log for every daily snapshot load, so days without data appear as EMPTY.

    The last seven days of the log, newest first, are published as the view ``recent_loads``.
    """
    history = checks.reconstruct_load_history(
        _union_feeds(open_source(spark, data_dir).uploads)
    )
    table_name = first_match(
        (f"feed = '{feed.name}'", feed.table_name) for feed in DAILY_FEEDS
    )
    feed_name = first_match(
        (f"table_name = '{feed.table_name}'", feed.name) for feed in DAILY_FEEDS
    )
    run_log = resolve_results_warehouse(spark, data_dir, warehouse_dir).run_log
    log_entries = run_log.append_rows(
        derive_columns(
            history, job_name="'audit_snapshot_loads'", table_name=table_name
        )
    )
    run_log.recent(settings.run_date).createOrReplaceTempView("recent_loads")
    return log_entries.select(
        feed_name.alias("feed"),
        "target_date",
        "status",
        "inserted_rows",
        "updated_rows",
        "rejected_rows",
    )


def _union_feeds(read_feed: Callable[[SnapshotFeed], DataFrame]) -> DataFrame:
    """Union both feeds with a ``feed`` label, dropping the flag columns because their types differ between feeds."""
    return union_with_label(
        "feed",
        {
            feed.name: read_feed(feed).drop(*SNAPSHOT_FLAG_COLUMNS)
            for feed in DAILY_FEEDS
        },
    )
