"""Data quality checks for the daily snapshot feeds. Multi-feed inputs identify each feed with a ``feed`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lag, lead, lit, struct

from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.dates import EPOCH
from tenantry.functions.names import get_name_columns
from tenantry.operators.calendars import fill_missing_days
from tenantry.plans.accounts import account_history_window, with_previous_values
from tenantry.plans.identity import with_identity
from tenantry.settings import Settings
from tenantry.sources.run_log import EMPTY, SUCCESS

# Distances this large are implausible and indicate counter overflow.
EXTREME_DISTANCE = 1_000_000_000


def audit_counters(snapshots: DataFrame) -> DataFrame:
    """Count day-over-day decreases in running totals and trips missing from the daily count, per feed and date."""
    with_previous = with_previous_values(
        snapshots, "trip_count_total", "total_distance", also_by=["feed"]
    )
    consecutive_snapshots = with_previous.where(
        "datediff(snapshot_date, previous_date) = 1"
    )
    is_comparable = "growth IS NOT NULL AND trip_count_today IS NOT NULL"
    daily_stats = (
        derive_columns(
            consecutive_snapshots, growth="trip_count_total - previous_trip_count_total"
        )
        .groupBy("feed", "snapshot_date")
        .agg(
            *alias_columns(
                pairs="count(*)",
                trip_drops="count_if(growth < 0)",
                distance_drops="count_if(total_distance < previous_total_distance)",
                total_growth=f"sum(if({is_comparable}, growth, 0))",
                today_sum=f"sum(if({is_comparable}, trip_count_today, 0))",
            )
        )
    )
    return derive_columns(daily_stats, missed_trips="total_growth - today_sum")


def check_completeness(uploads: DataFrame) -> DataFrame:
    """Classify every calendar day of each feed as ``missing``, ``thin``, ``late`` or ``ok``.

    A day is ``thin`` if it has fewer than half as many accounts as the previous or next day.
    """
    upload_counts = uploads.groupBy("feed", "snapshot_date").agg(
        *alias_columns(
            landed_rows="count(*)",
            accounts="count(DISTINCT company_code)",
            late_rows="count_if(dt > snapshot_date)",
        )
    )
    feed_window = Window.partitionBy("feed").orderBy("snapshot_date")
    daily_stats = derive_columns(
        fill_missing_days(upload_counts, ["feed"], "snapshot_date"),
        previous_accounts=lag("accounts").over(feed_window),
        next_accounts=lead("accounts").over(feed_window),
    )
    status_rules = [
        ("accounts = 0", "missing"),
        ("2 * accounts < greatest(previous_accounts, next_accounts)", "thin"),
        ("late_rows = landed_rows", "late"),
    ]
    return derive_columns(daily_stats, status=first_match(status_rules, "ok"))


def reconstruct_load_history(uploads: DataFrame) -> DataFrame:
    """Count the rows that sequential daily loads would insert, update and reject, for all ``dt`` partitions at once.

    A date is EMPTY unless a row for that snapshot date had arrived by then, even if its partition corrects other dates.
    """
    key_counts = uploads.groupBy("feed", "company_code", "snapshot_date", "dt").agg(
        *alias_columns(copies="count(*)")
    )
    first_dt = F.min("dt").over(
        Window.partitionBy("company_code", "snapshot_date", "feed")
    )
    partition_stats = (
        derive_columns(key_counts, first_dt=first_dt)
        .groupBy("feed", col("dt").alias("target_date"))
        .agg(
            *alias_columns(
                inserted_rows="count_if(company_code IS NOT NULL AND dt = first_dt)",
                updated_rows="count_if(company_code IS NOT NULL AND dt > first_dt)",
                rejected_rows="sum(if(company_code IS NULL, copies, 0))",
            )
        )
    )
    on_time_loads = (
        uploads.where("company_code IS NOT NULL AND dt <= snapshot_date")
        .select(
            "feed", *alias_columns(target_date="snapshot_date", status=lit(SUCCESS))
        )
        .distinct()
    )
    daily_stats = fill_missing_days(partition_stats, ["feed"], "target_date")
    return daily_stats.join(on_time_loads, ["feed", "target_date"], "left").fillna(
        {"status": EMPTY}
    )


def population_change(
    snapshots: DataFrame, snapshot_dates: DataFrame, settings: Settings
) -> DataFrame:
    """Find accounts added or removed between consecutive observed snapshot dates, skipping missing dates.

    Uses lag and lead over each account's history to avoid a self-join.
    """
    observed_dates = snapshot_dates.agg(
        *alias_columns(days="sort_array(collect_set(snapshot_date))")
    )
    calendar = observed_dates.selectExpr(
        "days", "posexplode(days) AS (place, snapshot_date)"
    ).select(
        "snapshot_date",
        *alias_columns(
            day_before="get(days, place - 1)", day_after="get(days, place + 1)"
        ),
    )
    with_adjacent_dates = derive_columns(
        snapshots,
        seen_before=lag("snapshot_date").over(account_history_window()),
        seen_after=lead("snapshot_date").over(account_history_window()),
    )
    addition_fields = alias_columns(
        snapshot_date="snapshot_date",
        previous_date="day_before",
        change_type="'appeared'",
        happened="NOT seen_before <=> day_before",
    )
    removal_fields = alias_columns(
        snapshot_date="day_after",
        previous_date="snapshot_date",
        change_type="'vanished'",
        happened="NOT seen_after <=> day_after",
    )
    candidate_changes = inline(array(struct(*addition_fields), struct(*removal_fields)))
    # Safe to broadcast: the calendar has one row per day, regardless of the number of accounts.
    joined = with_adjacent_dates.join(broadcast(calendar), "snapshot_date")
    changes = joined.select(
        "company_code", *get_name_columns(joined), "corporate_number", candidate_changes
    ).where("happened")
    return with_identity(changes, settings).select(
        "snapshot_date", "company_code", "previous_date", "change_type", "is_test"
    )


def count_value_anomalies(snapshots: DataFrame) -> DataFrame:
    """Count rows with out-of-range trip timestamps or distances, per feed and date."""
    trip_time_columns = "first_trip_date_start, last_trip_date_start"
    distance_columns = ", ".join(
        name for name in snapshots.columns if name.endswith("_distance")
    )
    return snapshots.groupBy("feed", "snapshot_date").agg(
        *alias_columns(
            accounts="count(*)",
            epoch_trips=f"count_if(to_date(least({trip_time_columns})) <= DATE '{EPOCH}')",
            future_trips=f"count_if(to_date(greatest({trip_time_columns})) > snapshot_date)",
            pre_signup_trips=f"count_if(least({trip_time_columns}) < signup_date)",
            negative_distances=f"count_if(least({distance_columns}) < 0)",
            extreme_distances=f"count_if(greatest({distance_columns}) >= {EXTREME_DISTANCE})",
        )
    )
