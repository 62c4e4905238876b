"""Monthly retention, lapses and reactivations by signup cohort, based on trip activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr, lag

from tenantry.functions import usage
from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.functions.dates import month_label

_MONTHLY_COUNTS = ("trips", "active", "staying", "returned")


def retention_by_cohort(
    companies: DataFrame, trips: DataFrame, last_day: date, early_days: int
) -> DataFrame:
    """Return one row per cohort and month from signup through ``last_day``, including inactive months.

    Cohorts group companies by signup month and by whether they recorded a trip automatically within
    ``early_days`` of signup. Company-level rows cover only active months: lapses are derived from cohort
    counts for consecutive months, and inactive months are filled in at the cohort level.
    """
    company_window = Window.partitionBy("company_seq").orderBy("month_offset")
    unbounded_window = company_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monthly_activity = derive_columns(
        _active_months(companies, trips, last_day, early_days),
        previous=lag("month_offset").over(company_window),
        early_auto=bool_or("early_auto").over(unbounded_window),
    )
    monthly_counts = monthly_activity.groupBy(
        "cohort", "early_auto", "month_offset"
    ).agg(
        *alias_columns(
            companies="count_if(previous IS NULL)",
            trips="sum(trips)",
            active="count(month_offset)",
            staying="count_if(previous = month_offset - 1)",
            returned="count_if(previous < month_offset - 1)",
        )
    )
    map_entry = f"if(month_offset IS NULL, NULL, struct(month_offset, struct({', '.join(_MONTHLY_COUNTS)})))"
    cohorts = monthly_counts.groupBy("cohort", "early_auto").agg(
        *alias_columns(
            companies="sum(companies)",
            months=f"map_from_entries(collect_list({map_entry}))",
        )
    )
    last_offset = _months_since_cohort(f"DATE '{last_day}'")
    cohort_months = derive_columns(
        cohorts, month_offset=f"explode(sequence(0, {last_offset}))"
    )
    count_exprs = {
        name: f"zeroifnull(months[month_offset].{name})" for name in _MONTHLY_COUNTS
    }
    return cohort_months.select(
        *alias_columns(signup_month=month_label("cohort")),
        "early_auto",
        "month_offset",
        "companies",
        *alias_columns(
            trips=count_exprs["trips"],
            active_companies=count_exprs["active"],
            lapsed_companies=f"zeroifnull(months[month_offset - 1].active) - {count_exprs['staying']}",
            returned_companies=count_exprs["returned"],
            retention_rate=f"{count_exprs['active']} / companies",
        ),
    )


def _active_months(
    companies: DataFrame, trips: DataFrame, last_day: date, early_days: int
) -> DataFrame:
    """Return each company's months with trips since signup, or one row with a null month if it has none.

    Trips are pre-aggregated by day before the join to signups, so each company contributes at most one row per day.
    """
    daily_trips = (
        trips.where(usage.is_countable() & (col("trip_date") <= last_day))
        .groupBy(*alias_columns(driver="company_seq"), "trip_date")
        .agg(
            *alias_columns(trips="count(*)", has_auto=bool_or(usage.has_auto_trigger()))
        )
    )
    signups = companies.select(
        "company_seq",
        *alias_columns(
            signup_day="to_date(signup_date)", cohort="trunc(signup_date, 'month')"
        ),
    )
    daily_activity = signups.join(
        daily_trips, expr("driver = company_seq AND trip_date >= signup_day"), "left"
    )
    early_auto = (
        f"count_if(has_auto AND datediff(trip_date, signup_day) <= {early_days}) > 0"
    )
    by_month = daily_activity.groupBy(
        "company_seq",
        "cohort",
        *alias_columns(month_offset=_months_since_cohort("trip_date")),
    )
    return by_month.agg(*alias_columns(trips="sum(trips)", early_auto=early_auto))


def _months_since_cohort(date_expr: str) -> str:
    return (
        f"12 * (year({date_expr}) - year(cohort)) + month({date_expr}) - month(cohort)"
    )
