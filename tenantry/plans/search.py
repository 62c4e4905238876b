"""Web search traffic reports. Rates are computed as ratios of sums, not averages of rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, trunc, try_divide

from tenantry.functions.columns import derive_columns, alias_columns
from tenantry.functions.dates import month_label


def daily_page_traffic(impressions: DataFrame) -> DataFrame:
    """Aggregate traffic by day, page, country and device across all search terms."""
    return impressions.groupBy("data_date", "url", "country", "device").agg(
        *_traffic_aggs()
    )


def monthly(impressions: DataFrame) -> DataFrame:
    """Aggregate site-wide traffic by ``month``, represented by its first day."""
    return impressions.groupBy(trunc("data_date", "month").alias("month")).agg(
        *_traffic_aggs()
    )


def year_over_year(impressions: DataFrame) -> DataFrame:
    """Compare each month with the same month of the previous year. Missing months do not shift the comparison."""
    prev_year_window = "PARTITION BY month(month) ORDER BY year(month) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    prev_year_exprs = {
        f"{measure}_prev_year": f"if(month IS NULL, NULL, max({measure}) OVER ({prev_year_window}))"
        for measure in ("clicks", "impressions", "ctr")
    }
    monthly_traffic = monthly(impressions).select(
        month_label("month").alias("year_month"), "*"
    )
    return derive_columns(
        derive_columns(monthly_traffic, **prev_year_exprs).drop("month"),
        clicks_yoy="try_divide(clicks - clicks_prev_year, clicks_prev_year)",
        impressions_yoy="try_divide(impressions - impressions_prev_year, impressions_prev_year)",
        ctr_delta="ctr - ctr_prev_year",
    )


def build_dashboard(impressions: DataFrame) -> DataFrame:
    """Join each ``daily_page_traffic`` row to its month's site-wide year-over-year metrics."""
    yoy_columns = [
        "clicks_prev_year",
        "impressions_prev_year",
        "clicks_yoy",
        "impressions_yoy",
        "ctr_prev_year",
        "ctr_delta",
    ]
    # Safe to broadcast: one row per calendar month, regardless of traffic volume.
    monthly_yoy = broadcast(
        year_over_year(impressions).select("year_month", *yoy_columns)
    )
    page_traffic = daily_page_traffic(impressions)
    return (
        derive_columns(page_traffic, year_month=month_label("data_date"))
        .join(monthly_yoy, "year_month", "left")
        .select("data_date", "year_month", *page_traffic.columns[1:], *yoy_columns)
    )


def _traffic_aggs() -> list[Column]:
    total_clicks = F.sum("clicks")
    total_impressions = F.sum("impressions")
    return alias_columns(
        clicks=total_clicks,
        impressions=total_impressions,
        ctr=try_divide(total_clicks, total_impressions),
        avg_position=try_divide(F.sum("sum_position"), total_impressions),
    )
