"""Reports on web search traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantry.plans import search, weekly
from tenantry.plans.layers import AccountLayers
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.warehouse import open_source


def search_page_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate search traffic by page, day, country and device."""
    return search.daily_page_traffic(_read_impressions(spark, data_dir))


def search_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate site-wide search traffic by month."""
    return search.monthly(_read_impressions(spark, data_dir))


def search_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly search traffic with the same month a year earlier."""
    return search.year_over_year(_read_impressions(spark, data_dir))


def search_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized dashboard table of daily page traffic and site-wide year-over-year metrics."""
    return search.build_dashboard(_read_impressions(spark, data_dir))


def traffic_and_signups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return eight weeks of site visits and first-time signups for the weekly chart."""
    companies = AccountLayers.open(spark, data_dir, settings).companies
    return weekly.traffic_and_signups(
        _read_impressions(spark, data_dir), companies, settings.report_week
    )


def _read_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_source(spark, data_dir).side_table("search_impressions")
