"""Reports on how adoption relates to paid conversion and churn. Test companies are excluded."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tenantry.functions.dates import in_date_range
from tenantry.plans import retention, risk, usage_cohorts
from tenantry.plans.layers import CompanyLayers
from tenantry.settings import DEFAULTS, Settings

logger = logging.getLogger(__name__)


def stage_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize companies by furthest adoption stage, reporting single-seat contracts separately."""
    return retention.stage_distribution(
        CompanyLayers.open(spark, data_dir, settings).real_stages()
    )


def expansion_vs_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare churn and paid conversion between companies whose members drive and those that never expanded."""
    return retention.expansion_vs_churn(
        CompanyLayers.open(spark, data_dir, settings).real_stages()
    )


def expansion_payment_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether paying companies expanded usage to members before or after their first payment."""
    return retention.expansion_payment_order(
        CompanyLayers.open(spark, data_dir, settings).real_stages()
    )


def seat_user_crosstab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate purchased seats and registered users to distinguish one-person businesses from failed rollouts."""
    return retention.seat_user_crosstab(
        CompanyLayers.open(spark, data_dir, settings).real_stages()
    )


def segment_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare churn and seat utilization across single-seat, stalled and expanded companies."""
    return retention.segment_churn(
        CompanyLayers.open(spark, data_dir, settings).real_stages()
    )


def activation_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute quartiles of time to each activation milestone for retained and churned companies."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    return retention.activation_comparison(layers.with_nth_trips(layers.real_stages()))


def activation_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate which early trip count threshold best separates retained from churned companies."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    trip_milestones = layers.with_nth_trips(
        layers.marked_companies().where("NOT is_test")
    )
    return retention.activation_threshold_sweep(
        trip_milestones, settings.activation_days
    )


def usage_retention_cohorts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track active, lapsed and reactivated companies by signup cohort and month, split by early automatic trip usage.

    The report ends with the last complete month and includes the monthly cohorts that signed up before it.
    """
    layers = CompanyLayers.open(spark, data_dir, settings)
    last_day = settings.run_date.replace(day=1) - timedelta(days=1)
    signup_filter = in_date_range(
        "signup_date",
        settings.event_history_start,
        last_day.replace(day=1) - timedelta(days=1),
    )
    companies = layers.marked_companies().where("NOT is_test").where(signup_filter)
    return usage_cohorts.retention_by_cohort(
        companies, layers.trips("driving_type"), last_day, settings.activation_days
    )


def withdrawal_risk_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an out-of-fold churn risk score for each company, using features from its first 30 days.

    Logs the held-out AUC of the model and of the milestone-count baseline.
    """
    scores = _risk_scores(spark, data_dir, settings)
    for metrics in risk.compute_held_out_auc(scores).collect():
        logger.info(
            "Held-out AUC of %s over %d companies: %s",
            metrics.ranking,
            metrics.companies,
            metrics.auc,
        )
    return scores.select(
        "company_seq", "fold", "is_withdrawn", "early_milestones", "risk"
    )


def withdrawal_model_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the held-out AUC of the churn model and of a baseline that counts early milestones."""
    return risk.compute_held_out_auc(_risk_scores(spark, data_dir, settings))


def _risk_scores(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    layers = CompanyLayers.open(spark, data_dir, settings)
    milestones = layers.with_nth_trips(
        layers.with_milestones(layers.marked_companies())
    )
    return risk.score_out_of_fold(
        risk.build_early_adoption_features(milestones, settings)
    )
