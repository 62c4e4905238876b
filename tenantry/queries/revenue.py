"""Reports on revenue, renewals, trials and contract history."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tenantry.functions.dates import EPOCH
from tenantry.functions.sql import publish
from tenantry.functions.usage import COUNTABLE_COLUMNS
from tenantry.operators.joins import union_by_name
from tenantry.plans import events, history, revenue, trials
from tenantry.plans.layers import CompanyLayers
from tenantry.scratch import materialize
from tenantry.settings import DEFAULTS, Settings
from tenantry.sources.csv_files import resolve_report_dir, write_report
from tenantry.sources.schemas import (
    COMPANY,
    PAY_SCHEDULE,
    PAY_STATE,
    PAY_STATE_HISTORY,
    PAYMENT,
    TRIAL_HISTORY,
    TRIP,
)
from tenantry.sources.source import MissingDataError, Source
from tenantry.sources.warehouse import open_source, resolve_results_warehouse

logger = logging.getLogger(__name__)


def monthly_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate revenue by month, plan and payment purpose, breaking out refunds and failed or scheduled charges."""
    layers = CompanyLayers.open(spark, data_dir, settings)
    common_columns = ("company_seq", "plan_level", "amount")
    payment_events = events.payment_events(
        layers.source.current(
            PAYMENT,
            *common_columns,
            "contract_type",
            "state",
            "refund_amount",
            "created_at",
        ),
        layers.source.current(PAY_SCHEDULE, *common_columns, "status", "pay_date"),
    )
    return revenue.summarize_by_month(
        payment_events, layers.marked_companies().where("is_test")
    )


def contract_renewals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    grace_days: int | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each paid term's renewal outcome and trip count at term end, and write renewal rates to ``out_dir``."""
    layers = CompanyLayers.open(
        spark, data_dir, settings.using(renewal_grace_days=grace_days)
    )
    terms = materialize(layers.ended_terms())
    report_dir = f"{resolve_report_dir(spark, out_dir)}/renewal_rates"
    write_report(
        revenue.renewal_rates(terms),
        report_dir,
        "is_single_seat",
        "members_drove",
        "reached_five",
    )
    return terms


def renewal_rates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    grace_days: int | None = None,
) -> DataFrame:
    """Compute renewal rates for terms with a final outcome, by single-seat, member-driving and five-trip flags."""
    layers = CompanyLayers.open(
        spark, data_dir, settings.using(renewal_grace_days=grace_days)
    )
    return revenue.renewal_rates(layers.ended_terms())


def company_state_history(
    spark: SparkSession,
    data_dir: str,
    last_dt: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild and store each company's plans and contracts from the change folders up to ``last_dt``; also a view."""
    source = open_source(spark, data_dir)
    if (
        source.uploads(COMPANY).isEmpty()
        and not source.current(COMPANY, "company_seq").isEmpty()
    ):
        raise MissingDataError(
            f"{data_dir} has companies but none of the change folders that they came from"
        )
    last_dt = min(last_dt or date.max, _get_latest_upload_date(source))
    dt_filter = col("dt") <= last_dt
    state_history = history.build_state_history(
        source.uploads(COMPANY).where(dt_filter),
        source.uploads(PAY_STATE).where(dt_filter),
    )
    stored_history = resolve_results_warehouse(
        spark, data_dir, warehouse_dir
    ).history_table.replace(state_history, last_dt=last_dt)
    return publish(stored_history, "company_state_history")


def company_states_on_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    as_of: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each company's plan and contract on ``as_of``, which defaults to the report date.

    Changes land in the next day's partition. The stored history is reused if it covers that partition. Otherwise it
    is rebuilt first, provided that newer partitions have landed.
    """
    as_of_date = as_of or settings.report_date
    warehouse = resolve_results_warehouse(spark, data_dir, warehouse_dir)
    stored_dt = warehouse.history_table.notes().get("last_dt")
    if stored_dt is None or stored_dt <= as_of_date:
        latest_upload_dt = _get_latest_upload_date(open_source(spark, data_dir))
        if stored_dt is None or stored_dt < latest_upload_dt:
            company_state_history(spark, data_dir, warehouse_dir=warehouse.root)
        if latest_upload_dt <= as_of_date:
            logger.warning(
                "The changes of %s have not landed yet; the states are the last known ones",
                as_of_date,
            )
    return history.get_states_as_of(warehouse.history_table.read(), as_of_date)


def trial_outcomes(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return every trial ever granted with its trips and outcome: converted, cancelled, expired or still open.

    Archives have no history tables, so when ``data_dir`` is an archive, ``warehouse_dir`` must point to the warehouse
    that stores them.
    """
    source = open_source(spark, data_dir)
    history_source = open_source(spark, warehouse_dir or data_dir)
    return trials.compute_trial_outcomes(
        history_source.current(
            TRIAL_HISTORY,
            "pay_state_id",
            "company_seq",
            "trial_begin_date",
            "trial_end_date",
        ),
        history_source.current(
            PAY_STATE_HISTORY, "pay_state_id", "trial_begin_date", "trial_cancel_date"
        ),
        source.current(TRIP, "company_seq", "trip_date", *COUNTABLE_COLUMNS),
        source.current(
            PAYMENT, "company_seq", "state", "refund_amount", "contract_begin_date"
        ),
        settings.yesterday,
    )


def _get_latest_upload_date(source: Source) -> date:
    """Return the latest company or pay state upload date, or the epoch if there are no uploads."""
    upload_dates = union_by_name(
        *(source.uploads(table).select("dt") for table in (COMPANY, PAY_STATE))
    )
    return upload_dates.agg(F.max("dt")).first()[0] or EPOCH
