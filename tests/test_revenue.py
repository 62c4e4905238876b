"""Tests for revenue, renewals and contract history against hand-computed results."""

from __future__ import annotations

import pytest

from tenantry.jobs.change_merge import merge_changes
from tenantry.plans import events, history, revenue
from tenantry.queries.revenue import company_state_history, company_states_on_day
from tenantry.sources.schemas import COMPANY, PAY_SCHEDULE, PAY_STATE, PAYMENT, TRIP
from tenantry.sources.source import MissingDataError
from tenantry.sources.warehouse import Warehouse
from tests.helpers import collect_by_key, day, make_df, write_landing_rows, values


def make_payment(payment_id, company=1, **fields):
    defaults = {
        "state": "Complete",
        "contract_type": "RENEW",
        "plan_level": 2,
        "created_at": "2024-01-05 10:00:00",
    }
    return {"payment_id": payment_id, "company_seq": company, **defaults, **fields}


def make_purchase(payment_id, company, begin_date, end_date, **fields):
    return make_payment(
        payment_id,
        company,
        contract_begin_date=begin_date,
        contract_end_date=end_date,
        **fields,
    )


def make_change_row(partition_day, version_hour, **fields):
    """Build a change row for the given May 2024 partition day, using ``version_hour`` as the ``updated_at`` hour."""
    return {
        "dt": f"2024-05-{partition_day:02d}",
        "updated_at": version_hour and f"2024-04-01 {version_hour:02d}:00:00",
        **fields,
    }


def runs(spark, companies, pay_states=()):
    tables = [(COMPANY, companies), (PAY_STATE, pay_states)]
    return history.build_state_history(
        *(
            make_df(spark, {**table.columns, "dt": "date"}, rows)
            for table, rows in tables
        )
    )


def test_revenue_excludes_refunds_and_scheduled_charges(spark):
    payments = [
        make_payment(1, amount=100),
        make_payment(2, amount=-10),
        make_payment(3, company=None, amount=5),
        make_payment(4, company=2, amount=80, refund_amount=30),
        make_payment(5, company=9, amount=1000),
        make_payment(6, amount=7, state="Cancel", plan_level=None, created_at=None),
    ]
    charges = [
        {
            "payment_id": payment_id,
            "plan_level": 2,
            "pay_date": "2024-01-31 23:00:00",
            "status": status,
            "amount": 50,
        }
        for payment_id, status in enumerate("YEER")
    ]
    events_df = events.payment_events(
        make_df(spark, PAYMENT.columns, payments),
        make_df(spark, PAY_SCHEDULE.columns, charges),
    )
    assert values(
        revenue.summarize_by_month(
            events_df, make_df(spark, "company_seq bigint", [(9,)])
        )
    ) == [
        ("2024-01", "plus", "renewal", 3, 1, 95, 1, 30, 50, 0, 0, 2, 100, 50),
        ("unknown", "unknown", "renewal", 0, 0, 0, 0, 0, 0, 7, 0, 0, 0, 0),
    ]


def test_renewal_grace_period_includes_last_day(spark):
    payments = [
        make_purchase(1, 1, "2024-01-01", "2024-03-01", license_count=3),
        make_purchase(2, 1, "2024-01-01", "2024-03-01", license_count=None),
        make_purchase(3, 1, "2024-03-11", "2025-03-01"),
        make_purchase(4, 2, "2024-01-01", "2024-03-01", license_count=2),
        make_purchase(5, 2, "2024-03-12", "2025-03-01"),
        make_purchase(6, 3, "2024-01-01", "2024-05-10"),
        make_purchase(7, 3, "2024-05-10", "2025-01-01", contract_type="addCar"),
        make_purchase(8, 3, "2024-05-10", "2025-01-01", refund_amount=1),
        make_purchase(9, 4, "2024-01-01", "2024-05-11"),
        make_purchase(10, 99, "2024-01-01", "2024-03-01"),
    ]
    payments_df = make_df(spark, PAYMENT.columns, payments)
    companies_df = spark.range(5).toDF("company_seq")
    terms_df = revenue.ended_terms(
        payments_df, companies_df, day("2024-05-20"), grace_days=10
    )
    assert collect_by_key(
        terms_df, "company_seq", "license_count", "next_begin_date", "outcome"
    ) == {
        1: (None, "2024-03-11", "renewed"),
        2: (2, "2024-03-12", "lapsed"),
        3: (None, None, "lapsed"),
        4: (None, None, "open"),
    }
    with pytest.raises(ValueError, match="negative"):
        revenue.ended_terms(payments_df, companies_df, day("2024-05-20"), grace_days=-1)


def test_term_activity_counts_recent_trips_and_failed_charges_in_grace_period(spark):
    terms_df = make_df(
        spark,
        "company_seq bigint, contract_end_date date",
        [(1, "2024-03-31"), (2, "2024-03-31")],
    )
    is_admin_by_date = {
        "2024-03-01": False,
        "2024-03-02": None,
        "2024-03-31": True,
        "2024-04-01": False,
    }
    trips = [
        {
            "company_seq": 1,
            "trip_date": trip_date,
            "is_admin_created": is_admin,
            "is_deleted": is_deleted,
        }
        for trip_date, is_admin in is_admin_by_date.items()
        for is_deleted in (True, False)
    ]
    charges = [
        {"company_seq": 1, "status": "E", "pay_date": f"2024-{month_day} 23:59:59"}
        for month_day in ("03-30", "03-31", "04-10", "04-11")
    ]
    activity_df = revenue.with_term_activity(
        terms_df,
        make_df(spark, TRIP.columns, trips),
        make_df(spark, PAY_SCHEDULE.columns, charges),
        grace_days=10,
    )
    assert values(activity_df) == [
        (1, "2024-03-31", 2, 3, 1, 2),
        (2, "2024-03-31", 0, 0, 0, 0),
    ]


def test_renewal_rates_exclude_open_terms(spark):
    terms = [
        (None, 5, 1, "renewed"),
        (2, 9, 9, "lapsed"),
        (2, 9, 9, "open"),
        (1, 4, 0, "lapsed"),
    ]
    terms_df = make_df(
        spark,
        "license_count bigint, trips bigint, member_trips bigint, outcome string",
        terms,
    )
    assert values(revenue.renewal_rates(terms_df)) == [
        (False, True, True, 2, 1, 0.5),
        (True, False, False, 1, 0, 0.0),
    ]


def test_only_state_changes_start_a_validity_interval(spark):
    changes = [
        (2, 1, 1),
        (2, 1, 1),
        (3, 2, 1),
        (4, 5, 2),
        (5, 3, 3),
        (6, 4, 3),
        (7, None, 3),
        (8, 6, 1),
    ]
    companies = [
        make_change_row(partition_day, version, company_seq=1, plan_level=plan)
        for partition_day, version, plan in changes
    ]
    unversioned = [
        make_change_row(2, None, company_seq=2),
        make_change_row(3, 1, company_seq=2),
    ]
    history_df = runs(
        spark,
        [*companies, *unversioned, make_change_row(4, 2, company_seq=2, plan_level=3)],
    )
    assert values(
        history_df,
        "company_seq",
        "valid_from",
        "valid_to",
        "plan_name",
        "previous_plan",
    ) == [
        (1, "2024-05-01", "2024-05-03", "free", None),
        (1, "2024-05-03", "2024-05-07", "plus", "free"),
        (1, "2024-05-07", None, "free", "plus"),
        (2, "2024-05-01", None, None, None),
    ]


def test_company_falls_back_to_older_pay_state_after_reassignment(spark):
    companies = [
        make_change_row(3, 1, company_seq=1),
        make_change_row(3, 1, company_seq=2),
    ]
    pay_states = [
        make_change_row(2, 1, pay_state_id=10, company_seq=1, license_count=1),
        make_change_row(4, 1, pay_state_id=11, company_seq=1, license_count=5),
        make_change_row(5, 2, pay_state_id=10, company_seq=1, license_count=2),
        make_change_row(6, 2, pay_state_id=11, company_seq=2, license_count=5),
        make_change_row(7, 3, pay_state_id=11, company_seq=None, license_count=5),
    ]
    assert values(
        runs(spark, companies, pay_states), "company_seq", "valid_from", "license_count"
    ) == [
        (1, "2024-05-02", 1),
        (1, "2024-05-03", 5),
        (1, "2024-05-05", 2),
        (2, "2024-05-02", None),
        (2, "2024-05-05", 5),
        (2, "2024-05-06", None),
    ]


def test_history_is_persisted_and_supports_as_of_lookups(spark, warehouse, caplog):
    first_dt, last_dt = (
        write_landing_rows(
            warehouse,
            COMPANY,
            dt,
            [{"company_seq": 1, "plan_level": plan, "updated_at": f"{dt} 00:00:00"}],
        )
        for dt, plan in (("2024-05-02", 1), ("2024-05-04", 3))
    )
    merge_changes(warehouse, warehouse.landing, first_dt, last_dt, [COMPANY])

    def get_plans_as_of(date):
        return values(
            company_states_on_day(spark, warehouse.root, as_of=day(date)), "plan_name"
        )

    company_state_history(spark, warehouse.root, last_dt=first_dt)
    assert get_plans_as_of("2024-05-01") == ["free"]
    assert warehouse.history_table.notes() == {"last_dt": first_dt}
    assert get_plans_as_of("2024-05-03") == ["premium"]
    assert warehouse.history_table.notes() == {"last_dt": last_dt}
    full_history = values(company_state_history(spark, warehouse.root))
    assert (
        values(company_state_history(spark, warehouse.root))
        == values(warehouse.history_table.read())
        == full_history
    )
    assert list(map(get_plans_as_of, ["2024-04-30", "2024-05-02", "2024-05-03"])) == [
        [],
        ["free"],
        ["premium"],
    ]
    assert "not landed yet" not in caplog.text
    assert (
        get_plans_as_of("2024-05-04") == ["premium"] and "not landed yet" in caplog.text
    )


def test_history_raises_when_change_partitions_are_missing(spark, warehouse, tmp_path):
    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"))
    dt = write_landing_rows(
        other_warehouse, COMPANY, "2024-05-02", [{"company_seq": 1}]
    )
    merge_changes(warehouse, other_warehouse.landing, dt, dt, [COMPANY])
    with pytest.raises(MissingDataError, match="change folders"):
        company_state_history(spark, warehouse.root)
