"""Scalability tests, based on query plan inspection and skewed keys."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyarrow.parquet import ParquetFile

from tenantry import DEFAULTS, scratch
from tenantry.jobs.snapshot_load import load_snapshots
from tenantry.jobs.views import Views
from tenantry.operators.joins import lookup_join
from tenantry.plans import signups
from tenantry.plans.companies import with_login_summary
from tenantry.queries import catalog
from tenantry.sources.archive import Archive
from tenantry.sources.schemas import FULL_FEED, LOGIN_ADMIN, RECENT_FEED
from tests.helpers import (
    list_data_files,
    day,
    make_df,
    write_landing_rows,
    largest_task_share,
    make_loaded_snapshots,
    plan_of,
    side_table,
    make_snapshot,
    values,
)

REPORTS = catalog()


def get_scanned_columns(plan):
    return {
        name
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", fields)
    }


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "gps_coverage_by_year",
            "trip_id trip_date gps_distance distance updated_at dt feed",
        ),
        (
            "signup_attribution",
            "company_code snapshot_date sequence_id signup_device dt feed",
        ),
        ("normalize_company_names", "company_name"),
    ],
)
def test_scans_prune_unused_columns(spark, sample_archive, name, columns):
    assert get_scanned_columns(plan_of(REPORTS[name](spark, sample_archive))) == set(
        columns.split()
    )


def test_date_and_account_filters_are_pushed_down(spark, sample_archive, stored_steps):
    REPORTS["signup_trend_report"](spark, sample_archive)
    assert "EqualTo(snapshot_date,2026-10-15)" in plan_of(*stored_steps)
    assert "GreaterThanOrEqual(snapshot_date,2026-11-11)" in plan_of(
        REPORTS["weekly_new_payments"](spark, sample_archive)
    )
    account_df = REPORTS["account_daily_view"](spark, sample_archive).where(
        "company_code = 'A'"
    )
    assert "EqualTo(company_code,A)" in plan_of(account_df)


@pytest.mark.parametrize(
    ("name", "sliced"),
    [
        ("monthly_signup_summary", False),
        ("signup_trend_report", False),
        ("compare_identity_rules", False),
        ("classify_signups_by_usage", True),
    ],
)
def test_groups_are_split_only_for_reports_that_output_a_rank(
    spark, sample_archive, name, sliced
):
    assert ("_cuts" in plan_of(REPORTS[name](spark, sample_archive))) == sliced


@pytest.mark.parametrize(
    "name",
    [
        "dedup_latest_accounts",
        "dedup_by_snapshot",
        "dedup_by_company_key",
        "classify_signups_by_usage",
        "signup_trend_report",
        "compare_identity_rules",
    ],
)
def test_grouped_report_scans_feed_and_normalizes_names_once(
    spark, sample_archive, stored_steps, name
):
    plans = "".join(map(plan_of, [REPORTS[name](spark, sample_archive), *stored_steps]))
    assert (plans.count("account_snapshots.parquet"), plans.count("reflect(")) == (1, 1)


def test_login_summary_avoids_redundant_feed_scans(spark, sample_archive, stored_steps):
    plans = "".join(
        map(
            plan_of,
            [REPORTS["company_login_summary"](spark, sample_archive), *stored_steps],
        )
    )
    assert Counter(re.findall(r"(\w+_feed)\.parquet", plans)) == {
        "company_feed": 1,
        "user_feed": 1,
        "login_feed": 2,
    }


def test_unused_rollups_are_not_scanned(spark, sample_archive):
    plan = plan_of(REPORTS["expansion_payment_order"](spark, sample_archive))
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {
        "company_feed",
        "trip_feed",
        "payment_feed",
    }


@pytest.mark.parametrize(
    "name",
    [
        "monthly_signup_summary",
        "classify_signups",
        "match_review_queue",
        "population_change",
        "company_login_summary",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(spark, sample_archive, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        plan_of(REPORTS[name](spark, sample_archive)),
    )


def make_single_company_df(spark, num_accounts, interval_seconds):
    start = "TIMESTAMP_NTZ '2026-10-01 00:00:00'"
    return spark.range(num_accounts).selectExpr(
        "'one' AS company_id",
        "cast(id AS string) AS company_code",
        f"timestampadd(SECOND, id * {interval_seconds}, {start}) AS signup_date",
        f"{start} AS first_signup",
        f"{num_accounts} AS account_count",
        "1 AS vehicle_count",
    )


def test_publishing_views_triggers_no_spark_job(spark, sample_archive):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids(), default=None)
    Views(Archive(spark, sample_archive)).publish(Views.descriptions())
    assert max(get_job_ids(), default=None) == last_job_id


def test_single_day_query_prunes_partitions(spark, warehouse):
    side_table(spark, "account_rulings", []).write.parquet(
        warehouse.dataset_path("account_rulings")
    )
    for feed in (FULL_FEED, RECENT_FEED):
        upload_date = write_landing_rows(
            warehouse, feed, "2026-10-15", [make_snapshot("A", "2026-10-15")]
        )
        load_snapshots(warehouse, warehouse.landing, feed, upload_date)
    daily_query = (
        "company_code, signup_channel, keep_rank, is_excluded FROM accounts_by_day"
    )
    for query in ("* FROM all_accounts", "* FROM all_accounts_judged", daily_query):
        plan = plan_of(
            Views(warehouse).sql(
                f"SELECT {query} WHERE snapshot_date = DATE '2026-10-15'"
            )
        )
        scans = [
            node
            for node in plan.split("\n\n")
            if "Location:" in node and "snapshot_date" in node
        ]
        assert scans and all(
            re.search("PartitionFilters: .*= 2026-10-15", scan) for scan in scans
        )


@pytest.mark.parametrize(
    ("view", "dataset", "key", "value"),
    [
        ("company_details", "company_feed", "company_seq", 7),
        ("accounts_derived", "account_snapshots", "company_code", "A"),
    ],
)
def test_key_filter_is_pushed_down_through_views(
    spark, sample_archive, view, dataset, key, value
):
    plan = plan_of(
        Views(Archive(spark, sample_archive)).sql(
            f"SELECT * FROM {view} WHERE {key} = {value!r}"
        )
    )
    scans = [node for node in plan.split("\n\n") if f"{dataset}.parquet" in node]
    assert scans and all(f"EqualTo({key},{value})" in scan for scan in scans)


def test_uids_shared_by_all_companies_do_not_cause_join_explosion(spark):
    num_companies = 30_000
    uid_expr = "explode(array('first', 'second', 'own' || id)) AS user_uid"
    users = spark.range(num_companies).selectExpr("id AS company_seq", uid_expr)
    logins = (
        spark.range(num_companies)
        .selectExpr("id AS login_id", uid_expr)
        .selectExpr(
            "*",
            "if(user_uid = 'second', 'b', 'a') || login_id AS device_id",
            "TIMESTAMP_NTZ '2026-10-01 00:00:00' AS created_at",
            "'iOS' AS os_type",
            "'1' AS app_version",
        )
    )
    companies = users.select("company_seq").distinct()
    empty_admin_logins = make_df(spark, LOGIN_ADMIN.columns, [])
    summary = with_login_summary(companies, empty_admin_logins, logins, users, DEFAULTS)
    assert values(summary.groupBy("app_devices").count()) == [
        (2 * num_companies, num_companies)
    ]


def test_prior_states_of_large_company_are_distributed_across_tasks(spark):
    october = (day("2026-10-01"), day("2026-10-31"))
    states = signups.prior_states(
        make_single_company_df(spark, 20_000, 100),
        make_loaded_snapshots(spark, []),
        *october,
        DEFAULTS,
    )
    assert largest_task_share(states) < 0.4


def test_prior_codes_of_large_company_are_complete_and_distributed_across_tasks(
    as_if_large,
):
    num_accounts = 1000
    blank_columns = [
        f"'' AS {name}" for name in ("company_name", "plan_detail", "signup_device")
    ]
    companies = make_single_company_df(as_if_large, num_accounts, 1)
    accounts = companies.drop("company_id").selectExpr(
        "*", "false AS is_test", *blank_columns
    )
    classified_df = companies.selectExpr(
        "company_code",
        "'any' AS signup_class",
        "bigint(company_code) AS prior_accounts",
    )
    signups_df = signups.signup_list(
        accounts, companies, classified_df, day("2026-10-01")
    )
    expected = [
        (i + 1, " ".join(map(str, reversed(range(i))))) for i in range(num_accounts)
    ]
    assert values(signups_df, "list_position", "prior_codes") == expected
    assert largest_task_share(signups_df.where("prior_codes != ''")) < 0.4


def test_classifies_company_too_large_for_pairwise_join(spark):
    num_accounts = 200_000
    companies = make_single_company_df(spark, num_accounts, 1)
    paid_snapshots = make_loaded_snapshots(
        spark, [make_snapshot("0", "2026-10-02", pricing_plan="PLUS")]
    )
    classified_df = signups.classify_signups(
        companies, paid_snapshots, day("2026-10-01"), day("2026-10-31"), DEFAULTS
    )
    num_pairs = num_accounts * (num_accounts - 1) // 2
    third_day_signups = num_accounts - 2 * 86_400
    assert values(classified_df, "sum(prior_accounts)", "count_if(any_prior_paid)") == [
        (num_pairs, third_day_signups)
    ]


def test_stored_tables_prune_partitions_and_keep_files_sorted(warehouse, stored_steps):
    for upload_date in ("2026-10-14", "2026-10-15"):
        rows = [make_snapshot(code, upload_date) for code in "CADB"]
        load_snapshots(
            warehouse,
            warehouse.landing,
            FULL_FEED,
            write_landing_rows(warehouse, FULL_FEED, upload_date, rows),
        )
    REPORTS["signup_trend_report"](warehouse.spark, warehouse.root)
    (input_file,) = stored_steps[-1].inputFiles()
    assert "snapshot_date=2026-10-15" in input_file
    plan = plan_of(REPORTS["weekly_new_payments"](warehouse.spark, warehouse.root))
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ >= 2026-11-11", plan)
    table_path = warehouse.snapshot_table(FULL_FEED).path
    codes_per_file = [
        ParquetFile(f"{table_path}/{file}").read()["company_code"].to_pylist()
        for file in list_data_files(table_path)
    ]
    assert codes_per_file == [list("ABCD")] * 2


def test_lookup_join_against_aggregate_uses_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 < 9, 0, id) AS key"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df, "simple")


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")
