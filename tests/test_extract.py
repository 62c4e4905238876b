"""Tests for extracting operational tables. All users, addresses and passwords are synthetic."""

from __future__ import annotations

from types import SimpleNamespace
from uuid import uuid4

import pytest

from tenantry.cli import main
from tenantry.functions.dates import in_date_range
from tenantry.jobs.extract import extract_changes, extract_full, build_trip_manifest
from tenantry.sources.database import JdbcSource
from tenantry.sources.projection import project_to_schema
from tenantry.sources.schemas import PAY_STATE, TRIP, TRIP_DELETED, USER
from tests.helpers import collect_by_key, list_data_files, day, make_df, values

DT = day("2024-05-02")


@pytest.fixture
def database(spark, tmp_path):
    """Create an in-memory Derby database in Spark's JVM, with a user table that uses application-style names."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    users = spark.range(1, 101).selectExpr(
        "id AS SEQ",
        "'u' || id AS userUid",
        "'o' || id AS originUserUid",
        "id % 3 AS companySeq",
        "id AS departmentSeq",
        "0 AS roleSeq",
        "if(id = 25, 'X', 'Y') AS enabledState",
        "'someone@mail.example' AS email",
        "'made-up-secret' AS password",
        *(
            f"TIMESTAMP_NTZ '2024-01-01 00:00:00' AS {name}"
            for name in ("lastLoginAt", "lastLoginDate", "createdAt")
        ),
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2024-04-30 00:00:00') AS updateTime",
    )
    users.coalesce(1).write.jdbc(url, "members")
    column_mapping = {"user": {"SEQ": "user_id", "updateTime": "updated_at"}}
    return JdbcSource(
        spark, url, tables={"user": "members"}, columns=column_mapping, ids_per_task=25
    )


def test_jdbc_read_partitions_by_key_range_and_prunes_sensitive_columns(
    database, capsys
):
    users = project_to_schema(database.operational_table(USER), USER)
    assert users.rdd.getNumPartitions() == 4
    assert values(users, "user_id") == list(range(1, 101))
    users.where(in_date_range("updated_at", DT, DT)).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "*GreaterThanOrEqual(updateTime,2024-05-02" in plan and "password" not in plan
    )


def test_cli_full_extract_can_be_merged(database, warehouse, tmp_path):
    config_path = tmp_path / "database.toml"
    config_path.write_text(
        f'url = "{database.url}"\n'
        'tables = { user = "members" }\n'
        'columns.user = { SEQ = "user_id", updateTime = "updated_at" }\n'
    )
    common_args = ["--tables", "user", "--dt", str(DT), "--data", warehouse.root]
    main(["extract", "--full", "--database", str(config_path), *common_args])
    main(["merge", *common_args])
    assert warehouse.current(USER).count() == 100


def test_incremental_extract_defaults_to_previous_day_and_rerun_overwrites_only_its_partition(
    spark, database, warehouse
):
    landing = warehouse.landing
    extract_changes(database, landing, ["user"], day("2024-05-01"))
    earlier_files = list_data_files(landing.folder(USER, day("2024-05-01")))
    for _ in range(2):
        extract_changes(database, landing, ["user"], DT)

    landed_df = landing.read(USER, DT)
    assert values(landed_df, "user_id") == list(range(24, 48))
    assert values(landed_df.where("is_withdrawn"), "user_id", "email_domain") == [
        (25, "mail.example")
    ]
    assert dict(spark.read.parquet(landing.folder(USER, DT)).dtypes) == USER.columns
    assert list_data_files(landing.folder(USER, day("2024-05-01"))) == earlier_files


def test_rejects_undeclared_tables_and_missing_columns(spark, warehouse):
    with pytest.raises(ValueError, match="no declared columns"):
        extract_changes(None, warehouse.landing, ["user", "secrets"], DT)
    with pytest.raises(ValueError, match="lacks the declared columns"):
        project_to_schema(spark.range(1), TRIP_DELETED)


def test_source_flags_are_converted_to_booleans(spark):
    schema = {
        **PAY_STATE.columns,
        "is_auto_pay": "string",
        "is_trial_active": "int",
        "is_trial_used": "string",
    }
    rows = [
        {
            "pay_state_id": 1,
            "is_auto_pay": "Y",
            "is_trial_active": 0,
            "is_trial_used": "N",
        },
        {
            "pay_state_id": 2,
            "is_auto_pay": "N",
            "is_trial_active": 1,
            "is_trial_used": "Y",
        },
        {"pay_state_id": 3},
    ]
    projected_df = project_to_schema(
        make_df(spark, schema, rows).drop("is_trial_available"), PAY_STATE
    )
    assert collect_by_key(
        projected_df,
        "pay_state_id",
        "is_auto_pay",
        "is_trial_active",
        "is_trial_available",
    ) == {
        1: (True, False, True),
        2: (False, True, False),
        3: (None, None, None),
    }


def test_full_extract_resumes_by_year(spark, warehouse):
    trip_dates = ["2022-12-31", "2023-01-01", "2023-12-31", None]
    trips = make_df(
        spark,
        TRIP.columns,
        [
            {"trip_id": trip_id, "trip_date": trip_date, "distance": 2**32}
            for trip_id, trip_date in enumerate(trip_dates)
        ],
    )
    source = SimpleNamespace(
        operational_table=lambda table: trips if table is TRIP else trips.limit(0)
    )
    tables = ["trip", "trip_deleted"]
    landing = warehouse.landing

    extract_full(source, landing, tables, DT, year=2023)
    completed_files = list_data_files(landing.folder(TRIP, DT))
    assert values(build_trip_manifest(landing, DT), "trip_year", "row_count") == [
        (2023, 2)
    ]

    for _ in range(2):
        extract_full(source, landing, tables, DT)
    assert values(build_trip_manifest(landing, DT), "trip_year", "distance_total") == [
        (None, 2**32),
        (2022, 2**32),
        (2023, 2**33),
    ]
    assert completed_files < list_data_files(landing.folder(TRIP, DT))
