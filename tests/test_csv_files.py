"""Tests for reading CSV exports and writing CSV reports. All names and logins are synthetic."""

from __future__ import annotations

import csv
from collections import Counter
from pathlib import Path

import pytest

from tenantry.plans import conversion
from tenantry.plans.identity import account_logins
from tenantry.queries import identity, signups
from tenantry.sources import csv_files
from tenantry.sources.rulings import get_pair_verdicts
from tests.helpers import day, make_df, values

NAME_WITH_SPECIAL_CHARS = ' Acme, "East"\nBranch\\'
OTHER_COLUMNS = [f"other{index}" for index in range(9)]
CONSOLE_HEADER = [
    "가입일",
    "회사명",
    "코드",
    "메모",
    "아이디",
    *OTHER_COLUMNS,
    "가입유형",
]


def write_csv(path, rows, encoding="utf-8"):
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def read_report(report_dir):
    rows = []
    for part_file in sorted(Path(report_dir).glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_account_logins_keeps_last_export_row_per_company_code(spark, tmp_path):
    cases = [
        (NAME_WITH_SPECIAL_CHARS, "A", "first", "AOS"),
        ("", "A", " Second ", "PC(데모)"),
        ("", "", "x", ""),
    ]
    rows = [
        ["", name, code, "x", login, *OTHER_COLUMNS, signup_type]
        for name, code, login, signup_type in cases
    ]
    export = csv_files.read_account_export(
        spark, write_csv(tmp_path / "export.csv", [CONSOLE_HEADER, *rows])
    )
    assert values(export.where("line_no = 1"), "company_name") == [
        NAME_WITH_SPECIAL_CHARS
    ]
    assert values(account_logins(export)) == [("A", "second", "pc", 2)]


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (["가입일", "회사명", "코드", "가입유형"], "lacks"),
        (["가입일", "코드", "회사명", "아이디", "가입유형"], "moved"),
        (["extra", *CONSOLE_HEADER], "moved"),
        (["extra", *csv_files.EXPORT_HEADERS], "moved"),
    ],
)
def test_rejects_export_with_changed_header(spark, tmp_path, header, complaint):
    with pytest.raises(ValueError, match=complaint):
        csv_files.read_account_export(
            spark, write_csv(tmp_path / "export.csv", [header])
        )


def write_ledger_file(
    path, codes, header=tuple(csv_files.LEDGER_HEADERS.values()), encoding="utf-8-sig"
):
    rows = [
        [
            "2024-01-04",
            "09:00:00",
            "Complete",
            "Y",
            "CARD",
            "10",
            NAME_WITH_SPECIAL_CHARS,
            code,
            "",
        ]
        for code in codes
    ]
    return write_csv(path, [header, *rows], encoding)


def test_ledger_lines_are_numbered_across_files_with_or_without_bom(spark, tmp_path):
    files = [
        write_ledger_file(tmp_path / "week2.csv", "CDE"),
        write_ledger_file(tmp_path / "week1.csv", "AB", encoding="utf-8"),
    ]
    ledger = csv_files.read_payment_ledger(spark, files)
    assert values(ledger, "line_no", "company_code") == list(
        enumerate("ABCDE", start=1)
    )
    assert values(
        ledger.where("line_no = 3"), "file_name", "pay_date", "company_name"
    ) == [("week2.csv", "2024-01-04", NAME_WITH_SPECIAL_CHARS)]


@pytest.mark.parametrize(
    "damage",
    ["2024-02-01,09:00:00", '2024-02-01,09:00:00,Complete,Y,CARD,10,"Open,B,1'],
)
def test_malformed_ledger_line_is_rejected_and_excluded_from_covered_weeks(
    spark, tmp_path, damage
):
    # The middle line is synthetic and deliberately corrupt: it is truncated or has an unclosed quote.
    valid_line = "2024-01-04,09:00:00,Complete,Y,CARD,10,Acme,A,1"
    (tmp_path / "week.csv").write_text(
        "\n".join(
            [",".join(csv_files.LEDGER_HEADERS), valid_line, damage, valid_line, ""]
        )
    )
    ledger = conversion.validate_ledger(
        csv_files.read_payment_ledger(spark, str(tmp_path / "week.csv"))
    )
    assert values(conversion.rejected_ledger_lines(ledger), "line_no", "rejection") == [
        (2, "malformed line")
    ]
    assert values(conversion.covered_weeks(ledger)) == ["2024-01-04"]


def test_rejects_ledger_files_with_mismatched_headers(spark, tmp_path):
    reversed_header = list(csv_files.LEDGER_HEADERS.values())[::-1]
    files = [
        write_ledger_file(tmp_path / "week1.csv", "AB"),
        write_ledger_file(tmp_path / "week2.csv", "C", reversed_header),
    ]
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_payment_ledger(spark, files).collect()


def test_review_queue_answers_are_normalized_to_unordered_pairs(spark, tmp_path):
    rows = [
        ["new_code", "prior_code", "answer", "note"],
        ["B", "A", "same", ""],
        ["C", "D", "", "ask again"],
    ]
    verdicts = csv_files.read_pair_verdicts(
        spark, write_csv(tmp_path / "answers.csv", rows)
    )
    assert values(get_pair_verdicts(verdicts)) == [("A", "B", "same"), ("C", "D", None)]


def test_write_report_sorts_rows_and_leaves_nulls_blank(spark, tmp_path):
    df = make_df(
        spark,
        "place int, name string, paid int",
        [(2, "한글", None), (1, NAME_WITH_SPECIAL_CHARS, 0)],
    )
    written_df = csv_files.write_report(df, str(tmp_path / "report"), "place")
    assert [row.place for row in written_df.collect()] == [1, 2]
    assert read_report(tmp_path / "report") == [
        {"place": "1", "name": NAME_WITH_SPECIAL_CHARS, "paid": "0"},
        {"place": "2", "name": "한글", "paid": ""},
    ]


def test_weekly_report_writes_input_metadata_and_detail_rows(
    spark, sample_archive, tmp_path
):
    metrics = signups.weekly_signup_report(spark, sample_archive, out_dir=str(tmp_path))
    this_week = dict(values(metrics, "item", "this_week"))
    metric_rows = read_report(tmp_path / "figures")
    assert {row["item"]: int(row["this_week"]) for row in metric_rows} == this_week
    assert {
        (row["snapshot_date"], Path(row["export"]).name) for row in metric_rows
    } == {("2026-11-18", "account_export.parquet")}
    role_counts = Counter(
        row["role"] for row in read_report(tmp_path / "repeat_signups")
    )
    assert role_counts.pop("prior") > 0
    assert role_counts == {
        "returning": this_week["returning"],
        "duplicate": this_week["duplicate"],
    }
    pairs = read_report(tmp_path / "open_pairs")
    assert len(pairs) == identity.match_review_queue(spark, sample_archive).count()
    assert all(
        {"company_name", "prior_company_name", "login_id", "prior_login_id"}
        <= pair.keys()
        for pair in pairs
    )
    prior_states = {
        (row["company_code"], row["state_date"], int(row["trip_count_total"] or 0))
        for row in read_report(tmp_path / "prior_states")
    }
    detail = signups.prior_account_detail(
        spark, sample_archive, first_day=day("2026-11-12")
    )
    assert (
        prior_states
        >= set(values(detail, "prior_code", "state_date", "prior_trips"))
        != set()
    )


@pytest.mark.parametrize(
    ("week", "complaint"),
    [("2026-11-13", "Thursday"), ("2026-11-19", "older than the week")],
)
def test_weekly_report_rejects_invalid_or_unavailable_week(
    spark, sample_archive, week, complaint
):
    with pytest.raises(ValueError, match=complaint):
        signups.weekly_signup_report(spark, sample_archive, week=day(week))
