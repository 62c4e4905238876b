"""Tests that the spellings lookup table covers every landed name and scans each landing partition once."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantry.jobs.upkeep import compact_tables
from tenantry.queries.identity import normalize_company_names
from tenantry.sources.records import VersionedRecord
from tenantry.sources.schemas import FULL_FEED, RECENT_FEED
from tests.helpers import (
    collect_by_key,
    day,
    write_landing_rows,
    plan_of,
    make_snapshot,
    values,
)

FIRST, SECOND = "2024-05-01", "2024-05-02"


def write_landing_names(warehouse, feed, upload_date, *names):
    write_landing_rows(
        warehouse,
        feed,
        upload_date,
        [make_snapshot(None, upload_date, company_name=name) for name in names],
    )
    return f"{feed.name}/{upload_date}"


def get_scanned_partitions(*dfs):
    files = " ".join(file for df in dfs for file in df.inputFiles())
    return set(map("/".join, re.findall(r"/landing/(\w+)/dt=([\d-]+)", files)))


def test_report_is_unchanged_after_refresh_and_reuses_normalized_names(
    spark, warehouse
):
    write_landing_names(
        warehouse, FULL_FEED, FIRST, "ＡＣＭＥ", "ＡＣＭＥ", "㈜ Acme", "", None
    )
    warehouse.spellings.refresh()
    late_partition = write_landing_names(
        warehouse, RECENT_FEED, SECOND, "ＡＣＭＥ", "None"
    )
    before_df = normalize_company_names(spark, warehouse.root)
    assert get_scanned_partitions(before_df) == {late_partition}
    assert collect_by_key(before_df, "company_name", "name_norm", "is_generic") == {
        "ＡＣＭＥ": ("acme", False),
        "㈜ Acme": ("acme", False),
        "": ("", False),
        "None": ("none", True),
    }

    expected = values(before_df)
    warehouse.spellings.refresh()
    after_df = normalize_company_names(spark, warehouse.root)
    assert not get_scanned_partitions(after_df) and not re.search(
        r"reflect\(|EvalPython", plan_of(after_df)
    )
    assert values(after_df) == expected


def test_refresh_scans_only_late_and_replaced_partitions_even_after_compaction(
    warehouse, stored_steps
):
    spellings = warehouse.spellings
    assert spellings.refresh() == values(spellings.read()) == []
    initial_partitions = [
        write_landing_names(warehouse, feed, SECOND, "Kept", "Mistyped")
        for feed in (FULL_FEED, RECENT_FEED)
    ]
    assert spellings.refresh() == sorted(initial_partitions)

    changed_partitions = {
        write_landing_names(warehouse, FULL_FEED, FIRST, "Late"),
        write_landing_names(warehouse, RECENT_FEED, SECOND, "Kept", "Corrected"),
    }
    stored_steps.clear()
    assert (
        set(spellings.refresh())
        == get_scanned_partitions(*stored_steps)
        == changed_partitions
    )
    assert values(
        compact_tables(warehouse, [spellings.table.name]), "files_before", "files_after"
    ) == [(2, 1)]
    assert spellings.refresh() == []
    assert values(spellings.read(), "folded_name") == [
        "corrected",
        "kept",
        "late",
        "mistyped",
    ]


def test_refresh_detects_overwritten_file_with_same_name_and_size(warehouse):
    file = Path(warehouse.landing.folder(FULL_FEED, day(FIRST)), "accounts.parquet")
    file.parent.mkdir(parents=True)
    for mtime, name in enumerate(["One", "Two"], start=1):
        pq.write_table(pa.table({"company_name": [name]}), file)
        os.utime(file, (mtime, mtime))
        assert warehouse.spellings.refresh() == [f"{FULL_FEED.name}/{FIRST}"]
    assert values(warehouse.spellings.read(), "company_name") == ["One", "Two"]


def test_retrying_interrupted_refresh_does_not_duplicate_names(warehouse, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped on purpose")

    partition = write_landing_names(warehouse, FULL_FEED, FIRST, "Acme")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped on purpose"
    ):
        patch.setattr(VersionedRecord, "write", fail_write)
        warehouse.spellings.refresh()
    assert values(warehouse.spellings.read()) == [("Acme", "acme")]
    assert warehouse.spellings.refresh() == [partition]
    assert values(warehouse.spellings.read()) == [("Acme", "acme")]
