"""Readers for manual CSV exports from other systems, and writers for CSV reports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tenantry.operators.running import count, scan_groups
from tenantry.scratch import materialize, new_scratch_path
from tenantry.sources.schemas import SIDE_TABLES, to_ddl

logger = logging.getLogger(__name__)

# Spreadsheet-style quoting: quotes are escaped by doubling, and quoted fields may contain line breaks.
_CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "multiLine": True}

# Source headers from the admin console and billing system. Canonical column names are also accepted.
EXPORT_HEADERS = {
    "signup_date": "가입일",
    "company_name": "회사명",
    "company_code": "코드",
    "login_id": "아이디",
    "signup_type": "가입유형",
}
# Zero-based positions of these five columns in the admin console export.
EXPORT_POSITIONS = (0, 1, 2, 4, 14)
LEDGER_HEADERS = {
    "pay_date": "결제일",
    "pay_time": "결제시각",
    "status": "상태",
    "is_new": "신규",
    "pay_method": "결제수단",
    "amount": "결제금액",
    "company_name": "회사명",
    "company_code": "ikey",
    "vehicle_count": "차량 수",
}
# Source headers in review queue verdict files.
VERDICT_HEADERS = {
    "company_code": "new_code",
    "prior_code": "prior_code",
    "verdict": "answer",
}

Paths = str | Sequence[str]


def read_account_export(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the admin console's account export.

    Fails on missing or reordered columns, which indicate schema drift in the console. Also fails on rows
    with too few or too many fields.
    """
    return _read_csv_rows(spark, paths, EXPORT_HEADERS, EXPORT_POSITIONS).select(
        *SIDE_TABLES["account_export"]
    )


def read_payment_ledger(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read the weekly payment ledger files, leaving values as strings.

    ``is_malformed`` flags rows that are truncated, have extra fields, or run into later rows due to an unclosed quote.
    """
    ledger_df = _read_csv_rows(spark, paths, LEDGER_HEADERS, mode="PERMISSIVE")
    return ledger_df.select(*SIDE_TABLES["payment_ledger"], "is_malformed")


def read_pair_verdicts(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read review queue verdicts with a schema compatible with account pair rulings."""
    return _read_csv_rows(spark, paths, VERDICT_HEADERS).drop(
        "file_name", "is_malformed"
    )


def resolve_report_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the run's report directory: ``out_dir`` if set, otherwise a new path in shared scratch space."""
    return str(out_dir) if out_dir else new_scratch_path(spark, "reports")


def write_report(df: DataFrame, path: str, *order_by: str | Column) -> DataFrame:
    """Write a sorted UTF-8 CSV report with a header and return its rows, materialized to avoid recomputation.

    Nulls are written as blanks so they are not mistaken for 0. A report too large for one task is split into
    part files whose names follow the sort order. Existing reports are never overwritten: ``path`` must not exist.
    """
    sorted_df = materialize(df).orderBy(*order_by)
    _write_csv(sorted_df, path)
    return sorted_df


def write_pair_report(df: DataFrame, path: str, *order_by: str | Column) -> None:
    """Write a report of pairs. Unlike ``write_report``, this skips materialization and sorts only within partitions."""
    _write_csv(df.sortWithinPartitions(*order_by), path)


def _write_csv(df: DataFrame, path: str) -> None:
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(**_CSV_OPTIONS, **whitespace_options).csv(str(path))
    logger.info("Wrote %s", path)


def _read_csv_rows(
    spark: SparkSession,
    paths: Paths,
    headers: Mapping[str, str],
    positions: Sequence[int] = (),
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read the mapped columns as strings, adding ``file_name`` and ``line_no``. All files must have the same header."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    actual = [
        label.lstrip("\N{BYTE ORDER MARK}")
        for label in spark.read.options(**_CSV_OPTIONS).csv(paths).columns
    ]
    labels = {
        name: name if name in actual else label for name, label in headers.items()
    }
    if missing := [name for name, label in labels.items() if label not in actual]:
        raise ValueError(f"The header {actual} lacks the columns {missing}")
    if positions:
        # With canonical names, the columns must be contiguous and come first, after the optional line number.
        expected = list(positions if labels == headers else range(len(labels)))
        if [
            actual.index(label) - (actual[0] == "line_no") for label in labels.values()
        ] != expected:
            raise ValueError(
                f"Columns have moved in the header {actual}; expected {dict(zip(expected, labels))}"
            )

    # With enforceSchema disabled, Spark validates every file's header against the schema.
    strict_options = {
        "enforceSchema": False,
        "columnPruning": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    reader = spark.read.schema(
        to_ddl(dict.fromkeys([*actual, "_unreadable"], "string"))
    )
    reader = reader.options(
        **_CSV_OPTIONS,
        **strict_options,
        mode=mode,
        columnNameOfCorruptRecord="_unreadable",
    )
    select_exprs = [f"`{label}` AS {name}" for name, label in labels.items()]
    select_exprs += ["_metadata.file_name", "_unreadable IS NOT NULL AS is_malformed"]
    if "line_no" in actual:
        return reader.csv(paths).selectExpr(
            "cast(line_no AS bigint) AS line_no", *select_exprs
        )
    # In multiLine mode, a single task reads each file sequentially, so the IDs follow row order within a file.
    ordering_exprs = [
        "true AS _all",
        "_metadata.file_path AS _path",
        "monotonically_increasing_id() AS _offset",
    ]
    df = reader.csv(paths).selectExpr(*select_exprs, *ordering_exprs)
    return scan_groups(df, ["_all"], ["_path", "_offset"], {"line_no": count()}).drop(
        "_all", "_path", "_offset"
    )
