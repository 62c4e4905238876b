"""Build a copy of an archive with injected data quality issues. All edge-case values are synthetic.

Each corruption depends only on the row's key columns, so duplicate rows remain identical.
"""

from __future__ import annotations

import duckdb

_ROW_KEY_COLUMNS = {
    "account_snapshots": "dt, feed, sequence_id, snapshot_date",
    "account_export": "line_no",
    "account_rulings": "line_no",
    "payment_ledger": "line_no, file_name",
    "company_feed": "company_seq, dt",
    "pay_state_feed": "pay_state_id, dt",
    "user_feed": "user_id, dt",
    "setup_feed": "setup_id, feed, dt",
    "trip_feed": "trip_id, feed, dt",
    "login_feed": "login_id, feed, dt",
    "payment_feed": "payment_id, feed, dt",
    "search_impressions": "search_term",
}

_EDGE_CASE_TIMESTAMPS = (
    "'2026-11-12 24:00:00', '2026-11-12 10:00:60', '2026-11-12T10:00:00', '2026-11-12 10:00:00' || chr(10),"
    " ' 2026-11-12 10:00:00', '2026-1-2 10:00:00', '0000-01-01 00:00:00', '1969-12-31 23:59:59',"
    " '2026-11-12 00:00:00', '2026-11-18 23:59:59', '2026-09-15 12:00:00', '2026-10-31 23:00:00'"
)
_EDGE_CASE_NUMBERS = (
    "' 7 ', '+5', '-3', '1.0', '1e3', '１２', '99999999999999999999', chr(12288), '0'"
)

# Edge-case values injected into 10% of rows, keyed by table and column.
_EDGE_CASE_VALUES = {
    "account_snapshots": {
        "signup_date": _EDGE_CASE_TIMESTAMPS,
        "last_trip_date_start": _EDGE_CASE_TIMESTAMPS,
        "pc_last_login_date": _EDGE_CASE_TIMESTAMPS,
        "first_trip_date_start": _EDGE_CASE_TIMESTAMPS,
        "company_code": "'SHARED', '', 'x테스트', ' ' || company_code",
        "company_name": "'(주) 개인 ', '(재)개인', 'ＮＵＬＬ', '테 스 트', '주식(주)회사', '주식 회사', chr(133) || 'Hot Co'",
        "pricing_plan": "'', ' plus ', 'Free', chr(160) || 'PREMIUM', 'GOLD', 'PLUS'",
        "contract_type": "'계좌', '카드 계좌', 'XO', ' '",
        "signup_device": "'a_b_(', 'a_b_c' || chr(10), chr(9) || 'Direct ', '앱', 'iOS', chr(12288), 'a__c'",
        "is_churned": "2, -1",
        "user_count": "0, -1",
        "trip_count_total": "0, -2, 14",
    },
    "account_export": {
        "login_id": "' Shared ', 'SHARED', chr(12288), 'a,\"b\"' || chr(10) || 'c'",
        "company_code": "''",
    },
    "account_rulings": {"verdict": "'same', 'keep', 'Same', ''"},
    "payment_ledger": {
        "amount": _EDGE_CASE_NUMBERS,
        "vehicle_count": _EDGE_CASE_NUMBERS,
        "pay_date": "'2026-9-3', '2026-08-29', '2026-11-12 ', '2026-02-29'",
        "company_name": "'a\\\"b', 'line' || chr(13) || chr(10) || 'break', '테 스트'",
    },
    "company_feed": {
        "address": "' a b', 'a  b', '', 'one'",
        "email": "'a@b@c', '@', ''",
        "company_code": "'SHARED'",
    },
    "pay_state_feed": {"license_count": "0, -4, 1"},
    "login_feed": {
        "referer": "'http:///x', 'HTTP://a/', 'https://a?b=c', 'https://a' || chr(10) || '/b'"
    },
    "trip_feed": {"merge_parent_seq": "-1, 0, trip_id, 1", "gps_distance": "-1, 0"},
    "search_impressions": {"impressions": "0", "clicks": "0"},
}

# Hot keys assigned to a third of the accounts or IDs to create skew, keyed by column.
_HOT_KEY_VALUES = {
    "company_name": "'Hot Co'",
    "corporate_number": "'111-11-11111'",
    "company_seq": "1",
    "user_uid": "'shared-uid'",
    "purpose_code": "'hot'",
}

# Snapshot dates to drop: a month end, a month start, a whole month and a day preceding signups.
_MISSING_DAYS_PREDICATE = "snapshot_date IN ('2026-03-31', '2026-09-01', '2026-11-09') OR month(snapshot_date) = 5"
# Backdate one dt partition to before its rows' dates and well before all other partitions.
_EARLY_UPLOAD_SQL = "if(dt = '2026-02-10', DATE '2026-01-02', dt)"


def write_dirty_archive(source: str, target: str, seed: int = 0) -> str:
    """Write a corrupted copy of the ``source`` archive to ``target`` and return ``target``."""
    with duckdb.connect() as connection:
        for table, key_columns in _ROW_KEY_COLUMNS.items():
            rows = connection.read_parquet(f"{source}/{table}.parquet")
            if table == "account_snapshots":
                rows = rows.filter(f"NOT ({_MISSING_DAYS_PREDICATE})").select(
                    f"* REPLACE ({_EARLY_UPLOAD_SQL} AS dt)"
                )
            corrupted = rows.select(
                ", ".join(
                    f"{_corrupt_column_sql(table, name, seed)} AS {name}"
                    for name in rows.columns
                )
            )
            duplicates = corrupted.filter(
                f"hash({key_columns}) % 7 = 0"
                if "line_no" not in key_columns
                else "false"
            )
            corrupted.union(duplicates).write_parquet(f"{target}/{table}.parquet")
    return target


def _corrupt_column_sql(table: str, column: str, seed: int) -> str:
    key_columns = _ROW_KEY_COLUMNS[table]
    if column in key_columns.split(", "):
        return column
    hash_sql = f"hash(concat_ws('/', {key_columns}, '{column}', {seed}))"
    cases = [f"WHEN {hash_sql} % 100 < 6 THEN NULL"]
    if edge_values := _EDGE_CASE_VALUES.get(table, {}).get(column):
        cases.append(
            f"WHEN {hash_sql} % 100 < 16 THEN [{edge_values}][1 + ({hash_sql} // 100 % len([{edge_values}]))::INT]"
        )
    if hot_key := _HOT_KEY_VALUES.get(column):
        entity_key = (
            "sequence_id"
            if table == "account_snapshots"
            else key_columns.split(", ")[0]
        )
        cases.append(
            f"WHEN hash(concat_ws('/', {entity_key}, '{column}', {seed})) % 3 = 0 THEN {hot_key}"
        )
    return f"CASE {' '.join(cases)} ELSE {column} END"
