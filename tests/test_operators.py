"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import pytest

from tenantry.operators import joins, running
from tenantry.operators.calendars import fill_missing_days, sum_by_week
from tenantry.operators.components import ConvergenceError, connected_components
from tenantry.operators.diff import diff_reports
from tenantry.operators.segmented import scan_segments
from tenantry.operators.unions import compute_union_sizes
from tenantry.operators.versions import UpsertPolicy, current_rows
from tenantry.scratch import materialize, unstored
from tests.helpers import (
    collect_by_key,
    day,
    make_df,
    largest_task_share,
    plan_of,
    values,
)

parametrize_scans = pytest.mark.parametrize(
    "scan", [running.scan_groups, scan_segments]
)


@pytest.mark.parametrize("keep", UpsertPolicy)
def test_current_rows_match_sequential_upserts(spark, keep):
    rng = random.Random(1)
    changes = [
        (
            key,
            f"2024-01-0{partition_day}",
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, f"{key}/{partition_day}"]),
        )
        for key in range(150)
        for partition_day in sorted(rng.sample(range(1, 8), rng.randint(1, 5)))
    ]
    expected = {}
    for key, _, version, payload in changes:
        current_version = expected.get(key, (None,))[0]
        is_newer = None not in (current_version, version) and version > current_version
        if (
            key not in expected
            or keep is UpsertPolicy.LAST
            or (keep is UpsertPolicy.NEWEST and is_newer)
        ):
            expected[key] = (version, payload)

    shuffled = rng.sample(changes * 2, 2 * len(changes))
    changes_df = make_df(
        spark, "key bigint, source_dt date, updated_at bigint, payload string", shuffled
    ).repartition(3)
    assert (
        collect_by_key(
            current_rows(changes_df, "key", keep), "key", "updated_at", "payload"
        )
        == expected
    )


def make_skewed_members():
    rng = random.Random(2)
    teams = ["hot"] * 5 + [None] * 3 + ["a", "b", "c"]
    scores = [0, 0, 0, 1]
    amounts = [None, *range(9)]
    return [
        (member, rng.choice(teams), rng.choice(scores), rng.choice(amounts))
        for member in range(300)
    ]


def scan_members(spark, scan):
    members_df = make_df(
        spark, "member int, team string, score int, value int", make_skewed_members()
    )
    running_measures = {
        "place": running.count(),
        "low": running.min_measure("value"),
        "high": running.max_measure("value"),
    }
    total_measures = {
        "odd": running.count("value % 2 = 1"),
        "top": running.max_measure("value"),
    }
    return scan(
        members_df,
        ["team"],
        [running.descending("score"), "member"],
        running_measures,
        total_measures,
    )


@pytest.mark.parametrize(
    ("scan", "rows_per_cut", "tasks"),
    [
        *((running.scan_groups, num_rows, 8) for num_rows in (1, 10, 10**9)),
        *((scan_segments, 1, n) for n in (1, 2, 7, 64)),
    ],
)
def test_group_scan_matches_brute_force(spark, monkeypatch, scan, rows_per_cut, tasks):
    monkeypatch.setattr(running, "ROWS_PER_CUT", rows_per_cut)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", tasks)
    members_by_team = defaultdict(list)
    for member, team, _, value in sorted(
        make_skewed_members(), key=lambda row: (-row[2], row[0])
    ):
        members_by_team[team].append((member, value))
    expected = {}
    for members in members_by_team.values():
        non_null = [value for _, value in members if value is not None]
        for rank, (member, _) in enumerate(members, start=1):
            prefix = [value for _, value in members[:rank] if value is not None] or [
                None
            ]
            expected[member] = (
                rank,
                min(prefix),
                max(prefix),
                sum(value % 2 for value in non_null),
                max(non_null),
            )
    assert (
        collect_by_key(
            scan_members(session, scan), "member", "place", "low", "high", "odd", "top"
        )
        == expected
    )


@pytest.mark.parametrize("score", ["0", "id"], ids=["all tied", "all different"])
@parametrize_scans
def test_scan_distributes_skewed_group_across_tasks(as_if_large, score, scan):
    df = as_if_large.range(90_000).selectExpr(
        "if(id % 3 = 0, NULL, id) AS team", f"{score} AS score", "id AS member"
    )
    hot_key_df = scan(
        df, ["team"], ["score", "member"], {"place": running.count()}
    ).where("team IS NULL")
    assert largest_task_share(hot_key_df.where("place > 0")) < 0.4
    assert hot_key_df.where("place = member / 3 + 1").count() == 30_000


@parametrize_scans
def test_scan_handles_empty_input(spark, scan):
    empty_df = spark.range(10).where("id < 0")
    assert scan(empty_df, ["id"], ["id"], {"place": running.count()}).isEmpty()


def test_segmented_scan_shuffles_once_and_plans_quickly_with_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50_000)
    scanned_df = scan_segments(
        session.range(10), ["id"], ["id"], {"place": running.count()}
    )
    start_time = time.monotonic()
    plan = plan_of(scanned_df)
    assert (
        plan.count("REPARTITION_BY_NUM") == 1 and "hashpartitioning(_hash" not in plan
    )
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize("store", [materialize, unstored])
def test_union_sizes_match_brute_force(spark, store):
    rng = random.Random(4)
    owners_per_set = [150, 100, 70, 70, 30, 30, 9, 9, 9, *[3] * 30, *[1] * 150]
    owner_keys = {
        (owner, key)
        for key, num_owners in enumerate(owners_per_set)
        for owner in rng.sample(range(160), num_owners)
    }
    sets = [
        set(rng.sample(range(400), rng.choice([0, 1, 5, 5, 90])))
        for _ in range(len(owners_per_set) + 5)
    ]
    unions = defaultdict(set)
    for owner, key in owner_keys:
        unions[owner] |= sets[key]

    owner_keys_df = make_df(
        spark, "team int, uid int", [*owner_keys, (None, 0), (0, None)]
    )
    element_rows = [
        (key, element) for key, elements in enumerate(sets) for element in elements
    ]
    sizes_df = compute_union_sizes(
        owner_keys_df,
        make_df(spark, "uid int, device int", [*element_rows, (0, None), (None, 0)]),
        store,
    )
    assert collect_by_key(sizes_df, "team", "size") == {
        owner: len(union) for owner, union in unions.items() if union
    }


def test_union_sizes_intermediate_row_count_is_linear_for_shared_sets(
    spark, stored_steps
):
    # All owners share one large set, half share a second, and each pair shares a small set that overlaps the first.
    size = 8_000
    keys_expr = (
        "explode(array('all', if(id % 2 = 0, 'half', NULL), 'pair' || (id div 2)))"
    )
    pair_devices_expr = "explode(transform(sequence(0, 19), n -> if(n < 2, 2 * id + n, -1 - 20 * id - n)))"
    elements_df = (
        spark.range(size)
        .selectExpr("'all'", "id")
        .union(spark.range(size // 2, 2 * size).selectExpr("'half'", "id"))
        .union(spark.range(size // 2).selectExpr("'pair' || id", pair_devices_expr))
    )
    sizes_df = compute_union_sizes(
        spark.range(size).selectExpr("id", keys_expr), elements_df
    )
    assert values(sizes_df.groupBy("size").count()) == [
        (size + 18, size // 2),
        (2 * size + 18, size // 2),
    ]
    (intermediate_df,) = stored_steps
    assert intermediate_df.count() < 3 * size


def make_edge_case_graph():
    rng = random.Random(3)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    star_with_max_id_hub = [(f"s{leaf:03}", "s999") for leaf in range(60)]
    random_edges = [
        (f"ñ{rng.randrange(90)}", f"ñ{rng.randrange(90)}") for _ in range(70)
    ]
    return (
        chain
        + star_with_max_id_hub
        + random_edges
        + [("self", "self"), ("", "😀"), ("😀", "")]
    )


@pytest.mark.parametrize("edges_per_task", [10_000, 40])
def test_connected_components_match_brute_force(spark, edges_per_task):
    component_by_node = {
        node: {node} for edge in make_edge_case_graph() for node in edge
    }
    for a, b in make_edge_case_graph():
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    labels_df = connected_components(
        make_df(spark, "a string, b string", make_edge_case_graph()), edges_per_task
    )
    assert collect_by_key(labels_df, "node", "component") == {
        node: min(group) for node, group in component_by_node.items()
    }


def test_connected_components_raise_when_not_converged(spark):
    with pytest.raises(ConvergenceError):
        connected_components(
            make_df(spark, "a string, b string", make_edge_case_graph()),
            edges_per_task=40,
            max_passes=1,
        )


def test_connected_components_handle_empty_graph(spark):
    assert connected_components(make_df(spark, "a string, b string", [])).isEmpty()


def test_join_group_members_returns_each_pair_once(spark):
    size = 3 * joins.MEMBERS_PER_BLOCK
    members_df = spark.range(size + 1).selectExpr(
        f"id div {size} AS team", "id AS member", f"if(id < {size}, {size}, 1) AS size"
    )
    left_df = make_df(
        spark,
        "asker string, team bigint, size int",
        [("x", 0, size), ("y", 1, 1), ("z", None, 1)],
    )
    pairs_df = joins.join_group_members(left_df, members_df, ["team"], "member", "size")
    assert values(pairs_df, "asker", "member") == [
        *(("x", member) for member in range(size)),
        ("y", size),
    ]


def test_missing_days_are_zero_filled(spark):
    counts_df = make_df(
        spark,
        "feed string, day date, n int",
        [("a", "2024-01-31", 5), ("a", "2024-02-02", 7), ("b", "2024-03-01", 1)],
    )
    assert values(fill_missing_days(counts_df, ["feed"], "day")) == [
        ("a", "2024-01-31", 5),
        ("a", "2024-02-01", 0),
        ("a", "2024-02-02", 7),
        ("b", "2024-03-01", 1),
    ]


def test_weekly_sums_keep_empty_weeks_and_drop_out_of_range_days(spark):
    visits_df = make_df(
        spark,
        "day date, visits int",
        [("2024-01-03", 9), ("2024-01-10", 1), ("2024-01-24", None), (None, 9)],
    )
    sales_df = make_df(
        spark, "day date, sales int", [("2024-01-24", 2), ("2024-01-25", 9)]
    )
    weekly_df = sum_by_week(day("2024-01-04"), day("2024-01-18"), visits_df, sales_df)
    assert values(weekly_df) == [
        ("2024-01-04", 1, 0),
        ("2024-01-11", 0, 0),
        ("2024-01-18", 0, 2),
    ]


def test_report_diff_lists_changed_and_unmatched_values(spark):
    published_df = make_df(spark, "week int, a int, b int", [(1, 5, 6), (2, 0, 0)])
    recomputed_df = make_df(spark, "week int, a int, b int", [(1, 5, 8)])
    assert values(diff_reports(published_df, recomputed_df, ["week"])) == [
        (1, "b", 6, 8, 2),
        (2, "a", 0, None, None),
        (2, "b", 0, None, None),
    ]
