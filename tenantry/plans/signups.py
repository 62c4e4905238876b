"""Whether a signup is a new company, a returning one, or a duplicate account.

Both policies ask how a company's earlier accounts stood at the moment of a signup. Pairing each signup
with each earlier account would be quadratic in the company's size. Instead, what the accounts did and the
signups' questions are put on one timeline, where running aggregates answer every question in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tenantry.functions.columns import derive_columns, first_match, alias_columns
from tenantry.functions.dates import in_date_range, get_week_bounds, week_start
from tenantry.functions.referral import signup_route
from tenantry.operators.joins import (
    MEMBERS_PER_BLOCK,
    join_group_members,
    lookup_join,
    union_by_name,
)
from tenantry.operators.running import (
    Measure,
    count,
    max_measure,
    min_measure,
    with_group_totals,
)
from tenantry.operators.segmented import scan_segments
from tenantry.operators.sizing import get_shuffle_partitions
from tenantry.plans.accounts import with_plan
from tenantry.scratch import materialize
from tenantry.settings import Settings
from tenantry.sources.snapshots import daily

# The lines of the weekly report, and the signups that each one counts.
REPORT_ITEMS = {
    "new": "signup_class = 'new'",
    "new_pc": "signup_class = 'new' AND signup_type = 'pc'",
    "new_mobile": "signup_class = 'new' AND signup_type = 'mobile'",
    "new_aos": "signup_class = 'new' AND signup_type = 'aos'",
    "new_ios": "signup_class = 'new' AND signup_type = 'ios'",
    "new_unknown": "signup_class = 'new' AND coalesce(signup_type, 'unknown') = 'unknown'",
    "new_web": "signup_class = 'new' AND signup_type IN ('pc', 'mobile')",
    "new_app": "signup_class = 'new' AND signup_type IN ('aos', 'ios')",
    "returning": "signup_class = 'returning'",
    "duplicate": "signup_class = 'duplicate'",
}
# The columns of an account that the usage policy reads, and the two times per company that decide a class.
USAGE_COLUMNS = ("company_code", "company_key", "signup_date", "first_trip_date_start")
_COMPANY_FIRST_MEASURES = {
    "first_signup": min_measure("moment"),
    "first_driving": min_measure("driving_since"),
}
# What can change in an account's own snapshot row and so move it in a report, in order of weight.
_DIRECT_CAUSES = {
    "is_test": "test_changed",
    "signup_date": "signup_changed",
    "company_key": "key_changed",
}


def classify_by_usage(
    accounts: DataFrame, key_corrections: DataFrame | None = None
) -> DataFrame:
    """The usage policy: a later account of a company is returning if an earlier one had already driven.

    ``key_corrections`` gives accounts, by ``company_code``, a ``company_key`` that a person has chosen.
    """
    if key_corrections is not None:
        corrected = key_corrections.selectExpr(
            "company_code", "company_key AS _corrected"
        )
        accounts = accounts.join(corrected, "company_code", "left")
        accounts = derive_columns(
            accounts, company_key="coalesce(_corrected, company_key)"
        )
    timeline = derive_columns(
        _prepare_company_accounts(accounts), is_fact="explode(array(false, true))"
    )
    counted = _aggregate_prior_events(
        timeline,
        ["company"],
        {"prior_accounts": count("is_fact")},
        _COMPANY_FIRST_MEASURES,
    )
    return counted.select(
        "company_code",
        "company_key",
        *alias_columns(signup_date="moment"),
        "prior_accounts",
        _usage_class(),
    )


def usage_classes(accounts: DataFrame) -> DataFrame:
    """Just the classes of ``classify_by_usage``, which take one aggregation and no sort. The rows are read twice."""
    members = with_group_totals(
        _prepare_company_accounts(accounts), "company", **_COMPANY_FIRST_MEASURES
    )
    return members.select(
        "company_code", *alias_columns(signup_date="moment"), _usage_class()
    )


def filter_eligible_signups(accounts: DataFrame) -> DataFrame:
    """The accounts that the usage policy classes."""
    return accounts.where("NOT is_test AND signup_date IS NOT NULL")


def restatement_causes(
    published: DataFrame, recomputed: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """The accounts whose week or class among a period's signups differs between two snapshots, and the ``cause``.

    Each snapshot has all of its accounts, tests too. If an account's own row explains nothing, the cause is
    ``priors_changed``: only the other accounts of its company can have moved it.
    """

    def side(accounts: DataFrame, name: str) -> DataFrame:
        listed = usage_classes(filter_eligible_signups(accounts)).where(
            in_date_range("signup_date", first_day, last_day)
        )
        placed = listed.select(
            "company_code", "signup_class", week_start("signup_date").alias("week")
        )
        state = struct("week", "signup_class", *_DIRECT_CAUSES).alias(name)
        return accounts.join(placed, "company_code", "left").select(
            "company_code", state
        )

    both = side(published, "old").join(side(recomputed, "new"), "company_code", "full")
    causes = [("new IS NULL", "removed"), ("old IS NULL", "appeared")]
    causes += [
        (f"NOT old.{column} <=> new.{column}", cause)
        for column, cause in _DIRECT_CAUSES.items()
    ]
    return both.where(
        "NOT (old.week <=> new.week AND old.signup_class <=> new.signup_class)"
    ).select(
        "company_code",
        *alias_columns(
            published_week="old.week",
            published_class="old.signup_class",
            recomputed_week="new.week",
            recomputed_class="new.signup_class",
            cause=first_match(causes, "priors_changed"),
        ),
    )


def _prepare_company_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts by ``company``, where one without a key stands alone, with when they signed up and began to drive."""
    return accounts.selectExpr(
        "company_code",
        "company_key",
        "struct(company_key, if(company_key IS NULL, company_code, NULL)) AS company",
        "signup_date AS moment",
        "if(first_trip_date_start IS NULL, NULL, greatest(signup_date, first_trip_date_start)) AS driving_since",
    )


def _usage_class() -> Column:
    rules = [("moment = first_signup", "new"), ("first_driving < moment", "returning")]
    return first_match(rules, "duplicate").alias("signup_class")


def classify_signups(
    companies: DataFrame,
    deliveries: DataFrame,
    first_day: date,
    last_day: date,
    settings: Settings,
) -> DataFrame:
    """The current policy, for the signups of a period; earlier accounts count however old they are.

    A later account of a company is a duplicate if, on the day before it, an earlier one was paying or had
    been active within the returning gap. Otherwise the company is returning.
    """
    questions = companies.where(
        in_date_range("signup_date", first_day, last_day)
    ).select(
        "company_id",
        "company_code",
        "vehicle_count",
        *alias_columns(
            state_date=_state_date(settings), moment="signup_date", is_fact="false"
        ),
    )
    # Keeping only times after an account's own signup means that any fact before a question belongs to an
    # earlier account. The dropped ones could never have been its last activity.
    facts = (
        prior_states(companies, deliveries, first_day, last_day, settings)
        .selectExpr(
            "*",
            "posexplode(array(signup_date, last_trip_date_start, pc_last_login_date)) AS (kind, moment)",
        )
        .where("kind = 0 OR moment > signup_date")
        .selectExpr(
            "company_id",
            "company_code",
            "state_date",
            "moment",
            "is_paid",
            "kind = 0 AS is_signup",
        )
        .withColumn("is_fact", lit(True))
    )
    measures = {
        "prior_accounts": count("is_signup"),
        "any_prior_paid": max_measure("is_paid IS TRUE"),
        "last_active": max_measure("if(is_fact, moment, NULL)"),
    }
    signups = _aggregate_prior_events(
        union_by_name(questions, facts), ["company_id", "state_date"], measures
    ).selectExpr(
        "company_code",
        "moment AS signup_date",
        "coalesce(vehicle_count, 0) AS vehicles",
        "prior_accounts",
        "any_prior_paid",
        "datediff(moment, last_active) AS min_gap_days",
    )
    still_in_use = f"any_prior_paid OR min_gap_days < {settings.returning_gap_days}"
    rules = [("prior_accounts = 0", "new"), (still_in_use, "duplicate")]
    return derive_columns(signups, signup_class=first_match(rules, "returning"))


def new_signups(companies: DataFrame) -> DataFrame:
    """The accounts that ``classify`` calls new. Telling them needs no history: they are a company's first."""
    return companies.where("signup_date = first_signup")


def prior_account_detail(
    companies: DataFrame,
    deliveries: DataFrame,
    first_day: date,
    last_day: date,
    settings: Settings,
) -> DataFrame:
    """The evidence behind ``classify``: one line per repeat signup of the period and earlier account."""
    signups = _filter_repeat_signups(companies, first_day, last_day).select(
        "company_id",
        "account_count",
        "company_code",
        "signup_date",
        _state_date(settings).alias("state_date"),
    )
    priors = prior_states(
        companies, deliveries, first_day, last_day, settings
    ).withColumnsRenamed(
        {"company_code": "prior_code", "signup_date": "prior_signup_date"}
    )
    # Pairing comes last, so the pairs themselves are never shuffled.
    pairs = join_group_members(
        signups,
        priors,
        ["company_id", "state_date"],
        member="prior_code",
        size="account_count",
    )
    last_active = (
        "greatest(prior_signup_date, if(last_trip_date_start < signup_date, last_trip_date_start, NULL),"
        " if(pc_last_login_date < signup_date, pc_last_login_date, NULL))"
    )
    return pairs.where("prior_signup_date < signup_date").select(
        "company_code",
        "prior_code",
        "prior_signup_date",
        "state_date",
        *alias_columns(
            was_paid="is_paid IS TRUE",
            prior_trips="coalesce(trip_count_total, 0)",
            gap_days=f"datediff(signup_date, {last_active})",
        ),
    )


def repeat_signups(
    companies: DataFrame, classified: DataFrame, week: date
) -> DataFrame:
    """The week's returning and duplicate signups with their prior accounts, each account listed once.

    Read by ``company_id`` and ``signup_date``, a signup's prior accounts are its company's lines above it.
    Those that are no repeat signup of the week themselves have the ``role`` ``prior``.
    """
    repeats = classified.where("signup_class != 'new'").where(
        in_date_range("signup_date", *get_week_bounds(week))
    )
    shown = [
        "company_id",
        "company_code",
        "company_name",
        "signup_date",
        "plan_detail",
        "trip_count_total",
    ]
    linked = companies.where("account_count > 1").select(*shown)
    accounts = linked.join(repeats.drop("signup_date"), "company_code", "left")
    last_repeat = max_measure("if(signup_class IS NULL, NULL, signup_date)")
    return (
        with_group_totals(accounts, "company_id", last_repeat=last_repeat)
        .where("signup_class IS NOT NULL OR signup_date < last_repeat")
        .selectExpr(
            *shown,
            "coalesce(signup_class, 'prior') AS role",
            "any_prior_paid",
            "min_gap_days",
        )
    )


def signup_trend(classified: DataFrame, weeks_from: date) -> DataFrame:
    """Accounts of each class per month over all years, and per week from ``weeks_from``."""
    month = struct(
        *alias_columns(grain="'month'", period_start="trunc(signup_date, 'month')")
    )
    recent_week = when(col("signup_date") >= weeks_from, week_start("signup_date"))
    week = struct(*alias_columns(grain="'week'", period_start=recent_week))
    return (
        classified.select("signup_class", inline(array(month, week)))
        .where("period_start IS NOT NULL")
        .groupBy("grain", "period_start")
        .agg(
            *alias_columns(
                accounts="count(*)",
                new_companies="count_if(signup_class = 'new')",
                returning_accounts="count_if(signup_class = 'returning')",
                duplicate_accounts="count_if(signup_class = 'duplicate')",
            )
        )
    )


def week_over_week(classified: DataFrame, logins: DataFrame, week: date) -> DataFrame:
    """Each line of the weekly report for the week named by its Thursday, the week before, and the change."""
    typed = derive_columns(
        classified.join(
            logins.select("company_code", "signup_type"), "company_code", "left"
        ),
        this_week=in_date_range("signup_date", *get_week_bounds(week)),
        last_week=in_date_range(
            "signup_date", *get_week_bounds(week - timedelta(weeks=1))
        ),
    )
    lines = [
        struct(
            *alias_columns(line=lit(line), item=lit(item)),
            *alias_columns(
                this_week=f"count_if(this_week AND {rule})",
                last_week=f"count_if(last_week AND {rule})",
            ),
        )
        for line, (item, rule) in enumerate(REPORT_ITEMS.items(), start=1)
    ]
    counts = typed.agg(array(*lines).alias("lines")).select(inline("lines"))
    return derive_columns(counts, difference="this_week - last_week")


def signup_list(
    accounts: DataFrame, companies: DataFrame, classified: DataFrame, week: date
) -> DataFrame:
    """Every signup of the week in order, test accounts too, with its class and its company's earlier codes."""
    signups = materialize(
        accounts.where(in_date_range("signup_date", *get_week_bounds(week)))
        .join(companies.select("company_code", "company_id"), "company_code", "left")
        .join(
            classified.select("company_code", "signup_class", "prior_accounts"),
            "company_code",
            "left",
        )
    )
    by_week = derive_columns(signups, week=week_start("signup_date"))
    numbered = scan_segments(
        by_week, ["week"], ["signup_date", "company_code"], {"list_position": count()}
    )
    return numbered.join(
        _prior_codes(signups, companies), "company_code", "left"
    ).select(
        "list_position",
        "company_code",
        "company_name",
        "signup_date",
        *alias_columns(
            signup_class="if(is_test, 'test', signup_class)",
            prior_codes="coalesce(prior_codes, '')",
            vehicles="coalesce(vehicle_count, 0)",
            plan_detail="plan_detail",
            signup_route=signup_route("signup_device"),
        ),
    )


def _prior_codes(signups: DataFrame, companies: DataFrame) -> DataFrame:
    """The codes of each repeat signup's earlier accounts as one text, newest first.

    A company's codes are gathered in ordered blocks of bounded size. Each signup takes the blocks before it,
    and they meet only in the task that writes that signup's line.
    """
    repeats = signups.where("prior_accounts > 0")
    size = MEMBERS_PER_BLOCK
    codes = companies.select("company_id", "company_code", "signup_date")
    members = lookup_join(
        codes, repeats.select("company_id").distinct(), ["company_id"], "left_semi"
    )
    blocks = (
        scan_segments(
            members, ["company_id"], ["signup_date", "company_code"], {"place": count()}
        )
        .groupBy("company_id", expr(f"(place - 1) div {size} AS block"))
        .agg(
            *alias_columns(
                codes="sort_array(collect_list(struct(place, company_code))).company_code"
            )
        )
    )
    asking = derive_columns(
        repeats, block=f"explode(sequence(0, (prior_accounts - 1) div {size}))"
    )
    tasks = get_shuffle_partitions(signups)
    cell = ["company_id", "block"]
    piece = f"concat_ws(' ', reverse(slice(codes, 1, least(prior_accounts - block * {size}, {size}))))"
    pieces = derive_columns(
        asking.repartition(tasks, *cell).join(blocks.repartition(tasks, *cell), cell),
        piece=piece,
    )
    in_order = "sort_array(collect_list(struct(block, piece)), false).piece"
    by_signup = pieces.repartition(tasks, "company_code").groupBy("company_code")
    return by_signup.agg(*alias_columns(prior_codes=f"concat_ws(' ', {in_order})"))


def _aggregate_prior_events(
    timeline: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    totals: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """The timeline's questions, each with the measures over the facts strictly before its ``moment``."""
    return scan_segments(
        timeline, keys, ["moment", "is_fact", "company_code"], measures, totals
    ).where("NOT is_fact")


def _state_date(settings: Settings) -> Column:
    """The day before the signup; for older signups, the feed's first day may have to stand in."""
    day_before = date_sub("signup_date", 1)
    return (
        greatest(day_before, lit(settings.full_feed_start))
        if settings.substitute_early_states
        else day_before
    )


def _filter_repeat_signups(
    companies: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """The signups of a period that are not their company's first."""
    return companies.where("signup_date > first_signup").where(
        in_date_range("signup_date", first_day, last_day)
    )


def prior_states(
    companies: DataFrame,
    deliveries: DataFrame,
    first_day: date,
    last_day: date,
    settings: Settings,
) -> DataFrame:
    """All accounts of a company on each ``state_date`` that one of its signups asks for, and how they stood.

    An account without a row on that day has nulls. The rows wanted are a sliver of the feed, so they are cut
    out before anything else is done with them.
    """
    key = ["company_code", "snapshot_date"]
    repeats = _filter_repeat_signups(companies, first_day, last_day)
    asked = repeats.select(
        "company_id", "account_count", _state_date(settings).alias("snapshot_date")
    ).distinct()
    accounts = companies.select(
        "company_id", "account_count", "company_code", "signup_date"
    )
    wanted = join_group_members(
        asked, accounts, ["company_id"], member="company_code", size="account_count"
    )
    first, last = (
        max(day - timedelta(days=1), settings.full_feed_start)
        for day in (first_day, last_day)
    )
    found = deliveries.where(in_date_range("snapshot_date", first, last)).join(
        wanted, key, "left_semi"
    )
    states = with_plan(daily(found)).select(
        *key,
        "plan_detail",
        "is_paid",
        "trip_count_total",
        "last_trip_date_start",
        "pc_last_login_date",
    )
    return wanted.join(states, key, "left").withColumnRenamed(
        "snapshot_date", "state_date"
    )
