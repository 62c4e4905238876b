"""Explicit schemas for all tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from tenantry.operators.versions import UpsertPolicy

Columns = Mapping[str, str]


def parse_columns(ddl: str) -> dict[str, str]:
    """Parse ``"name type, name type"`` into an ordered mapping of column names to types."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Landing schema for daily account snapshots. Timestamps are strings, and `license_type` is actually the seat count.
SNAPSHOT_COLUMNS = parse_columns(
    """snapshot_date date, data_collection_time string, sequence_id string, company_code string,
    company_name string, corporate_number string, signup_date string, signup_device string,
    contract_type string, contract_period string, pricing_plan string, license_type bigint,
    is_booking_date string, user_count bigint, vehicle_count bigint, is_trial_active boolean,
    has_app_login boolean, pc_first_login_date string, pc_last_login_date string,
    first_trip_date_start string, first_trip_date_arrival string, last_trip_date_start string,
    last_trip_date_arrival string, trip_count_today bigint, trip_count_recent_2w bigint,
    trip_count_this_month bigint, trip_count_total bigint, first_trip_distance bigint,
    first_5_trips_distance bigint, last_trip_day_distance bigint, total_distance bigint,
    has_auto_trip_enabled bigint, has_auto_trip_used bigint, is_churned bigint, has_sample_vehicle bigint,
    has_sample_department bigint, has_sample_position bigint"""
)
SNAPSHOT_TIME_COLUMNS = (
    "data_collection_time",
    "signup_date",
    "is_booking_date",
    "pc_first_login_date",
    "pc_last_login_date",
    "first_trip_date_start",
    "first_trip_date_arrival",
    "last_trip_date_start",
    "last_trip_date_arrival",
)
SNAPSHOT_DISTANCE_COLUMNS = (
    "first_trip_distance",
    "first_5_trips_distance",
    "last_trip_day_distance",
    "total_distance",
)
SNAPSHOT_FLAG_COLUMNS = (
    "has_auto_trip_enabled",
    "has_auto_trip_used",
    "is_churned",
    "has_sample_vehicle",
    "has_sample_department",
    "has_sample_position",
)


@dataclass(frozen=True, eq=False)
class SnapshotFeed:
    """Landing schema and load-time transformations for a feed with one row per account per day."""

    name: str
    columns: Columns
    renames: Mapping[str, str] = field(default_factory=dict)
    # SQL expressions for columns whose stored type differs from the landing type, excluding timestamps.
    conversions: Mapping[str, str] = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        """The name of the feed's target table."""
        return f"{self.name}_snapshots"


# All accounts, including their registration numbers.
FULL_FEED = SnapshotFeed(
    "full", SNAPSHOT_COLUMNS, renames={"license_type": "license_count"}
)
# Accounts up to 90 days old. This feed has a longer history than the full feed.
RECENT_FEED = SnapshotFeed(
    "recent",
    {
        name: data_type
        for name, data_type in SNAPSHOT_COLUMNS.items()
        if name != "corporate_number"
    },
    renames={
        "license_type": "license_count",
        "last_trip_day_distance": "last_trip_distance",
    },
    conversions={name: f"{name} != 0" for name in SNAPSHOT_FLAG_COLUMNS},
)
# Yearly files that predate the daily feeds, with distances as strings and flags as doubles.
LEGACY_FEED = SnapshotFeed(
    "legacy",
    {
        **RECENT_FEED.columns,
        **dict.fromkeys(SNAPSHOT_DISTANCE_COLUMNS, "string"),
        **dict.fromkeys(SNAPSHOT_FLAG_COLUMNS, "double"),
    },
    conversions={
        name: f"try_cast({name} AS bigint)" for name in SNAPSHOT_DISTANCE_COLUMNS
    }
    | {name: f"{name} = 1.0" for name in SNAPSHOT_FLAG_COLUMNS},
)
DAILY_FEEDS = (RECENT_FEED, FULL_FEED)

# Target schema for the yearly account detail files.
LEGACY_DETAIL_COLUMNS = parse_columns(
    """signup_date timestamp_ntz, sequence_id bigint, company_code string, pc_login_count_total bigint,
    first_payment_date timestamp_ntz, first_contract_period string, first_pricing_plan string,
    first_payment_method string, first_license_count double, first_user_count double,
    first_vehicle_count double, first_trip_distance double, first_trip_count double,
    first_has_auto_trip_enabled string, first_auto_trip_distance double, last_payment_date timestamp_ntz,
    last_contract_period string, last_pricing_plan string, last_payment_method string,
    last_license_count double, last_user_count double, last_vehicle_count double, last_trip_distance double,
    last_trip_count double, payment_count_total bigint, refund_count_total bigint,
    last_refund_date timestamp_ntz, is_booking_date timestamp_ntz, is_booking_cancel_date timestamp_ntz,
    admin_first_trip_date timestamp_ntz, admin_first_trip_distance double, admin_first_gps_trip_distance double,
    admin_first_nonzero_trip_date timestamp_ntz, admin_first_nonzero_trip_distance double,
    admin_first_nonzero_gps_trip_distance double, admin_last_trip_date timestamp_ntz,
    admin_last_trip_distance double, member_first_trip_date timestamp_ntz, member_first_trip_distance double,
    member_first_gps_trip_distance double, member_first_nonzero_trip_date timestamp_ntz,
    member_first_nonzero_trip_distance double, member_first_nonzero_gps_trip_distance double,
    member_last_trip_date timestamp_ntz, member_last_trip_distance double, admin_has_auto_trip_used boolean,
    admin_auto_trip_date timestamp_ntz, admin_auto_trip_distance double,
    admin_auto_nonzero_trip_date timestamp_ntz, admin_auto_nonzero_trip_distance double,
    member_has_auto_trip_used boolean, member_auto_trip_date timestamp_ntz, member_auto_trip_distance double,
    member_auto_nonzero_trip_date timestamp_ntz, member_auto_nonzero_trip_distance double,
    acquisition_channel string, acquisition_channel_clean string, channel_group string,
    days_since_signup bigint, signup_weekday string, signup_weekday_kr string, signup_hour bigint,
    signup_period string, signup_year_month string, is_paid_company bigint, days_to_first_payment double,
    contract_months bigint, pricing_tier bigint, days_to_refund double, admin_has_trip bigint,
    admin_has_real_trip bigint, member_has_trip bigint, member_has_real_trip bigint,
    trip_propagation_pattern string, has_booking bigint, has_booking_cancel bigint, booking_status string,
    first_payment_days double, first_payment_trip_distance double, first_payment_trip_count double,
    first_payment_user_count double, first_payment_vehicle_count double, first_payment_auto_enabled boolean,
    first_payment_has_auto_distance bigint, first_payment_daily_trip double, first_payment_team_size double,
    first_payment_has_trip_exp bigint, trip_activity_score bigint, days_to_first_admin_trip double,
    days_to_first_member_trip double, pc_login_per_day double, contract_period_days bigint,
    payment_per_year double, expected_payments double, payment_fulfillment_rate double"""
)


@dataclass(frozen=True, eq=False)
class ChangeTable:
    """An operational table ingested as daily changes. Only its declared columns may be extracted from the source."""

    name: str
    columns: Columns
    keep: UpsertPolicy = UpsertPolicy.NEWEST
    # Date or timestamp column used to partition a large event table by month.
    event_time: str | None = None
    # Timestamp column the source uses for change tracking.
    changed_at: str = "updated_at"
    # Lookup columns. Files are sorted by these first, then by the primary key.
    cluster_by: tuple[str, ...] = ()
    # Columns that default to null when missing from the source.
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key, which is the first declared column."""
        return next(iter(self.columns))


COMPANY = ChangeTable(
    "company",
    parse_columns(
        """company_seq bigint, company_code string, company_name string, company_number string,
        business_type string, plan_level bigint, enabled_state string, signup_date timestamp_ntz,
        last_login_at timestamp_ntz, join_path string, join_device string, coalition_company string,
        ga_client_id string, invite_sms_count bigint, setting_save_map_point string,
        setting_privacy_mode string, is_withdrawn boolean, email_domain string, address_region string,
        updated_at timestamp_ntz"""
    ),
)
PAY_STATE = ChangeTable(
    "company_pay_state",
    parse_columns(
        """pay_state_id bigint, company_seq bigint, is_auto_pay boolean, pay_method string,
        previous_pay_method string, pay_cycle string, contract_begin_date date, contract_end_date date,
        license_count bigint, is_trial_available boolean, is_trial_active boolean, trial_begin_date date,
        trial_end_date date, trial_cancel_date date, is_downgrade_exempt boolean, created_at timestamp_ntz,
        updated_at timestamp_ntz"""
    ),
)
PAY_STATE_HISTORY = ChangeTable(
    "company_pay_state_history", {"history_id": "bigint", **PAY_STATE.columns}
)
TRIAL_HISTORY = ChangeTable(
    "trial_history",
    parse_columns(
        """trial_id bigint, pay_state_id bigint, company_seq bigint, trial_begin_date date, trial_end_date date,
        license_count bigint, plan_level bigint, created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
    optional=("pay_state_id", "plan_level"),
)
USER = ChangeTable(
    "user",
    parse_columns(
        """user_id bigint, user_uid string, origin_user_uid string, company_seq bigint, department_seq bigint,
        role_seq bigint, enabled_state string, is_withdrawn boolean, email_domain string,
        last_login_at timestamp_ntz, last_login_date timestamp_ntz, created_at timestamp_ntz,
        updated_at timestamp_ntz"""
    ),
)
PURPOSE = ChangeTable(
    "purpose",
    parse_columns(
        """setup_id bigint, company_seq bigint, purpose_code string, purpose_type string, purpose_name string,
        is_default boolean, purpose_state string, is_general_business boolean, created_at timestamp_ntz,
        updated_at timestamp_ntz"""
    ),
)
DEPARTMENT = ChangeTable(
    "department",
    parse_columns(
        """setup_id bigint, company_seq bigint, parent_department_seq bigint, depth bigint,
        created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
)
TRIP = ChangeTable(
    "trip",
    parse_columns(
        """trip_id bigint, company_seq bigint, vehicle_seq bigint, user_uid string, department_seq bigint,
        trip_date date, start_time timestamp_ntz, stop_time timestamp_ntz, distance bigint, gps_distance bigint,
        connected_car_distance bigint, driving_time double, purpose_code string, is_auto_start boolean,
        driving_type string, is_admin_created boolean, approval_status string, is_deleted boolean,
        is_merge_parent boolean, merge_parent_seq bigint, is_overlap_parent boolean, overlap_state string,
        connected_car_save string, gps_faked bigint, oil_amount bigint, toll_amount bigint, etc_amount bigint,
        app_version string, created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
    event_time="trip_date",
    cluster_by=("company_seq", "trip_date"),
)
# Tombstones for trips hard-deleted in the source, which a query for changed rows would miss.
TRIP_DELETED = ChangeTable(
    "trip_deleted",
    parse_columns(
        "trip_id bigint, company_seq bigint, trip_date date, updated_at timestamp_ntz"
    ),
    keep=UpsertPolicy.LAST,
)
LOGIN_ADMIN = ChangeTable(
    "login_admin",
    parse_columns(
        """login_id bigint, company_seq bigint, admin_cid string, user_uid string, platform string,
        browser string, browser_version string, referer string, is_success boolean, error_message string,
        created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
    event_time="created_at",
)
LOGIN_APP = ChangeTable(
    "login_app",
    parse_columns(
        """login_id bigint, user_uid string, device_id string, os_type string, os_version string,
        app_version string, country string, app_language string, device_model string,
        created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
    keep=UpsertPolicy.FIRST,
    event_time="created_at",
    changed_at="created_at",
    optional=("updated_at",),
)
PAYMENT = ChangeTable(
    "payment",
    parse_columns(
        """payment_id bigint, company_seq bigint, contract_type string, state string, product_code string,
        license_count bigint, term_month bigint, contract_begin_date date, contract_end_date date,
        total_amount bigint, discount_amount bigint, amount bigint, discount bigint, refund_amount bigint,
        plan_level bigint, use_credit bigint, return_credit bigint, is_voucher boolean,
        is_admin_created boolean, is_deposit_confirmed boolean, created_at timestamp_ntz,
        updated_at timestamp_ntz"""
    ),
)
PAY_SCHEDULE = ChangeTable(
    "pay_schedule",
    parse_columns(
        """payment_id bigint, company_seq bigint, product_type string, amount bigint, plan_level bigint,
        license_count bigint, pay_cycle string, pay_date timestamp_ntz, status string, error_message string,
        created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
)
VEHICLE = ChangeTable(
    "vehicle",
    parse_columns(
        """vehicle_seq bigint, company_seq bigint, assigned_user_uid string, vehicle_group_seq bigint,
        model string, vehicle_type string, auth_scope string, oil_type_seq bigint, oil_mileage double,
        displacement bigint, total_distance bigint, use_count bigint, has_beacon boolean,
        has_monitoring boolean, monitoring_count bigint, save_point_type string, is_privacy boolean,
        buy_type string, buy_date date, insurance_begin_date date, insurance_end_date date,
        depreciation_type string, depreciation_date date, support_fund_cost bigint, regular_check_expiry date,
        enabled_state string, deleted_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"""
    ),
)

# Tables always included in the daily merge.
CORE_TABLES = (
    COMPANY,
    PAY_STATE,
    USER,
    PURPOSE,
    DEPARTMENT,
    TRIP,
    TRIP_DELETED,
    LOGIN_ADMIN,
    LOGIN_APP,
    PAYMENT,
    PAY_SCHEDULE,
)
# Also included in the daily merge when present in the landing zone.
HISTORY_TABLES = (PAY_STATE_HISTORY, TRIAL_HISTORY)
CHANGE_TABLES = {
    table.name: table for table in (*CORE_TABLES, *HISTORY_TABLES, VEHICLE)
}

Feed = SnapshotFeed | ChangeTable


def change_table(name: str) -> ChangeTable:
    """Return an operational table's definition, or raise ``ValueError`` if it is not declared."""
    if name not in CHANGE_TABLES:
        raise ValueError(
            f"Table {name!r} has no declared columns and types; declared are {sorted(CHANGE_TABLES)}"
        )
    return CHANGE_TABLES[name]


# Manually maintained reference tables and exports from other systems.
SIDE_TABLES = {
    "account_export": parse_columns(
        "line_no bigint, signup_date string, company_name string, company_code string, login_id string,"
        "signup_type string"
    ),
    "account_rulings": parse_columns(
        "line_no bigint, company_code string, prior_code string, verdict string, reason string,"
        "decided_on date, decided_by string"
    ),
    "payment_ledger": parse_columns(
        "line_no bigint, file_name string, pay_date string, pay_time string, status string, is_new string,"
        "pay_method string, amount string, company_name string, company_code string, vehicle_count string"
    ),
    "search_impressions": parse_columns(
        "data_date date, search_term string, url string, country string, device string, clicks bigint,"
        "impressions bigint, sum_position bigint"
    ),
}
