"""Schemas for the raw input tables and the intermediate tables passed between jobs."""

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns. Columns already in ``base`` are retyped in place; others are appended."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in (base_types | columns).items()
        ]
    )


# Raw tables. Dates arrive as strings and may be malformed. The first column is the table's ID.

ACCOUNTS = build_schema(
    account_id=TEXT,
    account_name=TEXT,
    industry=TEXT,
    country=TEXT,
    signup_date=TEXT,
    referral_source=TEXT,
    plan_tier=TEXT,
    seats=LONG,
    is_trial=BOOLEAN,
    churn_flag=BOOLEAN,
)
SUBSCRIPTIONS = build_schema(
    subscription_id=TEXT,
    account_id=TEXT,
    start_date=TEXT,
    end_date=TEXT,
    plan_tier=TEXT,
    seats=LONG,
    mrr_amount=DOUBLE,
    arr_amount=DOUBLE,
    is_trial=BOOLEAN,
    upgrade_flag=BOOLEAN,
    downgrade_flag=BOOLEAN,
    churn_flag=BOOLEAN,
    billing_frequency=TEXT,
    auto_renew_flag=BOOLEAN,
)
FEATURE_USAGE = build_schema(
    usage_id=TEXT,
    subscription_id=TEXT,
    usage_date=TEXT,
    feature_name=TEXT,
    usage_count=LONG,
    usage_duration_secs=LONG,
    error_count=LONG,
    is_beta_feature=BOOLEAN,
)
SUPPORT_TICKETS = build_schema(
    ticket_id=TEXT,
    account_id=TEXT,
    submitted_at=TEXT,
    closed_at=TEXT,
    resolution_time_hours=DOUBLE,
    priority=TEXT,
    first_response_time_minutes=LONG,
    satisfaction_score=DOUBLE,
    escalation_flag=BOOLEAN,
)
CHURN_EVENTS = build_schema(
    churn_event_id=TEXT,
    account_id=TEXT,
    churn_date=TEXT,
    reason_code=TEXT,
    refund_amount_usd=DOUBLE,
    preceding_upgrade_flag=BOOLEAN,
    preceding_downgrade_flag=BOOLEAN,
    is_reactivation=BOOLEAN,
    feedback_text=TEXT,
)

SOURCE_TABLES = {
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "feature_usage": FEATURE_USAGE,
    "support_tickets": SUPPORT_TICKETS,
    "churn_events": CHURN_EVENTS,
}

# A CDC record has these metadata columns, followed by the full after-image of the raw row.
CDC_METADATA = build_schema(update_id=LONG, changed_at=TIMESTAMP, is_deleted=BOOLEAN)

RAW_TABLES = SOURCE_TABLES | {
    "account_updates": StructType([*CDC_METADATA, *ACCOUNTS]),
    "subscription_updates": StructType([*CDC_METADATA, *SUBSCRIPTIONS]),
    "export_records": build_schema(
        record_id=LONG, source_table=TEXT, file_name=TEXT, csv_text=TEXT
    ),
}


class ForeignKey(NamedTuple):
    """A reference from ``child`` to ``parent`` through a column with the same name in both tables."""

    child: str
    parent: str
    column: str


FOREIGN_KEYS = (
    ForeignKey("subscriptions", "accounts", "account_id"),
    ForeignKey("feature_usage", "subscriptions", "subscription_id"),
    ForeignKey("support_tickets", "accounts", "account_id"),
    ForeignKey("churn_events", "accounts", "account_id"),
)

# Allowed values from the data dictionary, in normalized form. Plans are in ascending price order.
PAID_PLANS = ("Basic", "Pro", "Enterprise")
BILLING_FREQUENCIES = ("monthly", "annual")
PRIORITIES = ("low", "medium", "high", "urgent")
KNOWN_REASONS = ("features", "budget", "support", "competitor", "pricing")
SATISFACTION_RANGE = (1.0, 5.0)

# Stored tables.

_ACCOUNT_DETAILS = build_schema(StructType(ACCOUNTS.fields[:-2]), signup_date=DATE)

CLEANED_TABLES = {
    "accounts_clean": build_schema(ACCOUNTS, signup_date=DATE),
    "subscriptions_clean": build_schema(
        SUBSCRIPTIONS, start_date=DATE, end_date=DATE, tenure_months=DOUBLE
    ),
    "feature_usage_clean": build_schema(
        FEATURE_USAGE, usage_date=DATE, error_count=DOUBLE
    ),
    "support_tickets_clean": build_schema(
        SUPPORT_TICKETS,
        submitted_at=TIMESTAMP,
        closed_at=TIMESTAMP,
        satisfaction_score_filled=DOUBLE,
        satisfaction_missing_flag=INT,
    ),
    "churn_events_clean": build_schema(CHURN_EVENTS, churn_date=DATE),
    "account_churn_status": build_schema(
        _ACCOUNT_DETAILS, is_trial=BOOLEAN, is_churned=BOOLEAN
    ),
}

SUBSCRIPTION_CHANGES = build_schema(
    RAW_TABLES["subscription_updates"], start_date=DATE, end_date=DATE
)

MASTER_ACCOUNTS = build_schema(
    _ACCOUNT_DETAILS,
    is_trial_x=BOOLEAN,
    is_churned=BOOLEAN,
    total_subscriptions=LONG,
    churned_subscriptions=LONG,
    total_mrr=DOUBLE,
    avg_mrr=DOUBLE,
    total_arr=DOUBLE,
    max_tenure_months=DOUBLE,
    avg_tenure_months=DOUBLE,
    has_upgraded=BOOLEAN,
    has_downgraded=BOOLEAN,
    is_trial_y=BOOLEAN,
    auto_renew_count=LONG,
    sub_churn_rate=DOUBLE,
    total_usage_events=LONG,
    total_usage_count=LONG,
    total_usage_duration=LONG,
    avg_usage_duration=DOUBLE,
    total_errors=DOUBLE,
    unique_features_used=LONG,
    beta_feature_usage=LONG,
    engagement_score=DOUBLE,
    total_tickets=LONG,
    escalated_tickets=LONG,
    avg_resolution_hours=DOUBLE,
    avg_first_response_mins=DOUBLE,
    avg_satisfaction=DOUBLE,
    urgent_tickets=LONG,
    escalation_rate=DOUBLE,
    TenureGroup=TEXT,
    signup_month=TEXT,
    signup_year=INT,
    signup_quarter=TEXT,
    RevenueTier=TEXT,
    EngagementTier=TEXT,
    CLV=DOUBLE,
    HighRisk=INT,
)

_CHURN_RATES = {"Retained": LONG, "ChurnRate_pct": DOUBLE, "RetentionRate_pct": DOUBLE}

CHURN_REPORTS = {
    "core_metrics": build_schema(Metric=TEXT, Value=DOUBLE),
    "segment_summary": build_schema(
        SegmentValue=TEXT,
        Churned=LONG,
        Total=LONG,
        **_CHURN_RATES,
        AvgMRR=DOUBLE,
        AvgCLV=DOUBLE,
        SegmentType=TEXT,
    ),
    "engagement_comparison": build_schema(Metric=TEXT, Retained=DOUBLE, Churned=DOUBLE),
    "churn_reason_summary": build_schema(
        reason_code=TEXT,
        Events=LONG,
        AvgRefund=DOUBLE,
        TotalRefund=DOUBLE,
        Reactivations=LONG,
        PrecededByUpgrade=LONG,
        PrecededByDowngrade=LONG,
    ),
}

COHORT_REPORTS = {
    "cohort_retention": build_schema(
        signup_month=TEXT,
        TotalAccounts=LONG,
        Churned=LONG,
        AvgTenure=DOUBLE,
        AvgMRR=DOUBLE,
        TotalMRR=DOUBLE,
        AvgCLV=DOUBLE,
        AvgEngagement=DOUBLE,
        **_CHURN_RATES,
        MRRLost=DOUBLE,
    ),
    "cohort_by_quarter": build_schema(
        signup_quarter=TEXT,
        TotalAccounts=LONG,
        Churned=LONG,
        AvgTenure=DOUBLE,
        TotalMRR=DOUBLE,
        AvgCLV=DOUBLE,
        **_CHURN_RATES,
    ),
    "churn_heatmap": build_schema(
        plan_tier=TEXT, TenureGroup=TEXT, Churned=LONG, Total=LONG, ChurnRate_pct=DOUBLE
    ),
}

STORED_TABLES = (
    CLEANED_TABLES
    | {"master_accounts": MASTER_ACCOUNTS}
    | CHURN_REPORTS
    | COHORT_REPORTS
)
