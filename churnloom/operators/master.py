"""The master table: one row per account with its rollups and segments.

Each build step adds a group of columns. Reports can request only the groups they need, which avoids
scanning the other source tables.
"""

from collections.abc import Mapping
from datetime import date
from enum import Flag, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnloom.functions.billing import high_risk, lifetime_value
from churnloom.functions.bins import engagement_tier, tenure_group
from churnloom.functions.dates import month_label, quarter_label
from churnloom.functions.numeric import rounded
from churnloom.operators import cleaning, rollups
from churnloom.operators.ordering import quantile_tier, with_row_number
from churnloom.schemas import MASTER_ACCOUNTS
from churnloom.session import run_concurrently

REVENUE_TIERS = ("Low", "Medium", "High", "Very High")

# Cohort label for accounts whose signup date is missing or unparseable.
UNDATED = "NaT"

# These columns default to 0 for accounts without usage or tickets. Other rollup columns stay null.
ZERO_FILL_COLUMNS = (
    "total_usage_events",
    "unique_features_used",
    "engagement_score",
    "total_tickets",
    "total_errors",
)


class ColumnGroup(Flag):
    """Groups of master table columns that each require a separate scan or sort.

    ``BILLING`` (account and subscription columns) is always included. ``ENGAGEMENT`` covers the score, its
    inputs, its tier and the risk flag; ``USAGE`` covers those plus the rest of the usage rollup.
    """

    BILLING = 0
    REVENUE_TIER = auto()
    ENGAGEMENT = auto()
    USAGE = auto()
    SUPPORT = auto()
    ALL = REVENUE_TIER | ENGAGEMENT | USAGE | SUPPORT

    @property
    def sources(self) -> list[str]:
        """Names of the raw tables required to build these column groups."""
        consumers = {
            "feature_usage": ColumnGroup.ENGAGEMENT | ColumnGroup.USAGE,
            "support_tickets": ColumnGroup.SUPPORT,
        }
        return [
            "accounts",
            "subscriptions",
            *[table for table, groups in consumers.items() if self & groups],
        ]


def with_rollup(accounts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left-join a one-row-per-account rollup, keeping all accounts and dropping unmatched rollup rows."""
    zero_fill_cols = [name for name in ZERO_FILL_COLUMNS if name in rollup.columns]
    return accounts.join(rollup, "account_id", "left").fillna(0, zero_fill_cols)


def with_signup_periods(accounts: DataFrame) -> DataFrame:
    """Add the month, year and quarter of signup."""
    return accounts.withColumns(
        {
            "signup_month": F.coalesce(month_label("signup_date"), F.lit(UNDATED)),
            "signup_year": F.year("signup_date"),
            "signup_quarter": F.coalesce(quarter_label("signup_date"), F.lit(UNDATED)),
        }
    )


def with_billing(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add the subscription rollup, the tenure group and the lifetime value.

    ``is_trial_x`` flags accounts currently on a trial; ``is_trial_y`` flags those with any trial subscription.
    """
    billing_df = with_rollup(
        accounts.withColumnRenamed("is_trial", "is_trial_x"),
        rollups.aggregate_subscriptions(subscriptions).withColumnRenamed(
            "is_trial", "is_trial_y"
        ),
    )
    return billing_df.withColumns(
        {
            "TenureGroup": tenure_group(F.col("max_tenure_months")),
            "CLV": lifetime_value(F.col("avg_tenure_months"), F.col("avg_mrr")),
        }
    )


def with_revenue_tier(billing_df: DataFrame) -> DataFrame:
    """Add ``mrr_rank`` and its quartile ``RevenueTier``, ordering by total MRR rounded to cents, then account ID."""
    rounded_df = billing_df.withColumn("ranked_mrr", rounded(F.col("total_mrr")))
    ranked_df, ranked_count = with_row_number(
        rounded_df, "ranked_mrr", "account_id", "mrr_rank"
    )
    tier = quantile_tier(F.col("mrr_rank"), ranked_count, REVENUE_TIERS)
    return ranked_df.drop("ranked_mrr").withColumn("RevenueTier", tier)


def with_engagement(billing_df: DataFrame, scored_usage: DataFrame) -> DataFrame:
    """Add a usage rollup, the engagement tier and the high-risk flag."""
    return with_rollup(billing_df, scored_usage).withColumns(
        {
            "EngagementTier": engagement_tier(F.col("engagement_score")),
            "HighRisk": high_risk(),
        }
    )


def _assemble_master(
    billing_df: DataFrame, scored_usage: DataFrame | None, support: DataFrame | None
) -> DataFrame:
    master = with_signup_periods(billing_df)
    if scored_usage is not None:
        master = with_engagement(master, scored_usage)
    if support is not None:
        master = with_rollup(master, support)
    return master.select(
        [name for name in MASTER_ACCOUNTS.names if name in master.columns]
    )


def master_accounts(
    accounts: DataFrame, subscriptions: DataFrame, usage: DataFrame, support: DataFrame
) -> DataFrame:
    """Build all 45 columns from labelled accounts, cleaned subscriptions, per-subscription usage and ticket rollups."""
    tasks = [
        lambda: with_revenue_tier(with_billing(accounts, subscriptions)),
        lambda: rollups.with_engagement_score(
            rollups.usage_totals(usage, subscriptions)
        ),
    ]
    return _assemble_master(*run_concurrently(accounts.sparkSession, tasks), support)


def build_master_from_raw(
    raw: Mapping[str, DataFrame], as_of: date, groups: ColumnGroup = ColumnGroup.ALL
) -> DataFrame:
    """Build the requested column groups of the master table directly from the raw tables in ``groups.sources``."""
    subscriptions = cleaning.clean_subscriptions(raw["subscriptions"], as_of)

    def build_billing() -> DataFrame:
        billing_df = with_billing(
            cleaning.account_churn_status(raw["accounts"]), subscriptions
        )
        return (
            with_revenue_tier(billing_df)
            if ColumnGroup.REVENUE_TIER in groups
            else billing_df
        )

    def build_usage() -> DataFrame | None:
        if ColumnGroup.USAGE in groups:
            return rollups.usage_rollup(
                cleaning.clean_feature_usage(raw["feature_usage"]), subscriptions
            )
        if ColumnGroup.ENGAGEMENT in groups:
            return rollups.aggregate_engagement(
                cleaning.standardize(raw["feature_usage"]), subscriptions
            )
        return None

    def build_support() -> DataFrame | None:
        if ColumnGroup.SUPPORT in groups:
            return rollups.aggregate_tickets(
                cleaning.clean_support_tickets(raw["support_tickets"])
            )
        return None

    return _assemble_master(
        *run_concurrently(
            subscriptions.sparkSession, [build_billing, build_usage, build_support]
        )
    )


def filter_by_churn_status(master: DataFrame, churned: bool) -> DataFrame:
    """Return either churned or retained accounts. Accounts with a null label are always excluded."""
    return master.filter(F.col("is_churned") == churned)
