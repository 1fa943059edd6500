"""Product roadmap analysis: features mentioned in churn feedback and features released after an account churned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.dates import explode_range, month_number
from churnloom.functions.numeric import exact_sum, coalesce_zero, rounded
from churnloom.operators.attribution import (
    aggregate_by_account,
    usage_by_account,
    usage_by_subscription,
)
from churnloom.operators.departures import get_churned_accounts_by_reason
from churnloom.operators.joins import join_group_stats
from churnloom.sources.scratch import materialize

NO_REASON = "(none)"


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def _extract_ngrams(tokens_col: str, lengths: list[int]) -> Column:
    """Return the distinct n-grams of the given lengths as space-separated strings."""

    def build_ngrams(length: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(tokens_col) - length + 1)
        return F.transform(
            starts, lambda start: F.array_join(F.slice(tokens_col, start, length), " ")
        )

    valid_lengths = F.filter(
        F.lit(lengths).cast("array<int>"),
        lambda length: length.between(1, F.size(tokens_col)),
    )
    return F.array_distinct(F.flatten(F.transform(valid_lengths, build_ngrams)))


def find_feature_mentions(events: DataFrame, features: DataFrame) -> DataFrame:
    """Return one row per churn event and ``feature_name`` in its feedback, using case-insensitive phrase matching.

    Feedback is split into n-grams matching the name lengths, so one equi-join handles any number of features.
    """
    feature_names = (
        features.select("feature_name")
        .distinct()
        .withColumn("words", _tokenize("feature_name"))
    )
    feature_names = materialize(feature_names, "feature-names")
    lengths = feature_names.agg(F.collect_set(F.size("words"))).first()[0]
    ngrams = events.withColumn("words", _tokenize("feedback_text")).select(
        *events.drop("feedback_text").columns,
        F.explode(_extract_ngrams("words", lengths)).alias("phrase")
    )
    normalized_names = feature_names.select(
        F.array_join("words", " ").alias("phrase"), "feature_name"
    )
    return join_group_stats(ngrams, normalized_names, "phrase").drop("phrase")


def feedback_feature_gaps(
    events: DataFrame, usage: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Summarize feedback mentions per feature and churn reason: comments, accounts, prior users and total MRR.

    Expects standardized events, where missing feedback is still null. Null dates never count as prior usage.
    """
    first_uses = materialize(
        usage_by_subscription(usage, ["feature_name"], usage_date=F.min), "first-uses"
    )
    account_mentions = (
        find_feature_mentions(events, first_uses)
        .groupBy(
            "account_id",
            "feature_name",
            F.coalesce("reason_code", F.lit(NO_REASON)).alias("reason_code"),
        )
        .agg(F.count("*").alias("comments"), F.max("churn_date").alias("churn_date"))
    )
    revenue = subscriptions.groupBy("account_id").agg(
        exact_sum("mrr_amount").alias("mrr")
    )
    feedback_accounts = (
        events.dropna(subset="feedback_text").select("account_id").distinct()
    )
    account_first_uses = aggregate_by_account(
        first_uses,
        subscriptions.join(feedback_accounts, "account_id", "left_semi"),
        usage_date=F.min,
    )
    return (
        account_mentions.join(
            account_first_uses, ["account_id", "feature_name"], "left"
        )
        .join(revenue, "account_id", "left")
        .groupBy("feature_name", "reason_code")
        .agg(
            F.sum("comments").alias("comments"),
            F.count("*").alias("account_count"),
            F.count_if(F.col("usage_date") <= F.col("churn_date")).alias("prior_users"),
            rounded(exact_sum("mrr")).alias("total_mrr"),
        )
    )


def infer_feature_release_dates(usage: DataFrame) -> DataFrame:
    """Infer ``release_date`` as the first usage date after a feature's last beta usage. Omit features without one."""
    usage_date = F.col("usage_date")
    is_beta = F.col("is_beta_feature")
    dates_by_feature = (
        usage.filter(is_beta.isNotNull())
        .groupBy("feature_name")
        .agg(
            F.max(F.when(is_beta, usage_date)).alias("beta_end"),
            F.collect_set(usage_date).alias("days"),
        )
    )
    release_date = F.array_min(F.filter("days", lambda day: day > F.col("beta_end")))
    return dates_by_feature.select(
        "feature_name", release_date.alias("release_date")
    ).dropna()


def release_outreach(
    accounts: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame,
    events: DataFrame,
    reason: str = "features",
) -> DataFrame:
    """Pair each account that churned for ``reason`` with every feature released after its churn date.

    ``beta_days`` counts the days on which the account used that feature's beta, up to and including the churn date.
    """
    recipients = materialize(
        get_churned_accounts_by_reason(accounts, events, [reason]), "recipients"
    )
    # Explode each release from the earliest churn month through its release month to get an equi-join key.
    first_month = F.lit(
        recipients.agg(month_number(F.min("churn_date"))).first()[0]
    ).cast("int")
    releases = infer_feature_release_dates(usage).withColumn(
        "month", explode_range(first_month, month_number("release_date"))
    )
    recipients_by_month = recipients.withColumn("month", month_number("churn_date"))
    candidates = join_group_stats(
        recipients_by_month, materialize(releases, "releases"), "month"
    )

    recipient_subscriptions = subscriptions.join(recipients, "account_id", "left_semi")
    beta_usage = (
        usage_by_account(
            usage.filter("is_beta_feature"),
            recipient_subscriptions,
            ["feature_name", "usage_date"],
        )
        .groupBy("account_id", "feature_name")
        .agg(F.collect_list("usage_date").alias("days"))
    )
    beta_days = coalesce_zero(
        F.array_size(F.filter("days", lambda day: day <= F.col("churn_date")))
    ).cast("bigint")
    return (
        candidates.filter(F.col("release_date") > F.col("churn_date"))
        .join(beta_usage, ["account_id", "feature_name"], "left")
        .withColumn("beta_days", beta_days)
        .select(
            "account_id",
            "account_name",
            "churn_date",
            "feature_name",
            "release_date",
            "beta_days",
        )
    )
