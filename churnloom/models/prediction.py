"""Churn prediction for paying accounts, with an explanation for each prediction.

The model is trained on account snapshots from one horizon before the cutoff, labeled with outcomes up to the
cutoff. It then scores snapshots as of the cutoff itself. To prevent leakage, neither step uses later data or
the churn flags, which reflect the export date.
"""

import calendar
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.billing import is_paying_on
from churnloom.functions.numeric import exact_sum, coalesce_zero, sum_or_zero
from churnloom.models.logistic import INTERCEPT, fit_logistic, sigmoid
from churnloom.schemas import SATISFACTION_RANGE
from churnloom.sources.scratch import materialize

HORIZON_MONTHS = 6

# On standardized predictors this is a prior stddev of about 0.15 per coefficient, which stabilizes small samples.
_PENALTY = 50.0
_CHANNELS = ("organic", "ads", "event", "partner")
_EXPLANATION_COLUMNS = (
    "factor",
    "description",
    "account_value",
    "typical_value",
    "odds_ratio",
)


class Predictor(NamedTuple):
    """Predictor metadata. Long-tailed predictors are log-transformed."""

    description: str
    has_long_tail: bool = False


PREDICTORS = {
    "paying_subscriptions": Predictor("subscriptions now paying", True),
    "all_subscriptions": Predictor("subscriptions ever started", True),
    "mrr": Predictor("monthly recurring revenue", True),
    "auto_renew_share": Predictor("share of subscriptions that renew by themselves"),
    "annual_share": Predictor("share of paying subscriptions billed yearly"),
    "ended_share": Predictor("share of subscriptions that have ended"),
    "upgrade_share": Predictor("share of subscriptions that began with an upgrade"),
    "downgrade_share": Predictor("share of subscriptions that began with a downgrade"),
    "days_as_customer": Predictor("days since the first subscription began", True),
    "days_since_change": Predictor("days since the latest subscription began", True),
    "recent_usage": Predictor("usage events in the last 30 days", True),
    "idle_days": Predictor("days since the product was last used", True),
    "recent_tickets": Predictor("tickets in the last 90 days", True),
    "pressing_share": Predictor("share of tickets with high or urgent priority"),
    "escalation_share": Predictor("share of closed tickets that were escalated"),
    "satisfaction": Predictor("mean satisfaction with closed tickets"),
    "earlier_cancellations": Predictor(
        "days on which the account cancelled something", True
    ),
    **{
        f"via_{channel}": Predictor(f"came through the {channel} channel")
        for channel in _CHANNELS
    },
}


def months_before(period_end: date, months: int) -> date:
    """Shift a period's end date back by ``months`` months. A month end maps to a month end."""
    next_day = period_end + timedelta(1)
    year, month = divmod(next_day.year * 12 + next_day.month - 1 - months, 12)
    day = min(next_day.day, calendar.monthrange(year, month + 1)[1])
    return date(year, month + 1, day) - timedelta(1)


def _share(flag: Column | str, among: Column | None = None) -> Column:
    indicator = (F.col(flag) if isinstance(flag, str) else flag).cast("int")
    return F.avg(indicator if among is None else F.when(among, indicator))


def account_snapshots(
    tables: Mapping[str, DataFrame], outcome_ends: Mapping[date, date]
) -> DataFrame:
    """Build the predictors and ``churned_later`` label for each ``cutoff`` and account paying on that date.

    ``outcome_ends`` maps each cutoff to the last day of its outcome window, inclusive. All cutoffs share one
    scan of each standardized table.
    """
    cutoff = F.col("cutoff")
    key_cols = ["account_id", "cutoff"]

    def explode_cutoffs(table_name: str) -> DataFrame:
        return tables[table_name].withColumn(
            "cutoff", F.explode(F.lit(list(outcome_ends)))
        )

    usage = (
        explode_cutoffs("feature_usage")
        .filter(F.col("usage_date") <= cutoff)
        .groupBy("subscription_id", cutoff)
        .agg(
            F.count_if(F.datediff(cutoff, "usage_date") < 30).alias("recent"),
            F.max("usage_date").alias("used"),
        )
    )
    is_paying = is_paying_on(cutoff)
    billing = (
        explode_cutoffs("subscriptions")
        .filter(F.col("start_date") <= cutoff)
        .join(usage, ["subscription_id", "cutoff"], "left")
        .groupBy(key_cols)
        .agg(
            F.count_if(is_paying).alias("paying_subscriptions"),
            F.count("*").alias("all_subscriptions"),
            exact_sum(F.when(is_paying, F.col("mrr_amount"))).alias("mrr"),
            _share("auto_renew_flag").alias("auto_renew_share"),
            _share(F.col("billing_frequency") == "annual", among=is_paying).alias(
                "annual_share"
            ),
            (F.count_if(F.col("end_date") <= cutoff) / F.count("*")).alias(
                "ended_share"
            ),
            _share("upgrade_flag").alias("upgrade_share"),
            _share("downgrade_flag").alias("downgrade_share"),
            F.datediff(cutoff, F.min("start_date")).alias("days_as_customer"),
            F.datediff(cutoff, F.max("start_date")).alias("days_since_change"),
            sum_or_zero("recent").alias("recent_usage"),
            F.datediff(cutoff, F.max("used")).alias("idle_days"),
        )
        .filter(F.col("paying_subscriptions") > 0)
    )
    ticket_age = F.datediff(cutoff, F.to_date("submitted_at"))
    is_closed = F.to_date("closed_at") <= cutoff
    score = F.col("satisfaction_score")
    support = (
        explode_cutoffs("support_tickets")
        .filter(ticket_age >= 0)
        .groupBy(key_cols)
        .agg(
            F.count_if(ticket_age < 90).alias("recent_tickets"),
            _share(F.col("priority").isin("high", "urgent")).alias("pressing_share"),
            _share("escalation_flag", among=is_closed).alias("escalation_share"),
            F.avg(F.when(is_closed & score.between(*SATISFACTION_RANGE), score)).alias(
                "satisfaction"
            ),
        )
    )
    churn_date = F.col("churn_date")
    outcome_end = F.coalesce(
        *[F.when(cutoff == day, F.lit(end)) for day, end in outcome_ends.items()]
    )
    cancellations = (
        explode_cutoffs("churn_events")
        .select(*key_cols, churn_date)
        .distinct()
        .groupBy(key_cols)
        .agg(
            F.count_if(churn_date <= cutoff).alias("earlier_cancellations"),
            F.bool_or((churn_date > cutoff) & (churn_date <= outcome_end)).alias(
                "churned_later"
            ),
        )
    )
    channel = F.when(F.col("signup_date") <= cutoff, F.col("referral_source"))
    accounts = explode_cutoffs("accounts").select(
        *key_cols,
        "account_name",
        F.lit(True).alias("is_known"),
        *[(channel == name).cast("int").alias(f"via_{name}") for name in _CHANNELS],
    )
    snapshots = (
        billing.join(support, key_cols, "left")
        .join(cancellations, key_cols, "left")
        .join(accounts, key_cols, "left")
    )
    return snapshots.fillna(
        {
            "recent_tickets": 0,
            "earlier_cancellations": 0,
            "churned_later": False,
            "is_known": False,
        }
    )


def _transform_predictor(name: str) -> Column:
    return F.log1p(name) if PREDICTORS[name].has_long_tail else F.col(name)


@dataclass(frozen=True)
class ChurnModel:
    """Logistic regression churn model. A null predictor is imputed with its training mean, so it has no effect."""

    means: dict[str, float]
    slopes: dict[str, float]
    intercept: float

    @classmethod
    def fit(cls, snapshots: DataFrame) -> "ChurnModel":
        """Fit the model to ``churned_later``, falling back to the smoothed base rate if either class is absent."""
        stats = snapshots.agg(
            F.count_if("churned_later").alias("churned"),
            F.count_if(~F.col("churned_later")).alias("stayed"),
            *[
                F.array(
                    F.avg(_transform_predictor(name)),
                    F.stddev_pop(_transform_predictor(name)),
                ).alias(name)
                for name in PREDICTORS
            ],
        ).first()
        non_constant = {
            name: stats[name] for name in PREDICTORS if (stats[name][1] or 0) > 1e-9
        }
        terms = {
            name: coalesce_zero((_transform_predictor(name) - mean) / stddev)
            for name, (mean, stddev) in non_constant.items()
        }
        coefficients = fit_logistic(snapshots, "churned_later", terms, _PENALTY)
        if coefficients is None:
            return cls({}, {}, math.log((stats.churned + 1) / (stats.stayed + 1)))
        return cls(
            means={name: mean for name, (mean, _) in non_constant.items()},
            slopes={
                name: coefficients[name] / stddev
                for name, (_, stddev) in non_constant.items()
            },
            intercept=coefficients[INTERCEPT],
        )

    def effect(self, name: str) -> Column:
        """Return one predictor's contribution to an account's log-odds, relative to the training mean."""
        return coalesce_zero(
            (_transform_predictor(name) - self.means.get(name, 0.0))
            * self.slopes.get(name, 0.0)
        )

    def typical_value(self, name: str) -> float:
        mean = self.means.get(name, 0.0)
        return math.expm1(mean) if PREDICTORS[name].has_long_tail else mean

    def score(self, snapshots: DataFrame) -> DataFrame:
        """Add a ``churn_probability`` column."""
        log_odds = sum(map(self.effect, self.slopes), F.lit(self.intercept))
        return snapshots.withColumn("churn_probability", sigmoid(log_odds))

    def explain(
        self,
        snapshots: DataFrame,
        keep: Sequence[str] = ("account_id",),
        factors: int = 3,
        min_odds_ratio: float = 1.25,
    ) -> DataFrame:
        """Return the top risk factors for each account with at least ``min_odds_ratio`` times the baseline odds.

        ``odds_ratio`` compares the odds at the account's predictor value with the odds at the typical value.
        """
        candidates = [
            F.struct(
                F.exp(self.effect(name)).alias("odds_ratio"),
                F.lit(name).alias("factor"),
                F.lit(predictor.description).alias("description"),
                F.col(name).cast("double").alias("account_value"),
                F.lit(self.typical_value(name)).alias("typical_value"),
            )
            for name, predictor in PREDICTORS.items()
        ]
        top_factors = F.slice(F.sort_array(F.array(*candidates), asc=False), 1, factors)
        detail_cols = [f"cause.{name}" for name in _EXPLANATION_COLUMNS]
        threshold = sigmoid(F.lit(self.intercept + math.log(min_odds_ratio)))
        return (
            self.score(snapshots)
            .filter(F.col("churn_probability") >= threshold)
            .select(
                *keep,
                "churn_probability",
                F.posexplode(top_factors).alias("place", "cause"),
            )
            .filter(F.col("cause.odds_ratio") > 1)
            .select(
                *keep,
                "churn_probability",
                (F.col("place") + 1).alias("factor_rank"),
                *detail_cols,
            )
        )


def train_at_cutoff(
    tables: Mapping[str, DataFrame],
    cutoff: date,
    observed_until: date,
    horizon: int = HORIZON_MONTHS,
) -> tuple[ChurnModel, DataFrame]:
    """Return a model trained on data as of ``cutoff``, and snapshots of the known accounts paying on that date.

    The snapshots' ``churned_later`` label covers the days after the cutoff through ``observed_until``.
    """
    train_cutoff = months_before(cutoff, horizon)
    snapshots = materialize(
        account_snapshots(tables, {train_cutoff: cutoff, cutoff: observed_until}),
        "snapshots",
    )
    model = ChurnModel.fit(snapshots.filter(F.col("cutoff") == train_cutoff))
    return model, snapshots.filter((F.col("cutoff") == cutoff) & F.col("is_known"))


def area_under_roc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``churn_probability`` against ``churned_later``; ``None`` if either class is absent."""
    if predictions.select("churned_later").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol="label", numBins=0
    )
    return evaluator.evaluate(
        predictions.withColumn("label", F.col("churned_later").cast("double"))
    )
