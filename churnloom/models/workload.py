"""Support ticket volume forecast from the recent level, a damped trend and weekly seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnloom.functions.numeric import coalesce_zero, sum_or_zero

FORECAST_DAYS = 28

_LEVEL_DAYS = 28
_SEASONALITY_DAYS = 26 * 7
# Fraction of the recent trend that is assumed to continue.
_TREND_DAMPING = 0.5


def support_forecast(
    tickets: DataFrame, start_date: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return the forecast, four-week mean baseline and actual count per priority and day from ``start_date``.

    The forecast uses only tickets submitted before ``start_date``.
    """
    offset = F.col("offset")

    def count_tickets(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    daily_counts = (
        tickets.dropna(subset=["submitted_at", "priority"])
        .groupBy(
            "priority",
            F.datediff(F.to_date("submitted_at"), F.lit(start_date)).alias("offset"),
        )
        .count()
    )
    in_lookback = offset.between(-_SEASONALITY_DAYS, -1)
    in_forecast = offset.between(0, days - 1)
    history = daily_counts.groupBy("priority").agg(
        F.min(offset).alias("earliest"),
        (count_tickets(offset.between(-_LEVEL_DAYS, -1)) / _LEVEL_DAYS).alias(
            "baseline"
        ),
        (
            count_tickets(offset.between(-2 * _LEVEL_DAYS, -_LEVEL_DAYS - 1))
            / _LEVEL_DAYS
        ).alias("former_level"),
        count_tickets(in_lookback).alias("all_weekdays"),
        F.array(
            *[
                count_tickets(in_lookback & (F.pmod(offset, 7) == day))
                for day in range(7)
            ]
        ).alias("by_weekday"),
        F.map_from_entries(
            F.collect_list(F.when(in_forecast, F.struct(offset, "count")))
        ).alias("actual"),
    )

    baseline = F.col("baseline")
    has_trend = F.col("earliest") <= -2 * _LEVEL_DAYS
    growth_per_day = F.when(
        has_trend, (baseline - F.col("former_level")) / _LEVEL_DAYS
    ).otherwise(0)
    level = baseline + _TREND_DAMPING * growth_per_day * (
        offset + (_LEVEL_DAYS + 1) / 2
    )
    # Add-one smoothing prevents a zero weekday factor when the history is sparse.
    weekday_factor = (
        7 * (F.col("by_weekday")[F.pmod(offset, 7)] + 1) / (F.col("all_weekdays") + 7)
    )
    return (
        history.filter(F.col("earliest") < 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "priority",
            F.date_add(F.lit(start_date), offset).alias("forecast_date"),
            coalesce_zero(F.try_element_at("actual", offset)).alias("actual_tickets"),
            baseline,
            F.greatest(level * weekday_factor, F.lit(0.0)).alias("forecast_tickets"),
        )
    )
