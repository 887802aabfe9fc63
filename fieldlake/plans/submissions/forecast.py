"""Baseline forecast for the daily digest: expected submissions per form over the coming week.

The forecast is the product of level, weekday seasonality and trend. The level is the form's daily
mean over the last four weeks. Seasonality and trend are pooled across all forms, because one team
fills in all of them and the counts of a low-volume form are too noisy.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from fieldlake.plans.submissions.activity import compute_daily_counts
from fieldlake.sources.workspace import materialize

HORIZON_DAYS = 7
BASELINE_WINDOW_DAYS = 28

# Maximum trend adjustment in either direction, as a fraction of the level.
_MAX_GROWTH = 0.25


def forecast_volume(current: DataFrame, forecast_start: date) -> DataFrame:
    """Return daily ``predicted`` and ``actual`` counts per form for the week from ``forecast_start``.

    The prediction uses only submissions received before ``forecast_start``.
    """
    day = col("day")
    submissions = col("submissions")
    baseline_start = forecast_start - timedelta(days=BASELINE_WINDOW_DAYS)
    history_start = baseline_start - timedelta(days=BASELINE_WINDOW_DAYS)

    # Older submissions only show that the form exists, so bucket them into a single lead-in day.
    lead_in_date = history_start - timedelta(days=1)
    received_date = greatest(col("submitted_at").cast("date"), lit(lead_in_date)).alias(
        "day"
    )
    forecast_end = forecast_start + timedelta(days=HORIZON_DAYS - 1)
    counts = materialize(
        compute_daily_counts(
            current.select("form_id", received_date), lead_in_date, forecast_end
        )
    )
    history = counts.filter((day >= history_start) & (day < forecast_start))
    recent_total = F.sum(when(day >= baseline_start, submissions))
    prior_total = F.sum(when(day < baseline_start, submissions))

    # Extrapolate the period-over-period change from the midpoint of the latest period to the
    # midpoint of the forecast week.
    periods_ahead = (BASELINE_WINDOW_DAYS + HORIZON_DAYS) / 2 / BASELINE_WINDOW_DAYS
    growth = (
        zeroifnull(try_divide(recent_total - prior_total, recent_total)) * periods_ahead
    )
    trend = history.agg(
        1 + greatest(least(growth, lit(_MAX_GROWTH)), lit(-_MAX_GROWTH))
    )

    weekday_weights = history.groupBy(weekday(day).alias("weekday")).agg(
        (F.sum(submissions) + 1).alias("weight")
    )
    weekday_factor = col("weight") / weekday_weights.agg(avg("weight")).scalar()

    levels = (
        counts.filter(day < forecast_start)
        .groupBy("form_id")
        .agg(
            (recent_total / BASELINE_WINDOW_DAYS).alias("level"),
            F.sum(submissions).alias("ever"),
        )
        .filter(col("ever") > 0)
    )
    return (
        counts.filter(day >= forecast_start)
        .join(levels, "form_id")
        .join(broadcast(weekday_weights), weekday(day) == col("weekday"))
        .select(
            "form_id",
            day.alias("forecast_date"),
            submissions.alias("actual"),
            (col("level") * weekday_factor * trend.scalar()).alias("predicted"),
        )
    )
