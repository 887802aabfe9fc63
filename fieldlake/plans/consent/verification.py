"""Survival analysis of time to first review, and review forecasts, for safety consent forms."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    desc,
    exists,
    explode,
    floor,
    least,
    lit,
    product,
    when,
    zeroifnull,
)

from fieldlake.functions.dates import iso_date, week_start
from fieldlake.plans.consent.nights import night
from fieldlake.sources.workspace import materialize

HORIZON_DAYS = 14

# Width of each age band in days. Older forms are clamped to the last band.
_BAND_DAYS = 5
_LAST_BAND = 14

# Number of pseudo-observations used to smooth each band's rate towards the overall rate.
_PRIOR_WEIGHT = 20


def compute_survival_curve(history: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to first review for each signing week.

    A form that is never reviewed is right-censored at its last snapshot. Forms signed before the
    history begins are excluded, since their review may not have been observed.
    """
    first_run_date = history.select(night()).agg(F.min("run_date")).scalar()
    run_date = col("run_date").cast("date")
    forms = (
        history.filter(col("extid").isNotNull())
        .groupBy("extid")
        .agg(
            F.min(iso_date(col("safety_date"))).alias("signed"),
            F.min(when(col("safety_icf_status").isNotNull(), run_date)).alias(
                "reviewed_on"
            ),
            F.max(run_date).alias("last_night"),
        )
        .withColumn(
            "wait_days", datediff(coalesce("reviewed_on", "last_night"), "signed")
        )
        .filter((col("signed") >= first_run_date) & (col("wait_days") >= 0))
    )
    event_counts = forms.groupBy(
        week_start(col("signed")).alias("signed_week"), "wait_days"
    ).agg(count("reviewed_on").alias("reviewed"), count("*").alias("ended"))
    week_window = Window.partitionBy("signed_week")
    survival_probability = product(1 - col("reviewed") / col("at_risk"))
    return (
        event_counts.withColumn(
            "at_risk", F.sum("ended").over(week_window.orderBy(desc("wait_days")))
        )
        .filter(col("reviewed") > 0)
        .withColumn(
            "share_waiting", survival_probability.over(week_window.orderBy("wait_days"))
        )
        .drop("ended")
    )


def predict_review_probabilities(
    history: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Predict the probability that each form unverified on ``as_of`` is reviewed in the horizon.

    The probability, returned as ``chance``, comes from a life table. Each earlier run date on which
    a form was unverified is one observation for its age band, provided its horizon had elapsed by
    ``as_of``. Snapshots after ``as_of`` are not read.
    """
    run_date = col("run_date").cast("date")
    is_reviewed = col("safety_icf_status").isNotNull()
    forms = materialize(
        history.filter(
            col("extid").isNotNull() & (col("run_date") <= as_of.isoformat())
        )
        .groupBy("extid")
        .agg(
            F.min(iso_date(col("safety_date"))).alias("signed"),
            collect_set(when(is_reviewed, run_date)).alias("reviewed_nights"),
            collect_set(when(~is_reviewed, run_date)).alias("waiting_nights"),
        )
        .withColumn("waiting_nights", array_except("waiting_nights", "reviewed_nights"))
        .filter(array_size("waiting_nights") > 0)
    )

    reviewed_in_horizon = exists(
        "reviewed_nights",
        lambda review_date: datediff(review_date, "night").between(1, horizon_days),
    )
    band_counts = (
        forms.withColumn("night", explode("waiting_nights"))
        .filter(col("night") <= as_of - timedelta(days=horizon_days))
        .groupBy(_age_band(col("night")))
        .agg(
            count("*").alias("observed"), count_if(reviewed_in_horizon).alias("reviews")
        )
    )
    overall_rate = (zeroifnull(F.sum("reviews")) + 1) / (
        zeroifnull(F.sum("observed")) + 2
    )
    prior = band_counts.agg(overall_rate).scalar() * _PRIOR_WEIGHT
    probability = (zeroifnull("reviews") + prior) / (
        zeroifnull("observed") + _PRIOR_WEIGHT
    )

    # Safe to broadcast: there are at most _LAST_BAND + 3 bands.
    return (
        forms.filter(array_contains("waiting_nights", as_of))
        .select("extid", _age_band(lit(as_of)))
        .join(broadcast(band_counts), "age_band", "left")
        .select("extid", probability.alias("chance"))
    )


def _age_band(as_of: Column) -> Column:
    """Return the form's age band: -1 for a future signing date, -2 for a missing or invalid one."""
    age = datediff(as_of, "signed")
    band = least(floor(age / _BAND_DAYS), lit(_LAST_BAND))
    return when(age.isNull(), -2).when(age < 0, -1).otherwise(band).alias("age_band")


def backtest_review_predictions(
    history: DataFrame, as_of: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Join predictions as of a past date with each form's actual ``reviewed`` outcome."""
    start_date, end_date = (
        str(as_of + timedelta(days=days)) for days in (1, horizon_days)
    )
    outcomes = (
        history.filter(col("run_date").between(start_date, end_date))
        .groupBy("extid")
        .agg(bool_or(col("safety_icf_status").isNotNull()).alias("reviewed"))
    )
    return (
        predict_review_probabilities(history, as_of, horizon_days)
        .join(outcomes, "extid", "left")
        .select("extid", coalesce("reviewed", lit(False)).alias("reviewed"), "chance")
    )
