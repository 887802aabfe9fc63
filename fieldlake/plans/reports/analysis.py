"""Nightly analysis of the study's safety and efficacy data.

Every outcome is a ratio of two sums, such as positive tests over valid tests. Treatment is assigned
to clusters of households, and observations within a cluster are correlated, so the confidence
intervals use the cluster as the sampling unit. A household with a missing or ambiguous cluster is
treated as its own sampling unit.
"""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from fieldlake import study
from fieldlake.functions.answers import first_answer
from fieldlake.functions.dates import iso_date
from fieldlake.functions.text import plain_decimal
from fieldlake.operators.skew import salted_join
from fieldlake.plans.consent.snapshot import STUDY_STATUSES
from fieldlake.plans.submissions.loading import get_current_attendance
from fieldlake.sources.workspace import materialize

SEVERITIES = ("mild", "moderate", "severe")

# Fever threshold and range of plausible thermometer readings, in degrees Celsius.
FEVER_THRESHOLD_CELSIUS = 37.5
PLAUSIBLE_TEMPERATURES = (34.5, 41.5)

_Z_95 = 1.959964


def estimate_ratios(observations: DataFrame) -> DataFrame:
    """Estimate sum(cases) / sum(exposure) with a 95% CI per ``outcome`` and ``stratum``.

    Uses the Wilson interval for proportions and the Poisson score interval for rates, so the bounds
    stay in the valid range and the upper bound is positive even with zero cases. The sample size is
    divided by the design effect (at least 1), derived from the linearised variance of a ratio under
    cluster sampling (Cochran, "Sampling Techniques", 1977). Bounds are null for a single cluster.
    """
    y = col("y").cast("double")
    x = col("x").cast("double")
    sums = (
        observations.groupBy("outcome", "is_share", "stratum", "cluster")
        .agg(F.sum("cases").alias("y"), F.sum("exposure").alias("x"))
        .groupBy("outcome", "is_share", "stratum")
        .agg(
            count("*").alias("clusters"),
            F.sum("y").alias("cases"),
            F.sum("x").alias("exposure"),
            F.sum(y * y).alias("yy"),
            F.sum(x * y).alias("xy"),
            F.sum(x * x).alias("xx"),
        )
        .withColumn("estimate", try_divide("cases", "exposure"))
    )
    ratio = col("estimate")
    num_clusters = col("clusters")
    is_share = col("is_share").cast("int")
    variance = ratio * (1 - is_share * ratio)
    residual_squares = col("yy") - 2 * ratio * col("xy") + ratio * ratio * col("xx")
    observed_variance = try_divide(num_clusters * residual_squares, num_clusters - 1)
    design_effect = greatest(
        try_divide(observed_variance, variance * col("exposure")), lit(1.0)
    )
    weight = when(num_clusters > 1, try_divide(_Z_95**2 * design_effect, "exposure"))
    margin = sqrt(weight * variance + weight * weight / 4)
    ci_low, ci_high = (
        (ratio + weight / 2 + sign * margin) / (1 + is_share * weight)
        for sign in (-1, 1)
    )
    return sums.select(
        "outcome",
        "stratum",
        "clusters",
        "cases",
        "exposure",
        "estimate",
        # Correct for rounding, the only way a bound can cross the estimate or go out of range.
        when(weight.isNotNull(), least(F.abs(ci_low), ratio)).alias("ci_low"),
        when(weight.isNotNull() & (is_share * ratio == 1), 1.0)
        .otherwise(ci_high)
        .alias("ci_high"),
    )


def _aggregate_outcomes(
    df: DataFrame,
    outcomes: dict[str, Column],
    *strata: str,
    exposure: int = 1,
    is_share: bool = True,
) -> DataFrame:
    """Sum cases and exposure per cluster for each non-null outcome, overall and by stratum.

    Outcomes are aggregated as separate columns, and only the aggregates are unpivoted into rows.
    """
    strata = ("arm", *strata)
    labels = [
        concat(lit(f"{name}="), coalesce(name, lit("unknown"))) for name in strata
    ]
    sums = [
        struct(
            lit(name).alias("outcome"),
            F.sum(name).alias("cases"),
            (count(name) * exposure).alias("exposure"),
        )
        for name in outcomes
    ]
    return (
        df.withColumns(
            {name: is_case.cast("int") for name, is_case in outcomes.items()}
        )
        .withColumn("stratum", explode(array(lit("all"), *labels)))
        .groupBy("stratum", "cluster")
        .agg(array(*sums).alias("sums"))
        .select("stratum", "cluster", inline("sums"), lit(is_share).alias("is_share"))
        .filter(col("cases").isNotNull())
    )


def _join_study_arms(
    df: DataFrame, arms: DataFrame, salt_columns: list[str]
) -> DataFrame:
    """Add each household's ``cluster`` and ``arm``, treating conflicting values as unknown."""

    def null_if_conflicting(name: str) -> Column:
        return when(F.min(name) == F.max(name), F.min(name)).alias(name)

    allocation = arms.groupBy("hhid").agg(
        null_if_conflicting("cluster_id"), null_if_conflicting("arm")
    )
    unclustered_hhid = when(col("cluster_id").isNull(), col("hhid")).alias("alone")
    joined = salted_join(materialize(df), allocation, ["hhid"], salt_columns, "left")
    return materialize(
        joined.withColumn("cluster", struct("cluster_id", unclustered_hhid))
    )


def analyse_study(
    clean_submissions: DataFrame, load_table: Callable[[str], DataFrame], as_of: date
) -> DataFrame:
    """Estimate study outcomes, overall and by arm, from cleaned submissions and supporting tables.

    Records are eligible if they belong to a known household and are dated from the start of field
    work through ``as_of``.

    - ``test_positivity`` and ``fever``: proportions among efficacy visits with a valid reading.
    - ``retention`` and ``refusal``: proportions among attendees with a recorded status.
    - ``adverse_events``, also by severity: reports per attendee at a safety visit.
    - ``left_out``: the proportion of submissions to these three forms that are ineligible.
    """
    is_eligible = (col("hhid") != study.PLACEHOLDER_HHID) & col("todays_date").between(
        study.FIELD_WORK_START, as_of
    )
    arms = load_table("household_arms")
    month = substring(col("todays_date").cast("string"), 1, 7)
    questions = ("visit", "temperature_c", "test_result", "severity")
    answers = [first_answer(col("answers"), name).alias(name) for name in questions]

    def null_if_not_in(value: Column, choices: tuple[str, ...]) -> Column:
        return when(value.isin(*choices), value)

    submissions = _join_study_arms(
        clean_submissions.filter(
            col("form_id").isin("safety", "efficacy", "adverse_event")
        )
        .withColumn("todays_date", iso_date(col("todays_date")))
        .select("instance_key", "form_id", "hhid", "todays_date", *answers),
        arms,
        ["instance_key"],
    )
    eligible_submissions = submissions.filter(is_eligible).withColumns(
        {"month": month, "visit": null_if_not_in(col("visit"), study.VISITS)}
    )
    age = col("age_years")
    salt_columns = ["sighting"]
    sex_lookup = (
        load_table("metadata_safety")
        .filter(col("extid") != study.PLACEHOLDER_EXTID)
        .groupBy("extid")
        .agg(F.min(null_if_not_in(col("sex"), ("female", "male"))).alias("sex"))
    )
    attendance = get_current_attendance(load_table, clean_submissions).filter(
        is_eligible
    )
    attendees = attendance.select(
        F.hash("parent_key", "repeat_no").alias("sighting"),
        "extid",
        "hhid",
        month.alias("month"),
        null_if_not_in(col("visit"), study.VISITS).alias("visit"),
        null_if_not_in(col("safety_status"), STUDY_STATUSES).alias("status"),
        when(age < 5, "0-4").when(age < 15, "5-14").when(age >= 15, "15+").alias("age"),
    )
    attendees = _join_study_arms(attendees, arms, salt_columns)
    attendees_with_sex = salted_join(
        attendees, sex_lookup, ["extid"], salt_columns, "left"
    )

    temperature = plain_decimal(col("temperature_c"))
    efficacy_outcomes = {
        "test_positivity": null_if_not_in(col("test_result"), ("positive", "negative"))
        == "positive",
        "fever": when(
            temperature.between(*PLAUSIBLE_TEMPERATURES),
            temperature >= FEVER_THRESHOLD_CELSIUS,
        ),
    }
    safety_outcomes = {
        "retention": col("status") == "in",
        "refusal": col("status") == "refusal",
    }
    adverse_outcomes = {"adverse_events": lit(True)}
    for severity in SEVERITIES:
        adverse_outcomes[f"adverse_events_{severity}"] = col("severity").eqNullSafe(
            severity
        )

    adverse_events = eligible_submissions.filter(col("form_id") == "adverse_event")
    observations = [
        _aggregate_outcomes(
            eligible_submissions.filter(col("form_id") == "efficacy"),
            efficacy_outcomes,
            "visit",
            "month",
        ),
        _aggregate_outcomes(attendees_with_sex, safety_outcomes, "visit", "sex", "age"),
        _aggregate_outcomes(
            adverse_events, adverse_outcomes, "month", exposure=0, is_share=False
        ),
        _aggregate_outcomes(
            attendees,
            dict.fromkeys(adverse_outcomes, lit(False)),
            "month",
            is_share=False,
        ),
        _aggregate_outcomes(
            submissions, {"left_out": ~is_eligible.eqNullSafe(True)}, "form_id"
        ),
    ]
    return estimate_ratios(reduce(DataFrame.union, observations))
