"""Build the nightly snapshot of each participant's study status and consent state.

- Participants come from the register and from safety visits. The placeholder ID is excluded.
- The safety consent form is signed at the first visit. The study status is the latest one recorded,
  falling back to the starting status.
- Efficacy visits and consent reviews apply to their linked participants, or to all household
  members if unlinked. A review covers the form type given in its link, or both types by default,
  provided the form was signed on or before the review date.
- Only data ingested by the end of the run date is used, so past snapshots are reproducible.
- Only records dated between the start of field work and the run date are used, so a device clock
  stuck in 1970 does not inflate a form's age by decades. Undated visits and those dated before
  field work began are counted in ``misdated_visits``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
    zeroifnull,
)

from fieldlake import study
from fieldlake.functions.answers import first_answer
from fieldlake.functions.dates import iso_date
from fieldlake.functions.text import plain_decimal
from fieldlake.operators.skew import salted_join
from fieldlake.plans.consent.metrics import LOST_STATUS, RECTIFICATION
from fieldlake.plans.forms.cleaning import read_clean_submissions
from fieldlake.plans.submissions.loading import get_current_attendance
from fieldlake.sources.tables import read_table
from fieldlake.sources.workspace import materialize

STUDY_STATUSES = ("in", "out", "refusal", "eos")
FORM_KINDS = ("safety", "efficacy")


@dataclass(frozen=True)
class ReviewRules:
    """Rules for mapping a consent review to a status.

    A form with fewer than ``required_pages`` signed is sent back for rectification. A form that was
    not shown gets the status ``not_shown``. A household-level review does not identify whose form
    was not shown, so all members get ``not_shown_in_household``; if None, the review is ignored.
    """

    required_pages: int = 3
    not_shown: str | None = LOST_STATUS
    not_shown_in_household: str | None = None


def take_snapshot(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Build the snapshot for ``run_date`` from the raw submissions in ``data_dir``."""
    cutoff_time = datetime.combine(run_date, study.END_OF_DAY)
    cleaned = materialize(
        read_clean_submissions(spark, data_dir, cutoff_time).drop("corrections")
    )
    return derive_snapshot(cleaned, partial(read_table, spark, data_dir), run_date)


def derive_snapshot(
    cleaned: DataFrame,
    load_table: Callable[[str], DataFrame],
    run_date: date,
    rules: ReviewRules = ReviewRules(),
) -> DataFrame:
    """Derive one row per participant from the cleaned submissions, register, visits and links.

    Returns the icf_hist columns, then hhid, safety_status, last_visit_date and misdated_visits.
    """
    attendance = get_current_attendance(load_table, cleaned)
    events = materialize(
        _build_consent_events(
            cleaned, load_table("submission_participants"), run_date, rules
        )
    )
    participant_events = _aggregate_events(
        events.filter(col("extid").isNotNull()), "extid", "own"
    )
    household_events = _aggregate_events(
        events.filter(col("extid").isNull()), "hhid", "household"
    )
    participants = _build_participants(
        load_table("metadata_safety"), attendance, run_date
    )
    participants = materialize(participants.join(participant_events, "extid", "left"))
    joined = salted_join(participants, household_events, ["hhid"], ["extid"], "left")

    def get_review_field(kind: str, field: str) -> Column:
        review = greatest(f"own.{kind}", f"household.{kind}")
        return when(review["day"] >= col(f"{kind}_date"), review[field].cast("string"))

    efficacy_start = least("own.efficacy_since", "household.efficacy_since")
    in_efficacy = efficacy_start.isNotNull() & col("safety_date").isNotNull()
    return joined.withColumn(
        "efficacy_date", when(in_efficacy, greatest(efficacy_start, "safety_date"))
    ).select(
        lit(run_date.isoformat()).alias("run_date"),
        "extid",
        *[
            get_review_field(kind, "status").alias(f"{kind}_icf_status")
            for kind in FORM_KINDS
        ],
        when(in_efficacy, coalesce("safety_status", lit("in"))).alias(
            "efficacy_status"
        ),
        *[col(f"{kind}_date").cast("string") for kind in FORM_KINDS],
        *[
            get_review_field(kind, "day").alias(f"{kind}_verification_date")
            for kind in FORM_KINDS
        ],
        "most_recent_visit",
        "starting_safety_status",
        "hhid",
        "safety_status",
        "last_visit_date",
        "misdated_visits",
    )


def _filter_valid_participants(df: DataFrame) -> DataFrame:
    trimmed = df.withColumn("extid", trim("extid"))
    return trimmed.filter(~col("extid").isin("", study.PLACEHOLDER_EXTID))


def _build_participants(
    register: DataFrame, attendance: DataFrame, run_date: date
) -> DataFrame:
    hhid = nullif("hhid", lit(study.PLACEHOLDER_HHID))
    status = when(col("safety_status").isin(*STUDY_STATUSES), col("safety_status"))
    in_date_range = (
        col("todays_date").between(study.FIELD_WORK_START, run_date).eqNullSafe(True)
    )
    visit_date = when(in_date_range, col("todays_date"))
    visit = col("visit")

    def with_visit_date(value: Column) -> Column:
        return when(
            in_date_range & value.isNotNull(),
            struct("todays_date", value.alias("value")),
        )

    registered = (
        _filter_valid_participants(register)
        .groupBy("extid")
        .agg(
            F.min("starting_safety_status").alias("registered_as"),
            F.min(hhid).alias("home"),
        )
    )
    is_misdated = ~(col("todays_date") >= study.FIELD_WORK_START).eqNullSafe(True)
    visit_summary = (
        _filter_valid_participants(attendance)
        .filter(in_date_range | is_misdated)
        .groupBy("extid")
        .agg(
            F.min(visit_date).alias("safety_date"),
            F.max(visit_date).alias("last_visit_date"),
            F.max(when(in_date_range & visit.isin(*study.VISITS), visit)).alias(
                "last_visit"
            ),
            F.min(with_visit_date(status))["value"].alias("first_status"),
            F.max(with_visit_date(status))["value"].alias("last_status"),
            F.max(with_visit_date(hhid))["value"].alias("last_household"),
            count_if(is_misdated).alias("misdated_visits"),
        )
    )
    return registered.join(visit_summary, "extid", "full").select(
        "extid",
        coalesce("last_household", "home").alias("hhid"),
        coalesce("registered_as", "first_status").alias("starting_safety_status"),
        coalesce("last_status", "registered_as").alias("safety_status"),
        col("last_visit").alias("most_recent_visit"),
        "safety_date",
        "last_visit_date",
        zeroifnull("misdated_visits").alias("misdated_visits"),
    )


def _build_consent_events(
    cleaned: DataFrame, links: DataFrame, run_date: date, rules: ReviewRules
) -> DataFrame:
    """Return efficacy visits and reviews: one row per participant link, or one row if unlinked."""
    answers = col("answers")
    kind = lower(trim("icf_kind"))
    links = _filter_valid_participants(links).withColumn(
        "icf_kind", when(kind.isin(*FORM_KINDS), kind)
    )
    pages_signed = plain_decimal(first_answer(answers, "pages_signed"))
    not_shown = first_answer(answers, "consent_shown") == "no"
    status = (
        when(col("form_id") != "icf_review", None)
        .when(not_shown & col("extid").isNull(), rules.not_shown_in_household)
        .when(not_shown, rules.not_shown)
        .when(
            pages_signed.isNull() | (pages_signed < rules.required_pages), RECTIFICATION
        )
        .when(first_answer(answers, "archive_box").isNotNull(), "Archived")
        .otherwise("Verified")
    )
    return (
        cleaned.filter(col("form_id").isin("efficacy", "icf_review"))
        .withColumn("day", iso_date(col("todays_date")))
        .filter(col("day").between(study.FIELD_WORK_START, run_date))
        .join(links.distinct(), "instance_key", "left")
        .withColumn("hhid", nullif("hhid", lit(study.PLACEHOLDER_HHID)))
        .select("extid", "hhid", "form_id", "icf_kind", "day", status.alias("status"))
    )


def _aggregate_events(events: DataFrame, group_key: str, output_col: str) -> DataFrame:
    """Build a struct per key of the first efficacy visit date and latest review per form type."""

    def get_latest_review(kind: str) -> Column:
        is_applicable = col("status").isNotNull() & (
            coalesce("icf_kind", lit(kind)) == kind
        )
        return F.max(when(is_applicable, struct("day", "status"))).alias(kind)

    efficacy_start = F.min(when(col("form_id") == "efficacy", col("day"))).alias(
        "efficacy_since"
    )
    return events.groupBy(group_key).agg(
        struct(efficacy_start, *map(get_latest_review, FORM_KINDS)).alias(output_col)
    )
