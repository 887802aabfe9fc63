"""Aggregations for the twice-daily monitoring reports.

Each report has one row per ``subject`` and ``week_start``, and one column per measure.
Submissions are assigned to the week the server received them. ``clean_df`` holds the cleaned
current submissions with their corrections.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    lower,
    regexp_extract,
    substring_index,
    trim,
    when,
)

from fieldlake.functions.answers import first_answer, list_length
from fieldlake.functions.dates import iso_date, week_start
from fieldlake.functions.text import worker_id
from fieldlake.plans.anomalies.sheets import get_resolved_ids
from fieldlake.plans.consent.metrics import icf_metrics
from fieldlake.plans.consent.nights import build_run_calendar
from fieldlake.plans.submissions.activity import DIGEST_DAYS, UNKNOWN
from fieldlake.sources.sinks import overwrite_parquet, run_concurrently
from fieldlake.study import FIELD_WORK_START

REPORTS = (
    "data_operations",
    "consent_forms",
    "pharmacy",
    "laboratory",
    "site_monitoring",
)
REPORT_KEYS = ["subject", "week_start"]

# Forms that record a sample test result.
SAMPLE_FORMS = ("efficacy", "lab_sample")


def _with_weekly_keys(
    df: DataFrame, subject_col: Column | str, time_col: str = "submitted_at"
) -> DataFrame:
    key_exprs = [coalesce(subject_col, lit(UNKNOWN)), week_start(col(time_col))]
    return df.withColumns(dict(zip(REPORT_KEYS, key_exprs)))


def _answer(question: str) -> Column:
    return first_answer(col("answers"), question)


def _parse_count_answer(question: str) -> Column:
    """Parse the answer as a non-negative integer, returning null if it is invalid."""
    return regexp_extract(_answer(question), r"\A(\d{1,9})(\.0+)?\z", 1).try_cast(
        "long"
    )


def deduplicate_anomalies(detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return one row per anomaly with its form, worker, first detection time and resolved flag.

    Detections with a null ``resolution_id`` or ``detected_at`` are dropped.
    """
    return (
        detections.dropna(subset=["resolution_id", "detected_at"])
        .groupBy("resolution_id")
        .agg(
            F.min(substring_index(lower(trim("form_id")), "-repeat_", 1)).alias(
                "form_id"
            ),
            F.min(worker_id(col("anomalies_reports_to_wid"))).alias("wid"),
            F.min("detected_at").alias("detected_at"),
        )
        .join(get_resolved_ids(resolutions), "resolution_id", "left")
    )


def _with_anomaly_counts(
    report_df: DataFrame, anomalies_df: DataFrame, subject_col: str
) -> DataFrame:
    counts_df = (
        _with_weekly_keys(anomalies_df, subject_col, "detected_at")
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("anomalies"),
            count("is_resolved").alias("anomalies_resolved"),
        )
    )
    return report_df.join(counts_df, REPORT_KEYS, "full").fillna(0)


def data_operations(clean_df: DataFrame, anomalies_df: DataFrame) -> DataFrame:
    """Count weekly submissions, late uploads, edits, corrections and anomalies per form.

    A submission with a missing or invalid date has no known delay and counts as ``misdated``.
    """
    form_date = iso_date(col("todays_date"))
    received_date = col("submitted_at").cast("date")
    delay_days = when(
        form_date.between(FIELD_WORK_START, received_date),
        datediff(received_date, form_date),
    )
    form_counts_df = (
        _with_weekly_keys(clean_df, "form_id")
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("submissions"),
            count_if(delay_days < DIGEST_DAYS).alias("timely_uploads"),
            count_if(delay_days >= DIGEST_DAYS).alias("late_uploads"),
            count_if(delay_days.isNull()).alias("misdated"),
            count("updated_at").alias("edited"),
            count_if(list_length(col("corrections")) > 0).alias("corrected"),
        )
    )
    return _with_anomaly_counts(form_counts_df, anomalies_df, "form_id")


def build_consent_forms_report(history_df: DataFrame) -> DataFrame:
    """Summarise the total and overdue backlog per metric as of each week's last nightly run."""
    is_last_run_of_week = ~week_start(col("next_night")).eqNullSafe(
        week_start(col("run_date"))
    )
    last_runs_df = broadcast(build_run_calendar(history_df).filter(is_last_run_of_week))
    is_late = col("metric_aging_group").isNotNull()
    return (
        _with_weekly_keys(
            icf_metrics(history_df).join(last_runs_df, "run_date"), "metric", "run_date"
        )
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("forms"),
            count_if(is_late).alias("late_forms"),
            count_distinct("extid").alias("participants"),
            F.max("age").alias("oldest_days"),
        )
    )


def build_pharmacy_report(clean_df: DataFrame) -> DataFrame:
    """Sum weekly tablets issued, returned and used per worker, over entries with valid counts."""
    issued = _parse_count_answer("tablets_out")
    returned = _parse_count_answer("tablets_back")
    is_valid = returned.between(0, issued).eqNullSafe(True)
    return (
        _with_weekly_keys(clean_df.filter(col("form_id") == "pharmacy_stock"), "wid")
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("entries"),
            count_if(~is_valid).alias("entries_to_query"),
            F.sum(when(is_valid, issued).otherwise(0)).alias("tablets_out"),
            F.sum(when(is_valid, returned).otherwise(0)).alias("tablets_back"),
            F.sum(when(is_valid, issued - returned).otherwise(0)).alias("tablets_used"),
        )
    )


def build_laboratory_report(clean_df: DataFrame) -> DataFrame:
    """Count weekly tests by result, and samples with missing or reused barcodes, per form."""
    result = _answer("test_result")
    barcode = _answer("sample_barcode")
    known_results = ("positive", "negative", "invalid")
    return (
        _with_weekly_keys(
            clean_df.filter(col("form_id").isin(*SAMPLE_FORMS)), "form_id"
        )
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("samples"),
            *[count_if(result == name).alias(name) for name in known_results],
            count_if(~result.isin(*known_results).eqNullSafe(True)).alias(
                "without_result"
            ),
            count_if(barcode.isNull()).alias("without_barcode"),
            (count(barcode) - count_distinct(barcode)).alias("reused_barcodes"),
        )
    )


def site_monitoring(clean_df: DataFrame, anomalies_df: DataFrame) -> DataFrame:
    """Count weekly submissions, households, forms without consent shown and anomalies by worker."""
    worker_counts_df = (
        _with_weekly_keys(clean_df, "wid")
        .groupBy(*REPORT_KEYS)
        .agg(
            count("*").alias("submissions"),
            count_distinct("hhid").alias("households"),
            count_if(_answer("consent_shown") == "no").alias("consent_not_shown"),
        )
    )
    return _with_anomaly_counts(worker_counts_df, anomalies_df, "wid")


def unpivot_report(report_df: DataFrame) -> DataFrame:
    """Unpivot a report to long format with ``measure`` and ``amount`` columns."""
    return report_df.unpivot(REPORT_KEYS, None, "measure", "amount")


def publish_reports(
    clean_df: DataFrame, history_df: DataFrame, anomalies_df: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the five report tables and return their union in long format."""
    reports = {
        "data_operations": data_operations(clean_df, anomalies_df),
        "consent_forms": build_consent_forms_report(history_df),
        "pharmacy": build_pharmacy_report(clean_df),
        "laboratory": build_laboratory_report(clean_df),
        "site_monitoring": site_monitoring(clean_df, anomalies_df),
    }

    def publish_report(name: str) -> DataFrame:
        unpivoted_df = unpivot_report(
            overwrite_parquet(reports[name], f"{output_dir}/{name}")
        )
        return unpivoted_df.select(lit(name).alias("report"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(clean_df.sparkSession, publish_report, REPORTS),
    )
