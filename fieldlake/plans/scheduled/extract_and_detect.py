"""Twice-daily job that publishes forms, applies the anomaly rules and summarises the changes."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from fieldlake.functions.answers import list_length
from fieldlake.plans.anomalies.rules import detect_and_publish
from fieldlake.plans.forms.extraction import publish_forms
from fieldlake.plans.scheduled.attempts import RETRY_WAIT_SECONDS, run_with_retries
from fieldlake.plans.submissions.versions import get_versions_as_of
from fieldlake.sources import storage
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_parquet
from fieldlake.sources.workspace import scratch_folder

_FINDING_KEYS = ["record_key", "anomalies_id"]


def run_extract_and_detect(
    spark: SparkSession,
    cutoff: datetime,
    load_table: Callable[[str], DataFrame],
    output_root: str,
    wait_seconds: float = RETRY_WAIT_SECONDS,
) -> DataFrame:
    """Process the submissions landed by ``cutoff`` and return a per-form run summary.

    ``load_table`` loads the 'submissions' and 'anomaly_rules' tables and is called on each attempt.
    ``clean-form`` and ``anomalies_detection`` under ``output_root`` are overwritten, and findings
    are saved under ``runs`` for the next run to compare against. Each write overwrites its own
    directory, so retries are idempotent.
    """
    run_id = f"{cutoff:%Y%m%dT%H%M%S}"
    run_dir = f"{output_root}/runs/{run_id}"

    def extract() -> None:
        current_df = get_versions_as_of(load_table("submissions"), cutoff)
        publish_forms(overwrite_parquet(current_df, current_path), output_root)

    def detect() -> None:
        current_df = read_parquet(spark, current_path, "submissions")
        rules_df = load_table("anomaly_rules")
        anomalies_csv = f"{output_root}/anomalies_detection"
        findings_df = detect_and_publish(
            current_df, rules_df, anomalies_csv, run_dir, cutoff
        )
        previous_findings_df = _read_previous_findings(
            spark, output_root, run_id
        ) or findings_df.limit(0)
        overwrite_parquet(
            summarise_run(current_df, findings_df, previous_findings_df),
            f"{run_dir}/summary",
        )

    tasks = {"extract": extract, "detect": detect}
    with scratch_folder(spark, "current-submissions") as current_path:
        run_with_retries(
            spark, run_id, tasks, f"{output_root}/attempts", wait_seconds=wait_seconds
        )
    return spark.read.parquet(f"{run_dir}/summary")


def summarise_run(
    current_df: DataFrame, findings_df: DataFrame, previous_findings_df: DataFrame
) -> DataFrame:
    """Count submissions, anomalies, and anomalies new or cleared since the last run, per form."""
    current_keys_df = findings_df.select(
        *_FINDING_KEYS, col("parent_form_id").alias("form_now")
    )
    previous_keys_df = previous_findings_df.select(
        *_FINDING_KEYS, col("parent_form_id").alias("form_before")
    )
    anomaly_counts_df = (
        current_keys_df.join(previous_keys_df, _FINDING_KEYS, "full")
        .groupBy(coalesce("form_now", "form_before").alias("form_id"))
        .agg(
            count("form_now").alias("anomalies"),
            count_if(col("form_before").isNull()).alias("new_anomalies"),
            count_if(col("form_now").isNull()).alias("cleared_anomalies"),
        )
    )
    form_counts_df = current_df.groupBy("form_id").agg(
        count("*").alias("submission_count"),
        F.sum(list_length(col("individuals"))).alias("individual_count"),
    )
    return form_counts_df.join(anomaly_counts_df, "form_id", "left").fillna(0)


def _read_previous_findings(
    spark: SparkSession, output_root: str, run_id: str
) -> DataFrame | None:
    """Read the findings of the latest completed run with an earlier cutoff, if there is one."""
    for candidate_id in reversed(storage.list_names(spark, f"{output_root}/runs")):
        if candidate_id < run_id and storage.is_complete(
            spark, f"{output_root}/runs/{candidate_id}/summary"
        ):
            return spark.read.parquet(f"{output_root}/runs/{candidate_id}/findings")
    return None
