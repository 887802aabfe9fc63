"""Nightly job that writes the form digest, then the anomalies digest, to a message outbox."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from fieldlake.plans.anomalies import digest as anomalies_digest
from fieldlake.plans.forms import digest as forms_digest
from fieldlake.plans.scheduled.attempts import run_with_retries
from fieldlake.sources import storage
from fieldlake.sources.sinks import write_messages_once

TASKS = ("forms", "anomalies")

# Outbox message schema: the audience, summary fields and the JSON payload to post.
MESSAGE_SCHEMA = """
    task string, audience string, title string, table_rows bigint, headline bigint, payload string
"""


def run_daily_updates(
    spark: SparkSession,
    run_time: datetime,
    form_bucket: str,
    detections_csv: str,
    resolutions_csv: str,
    output_root: str,
) -> None:
    """Run both digest tasks for a day. If either fails, log the run as failed and raise.

    A task is complete once its messages are committed to ``outbox/<run_date>/<task>``. A restart
    skips completed tasks, so messages are neither lost nor duplicated.
    """
    run_date = run_time.date()
    digests_dir = f"{output_root}/digests/{run_date}"

    def build_form_messages() -> DataFrame:
        digest = forms_digest.publish_digest(
            spark, form_bucket, run_time, f"{digests_dir}/forms"
        )
        return forms_digest.build_site_messages(digest, run_date)

    def build_anomaly_messages() -> DataFrame:
        digest = anomalies_digest.publish_digest(
            spark, detections_csv, resolutions_csv, f"{digests_dir}/anomalies"
        )
        return anomalies_digest.build_digest_message(digest, run_date)

    def write_to_outbox(task: str, build_messages) -> None:
        outbox_dir = _outbox_path(output_root, run_date, task)
        if not storage.is_complete(spark, outbox_dir):
            envelope = to_json(struct(lit(task).alias("task"), "*"))
            write_messages_once(build_messages().select(envelope), outbox_dir)

    tasks = {
        "forms": lambda: write_to_outbox("forms", build_form_messages),
        "anomalies": lambda: write_to_outbox("anomalies", build_anomaly_messages),
    }
    run_with_retries(
        spark, f"daily-updates-{run_date}", tasks, f"{output_root}/attempts", retries=0
    )


def read_outbox(spark: SparkSession, output_root: str, run_date: date) -> DataFrame:
    """Read the committed outbox messages for ``run_date``."""
    paths = [_outbox_path(output_root, run_date, task) for task in TASKS]
    committed_paths = [path for path in paths if storage.is_complete(spark, path)]
    return spark.read.schema(MESSAGE_SCHEMA).json(committed_paths)


def _outbox_path(output_root: str, run_date: date, task: str) -> str:
    return f"{output_root}/outbox/{run_date}/{task}"
