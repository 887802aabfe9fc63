"""Twice-daily pipeline from raw submissions to anomalies. Each task reads the previous one's output.

Layout under the output root:

- ``extracted`` and ``raw-form/``: the current raw submissions, nested and as CSV.
- ``clean_submissions`` and ``corrections``: all submissions after correction, and the audit log.
- ``validated``: cleaned submissions, partitioned into ``folder=accepted`` and ``folder=quarantine``.
- ``clean-form/``: the accepted submissions as CSV.
- ``anomalies_detection.csv``: the anomalies detected in those files.
- ``runs/<time>`` and ``attempts``: each run's findings and summary, and the attempt log.

``extracted`` and ``validated`` have one shard per form, from which its CSV files are written.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldlake.functions.answers import list_length
from fieldlake.plans.anomalies.rules import (
    check_records,
    publish_findings,
    read_anomalies_file,
)
from fieldlake.plans.forms import cleaning
from fieldlake.plans.forms.extraction import (
    RAW_AREA,
    Dataset,
    publish_stored_forms,
    read_published,
    write_by_form,
)
from fieldlake.plans.forms.layouts import SHARD_COLUMN, with_shard
from fieldlake.plans.scheduled.attempts import RETRY_WAIT_SECONDS, run_with_retries
from fieldlake.plans.submissions.validation import publish_validated, read_accepted
from fieldlake.plans.submissions.versions import get_versions_as_of
from fieldlake.sources.sinks import overwrite_parquet


class FormBatch:
    """A batch run as of ``run_time``; data ingested or entered later is ignored.

    ``load_table`` loads an input table by name and is called again on each attempt. Every write
    overwrites its own directory, so retries are idempotent.
    """

    name = "form-batch"

    def __init__(
        self,
        spark: SparkSession,
        run_time: datetime,
        load_table: Callable[[str], DataFrame],
        output_root: str,
    ):
        self.spark = spark
        self.run_time = run_time
        self.load_table = load_table
        self.root = output_root
        self.stamp = f"{run_time:%Y%m%dT%H%M%S}"
        self.anomalies_file = f"{output_root}/anomalies_detection.csv"
        self._run_folder = f"{output_root}/runs/{self.stamp}"
        self._published: list[Dataset] = []

    def tasks(self) -> dict[str, Callable[[], None]]:
        steps = (self.extract, self.clean, self.validate, self.publish, self.detect)
        return {step.__name__: step for step in steps}

    def run(self, wait_seconds: float = RETRY_WAIT_SECONDS) -> None:
        """Run the tasks in order, restarting from the first on failure, up to three times."""
        run_id = f"{self.name}-{self.stamp}"
        log_path = f"{self.root}/attempts"
        run_with_retries(
            self.spark, run_id, self.tasks(), log_path, wait_seconds=wait_seconds
        )

    def extract(self) -> None:
        current = get_versions_as_of(self.load_table("submissions"), self.run_time)
        publish_stored_forms(
            write_by_form(current, f"{self.root}/extracted"), self.root, RAW_AREA
        )

    def clean(self) -> None:
        corrections = cleaning.filter_corrections_as_of(
            self.load_table("anomalies_correction"), self.run_time
        )
        rules = self.load_table("anomaly_rules")
        reader = self.spark.read.schema(self.load_table("submissions").schema)
        extracted = reader.parquet(f"{self.root}/extracted").drop(SHARD_COLUMN)
        cleaning.write_clean_submissions(extracted, rules, corrections, self.root)

    def validate(self) -> None:
        cleaned = self._stored("clean_submissions")
        workers = self.load_table("ext_workers")
        publish_validated(
            with_shard(cleaned, "form_id"),
            workers,
            f"{self.root}/validated",
            SHARD_COLUMN,
        )

    def publish(self) -> None:
        self._published = publish_stored_forms(self._accepted_by_form(), self.root)

    def detect(self) -> None:
        records = read_published(self.spark, self._published, self.root)
        rules = self.load_table("anomaly_rules")
        submissions = records.groupBy("instance_key").agg(
            count("*").alias("published_records"), F.max("wid").alias("wid")
        )
        submissions = overwrite_parquet(
            submissions, f"{self._run_folder}/published_records"
        )
        # Few records trigger a rule, so join the worker ID to the findings rather than all records.
        workers = submissions.select(
            "instance_key", col("wid").alias("anomalies_reports_to_wid")
        )
        detected = check_records(records, rules)
        assigned = detected.drop("anomalies_reports_to_wid").join(
            workers, "instance_key"
        )
        findings = assigned.select(*detected.columns)
        publish_findings(
            findings, rules, self.run_time, self.anomalies_file, self._run_folder
        )

    def accepted(self) -> DataFrame:
        """Return the cleaned, accepted submissions in nested form with their ``corrections``."""
        return self._accepted_by_form().drop(SHARD_COLUMN)

    def anomalies(self) -> DataFrame:
        return read_anomalies_file(self.spark, self.anomalies_file)

    def summary(self) -> DataFrame:
        """Summarize the processing outcome of each current submission."""
        schema = self._stored("clean_submissions").schema.add("reasons", "string")
        validated = self.spark.read.schema(schema).parquet(f"{self.root}/validated")
        changed_cells = (
            list_length(col("corrections")).cast("long").alias("changed_cells")
        )
        anomaly_counts = (
            self.anomalies().groupBy("instance_key").agg(count("*").alias("anomalies"))
        )
        published_counts = self._stored(f"runs/{self.stamp}/published_records").drop(
            "wid"
        )
        return (
            validated.select("instance_key", "form_id", "reasons", changed_cells)
            .join(published_counts, "instance_key", "left")
            .join(anomaly_counts, "instance_key", "left")
            .fillna(0)
        )

    def _accepted_by_form(self) -> DataFrame:
        schema = self._stored("clean_submissions").schema.add(SHARD_COLUMN, "long")
        return read_accepted(self.spark, f"{self.root}/validated", schema)

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")
