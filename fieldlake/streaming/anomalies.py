"""Streaming jobs that detect anomalies in submission versions and match reports to resolutions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from fieldlake.functions.dates import timestamp_ntz_literal, span
from fieldlake.operators.timeline import as_of_join
from fieldlake.plans.anomalies.rules import find_anomalies
from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.sources.workspace import cached
from fieldlake.streaming.runner import start_stream

RESOLUTION_DEADLINE = timedelta(days=7)

_FINDING_KEYS = ["instance_key", "record_key", "anomalies_id"]


def _open_findings_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, [*_FINDING_KEYS, "is_finding"])


def keep_findings(
    landings: DataFrame, rules: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Validate every submission version and track whether each finding applies to the latest one.

    The table also stores one marker row per submission with its highest ``landing_id`` so far. This
    lets a valid version clear earlier findings and prevents a late, older version from doing so.
    """
    table = _open_findings_table(landings.sparkSession, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tracking_cols = [
            col("landing_id").alias("first_landing_id"),
            col("landing_id").alias("last_landing_id"),
            lit(1).alias("times_fired"),
        ]
        findings = find_anomalies(batch_df, rules).withColumn("is_finding", lit(True))
        markers = batch_df.select(
            "instance_key", lit(""), lit(""), lit(False), *tracking_cols
        )
        df = findings.select(*table.keys, *tracking_cols).union(markers)
        if table.exists():
            df = df.union(
                table.lookup(batch_df.select("instance_key")).select(*df.columns)
            )
        merged_df = df.groupBy(*table.keys).agg(
            F.min("first_landing_id").alias("first_landing_id"),
            F.max("last_landing_id").alias("last_landing_id"),
            F.sum("times_fired").alias("times_fired"),
        )
        # After aggregation, a submission has at most one row per record and rule across versions.
        latest_landing_id = F.max("last_landing_id").over(
            Window.partitionBy("instance_key")
        )
        still_firing = col("last_landing_id") == latest_landing_id
        table.upsert(merged_df.withColumn("still_firing", still_firing), batch_id)

    return start_stream(landings, folder, write_batch, interval)


def read_findings(spark: SparkSession, folder: str) -> DataFrame:
    findings = _open_findings_table(spark, folder).read().filter("is_finding")
    return findings.select(
        *_FINDING_KEYS, "first_landing_id", "times_fired", "still_firing"
    )


def _open_matches_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["resolution_id", "time", "is_report"])


def keep_matches(
    detections: DataFrame,
    resolutions: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match each anomaly report to its earliest resolution at or after the detection time.

    Spark's stream-stream outer join requires a watermark, which would drop late rows and delay the
    newest reports. Instead, both streams are written to one table and each batch recomputes matches
    for the affected anomalies. A resolution that arrives before its report is buffered there.
    """
    table = _open_matches_table(detections.sparkSession, folder)
    events = (
        detections.select("resolution_id", "detected_at", lit(True))
        .union(resolutions.select("resolution_id", "resolved_at", lit(False)))
        .toDF(*table.keys)
        .dropna()
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = batch_df.withColumn(
            "stored", lit(None).cast("struct<resolved_at: timestamp_ntz>")
        )
        if table.exists():
            existing_df = table.lookup(batch_df.select("resolution_id"))
            df = df.union(existing_df.select(*table.keys, struct("resolved_at")))
        with cached(
            df.groupBy(*table.keys).agg(F.max("stored").alias("stored"))
        ) as deduped_df:
            reports = deduped_df.filter("is_report")
            resolved_df = deduped_df.filter(~col("is_report")).withColumn(
                "resolved_at", col("time")
            )
            matched_df = as_of_join(
                reports,
                resolved_df,
                ["resolution_id"],
                "time",
                "resolved_at",
                forward=True,
            )
            has_changed = ~col("stored").eqNullSafe(struct("resolved_at"))
            table.upsert(
                matched_df.unionByName(resolved_df).filter(has_changed).drop("stored"),
                batch_id,
            )

    return start_stream(events, folder, write_batch, interval)


def read_matches(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    """Return each report with its resolution ``outcome``: 'in_time', 'overdue' or 'pending'."""
    deadline = col("time") + span(RESOLUTION_DEADLINE)
    is_on_time = col("resolved_at") <= deadline
    is_past_due = deadline < timestamp_ntz_literal(now)
    outcome = (
        when(is_on_time, "in_time").when(is_past_due, "overdue").otherwise("pending")
    )
    reports = _open_matches_table(spark, folder).read().filter("is_report")
    return reports.select(
        "resolution_id",
        col("time").alias("detected_at"),
        when(is_on_time, col("resolved_at")).alias("resolved_at"),
        outcome.alias("outcome"),
    )
