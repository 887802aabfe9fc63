"""Consent queries over the tables in a data directory."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.consent import (
    backlog,
    changes,
    history,
    metrics,
    sketches,
    snapshot,
    verification,
)
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_table, read_tables
from fieldlake.sources.workspace import new_scratch_path
from fieldlake.study import REPORTING_TIME


def icf_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unresolved, unverified and missing consent forms per run date, with aging groups."""
    return metrics.icf_metrics(read_table(spark, data_dir, "icf_hist"))


def icf_monitoring_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the consent metrics as Parquet and return the exported rows."""
    output_dir = new_scratch_path(spark, "icf-monitoring")
    snapshots = read_table(spark, data_dir, "icf_hist")
    return metrics.export_metrics(
        snapshots, f"{output_dir}/metrics", f"{output_dir}/unreadable_dates"
    )


def icf_aging_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the consent metrics by run date, metric and aging group."""
    return backlog.summarize_aging(icf_monitoring(spark, data_dir))


def approx_icf_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper age quantiles per consent backlog and run date."""
    return backlog.compute_age_quantiles(icf_monitoring(spark, data_dir))


def icf_backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants entering and leaving each consent backlog per run date."""
    return backlog.compute_backlog_flow(read_table(spark, data_dir, "icf_hist"))


def icf_followup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest snapshot's late and lost forms, with each participant's last visit."""
    return backlog.build_followup_list(
        *read_tables(
            spark, data_dir, "icf_hist", "form_safety", "safety_repeat_individual"
        )
    )


def history_lookup(
    spark: SparkSession,
    data_dir: str,
    nights: Sequence[date] = (date(2023, 11, 5), date(2023, 11, 6)),
) -> DataFrame:
    """Read the given run dates, using partition pruning if the history is partitioned by date."""
    snapshots = read_table(spark, data_dir, "icf_hist")
    return history.filter_snapshot_dates(snapshots, nights)


def icf_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the consent history for missing snapshots, duplicates, conflicts and invalid dates."""
    return history.audit_snapshots(read_table(spark, data_dir, "icf_hist"))


def icf_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as periods of unchanged consent status and return them."""
    periods = changes.build_status_periods(read_table(spark, data_dir, "icf_hist"))
    return overwrite_parquet(periods, new_scratch_path(spark, "icf-periods"))


def icf_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the participants added, removed or changed between consecutive consent snapshots."""
    return changes.build_change_feed(read_table(spark, data_dir, "icf_hist"))


def icf_status_at_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's consent status as of each visit."""
    return changes.get_status_at_visit(
        *read_tables(
            spark, data_dir, "icf_hist", "form_safety", "safety_repeat_individual"
        )
    )


def approx_icf_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nightly sketches and use them to estimate distinct participants per status and week."""
    nightly_sketches = sketches.build_nightly_sketches(
        read_table(spark, data_dir, "icf_hist")
    )
    stored_sketches = overwrite_parquet(
        nightly_sketches, new_scratch_path(spark, "icf-sketches")
    )
    return sketches.estimate_weekly_participants(stored_sketches)


def icf_verification_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of safety consent forms awaiting a first review, per signing week."""
    return verification.compute_survival_curve(read_table(spark, data_dir, "icf_hist"))


def icf_verification_forecast(
    spark: SparkSession, data_dir: str, today: date = REPORTING_TIME.date()
) -> DataFrame:
    """Backtest review probabilities predicted as of two weeks ago against actual outcomes."""
    as_of = today - timedelta(days=verification.HORIZON_DAYS)
    return verification.backtest_review_predictions(
        read_table(spark, data_dir, "icf_hist"), as_of
    )


def metadata_refresh(
    spark: SparkSession, data_dir: str, today: date = REPORTING_TIME.date()
) -> DataFrame:
    """Build and write today's snapshot of each participant's study status and consent state."""
    current_snapshot = snapshot.take_snapshot(spark, data_dir, today)
    path = new_scratch_path(spark, "icf-history")
    history.overwrite_snapshot_partitions(current_snapshot, path)
    return (
        spark.read.schema(current_snapshot.schema)
        .parquet(path)
        .select(*current_snapshot.columns)
    )
