"""Submission queries over the tables in a data directory."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.submissions import (
    activity,
    backup,
    forecast,
    loading,
    stores,
    validation,
    versions,
)
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_table
from fieldlake.sources.workspace import new_scratch_path
from fieldlake.study import FIELD_WORK_START, REPORTING_TIME


def _read_current_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.get_current_versions(read_table(spark, data_dir, "submissions"))


def submission_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the version history of all submissions and return each version's validity interval."""
    history = versions.build_version_history(read_table(spark, data_dir, "submissions"))
    stored = overwrite_parquet(history, new_scratch_path(spark, "submission-versions"))
    return stored.drop("todays_date", "hhid", "wid", "answers", "individuals")


def reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the old and new stores and report the version selected for each submission."""
    old, new = stores.split_stores(read_table(spark, data_dir, "submissions"))
    return stores.build_reconciliation_report(stores.reconcile(old, new))


def store_answer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that differ between the old and new stores."""
    return stores.find_answer_conflicts(
        *stores.split_stores(read_table(spark, data_dir, "submissions"))
    )


def submission_backup_restore(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME, nights: int = 3
) -> DataFrame:
    """Back up each of the last ``nights`` nights, then restore each backup and count its contents."""
    submissions = read_table(spark, data_dir, "submissions")
    path = new_scratch_path(spark, "backups")
    for nights_ago in reversed(range(nights)):
        backup.take_backup(submissions, now - timedelta(days=nights_ago), path)
    return backup.verify_backups(spark, path)


def submission_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or quarantine each current submission and return the outcome with failure reasons."""
    validated = validation.publish_validated(
        _read_current_submissions(spark, data_dir),
        read_table(spark, data_dir, "ext_workers"),
        new_scratch_path(spark, "validated"),
    )
    return validated.select("instance_key", "form_id", "accepted", "reasons")


def split_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the repeat groups of the current submissions into a typed child table."""
    return loading.explode_individuals(_read_current_submissions(spark, data_dir))


def safety_form_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current submissions into the safety visit table and return its rows."""
    loaded = read_table(spark, data_dir, "form_safety")
    table = loading.visit_table(spark, new_scratch_path(spark, "visits"), loaded)
    loading.upsert_visits(table, _read_current_submissions(spark, data_dir))
    return table.read().select(
        "instance_key",
        "merge_action",
        "hhid",
        "wid",
        "todays_date",
        "visit",
        "start_time",
    )


def safety_repeat_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each current safety submission's rows in the individual table and return all rows."""
    loaded = read_table(spark, data_dir, "safety_repeat_individual")
    table = loading.individual_table(
        spark, new_scratch_path(spark, "individuals"), loaded
    )
    loading.replace_individuals(table, _read_current_submissions(spark, data_dir))
    individuals = loading.read_individuals(table)
    return individuals.select(
        "parent_key", "repeat_no", "extid", "safety_status", "origin"
    )


def form_submissions_history(
    spark: SparkSession, data_dir: str, today: date = REPORTING_TIME.date()
) -> DataFrame:
    """Return daily, rolling seven-day and cumulative counts per form since field work began."""
    return activity.build_submissions_history(
        _read_current_submissions(spark, data_dir), FIELD_WORK_START, today
    )


def submission_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submission delay statistics per form and week."""
    return activity.compute_weekly_delays(_read_current_submissions(spark, data_dir))


def team_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions and households per worker, per team and overall."""
    workers = read_table(spark, data_dir, "ext_workers")
    return activity.build_team_rollup(
        _read_current_submissions(spark, data_dir), workers
    )


def submission_volume_forecast(
    spark: SparkSession, data_dir: str, today: date = REPORTING_TIME.date()
) -> DataFrame:
    """Return predicted and actual submission counts for the week ending ``today``."""
    forecast_start = today - timedelta(days=forecast.HORIZON_DAYS - 1)
    return forecast.forecast_volume(
        _read_current_submissions(spark, data_dir), forecast_start
    )
