"""Job run queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.runs import events, failures, history, reliability
from fieldlake.sources.tables import read_table, read_tables
from fieldlake.sources.workspace import materialize
from fieldlake.study import REPORTING_TIME


def _read_execution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "execution_history")


def step_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the step results in the first 300 events of each run."""
    return history.get_step_results(_read_execution_history(spark, data_dir))


def execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's timings, outcome and last failed step."""
    return history.summarise_runs(_read_execution_history(spark, data_dir))


def step_attempt_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts, retry recoveries and attempt durations for each step."""
    return history.compute_attempt_statistics(_read_execution_history(spark, data_dir))


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated failure events for the monitored state machines."""
    return events.get_failure_alerts(
        read_table(spark, data_dir, "status_events")
    ).distinct()


def failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build step-level failure reports for all alerts to date in a single batch."""
    alerts_df = materialize(
        failure_alerts(spark, data_dir).select("event_id", "execution_arn")
    )
    report_events_df = materialize(
        failures.select_report_events(
            alerts_df, _read_execution_history(spark, data_dir)
        )
    )
    return failures.build_failure_reports(alerts_df, report_events_df)


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count task failures by state machine, error, reason and exit code."""
    return failures.aggregate_failure_causes(_read_execution_history(spark, data_dir))


def unalerted_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed, aborted or timed-out runs with no alert, and the reason none was raised."""
    return failures.find_unalerted_failures(
        *read_tables(spark, data_dir, "execution_history", "status_events")
    )


def machine_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure streaks and time to recovery for each site's state machines."""
    return reliability.find_outages(read_table(spark, data_dir, "status_events"))


def missed_runs(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Find scheduled runs that never started, which failure alerts cannot detect."""
    return reliability.find_schedule_gaps(
        _read_execution_history(spark, data_dir), now, since
    )


def run_input_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return form data freshness and the overlapping extraction count for each downstream run."""
    return reliability.compute_input_freshness(_read_execution_history(spark, data_dir))
