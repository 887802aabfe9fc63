"""Aggregate execution history events into step results and run outcomes.

Only state-entered events carry the state name, so it is forward-filled to subsequent events.
A run stuck in a loop can have an unbounded number of events, so runs are scanned in blocks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    replace,
    shiftright,
    try_divide,
    when,
)

from fieldlake.functions.dates import MICROS_PER_SECOND, micros_between
from fieldlake.functions.names import machine_of_run
from fieldlake.operators import ordered
from fieldlake.operators.skew import salted_join
from fieldlake.plans.runs.events import TERMINAL_EVENTS, RESULT_EVENTS

# Per-run event limit for step results: one page of the workflow service's execution history.
MAX_EVENTS = 300

_SEQ_BLOCK_BITS = 14


def deduplicate_events(history_df: DataFrame, *event_types: str) -> DataFrame:
    """Deduplicate events, optionally keeping only ``event_types`` and state-entered events."""
    events_df = history_df.select(
        "execution_arn", "seq", "event_type", "ts", "state_entered.state_name"
    )
    if event_types:
        is_state_entered = col("state_name").isNotNull()
        events_df = events_df.filter(
            col("event_type").isin(*event_types) | is_state_entered
        )
    return events_df.distinct()


def with_step_names(events_df: DataFrame, **scans: ordered.Scan) -> DataFrame:
    """Add a forward-filled ``step_name`` ('' before the first state) and any extra scan columns."""
    scanned_df = ordered.scan_in_order(
        events_df,
        ["execution_arn"],
        ["seq"],
        block=shiftright("seq", _SEQ_BLOCK_BITS),
        step_name=ordered.last_non_null(col("state_name")),
        **scans,
    )
    return scanned_df.fillna({"step_name": ""}).drop("state_name")


def last_event_value(column: str, *event_types: str) -> Column:
    """Build an aggregate that takes ``column`` from a run's last event of the given types."""
    return max_by(column, when(col("event_type").isin(*event_types), col("seq")))


def extract_state_machine() -> Column:
    return machine_of_run(col("execution_arn")).alias("machine")


def get_step_results(history_df: DataFrame, max_events: int = MAX_EVENTS) -> DataFrame:
    """Return the step results in each run's first ``max_events`` events, one row per attempt."""
    is_result = col("event_type").isin(*RESULT_EVENTS)
    events_df = with_step_names(
        deduplicate_events(history_df),
        event_no=ordered.position(),
        run_events=ordered.group_size(),
        step_no=ordered.running_sum(is_result),
    )
    return events_df.filter(is_result & (col("event_no") <= max_events)).select(
        "execution_arn",
        "seq",
        col("step_no").cast("int"),
        "step_name",
        replace("event_type", lit("Task")).alias("step_result"),
        (col("run_events") > max_events).alias("truncated"),
    )


def summarise_runs(history_df: DataFrame) -> DataFrame:
    """Return one row per run with its timings, outcome, step counts and last failed step."""
    started_at = last_event_value("ts", "ExecutionStarted")
    ended_at = last_event_value("ts", *TERMINAL_EVENTS)
    outcome = replace(
        last_event_value("event_type", *TERMINAL_EVENTS), lit("Execution")
    )
    step_name = coalesce("last_failed_step", lit(""))
    return (
        deduplicate_events(history_df)
        .groupBy("execution_arn")
        .agg(
            extract_state_machine(),
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            coalesce(outcome, lit("Unfinished")).alias("outcome"),
            micros_between(started_at, ended_at).alias("duration_us"),
            count("*").alias("event_count"),
            count_if(col("event_type") == "TaskSucceeded").alias("steps_succeeded"),
            count_if(col("event_type") == "TaskFailed").alias("steps_failed"),
        )
        .join(_get_last_failed_steps(history_df), "execution_arn", "left")
        .withColumn("last_failed_step", when(col("steps_failed") > 0, step_name))
    )


def _get_last_failed_steps(history_df: DataFrame) -> DataFrame:
    """Return the last state entered before the final task failure, for the few runs with one."""
    failures_df = history_df.filter(col("event_type") == "TaskFailed")
    failures_df = failures_df.groupBy("execution_arn").agg(
        F.max("seq").alias("failed_at")
    )
    states_df = history_df.select(
        "execution_arn", "seq", "state_entered.state_name"
    ).dropna()
    return (
        salted_join(states_df, failures_df, ["execution_arn"], ["seq"])
        .filter(col("seq") <= col("failed_at"))
        .groupBy("execution_arn")
        .agg(max_by("state_name", "seq").alias("last_failed_step"))
    )


def compute_attempt_statistics(history_df: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, retry recoveries and durations per state machine and step."""
    event_type = col("event_type")
    attempt_end_events = ("TaskTimedOut", *RESULT_EVENTS)
    is_success = event_type == "TaskSucceeded"
    attempts_df = with_step_names(
        deduplicate_events(history_df, "TaskStarted", *attempt_end_events),
        started_at=ordered.last_non_null(when(event_type == "TaskStarted", col("ts"))),
    ).filter(event_type.isin(*attempt_end_events))
    run_stats_df = (
        attempts_df.withColumn(
            "seconds", micros_between(col("started_at"), col("ts")) / MICROS_PER_SECOND
        )
        .groupBy("execution_arn", "step_name")
        .agg(
            count("*").alias("attempts"),
            count_if(~is_success).alias("failures"),
            max_by(is_success, "seq").alias("ended_well"),
            count("seconds").alias("timed"),
            F.sum("seconds").alias("all_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )
    return run_stats_df.groupBy(extract_state_machine(), "step_name").agg(
        count("*").alias("runs"),
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        count_if((col("failures") > 0) & col("ended_well")).alias("recovered_runs"),
        try_divide(F.sum("all_seconds"), F.sum("timed")).alias("mean_seconds"),
        F.max("max_seconds").alias("max_seconds"),
    )
