"""Failure analysis for job runs: alert reports, failure causes and unalerted failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    format_string,
    from_json,
    get,
    lit,
    max_by,
    md5,
    nullif,
    schema_of_variant,
    try_variant_get,
    when,
)

from fieldlake.functions.dates import format_timestamp
from fieldlake.functions.messages import build_json_message, concat_ordered_lines
from fieldlake.operators.skew import salted_join
from fieldlake.plans.runs.events import (
    TERMINAL_EVENTS,
    RESULT_EVENTS,
    MONITORED_STATE_MACHINES,
    get_failure_alerts,
)
from fieldlake.plans.runs.history import (
    deduplicate_events,
    last_event_value,
    extract_state_machine,
    with_step_names,
)

REPORT_COLUMNS = (
    "event_id",
    "execution_arn",
    "machine",
    "start_time",
    "end_time",
    "step_lines",
)

# Line template and status labels for the steps in a failure report.
STEP_LINE_TEMPLATE = "*Step:* %s - *Status:* %s"
STEP_SUCCEEDED = "Succeeded :white_check_mark:"
STEP_FAILED = "Failed :x:"

_REPORTED_TERMINAL_EVENTS = ("ExecutionSucceeded", "ExecutionFailed")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def select_report_events(alerts_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Select the history events needed to report on the given alerts.

    Few runs fail, so runs without an alert are filtered out before deduplication.
    """
    alerted_history_df = history_df.join(alerts_df, "execution_arn", "left_semi")
    return deduplicate_events(
        alerted_history_df,
        "ExecutionStarted",
        *_REPORTED_TERMINAL_EVENTS,
        *RESULT_EVENTS
    )


def build_failure_reports(alerts_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Build one report per alert with the run's start time, end time and step results.

    ``events_df`` is the output of ``select_report_events``. An alert whose run has no history or
    no steps is still reported. Both inputs are read several times, so materialize or cache them.
    """
    events_df = with_step_names(events_df)
    status_label = when(col("event_type") == "TaskSucceeded", STEP_SUCCEEDED).otherwise(
        STEP_FAILED
    )
    step_line = when(
        col("event_type").isin(*RESULT_EVENTS),
        format_string(STEP_LINE_TEMPLATE, "step_name", status_label),
    )
    runs_df = events_df.groupBy("execution_arn").agg(
        format_timestamp(last_event_value("ts", "ExecutionStarted")).alias(
            "start_time"
        ),
        format_timestamp(last_event_value("ts", *_REPORTED_TERMINAL_EVENTS)).alias(
            "end_time"
        ),
        concat_ordered_lines(col("seq"), step_line).alias("step_lines"),
    )
    return (
        salted_join(alerts_df, runs_df, ["execution_arn"], ["event_id"], "left")
        .fillna("", ["start_time", "end_time", "step_lines"])
        .withColumn("machine", extract_state_machine())
        .select(*REPORT_COLUMNS)
    )


def build_report_message() -> Column:
    """Build a JSON message with the report text to post and its fields for other consumers."""
    title = format_string("*%s Failure Report*", coalesce("machine", lit("")))
    text = concat_ws(
        "\n",
        title,
        concat(lit("*Execution Arn:* "), "execution_arn"),
        concat(lit("*Start time:* "), "start_time"),
        concat(lit("*End time:* "), "end_time"),
        nullif("step_lines", lit("")),
    )
    return build_json_message(
        text, title=title, **{name: col(name) for name in REPORT_COLUMNS}
    )


def aggregate_failure_causes(history_df: DataFrame) -> DataFrame:
    """Count task failures by state machine, error, and the JSON cause's reason and exit code."""
    cause = col("cause")

    # Spark's JSON parser stops after the first value and would accept '{} and more'. To reject
    # trailing content, wrap the cause in an array followed by a sentinel it cannot contain (its
    # own MD5 hash). The cause is valid only if the sentinel is parsed as the second element.
    wrapped_json = concat(lit("["), cause, lit(',{"seal":"'), md5(cause), lit('"}]'))
    schema = "array<struct<reason: variant, container: variant, seal: string>>"
    failures_df = history_df.filter(col("event_type") == "TaskFailed").withColumn(
        "parsed", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    )
    parsed_cause = when(get("parsed", 1)["seal"] == md5(cause), get("parsed", 0))

    def cast_if_type_matches(value: Column, type_name: str) -> Column:
        return when(schema_of_variant(value) == type_name, value.try_cast(type_name))

    exit_code = try_variant_get(parsed_cause["container"], "$.exit_code", "variant")
    cause_kind = (
        when(cause.isNull(), "missing")
        .when(parsed_cause.isNull(), "unreadable")
        .otherwise("json")
    )
    # Drop the long cause strings before the deduplication shuffle.
    distinct_failures_df = failures_df.select(
        "execution_arn",
        "seq",
        "ts",
        "error_name",
        cause_kind.alias("cause_kind"),
        cast_if_type_matches(parsed_cause["reason"], "STRING").alias("reason"),
        cast_if_type_matches(exit_code, "BIGINT").alias("exit_code"),
    ).distinct()
    return distinct_failures_df.groupBy(
        extract_state_machine(), "error_name", "cause_kind", "reason", "exit_code"
    ).agg(
        count("*").alias("failures"),
        count_distinct("execution_arn").alias("runs"),
        F.max("ts").alias("last_seen"),
    )


def find_unalerted_failures(
    history_df: DataFrame,
    events_df: DataFrame,
    monitored_machines: Sequence[str] = MONITORED_STATE_MACHINES,
) -> DataFrame:
    """Find failed, aborted or timed-out runs with no alert, and the reason none was raised."""
    unsuccessful_runs_df = (
        history_df.filter(col("event_type").isin(*TERMINAL_EVENTS))
        .groupBy("execution_arn")
        .agg(
            extract_state_machine(),
            max_by("event_type", "seq").alias("end_type"),
            max_by("ts", "seq").alias("ended_at"),
        )
        .filter(col("end_type") != "ExecutionSucceeded")
    )
    reason = (
        when(
            ~col("machine").isin(list(monitored_machines)).eqNullSafe(True),
            "machine_not_watched",
        )
        .when(col("end_type") != "ExecutionFailed", "status_not_watched")
        .otherwise("event_missing")
    )
    alerted_runs_df = (
        get_failure_alerts(events_df, monitored_machines)
        .select("execution_arn")
        .distinct()
    )
    return unsuccessful_runs_df.join(
        alerted_runs_df, "execution_arn", "left_anti"
    ).withColumn("reason", reason)
