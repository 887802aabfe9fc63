"""Constants and filters for execution history events and event bus status events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fieldlake.functions.names import extract_state_machine_name

# Source and detail type that identify an execution status change on the event bus.
STATUS_SOURCE = "aws.states"
STATUS_DETAIL_TYPE = "Step Functions Execution Status Change"

TERMINAL_STATUSES = ("SUCCEEDED", "FAILED", "ABORTED", "TIMED_OUT")

# History event types that end a run, and those that record a step result.
TERMINAL_EVENTS = (
    "ExecutionSucceeded",
    "ExecutionFailed",
    "ExecutionAborted",
    "ExecutionTimedOut",
)
RESULT_EVENTS = ("TaskSucceeded", "TaskFailed")

# State machines whose failures trigger an alert.
MONITORED_STATE_MACHINES = (
    "FormBatch",
    "Reporting",
    "FormBackup",
    "AnomalySheets",
    "Metadata",
)


def filter_status_changes(events_df: DataFrame, *statuses: str) -> DataFrame:
    """Filter to status changes matching ``statuses`` and flatten ``detail``. Supports streaming."""
    return events_df.filter(
        (col("event_source") == STATUS_SOURCE)
        & (col("detail_type") == STATUS_DETAIL_TYPE)
        & col("detail.status").isin(*statuses)
    ).select("event_id", "event_time", "detail.*")


def get_failure_alerts(
    events_df: DataFrame, monitored_machines: Sequence[str] = MONITORED_STATE_MACHINES
) -> DataFrame:
    """Return failure events for monitored state machines, including duplicate deliveries."""
    failures_df = filter_status_changes(events_df, "FAILED")
    return failures_df.filter(
        extract_state_machine_name(col("state_machine_arn")).isin(
            list(monitored_machines)
        )
    )
