"""Queue failure reports from the status stream as JSON messages and forward them to an outbox.

The queue and outbox are folders with one subfolder per batch and one message per line. Only
committed subfolders are read, and they are never rewritten.
"""

from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldlake.plans.runs.events import MONITORED_STATE_MACHINES, get_failure_alerts
from fieldlake.plans.runs.failures import (
    REPORT_COLUMNS,
    select_report_events,
    build_failure_reports,
    build_report_message,
)
from fieldlake.sources import storage
from fieldlake.sources.sinks import write_messages_once
from fieldlake.sources.tables import read_parquet
from fieldlake.sources.workspace import cached
from fieldlake.streaming.runner import deduplicate_stream, start_stream


def queue_failure_reports(
    events: DataFrame,
    history_path: str,
    folder: str,
    interval: str | None = None,
    watched: Sequence[str] = MONITORED_STATE_MACHINES,
) -> StreamingQuery:
    """Write one message to ``<folder>/queue`` per failure of a monitored state machine.

    Events redelivered by the event bus are deduplicated. The history files are listed again for
    each batch, so a long-running query picks up runs that started after it did.
    """
    alerts = get_failure_alerts(events, watched).select("event_id", "execution_arn")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        history = read_parquet(batch_df.sparkSession, history_path, "execution_history")
        with cached(select_report_events(batch_df, history)) as report_events:
            messages = build_failure_reports(batch_df, report_events).select(
                build_report_message()
            )
            write_messages_once(messages, f"{folder}/queue/{batch_id}")

    return start_stream(deduplicate_stream(alerts), folder, write_batch, interval)


def forward_messages(spark: SparkSession, folder: str) -> None:
    """Copy pending messages from the queue to ``<folder>/outbox`` unchanged.

    Batches are forwarded in order, so only those newer than the latest outbox batch are checked.
    """
    last_sent_id = next(_committed(spark, f"{folder}/outbox"), -1)
    pending_ids = takewhile(
        lambda batch_id: batch_id > last_sent_id, _committed(spark, f"{folder}/queue")
    )
    for batch_id in sorted(pending_ids):
        messages = spark.read.text(f"{folder}/queue/{batch_id}")
        write_messages_once(messages, f"{folder}/outbox/{batch_id}")


def forward_while_running(
    spark: SparkSession, query: StreamingQuery, folder: str, poll_seconds: int = 2
) -> None:
    """Poll the streaming query and forward its queued messages until it terminates."""
    last_progress_ts = None
    while not query.awaitTermination(poll_seconds):
        if (progress := query.lastProgress) and progress.timestamp != last_progress_ts:
            last_progress_ts = progress.timestamp
            forward_messages(spark, folder)
    forward_messages(spark, folder)


def read_sent_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read the failure reports committed to the outbox."""
    paths = [
        f"{folder}/outbox/{batch_id}"
        for batch_id in _committed(spark, f"{folder}/outbox")
    ]
    schema = ", ".join(f"{name} string" for name in REPORT_COLUMNS)
    return spark.read.schema(schema).json(paths, mode="FAILFAST")


def _committed(spark: SparkSession, folder: str) -> Iterator[int]:
    """Return the IDs of committed batches, newest first."""
    batch_ids = [
        int(name) for name in storage.list_names(spark, folder) if name.isdecimal()
    ]
    return (
        n
        for n in sorted(batch_ids, reverse=True)
        if storage.is_complete(spark, f"{folder}/{n}")
    )
