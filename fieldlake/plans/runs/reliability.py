"""Outages, missed runs and input freshness for each site's state machines."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    floor,
    lit,
    map_keys,
    struct,
    when,
)

from fieldlake.functions.dates import (
    MICROS_PER_HOUR,
    epoch_hour,
    micros_between,
    timestamp_ntz_literal,
    span,
)
from fieldlake.functions.names import extract_site_from_execution_arn
from fieldlake.operators.ordered import lead_value, running_sum, scan_in_order
from fieldlake.operators.timeline import as_of_join, count_overlaps
from fieldlake.plans.runs.events import TERMINAL_EVENTS, filter_status_changes
from fieldlake.plans.runs.history import extract_state_machine
from fieldlake.sources.workspace import materialize
from fieldlake.study import PULL_INTERVAL

EXTRACTION_STATE_MACHINE = "FormBatch"
DOWNSTREAM_STATE_MACHINES = (
    "Reporting",
    "Metadata",
    "Analysis",
    "AnomalySheets",
    "DailyUpdates",
)

# Schedule interval of each state machine, in hours.
SCHEDULE_HOURS = {
    "FormBatch": 12,
    "Reporting": 12,
    "Metadata": 24,
    "FormBackup": 24,
    "AnomalySheets": 24,
    "Analysis": 24,
    "DailyUpdates": 24,
}


def find_outages(events_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive failed runs per state machine, with their recovery times."""
    runs_df = (
        filter_status_changes(events_df, "FAILED", "SUCCEEDED")
        .dropna(subset=["state_machine_arn", "execution_arn"])
        .groupBy("state_machine_arn", "execution_arn")
        .agg(
            F.min("event_time").alias("ended_at"),
            bool_or(col("status") == "FAILED").alias("failed"),
        )
    )
    is_failed = col("failed")
    ended_at = col("ended_at")
    running_counts_df = scan_in_order(
        runs_df,
        ["state_machine_arn"],
        ["ended_at", "execution_arn"],
        block=epoch_hour(ended_at),
        successes=running_sum(~is_failed),
    )

    # Gaps and islands: a streak and the success that ends it share the same prior success count.
    streak_id = (col("successes") - (~is_failed).cast("long")).alias("streak")
    first_run = F.min(struct("ended_at", "execution_arn"))
    return (
        running_counts_df.groupBy("state_machine_arn", streak_id)
        .agg(
            first_run["execution_arn"].alias("first_execution_arn"),
            first_run["ended_at"].alias("began_at"),
            count_if(is_failed).alias("failed_runs"),
            F.max(when(~is_failed, ended_at)).alias("recovered_at"),
        )
        .filter(col("failed_runs") > 0)
        .withColumn(
            "recovery_seconds", (col("recovered_at") - col("began_at")).cast("long")
        )
        .drop("streak")
    )


def find_schedule_gaps(
    history_df: DataFrame, now: datetime, since: datetime | None = None
) -> DataFrame:
    """Find intervals up to ``now`` in which a site's state machine missed scheduled runs.

    A run that never starts cannot fail, so it triggers no alert. Every site in the history is
    expected to run every state machine from ``since``, which defaults to the site's first event.
    A run counts as missed once it is half a schedule interval late. ``last_started_at`` is null
    if the gap precedes the first run, and ``resumed_at`` is null if the gap is ongoing.
    """
    schedule_map = create_map(
        *[lit(part) for entry in SCHEDULE_HOURS.items() for part in entry]
    )
    ts = col("ts")
    events_df = history_df.withColumn(
        "site", extract_site_from_execution_arn(col("execution_arn"))
    )
    events_df = events_df.filter(
        col("site").isNotNull() & (ts <= timestamp_ntz_literal(now))
    )
    lower_bounds_df = (
        events_df.groupBy("site")
        .agg(F.min(timestamp_ntz_literal(since) if since else ts).alias("ts"))
        .select(
            "site", explode(map_keys(schedule_map)).alias("machine"), ts, lit(False)
        )
    )
    is_start = (col("event_type") == "ExecutionStarted") & (
        ts >= timestamp_ntz_literal(since or datetime.min)
    )
    starts_df = (
        events_df.filter(is_start)
        .select("site", extract_state_machine(), ts, lit(True).alias("is_start"))
        .filter(col("machine").isin(*SCHEDULE_HOURS))
        .distinct()
    )
    intervals_df = scan_in_order(
        materialize(starts_df.union(lower_bounds_df)),
        ["site", "machine"],
        ["ts", "is_start"],
        block=epoch_hour(ts),
        resumed_at=lead_value(ts),
    )
    gap_micros = micros_between(ts, coalesce("resumed_at", timestamp_ntz_literal(now)))
    elapsed_periods = gap_micros / (schedule_map[col("machine")] * MICROS_PER_HOUR)
    return intervals_df.select(
        "site",
        "machine",
        when(col("is_start"), ts).alias("last_started_at"),
        "resumed_at",
        floor(elapsed_periods - 0.5).alias("missed_runs"),
    ).filter(col("missed_runs") > 0)


def compute_input_freshness(history_df: DataFrame) -> DataFrame:
    """Find each downstream run's last prior successful extraction and count overlapping ones.

    Jobs are triggered on a schedule rather than by data availability, so a run may have read form
    data that was stale or being overwritten.
    """
    event_type = col("event_type")
    machine = col("machine")
    lifecycle_events_df = (
        history_df.filter(event_type.isin("ExecutionStarted", *TERMINAL_EVENTS))
        .withColumns(
            {
                "site": extract_site_from_execution_arn(col("execution_arn")),
                "machine": extract_state_machine(),
            }
        )
        .filter(
            col("site").isNotNull()
            & machine.isin(EXTRACTION_STATE_MACHINE, *DOWNSTREAM_STATE_MACHINES)
        )
    )
    runs_df = materialize(
        lifecycle_events_df.groupBy("execution_arn", "site", "machine")
        .agg(
            F.min(when(event_type == "ExecutionStarted", col("ts"))).alias(
                "started_at"
            ),
            F.max(when(event_type != "ExecutionStarted", col("ts"))).alias("ended_at"),
        )
        .filter(col("started_at").isNotNull())
    )
    is_extraction = machine == EXTRACTION_STATE_MACHINE
    downstream_df = runs_df.filter(~is_extraction)
    refreshes_df = lifecycle_events_df.filter(
        is_extraction & (event_type == "ExecutionSucceeded")
    ).select("site", col("ts").alias("data_as_of"))
    overlaps_df = count_overlaps(
        downstream_df,
        runs_df.filter(is_extraction),
        "site",
        "execution_arn",
        "started_at",
        "ended_at",
    )
    is_fresh = col("data_as_of") >= col("started_at") - span(PULL_INTERVAL)
    return (
        as_of_join(downstream_df, refreshes_df, ["site"], "started_at", "data_as_of")
        .withColumn("stale", ~is_fresh.eqNullSafe(True))
        .join(overlaps_df, "execution_arn", "left")
        .withColumnRenamed("overlaps", "overlapping_extractions")
        .drop("ended_at")
    )
