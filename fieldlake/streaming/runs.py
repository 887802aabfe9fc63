"""Streaming tables derived from status events: run states, failure rates and failure bursts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    current_timestamp,
    explode,
    flatten,
    lit,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from fieldlake.functions.dates import epoch_hour, timestamp_ntz_literal, span
from fieldlake.functions.names import (
    extract_state_machine_name,
    extract_site_from_state_machine_arn,
)
from fieldlake.plans.runs.events import TERMINAL_STATUSES, filter_status_changes
from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.sources.workspace import cached
from fieldlake.streaming.runner import deduplicate_stream, start_stream, upsert_stream

STUCK_AFTER = timedelta(hours=12)
RATE_WINDOW_DAYS = 7
BURST_GAP = timedelta(hours=1)


def _open_states_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["execution_arn"])


def keep_run_states(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track each run's start and first terminal event. A late RUNNING event never reopens a run."""
    is_start = col("status") == "RUNNING"
    end_event = F.min(when(~is_start, struct("event_time", "status")))
    states = (
        filter_status_changes(events, "RUNNING", *TERMINAL_STATUSES)
        .filter(col("execution_arn").isNotNull())
        .groupBy("execution_arn")
        .agg(
            coalesce(end_event["status"], lit("RUNNING")).alias("run_status"),
            F.min(when(is_start, col("event_time"))).alias("started_at"),
            end_event["event_time"].alias("ended_at"),
        )
    )
    return upsert_stream(
        states, _open_states_table(events.sparkSession, folder), interval
    )


def read_run_states(spark: SparkSession, folder: str, now: datetime) -> DataFrame:
    """Read run states, flagging unfinished runs that started over 12 hours ago as ``stuck``."""
    is_stuck = col("ended_at").isNull() & (
        col("started_at") < timestamp_ntz_literal(now - STUCK_AFTER)
    )
    return _open_states_table(spark, folder).read().withColumn("stuck", is_stuck)


def _open_rates_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["machine", "span_start"])


def keep_failure_rates(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Track each state machine's failure rate across all sites in sliding seven-day windows.

    The state holds one row per run, with the date and batch timestamp of each terminal event.
    A batch counts a run only in the windows where no earlier batch has counted it.
    """
    table = _open_rates_table(events.sparkSession, folder)
    # In a stream, ``current_timestamp`` is the batch timestamp and is stable across replays.
    end_event = struct(
        col("event_time").cast("date").alias("day"),
        (col("status") == "FAILED").alias("failed"),
        current_timestamp().alias("batch"),
    )
    runs = (
        filter_status_changes(events, *TERMINAL_STATUSES)
        .dropna(subset=["state_machine_arn", "execution_arn"])
        .withColumn("end", end_event)
        .groupBy(
            extract_state_machine_name(col("state_machine_arn")).alias("machine"),
            "execution_arn",
        )
        .agg(collect_set("end").alias("ends"))
        .withColumn("batch", current_timestamp())
    )

    def aggregate_rates(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("runs", "failed_runs")]
        window_totals = df.groupBy(*table.keys).agg(*sums)
        return window_totals.withColumn(
            "failure_rate", col("failed_runs") / col("runs")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        end_events = col("ends")
        failure_events = F.filter("ends", lambda event: event["failed"])
        run_increments, failure_increments = (
            batch_df.select(
                "machine", explode(_get_new_windows(events_col)), *map(lit, counts)
            )
            for events_col, counts in ((end_events, (1, 0)), (failure_events, (0, 1)))
        )
        increments = run_increments.union(failure_increments).toDF(
            *table.keys, "runs", "failed_runs"
        )
        table.merge(aggregate_rates(increments), aggregate_rates, batch_id)

    return start_stream(runs, folder, write_batch, interval)


def _get_new_windows(end_events: Column) -> Column:
    def get_window_starts(events: Column) -> Column:
        return flatten(
            transform(
                events["day"], lambda day: sequence(day - (RATE_WINDOW_DAYS - 1), day)
            )
        )

    previous_events = F.filter(end_events, lambda event: event["batch"] != col("batch"))
    return array_except(
        get_window_starts(end_events), get_window_starts(previous_events)
    )


def read_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _open_rates_table(spark, folder).read()


def _open_bursts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["site", "first_at"])


def keep_bursts(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Sessionize each site's failures into bursts, with a maximum gap of one hour.

    Each batch's failures are merged with the existing bursts for their sites, so a late failure can
    merge two bursts. Spark's session windows support this only within the watermark.
    """
    table = _open_bursts_table(events.sparkSession, folder)
    failures = (
        filter_status_changes(events, "FAILED")
        .withColumn(
            "site", extract_site_from_state_machine_arn(col("state_machine_arn"))
        )
        .filter(col("site").isNotNull())
        .select(
            "event_id",
            "site",
            col("event_time").alias("first_at"),
            col("event_time").alias("last_at"),
            lit(1).alias("failures"),
            extract_state_machine_name(col("state_machine_arn")).alias("machine"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Failures in the same clock hour always share a burst, so pre-aggregate by site and hour.
        hourly_df = (
            batch_df.groupBy("site", epoch_hour(col("first_at")).alias("hour"))
            .agg(*_burst_aggregations(), collect_set("machine").alias("machine_names"))
            .drop("hour")
        )
        if not table.exists():
            table.upsert(_merge_bursts(hourly_df), batch_id)
            return
        with cached(table.lookup(batch_df.select("site"))) as existing_df:
            table.replace(
                existing_df, _merge_bursts(hourly_df.unionByName(existing_df)), batch_id
            )

    return start_stream(deduplicate_stream(failures), folder, write_batch, interval)


def _burst_aggregations() -> list:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("failures").alias("failures"),
    ]


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each site's bursts that overlap or are at most ``BURST_GAP`` apart."""
    site_window = Window.partitionBy("site").orderBy("first_at")
    prev_max_end = F.max("last_at").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    machine_names = array_distinct(flatten(collect_set("machine_names")))
    return (
        bursts.withColumn("is_new", col("first_at") > prev_max_end + span(BURST_GAP))
        .withColumn("burst_no", count_if("is_new").over(site_window))
        .groupBy("site", "burst_no")
        .agg(*_burst_aggregations(), machine_names.alias("machine_names"))
        .drop("burst_no")
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    machine_count = array_size("machine_names").cast("long").alias("machines")
    return (
        _open_bursts_table(spark, folder)
        .read()
        .select("site", "first_at", "last_at", "failures", machine_count)
    )
