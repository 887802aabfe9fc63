"""Writing, reading and auditing the nightly snapshot history."""

import math
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from fieldlake.errors import InvalidInput
from fieldlake.plans.consent.metrics import has_invalid_date
from fieldlake.plans.consent.nights import night
from fieldlake.plans.scheduled.attempts import RETRY_WAIT_SECONDS, run_with_retries
from fieldlake.sources.catalog import SQL_NAMES, register_parquet
from fieldlake.sources.tables import SCHEMAS

# The audit keeps the distinct rows of a task in memory, at a few hundred bytes each.
AUDIT_ROWS_PER_TASK = 500_000

# Salt buckets per id, to limit skew: the placeholder id can account for much of a snapshot.
_SHARES = 256


def overwrite_snapshot_partitions(snapshots: DataFrame, history_path: str) -> None:
    """Write snapshots, overwriting only the ``run_date`` partitions they contain.

    Spark writes a dynamic partition overwrite to a staging directory and commits it only after
    every task has succeeded, so an interrupted write leaves no partial partition.
    """
    writer = snapshots.hint("rebalance", "run_date").write.partitionBy("run_date")
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        history_path, "overwrite"
    )


def store_nightly_snapshot(
    spark: SparkSession,
    run_date: date,
    take_snapshot: Callable[[date], DataFrame],
    history_path: str,
    log_path: str,
    wait_seconds: float = RETRY_WAIT_SECONDS,
) -> None:
    """Take the nightly snapshot and write it to the ``run_date`` partition, retrying on failure.

    An empty snapshot would silently overwrite nothing, so it is treated as a failure.
    """

    def write_snapshot() -> None:
        snapshot = take_snapshot(run_date).withColumn(
            "run_date", lit(run_date.isoformat())
        )
        write_metrics = Observation()
        overwrite_snapshot_partitions(
            snapshot.observe(write_metrics, count("*").alias("rows")), history_path
        )
        if not write_metrics.get.get("rows"):
            raise InvalidInput(f"the snapshot of {run_date} is empty")

    run_name = f"snapshot-{run_date}"
    run_with_retries(
        spark,
        run_name,
        {"snapshot": write_snapshot},
        log_path,
        wait_seconds=wait_seconds,
    )


def register_history(spark: SparkSession, history_path: str) -> None:
    """Register the stored history as metadata.icf_hist, partitioned by ``run_date``."""
    register_parquet(
        spark, SQL_NAMES["icf_hist"], history_path, SCHEMAS["icf_hist"], "run_date"
    )


def filter_snapshot_dates(history: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the rows for ``run_dates``, comparing dates as strings to allow partition pruning."""
    snapshots = history.filter(
        col("run_date").isin([run_date.isoformat() for run_date in run_dates])
    )
    return snapshots.select(
        night(), "extid", "most_recent_visit", "starting_safety_status"
    )


def compute_snapshot_counts(history: DataFrame) -> DataFrame:
    """Count rows, participants and unverified rows per run date, to validate a load."""
    return history.groupBy(night()).agg(
        count("*").alias("row_count"),
        count_distinct("extid").alias("participants"),
        count_if(col("safety_icf_status").isNull()).alias("unverified_rows"),
    )


def _count_rows_per_participant(history: DataFrame) -> DataFrame:
    """Count ``rows``, ``distinct_rows`` and ``bad_date_rows`` per run date and extid.

    Nearly all rows are distinct, and they compress so well that one input split holds many
    millions. They are therefore repartitioned before grouping, with partitions scaled to row count.
    """
    default_parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(history.count() / AUDIT_ROWS_PER_TASK)
    )
    copies = col("copies")
    salted_keys = ["run_date", "extid", "_share"]
    count_exprs = {
        "rows": F.sum(copies),
        "distinct_rows": count("*"),
        "bad_date_rows": F.sum(when(has_invalid_date(), copies)),
    }
    return (
        history.withColumn("_share", pmod(xxhash64(*history.columns), lit(_SHARES)))
        .repartition(num_partitions, *salted_keys)
        .groupBy(*history.columns, "_share")
        .agg(count("*").alias("copies"))
        .groupBy(*salted_keys)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .select(night(), "extid", *count_exprs)
        .repartition(num_partitions, "run_date", "extid")
        .groupBy("run_date", "extid")
        .agg(*[F.sum(name).alias(name) for name in count_exprs])
    )


def audit_snapshots(history: DataFrame) -> DataFrame:
    """Return data quality counts per calendar day; all counts are 0 for a day with no snapshot."""
    participant_counts = _count_rows_per_participant(history)
    has_extid = col("extid").isNotNull()
    count_exprs = {
        "row_count": F.sum("rows"),
        "repeated_rows": F.sum(col("rows") - col("distinct_rows")),
        "null_extids": F.sum(when(~has_extid, col("rows"))),
        "conflicting_extids": count_if(has_extid & (col("distinct_rows") > 1)),
        "bad_date_rows": F.sum("bad_date_rows"),
    }
    nightly_counts = participant_counts.groupBy("run_date").agg(
        struct(*[expr.alias(name) for name, expr in count_exprs.items()]).alias(
            "counts"
        )
    )

    # Collect one map entry per run date, so gaps can be filled without rescanning the history.
    calendar = nightly_counts.agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days"),
        map_from_entries(collect_list(struct("run_date", "counts"))).alias("by_night"),
    )
    counts_for_date = try_element_at("by_night", col("run_date"))
    return calendar.select(explode("days").alias("run_date"), "by_night").select(
        "run_date",
        *[zeroifnull(counts_for_date[name]).alias(name) for name in count_exprs],
    )
