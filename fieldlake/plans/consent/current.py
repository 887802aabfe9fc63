"""A persisted table of every participant's latest consent state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_size,
    col,
    collect_list,
    collect_set,
    flatten,
    sort_array,
    struct,
)

from fieldlake.plans.consent.nights import night
from fieldlake.sources.keyed_table import KeyedTable

STATE_COLUMNS = ("safety_icf_status", "efficacy_icf_status", "most_recent_visit")


def _get_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["extid"])


def merge_snapshots(snapshots: DataFrame, path: str) -> None:
    """Upsert snapshots into the table. Loads may be replayed, overlap or arrive out of order."""
    updates = snapshots.filter(col("extid").isNotNull()).select(
        "extid", night().alias("last_seen"), *STATE_COLUMNS
    )
    updates = updates.groupBy("extid").agg(
        collect_set("last_seen").alias("nights_seen"), *_latest_state_aggregates()
    )
    _get_state_table(snapshots.sparkSession, path).merge(updates, _merge_state_rows)


def _merge_state_rows(rows: DataFrame) -> DataFrame:
    # Store the distinct run dates rather than a count, so replaying a load is idempotent.
    distinct_run_dates = array_distinct(flatten(collect_list("nights_seen")))
    return rows.groupBy("extid").agg(
        sort_array(distinct_run_dates).alias("nights_seen"), *_latest_state_aggregates()
    )


def _latest_state_aggregates() -> list:
    """Return aggregates for the latest run date and each column's max on it; nulls sort lowest."""
    latest_values = [
        F.max(struct("last_seen", name))[name].alias(name) for name in STATE_COLUMNS
    ]
    return [F.max("last_seen").alias("last_seen"), *latest_values]


def current_states(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per participant; ``still_listed`` flags those in the latest snapshot."""
    table = _get_state_table(spark, path)
    latest_run_date = table.read().agg(F.max("last_seen")).scalar()
    return table.read().select(
        "extid",
        array_min("nights_seen").alias("first_seen"),
        "last_seen",
        array_size("nights_seen").cast("long").alias("nights"),
        *STATE_COLUMNS,
        (col("last_seen") == latest_run_date).alias("still_listed"),
    )
