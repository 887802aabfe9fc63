"""Run date helpers and aggregation of the history to one row per participant and run date.

The history is heavily skewed towards the placeholder ID. After aggregation, each participant has at
most one row per run date, so windows can safely be partitioned by participant.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, posexplode, sort_array


def night() -> Column:
    """Cast ``run_date``, which the history stores as a string, to a date."""
    return col("run_date").cast("date").alias("run_date")


def get_run_date_range(history: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest run dates, or (None, None) if the history is empty."""
    min_date, max_date = (
        history.select(night()).agg(F.min("run_date"), F.max("run_date")).first()
    )
    return min_date, max_date


def build_run_calendar(history: DataFrame) -> DataFrame:
    """Return each ``run_date`` with its ``previous_night`` and ``next_night``, skipping gaps.

    The result has at most one row per calendar day, so it is always small enough to broadcast.
    """
    run_dates = history.select("run_date").distinct().select(night())
    sorted_dates = run_dates.agg(sort_array(collect_set("run_date")).alias("nights"))
    return sorted_dates.select(
        "nights", posexplode("nights").alias("index", "run_date")
    ).select(
        "run_date",
        get("nights", col("index") - 1).alias("previous_night"),
        get("nights", col("index") + 1).alias("next_night"),
    )


def aggregate_nightly_values(history: DataFrame, *columns: str) -> DataFrame:
    """Return the maximum non-null value of each column per participant and run date."""
    return (
        history.filter(col("extid").isNotNull())
        .groupBy("extid", night())
        .agg(*[F.max(name).alias(name) for name in columns])
    )
