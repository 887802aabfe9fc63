"""Submission volume, delay and worker metrics. ``current`` holds the latest submission versions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    element_at,
    explode,
    grouping_id,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from fieldlake.functions.dates import iso_date, week_start
from fieldlake.functions.text import worker_id
from fieldlake.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from fieldlake.operators.skew import join_small_table

# Lookback window of the daily digest in days, including today.
DIGEST_DAYS = 7

UNKNOWN = "(none)"


def compute_daily_counts(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count ``submissions`` per ``form_id`` and ``day`` in a date range, zero-filling gaps."""
    day = col("day")
    counts = df.groupBy(
        "form_id", when(day.between(start_date, end_date), day).alias("day")
    ).count()
    counts_by_day = map_from_entries(
        collect_list(when(day.isNotNull(), struct(day, "count")))
    )
    return (
        counts.groupBy("form_id")
        .agg(counts_by_day.alias("by_day"))
        .withColumn("day", explode(sequence(lit(start_date), lit(end_date))))
        .select(
            "form_id",
            day,
            zeroifnull(try_element_at("by_day", day)).alias("submissions"),
        )
    )


def build_submissions_history(
    current: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return daily, rolling seven-day and cumulative counts per form over an inclusive date range."""
    # Bucket all dates before the first seven-day window into a single lead-in day.
    lead_in_date = start_date - timedelta(days=DIGEST_DAYS)
    day = iso_date(col("todays_date"))
    form_dates = current.select(
        "form_id", when(day < lead_in_date, lead_in_date).otherwise(day).alias("day")
    )

    cumulative_window = Window.partitionBy("form_id").orderBy("day")
    rolling_window = cumulative_window.rowsBetween(1 - DIGEST_DAYS, Window.currentRow)
    return (
        compute_daily_counts(form_dates, lead_in_date, end_date)
        .select(
            "form_id",
            col("day").alias("report_date"),
            col("submissions").alias("submissions_today"),
            F.sum("submissions").over(rolling_window).alias("submissions_p7d"),
            F.sum("submissions").over(cumulative_window).alias("submissions_to_date"),
        )
        .filter(col("report_date") >= start_date)
    )


def compute_weekly_delays(current: DataFrame) -> DataFrame:
    """Summarize the delay in days from device date to server receipt, per form and receipt week."""
    delay = col("delay")
    frequency = col("frequency")
    delays = current.select(
        "form_id",
        week_start(col("submitted_at")).alias("week_start"),
        datediff("submitted_at", iso_date(col("todays_date"))).alias("delay"),
    ).filter(delay.isNotNull())
    group_keys = ["form_id", "week_start"]
    return (
        build_ranked_histogram(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.sum(frequency).alias("submission_count"),
            nearest_rank_percentile("delay", 50).alias("median_days"),
            nearest_rank_percentile("delay", 95).alias("p95_days"),
            zeroifnull(F.sum(when(delay >= DIGEST_DAYS, frequency))).alias("too_late"),
            zeroifnull(F.sum(when(delay < 0, frequency))).alias("future_dated"),
        )
    )


def build_team_rollup(current: DataFrame, workers: DataFrame) -> DataFrame:
    """Count submissions, households and active days per worker, per team and overall."""
    wid = worker_id(col("wid"))
    teams = workers.groupBy(wid.alias("wid")).agg(F.min("team").alias("team"))
    day = col("submitted_at").cast("date").alias("day")
    activity = current.select(
        coalesce(wid, lit(UNKNOWN)).alias("wid"), "landing_id", "hhid", day
    )
    activity = join_small_table(
        activity, teams, ["wid"], ["landing_id"], "left"
    ).fillna({"team": UNKNOWN})

    # A rollup of empty input has no grand total, so add an all-null row that affects no counts.
    placeholder_row = current.sparkSession.range(1, numPartitions=1).select()
    grain = element_at(lit(["worker", "team", "all"]), bit_count(grouping_id()) + 1)
    return (
        activity.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("team", "wid")
        .agg(
            grain.alias("grain"),
            count("day").alias("submission_count"),
            count_distinct("hhid").alias("households"),
            count_distinct("day").alias("active_days"),
        )
        .filter((col("submission_count") > 0) | (col("grain") == "all"))
        .select("grain", "team", "wid", "submission_count", "households", "active_days")
    )
