"""Consent backlog reports: size, age, turnover and the follow-up list."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    lag,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fieldlake.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from fieldlake.plans.consent.metrics import icf_metrics, get_metric_names
from fieldlake.plans.consent.nights import build_run_calendar, get_run_date_range
from fieldlake.plans.visits.participants import get_visit_attendance


def summarize_aging(metrics: DataFrame) -> DataFrame:
    """Aggregate row counts, participant counts and ages per run date, metric and aging group."""
    return metrics.groupBy("run_date", "metric", "metric_aging_group").agg(
        count("*").alias("metric_rows"),
        count_distinct("extid").alias("participants"),
        avg("age").alias("mean_age"),
        F.max("age").alias("max_age"),
    )


def compute_age_quantiles(metrics: DataFrame) -> DataFrame:
    """Compute the p50, p90 and p99 backlog ages per run date and metric.

    Ages are whole days, so their histogram is exact and smaller than a quantile sketch.
    """
    keys = ["run_date", "metric"]
    age_histogram = build_ranked_histogram(
        metrics.filter(col("age").isNotNull()), keys, "age"
    )
    return age_histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("aged_rows"),
        *[
            nearest_rank_percentile("age", percent).alias(f"p{percent}_age")
            for percent in (50, 90, 99)
        ],
    )


def compute_backlog_flow(history: DataFrame) -> DataFrame:
    """Count the participants in, entering and leaving the backlog per run date and metric."""
    # The collect_set for each participant and metric is bounded by the number of run dates.
    transition_counts = (
        icf_metrics(history)
        .filter(col("extid").isNotNull())
        .groupBy("extid", "metric")
        .agg(sort_array(collect_set("run_date")).alias("nights"))
        .select("metric", "nights", posexplode("nights").alias("index", "run_date"))
        .groupBy(
            "run_date",
            "metric",
            get("nights", col("index") - 1).alias("last_in_backlog"),
        )
        .agg(count("*").alias("participants"))
    )
    all_metrics = lit(get_metric_names("unresolved", "unverified", "missing"))
    carryover_count = when(
        col("last_in_backlog") == col("previous_night"), col("participants")
    )
    nightly_counts = (
        build_run_calendar(history)
        .withColumn("metric", explode(all_metrics))
        .join(transition_counts, ["run_date", "metric"], "left")
        .groupBy("run_date", "metric")
        .agg(
            zeroifnull(F.sum("participants")).alias("backlog"),
            zeroifnull(F.sum(carryover_count)).alias("stayed"),
        )
    )
    previous_backlog = lag("backlog", 1, 0).over(
        Window.partitionBy("metric").orderBy("run_date")
    )
    return nightly_counts.select(
        "run_date",
        "metric",
        "backlog",
        (col("backlog") - col("stayed")).alias("entered"),
        (previous_backlog - col("stayed")).alias("cleared"),
    )


def build_followup_list(
    history: DataFrame, visits: DataFrame, individuals: DataFrame
) -> DataFrame:
    """List the latest snapshot's overdue and missing forms with each participant's last visit."""
    # Use a literal date so the filter is pushed down and the scan skips other run dates.
    latest_run_date = lit(get_run_date_range(history)[1]).cast("date")
    needs_followup = col("metric_aging_group").isNotNull() | col("metric").isin(
        get_metric_names("missing")
    )
    forms = (
        icf_metrics(history.filter(col("run_date") == latest_run_date.cast("string")))
        .filter(col("extid").isNotNull() & needs_followup)
        .groupBy("extid", "metric")
        .agg(F.max("age").alias("age"))
    )
    last_visits = (
        get_visit_attendance(
            visits.filter(col("todays_date") <= latest_run_date), individuals
        )
        .groupBy("extid")
        .agg(F.max(struct("todays_date", "parent_key", "hhid", "wid")).alias("last"))
    )
    return forms.join(last_visits, "extid", "left").select(
        "extid",
        "metric",
        "age",
        col("last.todays_date").alias("last_visit_date"),
        "last.hhid",
        "last.wid",
    )
