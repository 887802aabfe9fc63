"""Anomaly trends over time, and the frequency and co-occurrence of anomaly types.

Forms and anomaly types are configured manually, so their cardinality stays low at any data volume.
Window functions here run over per-form and per-type aggregates, never over raw detections.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    posexplode,
    row_number,
    sort_array,
    stack,
    unix_date,
    when,
    zeroifnull,
)

from fieldlake.functions.dates import MICROS_PER_HOUR, micros_between, week_start
from fieldlake.operators.quantiles import (
    nearest_rank_percentile,
    build_ranked_histogram,
)
from fieldlake.operators.timeline import as_of_join
from fieldlake.plans.anomalies.digest import CLOSED_FORMS, TOP_N
from fieldlake.sources.workspace import materialize

# Minimum fraction of all detections for a (worker, anomaly type) pair to be a heavy hitter.
HEAVY_HITTER_FRACTION = 0.0015


def compute_burn_down(detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Count the anomalies opened, closed and still open per form and day.

    An anomaly closes on the later of its first resolution and first detection, and never reopens.
    """
    anomalies = (
        detections.dropna(subset=["resolution_id", "form_id", "detected_at"])
        .groupBy("resolution_id")
        .agg(
            F.min("form_id").alias("form_id"),
            F.min("detected_at").cast("date").alias("opens"),
        )
        .filter(~col("form_id").isin(*CLOSED_FORMS))
    )
    first_resolutions = resolutions.groupBy("resolution_id").agg(
        F.min("resolved_at").cast("date").alias("resolved_on")
    )
    close_date = when(col("resolved_on").isNotNull(), greatest("opens", "resolved_on"))
    events = stack(lit(2), "opens", lit(True), close_date, lit(False))
    daily_counts = (
        anomalies.join(first_resolutions, "resolution_id", "left")
        .select("form_id", events.alias("report_date", "is_opening"))
        .filter(col("report_date").isNotNull())
        .groupBy("form_id", "report_date")
        .agg(
            count_if("is_opening").alias("opened"),
            count_if(~col("is_opening")).alias("closed"),
        )
    )
    cumulative_window = Window.partitionBy("form_id").orderBy("report_date")
    return daily_counts.withColumn(
        "still_open", F.sum(col("opened") - col("closed")).over(cumulative_window)
    )


def compute_resolution_times(
    detections: DataFrame, resolutions: DataFrame
) -> DataFrame:
    """Summarize the hours from first detection to the next resolution, per anomaly type."""
    anomalies = (
        detections.dropna(subset=["resolution_id", "anomalies_id", "detected_at"])
        .groupBy("anomalies_id", "resolution_id")
        .agg(F.min("detected_at").alias("found_at"))
    )
    matched = as_of_join(
        anomalies,
        resolutions,
        ["resolution_id"],
        "found_at",
        "resolved_at",
        forward=True,
    )
    duration_micros = micros_between(col("found_at"), col("resolved_at")).alias("wait")
    duration_histogram = build_ranked_histogram(
        materialize(matched.select("anomalies_id", duration_micros)),
        ["anomalies_id"],
        "wait",
        block_width=MICROS_PER_HOUR,
    )
    total_hours = F.sum(col("wait") / MICROS_PER_HOUR * col("frequency"))
    return duration_histogram.groupBy("anomalies_id").agg(
        F.sum("frequency").alias("anomalies"),
        zeroifnull(F.max("total")).alias("resolved"),
        (total_hours / F.max("total")).alias("mean_hours"),
        (nearest_rank_percentile("wait", 50) / MICROS_PER_HOUR).alias("median_hours"),
        (nearest_rank_percentile("wait", 90) / MICROS_PER_HOUR).alias("p90_hours"),
    )


def get_weekly_top_anomalies(detections: DataFrame) -> DataFrame:
    """Return each week's top ten anomaly types, with their count and rank in the previous week."""
    week = col("week_start")
    rank_window = Window.partitionBy(week).orderBy(desc("anomalies"), "anomalies_id")
    ranked = (
        detections.dropna(subset=["resolution_id", "anomalies_id", "detected_at"])
        .groupBy(week_start(col("detected_at")).alias("week_start"), "anomalies_id")
        .agg(count_distinct("resolution_id").alias("anomalies"))
        .withColumn("place", row_number().over(rank_window))
    )
    previous_week_window = (
        Window.partitionBy("anomalies_id").orderBy(unix_date(week)).rangeBetween(-7, -7)
    )
    return ranked.select(
        week,
        "place",
        "anomalies_id",
        "anomalies",
        zeroifnull(F.max("anomalies").over(previous_week_window)).alias(
            "previous_anomalies"
        ),
        F.max("place").over(previous_week_window).alias("previous_place"),
    ).filter(col("place") <= TOP_N)


def compute_cooccurrence(detections: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of anomaly types in the same submission.

    Avoids a self-join on detections: submissions are first grouped by their set of anomaly types,
    and each distinct set is exploded into pairs once, however many submissions share it.
    """
    combinations = materialize(
        detections.dropna(subset=["instance_key", "anomalies_id"])
        .groupBy("instance_key")
        .agg(sort_array(collect_set("anomalies_id")).alias("kinds"))
        .groupBy("kinds")
        .agg(count("*").alias("submissions"))
    )
    submission_count = F.sum("submissions")
    type_counts = (
        combinations.withColumn("kind", explode("kinds"))
        .groupBy("kind")
        .agg(submission_count)
    )
    remaining_types = F.slice("kinds", col("index") + 2, array_size("kinds"))
    pair_counts = (
        combinations.select("*", posexplode("kinds").alias("index", "anomaly_a"))
        .withColumn("anomaly_b", explode(remaining_types))
        .groupBy("anomaly_a", "anomaly_b")
        .agg(submission_count.alias("together"))
    )
    unscaled_lift = col("together") / col("with_a") / col("with_b")
    return (
        pair_counts.join(type_counts.toDF("anomaly_a", "with_a"), "anomaly_a")
        .join(type_counts.toDF("anomaly_b", "with_b"), "anomaly_b")
        .withColumn("lift", unscaled_lift * combinations.agg(submission_count).scalar())
        .select("anomaly_a", "anomaly_b", "together", "with_a", "with_b", "lift")
    )


def find_heavy_hitters(
    detections: DataFrame, min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return the (worker, anomaly type) pairs with at least ``min_fraction`` of all detections.

    Partial aggregation runs before the shuffle, so exact counts cost no more than a sketch.
    """
    keys = ["anomalies_reports_to_wid", "anomalies_id"]
    counts = (
        detections.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("reports"))
    )
    counts = materialize(counts)
    return counts.filter(
        col("reports") >= min_fraction * counts.agg(F.sum("reports")).scalar()
    )
