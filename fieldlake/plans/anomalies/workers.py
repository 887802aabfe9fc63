"""Anomaly metrics by worker and supervisor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sort_array,
    try_divide,
)

from fieldlake.functions.text import worker_id
from fieldlake.operators.graph import transitive_closure
from fieldlake.operators.skew import join_small_table
from fieldlake.plans.anomalies.sheets import get_resolved_ids
from fieldlake.sources.workspace import materialize


def build_scorecard(
    visits: DataFrame, detections: DataFrame, resolutions: DataFrame
) -> DataFrame:
    """Compute each worker's share of visits with an anomaly and its ratio to the overall share."""
    visits = visits.select("instance_key", "wid").dropna()
    distinct_detections = (
        detections.select("instance_key", "resolution_id").dropna().distinct()
    )
    flagged = distinct_detections.select(
        "instance_key", lit(True).alias("is_flagged")
    ).distinct()
    visit_counts = materialize(
        visits.join(flagged, "instance_key", "left")
        .groupBy("wid")
        .agg(count("*").alias("visits"), count("is_flagged").alias("flagged_visits"))
    )
    anomaly_counts = (
        distinct_detections.join(visits, "instance_key")
        .select("wid", "resolution_id")
        .distinct()
        .join(get_resolved_ids(resolutions), "resolution_id", "left")
        .groupBy("wid")
        .agg(
            count("*").alias("anomalies"),
            count_if(col("is_resolved").isNull()).alias("open_anomalies"),
        )
    )
    overall_share = visit_counts.agg(F.sum("flagged_visits") / F.sum("visits")).scalar()
    return (
        visit_counts.join(anomaly_counts, "wid", "left")
        .fillna(0)
        .withColumn("flagged_share", col("flagged_visits") / col("visits"))
        .withColumn("relative_rate", try_divide("flagged_share", overall_share))
    )


def expand_reporting_hierarchy(workers: DataFrame) -> DataFrame:
    """Pair each ``wid`` with every ``member`` of its subtree: itself and all its subordinates."""
    edges = workers.select(
        worker_id(col("supervisor_wid")).alias("supervisor"),
        worker_id(col("wid")).alias("wid"),
    )
    worker_ids = edges.select("wid").dropna().distinct()
    subordinates = (
        transitive_closure(edges)
        .toDF("wid", "member")
        .join(worker_ids, "wid", "left_semi")
    )
    return subordinates.union(worker_ids.select("wid", "wid")).distinct()


def build_supervisor_rollup(
    workers: DataFrame, detections: DataFrame, resolutions: DataFrame
) -> DataFrame:
    """Count the distinct anomalies reported to each worker in ``workers`` or their subordinates.

    Anomalies are pre-aggregated by the set of known workers they were reported to. Only these
    counts fan out up the hierarchy, and an anomaly shared by two subordinates is counted once.
    """
    hierarchy = materialize(expand_reporting_hierarchy(workers))
    headcounts = hierarchy.groupBy("wid").agg(count("*").alias("people"))
    recipient = worker_id(col("anomalies_reports_to_wid")).alias("wid")
    assignments = detections.select("resolution_id", recipient).dropna()
    counts_by_recipients = (
        join_small_table(
            assignments, headcounts, ["wid"], ["resolution_id"], "left_semi"
        )
        .groupBy("resolution_id")
        .agg(sort_array(collect_set("wid")).alias("recipients"))
        .join(get_resolved_ids(resolutions), "resolution_id", "left")
        .groupBy("recipients")
        .agg(
            count("*").alias("all"), count_if(col("is_resolved").isNull()).alias("open")
        )
    )
    anomaly_counts = (
        counts_by_recipients.withColumn("member", explode("recipients"))
        .join(hierarchy, "member")
        .drop("member")
        .distinct()
        .groupBy("wid")
        .agg(F.sum("all").alias("anomalies"), F.sum("open").alias("open_anomalies"))
    )
    return headcounts.join(anomaly_counts, "wid", "left").fillna(0)
