"""Anomaly query entry points, each reading its input tables from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.anomalies import digest, risk, rules, sheets, trends, workers
from fieldlake.plans.submissions.versions import get_current_versions
from fieldlake.sources.tables import read_table, read_tables
from fieldlake.sources.workspace import new_scratch_path
from fieldlake.study import TRAINING_CUTOFF


def _read_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "anomalies_detection")


def _read_detections_and_resolutions(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "anomalies_detection", "anomalies_resolution")


def _count_by_form(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        digest.count_anomalies_by_value(df, "form_id")
        for df in _read_detections_and_resolutions(spark, data_dir)
    ]


def _query_top_items(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    counts = digest.count_anomalies_by_value(_read_detections(spark, data_dir), column)
    return digest.get_top_items(counts, column).withColumnRenamed("item", column)


def anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current submissions against the rule table and write the anomalies file."""
    submissions, rule_table = read_tables(
        spark, data_dir, "submissions", "anomaly_rules"
    )
    folder = new_scratch_path(spark, "detection")
    findings = rules.detect_and_publish(
        get_current_versions(submissions),
        rule_table,
        f"{folder}/anomalies_detection",
        folder,
    )
    return findings.select(*rules.ANOMALY_COLUMNS)


def rule_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each rule checks and fires on, to identify unused or noisy rules."""
    submissions, rule_table = read_tables(
        spark, data_dir, "submissions", "anomaly_rules"
    )
    return rules.compute_rule_hit_rates(get_current_versions(submissions), rule_table)


def anomalies_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detected and resolved anomaly counts per form, with the completion rate."""
    completion_rates = digest.compute_completion_rates(*_count_by_form(spark, data_dir))
    return completion_rates.toDF(
        "form_id", "anomalies", "resolved", "completion"
    ).orderBy("form_id")


def anomalies_burn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detected and resolved anomaly totals across all forms, with the percent resolved."""
    totals = digest.burn_rate(*_count_by_form(spark, data_dir))
    return totals.withColumnRenamed("percent_text", "burn_rate")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent anomaly types."""
    return _query_top_items(spark, data_dir, "anomalies_id")


def top_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten workers with the most anomalies reported to them."""
    return _query_top_items(spark, data_dir, "anomalies_reports_to_wid")


def open_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies that are detected but not resolved."""
    return sheets.find_open_anomalies(
        *_read_detections_and_resolutions(spark, data_dir)
    )


def open_anomaly_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the unresolved anomalies as one worksheet per form and return them."""
    return sheets.publish_sheets(
        *_read_detections_and_resolutions(spark, data_dir),
        new_scratch_path(spark, "sheets"),
    )


def anomaly_burn_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies opened, closed and still open per form and day."""
    return trends.compute_burn_down(*_read_detections_and_resolutions(spark, data_dir))


def anomaly_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-to-resolution statistics per anomaly type."""
    return trends.compute_resolution_times(
        *_read_detections_and_resolutions(spark, data_dir)
    )


def weekly_top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten anomaly types, compared with the previous week."""
    return trends.get_weekly_top_anomalies(_read_detections(spark, data_dir))


def anomaly_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of anomaly types that co-occur in the same submissions."""
    return trends.compute_cooccurrence(_read_detections(spark, data_dir))


def approx_frequent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (worker, anomaly type) pairs that are heavy hitters among the detections."""
    return trends.find_heavy_hitters(_read_detections(spark, data_dir))


def worker_anomaly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worker's anomaly counts and flagged-visit rate."""
    return workers.build_scorecard(
        read_table(spark, data_dir, "form_safety"),
        *_read_detections_and_resolutions(spark, data_dir),
    )


def supervisor_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies per worker, including those of all direct and indirect subordinates."""
    staff = read_table(spark, data_dir, "ext_workers")
    return workers.build_supervisor_rollup(
        staff, *_read_detections_and_resolutions(spark, data_dir)
    )


def visit_anomaly_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent visit's anomaly probability with a model trained on earlier visits."""
    visits, detections = read_tables(
        spark, data_dir, "form_safety", "anomalies_detection"
    )
    return risk.backtest_risk_model(
        visits, detections, cutoff, new_scratch_path(spark, "risk-model")
    )
