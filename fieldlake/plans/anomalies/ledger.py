"""A persisted ledger with one row per anomaly, updated incrementally with each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.storage import encode_path_segment

# Columns retained from an anomaly's latest detection; null if missing from the input.
_FINDING_COLUMNS = (
    "record_key",
    "anomalies_id",
    "instance_key",
    "anomalies_reports_to_wid",
)


def _get_ledger_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/ledger", ["resolution_id"])


def exists(spark: SparkSession, folder: str) -> bool:
    return _get_ledger_table(spark, folder).exists()


def merge_load(
    detections: DataFrame, resolutions: DataFrame, load_name: str, folder: str
) -> None:
    """Upsert a load into the ledger, writing rows with a null id to ``quarantine/<load_name>``.

    The ledger stores only min and max values, so merges are idempotent and order-independent.
    """
    events = detections.withColumn("is_detection", lit(True)).unionByName(
        resolutions.withColumn("is_detection", lit(False)), allowMissingColumns=True
    )
    has_id = col("resolution_id").isNotNull()
    overwrite_parquet(
        events.filter(~has_id), f"{folder}/quarantine/{encode_path_segment(load_name)}"
    )
    finding_exprs = {
        name: col(name) if name in events.columns else lit(None)
        for name in _FINDING_COLUMNS
    }
    finding = struct(
        "detected_at",
        *[finding_exprs[name].cast("string").alias(name) for name in _FINDING_COLUMNS],
    )
    updates = events.filter(has_id).select(
        "resolution_id",
        "form_id",
        col("detected_at").alias("first_detected_at"),
        col("detected_at").alias("last_detected_at"),
        col("resolved_at").alias("last_resolved_at"),
        col("is_detection").alias("was_detected"),
        (~col("is_detection")).alias("was_resolved"),
        when(col("is_detection"), finding).alias("finding"),
    )
    _get_ledger_table(events.sparkSession, folder).merge(updates, _merge_ledger_rows)


def _merge_ledger_rows(rows: DataFrame) -> DataFrame:
    min_columns = ("form_id", "first_detected_at")
    max_columns = (
        "last_detected_at",
        "last_resolved_at",
        "was_detected",
        "was_resolved",
        "finding",
    )
    return rows.groupBy("resolution_id").agg(
        *[F.min(name).alias(name) for name in min_columns],
        *[F.max(name).alias(name) for name in max_columns],
    )


def read_ledger(
    spark: SparkSession, folder: str, with_findings: bool = False
) -> DataFrame:
    """Read the ledger with each anomaly's state; one detected after its resolution is 'reopened'.

    ``with_findings`` adds the record, rule, submission and worker of the latest detection.
    """
    state = (
        when(~col("was_resolved"), "open")
        .when(~col("was_detected"), "resolved_only")
        .when(col("last_detected_at") > col("last_resolved_at"), "reopened")
        .otherwise("resolved")
    )
    id_columns = ["resolution_id", "form_id"]
    if with_findings:
        record_column, rule_column, *other_columns = (
            f"finding.{name}" for name in _FINDING_COLUMNS
        )
        id_columns = [
            "form_id",
            record_column,
            rule_column,
            "resolution_id",
            *other_columns,
        ]
    timestamp_columns = ["first_detected_at", "last_detected_at", "last_resolved_at"]
    return (
        _get_ledger_table(spark, folder)
        .read()
        .select(*id_columns, *timestamp_columns, state.alias("anomaly_state"))
    )
