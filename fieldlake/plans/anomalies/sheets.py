"""CSV worksheets of anomalies that are detected but not resolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_distinct, lit, url_encode
from pyspark.sql.types import StructType

from fieldlake.sources.csv_files import read_written_csv, overwrite_csv
from fieldlake.sources.sinks import overwrite_parquet

_DETAIL_COLUMNS = (
    "form_id",
    "anomalies_id",
    "anomalies_reports_to_wid",
    "instance_key",
)


def get_resolved_ids(resolutions: DataFrame) -> DataFrame:
    """Return the distinct ``resolution_id`` values with an ``is_resolved`` flag for outer joins."""
    return resolutions.select(
        "resolution_id", lit(True).alias("is_resolved")
    ).distinct()


def find_open_anomalies(detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return one row per anomaly that has no resolution."""
    anomalies = (
        detections.filter(col("resolution_id").isNotNull())
        .groupBy("resolution_id")
        .agg(
            *[F.min(name).alias(name) for name in _DETAIL_COLUMNS],
            F.min("detected_at").alias("first_detected_at"),
            count_distinct("detected_at").alias("times_reported"),
        )
    )
    return anomalies.join(get_resolved_ids(resolutions), "resolution_id", "left_anti")


def publish_sheets(
    detections: DataFrame, resolutions: DataFrame, folder: str
) -> DataFrame:
    """Overwrite all sheets with one CSV sheet of open anomalies per form and return the anomalies.

    Detections with a null resolution id can never be resolved and are written to ``without_id``.
    """
    open_anomalies = overwrite_parquet(
        find_open_anomalies(detections, resolutions), f"{folder}/open"
    )
    write_sheets(open_anomalies, folder)
    overwrite_csv(
        detections.filter(col("resolution_id").isNull()), f"{folder}/without_id"
    )
    return open_anomalies


def write_sheets(anomalies: DataFrame, folder: str) -> None:
    """Overwrite ``<folder>/sheets`` with one CSV sheet per ``form_id`` in ``anomalies``."""
    sheet_name = coalesce(concat(lit("form-"), url_encode("form_id")), lit("no-form"))
    overwrite_csv(
        anomalies.withColumn("sheet", sheet_name),
        f"{folder}/sheets",
        partition_by="sheet",
    )


def read_sheets(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return read_written_csv(spark, f"{folder}/sheets", schema)
