"""Streaming tables built from ingested submission versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, max_by, when
from pyspark.sql.streaming import StreamingQuery

from fieldlake.functions.answers import list_length
from fieldlake.functions.dates import span
from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.streaming.runner import count_row_occurrences, start_stream
from fieldlake.study import SITE_UTC_OFFSET


def _open_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["form_id", "business_day"])


def keep_counts(
    landings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of landings, submissions and edited submissions per form and business day.

    Structured Streaming does not support distinct counts, so each landing is exploded into one row
    per metric it contributes to. A submission increments a metric only on its first occurrence.
    """
    table = _open_counts_table(landings.sparkSession, folder)
    business_day = (col("submitted_at") + span(SITE_UTC_OFFSET)).cast("date")
    edited_metric = when(col("updated_at").isNotNull(), "edited")
    metrics = array_compact(
        array(lit("landings"), lit("submission_count"), edited_metric)
    )
    metric = col("figure")
    metric_events_df = landings.withColumn("figure", explode(metrics)).select(
        "form_id",
        business_day.alias("business_day"),
        metric,
        when(metric != "landings", col("instance_key")).alias("instance_key"),
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            F.max("landings").alias("landings"),
            F.sum("submission_count").alias("submission_count"),
            F.sum("edited").alias("edited"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        running_total = when(metric == "landings", col("copies")).alias("landings")
        increments = [
            (col("is_new") & (metric == name)).cast("long").alias(name)
            for name in ("submission_count", "edited")
        ]
        table.merge(
            batch_df.select(*table.keys, running_total, *increments),
            aggregate_counts,
            batch_id,
        )

    return start_stream(
        count_row_occurrences(metric_events_df), folder, upsert_batch, interval
    )


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _open_counts_table(spark, folder).read()


def _open_latest_versions_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["instance_key"])


def keep_latest(
    landings: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the full latest version of each submission, along with the time it first landed.

    Rows are large, so the target table holds the state to avoid a copy in Spark's state store.
    """
    table = _open_latest_versions_table(landings.sparkSession, folder)
    value_columns = [name for name in landings.columns if name != "instance_key"]

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return df.groupBy("instance_key").agg(
            *[max_by(name, "landing_id").alias(name) for name in value_columns],
            F.min("first_landed_at").alias("first_landed_at"),
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.withColumn("first_landed_at", col("landed_at")),
            get_latest_versions,
            batch_id,
        )

    return start_stream(landings, folder, upsert_batch, interval)


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest submission versions, including nested columns and ``answer_count``."""
    return (
        _open_latest_versions_table(spark, folder)
        .read()
        .withColumn("answer_count", list_length(col("answers")))
    )
