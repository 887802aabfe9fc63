"""Validate submissions before they are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    lit,
    when,
)
from pyspark.sql.types import StructType

from fieldlake.functions.dates import iso_date
from fieldlake.functions.text import (
    is_blank,
    is_missing,
    concat_matching_labels,
    worker_id,
)
from fieldlake.operators.skew import join_small_table
from fieldlake.sources.sinks import overwrite_parquet


def check_submissions(current: DataFrame, workers: DataFrame) -> DataFrame:
    """Add a ``reasons`` column listing each submission's failed checks, or '' if all pass."""
    worker = worker_id(col("wid")).alias("worker")
    known_workers = workers.select(worker, lit(True).alias("is_listed")).distinct()
    date_text = col("todays_date")
    questions = array_compact(col("answers.question"))
    reasons = concat_matching_labels(
        date_missing=is_missing(date_text),
        date_unreadable=~is_missing(date_text) & iso_date(date_text).isNull(),
        date_future=iso_date(date_text) > col("submitted_at").cast("date"),
        hhid_missing=is_blank(col("hhid")),
        worker_unknown=col("is_listed").isNull(),
        question_repeated=array_size(array_distinct(questions)) < array_size(questions),
    )
    joined = join_small_table(
        current.select("*", worker), known_workers, ["worker"], ["landing_id"], "left"
    )
    return joined.select(*current.columns, reasons.alias("reasons"))


def publish_validated(
    current: DataFrame, workers: DataFrame, path: str, *partition_columns: str
) -> DataFrame:
    """Write each full submission to ``folder=accepted`` or ``folder=quarantine`` under ``path``.

    A single write ensures every submission ends up in exactly one of the two. Both are further
    partitioned by any ``partition_columns``. Returns the written rows.
    """
    folder = when(col("reasons") == "", "accepted").otherwise("quarantine")
    validated = check_submissions(current, workers).withColumn("folder", folder)
    stored = overwrite_parquet(
        validated, path, partition_by=["folder", *partition_columns], rebalance=False
    )
    return stored.withColumn("accepted", col("folder") == "accepted").drop("folder")


def read_accepted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the submissions accepted by ``publish_validated``, with their original input columns."""
    stored = spark.read.schema(StructType([*schema]).add("folder", "string")).parquet(
        path
    )
    return stored.filter(col("folder") == "accepted").drop("folder")
