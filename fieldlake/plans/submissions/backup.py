"""Nightly versioned backups of all submissions.

The first backup is a full copy. Later backups are incremental, so each is roughly the size of the
data ingested that day. Backups are retained indefinitely.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit

from fieldlake.functions.answers import list_length
from fieldlake.plans.submissions.versions import get_versions_as_of
from fieldlake.sources.keyed_table import DELETED_COLUMN, KeyedTable

_VERSION_FORMAT = "%Y%m%d%H%M%S"


def _open_backup_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["instance_key"], merge_after=7, keep_versions=None)


def _to_backup_version(taken_at: datetime) -> int:
    return int(taken_at.strftime(_VERSION_FORMAT))


def take_backup(submissions: DataFrame, taken_at: datetime, path: str) -> None:
    """Back up the submission versions as of ``taken_at``. Repeating a backup is a no-op."""
    table = _open_backup_table(submissions.sparkSession, path)
    df = get_versions_as_of(submissions, taken_at)
    if table.exists():
        previous_backup = table.read().select(
            "instance_key", col("landing_id").alias("backed_up")
        )
        df = (
            df.join(previous_backup, "instance_key", "full")
            .filter(~col("landing_id").eqNullSafe(col("backed_up")))
            .select(*df.columns, col("landing_id").isNull().alias(DELETED_COLUMN))
        )
    table.upsert(df, _to_backup_version(taken_at))


def list_backups(spark: SparkSession, path: str) -> list[datetime]:
    """Return the timestamps of restorable backups, excluding interrupted or incomplete ones."""
    versions = _open_backup_table(spark, path).versions()
    return [datetime.strptime(str(version), _VERSION_FORMAT) for version in versions]


def restore_backup(spark: SparkSession, path: str, taken_at: datetime) -> DataFrame:
    """Return the full contents of the backup taken at ``taken_at``."""
    return _open_backup_table(spark, path).read(_to_backup_version(taken_at))


def verify_backups(spark: SparkSession, path: str) -> DataFrame:
    """Restore every backup and count its contents and its new or changed submissions per form."""
    restored = [
        restore_backup(spark, path, taken_at).select(
            lit(backup_no).alias("backup_no"),
            lit(taken_at.date()).alias("backup_date"),
            "form_id",
            "landing_id",
            list_length(col("answers")).alias("answers"),
            list_length(col("individuals")).alias("individuals"),
        )
        for backup_no, taken_at in enumerate(list_backups(spark, path))
    ]
    previous_backup_no = lag("backup_no").over(
        Window.partitionBy("landing_id").orderBy("backup_no")
    )
    return (
        reduce(DataFrame.union, restored)
        .withColumn("is_changed", ~previous_backup_no.eqNullSafe(col("backup_no") - 1))
        .groupBy("backup_no", "backup_date", "form_id")
        .agg(
            count("*").alias("submission_count"),
            F.sum("answers").alias("answer_count"),
            F.sum("individuals").alias("individual_count"),
            F.max("landing_id").alias("last_landing_id"),
            count_if("is_changed").alias("changed"),
        )
        .drop("backup_no")
    )
