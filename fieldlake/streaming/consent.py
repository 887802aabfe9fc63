"""Generate notices for overdue consent forms from the stream of nightly snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from fieldlake.plans.consent.metrics import (
    OVERDUE_THRESHOLD_DAYS,
    icf_metrics,
    get_metric_names,
)
from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.streaming.runner import upsert_stream


def _open_notices_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, ["extid", "source"])


def keep_overdue_notices(
    snapshots: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert one notice per consent form that has ever been unverified for more than 30 days."""
    is_overdue = col("metric").isin(get_metric_names("unverified")) & (
        col("age") > OVERDUE_THRESHOLD_DAYS
    )
    notices = (
        icf_metrics(snapshots)
        .filter(col("extid").isNotNull() & is_overdue)
        .groupBy("extid", "source")
        .agg(
            F.min("run_date").alias("first_overdue"),
            F.max("run_date").alias("last_overdue"),
            F.max("age").alias("max_age"),
        )
    )
    return upsert_stream(
        notices, _open_notices_table(snapshots.sparkSession, folder), interval
    )


def read_overdue_notices(spark: SparkSession, folder: str) -> DataFrame:
    return _open_notices_table(spark, folder).read()
