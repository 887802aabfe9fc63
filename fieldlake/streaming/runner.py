"""Helpers for reading file streams and writing each micro-batch to a table exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from fieldlake.session import session_settings
from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.sources.tables import SCHEMAS
from fieldlake.sources.workspace import cached, temporary_tables

# By default, Spark truncates JSON timestamps to millisecond precision.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# State never expires without a watermark, so default to the disk-backed RocksDB state store.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files recursively from ``folder`` using the named table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("mode", "FAILFAST").load(folder, file_format)


def count_row_occurrences(stream_df: DataFrame) -> DataFrame:
    """Return each batch's distinct rows with a running count (``copies``) and an ``is_new`` flag.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. In a stream, ``current_timestamp`` is the batch timestamp and is stable
    across replays, so a row is new if all its occurrences share one timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    return timestamped_df.groupBy(*stream_df.columns).agg(
        count("*").alias("copies"), (F.min("_batch") == F.max("_batch")).alias("is_new")
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it."""
    return count_row_occurrences(stream_df).filter("is_new").select(*stream_df.columns)


def start_stream(
    updates_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` with new or updated rows.

    After a restart, the last batch may be replayed with the same ID, so ``write_batch`` must be
    idempotent. With a trigger ``interval`` such as '1 minute', the query runs until stopped;
    otherwise it processes all available data and terminates.

    Spark disables adaptive query execution (AQE) for stateful streams. Jobs in ``write_batch`` are
    stateless, so the caller's setting is restored to let AQE split skewed keys and large buckets.
    """
    spark = updates_df.sparkSession
    aqe_conf = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only as the batch is evaluated. Fully materializing it once here
        # lets ``write_batch`` read it multiple times or not at all.
        with cached(batch_df), session_settings(
            batch_df.sparkSession, aqe_conf
        ), temporary_tables():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        updates_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    state_conf = {
        key: spark.conf.get(key, value) for key, value in _STATE_STORE_DEFAULTS.items()
    }
    with session_settings(spark, state_conf):
        return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def upsert_stream(
    updates_df: DataFrame, table: KeyedTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert a streaming aggregate into ``table``, writing only the rows changed by each batch."""
    return start_stream(updates_df, table.path, table.upsert, interval)
