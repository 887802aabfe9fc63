"""Idempotent writers for job output."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fieldlake.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8


def overwrite_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | Sequence[str] | None = None,
    rebalance: bool = True,
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Snappy-compressed Parquet and read it back.

    Partitioned writes are rebalanced first, which splits large partitions across tasks and avoids
    one small file per task for the rest. Disable ``rebalance`` to skip that shuffle when there are
    few partitions.
    """
    partition_cols = [partition_by] if isinstance(partition_by, str) else partition_by
    output_df = (
        df.hint("rebalance", *partition_cols) if partition_by and rebalance else df
    )
    writer = (
        output_df.write.partitionBy(*partition_cols)
        if partition_by
        else output_df.write
    )
    writer.options(compression="snappy", partitionOverwriteMode="static").parquet(
        path, "overwrite"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_messages_once(messages: DataFrame, folder: str) -> bool:
    """Write a column of JSON messages as JSON Lines, unless ``folder`` is already committed.

    Returns whether anything was written. Partial output from an interrupted attempt is overwritten.
    """
    if storage.is_complete(messages.sparkSession, folder):
        return False
    messages.write.mode("overwrite").text(folder)
    return True


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small jobs do not leave executors idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
