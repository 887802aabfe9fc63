"""Read the form bucket, a directory tree of many small CSV files and a few large ones.

Spark's built-in file sources are unsuitable here. They hold the full listing on the driver, skip
empty files and names starting with '_' (which bucket validation must report), and cannot split
multiline CSV files. This module lists files into a DataFrame in parallel, one directory level at a
time, and reads large files in chunks across multiple tasks.
"""

import math
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    regexp_replace,
    sequence,
    zeroifnull,
)

from fieldlake.sources import bucket_tasks
from fieldlake.sources.storage import qualify_path
from fieldlake.sources.workspace import materialize

# Pickle the task module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(bucket_tasks)

CHUNK_BYTES = 8 * 1024 * 1024

# The listing is repartitioned at each directory level of <site>/<area>/<form>.
_FOLDER_LEVELS = 3
_BYTES_PER_TASK = 128 * 1024 * 1024
_FILES_PER_TASK = 2_000

# Files that Spark writes to a CSV dataset directory: part files, markers and checksums.
_PART_FILE_PATTERN = r"part-\d{5,}-[0-9a-f-]{36}[.-]c\d{3}\.csv"
_DATASET_PART_PATTERN = rf"(?<=\.csv)/{_PART_FILE_PATTERN}\z"
_DATASET_MARKER_PATTERN = (
    rf"\.csv/(_SUCCESS|\.(_SUCCESS|{_PART_FILE_PATTERN})\.crc|_temporary/.*)\z"
)


def read_bucket(spark: SparkSession, root: str, key_filter: Column) -> DataFrame:
    """Read the CSV files whose ``object_key`` matches ``key_filter``, using ``read_csv_objects``.

    A dataset that Spark wrote to the directory ``<name>.csv`` is treated as one file of that name.
    """
    key_normalization = {
        "object_key": regexp_replace("object_key", _DATASET_PART_PATTERN, "")
    }
    objects = (
        list_objects(spark, root)
        .filter(~col("object_key").rlike(_DATASET_MARKER_PATTERN))
        .withColumns({"stored_as": col("object_key"), **key_normalization})
        .filter(key_filter)
        .select(col("stored_as").alias("object_key"), "size")
    )
    return read_csv_objects(materialize(objects), root).withColumns(key_normalization)


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """List every file's ``object_key`` (its path relative to ``root``) and ``size``."""
    entries = spark.range(1, numPartitions=1).select(
        lit("").alias("object_key"), lit(None).cast("long").alias("size")
    )
    root = qualify_path(spark, root)
    schema = "object_key string, size bigint"
    for _ in range(_FOLDER_LEVELS):
        entries = entries.mapInArrow(
            partial(bucket_tasks.list_entries, root, False), schema
        )
        entries = entries.repartition(spark.sparkContext.defaultParallelism)
    return entries.mapInArrow(partial(bucket_tasks.list_entries, root, True), schema)


def read_csv_objects(
    objects: DataFrame, root: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the listed CSV files into rows of ``object_key`` and text ``body``.

    Files larger than ``chunk_bytes`` yield one row per chunk. Each chunk is a standalone CSV with
    the header, and each record is in exactly one chunk. ``objects`` is evaluated multiple times.
    """
    root = qualify_path(objects.sparkSession, root)
    num_files, total_bytes, max_file_bytes = objects.agg(
        count("*"), zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    num_partitions = max(
        objects.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _BYTES_PER_TASK + num_files / _FILES_PER_TASK),
    )

    chunks = _plan_first_chunks(objects)
    if max_file_bytes > chunk_bytes:
        chunks = chunks.unionByName(
            _plan_remaining_chunks(objects, root, chunk_bytes, num_partitions)
        )
    return _read_chunks(chunks.repartition(num_partitions), root, chunk_bytes)


def read_csv_headers(objects: DataFrame, root: str) -> DataFrame:
    """Like ``read_csv_objects``, but read only the header of each file."""
    return _read_chunks(
        _plan_first_chunks(objects), qualify_path(objects.sparkSession, root), 0
    )


def _plan_first_chunks(objects: DataFrame) -> DataFrame:
    return objects.select(
        "object_key", lit(0).cast("long").alias("start"), lit(False).alias("in_quotes")
    )


def _read_chunks(chunks: DataFrame, root: str, chunk_bytes: int) -> DataFrame:
    read_batches = partial(bucket_tasks.read_pieces, root, chunk_bytes)
    bodies = chunks.mapInArrow(read_batches, "object_key string, body binary")
    return bodies.withColumn("body", col("body").cast("string"))


def _plan_remaining_chunks(
    objects: DataFrame, root: str, chunk_bytes: int, num_partitions: int
) -> DataFrame:
    """Plan the chunks after each file's first. An odd count of preceding quotes sets ``in_quotes``."""
    step = lit(chunk_bytes).cast("long")
    offsets = objects.filter(col("size") > step).select(
        "object_key", explode(sequence(step, col("size") - 1, step)).alias("start")
    )
    quote_counts = offsets.repartition(num_partitions).mapInArrow(
        partial(bucket_tasks.count_quotes, root, chunk_bytes),
        "object_key string, start bigint, quotes bigint",
    )
    quotes_before = F.sum("quotes").over(
        Window.partitionBy("object_key").orderBy("start")
    )
    return quote_counts.select(
        "object_key", "start", (quotes_before % 2 == 1).alias("in_quotes")
    )
