"""Helpers for batching documents into Arrow functions and aggregating corpus-wide sums."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from fieldlake.llm.arrays import slices_by_weight
from fieldlake.sources.workspace import materialize

BATCH_BYTES = 2**20

# Bytes of text per bucket. A task matches one bucket's hashed keys in memory at a time.
BUCKET_BYTES = 16 * 2**20

_SUM_SLICE_SIZE = 2**13
_SUM_FAN_IN = 1_000


def id_column() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_column() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(id_column(), text_column())


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id`` for operators that compare documents with each other.

    Keep the row with the lexicographically greatest text for each ID, and all rows with a null ID.
    Text is shuffled only if there are duplicate IDs.
    """
    non_null_id_df = docs.filter(col("doc_id").isNotNull())
    if non_null_id_df.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    sort_key = struct("text", to_json(struct("*")))
    deduped_df = non_null_id_df.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return materialize(
        deduped_df.select("row.*").union(docs.filter(col("doc_id").isNull()))
    )


def estimate_bucket_count(docs: DataFrame) -> int:
    """Estimate the number of buckets needed for at most ``BUCKET_BYTES`` of text per bucket.

    The result is a multiple of the shuffle partition count.
    """
    total_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return num_partitions * (total_bytes // (num_partitions * BUCKET_BYTES) + 1)


def sample_by_hash(rows: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Deterministically sample at most ``max_rows`` training rows by hashing ``key_col``."""
    hash_fraction = pmod(xxhash64(key_col), lit(2**53)) / 2**53
    oversample_fraction = 2 * max_rows / max(rows.count(), 1)
    return (
        rows.filter(hash_fraction < oversample_fraction)
        .orderBy(hash_fraction, key_col)
        .limit(max_rows)
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches down to ``batch_bytes`` of ``text``, so that memory does not depend on rows."""
    for batch in batches:
        text_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slices_by_weight(text_sizes + 1, batch_bytes):
            yield batch[row_slice]


def map_text_batches(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to size-limited batches. It must return ``schema``'s columns in order."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, batch_bytes):
            yield pa.record_batch(batch_fn(batch))

    return rows.mapInArrow(map_partition, schema)


def sum_over_texts(
    rows: DataFrame,
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate all batches into a fixed-shape array that ``add(array, batch)`` updates in place.

    Each task computes a partial sum. These are tree-aggregated slice by slice, first within groups
    of ``_SUM_FAN_IN`` tasks and then across groups, so only the total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        for batch in split_batches_by_bytes(batches):
            add(partial_sum, batch)
        for start in range(0, partial_sum.size, _SUM_SLICE_SIZE):
            values = partial_sum.ravel()[start : start + _SUM_SLICE_SIZE]
            if values.any():
                yield pa.record_batch({"start": [start], "numbers": [values.tobytes()]})

    def merge_partial_sums(key: tuple, slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(values.as_buffer()) for values in slices["numbers"])
        return pa.table({"start": [key[0].as_py()], "numbers": [total.tobytes()]})

    schema = "start long, numbers binary"
    slice_sums_df = (
        rows.mapInArrow(sum_partition, schema)
        .withColumn("team", floor(spark_partition_id() / _SUM_FAN_IN))
        .groupBy("start", "team")
        .applyInArrow(merge_partial_sums, schema)
        .groupBy("start")
        .applyInArrow(merge_partial_sums, schema)
    )
    total = np.zeros(math.prod(shape))
    for start, values in slice_sums_df.collect():
        total[start : start + _SUM_SLICE_SIZE] = np.frombuffer(values)
    return total.reshape(shape)
