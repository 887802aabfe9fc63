"""Corpus-wide self-join on hashed keys that avoids generating all pairs for a key.

The deduplication operators emit several keys per line or even per word, far too many for one row
each. Keys are instead shuffled in packed blocks, one per hash bucket, and each bucket is small
enough to match in memory. Before the shuffle, each task matches a key's occurrences to the earliest
one it has seen and forwards only that one. This map-side combine limits skew: even a hot key
covering a third of the corpus adds only one record per block to its bucket.

Occurrences are ordered by their location, ``(doc_id, position)``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrays_zip, col, inline

from fieldlake.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    splitmix64,
    find_run_offsets,
)
from fieldlake.llm.texts import get_bytes_and_offsets

# Takes a task's batches and yields arrays created by ``build_occurrences``.
KeyFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

_DOC_ID, _POSITION, _KEY = range(3)
_BLOCK_SCHEMA = "bucket int, settled boolean, fields int, records binary"
_RECORDS_PER_BATCH = 2**19


def build_occurrences(
    doc_ids: np.ndarray, positions: np.ndarray, *key_parts: np.ndarray
) -> np.ndarray:
    """Build an array with one column per occurrence. The key has one or more 64-bit parts."""
    return np.stack([doc_ids, positions, *key_parts], dtype=np.int64, casting="unsafe")


def find_later_occurrences(
    df: DataFrame, key_fn: KeyFunction, n_buckets: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``positions`` that share a key with an earlier location."""
    return _match_occurrences(
        df, key_fn, n_buckets, lambda duplicates, earliest, _: duplicates, ["positions"]
    )


def find_shared_occurrences(
    df: DataFrame, key_fn: KeyFunction, n_buckets: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``positions`` that share a key with any other location.

    A position may be listed more than once.
    """

    def select_shared(
        duplicates: np.ndarray, earliest: np.ndarray, dup_counts: np.ndarray
    ) -> np.ndarray:
        return np.hstack([duplicates, earliest[:, dup_counts > 0]])

    return _match_occurrences(df, key_fn, n_buckets, select_shared, ["positions"])


def find_earlier_matches(
    df: DataFrame, key_fn: KeyFunction, n_buckets: int
) -> DataFrame:
    """Pair each location with one earlier occurrence of each of its keys, where one exists."""

    def build_pairs(
        duplicates: np.ndarray, earliest: np.ndarray, dup_counts: np.ndarray
    ) -> np.ndarray:
        return np.vstack([duplicates, np.repeat(earliest, dup_counts, axis=1)])

    output_names = ["position", "earlier_doc_id", "earlier_position"]
    matches = _match_occurrences(df, key_fn, n_buckets, build_pairs, output_names)
    return matches.select("doc_id", inline(arrays_zip(*output_names))).distinct()


def positions_to_mask(positions: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
    """Convert ``positions`` to a flat mask over the sequences at ``offsets``, skipping nulls."""
    counts = positions.value_lengths().fill_null(0).to_numpy()
    mask = np.zeros(offsets[-1], bool)
    mask[np.repeat(offsets[:-1], counts) + positions.flatten().to_numpy()] = True
    return mask


def _match_occurrences(
    df: DataFrame,
    key_fn: KeyFunction,
    n_buckets: int,
    output_fn: Callable,
    output_names: list[str],
) -> DataFrame:
    def match_records(records: np.ndarray) -> tuple[np.ndarray, pa.RecordBatch]:
        duplicates, earliest, dup_counts = _split_first_occurrences(records)
        matches = output_fn(duplicates, earliest[:_KEY], dup_counts)
        return earliest, _pack_blocks(
            matches, splitmix64(matches[_DOC_ID]), n_buckets, settled=True
        )

    def match_within_task(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_arrays(key_fn(batches)):
            earliest, matches = match_records(records)
            yield matches
            yield _pack_blocks(earliest, earliest[_KEY], n_buckets, settled=False)

    def match_across_tasks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        resolved_batches, seen = [], []

        def iter_unresolved_records() -> Iterator[np.ndarray]:
            for batch in batches:
                resolved_batches.append(batch.filter(batch["settled"]))
                yield from _unpack_blocks(batch.filter(pc.invert(batch["settled"])))

        for records in _coalesce_arrays(iter_unresolved_records()):
            earliest, matches = match_records(np.hstack([*seen, records]))
            seen = [earliest]
            yield matches
        yield from resolved_batches

    def aggregate_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if blocks := [
            records for batch in batches for records in _unpack_blocks(batch)
        ]:
            matches = np.hstack(blocks)
            doc_ids, *fields = matches.take(np.argsort(matches[_DOC_ID]), axis=1)
            offsets = find_run_offsets(doc_ids)
            columns = [
                doc_ids[offsets[:-1]],
                *[to_list_array(field, offsets) for field in fields],
            ]
            yield pa.record_batch(columns, ["doc_id", *output_names])

    schema = ", ".join(
        ["doc_id long", *[f"{name} array<long>" for name in output_names]]
    )
    # Sort so that a retried task produces identical blocks regardless of input row order.
    sort_columns = [name for name in ("doc_id", "position") if name in df.columns]
    df = df.filter(col("doc_id").isNotNull()).sortWithinPartitions(*sort_columns)
    by_key = _group_by_bucket(df.mapInArrow(match_within_task, _BLOCK_SCHEMA))
    by_document = _group_by_bucket(
        by_key.applyInArrow(match_across_tasks, _BLOCK_SCHEMA)
    )
    return by_document.applyInArrow(aggregate_by_document, schema)


def _group_by_bucket(blocks: DataFrame) -> GroupedData:
    """Group by bucket, assigning partitions round-robin; hashing so few would cause skew."""
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _split_first_occurrences(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the duplicate locations, earliest occurrence and duplicate count for each key."""
    records = records.take(np.argsort(records[_KEY]), axis=1)
    offsets = find_run_offsets(*records[_KEY:])
    if not np.diff(
        records[_KEY, offsets[:-1]]
    ).all():  # Distinct keys collide on their first part.
        records = records.take(np.lexsort(records[_KEY:]), axis=1)
        offsets = find_run_offsets(*records[_KEY:])
    earliest = records.take(offsets[:-1], axis=1)
    sizes = np.diff(offsets)

    dup_groups = np.flatnonzero(sizes > 1)
    locations = records[:_KEY].compress(np.repeat(sizes > 1, sizes), axis=1)
    dup_group_sizes = sizes[dup_groups]
    starts = np.cumsum(dup_group_sizes) - dup_group_sizes
    is_first = np.ones(locations.shape[1], bool)
    for field in (_DOC_ID, _POSITION):
        candidates = np.where(is_first, locations[field], np.iinfo(np.int64).max)
        earliest[field, dup_groups] = group_min = np.minimum.reduceat(
            candidates, starts
        )
        is_first &= locations[field] == np.repeat(group_min, dup_group_sizes)
    dup_counts = np.zeros(len(sizes), np.int64)
    dup_counts[dup_groups] = np.add.reduceat(~is_first, starts)
    return locations.compress(~is_first, axis=1), earliest, dup_counts


def _coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, n_records = [], 0
    for array in arrays:
        buffer.append(array)
        n_records += array.shape[1]
        if n_records >= _RECORDS_PER_BATCH:
            yield np.hstack(buffer)
            buffer, n_records = [], 0
    if n_records:
        yield np.hstack(buffer)


def _pack_blocks(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int, settled: bool
) -> pa.RecordBatch:
    """Serialize records into one block per bucket, byte-transposed for better compression."""
    bucket = (hashes.view(np.uint64) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    offsets = find_run_offsets(bucket[order])
    n_fields = len(records)
    by_size = np.argsort(np.diff(offsets), kind="stable")
    starts = offsets[by_size]
    sizes = np.diff(offsets)[by_size]
    data = [b""]
    for start, end in pairwise(find_run_offsets(sizes)):
        size_group = records.take(
            order[starts[start:end, None] + np.arange(sizes[start])], axis=1
        )
        data.append(
            size_group[..., None].view(np.uint8).transpose(1, 0, 3, 2).tobytes()
        )
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(8 * n_fields * sizes)),
        pa.py_buffer(b"".join(data)),
    ]
    blocks = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "settled": np.full(len(blocks), settled),
            "fields": np.full(len(blocks), n_fields, np.int32),
            "records": blocks.cast(pa.binary()),
        }
    )


def _unpack_blocks(blocks: pa.RecordBatch) -> Iterator[np.ndarray]:
    by_size = pc.sort_indices(pc.binary_length(blocks["records"]))
    data, offsets = get_bytes_and_offsets(blocks["records"].take(by_size))
    for start, end in pairwise(find_run_offsets(np.diff(offsets))):
        n_fields = blocks["fields"][0].as_py()
        size_group = data[offsets[start] : offsets[end]].reshape(
            end - start, n_fields, 8, -1
        )
        yield size_group.transpose(1, 0, 3, 2).copy().view(np.int64).reshape(
            n_fields, -1
        )
