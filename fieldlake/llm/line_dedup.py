"""Near-duplicate line removal using a deletion-neighbourhood join.

A variant of a line has one gap per allowed edit, created by either deleting a symbol or marking a
position between two symbols. Two lines are within that edit distance if and only if they share a
variant, including its gaps. All lines sharing a variant therefore match each other, so each needs
to be compared with only one earlier line, regardless of group size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fieldlake.llm.arrays import (
    SpanHasher,
    counts_to_offsets,
    expand_indices,
    to_list_array,
    splitmix64,
    slices_by_weight,
    segment_sums,
)
from fieldlake.llm.corpus import (
    split_batches_by_bytes,
    estimate_bucket_count,
    id_column,
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
)
from fieldlake.llm.occurrences import (
    find_earlier_matches,
    build_occurrences,
    find_shared_occurrences,
)
from fieldlake.llm.texts import WORD_PATTERN, TextBuffer
from fieldlake.sources.workspace import materialize, materialize_with_cleanup

_LINE_SCHEMA = (
    "doc_id long, position long, hash_1 long, hash_2 long, segments array<long>"
)
_LOCATION_COLUMNS = ["doc_id", "position"]
_VARIANTS_PER_BATCH = 2**17


@dataclass(frozen=True)
class EditDistanceThreshold:
    """Match threshold of at most ``edits`` insertions, deletions or substitutions of a ``unit``.

    The unit is ``"word"``, which ignores whitespace, or ``"character"``. Lines shorter than
    ``min_length`` units require an exact match. A line of n units has about (2n)^edits / edits!
    variants, so allowing more than one edit is only practical for short lines.
    """

    edits: int = 1
    unit: str = "word"
    min_length: int = 6

    def __post_init__(self):
        if (
            self.unit not in ("word", "character")
            or not 0 <= self.edits < self.min_length
        ):
            raise ValueError(f"not a usable bound: {self}")


def remove_repeated_lines(
    docs: DataFrame, bound: EditDistanceThreshold = EditDistanceThreshold()
) -> DataFrame:
    """Remove every line within edit distance ``bound`` of an earlier input line.

    Lines are delimited by ``\\n`` and ordered by ``doc_id``, then by position in the document.
    Blank lines are always kept.

    Returns the documents with the deduplicated ``text`` plus ``n_lines`` (non-blank lines),
    ``n_equal_removed`` and ``n_similar_removed``, overwriting any columns with those names.

    Null text stays null. Rows with the same id are deduplicated, keeping the greatest text. Rows
    with a null id are excluded from matching. Empty input produces empty output.
    """
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    return _rebuild_documents(
        docs, materialize_with_cleanup(_classify_lines, texts, bound)
    )


def _classify_lines(texts: DataFrame, bound: EditDistanceThreshold) -> DataFrame:
    """Return each document's first-occurrence line positions and the near-duplicates among them."""
    n_buckets = estimate_bucket_count(texts)
    lines = map_text_batches(
        texts, partial(_build_line_records, bound=bound), _LINE_SCHEMA
    )
    distinct_lines = materialize(
        lines.groupBy("hash_1", "hash_2")
        .agg(F.min(struct(*_LOCATION_COLUMNS, "segments")).alias("first"))
        .select("first.*")
    )
    candidates = materialize(
        _fetch_lines(
            texts,
            find_shared_occurrences(distinct_lines, _generate_segment_keys, n_buckets),
        )
    )
    near_duplicates = _find_near_duplicate_lines(
        candidates, bound, n_buckets
    ).withColumn("similar", lit(True))
    return (
        distinct_lines.select(*_LOCATION_COLUMNS, lit(False).alias("similar"))
        .union(near_duplicates)
        .groupBy("doc_id")
        .agg(
            collect_list(when(~col("similar"), col("position"))).alias("firsts"),
            collect_set(when(col("similar"), col("position"))).alias("similar"),
        )
    )


class _Lines:
    """The non-blank lines of a batch, stored as spans over a flat array of symbol hashes."""

    def __init__(self, column: pa.Array, unit: str):
        texts = TextBuffer(column)
        lines, words = texts.lines(), texts.words()
        units = words if unit == "word" else texts.characters()
        line_offsets = np.append(lines.starts, len(texts.bytes))
        self.bounds = np.searchsorted(units.starts, line_offsets)
        self.has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
        self.row, self.position = (
            index[self.has_word] for index in expand_indices(lines.counts)
        )
        self.starts, self.ends = (
            self.bounds[:-1][self.has_word],
            self.bounds[1:][self.has_word],
        )
        self.symbols = units.hashes()

    def fingerprints(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(
            self.symbols + expand_indices(np.diff(self.bounds))[1].view(np.uint64)
        )
        return tuple(
            segment_sums(part, self.bounds)[self.has_word]
            for part in (hashes, splitmix64(hashes))
        )


def _build_line_records(batch: pa.RecordBatch, bound: EditDistanceThreshold) -> dict:
    lines = _Lines(batch["text"], bound.unit)
    hash_1, hash_2 = lines.fingerprints()
    return {
        "doc_id": batch["doc_id"].take(lines.row),
        "position": lines.position,
        "hash_1": hash_1,
        "hash_2": hash_2,
        "segments": _hash_segments(lines, bound),
    }


def _hash_segments(lines: _Lines, bound: EditDistanceThreshold) -> pa.ListArray:
    """Compute a few blocking keys per line, such that lines within ``bound`` share at least one.

    If the shorter of two matching lines is split into ``edits + 1`` segments, one segment must
    appear unchanged in the other line at nearly the same offset. A line with no shared key has no
    match, so it can skip variant generation.
    """
    hasher = SpanHasher(lines.symbols)
    max_edits = bound.edits
    keys, is_valid = [], []
    for length_diff in range(max_edits + 1):
        length = lines.ends - lines.starts - length_diff
        for segment in range(max_edits + 1):
            start, end = (length * i // (max_edits + 1) for i in (segment, segment + 1))
            shifts = {max_edits: [length_diff], 0: [0]}.get(
                segment, range(-max_edits, max_edits + 1)
            )
            for shift in shifts:
                span = np.clip(
                    lines.starts + shift + [start, end], lines.starts, lines.ends
                )
                keys.append(
                    hasher(*span) ^ splitmix64(length * (max_edits + 1) + segment)
                )
                is_valid.append(length >= bound.min_length)
    keys = np.column_stack(keys).view(np.int64)
    is_valid = np.column_stack(is_valid)
    return to_list_array(keys[is_valid], counts_to_offsets(is_valid.sum(axis=1)))


def _generate_segment_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        counts = batch["segments"].value_lengths().to_numpy()
        locations = [
            np.repeat(batch[name].to_numpy(), counts) for name in _LOCATION_COLUMNS
        ]
        yield build_occurrences(*locations, batch["segments"].flatten().to_numpy())


def _fetch_lines(texts: DataFrame, line_positions: DataFrame) -> DataFrame:
    return (
        texts.join(line_positions, "doc_id")
        .select("doc_id", "positions", split("text", "\n").alias("lines"))
        .select(
            "doc_id", "lines", explode(array_distinct("positions")).alias("position")
        )
        .select(
            *_LOCATION_COLUMNS, get("lines", col("position").cast("int")).alias("text")
        )
    )


def _find_near_duplicate_lines(
    lines: DataFrame, bound: EditDistanceThreshold, n_buckets: int
) -> DataFrame:
    candidate_pairs = (
        find_earlier_matches(
            lines, partial(_generate_variant_keys, bound=bound), n_buckets
        )
        .join(
            lines.toDF("earlier_doc_id", "earlier_position", "earlier_text"),
            ["earlier_doc_id", "earlier_position"],
        )
        .join(lines, _LOCATION_COLUMNS)
    )
    return map_text_batches(
        candidate_pairs,
        partial(_verify_candidate_pairs, bound=bound),
        "doc_id long, position long",
    )


def _generate_variant_keys(
    batches: Iterator[pa.RecordBatch], bound: EditDistanceThreshold
) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes(batches):
        lines = _Lines(batch["text"], bound.unit)
        doc_ids, positions = (
            batch[name].to_numpy()[lines.row] for name in _LOCATION_COLUMNS
        )
        for line_ids, keys in _generate_variants(lines, bound.edits):
            yield build_occurrences(doc_ids[line_ids], positions[line_ids], keys)


def _generate_variants(
    lines: _Lines, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the line index and hash of every variant, in batches of bounded size."""
    hasher = SpanHasher(lines.symbols)

    def expand(
        line_ids: np.ndarray, starts: np.ndarray, keys: np.ndarray, gaps: int
    ) -> Iterator:
        if not gaps:
            yield line_ids, splitmix64(keys) ^ hasher(starts, lines.ends[line_ids])
            return
        n_gap_positions = lines.ends[line_ids] - starts + 1
        for chunk in slices_by_weight(n_gap_positions, _VARIANTS_PER_BATCH):
            parents, span_lengths = expand_indices(n_gap_positions[chunk])
            child_line_ids = line_ids[chunk][parents]
            span_starts = starts[chunk][parents]
            child_keys = splitmix64(keys[chunk])[parents] ^ hasher(
                span_starts, span_starts + span_lengths
            )
            for n_deleted in (0, 1):
                next_starts = span_starts + span_lengths + n_deleted
                is_valid = next_starts <= lines.ends[child_line_ids]
                yield from expand(
                    child_line_ids[is_valid],
                    next_starts[is_valid],
                    child_keys[is_valid],
                    gaps - 1,
                )

    n_lines = len(lines.starts)
    return expand(
        np.arange(n_lines), lines.starts, np.ones(n_lines, np.uint64), max_edits
    )


def _verify_candidate_pairs(
    batch: pa.RecordBatch, bound: EditDistanceThreshold
) -> dict:
    def tokenize(column_name: str) -> list[Sequence]:
        lines = batch[column_name].to_pylist()
        return (
            [line.encode().split() for line in lines] if bound.unit == "word" else lines
        )

    pairs = zip(tokenize("text"), tokenize("earlier_text"))
    verified = batch.filter(
        [is_within_edit_distance(line, earlier, bound.edits) for line, earlier in pairs]
    )
    return {name: verified[name] for name in _LOCATION_COLUMNS}


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (index for index, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + left_step :], right[mismatch + right_step :], max_edits - 1
        )
        for left_step, right_step in ((1, 1), (1, 0), (0, 1))
    )


def _rebuild_documents(docs: DataFrame, classified_lines: DataFrame) -> DataFrame:
    empty_array = array().cast("array<long>")
    blank_positions = transform(
        "lines", lambda line, i: when(~line.rlike(WORD_PATTERN), i)
    )
    joined = (
        docs.select(id_column(), struct("*").alias("row"))
        .join(classified_lines, "doc_id", "left")
        .withColumns(
            {name: coalesce(name, empty_array) for name in ("firsts", "similar")}
        )
        .withColumn("lines", split(coalesce("row.text", lit("")), "\n"))
        .withColumn("blank", array_compact(blank_positions).cast("array<long>"))
    )
    n_lines = (size("lines") - size("blank")).cast("long")
    n_equal = when(col("doc_id").isNull(), 0).otherwise(n_lines - size("firsts"))
    n_similar = size("similar").cast("long")
    retained_positions = sort_array(concat(array_except("firsts", "similar"), "blank"))
    deduplicated_text = array_join(
        transform(retained_positions, lambda i: get("lines", i.cast("int"))), "\n"
    )
    updated_columns = {
        "text": when(n_equal + n_similar > 0, deduplicated_text).otherwise(
            col("row.text")
        ),
        "n_lines": n_lines,
        "n_equal_removed": n_equal,
        "n_similar_removed": n_similar,
    }
    columns = {name: col("row")[name] for name in docs.columns} | updated_columns
    return joined.select(*[column.alias(name) for name, column in columns.items()])
