"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

A sketch is an array of blocks. Each shingle is hashed to one block and XORed into it, so shingles
that two documents share cancel out, and the Hamming distance of their sketches is at most the size
of their symmetric difference. If that size is at most d, the pigeonhole principle guarantees a
matching block among the first d + 1 of each under a common ordering (prefix filtering). Blocks are
ordered by ascending frequency, so boilerplate does not turn unrelated documents into candidate
pairs. Sketch width grows with the size band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldlake.llm.arrays import (
    SpanHasher,
    counts_to_offsets,
    expand_indices,
    to_list_array,
    splitmix64,
    find_run_offsets,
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
    positions_to_mask,
    build_occurrences,
    find_shared_occurrences,
)
from fieldlake.llm.texts import TextBuffer
from fieldlake.operators.graph import connected_components
from fieldlake.operators.skew import salted_join
from fieldlake.sources.workspace import materialize, materialize_with_cleanup

# Maximum set size in each size band.
_BAND_LIMITS = np.array([int(8 * 1.5**band) for band in range(64)])

# Weight budget for one side of a tile. A member's weight is the number of shingles in its symmetric
# difference from the pivot, plus a fixed overhead.
TILE_WEIGHT = 2**18
_MEMBER_WEIGHT = 256

_FINGERPRINT_COLUMNS = ["hash_1", "hash_2"]
_EDGE_TYPE = pa.struct({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})
_SET_SCHEMA = """
    doc_id long, n_shingles long, hash_1 long, hash_2 long, may_link boolean, shingles array<long>,
    sketches array<struct<band: long, spare: long, blocks: array<long>>>
"""


@dataclass
class SimilarityConfig:
    """Documents match if their sets of ``words``-word shingles reach the Jaccard ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"not a usable similarity: {self}")
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        self._shared, self._union = ratio.as_integer_ratio()

    def max_difference(self, size):
        """Return the largest symmetric difference between a set of this size and any match."""
        return size * (self._union - self._shared) // self._shared

    def links(self, total_size, diff_size):
        """Return whether two sets match, given their summed sizes and symmetric difference size."""
        intersection, union = self._shared, self._union
        return diff_size * (union + intersection) <= total_size * (union - intersection)


def find_similar_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the lowest id in the document's connected component of matches, and no match
    is missed. Text is split on ASCII whitespace and only A to Z are lowercased. A text shorter than
    a shingle counts as one shingle; a text that is null or has no words has no shingles and never
    matches. Shingles are compared as 64-bit hashes.

    Rows are deduplicated by id, keeping the greatest text. A row with a null id never matches and
    has no component. Other columns are ignored, and empty input gives an empty result.
    """
    return materialize_with_cleanup(
        _compute_groups, select_id_and_text(docs), similarity, tile_weight
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_weight: int = TILE_WEIGHT,
) -> DataFrame:
    """Return matching pairs as ``doc_id``, a greater ``other_id`` and their ``jaccard`` similarity.

    Among documents with identical shingle sets, the one with the lowest id is paired with each of
    the others and represents them in all remaining pairs. Edge cases are handled as in
    ``find_similar_groups``, which is much cheaper when many distinct texts all match each other.
    """
    return materialize_with_cleanup(
        _compute_pairs, select_id_and_text(docs), similarity, tile_weight
    )


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each ``find_similar_groups`` group, plus rows with null ids."""
    docs = deduplicate_by_id(docs)
    duplicates = find_similar_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    keyed_docs = docs.select(id_column(), struct("*").alias("row"))
    return keyed_docs.join(duplicates, "doc_id", "left_anti").select("row.*")


def _build_pivot_comparisons(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all sets, one representative per distinct candidate set, and their pivot comparisons."""
    docs = deduplicate_by_id(docs)
    generate_keys = partial(_generate_block_keys, similarity=similarity)
    shared_blocks = materialize(
        find_shared_occurrences(docs, generate_keys, estimate_bucket_count(docs))
    )
    build_records = partial(_build_set_records, similarity=similarity)
    sets = materialize(
        map_text_batches(
            docs.join(shared_blocks, "doc_id", "left"), build_records, _SET_SCHEMA
        )
    )

    # Deduplicate identical sets, keeping the lowest id as the representative.
    candidates = sets.filter("may_link")
    representatives = materialize(
        candidates.groupBy(*_FINGERPRINT_COLUMNS).agg(F.min("doc_id").alias("doc_id"))
    )
    pivot_pairs = materialize_with_cleanup(
        _assign_pivots, candidates.join(representatives, "doc_id", "left_semi")
    )
    return (
        sets,
        representatives,
        materialize(_compare_with_pivots(pivot_pairs, candidates, similarity)),
    )


def _compute_pairs(
    docs: DataFrame, similarity: SimilarityConfig, tile_weight: int
) -> DataFrame:
    sets, representatives, comparisons = _build_pivot_comparisons(docs, similarity)
    members = sets.filter("may_link").select(
        col("doc_id").alias("other_id"), *_FINGERPRINT_COLUMNS
    )
    duplicates = salted_join(
        members, representatives, _FINGERPRINT_COLUMNS, ["other_id"]
    ).filter("doc_id < other_id")
    ordered_ids = least("a", "b").alias("doc_id"), greatest("a", "b").alias("other_id")
    edges = _find_edges(comparisons, similarity, tile_weight, spanning=False).select(
        *ordered_ids, "jaccard"
    )
    return edges.distinct().union(duplicates.select("doc_id", "other_id", lit(1.0)))


def _compute_groups(
    docs: DataFrame, similarity: SimilarityConfig, tile_weight: int
) -> DataFrame:
    sets, representatives, comparisons = _build_pivot_comparisons(docs, similarity)
    edges = _find_edges(comparisons, similarity, tile_weight, spanning=True).drop(
        "jaccard"
    )
    components = connected_components(edges).toDF("doc_id", "component")
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("least"))
    components = salted_join(components, min_ids, ["component"], ["doc_id"])
    representatives = representatives.join(components, "doc_id", "left").select(
        *_FINGERPRINT_COLUMNS, coalesce("least", "doc_id").alias("component_id")
    )
    members = sets.filter("may_link").select(
        "doc_id", "n_shingles", *_FINGERPRINT_COLUMNS
    )
    return (
        salted_join(members, representatives, _FINGERPRINT_COLUMNS, ["doc_id"])
        .select("doc_id", "n_shingles", "component_id")
        .union(sets.filter(~col("may_link")).select("doc_id", "n_shingles", "doc_id"))
    )


class _Sketches:
    """A batch's shingle sets, sketched for each band that may hold a match of equal or larger size."""

    def __init__(self, column: pa.Array, similarity: SimilarityConfig):
        self.shingles, set_bounds = _build_shingle_sets(column, similarity.words)
        self.sizes = np.diff(set_bounds)
        self.max_difference = similarity.max_difference(self.sizes)
        first_band, last_band = np.searchsorted(
            _BAND_LIMITS, [self.sizes, self.sizes + self.max_difference]
        )
        band_counts = np.where(self.sizes > 0, last_band - first_band + 1, 0)
        self.row, band_offset = expand_indices(band_counts)
        self.band = first_band[self.row] + band_offset
        self.widths = similarity.max_difference(_BAND_LIMITS[self.band]) * 3 // 2 + 1
        self.bounds = counts_to_offsets(self.widths)
        self.row_bounds = self.bounds[counts_to_offsets(band_counts)]

        sketch, index = expand_indices(self.sizes[self.row])
        shingles = self.shingles[set_bounds[self.row][sketch] + index]
        block = (shingles >> 33).view(np.int64) * self.widths[sketch] >> 31
        blocks = np.zeros(self.bounds[-1], np.uint64)
        np.bitwise_xor.at(blocks, self.bounds[sketch] + block, splitmix64(shingles))
        sketch, block = expand_indices(self.widths)
        self.keys = splitmix64(
            blocks ^ splitmix64(self.band[sketch] << 40 | block)
        ).view(np.int64)


def _build_shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    words = TextBuffer(pc.ascii_lower(column)).words()
    lengths = np.minimum(words.counts, length)
    counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
    row, position = expand_indices(counts)
    starts = words.bounds[row] + position
    bounds = counts_to_offsets(counts)
    shingles = SpanHasher(words.hashes())(starts, starts + lengths[row])
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    unique_indices = find_run_offsets(shingles, row)[:-1]
    return shingles[unique_indices], np.searchsorted(unique_indices, bounds)


def _generate_block_keys(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes(batches):
        sketches = _Sketches(batch["text"], similarity)
        row, position = expand_indices(np.diff(sketches.row_bounds))
        yield build_occurrences(
            batch["doc_id"].to_numpy()[row], position, sketches.keys
        )


def _build_set_records(batch: pa.RecordBatch, similarity: SimilarityConfig) -> dict:
    """Return each set's size, plus its fingerprint, shingles and sketches if it could match.

    A block unique to one document is a mismatch against every other document. ``spare`` is the
    number of further mismatches allowed; most documents have too many unique blocks to match at all.
    """
    sketches = _Sketches(batch["text"], similarity)
    is_shared = positions_to_mask(batch["positions"], sketches.row_bounds)
    widths = sketches.widths
    shared_counts = segment_sums(is_shared, sketches.bounds)
    mismatch_budget = sketches.max_difference[sketches.row] - (widths - shared_counts)
    is_viable = mismatch_budget >= 0
    blocks = to_list_array(
        sketches.keys[is_shared & np.repeat(is_viable, widths)],
        counts_to_offsets(shared_counts[is_viable]),
    )
    sketch_structs = pa.StructArray.from_arrays(
        [sketches.band[is_viable], mismatch_budget[is_viable], blocks],
        ["band", "spare", "blocks"],
    )
    sketch_counts = np.bincount(sketches.row[is_viable], minlength=len(batch))
    is_candidate = sketch_counts > 0
    shingles = sketches.shingles[np.repeat(is_candidate, sketches.sizes)]
    bounds = counts_to_offsets(sketches.sizes * is_candidate)
    return {
        "doc_id": batch["doc_id"],
        "n_shingles": sketches.sizes,
        "hash_1": segment_sums(shingles, bounds),
        "hash_2": segment_sums(splitmix64(shingles), bounds),
        "may_link": is_candidate,
        "shingles": to_list_array(shingles.view(np.int64), bounds),
        "sketches": to_list_array(sketch_structs, counts_to_offsets(sketch_counts)),
    }


def _assign_pivots(sets: DataFrame) -> DataFrame:
    """Return ``(pivot, doc_id)`` rows. Matching sets share a pivot, or one is the other's pivot.

    Each set's prefix consists of its rarest blocks. Among the sets with a given block in their
    prefix, the pivot is the most typical one: the set with the highest total prefix frequency.
    """
    blocks = materialize(sets.select("doc_id", inline("sketches"))).select(
        "doc_id", "band", "spare", explode("blocks").alias("block")
    )
    block_counts = materialize(
        blocks.groupBy("block")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    sketch_window = Window.partitionBy("doc_id", "band")
    prefix_blocks = materialize(
        salted_join(
            blocks, block_counts, ["block"], ["doc_id"], "left", fact_counts="holders"
        )
        .withColumn(
            "rank", row_number().over(sketch_window.orderBy("holders", "block"))
        )
        .filter((col("rank") <= col("spare") + 1) & col("holders").isNotNull())
        .select(
            "block", "doc_id", (-F.sum("holders").over(sketch_window)).alias("oddness")
        )
    )
    pivots = prefix_blocks.groupBy("block").agg(
        F.min(struct("oddness", "doc_id"))["doc_id"].alias("pivot")
    )
    return (
        salted_join(prefix_blocks, pivots, ["block"], ["doc_id"])
        .filter(col("doc_id") != col("pivot"))
        .select("pivot", "doc_id")
        .distinct()
    )


def _compare_with_pivots(
    pivot_pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each set against its pivots and keep the symmetric ``difference`` of each pair."""
    sets = sets.select("doc_id", col("shingles").alias("own"))
    pairs = salted_join(
        pivot_pairs, sets.toDF("pivot", "theirs"), ["pivot"], ["doc_id"]
    )
    difference = concat(array_except("own", "theirs"), array_except("theirs", "own"))
    size = F.size("own").cast("long")
    diff_size = F.size("difference").cast("long")
    return (
        pairs.join(sets, "doc_id")
        .withColumn("difference", difference)
        .select(
            "pivot",
            "doc_id",
            size.alias("size"),
            "difference",
            (diff_size + _MEMBER_WEIGHT).alias("weight"),
            similarity.links(size + F.size("theirs"), diff_size).alias("linked"),
            _jaccard(size + F.size("theirs"), diff_size).alias("jaccard"),
        )
    )


def _jaccard(total_size, diff_size):
    return (total_size - diff_size) / (total_size + diff_size)


def _find_edges(
    comparisons: DataFrame,
    similarity: SimilarityConfig,
    tile_weight: int,
    spanning: bool,
) -> DataFrame:
    """Return all edges within each pivot group, or with ``spanning`` enough to keep connectivity.

    With ``spanning``, sets that match the pivot are not compared with each other, so a cluster of
    near-duplicates costs one comparison per set. Each group is hash-partitioned into slices of
    bounded weight, with the slices of unmatched sets numbered first. A task compares one unmatched
    slice with one other slice.
    """
    pivot_edges = comparisons.filter("linked").select("pivot", "doc_id", "jaccard")
    comparisons = comparisons.withColumn("linked", col("linked") & lit(spanning))

    def count_slices(linked: bool) -> Column:
        weight = F.sum(when(col("linked") == linked, col("weight")).otherwise(0))
        return ceil(weight / tile_weight)

    pending_groups = (
        comparisons.groupBy("pivot")
        .agg(
            count_slices(False).alias("far"),
            count_slices(True).alias("near"),
            count("*").alias("members"),
        )
        .filter((col("far") > 0) & (col("members") > 1))
    )
    unmatched_slices = col("far")
    matched_slices = col("near")
    row_hash = xxhash64("doc_id", "pivot")
    slice_id = when(
        col("linked"), unmatched_slices + pmod(row_hash, matched_slices)
    ).otherwise(pmod(row_hash, unmatched_slices))
    other_slice_ids = sequence(
        lit(0),
        when(col("linked"), unmatched_slices).otherwise(
            unmatched_slices + matched_slices
        )
        - 1,
    )

    def process_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, similarity, spanning)

    return (
        salted_join(
            comparisons, pending_groups, ["pivot"], ["doc_id"], fact_counts="members"
        )
        .select("*", slice_id.alias("slice"), explode(other_slice_ids).alias("other"))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .select(
            "pivot", "low", "high", "slice", "doc_id", "size", "difference", "linked"
        )
        .groupBy("pivot", "low", "high")
        .applyInArrow(process_tile, "a long, b long, jaccard double")
        .union(pivot_edges)
    )


def _find_tile_edges(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Return the edges between a tile's two slices, or with ``spanning`` a spanning forest of them.

    The symmetric difference of two sets equals that of their differences from the pivot, so only
    those differences are sketched, using one-bit blocks. Only pairs within the Hamming bound are
    verified.
    """
    doc_ids, sizes, slice_ids = (
        tile[name].to_numpy() for name in ("doc_id", "size", "slice")
    )
    column = tile["difference"].combine_chunks()
    counts = column.value_lengths().to_numpy()
    shingles = column.flatten().to_numpy()
    differences = np.split(shingles, counts_to_offsets(counts)[1:-1])
    width = int(similarity.max_difference(sizes.max())) // 4 + 1
    bits = np.zeros((len(tile), width), np.uint64)
    hashes = shingles.view(np.uint64)
    np.bitwise_xor.at(
        bits, (expand_indices(counts)[0], (hashes >> 6) % width), 1 << (hashes & 63)
    )

    components = np.where(tile["linked"].to_numpy(), -1, np.arange(len(tile)))
    right_rows = np.flatnonzero(slice_ids == tile["high"][0].as_py())
    edges = []
    for left in np.flatnonzero(slice_ids == tile["low"][0].as_py()):
        right_rows = right_rows[right_rows != left]
        candidates = right_rows[components[right_rows] != components[left]]
        hamming = np.bitwise_count(bits[candidates] ^ bits[left]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            similarity.links(sizes[candidates] + sizes[left], hamming)
        ]
        while len(candidates):
            right, candidates = candidates[0], candidates[1:]
            diff_size = len(
                np.setxor1d(differences[left], differences[right], assume_unique=True)
            )
            total_size = sizes[left] + sizes[right]
            if not similarity.links(total_size, diff_size):
                continue
            edges.append(
                (doc_ids[left], doc_ids[right], _jaccard(total_size, diff_size))
            )
            if spanning:
                components[components == components[right]] = components[left]
                candidates = candidates[components[candidates] != components[left]]
    return pa.Table.from_struct_array(pa.array(edges, _EDGE_TYPE))
