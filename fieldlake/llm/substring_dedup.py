"""Substring deduplication: remove repeated passages from a corpus using difference-cover anchors.

A difference cover modulo a period is a set of residues whose pairwise differences yield every
residue. For any two start positions of a repeated window, a common small shift therefore moves both
onto the cover, so hashing a shorter anchor only at cover positions detects every duplicate.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldlake.llm.arrays import (
    SpanHasher,
    counts_to_offsets,
    expand_indices,
    to_list_array,
    find_run_offsets,
    segment_sums,
)
from fieldlake.llm.corpus import (
    split_batches_by_bytes,
    estimate_bucket_count,
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
)
from fieldlake.llm.occurrences import (
    find_later_occurrences,
    positions_to_mask,
    build_occurrences,
    find_shared_occurrences,
)
from fieldlake.llm.texts import Spans, TextBuffer
from fieldlake.sources.workspace import materialize, materialize_with_cleanup

# Minimum-size difference covers, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

# Shorter anchors would often match by chance, wasting work on extending false positives.
MIN_ANCHOR_WORDS = 8

_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>
"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position, and are evaluated against the
    original input. Each repeated anchor is extended in both directions to the full windows that
    contain it, which are then compared by 128-bit hash.

    Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and
    the ``removed`` spans as end-exclusive word offsets. With ``keep_layout``, each remaining word
    keeps its trailing whitespace; otherwise words are joined with a single space.

    Null texts are treated as empty, and texts shorter than the window lose no words. Rows are
    deduplicated by id, keeping the lexicographically greatest text. Rows with a null id are excluded
    from matching. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    docs = deduplicate_by_id(select_id_and_text(docs))
    repeated_windows = materialize_with_cleanup(_find_repeated_windows, docs, window)
    remove_windows = partial(
        _remove_repeated_windows, window=window, keep_layout=keep_layout
    )
    return map_text_batches(
        docs.join(repeated_windows, "doc_id", "left"), remove_windows, _SCHEMA
    )


def _find_repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    period = max(
        period
        for period in DIFFERENCE_COVERS
        if period <= max(1, window + 1 - MIN_ANCHOR_WORDS)
    )
    n_buckets = estimate_bucket_count(docs)
    anchor_key_fn = partial(
        _generate_anchor_keys, length=window + 1 - period, period=period
    )
    shared_anchors = materialize(
        find_shared_occurrences(docs, anchor_key_fn, n_buckets)
    )
    window_key_fn = partial(_generate_window_keys, length=window, period=period)
    return find_later_occurrences(
        docs.join(shared_anchors, "doc_id"), window_key_fn, n_buckets
    )


def _generate_anchor_keys(
    batches: Iterator[pa.RecordBatch], length: int, period: int
) -> Iterator[np.ndarray]:
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for batch in split_batches_by_bytes(batches):
        words = TextBuffer(batch["text"]).words()
        row, position = expand_indices(words.counts)
        starts = np.flatnonzero(
            in_cover[position % period] & (position + length <= words.counts[row])
        )
        key = SpanHasher(words.hashes())(starts, starts + length)
        yield build_occurrences(
            batch["doc_id"].to_numpy()[row[starts]], position[starts], key
        )


def _generate_window_keys(
    batches: Iterator[pa.RecordBatch], length: int, period: int
) -> Iterator[np.ndarray]:
    for batch in split_batches_by_bytes(batches):
        words = TextBuffer(batch["text"]).words()
        row, position = expand_indices(words.counts)
        is_candidate = _dilate_mask_right(
            positions_to_mask(batch["positions"], words.bounds)[::-1], period
        )[::-1]
        starts = np.flatnonzero(is_candidate & (position + length <= words.counts[row]))
        hashes = words.hashes()
        key = [SpanHasher(hashes, seed)(starts, starts + length) for seed in (1, 2)]
        yield build_occurrences(
            batch["doc_id"].to_numpy()[row[starts]], position[starts], *key
        )


def _dilate_mask_right(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each True value to the right so that it covers ``width`` elements."""
    mask, covered = mask.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        mask[step:] |= mask[:-step]
        covered += step
    return mask


def _remove_repeated_windows(
    batch: pa.RecordBatch, window: int, keep_layout: bool
) -> dict:
    words = TextBuffer(batch["text"]).words()
    is_removed = _dilate_mask_right(
        positions_to_mask(batch["positions"], words.bounds), window
    )
    row = words.rows()
    run_offsets = find_run_offsets(is_removed, row)
    is_removed_run = is_removed[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed_run]
    ends = run_offsets[1:][is_removed_run]
    doc_starts = words.bounds[row[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "text": _build_remaining_text(words, is_removed, keep_layout),
        "n_words": words.counts,
        "n_removed": segment_sums(is_removed, words.bounds),
        "removed": to_list_array(spans, np.searchsorted(starts, words.bounds)),
    }


def _build_remaining_text(
    words: Spans, is_removed: np.ndarray, keep_layout: bool
) -> pa.Array:
    """Split each text into word and whitespace segments, then join the retained segments."""
    texts = words.texts
    byte_offsets = np.column_stack([words.starts, words.ends]).ravel()
    byte_offsets = np.insert(byte_offsets, 2 * words.bounds, texts.bounds)
    buffers = [
        None,
        pa.py_buffer(byte_offsets.astype(np.int32)),
        pa.py_buffer(texts.bytes),
    ]
    segments = pa.Array.from_buffers(pa.string(), len(byte_offsets) - 1, buffers)
    keep_mask = np.column_stack([~is_removed, ~is_removed & keep_layout]).ravel()
    keep_mask = np.insert(keep_mask, 2 * words.bounds[:-1], keep_layout)
    doc_offsets = 2 * words.bounds + np.arange(len(words.bounds))
    remaining = to_list_array(
        segments.filter(keep_mask), counts_to_offsets(keep_mask)[doc_offsets]
    )
    if not keep_layout:
        return pc.binary_join(remaining, " ")
    joined = pc.binary_join(remaining, "")
    has_sentinel_newline = keep_mask[doc_offsets[1:] - 1]
    return pc.if_else(
        has_sentinel_newline, pc.utf8_slice_codeunits(joined, 0, -1), joined
    )
