"""Exact-match indexes for candidate spans that may quote an item or share many of its words."""

from collections.abc import Iterator

import numpy as np

from fieldlake.llm.arrays import (
    SpanHasher,
    expand_indices,
    find_run_offsets,
    slices_by_weight,
    segment_sums,
)
from fieldlake.llm.latent import NUM_TERMS, Passages

_HITS_PER_BATCH = 2**19

# (item index, text row, start word offset, end word offset), with offsets relative to the batch.
Anchor = tuple[int, int, int, int]


class ExactNgramIndex:
    """Finds every n-gram of ``length`` words that also occurs in an indexed item."""

    def __init__(self, items: Passages, length: int):
        self._length = length
        item_ids, _, keys = self._runs(items)
        self._keys = _InvertedIndex(item_ids, keys)

    def search(self, texts: Passages) -> Iterator[Anchor]:
        rows, starts, keys = self._runs(texts)
        for item_ids, positions in self._keys.hits(keys):
            yield from _merge_overlapping_spans(
                item_ids,
                rows[positions],
                starts[positions],
                starts[positions] + self._length,
            )

    def _runs(self, texts: Passages) -> tuple[np.ndarray, ...]:
        rows, offsets = expand_indices(
            np.maximum(texts.words.counts - self._length + 1, 0)
        )
        starts = texts.words.bounds[rows] + offsets
        return rows, starts, SpanHasher(texts.hashes)(starts, starts + self._length)


class RareWordIndex:
    """Finds candidate spans by prefix filtering on each item's rarest words.

    Every window of ``window_sizes[i]`` words that contains ``min_matches[i]`` words of item ``i``
    overlaps a returned anchor.

    A window missing at most n of an item's words contains at least m of any n + m of them. Indexing
    the rarest reduces false positives, but neither ``idf`` nor m affects recall.
    """

    def __init__(
        self,
        items: Passages,
        idf: np.ndarray,
        min_matches: np.ndarray,
        window_sizes: np.ndarray,
    ):
        lengths = items.words.counts
        self._together = np.minimum(min_matches, 2 + lengths // 12)
        self._reach = window_sizes
        item_ids, rank = expand_indices(lengths)
        hashes_by_rarity = items.hashes[
            np.lexsort((-idf[items.hashes & NUM_TERMS - 1], item_ids))
        ]
        in_prefix = rank < (lengths - min_matches + self._together)[item_ids]
        self._keys = _InvertedIndex(item_ids[in_prefix], hashes_by_rarity[in_prefix])

    def search(self, texts: Passages) -> Iterator[Anchor]:
        rows = texts.words.rows()
        for item_ids, positions in self._keys.hits(texts.hashes):
            last_hit = np.arange(len(positions)) + self._together[item_ids] - 1
            first_hit = np.flatnonzero(last_hit < len(positions))
            first_hit = first_hit[item_ids[first_hit] == item_ids[last_hit[first_hit]]]
            item_ids = item_ids[first_hit]
            starts = positions[first_hit]
            ends = positions[last_hit[first_hit]]
            in_window = (ends - starts < self._reach[item_ids]) & (
                rows[starts] == rows[ends]
            )
            yield from _merge_overlapping_spans(
                item_ids[in_window],
                rows[starts[in_window]],
                starts[in_window],
                ends[in_window] + 1,
            )


class _InvertedIndex:
    """Maps hashes to the items that contain them."""

    def __init__(self, item_ids: np.ndarray, keys: np.ndarray):
        item_ids, self._keys = np.unique(
            np.stack([item_ids.astype(np.uint64), keys]), axis=1
        )
        self._items = item_ids.astype(np.int64)
        self._bounds = find_run_offsets(item_ids)
        self._maybe_known = np.zeros(NUM_TERMS, bool)
        self._maybe_known[keys & NUM_TERMS - 1] = True

    def hits(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches as sorted (item IDs, positions in ``keys``), in batches of items."""
        candidates = np.flatnonzero(self._maybe_known[keys & NUM_TERMS - 1])
        candidates = candidates[np.argsort(keys[candidates])]
        starts = np.searchsorted(keys[candidates], self._keys)
        counts = np.searchsorted(keys[candidates], self._keys, "right") - starts
        for item_slice in slices_by_weight(
            segment_sums(counts, self._bounds), _HITS_PER_BATCH
        ):
            key_slice = slice(
                self._bounds[item_slice.start], self._bounds[item_slice.stop]
            )
            key_indices, offsets = expand_indices(counts[key_slice])
            packed_pairs = (
                self._items[key_slice][key_indices] * len(keys)
                + candidates[starts[key_slice][key_indices] + offsets]
            )
            yield np.divmod(np.sort(packed_pairs), len(keys))


def _merge_overlapping_spans(
    item_ids: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[Anchor]:
    """Merge each item's overlapping spans. The input must be sorted by item and position."""
    is_first = np.ones(len(item_ids), bool)
    is_first[1:] = (item_ids[1:] != item_ids[:-1]) | (starts[1:] >= ends[:-1])
    columns = (
        item_ids[is_first],
        rows[is_first],
        starts[is_first],
        ends[np.roll(is_first, -1)],
    )
    return zip(*(column.tolist() for column in columns))
