"""Helpers for hashing and for ragged arrays, stored as flat values with sequence offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 constants."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence ID and position in that sequence."""
    sequence_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - counts_to_offsets(counts)[sequence_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each integer sequence modulo 2**64. Empty sequences sum to zero."""
    return np.diff(counts_to_offsets(values.astype(np.int64, copy=False))[offsets])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``; oversized elements stand alone."""
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


class SpanHasher:
    """Computes a position-independent polynomial hash of any span of a hash sequence in O(1)."""

    def __init__(self, symbol_hashes: np.ndarray, seed: int = 0):
        base = (
            int(splitmix64(np.array([seed]))[0]) & ~7 | 5
        )  # 5 mod 8 gives the maximal period.
        size = len(symbol_hashes) + 1
        powers = np.cumprod(np.full(size - 1, base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(size, pow(base, -1, 2**64), np.uint64)
        )
        self._prefixes = np.zeros(size, np.uint64)
        np.cumsum(symbol_hashes * powers, out=self._prefixes[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64(
            (self._prefixes[ends] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )
