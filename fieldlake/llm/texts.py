"""Tokenize and hash text directly in Arrow byte buffers, without creating Python strings."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlake.llm.arrays import (
    counts_to_offsets,
    expand_indices,
    splitmix64,
    segment_sums,
)

# Spark regex for a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary column that has no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class TextBuffer:
    """A text column stored as one UTF-8 byte array, with a newline appended to each text."""

    def __init__(self, column: pa.Array):
        terminated = pc.binary_join_element_wise(
            column.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, self.bounds = get_bytes_and_offsets(terminated)
        self._padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.bytes = self._padded[:-8]

    def words(self) -> "Spans":
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(
            (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))
        )

    def runs_of(self, predicate: Callable[[str], bool]) -> "Spans":
        """Return the runs of characters that satisfy a predicate such as ``str.isalpha``."""
        table = bytes(code >= 0x80 or predicate(chr(code)) for code in range(256))
        mask = np.frombuffer(bytearray(self.bytes).translate(table), bool)
        multibyte_starts = np.flatnonzero(self.bytes >= 0xC0)
        codes = self.code_points(multibyte_starts)
        excluded_codes = [
            code for code in np.unique(codes).tolist() if not predicate(chr(code))
        ]
        excluded_starts = multibyte_starts[np.isin(codes, excluded_codes)]
        char_idx, byte_idx = expand_indices(self._widths(excluded_starts))
        mask[excluded_starts[char_idx] + byte_idx] = False
        return self.runs(mask)

    def runs(self, mask: np.ndarray) -> "Spans":
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, boundaries[::2].copy(), boundaries[1::2].copy())

    def characters(self) -> "Spans":
        """Return one span per character, excluding newlines."""
        starts = np.flatnonzero((self.bytes >> 6 != 2) & (self.bytes != 0x0A))
        return Spans(self, starts, starts + self._widths(starts))

    def lines(self) -> "Spans":
        ends = np.flatnonzero(self.bytes == 0x0A)
        return Spans(self, np.append(0, ends + 1)[:-1], ends)

    def code_points(self, starts: np.ndarray) -> np.ndarray:
        """Decode the code points that start at the given byte offsets."""
        widths = self._widths(starts)
        codes = self.bytes[starts] & np.array([0, 0x7F, 0x1F, 0x0F, 0x07])[widths]
        for index in range(1, widths.max(initial=1)):
            codes = np.where(
                index < widths, codes << 6 | self._padded[starts + index] & 63, codes
            )
        return codes

    def character_offsets(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.bytes >> 6 == 2)
        text_starts = self.bounds[rows]
        n_continuations = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, text_starts
        )
        return positions - text_starts - n_continuations

    def load(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.bytes) + 1, "<u8", self._padded, strides=(1,))
        return uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]

    def _widths(self, starts: np.ndarray) -> np.ndarray:
        lead_byte = self.bytes[starts]
        return 1 + (lead_byte >= 0xC0) + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)


class Spans:
    """Byte ranges sorted by position. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: TextBuffer, starts: np.ndarray, ends: np.ndarray):
        self.texts = texts
        self.starts = starts
        self.ends = ends
        self.bounds = np.searchsorted(starts, texts.bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        lengths = self.ends - self.starts
        hashes = splitmix64(self.texts.load(self.starts, lengths))
        long_spans = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_spans] - 1) >> 3
        parent_idx, block_idx = expand_indices(n_extra_blocks)
        span_idx = long_spans[parent_idx]
        block_offsets = 8 * block_idx + 8
        blocks = self.texts.load(
            self.starts[span_idx] + block_offsets, lengths[span_idx] - block_offsets
        )
        hashes[long_spans] += segment_sums(
            splitmix64(blocks ^ splitmix64(block_offsets)),
            counts_to_offsets(n_extra_blocks),
        ).view(np.uint64)
        return splitmix64(hashes + lengths.view(np.uint64))
