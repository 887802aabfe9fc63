"""Detect credentials with regex patterns, plus a conditional random field for what they miss."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fieldlake.llm.arrays import find_run_offsets, segment_sums
from fieldlake.llm.corpus import (
    sample_by_hash,
    select_id_and_text,
    map_text_batches,
    text_column,
)
from fieldlake.llm.crf import Crf, train_crf
from fieldlake.llm.texts import Spans, TextBuffer

# Maps each secret kind to its regex and the minimum length of the "value" capture group.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
TAGGED_KIND = "tagged"

OUTSIDE, BEGIN, INSIDE = range(3)

# A token's shape has one bit per character class it contains. The first five are word characters.
_SHAPE_PATTERNS = (
    "[a-z]",
    "[A-Z]",
    "[0-9]",
    "[g-zG-Z]",
    "[\x80-\xff]",
    "[+/_-]",
    "[.@]",
)
_WORD_CHAR_MASK = 0b11111
_SHAPE_BY_BYTE = bytes(
    sum(
        bool(re.match(char_class, chr(byte))) << bit
        for bit, char_class in enumerate(_SHAPE_PATTERNS)
    )
    for byte in range(256)
)
_LENGTH_CLASSES = np.searchsorted(
    [2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48], np.arange(49), "right"
)

_TEMPLATES, _VALUES = 10, 2**16
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def train_secret_tagger(examples: DataFrame, max_examples: int = 4_000) -> Crf:
    """Train the CRF tagger on up to ``max_examples`` short texts, collected to the driver.

    ``examples`` has the columns ``text`` and ``secrets``, an array of ``start`` and ``end`` code
    point offsets. Null texts and null arrays are treated as empty. A tagger trained on no examples
    detects nothing.
    """
    rows = sample_by_hash(
        examples.select(text_column(), "secrets"), max_examples, "text"
    ).collect()
    tokens = _Tokens(pa.array([row.text for row in rows], pa.string()))
    spans = tokens.spans
    offsets = spans.texts.character_offsets(spans.rows(), spans.starts)
    tags = np.full(len(spans), OUTSIDE)
    for row, row_start, row_end in zip(rows, spans.bounds, spans.bounds[1:]):
        for secret in row.secrets or []:
            start, stop = row_start + np.searchsorted(
                offsets[row_start:row_end], [secret.start, secret.end]
            )
            tags[start:stop] = INSIDE
            tags[start:stop][:1] = BEGIN
    return train_crf(
        tokens.features(), tags, tokens.line_bounds, (_TEMPLATES * _VALUES, 3)
    )


def scan_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``secrets`` (``kind``, ``start``, ``end``).

    Spans are end-exclusive code point offsets, sorted by start and then in ``PATTERNS`` order.
    Every regex match is reported in full. The tagger runs on every line, and its predictions are
    added with kind ``tagged`` unless a regex match already contains them.

    Null or empty texts have no secrets. Duplicate rows and rows with a null id each produce an
    output row. Other columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return map_text_batches(
        select_id_and_text(docs), partial(_scan, tagger=tagger), schema
    )


def find_pattern_matches(column: pa.Array) -> list[list[tuple[str, re.Match]]]:
    """Return each text's leftmost non-overlapping matches per kind, filtered by minimum length."""
    matches_by_row = [[] for _ in range(len(column))]
    for kind, (pattern, min_length) in PATTERNS.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, column[row].as_py(), re.ASCII)
            matches_by_row[row] += [
                (kind, match) for match in matches if len(match["value"]) >= min_length
            ]
    return matches_by_row


class _Tokens:
    """Tokens grouped by line. Each is an alphanumeric run or any other single visible character."""

    def __init__(self, column: pa.Array):
        cased = TextBuffer(column)
        texts = TextBuffer(pc.ascii_lower(column))
        bits = np.frombuffer(cased.bytes.tobytes().translate(_SHAPE_BY_BYTE), np.uint8)
        in_word = bits & _WORD_CHAR_MASK > 0
        is_visible = texts.bytes > 0x20
        continues_word = np.zeros(len(bits) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        starts = np.flatnonzero(is_visible & ~continues_word[:-1])
        self.spans = Spans(
            texts, starts, np.flatnonzero(is_visible & ~continues_word[1:]) + 1
        )
        self._lines = texts.lines()
        self.line_bounds = np.append(
            np.searchsorted(starts, self._lines.starts), len(starts)
        )
        self._bits = np.bitwise_or.reduceat(bits, starts).astype(np.uint16)

    def features(self) -> list[np.ndarray]:
        """Return one array of per-token feature ids for each feature template."""
        spans, bits = self.spans, self._bits
        is_line_start = np.zeros(len(spans) + 1, bool)
        is_line_start[self.line_bounds] = True

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * ~is_line_start[:-1]

        def lead(values: np.ndarray) -> np.ndarray:
            return np.roll(values, -1) * ~is_line_start[1:]

        is_word = bits & _WORD_CHAR_MASK > 0
        first_byte = spans.texts.bytes[spans.starts]
        shape = np.where(
            is_word, _encode_shape(bits, spans.ends - spans.starts), first_byte
        )
        token_hash = spans.hashes().astype(np.uint16)
        is_adjacent = np.roll(spans.ends, 1) == spans.starts

        # Group adjacent tokens into runs that could form a single value, such as "ab-cd_4f/9a".
        continues_run = is_adjacent & (bits > 0) & lag(bits > 0)
        run_starts = np.flatnonzero(~continues_run)
        run_sizes = np.diff(run_starts, append=len(spans))
        byte_lengths = spans.ends[run_starts + run_sizes - 1] - spans.starts[run_starts]
        run_shape = np.repeat(
            _encode_shape(np.bitwise_or.reduceat(bits, run_starts), byte_lengths),
            run_sizes,
        )

        # Find the word preceding each run, and whether an assignment operator separates them.
        prev_word = lag(token_hash * is_word)
        is_assigned = lag(np.isin(first_byte, list(b":=")))
        for _ in range(3):
            is_assigned |= lag(is_assigned) & (prev_word == 0)
            prev_word += lag(prev_word) * (prev_word == 0)
        prev_word = np.repeat(prev_word[run_starts], run_sizes)
        is_assigned = np.repeat(is_assigned[run_starts], run_sizes)

        templates = [
            shape * 2 + is_adjacent,
            (run_shape * 2 + continues_run) * 2 + lead(continues_run),
            (run_shape * 2 + continues_run) * 2 + is_assigned,
            lag(shape) * 2 + is_adjacent,
            lead(shape * 2 + is_adjacent),
            token_hash,
            lead(token_hash),
            prev_word * 2 + (bits > 0),
            prev_word * (is_assigned & (bits > 0)),
            self._file_kinds(is_word) * 128 + bits,
        ]
        return [
            values + np.int64(index * _VALUES) for index, values in enumerate(templates)
        ]

    def _file_kinds(self, is_word: np.ndarray) -> np.ndarray:
        """Estimate the file type (prose, config or code) from punctuation ratio and line length."""
        counts = self.spans.counts
        punctuation_bucket = (
            5 * segment_sums(~is_word, self.spans.bounds) // (counts + 1)
        )
        kinds = 2 * punctuation_bucket + (counts < 12 * self._lines.counts)
        return np.repeat(kinds.astype(np.uint16), counts)


def _encode_shape(bits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (
        _LENGTH_CLASSES.astype(np.uint16).take(lengths, mode="clip") + 1
    ) * 128 + bits


def _scan(batch: pa.RecordBatch, tagger: Crf) -> dict:
    spans_by_row = [
        [(kind, *match.span()) for kind, match in matches]
        for matches in find_pattern_matches(batch["text"])
    ]
    for row, start, end in _predict_spans(batch["text"], tagger):
        spans_by_row[row].append((TAGGED_KIND, start, end))
    return {
        "doc_id": batch["doc_id"],
        "secrets": pa.array(map(_merged, spans_by_row), pa.list_(_SPAN_TYPE)),
    }


def _merged(spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Sort spans by start offset and drop tagger predictions contained in a regex match."""
    merged, max_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if kind != TAGGED_KIND or end > max_end:
            merged.append((kind, start, end))
        max_end = max(max_end, end)
    return merged


def _predict_spans(column: pa.Array, tagger: Crf) -> list[list[int]]:
    tokens = _Tokens(column)
    spans = tokens.spans
    tags = tagger.tag(tokens.features(), tokens.line_bounds)
    secret_idx = np.flatnonzero(tags != OUTSIDE)
    line_numbers = np.searchsorted(tokens.line_bounds, secret_idx, "right")
    run_offsets = find_run_offsets(
        secret_idx - np.arange(len(secret_idx)),
        np.cumsum(tags[secret_idx] == BEGIN),
        line_numbers,
    )
    first = secret_idx[run_offsets[:-1]]
    last = secret_idx[run_offsets[1:] - 1]
    rows = np.searchsorted(spans.bounds, first, "right") - 1
    offsets = spans.texts.character_offsets(
        rows, np.stack([spans.starts[first], spans.ends[last]])
    )
    return np.column_stack([rows, *offsets]).tolist()
