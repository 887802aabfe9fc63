"""Detect benchmark contamination in a corpus, including paraphrased items.

Latent semantic retrieval generates and ranks candidate passages, which are then verified word by
word. A low cosine similarity does not rule out a match, so exact index lookups add every other
passage that could pass verification.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from fieldlake.llm.anchors import Anchor, ExactNgramIndex, RareWordIndex
from fieldlake.llm.corpus import (
    id_column,
    select_id_and_text,
    map_text_batches,
    text_column,
)
from fieldlake.llm.latent import (
    PASSAGE_WORDS,
    LatentIndex,
    Passages,
    TermSpace,
    compute_idf,
    compute_latent_bases,
)
from fieldlake.sources.workspace import materialize

_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds and search settings for matching passages to benchmark items.

    A span of at most 1.5 times the item's length must contain ``min_overlap`` of the item's words
    in order, or ``min_overlap_with_answer`` if the item's answer appears verbatim nearby. An item
    without an answer is treated as a completion task, with its last ``closing_words`` words as the
    answer. An exact match of ``quoted_words`` consecutive words of an item also counts.

    Passages whose similarity to a passage of the item reaches ``min_cosine`` in a latent space of
    ``rank`` dimensions are verified first. Neither setting changes which items are found in a text.

    The benchmark is split into blocks of about ``block_words`` words, each with its own latent
    space. Larger blocks need a proportionally higher rank. The corpus is scanned twice for every
    ``blocks_at_once`` blocks, and a task uses at most 40 MB per block with the default settings.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    closing_words: int = 4
    quoted_words: int = 13
    block_words: int = 12_000
    blocks_at_once: int = 8

    def __post_init__(self):
        if (
            min(self.rank, self.closing_words, self.quoted_words, self.blocks_at_once)
            < 1
        ):
            raise ValueError(f"not usable rules: {self}")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row for each row of ``docs`` and each benchmark item found in its text.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. Matching ignores case and
    punctuation. The output has ``doc_id``, ``item_id`` and, for the best matching span (ties broken
    by highest cosine): ``overlap`` (the longest common subsequence as a fraction of the item's
    words), ``has_answer``, ``cosine``, and the ``start`` and ``end`` offsets in code points.

    Texts and items that are null or have no words never match. Benchmark items are deduplicated,
    ids may be null, other columns are ignored, and the result is empty if either input is empty.
    """
    texts = select_id_and_text(docs)
    schema = from_arrow_schema(_MATCH_SCHEMA)
    idf = compute_idf(texts.select("text"))
    match_dfs = []
    blocks = _build_query_blocks(benchmark, idf, rules)
    while block_group := list(islice(blocks, rules.blocks_at_once)):
        spaces, item_indexes = zip(*block_group)
        indexes = map(
            LatentIndex,
            spaces,
            compute_latent_bases(texts.select("text"), spaces, rules.rank),
        )
        search = partial(
            _find_matches,
            blocks=list(zip(indexes, item_indexes)),
            min_cosine=rules.min_cosine,
        )
        match_dfs.append(materialize(map_text_batches(texts, search, schema)))
    return reduce(
        DataFrame.union, match_dfs or [docs.sparkSession.createDataFrame([], schema)]
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the best match for each row.

    The best match has the highest overlap, with ties broken by lowest ``item_id``. Rows with the
    same id get the same result, and null ids are treated as equal.
    """
    best_match = F.min(
        struct((-col("overlap")).alias("rank"), *_MATCH_SCHEMA.names[1:])
    )
    match_summary = (
        find_benchmark_items(docs, benchmark, rules)
        .groupBy(col("doc_id").alias("leak_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"), best_match.alias("best")
        )
    )
    return (
        docs.select(id_column())
        .join(match_summary, col("doc_id").eqNullSafe(col("leak_id")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            *[f"best.{name}" for name in _MATCH_SCHEMA.names[1:]],
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` does not flag, unchanged."""
    contaminated_ids = find_benchmark_items(docs, benchmark, rules).select(
        col("doc_id").alias("leak_id")
    )
    keyed_docs = docs.select(id_column(), struct("*").alias("row"))
    join_condition = col("doc_id").eqNullSafe(col("leak_id"))
    return keyed_docs.join(contaminated_ids, join_condition, "left_anti").select(
        "row.*"
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_words: int
) -> Iterator[list[Row]]:
    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items = benchmark.select(
        col("item_id").cast("long"),
        text_column(),
        answer.cast("string").alias("answer"),
    )
    block, word_count = [], 0
    for item in items.distinct().orderBy(*items.columns).toLocalIterator():
        block.append(item)
        word_count += len(item.text.split()) + 1
        if word_count >= block_words:
            yield block
            block, word_count = [], 0
    if block:
        yield block


class _BenchmarkItem:
    def __init__(
        self,
        item_id: int | None,
        words: list[int],
        answer: list[int],
        rules: ContaminationRules,
    ):
        self.item_id = item_id
        self.length = len(words)
        self._rules = rules
        self.reach, self.margin = (
            math.ceil(1.5 * self.length),
            PASSAGE_WORDS + self.length // 2,
        )
        self._answer = tuple(answer or words[-rules.closing_words :])
        self._quotes = set(_runs(words, rules.quoted_words))
        self._places = {}
        for position, word in enumerate(words):
            self._places[word] = self._places.get(word, 0) | 1 << position

    def match(
        self, words: list[int], best_overlap: float
    ) -> tuple[float, bool, int, int] | None:
        """Return ``(overlap, has_answer, start, end)`` for a match above ``best_overlap``, or None."""
        rules = self._rules
        upper_bound = self.overlap(words)
        thresholds = (
            rules.min_overlap,
            rules.min_overlap_with_answer,
            rules.quoted_words / self.length,
        )
        if upper_bound < min(thresholds) or upper_bound <= best_overlap:
            return None
        has_answer = self._answer in _runs(words, len(self._answer))
        min_overlap = rules.min_overlap_with_answer if has_answer else rules.min_overlap
        if not self._quotes.isdisjoint(_runs(words, rules.quoted_words)):
            min_overlap = 0
        if upper_bound < min_overlap:
            return None
        overlap, start, end = self._best_stretch(words)
        return (
            (overlap, has_answer, start, end)
            if min_overlap <= overlap > best_overlap
            else None
        )

    def overlap(self, words: Sequence[int]) -> float:
        """Return the longest common subsequence (LCS) length as a fraction of the item's length.

        Uses bit-parallel LCS, which computes one row of the dynamic programming table per step.
        """
        row = full_mask = (1 << self.length) - 1
        for position_mask in filter(None, map(self._places.get, words)):
            matched = row & position_mask
            row = ((row + matched) | (row - matched)) & full_mask
        return (self.length - row.bit_count()) / self.length

    def _best_stretch(self, words: list[int]) -> tuple[float, int, int]:
        """Return ``(overlap, start, end)`` for the best span of at most ``reach`` words."""
        match_positions = [i for i, word in enumerate(words) if word in self._places]
        overlap, start = max(
            (self.overlap(words[i : i + self.reach]), i) for i in match_positions
        )
        end = next(
            i + 1
            for i in match_positions
            if self.overlap(words[start : i + 1]) == overlap
        )
        return overlap, start, end


def _runs(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))


def _get_word_hashes(passages: Passages) -> list[list[int]]:
    return [
        words.tolist()
        for words in np.split(passages.hashes, passages.words.bounds[1:-1])
    ]


class _BenchmarkIndex:
    """The items of one benchmark block, with their rare-word and exact n-gram indexes."""

    def __init__(
        self,
        block: list[Row],
        queries: Passages,
        idf: np.ndarray,
        rules: ContaminationRules,
    ):
        answers = Passages(pa.array([row.answer for row in block], pa.string()))
        self._items = [
            _BenchmarkItem(row.item_id, words, answer, rules)
            for row, words, answer in zip(
                block, _get_word_hashes(queries), _get_word_hashes(answers)
            )
        ]
        self._owners = queries.row.tolist()
        self._offsets = queries.offset.tolist()
        self._first_queries = np.searchsorted(
            queries.row, np.arange(len(block) + 1)
        ).tolist()
        self._least_overlap = min(rules.min_overlap, rules.min_overlap_with_answer)
        # Subtract an epsilon so that floating-point error cannot round the count up by a word.
        min_words = np.ceil(self._least_overlap * queries.words.counts - 1e-6).astype(
            np.int64
        )
        max_span_lengths = np.array([item.reach for item in self._items])
        self._rare_words = RareWordIndex(
            queries, idf, np.maximum(min_words, 1), max_span_lengths
        )
        self._quotes = ExactNgramIndex(queries, rules.quoted_words)

    def __getitem__(self, query: int) -> tuple[_BenchmarkItem, int]:
        """Return the item a query passage belongs to and the passage's word offset within it."""
        return self._items[self._owners[query]], self._offsets[query]

    def candidates(self, passages: Passages) -> Iterator[tuple[slice, int]]:
        """Yield candidate pairs of a passage slice and a query index.

        These include every passage whose surrounding text contains the query's item.
        """
        bounds = passages.words.bounds
        starts = bounds[passages.row] + passages.offset
        for item_idx, row, start, end in chain(
            self._quotes.search(passages), self._alike(passages)
        ):
            item = self._items[item_idx]
            start_range = np.array(
                [start - item.length - item.margin, end + item.margin]
            )
            for query in range(*self._first_queries[item_idx : item_idx + 2]):
                limits = (start_range + self._offsets[query]).clip(
                    bounds[row], bounds[row + 1]
                )
                yield slice(*starts.searchsorted(limits)), query

    def _alike(self, passages: Passages) -> Iterator[Anchor]:
        """Yield the rare-word anchors whose surrounding text meets the minimum LCS overlap."""
        bounds = passages.words.bounds.tolist()
        for item_idx, row, start, end in self._rare_words.search(passages):
            item = self._items[item_idx]
            window_start = max(start - item.reach, bounds[row])
            window_end = min(end + item.reach, bounds[row + 1])
            if (
                item.overlap(passages.hashes[window_start:window_end].tolist())
                >= self._least_overlap
            ):
                yield item_idx, row, start, end


def _build_query_blocks(
    benchmark: DataFrame, idf: np.ndarray, rules: ContaminationRules
) -> Iterator[tuple[TermSpace, _BenchmarkIndex]]:
    for block in _iter_benchmark_blocks(benchmark, rules.block_words):
        queries = Passages(pa.array([item.text for item in block]))
        if len(queries):
            yield TermSpace(queries, idf), _BenchmarkIndex(block, queries, idf, rules)


def _find_matches(
    batch: pa.RecordBatch,
    blocks: list[tuple[LatentIndex, _BenchmarkIndex]],
    min_cosine: float,
) -> dict:
    passages = Passages(batch["text"], stride=PASSAGE_WORDS // 2)
    words = passages.words
    doc_ids = batch["doc_id"].to_pylist()
    best_matches = {}
    candidates = [
        (cosine, passage, *item_index[query])
        for latent_index, item_index in blocks
        for passage, query, cosine in zip(
            *latent_index.search(
                passages, min_cosine, also=item_index.candidates(passages)
            )
        )
    ]
    seen_windows = set()
    for cosine, passage, item, query_offset in sorted(candidates, key=lambda x: -x[0]):
        row = passages.row[passage]
        best_overlap = best_matches.get((row, item), {"overlap": 0})["overlap"]
        if best_overlap == 1:
            continue
        expected_start = words.bounds[row] + passages.offset[passage] - query_offset
        window_start = max(expected_start - item.margin, words.bounds[row])
        window_end = min(
            expected_start + item.length + item.margin, words.bounds[row + 1]
        )
        if (item, window_start, window_end) in seen_windows:
            continue
        seen_windows.add((item, window_start, window_end))
        if match := item.match(
            passages.hashes[window_start:window_end].tolist(), best_overlap
        ):
            overlap, has_answer, start, end = match
            span = (
                words.starts[window_start + start],
                words.ends[window_start + end - 1],
            )
            values = (
                doc_ids[row],
                item.item_id,
                overlap,
                has_answer,
                float(cosine),
                *span,
            )
            best_matches[row, item] = dict(zip(_MATCH_SCHEMA.names, values))
    matches = pa.RecordBatch.from_pylist(list(best_matches.values()), _MATCH_SCHEMA)
    # Converting byte offsets to code points scans the whole batch, so do it once for all matches.
    rows = np.array([row for row, _ in best_matches], np.int64)
    spans = np.stack([matches["start"].to_numpy(), matches["end"].to_numpy()])
    starts, ends = words.texts.character_offsets(rows, spans)
    return dict(zip(_MATCH_SCHEMA.names, matches.columns), start=starts, end=ends)
