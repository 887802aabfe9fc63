"""Sample distinct SentencePiece segmentations, and decode piece ids back to text.

The Gumbel-top-k trick samples without replacement by adding Gumbel noise to the log-probability of
every segmentation and taking the k largest. A* search finds them without enumerating the rest: its
priority queue holds sets of lattice paths, each ranked by its maximum perturbed score, which is
sampled when the set is split off (Maddison, Tarlow and Minka, "A* sampling", 2014; Kool, van Hoof
and Welling, "Stochastic beams and where to find them", 2019).
"""

import heapq
import itertools
import math
import random
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from fieldlake.llm.arrays import counts_to_offsets, to_list_array, splitmix64
from fieldlake.llm.corpus import select_id_and_text, map_text_batches
from fieldlake.llm.lattice import Lattice, PieceTrie
from fieldlake.llm.pieces import PieceVocabulary, is_lossless, resolve_tokenizer_path

_SCHEMA = """
    doc_id long, sample_no int, ids array<int>, n_pieces long, log_prob double,
    log_inclusion double, decodes_to_text boolean
"""


def sample_segmentations(
    docs: DataFrame,
    model_path: str | None = None,
    samples: int = 2,
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation's probability is proportional to the product of its piece probabilities raised
    to the power ``alpha``. Returns one row per segmentation: ``doc_id``, ``sample_no`` (zero-based,
    in sampling order), ``ids``, ``n_pieces``, ``log_prob``, ``log_inclusion`` and the round-trip
    check ``decodes_to_text``. The inclusion probability is conditional on the highest perturbed
    score not sampled, so weighting samples by probability over inclusion gives unbiased estimates.

    The noise depends only on ``seed`` and ``doc_id``, so samples are deterministic across retries,
    partitionings and duplicate rows; rows with a null id share one seed. A null or empty text has
    a single empty segmentation. Other columns are ignored, and empty input produces empty output.
    """
    if samples < 1 or alpha < 0:
        raise ValueError("samples must be positive, and alpha must not be negative")
    processor, vocabulary = _load_tokenizer(model_path)
    encode = partial(
        _encode_batch,
        trie=PieceTrie(processor, vocabulary, alpha),
        surfaces=pa.array(vocabulary.surfaces),
        samples=samples,
    )
    keyed_docs = select_id_and_text(docs).withColumn(
        "row_key", xxhash64(lit(seed), "doc_id")
    )
    return map_text_batches(keyed_docs, encode, _SCHEMA)


def decode(ids: Column | str, model_path: str | None = None) -> Column:
    """Decode a column of piece ids to text.

    Null input returns null. Control ids and null elements are skipped, out-of-vocabulary ids map
    to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    processor, vocabulary = _load_tokenizer(model_path)
    surfaces = pa.array(vocabulary.surfaces)
    unk_id = processor.unk_id()

    @arrow_udf("binary")
    def decode_to_bytes(column: pa.Array) -> pa.Array:
        flat_ids = column.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(surfaces))
        )
        offsets = counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        decoded = _decode_ids(
            pc.if_else(in_vocabulary, flat_ids, unk_id), offsets, surfaces
        )
        return pc.if_else(column.is_valid(), decoded, None)

    return make_valid_utf8(decode_to_bytes(ids).cast("string"))


def _load_tokenizer(
    model_path: str | None,
) -> tuple[SentencePieceProcessor, PieceVocabulary]:
    processor = SentencePieceProcessor(
        model_proto=resolve_tokenizer_path(model_path).read_bytes()
    )
    if not is_lossless(processor):
        raise ValueError("the model must leave text as it is and fall back on bytes")
    return processor, PieceVocabulary(processor)


def _decode_ids(
    ids: pa.Array | np.ndarray, offsets: np.ndarray, surfaces: pa.Array
) -> pa.Array:
    """Decode each list of ids to bytes, stripping the dummy prefix space added by the encoder."""
    text = pc.binary_join(
        to_list_array(surfaces.take(ids).fill_null(b""), offsets), b""
    )
    return pc.if_else(
        pc.starts_with(text, " "), pc.binary_replace_slice(text, 0, 1, ""), text
    )


def _encode_batch(
    batch: pa.RecordBatch, trie: PieceTrie, surfaces: pa.Array, samples: int
) -> dict:
    lattice = Lattice(batch["text"], trie)
    seeds = splitmix64(batch["row_key"].to_numpy())
    draws = [
        lattice.draw(splitmix64(seeds + sample_no)) for sample_no in range(samples)
    ]
    results = [
        (row, sample_no, *sample)
        for row, seed in enumerate(seeds.tolist())
        for sample_no, sample in enumerate(
            _LatticeSearch(lattice, draws, row, seed).run()
        )
    ]
    rows, sample_numbers, paths, log_probs, log_inclusions = map(list, zip(*results))
    ids = lattice.piece[np.concatenate(paths)]
    n_pieces = np.array([len(path) for path in paths])
    offsets = counts_to_offsets(n_pieces)
    texts = batch["text"].take(rows).cast(pa.binary())
    return {
        "doc_id": batch["doc_id"].take(rows),
        "sample_no": pa.array(sample_numbers, pa.int32()),
        "ids": to_list_array(ids, offsets),
        "n_pieces": n_pieces,
        "log_prob": log_probs,
        "log_inclusion": log_inclusions,
        "decodes_to_text": pc.equal(_decode_ids(ids, offsets, surfaces), texts),
    }


class _LatticeSearch:
    """A* search over the lattice of a single text.

    The priority queue holds two kinds of sets: all paths with a given prefix, and all paths that
    deviate from a sampled path at or after a given step. The best continuation of a prefix is
    distributed as an ordinary random sample, so from the next chunk onward it reuses one of the
    ``draws`` precomputed for the whole batch.
    """

    def __init__(self, lattice: Lattice, draws: list, row: int, seed: int):
        self._lattice = lattice
        self._draws = draws
        self._random = random.Random(seed)
        self._first_chunk, self._end_chunk = lattice.chunk_bounds[row : row + 2]
        self._agenda = []
        self._samples = []
        self._arrivals = itertools.count()

    def run(self) -> list[tuple[np.ndarray, float, float]]:
        """Return each sampled path with its log-probability and log inclusion probability."""
        self._add(self._gumbel(0.0), _LatticeSearch._complete, np.zeros(0, np.int64))
        while self._agenda and len(self._samples) < len(self._draws):
            neg_score, _, expand, args = heapq.heappop(self._agenda)
            expand(self, -neg_score, *args)
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (path, log_prob, _log_gumbel_survival(log_prob - threshold))
            for path, log_prob in self._samples
        ]

    def _complete(self, score: float, prefix: np.ndarray) -> None:
        """Record the best path with this prefix as a sample and enqueue the remaining paths."""
        lattice, head = self._lattice, prefix.tolist()
        while head and (node := lattice.target[head[-1]]) >= lattice.n_ends:
            edges = range(*lattice.edge_bounds[node : node + 2])
            head.append(
                max(edges, key=lambda edge: self._gumbel(lattice.log_chance[edge]))
            )
        head = np.array(head, np.int64)
        next_chunk = self._first_chunk + np.count_nonzero(
            lattice.target[head] < lattice.n_ends
        )
        edges, offsets = self._draws[len(self._samples)]
        path = np.concatenate(
            [head, edges[offsets[next_chunk] : offsets[self._end_chunk]]]
        )
        # Log-probability of the path suffix starting at each step.
        suffix_log_probs = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_chance[path][::-1], out=suffix_log_probs[::-1][1:])
        self._samples.append((path, float(suffix_log_probs[0])))
        if (log_mass := _log_deviation_prob(suffix_log_probs, len(prefix))) is not None:
            self._add(
                self._gumbel_below(log_mass, score),
                _LatticeSearch._branch,
                path,
                suffix_log_probs,
                len(prefix),
            )

    def _branch(
        self, score: float, path: np.ndarray, suffix_log_probs: np.ndarray, step: int
    ) -> None:
        """Split the paths deviating from ``path`` by whether they deviate at ``step`` or later."""
        lattice = self._lattice
        prefix_log_prob = suffix_log_probs[0] - suffix_log_probs[step]
        node = lattice.source[path[step]]
        subsets = [
            (
                prefix_log_prob + lattice.log_chance[edge],
                _LatticeSearch._complete,
                np.append(path[:step], edge),
            )
            for edge in range(*lattice.edge_bounds[node : node + 2])
            if edge != path[step]
        ]
        if (log_mass := _log_deviation_prob(suffix_log_probs, step + 1)) is not None:
            subsets.append(
                (log_mass, _LatticeSearch._branch, path, suffix_log_probs, step + 1)
            )
        best_subset = max(subsets, key=lambda subset: self._gumbel(subset[0]))
        for subset in subsets:
            self._add(
                (
                    score
                    if subset is best_subset
                    else self._gumbel_below(subset[0], score)
                ),
                *subset[1:],
            )

    def _add(self, score: float, expand: Callable, *args) -> None:
        heapq.heappush(self._agenda, (-score, next(self._arrivals), expand, args))

    def _gumbel(self, log_mass: float) -> float:
        return log_mass - math.log(self._random.expovariate(1.0) or math.ulp(0.0))

    def _gumbel_below(self, log_mass: float, upper_bound: float) -> float:
        untruncated = self._gumbel(log_mass)
        return min(untruncated, upper_bound) - math.log1p(
            math.exp(-abs(untruncated - upper_bound))
        )


def _log_deviation_prob(suffix_log_probs: np.ndarray, step: int) -> float | None:
    """Return the log-probability of first deviating at or after ``step``, or None if impossible."""
    suffix_log_prob = suffix_log_probs[step]
    return (
        suffix_log_probs[0] - suffix_log_prob + math.log(-math.expm1(suffix_log_prob))
        if suffix_log_prob < 0
        else None
    )


def _log_gumbel_survival(margin: float) -> float:
    """Return the log-probability that ``margin`` plus standard Gumbel noise is positive."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
