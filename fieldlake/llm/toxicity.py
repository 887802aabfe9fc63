"""Compression-based toxicity classifier: compare text windows under two zstandard dictionaries.

Each word is encoded as a 16-byte hash before compression. Every word then costs the same regardless
of length, and a dictionary saves bytes on whole-word matches, not on coincidental substrings.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    min_by,
    pmod,
    sqrt,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fieldlake.llm.arrays import (
    SpanHasher,
    counts_to_offsets,
    expand_indices,
    to_list_array,
    splitmix64,
    segment_sums,
)
from fieldlake.llm.corpus import (
    sample_by_hash,
    id_column,
    select_id_and_text,
    map_text_batches,
    deduplicate_by_id,
)
from fieldlake.llm.texts import Spans, TextBuffer
from fieldlake.sources.workspace import materialize

WINDOW_WORDS = 32
DICTIONARY_WORDS = 4_096
NUM_FOLDS = 4

# Candidate thresholds for calibration, in bytes saved per window by the toxic dictionary.
_MIN_GAIN_CANDIDATES = range(4, 52, 4)

_SCHEMA = """
    doc_id long, score double, n_windows long,
    toxic_windows array<struct<start: long, end: long, gain: long>>
"""


@dataclass(frozen=True)
class CompressionDictionaries:
    """Raw zstandard dictionary contents for toxic and non-toxic text."""

    toxic: bytes
    ordinary: bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Windows with gain >= ``min_gain`` are toxic; ``weights`` map their counts to a score."""

    dictionaries: CompressionDictionaries
    min_gain: int
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Train on the texts of at most ``max_examples`` rows of ``labels`` (``doc_id``, ``toxic``).

    Each dictionary holds only words strongly associated with its class; words common to both would
    only add noise to the difference in compressed size. Near-duplicates count once. The threshold
    and the score are calibrated on held-out folds.

    Rows with a null label or id are dropped, and conflicting labels resolve to toxic. With no
    training data, every text scores 0.1.
    """
    labels = labels.select(id_column(), (col("toxic").cast("int") > 0).alias("toxic"))
    labels = labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = broadcast(materialize(sample_by_hash(labels, max_examples, "doc_id")))
    labelled_docs = deduplicate_by_id(select_id_and_text(docs).join(labels, "doc_id"))
    schema = "family long, toxic boolean, doc_id long, codes binary"
    examples = materialize(
        map_text_batches(labelled_docs, _encode_examples, schema)
        .groupBy("family", "toxic")
        .agg(min_by("codes", "doc_id").alias("codes"))
        .select(
            pmod(xxhash64("family"), lit(NUM_FOLDS)).alias("fold"), "toxic", "codes"
        )
    )
    *fold_dictionaries, dictionaries = _train_dictionaries(examples)
    features = examples.mapInArrow(
        partial(_compute_example_features, dictionaries=fold_dictionaries),
        "toxic boolean, n_windows long, hits array<long>",
    ).collect()
    features = np.array(
        sorted([toxic, size, *hits] for toxic, size, hits in features), float
    )
    toxic, n_windows, *hits = features.reshape(-1, 2 + len(_MIN_GAIN_CANDIDATES)).T
    fits = [
        _fit_logistic(_build_feature_matrix(count, n_windows), toxic) for count in hits
    ]
    best_index = min(range(len(fits)), key=lambda index: fits[index][0])
    return ToxicityModel(
        dictionaries, _MIN_GAIN_CANDIDATES[best_index], fits[best_index][1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the probability ``score``, ``n_windows`` and ``toxic_windows`` per row.

    Windows cover the whole text without overlapping. Each toxic window has code point offsets (end
    exclusive) and the bytes saved by the toxic dictionary. Null or empty text has no windows and
    scores the same as text with no toxic windows. Duplicate rows and rows with a null id each
    produce an output row, other columns are ignored, and empty input returns no rows.
    """
    return map_text_batches(
        select_id_and_text(docs), partial(_score_batch, model=model), _SCHEMA
    )


def _tokenize_words(column: pa.Array) -> Spans:
    return TextBuffer(pc.utf8_lower(column)).runs_of(str.isalnum)


def _encode_word_hashes(codes: np.ndarray) -> np.ndarray:
    """Encode each word as 16 bytes, so the saving from a match far exceeds zstandard's rounding."""
    return np.column_stack([codes.view(np.uint64), splitmix64(codes)])


class _Windows:
    """Non-overlapping word windows; ``gains`` holds the bytes the toxic dictionary saves on each."""

    def __init__(
        self,
        codes: np.ndarray,
        bounds: np.ndarray,
        dictionaries: CompressionDictionaries,
    ):
        self.counts = -(-np.diff(bounds) // WINDOW_WORDS)
        self.bounds = counts_to_offsets(self.counts)
        self.row, index = expand_indices(self.counts)
        self.starts = bounds[self.row] + index * WINDOW_WORDS
        self.ends = np.minimum(self.starts + WINDOW_WORDS, bounds[self.row + 1])
        # Zero-pad each window to make it compressible; otherwise zstandard would store it raw.
        padded = np.zeros((len(self.row), WINDOW_WORDS + 4, 2), np.uint64)
        window_index, position = expand_indices(self.ends - self.starts)
        padded[window_index, position + 2] = _encode_word_hashes(codes)
        ordinary_lengths = _compressed_lengths(padded, dictionaries.ordinary)
        self.gains = ordinary_lengths - _compressed_lengths(padded, dictionaries.toxic)


def _compressed_lengths(windows: np.ndarray, content: bytes) -> np.ndarray:
    # Pad the dictionary: zstandard sizes its hash tables from it and misses matches on collisions.
    padded = (content + b"\xff" * 16).rjust(16 * DICTIONARY_WORDS + 32, b"\xff")
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        window_log=17,
        hash_log=17,
        min_match=4,
        target_length=1,
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))


def _encode_examples(batch: pa.RecordBatch) -> dict:
    """Encode each text as word hashes, plus a shingle MinHash that near-duplicates tend to share."""
    words = _tokenize_words(batch["text"])
    codes, row = words.hashes(), words.rows()
    starts = np.arange(len(words))
    shingles = SpanHasher(codes)(starts, np.minimum(starts + 4, words.bounds[row + 1]))
    min_hashes = np.full(len(batch), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, row, shingles.view(np.int64))
    return {
        "family": min_hashes,
        "toxic": batch["toxic"],
        "doc_id": batch["doc_id"],
        "codes": [text.tobytes() for text in np.split(codes, words.bounds[1:-1])],
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (fold, toxic), texts in batch.to_pandas().groupby(["fold", "toxic"])[
            "codes"
        ]:
            doc_words = np.concatenate(
                [np.unique(np.frombuffer(text, np.int64)) for text in texts]
            )
            words, doc_counts = np.unique(doc_words, return_counts=True)
            group_cols = {
                "fold": np.full(len(words), fold),
                "toxic": np.full(len(words), toxic),
            }
            yield pa.record_batch({**group_cols, "word": words, "docs": doc_counts})


def _train_dictionaries(examples: DataFrame) -> list[CompressionDictionaries]:
    """Train one dictionary pair per held-out fold, followed by a final pair on all folds."""
    subsets = [
        (fold, toxic) for fold in range(NUM_FOLDS + 1) for toxic in (True, False)
    ]
    count_cols = [f"docs_{index}" for index in range(len(subsets))]

    def count_training_docs(held_out_fold: int, toxic: bool) -> Column:
        in_subset = (col("fold") != held_out_fold) & (col("toxic") == toxic)
        return F.sum(when(in_subset, col("docs")).otherwise(0))

    word_counts = materialize(
        examples.mapInArrow(
            _count_words, "fold long, toxic boolean, word long, docs long"
        )
        .groupBy("word")
        .agg(
            *[
                count_training_docs(*subset).alias(name)
                for subset, name in zip(subsets, count_cols)
            ]
        )
    )
    totals = word_counts.agg(
        *[zeroifnull(F.sum(name)) + 1 for name in count_cols]
    ).first()

    def build_dictionary(target: int, other: int) -> bytes:
        """Encode the words whose target-class odds are significantly above 3x the baseline odds."""
        lower_bound = _wilson_lower_bound(
            col(count_cols[target]), col(count_cols[target]) + col(count_cols[other])
        )
        threshold = 3 * totals[target] / (3 * totals[target] + totals[other])
        top_words = (
            word_counts.where(lower_bound > threshold)
            .orderBy(lower_bound.desc(), "word")
            .take(DICTIONARY_WORDS)
        )
        return _encode_word_hashes(
            np.array([row.word for row in reversed(top_words)], np.int64)
        ).tobytes()

    toxic_indices = range(0, len(subsets), 2)
    return [
        CompressionDictionaries(build_dictionary(i, i + 1), build_dictionary(i + 1, i))
        for i in toxic_indices
    ]


def _wilson_lower_bound(count: Column, total: Column, z: float = 2.5) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z * sqrt(try_divide(count * (total - count), total) + z * z / 4)
    return (count + z * z / 2 - margin) / (total + z * z)


def _compute_example_features(
    batches: Iterator[pa.RecordBatch], dictionaries: list[CompressionDictionaries]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fold, fold_pdf in batch.to_pandas().groupby("fold"):
            codes = np.frombuffer(b"".join(fold_pdf["codes"]), np.uint64)
            bounds = counts_to_offsets(
                fold_pdf["codes"].map(len).to_numpy() // codes.itemsize
            )
            windows = _Windows(codes, bounds, dictionaries[fold])
            hits = [
                segment_sums(windows.gains >= gain, windows.bounds)
                for gain in _MIN_GAIN_CANDIDATES
            ]
            hits = pa.array(list(np.column_stack(hits)))
            toxic = fold_pdf["toxic"].to_numpy()
            yield pa.record_batch(
                {"toxic": toxic, "n_windows": windows.counts, "hits": hits}
            )


def _build_feature_matrix(hits: np.ndarray, n_windows: np.ndarray) -> np.ndarray:
    density = 4 * np.sqrt(hits / (n_windows + 1))
    return np.column_stack([np.ones(len(hits)), np.log1p(hits), density])


def _predict_probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit a logistic regression weakly regularised to a 10% prior; return (log loss, weights)."""
    prior = np.array([np.log(1 / 9), 0, 0])
    l2_penalty = 0.5
    weights = np.zeros(len(prior))
    for _ in range(50):
        probs = _predict_probability(features, weights)
        gradient = features.T @ (probs - labels) + l2_penalty * (weights - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
    return np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum(), weights


def _score_batch(batch: pa.RecordBatch, model: ToxicityModel) -> dict:
    words = _tokenize_words(batch["text"])
    windows = _Windows(words.hashes(), words.bounds, model.dictionaries)
    is_toxic = windows.gains >= model.min_gain
    hits = segment_sums(is_toxic, windows.bounds)
    row = windows.row[is_toxic]
    span_offsets = [
        words.starts[windows.starts[is_toxic]],
        words.ends[windows.ends[is_toxic] - 1],
    ]
    starts, ends = words.texts.character_offsets(row, np.stack(span_offsets))
    toxic_windows = pa.StructArray.from_arrays(
        [starts, ends, windows.gains[is_toxic]], ["start", "end", "gain"]
    )
    return {
        "doc_id": batch["doc_id"],
        "score": _predict_probability(
            _build_feature_matrix(hits, windows.counts), model.weights
        ),
        "n_windows": windows.counts,
        "toxic_windows": to_list_array(toxic_windows, counts_to_offsets(hits)),
    }
