"""Span-level language identification.

A word is a run of letters. Its script determines the candidate languages, and each candidate scores
it using byte trigram features and a whole-word feature. Viterbi decoding then finds the label
sequence with the highest total score, applying a penalty for each language switch.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from fieldlake.llm.arrays import (
    counts_to_offsets,
    expand_indices,
    to_list_array,
    splitmix64,
    find_run_offsets,
    segment_sums,
)
from fieldlake.llm.corpus import (
    BATCH_BYTES,
    select_id_and_text,
    map_text_batches,
    sum_over_texts,
    text_column,
)
from fieldlake.llm.texts import TextBuffer
from fieldlake.llm.viterbi import SCALE, viterbi_decode, quantize_scores

UNDETERMINED = "und"

# Maps the first code point of each Unicode range to its script. A range ends where the next starts.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Other",
    0x20000: "Han",
}
_SCRIPTS = sorted(set(SCRIPT_RANGES.values()))
_RANGE_STARTS = np.array(list(SCRIPT_RANGES))
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(script) for script in SCRIPT_RANGES.values()])

# Every task holds the model in memory. Together these limits cap its size at 64 MiB.
MAX_LANGUAGES = 256
_FEATURES = 2**16

# A language uses a script if more than this fraction of its words are written in it.
MIN_SCRIPT_SHARE = 0.01

# Per-word penalties in natural-log units: the maximum for a candidate language, and the fixed
# penalty for a language excluded by the word's script.
_MAX_EVIDENCE = 12
_EXCLUSION_PENALTY = 10_000

_SCHEMA = """
    doc_id long, lang_pred string, score double,
    spans array<struct<start: long, end: long, lang: string>>
"""


@dataclass(frozen=True)
class LanguageModel:
    """Feature weights ``log_odds[language, feature]`` and script mask ``writes[script, language]``.

    Languages are sorted by descending number of training documents.
    """

    languages: list[str]
    log_odds: np.ndarray
    writes: np.ndarray


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a model from the script and feature counts of every ``text`` with a non-null ``lang``."""
    labelled = docs.where(col("lang").isNotNull())
    labelled = labelled.select(col("lang").cast("string"), text_column())
    language_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in language_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    languages = languages or [UNDETERMINED]

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for language in batch["lang"].unique().to_pylist():
            vocabulary = _Vocabulary(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            word_counts = np.bincount(vocabulary.entries)
            totals = counts[languages.index(language)]
            weights = np.repeat(word_counts, np.diff(vocabulary.feature_bounds))
            totals[:_FEATURES] += np.bincount(vocabulary.features, weights, _FEATURES)
            totals[_FEATURES:] += np.bincount(
                vocabulary.scripts, word_counts, len(_SCRIPTS)
            )

    counts = sum_over_texts(
        labelled, accumulate_counts, (len(languages), _FEATURES + len(_SCRIPTS))
    )
    feature_counts = counts[:, :_FEATURES]
    script_counts = counts[:, _FEATURES:]
    # Smooth towards the pooled distribution so that rare words do not favour low-resource languages.
    pooled_probs = (feature_counts.sum(axis=0) + 1) / (feature_counts.sum() + _FEATURES)
    feature_probs = feature_counts / np.maximum(
        feature_counts.sum(axis=1, keepdims=True), 1
    )
    log_odds = quantize_scores(np.log(0.98 * feature_probs / pooled_probs + 0.02))
    uses_script = script_counts > MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(languages, log_odds, uses_script.T)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and single-language ``spans`` for each row.

    Spans start and end on a letter; offsets are in code points and the end is exclusive.
    ``lang_pred`` is the language with the greatest total span length, with ties going to the one
    with more training documents. ``score`` is its fraction of the total span length, with each of
    its spans weighted by the probability of the label. ``switch_penalty`` is in natural-log units.

    A text that is null or has no letters gets ``und`` with score 0 and no spans. A model trained on
    no labelled data also predicts ``und``. If no language uses a word's script, all remain
    candidates. Duplicate rows and rows with null ids each produce an output row, other columns are
    ignored, and empty input gives an empty result.
    """
    transitions = quantize_scores(switch_penalty * (np.eye(len(model.languages)) - 1))
    predict = partial(_predict_batch, model=model, transitions=transitions)
    batch_bytes = BATCH_BYTES // (1 + len(model.languages) // 16)
    return map_text_batches(select_id_and_text(docs), predict, _SCHEMA, batch_bytes)


class _Vocabulary:
    """The distinct words of a batch, with their scripts and features.

    ``entries`` maps each word occurrence to its vocabulary index.
    """

    def __init__(self, column: pa.Array):
        texts = TextBuffer(pc.utf8_lower(column))
        self.words = words = texts.runs_of(str.isalpha)
        self.entries, hashes = pd.factorize(words.hashes())
        representatives = np.zeros(len(hashes), np.int64)
        representatives[self.entries] = np.arange(len(words))
        starts = words.starts[representatives]
        lengths = (words.ends - words.starts)[representatives]
        range_indices = (
            np.searchsorted(_RANGE_STARTS, texts.code_points(starts), "right") - 1
        )
        self.scripts = _RANGE_SCRIPTS[range_indices]

        # A trigram starts at each byte. The first gets a start-of-word flag, and the last ones are
        # truncated at the end of the word.
        entry, offset = expand_indices(lengths + 1)
        trigrams = texts.load(
            starts[entry] + offset, np.minimum(lengths[entry] - offset, 3)
        )
        self.feature_bounds = counts_to_offsets(lengths + 1)
        trigrams[self.feature_bounds[:-1]] |= 1 << 24
        trigrams[self.feature_bounds[1:] - 1] = hashes
        self.features = (splitmix64(trigrams) & _FEATURES - 1).view(np.int64)


def _score_words(vocabulary: _Vocabulary, model: LanguageModel) -> np.ndarray:
    features = vocabulary.features
    bounds = vocabulary.feature_bounds
    scores = np.stack(
        [segment_sums(log_odds[features], bounds) for log_odds in model.log_odds]
    )
    is_candidate = (model.writes | ~model.writes.any(axis=1, keepdims=True))[
        vocabulary.scripts
    ].T
    max_scores = scores.max(axis=0, where=is_candidate, initial=np.iinfo(np.int64).min)
    scores = np.maximum(scores - max_scores, -_MAX_EVIDENCE * SCALE)
    scores = np.where(is_candidate, scores, -_EXCLUSION_PENALTY * SCALE)
    return np.ascontiguousarray(scores.T, np.int32).take(vocabulary.entries, axis=0)


def _predict_batch(
    batch: pa.RecordBatch, model: LanguageModel, transitions: np.ndarray
) -> dict:
    vocabulary = _Vocabulary(batch["text"])
    words = vocabulary.words
    scores = _score_words(vocabulary, model)
    labels = viterbi_decode(scores, transitions, words.bounds)
    rows = words.rows()
    span_bounds = find_run_offsets(labels, rows)
    first_word = span_bounds[:-1]
    last_word = span_bounds[1:] - 1
    span_rows = rows[first_word]
    span_labels = labels[first_word]
    byte_spans = np.stack([words.starts[first_word], words.ends[last_word]])
    starts, ends = words.texts.character_offsets(span_rows, byte_spans)

    span_scores = np.add.reduceat(scores, first_word, dtype=np.int64) / SCALE
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(first_word)), span_labels] / odds.sum(axis=1)
    lengths, weighted_lengths = np.zeros((2, len(batch), len(model.languages)))
    np.add.at(lengths, (span_rows, span_labels), ends - starts)
    np.add.at(weighted_lengths, (span_rows, span_labels), (ends - starts) * confidence)
    doc_labels = lengths.argmax(axis=1)

    names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [starts, ends, names.take(span_labels)], ["start", "end", "lang"]
    )
    return {
        "doc_id": batch["doc_id"],
        "lang_pred": names.take(
            np.where(words.counts > 0, doc_labels, len(model.languages))
        ),
        "score": weighted_lengths[np.arange(len(batch)), doc_labels]
        / np.maximum(lengths.sum(axis=1), 1),
        "spans": to_list_array(spans, np.searchsorted(first_word, words.bounds)),
    }
