"""Quality filtering by distance between a document's histograms and per-language references.

Uses only built-in DataFrame functions. Texts are never shuffled: each is reduced map-side to a few
counts, and the reference profiles and filter decisions are computed from those counts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    desc,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    map_from_entries,
    median,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rint,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from fieldlake.llm.corpus import id_column, text_column
from fieldlake.llm.texts import WORD_PATTERN
from fieldlake.sources.workspace import materialize

SYMBOLS = "#*$%&|<>"

# Character classes for uppercase letters and for digits and common punctuation. The remaining
# histogram bins are lowercase or caseless letters, whitespace and "other".
_RARER_CLASSES = (r"\p{Lu}\p{Lt}", r"""\p{N}.,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，""")
_SMALL_LETTERS_AND_SPACE = r"[a-z\x20\x09-\x0D]+|[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"

# Caps the size of the reference profiles, which every task holds in memory.
MAX_LANGUAGES = 1_000

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A distance check is skipped for texts below its ``guard_*`` length."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    guard_chars: int = 200
    guard_words: int = 120
    common_words: int = 10
    min_reference_docs: int = 5


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Compute metrics and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` flags texts with too few words, or too many words in repeated trigrams. Any
    other text is kept if, for at least one language, both Jensen-Shannon distances (base 2, from 0
    to 1) are within the thresholds: ``char_distance`` over character classes, and ``word_distance``
    over that language's common words plus an "other" bin. ``nearest_lang`` is the best-matching
    language, with ties broken lexicographically.

    A language's common words are those with the highest document frequency. Its reference profile
    is the median frequency of each bin over its documents that pass the base rules; the median
    makes it robust to low-quality outliers.

    Null text is treated as empty and null ``lang`` as ``und``. If no language has enough documents
    for a reference profile, the distances are null and only the base rules apply. Duplicate rows
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    return _compute_quality(docs, rules)


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the input rows that pass ``assess_quality``, unchanged.

    Each row is materialized with its metrics to avoid joining the results back to the input.
    """
    return _compute_quality(docs, rules, row=struct("*")).filter("kept").select("row.*")


def _compute_quality(
    docs: DataFrame, rules: QualityRules, **passthrough: Column
) -> DataFrame:
    docs = docs.select(
        id_column(),
        text_column(),
        coalesce("lang", lit("und")).alias("lang"),
        *[column.alias(name) for name, column in passthrough.items()],
    )
    docs = docs.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    common = _collect_common_words(docs, rules)
    metrics = materialize(
        _compute_text_metrics(
            docs, sorted(set().union(*common.values())), rules, *passthrough
        )
    )
    nearest = array_min(
        transform(
            _build_reference_profiles(metrics, common, rules),
            lambda profile: _distances_to_reference(profile, rules),
        )
    )
    return metrics.withColumn("nearest", nearest).select(
        "doc_id",
        *BASE_COLUMNS,
        "base_failed",
        (~col("base_failed") & ~coalesce("nearest.too_far", lit(False))).alias("kept"),
        "nearest.nearest_lang",
        "nearest.char_distance",
        "nearest.word_distance",
        *passthrough,
    )


def _collect_common_words(docs: DataFrame, rules: QualityRules) -> dict[str, list[str]]:
    by_doc_frequency = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words_by_lang = (
        docs.select("lang", explode(array_distinct("words")).alias("word"))
        .groupBy("lang", "word")
        .count()
        # Spark pushes the rank limit down into each task, before the shuffle by language.
        .withColumn("rank", row_number().over(by_doc_frequency))
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(top_words_by_lang) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it is no language code"
        )
    return {lang: words for lang, words in top_words_by_lang}


def _compute_text_metrics(
    docs: DataFrame, vocabulary: list[str], rules: QualityRules, *passthrough: str
) -> DataFrame:
    """Compute per-text counts. Arrays indexed in lambdas are columns to avoid re-evaluation."""
    n_words = size("words")
    n_chars = length("text")
    rare_counts = [
        length(regexp_replace("rare", f"[^{char_class}]+", ""))
        for char_class in _RARER_CLASSES
    ]
    char_counts = array(
        col("word_chars") - length("rare"),
        n_chars - col("word_chars"),
        *rare_counts,
        length("rare") - sum(rare_counts),
    )
    word_counts = transform(
        array_distinct("common"),
        lambda word: struct(word, size("common") - size(array_remove("common", word))),
    )
    repeated_positions = flatten(transform("repeats", lambda i: array(i, i + 1, i + 2)))
    base_metrics = [
        n_words,
        col("word_chars"),
        length(regexp_replace("rare", f"[^{SYMBOLS}]+", "")),
        size("lines") - size(array_distinct("lines")),
        size(array_distinct(repeated_positions)),
    ]
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        _with_repeated_trigrams(docs)
        .withColumns(
            {
                "word_chars": length(concat_ws("", "words")),
                "rare": regexp_replace("text", _SMALL_LETTERS_AND_SPACE, ""),
                "lines": F.filter(
                    split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
                ),
                "common": F.filter("words", lambda word: word.isin(vocabulary)),
            }
        )
        .select(
            "doc_id",
            "lang",
            *passthrough,
            *[
                metric.cast("long").alias(name)
                for name, metric in zip(BASE_COLUMNS, base_metrics)
            ],
            n_chars.alias("n_chars"),
            char_counts.alias("char_counts"),
            map_from_entries(word_counts).alias("word_counts"),
        )
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
    )


def _with_repeated_trigrams(docs: DataFrame) -> DataFrame:
    """Add ``repeats``, the start indices of trigrams that occur more than once in ``words``.

    Each trigram's hash and start index are packed into a long, so a cheap numeric sort groups equal
    trigrams. Only candidates with a duplicate hash are then sorted and compared as strings.
    """

    def encode_trigram(word: Column, start: Column) -> Column:
        trigram_hash = F.hash(word, get("words", start + 1), get("words", start + 2))
        return shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(start)

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        trigram = concat_ws(" ", *[get("words", start + offset) for offset in range(3)])
        return struct(trigram.alias("window"), start.alias("at"))

    def find_adjacent_duplicates(
        column_name: str, key_fn: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            column_name,
            lambda value, i: (key_fn(value) == key_fn(get(column_name, i - 1)))
            | (key_fn(value) == key_fn(get(column_name, i + 1))),
        )

    # The last two trigrams are truncated, so they never match in the string comparison.
    candidates = find_adjacent_duplicates(
        "numbers", lambda packed: shiftright(packed, 32)
    )
    return (
        docs.withColumn("numbers", sort_array(transform("words", encode_trigram)))
        .withColumn("suspects", sort_array(transform(candidates, decode_trigram)))
        .withColumn(
            "repeats", find_adjacent_duplicates("suspects", lambda x: x["window"])["at"]
        )
    )


def _char_frequencies() -> Column:
    return transform("char_counts", lambda count: count / greatest("n_chars", lit(1)))


def _word_frequencies(words: Column) -> Column:
    total = greatest("n_words", lit(1))
    return transform(words, lambda word: zeroifnull(col("word_counts")[word]) / total)


def _build_reference_profiles(
    metrics: DataFrame, common: dict[str, list[str]], rules: QualityRules
) -> Column:
    """Build a literal array of each language's common words and character and word histograms."""
    words_by_lang = create_map(
        *[lit(part) for entry in common.items() for part in entry]
    )
    lang_words = words_by_lang.cast("map<string, array<string>>")[col("lang")]
    medians = (
        metrics.filter(~col("base_failed"))
        .select(
            "lang",
            posexplode(concat(_char_frequencies(), _word_frequencies(lang_words))),
        )
        .groupBy("lang", "pos")
        # Round to limit the number of distinct values the exact median holds in memory.
        .agg(
            median(rint(col("col") * 1e4) / 1e4).alias("share"),
            F.count("*").alias("docs"),
        )
        .filter(col("docs") >= rules.min_reference_docs)
        .collect()
    )
    freqs_by_lang = {}
    for lang, _, freq, _ in sorted(medians):
        freqs_by_lang.setdefault(lang, []).append(freq)

    def build_profile(lang: str) -> Column:
        n_classes = len(freqs_by_lang[lang]) - len(common[lang])
        char_freqs, word_freqs = (
            freqs_by_lang[lang][:n_classes],
            freqs_by_lang[lang][n_classes:],
        )
        char_freqs = [freq / (sum(char_freqs) or 1) for freq in char_freqs]
        return struct(*map(lit, (lang, common[lang], char_freqs, word_freqs)))

    return array(*map(build_profile, freqs_by_lang)).cast(
        "array<struct<lang: string, common: array<string>, chars: array<double>, "
        "words: array<double>>>"
    )


def _distances_to_reference(profile: Column, rules: QualityRules) -> Column:
    """Return the distances to a reference profile as a struct that sorts the best match first."""
    distances = struct(
        jensen_shannon_distance(_char_frequencies(), profile["chars"]).alias("chars"),
        jensen_shannon_distance(
            _word_frequencies(profile["common"]), profile["words"]
        ).alias("words"),
    )

    def apply_thresholds(pair: Column) -> Column:
        char_dist = pair["chars"]
        word_dist = pair["words"]
        is_char_outlier = (col("n_chars") >= rules.guard_chars) & (
            char_dist > rules.max_char_distance
        )
        is_word_outlier = (col("n_words") >= rules.guard_words) & (
            word_dist > rules.max_word_distance
        )
        return struct(
            (is_char_outlier | is_word_outlier).alias("too_far"),
            (char_dist + word_dist).alias("distance"),
            profile["lang"].alias("nearest_lang"),
            char_dist.alias("char_distance"),
            word_dist.alias("word_distance"),
        )

    return transform(array(distances), apply_thresholds)[0]


def jensen_shannon_distance(p_freqs: Column, q_freqs: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms.

    If the frequencies sum to less than 1, the remaining probability mass forms an extra bin.
    """

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(when(r > 0, r * log2(2 * r / (p + q))).otherwise(0.0) for r in (p, q))
            / 2
        )

    def merge(acc: Column, pair: Column) -> Column:
        p, q = pair[0], pair[1]
        return array(acc[0] + divergence(p, q), acc[1] - p, acc[2] - q)

    def finish(acc: Column) -> Column:
        residual = divergence(greatest(acc[1], lit(0.0)), greatest(acc[2], lit(0.0)))
        return sqrt(least(greatest(acc[0] + residual, lit(0.0)), lit(1.0)))

    pairs = zip_with(p_freqs, q_freqs, lambda p, q: array(p, q))
    return aggregate(pairs, lit([0.0, 1.0, 1.0]), merge, finish)
