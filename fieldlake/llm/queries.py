"""Queries that run the corpus operators on a data directory's tables with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from fieldlake.llm.decontamination import flag_contaminated
from fieldlake.llm.jaccard_join import SimilarityConfig, find_similar_groups
from fieldlake.llm.language_id import identify_languages, train_language_model
from fieldlake.llm.line_dedup import remove_repeated_lines
from fieldlake.llm.quality import assess_quality
from fieldlake.llm.secret_examples import generate_weakly_labelled_examples
from fieldlake.llm.secret_scan import PATTERNS, scan_secrets, train_secret_tagger
from fieldlake.llm.segmentation import sample_segmentations
from fieldlake.llm.substring_dedup import remove_repeated_passages
from fieldlake.llm.token_counts import count_tokens
from fieldlake.llm.toxicity import score_toxicity, train_toxicity_model
from fieldlake.sources.tables import table_path

CONTEXT_TOKENS = 4_096
TOXICITY_THRESHOLD = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout set excluded from training. Null if ``doc_id`` is null."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, reference distances and ``kept`` flag."""
    return assess_quality(read_corpus_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window."""
    counts = count_tokens(read_corpus_table(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return find_similar_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=4, threshold=0.85)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line from each document."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample two distinct segmentations of each document, with their inclusion scores."""
    return sample_segmentations(read_corpus_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fit on the training split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(docs, labels.filter(~is_held_out()))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_windows",
        size("toxic_windows").cast("long").alias("n_toxic_windows"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word spans and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir)
    return remove_repeated_passages(docs, window=20, keep_layout=False).select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    docs = read_corpus_table(spark, data_dir)
    return scan_secrets(
        docs, train_secret_tagger(generate_weakly_labelled_examples(docs))
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans with a model fit on the training split."""
    docs = read_corpus_table(spark, data_dir)
    model = train_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )
