"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory, and processes
the full output of the previous stage. All stages except the last return only the document
``COLUMNS``. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fieldlake.llm.decontamination import remove_contaminated
from fieldlake.llm.jaccard_join import SimilarityConfig, remove_near_duplicates
from fieldlake.llm.line_dedup import remove_repeated_lines
from fieldlake.llm.quality import filter_quality_documents
from fieldlake.llm.queries import read_corpus_table
from fieldlake.llm.segmentation import sample_segmentations
from fieldlake.sources.workspace import materialize_with_cleanup

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including all rows with null or empty text."""
    return filter_quality_documents(docs.select(COLUMNS))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates of earlier lines and drop documents that lose all their lines.

    ``n_chars`` is recomputed when the text changes. Rows are deduplicated by ID; rows with a null
    ID, or with null or empty text, pass through unchanged.
    """
    removed_count = col("n_equal_removed") + col("n_similar_removed")
    return (
        remove_repeated_lines(docs.select(COLUMNS))
        .filter((removed_count == 0) | (removed_count < col("n_lines")))
        .withColumn(
            "n_chars", when(removed_count > 0, length("text")).otherwise(col("n_chars"))
        )
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near duplicates.

    Rows are deduplicated by ID; rows with a null ID or no words are all retained.
    """
    return remove_near_duplicates(
        docs.select(COLUMNS), SimilarityConfig(words=5, threshold=0.8)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, along with all rows that share their ID."""
    return remove_contaminated(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row in two ways and decode both. Null or empty text yields no tokens."""
    return sample_segmentations(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(stage, spark, docs, sf_dir)
    return docs
