"""Helpers for building small test corpora. All texts here are synthetic."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\n\nTwo  words\n",
    "no break here \x00 nor \x1c\x85 here",
    "ÄÖÜ İstanbul ǅ ß 𝔘𝔫𝔦 😀😀 漢字かな交じり文 ▁mark <s> </s> <unk> <|endoftext|>",
    "12 + 34 = 46 #*$%&|<>",
    "same line\nsame line\r\nsame line\n \n \nsame line",
    "la " * 70,
    "x" * 3_000,
]


def make_documents_df(
    spark: SparkSession, texts: dict | list, **columns: list
) -> DataFrame:
    """Build an unordered, multi-partition DataFrame from texts keyed by ID or indexed from 0."""
    texts = texts if isinstance(texts, dict) else dict(enumerate(texts))
    data = {
        "doc_id": pa.array(texts, pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        **columns,
    }
    return spark.createDataFrame(pa.table(data)).repartition(3)


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_column_by_key(data_dir: str, table_name: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def tokenizer_path(name: str = "piece_bpe_32k.model") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ZipfTextGenerator:
    """Generate synthetic text from an alphabet, with word frequencies that follow Zipf's law."""

    def __init__(self, seed: int = 0, alphabet: str = "abcdefghiklmnoprstuw"):
        self.random = rng = random.Random(seed)
        lengths = (rng.randint(3, 9) for _ in range(3_000))
        self.vocabulary = [
            "".join(rng.choices(alphabet, k=length)) for length in lengths
        ]
        self._weights = [1 / rank for rank in range(1, len(self.vocabulary) + 1)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, words: list[str], n_edits: int) -> list[str]:
        """Return a copy of ``words`` with random insertions, deletions and substitutions."""
        words = list(words)
        for _ in range(n_edits):
            position = self.random.randrange(len(words) + 1)
            n_deleted, n_inserted = self.random.choice([(0, 1), (1, 0), (1, 1)])
            words[position : position + n_deleted] = self.words(n_inserted)
        return words
