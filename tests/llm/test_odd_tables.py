"""Test every query and stage with nulls, duplicates, conflicting column names and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fieldlake.llm import queries
from tests.llm.support import EDGE_CASE_TEXTS, ZipfTextGenerator

CONFLICTING_COLUMN_NAMES = "row key words lines count positions similar kept score toxic n_lines leak_id".split()

PER_ROW_QUERIES = [
    queries.document_quality,
    queries.benchmark_contamination,
    queries.token_counts,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.document_languages,
]
PER_ID_QUERIES = [
    queries.near_duplicate_groups,
    queries.deduplicated_lines,
    queries.deduplicated_passages,
]


def create_edge_case_documents() -> pa.Table:
    generator = ZipfTextGenerator()
    normal_texts = [generator.text(90) for _ in range(8)]
    long_text = generator.text(120_000)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *normal_texts, long_text, long_text + " more"])
    )
    rows += [
        rows[12],
        (13, normal_texts[2][:-1]),
        (14, None),
        *[(None, normal_texts[0])] * 2,
        (None, None),
    ]
    rows += [(2**63 - 1, normal_texts[1]), (-(2**63), normal_texts[1])]
    ids, texts = zip(*rows)
    # Deliberately corrupt one text with invalid UTF-8 bytes.
    encoded = [
        b"bad \xff\xc3 bytes" if text == "one" else text and text.encode()
        for text in texts
    ]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(encoded, pa.binary()).view(pa.string()),
        "lang": [None if i % 5 == 0 else "aa" for i in range(len(rows))],
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
    }
    return pa.table(
        columns | {name: ["extra"] * len(rows) for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp(request.param)
    docs = create_edge_case_documents()
    for name, table in {
        "documents": docs,
        "labels": pa.table(
            {"doc_id": [0, 12, 12, 13, None, 19], "toxic": [1, 1, 0, None, 1, 0]}
        ),
        "benchmark": pa.table(
            {"item_id": [1, None], "text": [None, docs["text"][15].as_py()]}
        ),
    }.items():
        pq.write_table(
            table if request.param == "odd" else table[:0], data_dir / f"{name}.parquet"
        )
    return str(data_dir), Counter(
        docs["doc_id"].to_pylist() if request.param == "odd" else []
    )


@pytest.mark.parametrize(
    "query", [*PER_ROW_QUERIES, *PER_ID_QUERIES, queries.sampled_segmentations]
)
def test_query_returns_row_for_every_document(spark, tables, query):
    data_dir, id_counts = tables
    rows = [row.asDict() for row in query(spark, data_dir).collect()]
    if query in PER_ID_QUERIES:
        id_counts = {
            doc_id: count if doc_id is None else 1
            for doc_id, count in id_counts.items()
        }
    assert (
        Counter(row["doc_id"] for row in rows if not row.get("sample_no")) == id_counts
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("quality_rules", set(range(11))),
        ("line_dedup", {12, 20, 2**63 - 1}),
        ("near_duplicates", {12, 20, 2**63 - 1}),
        ("decontamination", {15}),
    ],
)
def test_stage_drops_expected_ids_and_returns_document_columns(
    spark, tables, name, dropped
):
    data_dir, id_counts = tables
    stage = dict(corpus_pipeline.STAGES)[name]
    actual_df = stage(spark, queries.read_corpus_table(spark, data_dir), data_dir)
    assert actual_df.columns == corpus_pipeline.COLUMNS
    remaining_ids = {
        row.doc_id for row in actual_df.select("doc_id", "n_chars").collect()
    }
    assert remaining_ids == id_counts.keys() - dropped
