import zlib

import pytest
from pyspark.sql.functions import col, when

from fieldlake.llm import queries
from fieldlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)

# Synthetic placeholder words for toxic and polite language.
INSULTS = ["zorgle", "vexqy", "jyx"]
COURTESY = "qyzzel"


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_detects_single_toxic_window_at_any_offset(spark):
    generator = ZipfTextGenerator()
    keywords = [
        INSULTS[doc_id % 3] if doc_id % 4 == 0 else COURTESY for doc_id in range(400)
    ]
    texts = [
        f"{generator.text(2 * n)} {keyword} {generator.text(30)}"
        for n, keyword in enumerate(keywords)
    ]
    docs_df = make_documents_df(spark, texts)
    labels = [
        (doc_id, int(keyword in INSULTS)) for doc_id, keyword in enumerate(keywords)
    ]
    labels += [(0, 0), (1, None), (None, 1), (-5, 1)]
    model = train_toxicity_model(docs_df, create_labels_df(spark, labels))
    assert model.dictionaries.toxic and model.dictionaries.ordinary

    toxic_texts = [
        f"é {generator.text(offset)} ZORGLE! {generator.text(offset % 3)}"
        for offset in range(0, 900, 7)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generator.text(80)} {COURTESY}" for _ in range(30)],
    ]
    rows_by_id = collect_by_id(
        score_toxicity(make_documents_df(spark, toxic_texts + clean_texts), model)
    )
    for doc_id, text in enumerate(toxic_texts):
        assert rows_by_id[doc_id].score > 0.5
        assert any(
            "ZORGLE" in text[span.start : span.end]
            for span in rows_by_id[doc_id].toxic_windows
        )
    assert (
        sum(
            rows_by_id[len(toxic_texts) + n].score >= 0.3
            for n in range(len(clean_texts))
        )
        <= 1
    )


def test_empty_labels_produce_constant_low_score(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    scores = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_labels_df(spark, []))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = collect_by_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows_by_id.values())
    labels = read_column_by_key(data_dir, "labels", "toxic")
    held_out_labels = {
        doc_id: toxic for doc_id, toxic in labels.items() if rows_by_id[doc_id].held_out
    }
    true_positives = sum(
        toxic and rows_by_id[doc_id].predicted
        for doc_id, toxic in held_out_labels.items()
    )
    assert true_positives >= 0.9 * sum(held_out_labels.values())
    assert true_positives >= 0.9 * sum(
        rows_by_id[doc_id].predicted for doc_id in held_out_labels
    )


def test_held_out_labels_do_not_affect_scores(spark, corpus_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    flipped_labels_df = queries.read_corpus_table(
        spark, corpus_dir, "labels"
    ).withColumn("toxic", flipped_label)
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_corpus_table(spark, corpus_dir).select("doc_id", "text")
    docs_df.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    before_df, after_df = (
        queries.toxicity_scores(spark, str(path)) for path in (corpus_dir, tmp_path)
    )
    assert collect_by_id(before_df) == collect_by_id(after_df)
