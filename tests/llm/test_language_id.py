import pytest
from pyspark.sql.functions import col, when

from fieldlake.llm import queries
from fieldlake.llm.language_id import identify_languages, train_language_model
from tests.llm.support import (
    ZipfTextGenerator,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)


@pytest.fixture
def writers():
    alphabets = {"aa": "abdegiklmno", "bb": "aeoprstuvwz", "el": "αβγδεζη"}
    return {
        language: ZipfTextGenerator(seed, alphabets[language])
        for seed, language in enumerate(alphabets, 1)
    }


@pytest.fixture
def model(spark, writers):
    languages = ["aa"] * 12 + ["bb"] * 10 + ["el"] * 3
    texts = [writers[language].text(300) for language in languages]
    docs_df = make_documents_df(
        spark, [*texts, None, "x"], lang=[*languages, "aa", None]
    )
    return train_language_model(docs_df)


def test_spans_split_at_language_boundaries(spark, writers, model):
    segments = [("bb", 40), ("el", 1), ("aa", 200), ("bb", 30), ("el", 25)]
    texts = [writers[language].text(n_words) for language, n_words in segments]
    text = "😀 " + "; 12 ".join(texts) + "."
    [row] = identify_languages(make_documents_df(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == texts
    assert [span.lang for span in row.spans] == [language for language, _ in segments]
    assert (row.lang_pred, row.score) == (
        "aa",
        pytest.approx(len(texts[2]) / len("".join(texts))),
    )


def test_switch_penalty_controls_loanword_segmentation(spark, writers, model):
    docs_df = make_documents_df(
        spark, [f"{writers['aa'].text(20)} zustrup {writers['aa'].text(20)}"]
    )
    span_counts = [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (15.0, 3.0)
    ]
    assert span_counts == [1, 3]


def test_handles_non_alphabetic_text_and_unknown_scripts(spark, model):
    texts = [None, "", "12 ½ — 😀 ́", "ΩΨΧ", "漢字"]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model)
    )
    assert [predictions[n][1:] for n in range(3)] == [("und", 0.0, [])] * 3
    assert predictions[3][1:3] == ("el", 1.0)
    assert predictions[4].lang_pred in model.languages and 0 < predictions[4].score <= 1


def test_classifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    masked_lang = when(queries.is_held_out(), "xx").otherwise(col("lang"))
    docs_df = queries.read_corpus_table(spark, corpus_dir).withColumn(
        "lang", masked_lang
    )
    docs_df.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = collect_by_id(queries.document_languages(spark, corpus_dir))
    assert predictions == collect_by_id(
        queries.document_languages(spark, str(tmp_path))
    )
    labels = read_column_by_key(corpus_dir, "documents", "lang")
    held_out = [row for row in predictions.values() if row.held_out]
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.99 * len(held_out)
        > 0
    )
