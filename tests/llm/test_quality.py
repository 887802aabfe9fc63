import math
import re

import pytest
from pyspark.sql.functions import lit

from fieldlake.llm import quality, queries
from tests.llm.brute_force import compute_base_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)
from tests.support.compare import assert_rows_equal


def assess_quality_by_id(spark, texts, languages=None):
    docs_df = make_documents_df(spark, texts, lang=languages or ["aa"] * len(texts))
    return collect_by_id(quality.assess_quality(docs_df))


def test_base_counts_match_brute_force(spark):
    generator = ZipfTextGenerator()
    half_repeated = " ".join(
        generator.vocabulary[:13] * 2 + generator.vocabulary[13:39]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a b a b a",
        half_repeated,
        half_repeated.rpartition(" ")[0],
    ]
    texts += [" ".join(generator.vocabulary[:count]) for count in (49, 50)]
    texts += [" ".join(generator.random.choices("abcd\n", k=60)) for _ in range(20)]
    results = assess_quality_by_id(spark, texts)
    for doc_id, text in enumerate(texts):
        counts = compute_base_counts(text)
        assert results[doc_id][1:6] == counts
        assert results[doc_id].base_failed == (
            counts[0] < 50 or 2 * counts[4] > counts[0]
        )
        assert not (results[doc_id].base_failed and results[doc_id].kept)


@pytest.mark.parametrize(
    "p, q",
    [
        ([0.2, 0.8], [0.2, 0.8]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.1, 0.0, 0.3], [0.5, 0.2, 0.1]),
    ],
)
def test_jensen_shannon_distance_matches_entropy_formula(spark, p, q):
    def entropy(probs):
        return -sum(
            prob * math.log2(prob) for prob in [*probs, 1 - sum(probs)] if prob > 0
        )

    mixture_entropy = entropy([(a + b) / 2 for a, b in zip(p, q)])
    [distance] = (
        spark.range(1).select(quality.jensen_shannon_distance(lit(p), lit(q))).first()
    )
    assert distance == pytest.approx(
        math.sqrt(mixture_entropy - (entropy(p) + entropy(q)) / 2), abs=1e-7
    )


def test_each_histogram_rejects_outliers_unless_text_is_too_short(spark):
    latin = ZipfTextGenerator()
    greek = ZipfTextGenerator(1, "αβγδεζηθικλμ")
    texts = [generator.text(200) for generator in (latin, greek) for _ in range(12)]
    cases = {
        latin.text(200).replace(" ", "### "): False,
        " ".join(latin.vocabulary[100:300]): False,
        " ".join(latin.vocabulary[100:160]): True,
        latin.text(60).upper(): False,
        greek.text(200): True,
    }
    results = assess_quality_by_id(
        spark, texts + list(cases), ["aa"] * 12 + ["el"] * 12 + ["aa"] * 4 + [None]
    )
    assert [results[doc_id].kept for doc_id in sorted(results)] == [True] * 24 + list(
        cases.values()
    )
    assert results[25].char_distance < 0.05 < 0.25 < results[25].word_distance
    assert results[28].nearest_lang == "el"


def test_falls_back_to_base_rules_without_reference_distribution(spark):
    results = assess_quality_by_id(spark, [ZipfTextGenerator().text(80), "too short"])
    assert (results[0].kept, results[1].kept) == (True, False)
    assert results[0].char_distance is results[1].char_distance is None


def test_filter_returns_valid_rows_unchanged_without_shuffle(spark, capsys):
    generator = ZipfTextGenerator()
    valid_rows = [(i % 3 or None, generator.text(200), "aa", str(i)) for i in range(12)]
    invalid_rows = [
        (1, valid_rows[1][1].upper(), "aa", "loud"),
        (None, None, None, None),
        (2, "", "aa", ""),
    ]
    rows = [*valid_rows, valid_rows[0], *invalid_rows]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, row string"
    )
    filtered_df = quality.filter_quality_documents(docs_df)
    filtered_df.explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df, [*valid_rows, valid_rows[0]])


def test_predictions_match_labels_without_python_udfs_or_shuffle(
    spark, corpus_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        quality, "materialize", lambda df: df.explain() or df.checkpoint()
    )
    results = collect_by_id(queries.document_quality(spark, corpus_dir))
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    labels = read_column_by_key(corpus_dir, "labels", "quality")
    labeled_predictions = [
        (label, results[n].kept)
        for n, label in labels.items()
        if not results[n].base_failed
    ]
    assert sum(
        label == prediction for label, prediction in labeled_predictions
    ) >= 0.99 * len(labeled_predictions)
