import math
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from fieldlake.llm import queries
from fieldlake.llm.segmentation import decode, sample_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    make_documents_df,
    read_column_by_key,
    tokenizer_path,
)
from tests.support.compare import assert_rows_equal


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path())


def enumerate_segmentations(tokenizer, text: str, alpha: float) -> dict[tuple, float]:
    """Map each segmentation of the text to its probability under Zipf's law over normal pieces."""
    harmonic_sum = sum(
        1 / (piece_id + 1) for piece_id in range(259, tokenizer.get_piece_size())
    )

    def iter_segmentations(suffix: str):
        if not suffix:
            yield (), 1.0
        for length in range(1, len(suffix) + 1):
            if piece_id := tokenizer.piece_to_id(suffix[:length]):
                for ids, weight in iter_segmentations(suffix[length:]):
                    yield (piece_id, *ids), weight / (
                        (piece_id + 1) * harmonic_sum
                    ) ** alpha

    weights = dict(iter_segmentations(f" {text}".replace(" ", "▁")))
    return {ids: weight / sum(weights.values()) for ids, weight in weights.items()}


def test_returns_each_segmentation_once_when_sample_size_exceeds_population(
    spark, library
):
    expected = enumerate_segmentations(library, "then it", 0.5)
    rows = sample_segmentations(
        make_documents_df(spark, ["then it"]), samples=len(expected) + 5
    ).collect()
    assert len(rows) == len(expected) and {row.log_inclusion for row in rows} == {0.0}
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )


def test_samples_without_replacement_with_unbiased_weights(spark, library):
    probabilities = enumerate_segmentations(library, "to be", 0.1)
    num_trials = 20_000
    docs_df = make_documents_df(spark, ["to be"] * num_trials)
    rows = sample_segmentations(docs_df, samples=3, alpha=0.1).collect()
    sample_counts = Counter((row.sample_no, tuple(row.ids)) for row in rows)
    estimates = Counter()
    for row in rows:
        estimates[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / num_trials
        )
    for ids, prob in probabilities.items():
        second_draw_prob = sum(
            p * prob / (1 - p)
            for other_ids, p in probabilities.items()
            if other_ids != ids
        )
        assert sample_counts[0, ids] / num_trials == pytest.approx(prob, abs=0.01)
        assert sample_counts[1, ids] / num_trials == pytest.approx(
            second_draw_prob, abs=0.01
        )
        assert estimates[ids] == pytest.approx(prob, abs=0.01)


def test_edge_case_texts_round_trip_through_both_decoders(spark, library):
    sampled_df = sample_segmentations(
        make_documents_df(spark, EDGE_CASE_TEXTS), samples=4
    )
    rows = sampled_df.withColumn("decoded", decode("ids")).collect()
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows)
    assert [row[1:6] for row in rows if row.doc_id < 2] == [(0, [], 0, 0.0, 0.0)] * 2
    assert {row.doc_id for row in rows} == set(range(len(EDGE_CASE_TEXTS)))
    for row in rows:
        assert row.decodes_to_text
        assert (
            row.decoded
            == library.decode(row.ids)
            == (EDGE_CASE_TEXTS[row.doc_id] or "")
        )


def test_decode_handles_edge_case_token_ids(spark, library):
    hello_ids = library.encode("Hello world")
    cases = [
        (None, None),
        ([], ""),
        ([1, *hello_ids, None, 2], "Hello world"),
        ([3 + 0xFF], "�"),
    ]
    cases.append(([*hello_ids, -1, 10**6], library.decode([*hello_ids, 0, 0])))
    cases_df = spark.createDataFrame(cases, "ids array<int>, expected string")
    assert_rows_equal(
        cases_df.select("expected", decode("ids")), [(text, text) for _, text in cases]
    )


def test_sampling_is_deterministic_per_row_key_and_seed(spark):
    generator = ZipfTextGenerator()
    texts = [generator.text(60) for _ in range(20)]

    def collect_samples(docs, doc_id: int, seed: int = 0) -> list:
        rows = sample_segmentations(make_documents_df(spark, docs), seed=seed).collect()
        return sorted(row[1:] for row in rows if row.doc_id == doc_id)

    baseline = collect_samples(texts, 7)
    assert collect_samples({7: texts[7]}, 7) == baseline
    assert (
        collect_samples({8: texts[7]}, 8)
        != baseline
        != collect_samples(texts, 7, seed=1)
    )


def test_corpus_segmentations_decode_to_original_text(spark, library, corpus_dir):
    texts = read_column_by_key(corpus_dir, "documents", "text")
    rows = queries.sampled_segmentations(spark, corpus_dir).collect()
    assert {row.doc_id for row in rows} == texts.keys()
    assert all(library.decode(row.ids) == texts[row.doc_id] for row in rows)
