import pytest

from fieldlake.llm import queries
from fieldlake.llm.jaccard_join import (
    SimilarityConfig,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.brute_force import find_jaccard_groups, find_jaccard_pairs, get_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    make_documents_df,
    read_column_by_key,
)
from tests.support.compare import assert_rows_equal


def expected_rows(texts: dict, shingle_size: int, threshold: str) -> list[tuple]:
    return [
        (doc_id, *values)
        for doc_id, values in find_jaccard_groups(
            texts, shingle_size, threshold
        ).items()
    ]


@pytest.mark.parametrize(
    "words, threshold", [(4, "0.85"), (5, "0.8"), (1, "0.5"), (2, "1")]
)
def test_groups_and_pairs_match_brute_force(spark, words, threshold):
    generator = ZipfTextGenerator(words)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "Ä", "ä"]
    for length in (6, 15, 43, 62, 95, 140):
        original = generator.words(length)
        texts += [" ".join(generator.edited(original, i % 5)) for i in range(30)]
    mutated_words = generator.words(120)
    boilerplate = generator.text(80)
    for i in range(40):
        mutated_words = generator.edited(mutated_words, 2)
        texts += [" ".join(mutated_words), f"{boilerplate} {generator.text(i)}"]
    generator.random.shuffle(texts)
    texts = {i * 2**40 - 2**45: text for i, text in enumerate(texts)}

    config = SimilarityConfig(words, float(threshold))
    groups_df = find_similar_groups(
        make_documents_df(spark, texts), config, tile_weight=1_500
    )
    assert_rows_equal(groups_df, expected_rows(texts, words, threshold))

    shingle_sets = {doc_id: get_shingles(text, words) for doc_id, text in texts.items()}
    pairs = find_jaccard_pairs(shingle_sets, threshold)
    duplicate_ids = {right_id for _, right_id, jaccard in pairs if jaccard == 1}
    assert_rows_equal(
        find_similar_pairs(make_documents_df(spark, texts), config, tile_weight=1_500),
        [
            (a, b, j)
            for a, b, j in pairs
            if a not in duplicate_ids and (j == 1 or b not in duplicate_ids)
        ],
    )


def test_sets_at_exact_threshold_match_across_size_bands(spark):
    texts = []
    for scale in range(1, 25):
        for name, overlap in (("at", 17 * scale), ("below", 17 * scale - 1)):
            words = [f"{name}-{scale}-{i}" for i in range(20 * scale)]
            texts += [" ".join(words), " ".join(words[:overlap])]
    groups_df = find_similar_groups(
        make_documents_df(spark, texts), SimilarityConfig(1, 0.85)
    )
    assert_rows_equal(
        groups_df.drop("n_shingles"), [(n, n - (n % 4 == 1)) for n in range(len(texts))]
    )


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    expected = expected_rows(
        read_column_by_key(corpus_dir, "documents", "text"), 4, "0.85"
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, corpus_dir), expected)
