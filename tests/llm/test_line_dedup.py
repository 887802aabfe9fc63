import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm import queries
from fieldlake.llm.line_dedup import (
    EditDistanceThreshold,
    remove_repeated_lines,
    is_within_edit_distance,
)
from tests.llm.brute_force import levenshtein, deduplicate_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)
from tests.support.compare import assert_rows_equal


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize(
    "bound", [(1, "word", 4), (2, "word", 6), (1, "character", 3), (3, "character", 12)]
)
def test_line_deduplication_matches_brute_force(spark, bound):
    rng = random.Random(0)

    def generate_line() -> str:
        return " ".join(rng.choices(["a", "b", "é", "ab"], k=rng.randint(0, 10)))

    texts = [
        "\n".join(generate_line() for _ in range(6)) for _ in range(60)
    ] + EDGE_CASE_TEXTS[1:]
    texts = dict(enumerate(texts))
    actual_df = remove_repeated_lines(
        make_documents_df(spark, texts), EditDistanceThreshold(*bound)
    )
    assert_rows_equal(
        actual_df.select("doc_id", "text"), deduplicate_lines(texts, *bound).items()
    )
    assert actual_df.groupBy().sum("n_similar_removed").first()[0] > 10


def test_verifies_deletion_candidates_and_matches_against_removed_lines(spark):
    original = "x one two three four five six"
    shifted = "one two three four five six y"
    near_duplicate = shifted.replace("y", "z")
    texts = [
        original,
        f"{shifted}\n\n {original}",
        f"{near_duplicate}\n{near_duplicate} more",
        None,
    ]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, texts)),
        [
            (0, original, 1, 0, 0),
            (1, f"{shifted}\n", 2, 1, 0),
            (2, "", 2, 0, 2),
            (3, None, 0, 0, 0),
        ],
    )


def test_keeps_only_first_occurrence_of_templated_line(spark):
    texts = [f"Posted by user{n} in the general forum\nown {n}" for n in range(3_000)]
    actual_df = remove_repeated_lines(make_documents_df(spark, texts)).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        actual_df, [(0, texts[0])] + [(n, f"own {n}") for n in range(1, len(texts))]
    )


def test_deduplicated_corpus_has_no_duplicate_lines(spark, corpus_dir):
    results = collect_by_id(queries.deduplicated_lines(spark, corpus_dir))
    texts = read_column_by_key(corpus_dir, "documents", "text")
    distinct_lines = {
        line for text in texts.values() for line in text.split("\n") if line
    }
    output_lines = [
        line for row in results.values() for line in row.text.split("\n") if line
    ]
    assert (
        results.keys() == texts.keys()
        and set(output_lines) <= distinct_lines
        and len(set(output_lines)) == len(output_lines)
    )
    assert len(distinct_lines) - len(output_lines) == sum(
        row.n_similar_removed for row in results.values()
    )
