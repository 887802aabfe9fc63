import hashlib

import pytest

from fieldlake.llm import queries
from fieldlake.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.brute_force import deduplicate_word_spans, words_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)
from tests.support.compare import assert_rows_equal


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@pytest.mark.parametrize("window", [1, 14, 20, 50])
def test_removes_duplicates_at_any_offset_unless_shorter_than_window(spark, window):
    generator = ZipfTextGenerator(window)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    for first_offset in range(13):
        for second_offset in range(13):
            passage = generator.text(window - (first_offset + second_offset) % 5 // 4)
            texts += [
                f"{generator.text(n)} {passage}\n{generator.text(2)}"
                for n in (first_offset, second_offset)
            ]
    generator.random.shuffle(texts)
    rows_by_id = collect_by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts), window, keep_layout=False
        )
    )
    for doc_id, expected_words in deduplicate_word_spans(
        dict(enumerate(texts)), window
    ).items():
        row, words = rows_by_id[doc_id], words_of(texts[doc_id])
        assert row[1:4] == (
            " ".join(expected_words),
            len(words),
            len(words) - len(expected_words),
        )
        removed_indices = {i for span in row.removed for i in range(*span)}
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == expected_words


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [" a b\tc \n", "é\n\na  b c\nend\n", "start\n a b c", "a b c", " ", None]
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), window=3
    ).select("doc_id", "text")
    assert_rows_equal(
        result_df, enumerate([" a b\tc \n", "é\n\nend\n", "start\n ", "", " ", ""])
    )


def test_corpus_word_counts_and_hashes_match_reference(spark, corpus_dir):
    texts = read_column_by_key(corpus_dir, "documents", "text")
    expected = []
    for doc_id, expected_words in deduplicate_word_spans(texts, 20).items():
        word_count = len(words_of(texts[doc_id]))
        digest = hashlib.sha256(" ".join(expected_words).encode())
        expected.append(
            (doc_id, word_count, word_count - len(expected_words), digest.hexdigest())
        )
    assert_rows_equal(queries.deduplicated_passages(spark, corpus_dir), expected)
