import re

import numpy as np
import pyarrow as pa

from fieldlake.llm import latent, queries
from fieldlake.llm.decontamination import (
    ContaminationRules,
    find_benchmark_items,
    flag_contaminated,
)
from tests.llm.brute_force import lcs_length
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def test_detects_copies_and_paraphrases_across_offsets_and_blocks(spark):
    generator = ZipfTextGenerator()
    items = [generator.words(20 + i) for i in range(60)]
    leaks = {i: generator.edited(items[i], i % 4) for i in range(60)}
    texts = [
        f"{generator.text(n)} {' '.join(leaks[n])} {generator.text(n % 7)}"
        for n in leaks
    ]
    texts += [
        " ".join(reversed(items[30])),
        *[generator.text(300) for _ in range(60)],
        *EDGE_CASE_TEXTS,
    ]
    rows = [(item_id, " ".join(words), None) for item_id, words in enumerate(items)]
    rules = ContaminationRules(rank=40, block_words=2_000)
    matches = collect_by_id(
        find_benchmark_items(
            make_documents_df(spark, texts), create_benchmark_df(spark, rows), rules
        )
    )
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        n: n for n in leaks
    }
    for doc_id, row in matches.items():
        overlap_length = lcs_length(
            items[doc_id], texts[doc_id][row.start : row.end].split()
        )
        assert row.overlap == overlap_length / len(items[doc_id])
        assert overlap_length >= lcs_length(items[doc_id], leaks[doc_id])


def test_batching_blocks_returns_same_matches_with_fewer_scans(spark, monkeypatch):
    generator = ZipfTextGenerator()
    scans = []
    original_sum = latent.sum_over_texts
    items = [generator.text(30) for _ in range(15)] + ["far too few terms"]
    docs_df = make_documents_df(
        spark, [f"{generator.text(40)} {item}" for item in items[:-1]] + items[-1:]
    )
    benchmark_df = create_benchmark_df(
        spark, [(item_id, item, None) for item_id, item in enumerate(items)]
    )
    monkeypatch.setattr(
        latent, "sum_over_texts", lambda *args: scans.append(1) or original_sum(*args)
    )

    def search(blocks_at_once: int) -> tuple[list, int]:
        scans.clear()
        rules = ContaminationRules(
            rank=8, block_words=150, blocks_at_once=blocks_at_once
        )
        matches_df = find_benchmark_items(docs_df, benchmark_df, rules).drop("cosine")
        return sorted(matches_df.collect()), len(scans)

    (unbatched_rows, unbatched_scans), (batched_rows, batched_scans) = search(
        1
    ), search(3)
    assert batched_rows == unbatched_rows and [row[:2] for row in unbatched_rows] == [
        (n, n) for n in range(16)
    ]
    assert (unbatched_scans, batched_scans) == (1 + 4, 1 + 2)


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    generator = ZipfTextGenerator()
    question = generator.vocabulary[1_000:1_020]
    paraphrase = " ".join(
        "reworded" if i % 5 < 2 else word for i, word in enumerate(question)
    )
    texts = [
        f"{paraphrase}. It is Forty-Two!",
        f"{paraphrase}. Nobody knows.",
        "É “" + ", ".join(question),
    ]
    rows = [(item_id, " ".join(question).upper(), "forty two") for item_id in (8, 7, 7)]
    rows += [(9, None, None), (None, "?!", "")]
    docs_df = make_documents_df(spark, texts + [generator.text(100) for _ in range(20)])
    results = collect_by_id(
        flag_contaminated(docs_df, create_benchmark_df(spark, rows))
    )
    assert [doc_id for doc_id in sorted(results) if results[doc_id].contaminated] == [
        0,
        2,
    ]
    assert results[0][2:6] == (2, 7, 0.6, True)
    assert (*results[2][2:6], results[2].start, results[2].end) == (
        2,
        7,
        1.0,
        False,
        3,
        len(texts[2]),
    )


def test_detects_partial_quote_of_long_item(spark):
    generator = ZipfTextGenerator()
    item = generator.vocabulary[500:560]
    texts = [
        f"{generator.text(40)} {' '.join(item[5:end])} {generator.text(40)}"
        for end in (17, 18)
    ]
    docs_df = make_documents_df(spark, texts + [generator.text(100) for _ in range(20)])
    [row] = find_benchmark_items(
        docs_df, create_benchmark_df(spark, [(0, " ".join(item), None)])
    ).collect()
    assert (row.doc_id, row.overlap) == (1, 13 / 60)


def test_detects_borderline_matches_regardless_of_cosine_similarity(spark, corpus_dir):
    generator = ZipfTextGenerator()
    items = read_column_by_key(corpus_dir, "benchmark", "text")
    texts = list(read_column_by_key(corpus_dir, "documents", "text").values())
    expected_pairs = set()
    for item_id, text in items.items():
        words = re.findall(r"[^\W_]+", text)
        positions_by_length = sorted(
            range(len(words) - 4), key=lambda i: -len(words[i])
        )
        edits_keeping_answer = positions_by_length[: len(words) // 2]
        edits_changing_answer = [len(words) - 1, *positions_by_length][
            : 3 * len(words) // 10
        ]
        # Synthetic leaks: quotes and paraphrases that barely meet the thresholds, in generated text.
        leaks = [
            words[start : start + 13] for start in range(0, len(words) - 12, 5)
        ] + [
            [
                generator.text(1) if i in edit_positions else word
                for i, word in enumerate(words)
            ]
            for edit_positions in (edits_keeping_answer, edits_changing_answer)
        ]
        for leak in leaks:
            expected_pairs.add((len(texts), item_id))
            filler = generator.random.sample(generator.vocabulary, 150)
            texts.append(
                " ".join(filler[: len(texts) % 151] + leak + filler[len(texts) % 151 :])
            )
    docs_df = make_documents_df(spark, texts)
    benchmark_df = create_benchmark_df(
        spark, [(item_id, text, None) for item_id, text in items.items()]
    )
    matches_df = find_benchmark_items(docs_df, benchmark_df)
    assert expected_pairs - {row[:2] for row in matches_df.collect()} == set()
    exhaustive_df = find_benchmark_items(
        docs_df, benchmark_df, ContaminationRules(min_cosine=-np.inf)
    )
    assert sorted(matches_df.drop("cosine").collect()) == sorted(
        exhaustive_df.drop("cosine").collect()
    )


def test_detects_all_occurrences_of_frequent_short_items(spark):
    generator, texts = ZipfTextGenerator(), []
    items = [" ".join(generator.vocabulary[:15]), " ".join(generator.vocabulary[15:21])]
    for doc_id in range(600):
        words = generator.random.sample(generator.vocabulary[21:], 60)
        words.insert(doc_id % 61, [*items, "neither"][doc_id % 3])
        texts.append("É " + " ".join(words))
    benchmark_df = create_benchmark_df(
        spark, [(item_id, item, None) for item_id, item in enumerate(items)]
    )
    matches = collect_by_id(
        find_benchmark_items(make_documents_df(spark, texts), benchmark_df)
    )
    assert sorted(matches) == [doc_id for doc_id in range(600) if doc_id % 3 < 2]
    for doc_id, row in matches.items():
        assert (row.item_id, row.overlap) == (doc_id % 3, 1.0)
        assert texts[doc_id][row.start : row.end] == items[doc_id % 3]


def test_empty_or_null_benchmark_flags_no_documents(spark):
    for rows in ([], [(1, None, None)]):
        [row] = flag_contaminated(
            make_documents_df(spark, ["a text"]), create_benchmark_df(spark, rows)
        ).collect()
        assert (row.contaminated, row.n_items) == (False, 0)


def to_dense_array(matrix: latent.SparseMatrix) -> np.ndarray:
    dense = np.zeros(matrix.shape, np.float32)
    dense[matrix.rows, matrix.columns] = matrix.values
    return dense


def test_sketched_basis_matches_exact_svd(spark):
    generator = ZipfTextGenerator()
    texts = [generator.text(30) for _ in range(9)]
    corpus = texts[3:] * 2 + texts[5:]
    benchmark_passages = latent.Passages(pa.array(texts[:3]))
    docs_df = make_documents_df(spark, corpus)
    space = latent.TermSpace(benchmark_passages, latent.compute_idf(docs_df))
    matrices = [
        to_dense_array(space.vectors(passages))
        for passages in (latent.Passages(pa.array(corpus)), benchmark_passages)
    ]
    exact_basis = np.linalg.svd(
        np.vstack([matrix / np.sqrt(len(matrix)) for matrix in matrices])
    ).Vh[:4]
    [basis] = latent.compute_latent_bases(docs_df, [space], rank=4)
    assert np.allclose(np.abs(exact_basis @ basis), np.eye(4), atol=1e-2)


def test_latent_search_has_high_recall_against_brute_force(spark, corpus_dir):
    docs_df = queries.read_corpus_table(spark, corpus_dir)
    doc_passages, benchmark_passages = (
        latent.Passages(
            pa.array(read_column_by_key(corpus_dir, table, "text").values())
        )
        for table in ("documents", "benchmark")
    )
    space = latent.TermSpace(benchmark_passages, latent.compute_idf(docs_df))
    exact_scores = (
        to_dense_array(space.vectors(doc_passages))
        @ to_dense_array(space.vectors(benchmark_passages)).T
    )
    [basis] = latent.compute_latent_bases(
        docs_df, [space], rank=len(benchmark_passages) // 2
    )
    actual_pairs = set(
        zip(*latent.LatentIndex(space, basis).search(doc_passages, 0.3)[:2])
    )
    expected_pairs = set(zip(*np.nonzero(exact_scores >= 0.3)))
    assert len(actual_pairs & expected_pairs) >= 0.9 * len(expected_pairs) > 0


def test_flags_document_iff_it_contains_benchmark_item(spark, corpus_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(text)
        for text in read_column_by_key(corpus_dir, "benchmark", "text").values()
    ]
    results = collect_by_id(queries.benchmark_contamination(spark, corpus_dir))
    for doc_id, text in read_column_by_key(corpus_dir, "documents", "text").items():
        assert results[doc_id].contaminated == any(
            map(normalize(text).__contains__, items)
        )
