import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from fieldlake.llm.segmentation import decode
from tests.llm.support import ZipfTextGenerator, make_documents_df
from tests.support.compare import assert_rows_equal


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    generator = ZipfTextGenerator()
    clean_texts = [generator.text(300) for _ in range(12)]
    item = generator.text(30)
    footer = generator.text(12)
    unique_bodies = [generator.text(300) for _ in range(3)]
    edited_words = clean_texts[1].split()
    edited_words[50], edited_words[150] = "two", "changes"
    texts = [
        f"{generator.text(300).replace(' ', '### ')}\n{footer}",
        *clean_texts,
        f"{unique_bodies[0]}\n{footer}",
        f"{unique_bodies[1]}\n{footer} again",
        clean_texts[0],
        " ".join(edited_words),
        f"{unique_bodies[2]} {item}",
    ]
    columns = {
        "lang": ["aa"] * 18,
        "source": ["s"] * 18,
        "n_chars": list(map(len, texts)),
    }
    make_documents_df(spark, texts, **columns).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [item]}), tmp_path / "benchmark.parquet"
    )

    # The quality filter drops document 0 before line dedup, so the footer is kept in document 13.
    expected_docs = enumerate([*clean_texts, texts[13], unique_bodies[1]], 1)
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select(
            "doc_id", "sample_no", decode("ids")
        ),
        [
            (doc_id, sample_no, text)
            for doc_id, text in expected_docs
            for sample_no in (0, 1)
        ],
    )


def test_line_deduplication_updates_n_chars(spark):
    columns = {"lang": ["aa"] * 2, "source": ["s"] * 2, "n_chars": [4, 8]}
    docs_df = make_documents_df(spark, ["menu", "menu\nnée"], **columns)
    assert_rows_equal(
        corpus_pipeline.deduplicate_lines(spark, docs_df, ""),
        [(0, "menu", "aa", "s", 4), (1, "née", "aa", "s", 3)],
    )
