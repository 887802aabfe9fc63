import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldlake.llm import queries
from fieldlake.llm.__main__ import main
from fieldlake.llm.token_counts import count_tokens
from fieldlake.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    make_documents_df,
    read_column_by_key,
    tokenizer_path,
)
from tests.support.compare import assert_rows_equal


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize("part_bytes", [1, 50])
def test_chunking_preserves_token_counts(spark, name, part_bytes):
    fragments = [*"   \n\r\t.,'-▁—é漢😀ā1", "the", "ing", "'s", "<s>", "<|endoftext|>"]
    texts = [*EDGE_CASE_TEXTS, ZipfTextGenerator().text(500)]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=200)) for seed in range(40)
    ]
    encode = load_reference_encoder(tokenizer_path(name))
    assert_rows_equal(
        count_tokens(
            make_documents_df(spark, texts),
            tokenizer_path(name),
            part_bytes,
            batch_bytes=500,
        ),
        [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_corpus_token_counts_match_reference(spark, corpus_dir):
    encode = load_reference_encoder(tokenizer_path())
    texts = read_column_by_key(corpus_dir, "documents", "text")
    counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.token_counts(spark, corpus_dir),
        [(*row, row[2] > 4096) for row in counts],
    )


def test_cli_writes_token_counts(spark, tmp_path):
    make_documents_df(spark, ["Hello world"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    timezone_key = "spark.sql.session.timeZone"
    with session_settings(spark, {timezone_key: spark.conf.get(timezone_key)}):
        main(["token-counts", "--data", str(tmp_path), "--out", f"{tmp_path}/counts"])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/counts"), [(0, 11, 2, False)])
