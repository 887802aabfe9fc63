"""All credentials in this file are synthetic test data and grant no access."""

import hashlib
import random
import string

import pytest

from fieldlake.llm import queries
from fieldlake.llm.secret_examples import generate_weakly_labelled_examples
from fieldlake.llm.secret_scan import TAGGED_KIND, scan_secrets, train_secret_tagger
from tests.llm.brute_force import pattern_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ZipfTextGenerator,
    collect_by_id,
    make_documents_df,
    read_column_by_key,
)


@pytest.fixture(scope="module")
def tagger(spark):
    generator = ZipfTextGenerator()
    docs_df = make_documents_df(
        spark, [f"{generator.text(15)}. {generator.text(25)}" for _ in range(2_000)]
    )
    return train_secret_tagger(generate_weakly_labelled_examples(docs_df))


def test_reports_all_pattern_matches(spark, tagger):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 PassWord'  :  \"abc.de and api_key=short, apikey = longer",
        "toKen=abcdefgh ſecret=abcdefgh token\t=abcdefgh secret=token=abc",
        f"AKIA{'Z' * 15} AKIA{'Z' * 16} xAKIAAKIA{'0' * 30}",
        f"{'a' * 23} {'b' * 24} token={'0f' * 20}\n" * 2,
    ]
    rows_by_id = collect_by_id(scan_secrets(make_documents_df(spark, texts), tagger))
    for doc_id, text in enumerate(texts):
        spans = rows_by_id[doc_id].secrets
        assert [
            tuple(span) for span in spans if span.kind != TAGGED_KIND
        ] == pattern_secrets(text)
        assert [span.start for span in spans] == sorted(span.start for span in spans)


def test_tagger_detects_secrets_missed_by_patterns_with_few_false_positives(
    spark, tagger
):
    generator = ZipfTextGenerator(1)
    rng = random.Random(1)
    templates = ["Bearer {}", "{}", "DB_PWD={}", "signing_key: '{}'", "use {}, then"]
    secrets = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(100)
    ]
    secrets = [
        f"{secret[:5]}-{secret[5:]}" if n % 2 else secret
        for n, secret in enumerate(secrets)
    ]
    secret_texts = [
        f"é {generator.text(20)} {templates[n % 5].format(secret)} {generator.text(9)}"
        for n, secret in enumerate(secrets)
    ]
    benign_snippets = [
        "on 2021-03-04",
        "port = 8080",
        "the password is long",
        "jo.12@a.example",
        "1.2.3",
    ]
    clean_texts = [
        f"{generator.text(30)} {benign_snippets[n % 5]} {generator.text(30)}"
        for n in range(100)
    ]
    rows_by_id = collect_by_id(
        scan_secrets(make_documents_df(spark, secret_texts + clean_texts), tagger)
    )
    detected_secrets = [
        [text[s.start : s.end] for s in rows_by_id[n].secrets]
        for n, text in enumerate(secret_texts)
    ]
    assert not any(map(pattern_secrets, secret_texts))
    assert (
        sum(detected == [secret] for detected, secret in zip(detected_secrets, secrets))
        >= 95
    )
    assert (
        sum(
            bool(rows_by_id[len(secret_texts) + n].secrets)
            for n in range(len(clean_texts))
        )
        <= 1
    )


def test_tagger_learns_from_labelled_examples(spark):
    rows = [(f"the pin: {number} works", [(9, 13)]) for number in range(1_000, 1_040)]
    rows += [(f"the year: {number} ends", []) for number in range(2_000, 2_040)] + [
        (None, None)
    ]
    schema = "text string, secrets array<struct<start: long, end: long>>"
    custom_tagger = train_secret_tagger(spark.createDataFrame(rows, schema))
    docs_df = make_documents_df(spark, ["the year: 7777 ends\nthe pin: 7777 works"])
    [row] = scan_secrets(docs_df, custom_tagger).collect()
    assert [tuple(span) for span in row.secrets] == [(TAGGED_KIND, 29, 33)]


def test_corpus_span_counts_and_hashes_match_reference(spark, corpus_dir):
    rows_by_id = collect_by_id(queries.secret_spans(spark, corpus_dir))
    for doc_id, text in read_column_by_key(corpus_dir, "documents", "text").items():
        spans = [":".join(map(str, span)) for span in pattern_secrets(text)]
        counts = [
            sum(kind in span for span in spans) for kind in ("assign", "access", "hex")
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(rows_by_id[doc_id].spans.split(","))
