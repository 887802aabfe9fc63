import itertools

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlake.llm.arrays import SpanHasher, splitmix64, slices_by_weight
from fieldlake.llm.corpus import sample_by_hash, deduplicate_by_id, sum_over_texts
from fieldlake.llm.crf import log_likelihood_gradient
from fieldlake.llm.occurrences import (
    find_earlier_matches,
    find_later_occurrences,
    build_occurrences,
    find_shared_occurrences,
)
from fieldlake.llm.texts import TextBuffer
from fieldlake.llm.viterbi import viterbi_decode
from tests.llm.brute_force import words_of
from tests.llm.support import make_documents_df
from tests.support.compare import assert_rows_equal


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.none() | st.text() | st.text("ab \n\té漢😀—")))
def test_tokenization_and_offsets_match_python_strings(values):
    text_buffer = TextBuffer(pa.array(["sliced away", *values], pa.string())[1:])

    def find_letter_runs(text):
        return [
            "".join(run)
            for is_alpha, run in itertools.groupby(text or "", str.isalpha)
            if is_alpha
        ]

    for spans, tokenize in (
        (text_buffer.words(), words_of),
        (text_buffer.runs_of(str.isalpha), find_letter_runs),
    ):
        rows = spans.rows()
        starts, ends = text_buffer.character_offsets(
            rows, np.stack([spans.starts, spans.ends])
        )
        tokens = [values[row][start:end] for row, start, end in zip(rows, starts, ends)]
        assert tokens == [word for value in values for word in tokenize(value)]
        hashes = spans.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_span_hashes_are_equal_iff_spans_are_equal():
    symbols = np.random.default_rng(0).integers(0, 2, 80)
    starts, ends = np.triu_indices(len(symbols) + 1)
    hashes = SpanHasher(splitmix64(symbols))(starts, ends).tolist()
    spans = [tuple(symbols[start:end]) for start, end in zip(starts, ends)]
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


def test_batching_by_weight_preserves_all_elements():
    weights = np.array([3, 3, 3, 50, 1, 6, 1])
    batches = [
        weights[batch_slice].tolist() for batch_slice in slices_by_weight(weights, 7)
    ]
    assert batches == [[3, 3], [3], [50], [1, 6], [1]]


@pytest.mark.parametrize("penalty", [0, 8, 100_000])
def test_batched_viterbi_matches_per_sequence_decoding(penalty):
    rng = np.random.default_rng(penalty)
    bounds = np.cumsum([0, 0, 1, 63, 64, 700, 0, 2, 130, 0])
    emissions = rng.integers(-5, 5, (bounds[-1], 3), dtype=np.int32)
    transitions = (rng.integers(-3, 3, (3, 3)) - penalty * (1 - np.eye(3))).astype(
        np.int32
    )
    expected = []
    for start, end in itertools.pairwise(np.unique(bounds)):
        scores, backpointers = emissions[start], []
        for emission in emissions[start + 1 : end]:
            candidate_scores = scores[:, None] + transitions
            backpointers.append(candidate_scores.argmax(axis=0))
            scores = candidate_scores.max(axis=0) + emission
        path = [scores.argmax()]
        for prev_states in reversed(backpointers):
            path.append(prev_states[path[-1]])
        expected += reversed(path)
    assert viterbi_decode(emissions, transitions, bounds).tolist() == expected


def test_crf_gradient_matches_brute_force_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    features = rng.integers(0, 5, (2, 7))
    tags = rng.integers(0, 3, 7)
    bounds = [0, 4, 5, 7]

    def compute_log_likelihood() -> float:
        def score_path(path, start):
            emission_score = weights[features[:, start : start + len(path)], path].sum()
            return emission_score + sum(
                transitions[pair] for pair in itertools.pairwise(path)
            )

        total = 0
        for start, end in itertools.pairwise(bounds):
            paths = itertools.product(range(3), repeat=end - start)
            total += score_path(tags[start:end], start)
            total -= np.logaddexp.reduce([score_path(path, start) for path in paths])
        return total

    gradients = log_likelihood_gradient(
        weights, transitions, features, tags, np.array(bounds)
    )
    baseline = compute_log_likelihood()
    for params, gradient in zip((weights, transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_occurrence_matching_handles_skew_and_partial_key_collisions(spark):
    rng = np.random.default_rng(0)
    locations = [
        (doc_id - 50, position) for doc_id in range(200) for position in range(6)
    ]
    keys = [
        (7, 7) if rng.random() < 0.4 else tuple(rng.integers(0, 30, 2))
        for _ in locations
    ]
    columns = ["doc_id", "position", "high", "low"]
    df = spark.createDataFrame(
        pa.table(list(np.hstack([locations, keys]).T), columns)
    ).repartition(4)

    def extract_occurrences(batches):
        return (
            build_occurrences(*[batch[name].to_numpy() for name in columns])
            for batch in batches
        )

    def collect_locations(result_df) -> set:
        return {
            (row.doc_id, position)
            for row in result_df.collect()
            for position in row.positions
        }

    key_by_location = dict(zip(locations, keys))
    expected_later = {
        location
        for location, key in key_by_location.items()
        if locations[keys.index(key)] != location
    }
    expected_shared = {
        location for location, key in key_by_location.items() if keys.count(key) > 1
    }
    assert (
        collect_locations(find_later_occurrences(df, extract_occurrences, 5))
        == expected_later
    )
    assert (
        collect_locations(find_shared_occurrences(df, extract_occurrences, 5))
        == expected_shared
    )
    pairs = find_earlier_matches(df, extract_occurrences, 5).collect()
    assert sorted(pair[:2] for pair in pairs) == sorted(expected_later)
    assert all(
        pair[2:] < pair[:2] and key_by_location[pair[2:]] == key_by_location[pair[:2]]
        for pair in pairs
    )


def test_sum_over_texts_covers_all_rows_and_slices(spark):
    def accumulate(acc, batch):
        np.add.at(
            acc,
            (batch["doc_id"].to_numpy() % 2, batch["doc_id"].to_numpy() // 4 * 99),
            1,
        )

    total = sum_over_texts(
        make_documents_df(spark, ["a"] * 400), accumulate, (2, 10_000)
    )
    assert total.sum() == 400 and (total[:, :9_900:99] == 2).all()


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000)
    first, second = (
        sample_by_hash(df.repartition(n), 100, "id").collect() for n in (1, 7)
    )
    assert first == second and len(first) == 100


def test_deduplicates_rows_by_non_null_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", None),
        (1, None, "y"),
        *[(2, "c", "z"), (None, "d", "z")] * 2,
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, row string")
    assert_rows_equal(
        deduplicate_by_id(docs_df),
        [(1, "b", None), (2, "c", "z"), *[(None, "d", "z")] * 2],
    )
