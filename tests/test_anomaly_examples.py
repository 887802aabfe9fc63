"""Test the anomaly queries against hand-computed results for four sample anomalies."""

import pytest

from fieldlake.plans.registry import QUERIES
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    answers,
    parse_timestamp,
    day,
    make_submission,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("anomalies"),
        anomalies_detection=table(
            "resolution_id form_id anomalies_id anomalies_reports_to_wid instance_key detected_at",
            ("r1", "safety", "age", "W1", "v1", parse_timestamp("11-05 23:00")),
            ("r1", "safety", "age", "W1", "v1", parse_timestamp("11-06 00:00")),
            ("r2", "safety", "weight", "W1", "v1", parse_timestamp("11-06 10:00")),
            ("r3", "safety", "weight", "W2", "v2", parse_timestamp("11-07 10:00")),
            (
                "r4",
                "v0demography",
                "weight",
                "W2",
                "v3",
                parse_timestamp("11-07 10:00"),
            ),
        ),
        anomalies_resolution=table(
            "resolution_id form_id resolved_at",
            ("r1", "safety", parse_timestamp("11-01 00:00")),
            ("r2", "safety", parse_timestamp("11-07 10:30")),
            ("r4", "v0demography", parse_timestamp("11-07 11:30")),
        ),
        form_safety=table(
            "instance_key wid", ("v1", "W1"), ("v2", "W2"), ("v8", "W2"), ("v9", "W3")
        ),
        ext_workers=table(
            "wid supervisor_wid", ("W1", "w2 "), ("W2", "W3"), ("W3", "W2"), ("W4",)
        ),
        submissions=[
            make_submission(i, f"k{i}", answers=answers(nets=nets))
            for i, nets in enumerate(["5", "5.5", "1,5", ""])
        ],
        anomaly_rules=table(
            "anomalies_id form_id question rule_kind high",
            ("many", "safety", "nets", "range", 5.0),
            ("blank", "safety", "nets", "required"),
            ("idle", "unused", "nets", "required"),
        ),
    )


UNRESOLVED_ANOMALIES = [
    ("r3", "safety", "weight", "W2", "v2", parse_timestamp("11-07 10:00"), 1)
]

EXPECTED = {
    "anomalies_completion": [("safety", 3, 2, "40.0%")],
    "anomalies_burn_rate": [(3, 2, "40.0%")],
    "top_anomalies": [("weight", 3), ("age", 1)],
    "top_workers": [("W1", 2), ("W2", 2)],
    "open_anomalies": UNRESOLVED_ANOMALIES,
    "open_anomaly_sheets": UNRESOLVED_ANOMALIES,
    "anomaly_burn_down": [
        ("safety", day("11-05"), 1, 1, 0),
        ("safety", day("11-06"), 1, 0, 1),
        ("safety", day("11-07"), 1, 1, 1),
    ],
    "anomaly_resolution_time": [
        ("age", 1, 0, None, None, None),
        ("weight", 3, 2, 13.0, 1.5, 24.5),
    ],
    "weekly_top_anomalies": [
        (day("10-30"), 1, "age", 1, 0, None),
        (day("11-06"), 1, "weight", 3, 0, None),
        (day("11-06"), 2, "age", 1, 1, 1),
    ],
    "anomaly_cooccurrence": [("age", "weight", 1, 1, 3, 1.0)],
    "approx_frequent_anomalies": [
        ("W1", "age", 2),
        ("W1", "weight", 1),
        ("W2", "weight", 2),
    ],
    "worker_anomaly_scorecard": [
        ("W1", 1, 1, 2, 0, 1.0, 2.0),
        ("W2", 2, 1, 1, 1, 0.5, 1.0),
        ("W3", 1, 0, 0, 0, 0.0, 0.0),
    ],
    "supervisor_anomaly_rollup": [
        ("W1", 1, 2, 0),
        ("W2", 3, 4, 1),
        ("W3", 3, 4, 1),
        ("W4", 1, 0, 0),
    ],
    "rule_hit_rates": [
        ("many", "safety", "nets", "range", 4, 2, 0.5),
        ("blank", "safety", "nets", "required", 4, 1, 0.25),
        ("idle", "unused", "nets", "required", 0, 0, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    assert_rows_equal(QUERIES[name](spark, tables), EXPECTED[name])


def test_range_rule_flags_out_of_range_and_non_numeric_answers(spark, tables):
    assert_rows_equal(
        QUERIES["anomaly_detection"](spark, tables).select(
            "record_key", "anomalies_id", "answer"
        ),
        [("k1", "many", "5.5"), ("k2", "many", "1,5"), ("k3", "blank", "")],
    )
