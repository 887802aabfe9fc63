"""Test the submission queries against hand-computed results for three submissions."""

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

LANDING_TIMES = [
    parse_timestamp(f"11-{day_of_month} 21:00") for day_of_month in (26, 27, 28, 29, 30)
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    individual_answers = answers(age_years="007", weight_kg="12,5", safety_status="in")
    individual = {"extid": "p", "answers": individual_answers}
    original_fields = {"answers": answers(visit="V1"), "individuals": [individual]}
    edited_fields = {
        "answers": answers(visit="V2"),
        "updated_at": parse_timestamp("11-27 08:00"),
        "store_name": "old",
    }
    lab_fields = {"form_id": "lab", "hhid": "h2", "wid": None}
    return write_tables(
        tmp_path_factory.mktemp("submissions"),
        submissions=[
            make_submission(
                1, "a", landed_at=LANDING_TIMES[0], store_name="old", **original_fields
            ),
            make_submission(2, "a", landed_at=LANDING_TIMES[1], **edited_fields),
            make_submission(3, "a", landed_at=LANDING_TIMES[2], **edited_fields),
            make_submission(4, "a", landed_at=LANDING_TIMES[3], **original_fields),
            make_submission(
                5,
                "b",
                landed_at=LANDING_TIMES[0],
                todays_date="2023-11-13",
                store_name="old",
            ),
            make_submission(
                6,
                "c",
                landed_at=LANDING_TIMES[4],
                todays_date="2023-11-21",
                **lab_fields,
            ),
        ],
        form_safety=table(
            "instance_key hhid start_time", ("a", "old", LANDING_TIMES[0]), ("z", "h9")
        ),
        safety_repeat_individual=table(
            "parent_key repeat_no extid",
            ("a", 1, "x"),
            ("a", 2, "y"),
            ("b", 1, "y"),
            ("z", 0, "z"),
        ),
        ext_workers=table("wid team", (" w1", "South"), ("W1", "North")),
    )


EXPECTED = {
    "submission_version_history": [
        ("a", 1, 1, "safety", LANDING_TIMES[0], LANDING_TIMES[1], 1),
        ("a", 2, 2, "safety", LANDING_TIMES[1], LANDING_TIMES[3], 2),
        ("a", 3, 4, "safety", LANDING_TIMES[3], None, 1),
        ("b", 1, 5, "safety", LANDING_TIMES[0], None, 1),
        ("c", 1, 6, "lab", LANDING_TIMES[4], None, 1),
    ],
    "reconcile_by_id": [
        ("a", "both", 4, "safety", None, "2023-11-20", "h1", "W1", 1, True),
        ("b", "old_only", 5, "safety", None, "2023-11-13", "h1", "W1", 0, False),
        ("c", "new_only", 6, "lab", None, "2023-11-21", "h2", None, 0, False),
    ],
    "store_answer_conflicts": [("a", "visit", "safety", "V2", "V1", "old")],
    "submission_backup_restore": [
        (day("11-28"), "safety", 2, 1, 0, 5, 2),
        (day("11-29"), "safety", 2, 1, 1, 5, 1),
        (day("11-30"), "safety", 2, 1, 1, 5, 0),
        (day("11-30"), "lab", 1, 0, 0, 6, 1),
    ],
    "submission_validation": [
        ("a", "safety", True, ""),
        ("b", "safety", True, ""),
        ("c", "lab", False, "date_future,worker_unknown"),
    ],
    "split_repeats": [
        ("a", 1, "a/individual[1]", "safety_repeat_individual", "p", 7, None, "in")
    ],
    "safety_form_upsert": [
        ("a", "updated", "h1", "W1", day("11-20"), "V1", LANDING_TIMES[0]),
        ("b", "inserted", "h1", "W1", day("11-13"), None, None),
        ("z", "kept", "h9", None, None, None, None),
    ],
    "safety_repeat_merge": [
        ("a", 1, "p", "in", "submission"),
        ("z", 0, "z", None, "loaded"),
    ],
    "submission_delay": [
        ("safety", day("11-20"), 2, 0, 7, 1, 0),
        ("lab", day("11-20"), 1, -1, -1, 0, 1),
    ],
    "team_activity_rollup": [
        ("worker", "North", "W1", 2, 1, 1),
        ("worker", "(none)", "(none)", 1, 1, 1),
        ("team", "North", None, 2, 1, 1),
        ("team", "(none)", None, 1, 1, 1),
        ("all", None, None, 3, 2, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    assert_rows_equal(QUERIES[name](spark, tables), EXPECTED[name])


def test_recent_submission_count_uses_seven_day_window(spark, tables):
    rows = QUERIES["form_submissions_history"](spark, tables).collect()
    counts = {row[:2]: row[2:] for row in rows}
    actual = [
        counts["safety", day(f"11-{day_of_month}")]
        for day_of_month in (12, 13, 19, 20, 27)
    ]
    assert actual == [(0, 0, 0), (1, 1, 1), (0, 1, 1), (1, 1, 2), (0, 0, 2)]
    assert len(counts) == 2 * 109


def test_extraction_profiles_output_columns(spark, tables):
    assert_rows_equal(
        QUERIES["form_extraction"](spark, tables)
        .filter("dataset = 'safety'")
        .drop("dataset"),
        [
            ("key", 1, 2, 2, 2),
            ("todays_date", 2, 2, 2, 20),
            ("hhid", 3, 2, 2, 4),
            ("wid", 4, 2, 2, 4),
            ("visit", 5, 2, 1, 2),
        ],
    )
