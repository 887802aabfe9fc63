"""Test the visit queries against hand-computed results."""

import pytest

from fieldlake.plans.registry import QUERIES
from tests.support.compare import assert_rows_equal
from tests.support.rows import parse_timestamp, day, table, write_tables

NINE, TEN, ELEVEN, NOON = (
    parse_timestamp(f"09-01 {hour:02}:00") for hour in range(9, 13)
)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("visits"),
        form_safety=table(
            "instance_key hhid wid visit todays_date start_time end_time",
            ("v1", "h1", "W1", "V1", day("09-01"), NINE, ELEVEN),
            ("v2", "h1", "W1", "V1", day("09-03"), TEN, NOON),
            (
                "v3",
                "h2",
                "W1",
                "V2",
                day("10-01"),
                NOON,
                parse_timestamp("09-01 13:00"),
            ),
            ("v4", "h3", "W2", "V2"),
        ),
        safety_repeat_individual=table(
            "parent_key repeat_no extid safety_status",
            ("v1", 1, "a", "in"),
            ("v1", 1, "a", "in"),
            ("v1", 2, "b", "in"),
            ("v3", 1, "a", "in"),
            ("v3", 2, "a", "out"),
            ("v4", 1, "c"),
            ("lost", 1, None),
        ),
        metadata_safety=table(
            "extid starting_safety_status", ("a", "in"), ("b", "in"), ("b", "out")
        ),
    )


EXPECTED = {
    "registered_extids": [("a",), ("b",), ("b",)],
    "household_members": [("h1", 2), ("h2", 1), ("h3", 1)],
    "household_sizes": [(2, 1), (1, 2)],
    "status_lookup": [*[("a", "in")] * 4, ("b", "in"), ("b", "out")],
    "household_linkage": [("h1", "h1", 2, 2), ("h2", "h1", 2, 2), ("h3", "h3", 1, 1)],
    "participant_visit_history": [
        ("a", 2, 2, day("09-01"), day("10-01"), 30, "out"),
        ("b", 1, 1, day("09-01"), day("09-01"), None, "in"),
    ],
    "visit_coverage": [
        ("in", "V1", 2, 2, 1, 1.0),
        ("in", "V2", 2, 1, 1, 0.5),
        *[("in", f"V{visit_number}", 2, 0, 0, 0.0) for visit_number in range(3, 8)],
    ],
    "duplicate_visits": [("v2", "h1", "V1", 2, "v1", 2, True)],
    "repeat_integrity_check": [
        ("lost", 1, "no_parent", None),
        ("lost", 1, "extid_missing", None),
        ("v4", 1, "not_registered", "c"),
        ("v3", 2, "listed_twice", "a"),
        ("v2", None, "no_individuals", None),
    ],
    "overlapping_visits": [
        ("v1", "W1", "h1", NINE, ELEVEN, 1),
        ("v2", "W1", "h1", TEN, NOON, 1),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    assert_rows_equal(QUERIES[name](spark, tables), EXPECTED[name])
