"""Test the consent queries against hand-computed results for three nightly snapshots."""

import pytest

from fieldlake.plans.registry import QUERIES
from tests.support.compare import assert_rows_equal
from tests.support.rows import day, table, write_tables

ONE = day("11-03")
TWO = day("11-05")
THREE = day("11-06")
UNVERIFIED = "Safety ICF Unverified"
MISSING = "Safety ICF Missing"
SOURCE = "Safety ICF"
LATE = "Safety ICF Unverified >20days"
OVERDUE = "Safety ICF Missing (Unverified >30 days)"
EMPTY_METRICS = [
    "Safety ICF Unresolved",
    "Efficacy ICF Unresolved",
    "Efficacy ICF Unverified",
    "Efficacy ICF Missing (Lost-Not Found)",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("consent"),
        icf_hist=table(
            "run_date extid safety_date safety_icf_status",
            ("2023-11-03", "a", "2023-10-04"),
            ("2023-11-03", "a", "2023-10-04"),
            ("2023-11-03", "b", "2023-11-03"),
            ("2023-11-05", "b", "2023-11-03", "Verified"),
            ("2023-11-05", "b", "NA", "Archived"),
            ("2023-11-05", "c", "2023-11-03"),
            ("2023-11-06", "a", "2023-10-04"),
            ("2023-11-06", "b", "2023-11-03", "Verified"),
            ("2023-11-06", "c", "2023-11-03", "Lost-Not Found"),
            ("2023-11-06", None),
        ),
        form_safety=table(
            "instance_key todays_date hhid wid",
            ("v1", TWO, "h1", "W1"),
            ("v2", day("11-07"), "h2", "W2"),
        ),
        safety_repeat_individual=table(
            "parent_key repeat_no extid", ("v1", 1, "a"), ("v1", 2, "c"), ("v2", 1, "c")
        ),
        metadata_safety=table("extid", ("a",), ("a",), (None,)),
    )


EXPECTED_METRICS = [
    *[(ONE, UNVERIFIED, LATE, SOURCE, "a", 30)] * 2,
    (ONE, UNVERIFIED, None, SOURCE, "b", 0),
    (TWO, UNVERIFIED, None, SOURCE, "c", 2),
    (THREE, UNVERIFIED, OVERDUE, SOURCE, "a", 33),
    (THREE, MISSING, None, SOURCE, "c", 3),
]

EXPECTED = {
    "icf_monitoring": EXPECTED_METRICS,
    "icf_monitoring_export": EXPECTED_METRICS,
    "icf_aging_summary": [
        (ONE, UNVERIFIED, LATE, 2, 1, 30.0, 30),
        (ONE, UNVERIFIED, None, 1, 1, 0.0, 0),
        (TWO, UNVERIFIED, None, 1, 1, 2.0, 2),
        (THREE, UNVERIFIED, OVERDUE, 1, 1, 33.0, 33),
        (THREE, MISSING, None, 1, 1, 3.0, 3),
    ],
    "approx_icf_age_quantiles": [
        (ONE, UNVERIFIED, 3, 30, 30, 30),
        (TWO, UNVERIFIED, 1, 2, 2, 2),
        (THREE, UNVERIFIED, 1, 33, 33, 33),
        (THREE, MISSING, 1, 3, 3, 3),
    ],
    "icf_backlog_flow": [
        *[
            (run_date, metric, 0, 0, 0)
            for run_date in (ONE, TWO, THREE)
            for metric in EMPTY_METRICS
        ],
        *[
            (ONE, UNVERIFIED, 2, 2, 0),
            (TWO, UNVERIFIED, 1, 1, 2),
            (THREE, UNVERIFIED, 1, 1, 1),
        ],
        *[(ONE, MISSING, 0, 0, 0), (TWO, MISSING, 0, 0, 0), (THREE, MISSING, 1, 1, 0)],
    ],
    "icf_followup_list": [
        ("a", UNVERIFIED, 33, TWO, "h1", "W1"),
        ("c", MISSING, 3, TWO, "h1", "W1"),
    ],
    "history_lookup": [
        *[(TWO, extid, None, None) for extid in "bbc"],
        *[(THREE, extid, None, None) for extid in (*"abc", None)],
    ],
    "icf_snapshot_audit": [
        (ONE, 3, 1, 0, 0, 0),
        (day("11-04"), 0, 0, 0, 0, 0),
        (TWO, 3, 0, 0, 1, 1),
        (THREE, 4, 0, 1, 0, 0),
    ],
    "icf_status_periods": [
        ("a", ONE, None, None, None, 2),
        ("b", ONE, TWO, None, None, 1),
        ("b", TWO, None, "Verified", None, 2),
        ("c", TWO, THREE, None, None, 1),
        ("c", THREE, None, "Lost-Not Found", None, 1),
    ],
    "icf_change_feed": [
        (TWO, "a", "removed", None),
        (TWO, "b", "changed", "safety_icf_status"),
        (TWO, "c", "added", None),
        (THREE, "a", "added", None),
        (THREE, "c", "changed", "safety_icf_status"),
    ],
    "icf_status_at_visit": [
        ("v1", 1, "a", TWO, ONE, None),
        ("v1", 2, "c", TWO, None, None),
        ("v2", 1, "c", day("11-07"), THREE, "Lost-Not Found"),
    ],
    "icf_verification_curve": [
        (day("10-30"), 2, 1, 2, 0.5),
        (day("10-30"), 3, 1, 1, 0.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    assert_rows_equal(QUERIES[name](spark, tables), EXPECTED[name])


def test_standard_exports_include_register_and_metrics(spark, tables):
    exports_df = QUERIES["standard_exports"](spark, tables)
    assert_rows_equal(
        exports_df.select("entry_no", "row_count", "distinct_extids"),
        [(1, 3, 1), (2, 6, 3)],
    )
