"""Check that the nightly jobs avoid unnecessary shuffles and row explosion on attendance data."""

from functools import partial

import pytest

from fieldlake.plans.reports.analysis import analyse_study
from fieldlake.plans.submissions.loading import get_current_attendance
from fieldlake.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.rows import answers, day, make_submission, table, write_tables


@pytest.fixture
def load_table(spark, tmp_path):
    individuals = [
        {"extid": "p", "answers": answers(safety_status="in", age_years="7")}
    ] * 2
    data_dir = write_tables(
        tmp_path,
        submissions=[
            make_submission(
                1, "edited", answers=answers(visit="V2"), individuals=individuals
            )
        ],
        form_safety=table(
            "instance_key hhid wid todays_date visit",
            ("edited", "h9", "W9", day("11-01"), "V1"),
            ("loaded", "h2", "W2", day("11-02"), "V1"),
        ),
        safety_repeat_individual=table(
            "parent_key repeat_no extid",
            ("edited", 1, "gone"),
            *[("loaded", 1, "q")] * 2
        ),
    )
    return partial(read_table, spark, data_dir)


def test_attendance_avoids_self_join_on_submissions(load_table, capsys):
    attendance_df = get_current_attendance(load_table, load_table("submissions"))
    attendance_df.explain()
    assert capsys.readouterr().out.count("Inner") == 1
    assert_rows_equal(
        attendance_df,
        [
            ("edited", 1, 7, "in", "p", "h1", "W1", day("11-20"), "V2"),
            ("edited", 2, 7, "in", "p", "h1", "W1", day("11-20"), "V2"),
            ("loaded", 1, None, None, "q", "h2", "W2", day("11-02"), "V1"),
        ],
    )


def test_outcomes_are_aggregated_before_unpivoting(load_table, capsys):
    estimates_df = analyse_study(load_table("submissions"), load_table, day("11-30"))
    estimates_df.explain()
    plan = capsys.readouterr().out
    assert "explode(map(" not in plan and "answers" not in plan
    overall_df = estimates_df.filter(
        "stratum = 'all' AND outcome NOT LIKE 'adverse_events_%'"
    )
    assert_rows_equal(
        overall_df.select("outcome", "clusters", "cases", "exposure"),
        [
            ("retention", 1, 2, 2),
            ("refusal", 1, 0, 2),
            ("adverse_events", 2, 0, 3),
            ("left_out", 1, 0, 1),
        ],
    )
