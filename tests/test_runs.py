"""Test the job run queries against manually computed results."""

from datetime import timedelta

import pytest

from fieldlake.plans.registry import QUERIES
from fieldlake.plans.runs import history, reliability
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    parse_timestamp,
    create_df,
    make_status_event,
    write_tables,
)

REPORTING_ARN = "arn:s1:stateMachine:Reporting"


def make_execution_arn(run_id: str) -> str:
    return f"arn:s1:execution:{run_id}"


def make_run_events(run_id: str, start: str, *events: str | dict) -> list[dict]:
    """Build a run's events, one minute apart. '>Name' is a TaskStateEntered event for Name."""
    rows = []
    for seq, event in enumerate(events, 1):
        if isinstance(event, str):
            entered_event = {
                "event_type": "TaskStateEntered",
                "state_entered": {"state_name": event[1:]},
            }
            event = entered_event if event[0] == ">" else {"event_type": event}
        event_time = parse_timestamp(start) + timedelta(minutes=seq - 1)
        rows.append(
            {
                "execution_arn": make_execution_arn(run_id),
                "seq": seq,
                "ts": event_time,
                **event,
            }
        )
    return rows


def make_failure_event(cause: str) -> dict:
    return {"event_type": "TaskFailed", "error_name": "Crash", "cause": cause}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    # The second cause is intentionally truncated JSON.
    valid_cause = '{"reason": "memory", "container": {"exit_code": 137}}'
    truncated_cause = '{"reason": "mem'
    retry_events = [
        ">Pull",
        "TaskStarted",
        make_failure_event(valid_cause),
        "TaskStarted",
        "Wait",
        "TaskSucceeded",
    ]
    failure_events = [
        "TaskSucceeded",
        ">Render",
        make_failure_event(truncated_cause),
        ">Cleanup",
        "ExecutionFailed",
    ]
    start_event = "ExecutionStarted"
    events = [
        *make_run_events(
            "FormBatch:a",
            "11-01 09:00",
            start_event,
            *retry_events,
            "ExecutionSucceeded",
        ),
        *make_run_events("Reporting:b", "11-01 09:05", start_event, *failure_events),
        *make_run_events(
            "Analysis:c", "11-01 21:07", start_event, "TaskFailed", "ExecutionFailed"
        ),
        *make_run_events("Metadata:d", "11-01 21:08", start_event),
        *make_run_events("FormBackup:e", "11-01 22:00", "ExecutionAborted"),
    ]
    status_events = [
        make_status_event("1", "11-01 09:10", "FAILED", "b"),
        make_status_event("2", "11-01 10:10", "SUCCEEDED", "x"),
        make_status_event("3", "11-02 09:00", "FAILED", "y"),
    ]
    data_dir = tmp_path_factory.mktemp("runs")
    return write_tables(
        data_dir, execution_history=events * 2, status_events=status_events * 2
    )


EXPECTED = {
    "step_status": [
        (make_execution_arn("FormBatch:a"), 4, 1, "Pull", "Failed", False),
        (make_execution_arn("FormBatch:a"), 7, 2, "Pull", "Succeeded", False),
        (make_execution_arn("Reporting:b"), 2, 1, "", "Succeeded", False),
        (make_execution_arn("Reporting:b"), 4, 2, "Render", "Failed", False),
        (make_execution_arn("Analysis:c"), 2, 1, "", "Failed", False),
    ],
    "execution_summary": [
        (
            make_execution_arn(f"{machine}:{run}"),
            machine,
            *[time and parse_timestamp(f"11-01 {time}") for time in times],
            *rest,
        )
        for machine, run, times, *rest in [
            (
                "FormBatch",
                "a",
                ("09:00", "09:07"),
                "Succeeded",
                420_000_000,
                8,
                1,
                1,
                "Pull",
            ),
            (
                "Reporting",
                "b",
                ("09:05", "09:10"),
                "Failed",
                300_000_000,
                6,
                1,
                1,
                "Render",
            ),
            ("Analysis", "c", ("21:07", "21:09"), "Failed", 120_000_000, 3, 0, 1, ""),
            ("Metadata", "d", ("21:08", None), "Unfinished", None, 1, 0, 0, None),
            ("FormBackup", "e", (None, "22:00"), "Aborted", None, 1, 0, 0, None),
        ]
    ],
    "step_attempt_stats": [
        ("FormBatch", "Pull", 1, 2, 1, 1, 90.0, 120.0),
        ("Reporting", "", 1, 1, 0, 0, None, None),
        ("Reporting", "Render", 1, 1, 1, 0, None, None),
        ("Analysis", "", 1, 1, 1, 0, None, None),
    ],
    "failure_alerts": [
        (
            "1",
            parse_timestamp("11-01 09:10"),
            "FAILED",
            REPORTING_ARN,
            make_execution_arn("Reporting:b"),
        ),
        (
            "3",
            parse_timestamp("11-02 09:00"),
            "FAILED",
            REPORTING_ARN,
            make_execution_arn("Reporting:y"),
        ),
    ],
    "failure_report": [
        (
            *(
                "1",
                make_execution_arn("Reporting:b"),
                "Reporting",
                "01-11-2023 09:05:00",
                "01-11-2023 09:10:00",
            ),
            "*Step:*  - *Status:* Succeeded :white_check_mark:\n"
            "*Step:* Render - *Status:* Failed :x:",
        ),
        ("3", make_execution_arn("Reporting:y"), "Reporting", "", "", ""),
    ],
    "failure_causes": [
        (
            "FormBatch",
            "Crash",
            "json",
            "memory",
            137,
            1,
            1,
            parse_timestamp("11-01 09:03"),
        ),
        (
            "Reporting",
            "Crash",
            "unreadable",
            None,
            None,
            1,
            1,
            parse_timestamp("11-01 09:08"),
        ),
        ("Analysis", None, "missing", None, None, 1, 1, parse_timestamp("11-01 21:08")),
    ],
    "unalerted_failures": [
        (
            make_execution_arn(f"{machine}:{run}"),
            machine,
            f"Execution{status}",
            parse_timestamp(f"11-01 {time}"),
            reason,
        )
        for machine, run, status, time, reason in [
            ("Analysis", "c", "Failed", "21:09", "machine_not_watched"),
            ("FormBackup", "e", "Aborted", "22:00", "status_not_watched"),
        ]
    ],
    "machine_outages": [
        (
            REPORTING_ARN,
            make_execution_arn("Reporting:b"),
            parse_timestamp("11-01 09:10"),
            1,
            parse_timestamp("11-01 10:10"),
            3_600,
        ),
        (
            REPORTING_ARN,
            make_execution_arn("Reporting:y"),
            parse_timestamp("11-02 09:00"),
            1,
            None,
            None,
        ),
    ],
    "run_input_freshness": [
        (
            make_execution_arn("Reporting:b"),
            "s1",
            "Reporting",
            parse_timestamp("11-01 09:05"),
            None,
            True,
            1,
        ),
        (
            make_execution_arn("Analysis:c"),
            "s1",
            "Analysis",
            parse_timestamp("11-01 21:07"),
            parse_timestamp("11-01 09:07"),
            False,
            0,
        ),
        (
            make_execution_arn("Metadata:d"),
            "s1",
            "Metadata",
            parse_timestamp("11-01 21:08"),
            parse_timestamp("11-01 09:07"),
            True,
            None,
        ),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tables, name):
    assert_rows_equal(QUERIES[name](spark, tables), EXPECTED[name])


def test_step_results_are_truncated_after_300_events(spark):
    events_at_limit = [">Loop", *["Wait"] * 298, "TaskSucceeded"]
    events = make_run_events("Metadata:whole", "11-01 00:00", *events_at_limit) * 2
    events += make_run_events(
        "Metadata:cut", "11-01 00:00", *events_at_limit, "TaskFailed"
    )
    assert_rows_equal(
        history.get_step_results(create_df(spark, "execution_history", events)),
        [
            (make_execution_arn("Metadata:whole"), 300, 1, "Loop", "Succeeded", False),
            (make_execution_arn("Metadata:cut"), 300, 1, "Loop", "Succeeded", True),
        ],
    )


def test_schedule_gaps_include_never_started_machines_and_scheduler_outages(spark):
    start_events = [
        event
        for start in ("10-20 21:00", "11-01 21:00", "11-03 21:00", "11-20 21:00")
        for event in make_run_events(f"Metadata:{start[:5]}", start, "ExecutionStarted")
    ]
    events_df = create_df(spark, "execution_history", start_events)
    nightly_machines = ("FormBackup", "AnomalySheets", "Analysis", "DailyUpdates")
    assert_rows_equal(
        reliability.find_schedule_gaps(
            events_df,
            now=parse_timestamp("11-07 10:00"),
            since=parse_timestamp("11-01 00:00"),
        ),
        [
            (
                "s1",
                "Metadata",
                parse_timestamp("11-01 21:00"),
                parse_timestamp("11-03 21:00"),
                1,
            ),
            ("s1", "Metadata", parse_timestamp("11-03 21:00"), None, 3),
            *[("s1", machine, None, None, 5) for machine in nightly_machines],
            *[
                ("s1", machine, None, None, 12)
                for machine in ("FormBatch", "Reporting")
            ],
        ],
    )
