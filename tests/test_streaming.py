"""Streaming tests with late and duplicate rows, replaying each batch after a simulated crash."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from fieldlake.streaming import alerts, anomalies, consent, runs, submissions
from fieldlake.streaming.runner import deduplicate_stream, read_stream, start_stream
from tests.support.compare import assert_rows_equal
from tests.support.rows import (
    answers,
    create_arrow_table,
    parse_timestamp,
    create_df,
    make_status_event,
    make_submission,
)

NOW = parse_timestamp("11-30 21:00")


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Write input rows and run a stream, then simulate a crash: drop the last commit and rerun."""

    def ingest_and_replay(start_query, **tables: list[dict]) -> None:
        for table, rows in tables.items():
            source_dir = tmp_path / table
            source_dir.mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(table, rows),
                source_dir / f"{len([*source_dir.iterdir()])}.parquet",
            )

        def run_query() -> None:
            streams = [
                read_stream(spark, f"{tmp_path}/{table}", table) for table in tables
            ]
            start_query(*streams, folder).awaitTermination()

        run_query()
        last_commit = max(tmp_path.glob("job/checkpoint/commits/[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        run_query()
        assert last_commit.exists()

    return ingest_and_replay


def test_stateful_micro_batches_use_adaptive_query_execution(
    spark, tmp_path, folder, capsys
):
    source_dir, output_keys = tmp_path / "inbox", []
    source_dir.mkdir()
    for file_index, keys in enumerate(["ab", "bc"]):
        rows = [make_submission(file_index, key) for key in keys]
        pq.write_table(
            create_arrow_table("submissions", rows),
            source_dir / f"{file_index}.parquet",
        )

    def process_batch(batch_df, batch_id: int) -> None:
        batch_df.agg({"instance_key": "max"}).explain()
        output_keys.extend(row.instance_key for row in batch_df.collect())

    stream_df = read_stream(spark, str(source_dir), "submissions", files_per_batch=1)
    start_stream(
        deduplicate_stream(stream_df.select("instance_key")), folder, process_batch
    ).awaitTermination()
    assert capsys.readouterr().out.count("AdaptiveSparkPlan") == 2
    assert sorted(output_keys) == ["a", "b", "c"]


def test_counts_include_rows_arriving_months_late(spark, deliver, folder):
    backdated_fields = {"submitted_at": parse_timestamp("08-14 20:59:59")}
    next_day_row = make_submission(2, "b", submitted_at=parse_timestamp("11-20 21:00"))
    deliver(
        submissions.keep_counts,
        submissions=[make_submission(1, "a", **backdated_fields), next_day_row],
    )
    deliver(
        submissions.keep_counts,
        submissions=[
            make_submission(n, "a", updated_at=NOW, **backdated_fields) for n in (3, 4)
        ],
    )
    assert_rows_equal(
        submissions.read_counts(spark, folder),
        [
            ("safety", date(2023, 8, 14), 3, 1, 1),
            ("safety", date(2023, 11, 21), 1, 1, 0),
        ],
    )


def test_late_version_does_not_overwrite_current_version(spark, deliver, folder):
    deliver(
        submissions.keep_latest,
        submissions=[make_submission(9, "a", answers=answers(q="new"))],
    )
    deliver(
        submissions.keep_latest,
        submissions=[make_submission(1, "a", landed_at=parse_timestamp("09-01 09:00"))],
    )
    assert_rows_equal(
        submissions.read_latest(spark, folder).select(
            "landing_id", "answers", "first_landed_at"
        ),
        [(9, [("q", "new")], parse_timestamp("09-01 09:00"))],
    )


def test_valid_version_clears_finding_and_late_version_does_not_reopen_it(
    spark, deliver, folder
):
    rule = {
        "anomalies_id": "x",
        "form_id": "safety",
        "question": "visit",
        "rule_kind": "required",
    }

    def start_query(submissions_df, folder):
        return anomalies.keep_findings(
            submissions_df, create_df(spark, "anomaly_rules", [rule]), folder
        )

    deliver(start_query, submissions=[make_submission(5, "a"), make_submission(6, "b")])
    deliver(
        start_query, submissions=[make_submission(7, "a", answers=answers(visit="V1"))]
    )
    deliver(start_query, submissions=[make_submission(1, "a")])
    assert_rows_equal(
        anomalies.read_findings(spark, folder),
        [("a", "a", "x", 1, 2, False), ("b", "b", "x", 6, 1, True)],
    )


def test_resolutions_match_detections_regardless_of_arrival_order(
    spark, deliver, folder
):
    def make_detection(resolution_id, detected_at):
        return {
            "resolution_id": resolution_id,
            "detected_at": parse_timestamp(detected_at),
        }

    deliver(
        anomalies.keep_matches,
        anomalies_detection=[
            make_detection("b", "10-01 09:00"),
            make_detection("c", "11-23 21:00"),
        ],
        anomalies_resolution=[
            {"resolution_id": "a", "resolved_at": parse_timestamp("10-08 09:00")}
        ],
    )
    deliver(
        anomalies.keep_matches,
        anomalies_detection=[
            make_detection("a", "10-01 09:00"),
            make_detection("a", "10-01 08:59"),
        ],
        anomalies_resolution=[
            {"resolution_id": "b", "resolved_at": parse_timestamp("10-01 09:00")}
        ],
    )
    assert_rows_equal(
        anomalies.read_matches(spark, folder, NOW),
        [
            (
                "a",
                parse_timestamp("10-01 09:00"),
                parse_timestamp("10-08 09:00"),
                "in_time",
            ),
            ("a", parse_timestamp("10-01 08:59"), None, "overdue"),
            (
                "b",
                parse_timestamp("10-01 09:00"),
                parse_timestamp("10-01 09:00"),
                "in_time",
            ),
            ("c", parse_timestamp("11-23 21:00"), None, "pending"),
        ],
    )


def test_overdue_notice_is_retained_after_consent_verification(spark, deliver, folder):
    def make_snapshot(run_date, status=None):
        return {"run_date": run_date, "extid": "p", "safety_date": "2023-10-01"} | {
            "safety_icf_status": status
        }

    deliver(
        consent.keep_overdue_notices,
        icf_hist=[make_snapshot("2023-11-05"), make_snapshot("2023-10-31")],
    )
    deliver(
        consent.keep_overdue_notices,
        icf_hist=[make_snapshot("2023-11-01"), make_snapshot("2023-11-09", "ok")],
    )
    assert_rows_equal(
        consent.read_overdue_notices(spark, folder),
        [("p", "Safety ICF", date(2023, 11, 1), date(2023, 11, 5), 35)],
    )


def test_late_start_event_does_not_reopen_finished_run(spark, deliver, folder):
    deliver(
        runs.keep_run_states,
        status_events=[make_status_event("1", "11-01 10:00", "FAILED", "a")],
    )
    start_times = {"a": "11-01 09:00", "b": "11-30 08:59", "c": "11-30 09:00"}
    late_events = [
        make_status_event(run_id, time, "RUNNING", run_id)
        for run_id, time in start_times.items()
    ]
    deliver(runs.keep_run_states, status_events=late_events)
    assert_rows_equal(
        runs.read_run_states(spark, folder, NOW).select(
            "run_status", "started_at", "stuck"
        ),
        [
            ("FAILED", parse_timestamp("11-01 09:00"), False),
            ("RUNNING", parse_timestamp("11-30 08:59"), True),
            ("RUNNING", parse_timestamp("11-30 09:00"), False),
        ],
    )


def test_run_is_counted_once_per_sliding_window(spark, deliver, folder):
    success_events = [
        make_status_event(run_id, "11-07 10:00", "SUCCEEDED", run_id) for run_id in "ab"
    ]
    deliver(runs.keep_failure_rates, status_events=success_events)
    failure_event = make_status_event("x", "11-08 00:00", "FAILED", "a")
    deliver(runs.keep_failure_rates, status_events=[failure_event])
    assert_rows_equal(
        runs.read_failure_rates(spark, folder).select(
            "span_start", "runs", "failure_rate"
        ),
        [(date(2023, 11, 1), 2, 0.0), (date(2023, 11, 8), 1, 1.0)]
        + [(date(2023, 11, day), 2, 0.5) for day in range(2, 8)],
    )


def test_late_failure_merges_adjacent_bursts(spark, deliver, folder):
    isolated_failures = [
        make_status_event(t, f"11-01 {t}", "FAILED", t)
        for t in ("10:00", "12:00", "13:00:01")
    ]
    deliver(runs.keep_bursts, status_events=isolated_failures)
    assert runs.read_bursts(spark, folder).count() == 3
    late_failure = make_status_event("x", "11-01 11:00", "FAILED", "x", "Analysis")
    deliver(runs.keep_bursts, status_events=[late_failure, isolated_failures[0]])
    assert_rows_equal(
        runs.read_bursts(spark, folder),
        [
            (
                "s1",
                parse_timestamp("11-01 10:00"),
                parse_timestamp("11-01 12:00"),
                3,
                2,
            ),
            (
                "s1",
                parse_timestamp("11-01 13:00:01"),
                parse_timestamp("11-01 13:00:01"),
                1,
                1,
            ),
        ],
    )


def test_alerts_are_forwarded_to_outbox_exactly_once_and_unchanged(
    spark, deliver, folder, tmp_path
):
    history_path = f"{tmp_path}/history"

    def start_query(events_df, folder):
        return alerts.queue_failure_reports(
            events_df, history_path, folder, watched=["Analysis"]
        )

    def read_messages(subdir: str) -> list[str]:
        part_files = tmp_path.glob(f"job/{subdir}/*/part-*")
        return sorted(
            line
            for part_file in part_files
            for line in part_file.read_text().splitlines()
        )

    create_df(spark, "execution_history", []).write.parquet(history_path)
    event_without_history = make_status_event(
        "1", "11-01 10:00", "FAILED", "a", "Analysis"
    )
    deliver(
        start_query,
        status_events=[
            event_without_history,
            make_status_event("2", "11-01 10:00", "FAILED", "x"),
        ],
    )
    alerts.forward_messages(spark, folder)

    step = {
        "execution_arn": "arn:s1:execution:Analysis:b",
        "seq": 1,
        "event_type": "TaskFailed",
    }
    step["state_entered"] = {"state_name": 'Say "hi"'}
    create_df(spark, "execution_history", [step]).write.parquet(history_path, "append")
    event_with_history = make_status_event(
        "3", "11-02 10:00", "FAILED", "b", "Analysis"
    )
    deliver(start_query, status_events=[event_without_history, event_with_history])
    alerts.forward_messages(spark, folder)
    alerts.forward_messages(spark, folder)

    assert read_messages("outbox") == read_messages("queue")
    for message in read_messages("outbox"):
        assert json.loads(message)["text"].startswith("*Analysis Failure Report*")
    assert_rows_equal(
        alerts.read_sent_reports(spark, folder).select("event_id", "step_lines"),
        [("1", ""), ("3", '*Step:* Say "hi" - *Status:* Failed :x:')],
    )


def test_each_alert_in_large_batch_joins_to_its_own_steps(
    spark, deliver, folder, tmp_path
):
    failure_events = [
        make_status_event(str(n), "11-01 10:00", "FAILED", str(n)) for n in range(400)
    ]
    steps = [
        {
            "execution_arn": f"arn:s1:execution:Reporting:{n}",
            "seq": 1,
            "event_type": "TaskFailed",
        }
        | {"state_entered": {"state_name": f"step {n}"}}
        for n in range(600)
    ]
    create_df(spark, "execution_history", steps * 2).write.parquet(
        f"{tmp_path}/history"
    )

    def start_query(events_df, folder):
        return alerts.queue_failure_reports(events_df, f"{tmp_path}/history", folder)

    deliver(start_query, status_events=failure_events)
    alerts.forward_messages(spark, folder)
    assert_rows_equal(
        alerts.read_sent_reports(spark, folder).select("event_id", "step_lines"),
        [(str(n), f"*Step:* step {n} - *Status:* Failed :x:") for n in range(400)],
    )
