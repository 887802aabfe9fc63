import json

import pytest

from fieldlake.errors import RunFailed
from fieldlake.plans.scheduled.attempts import read_attempts
from fieldlake.plans.scheduled.daily_updates import read_outbox, run_daily_updates
from fieldlake.plans.scheduled.extract_and_detect import run_extract_and_detect
from tests.support.compare import assert_rows_equal
from tests.support.form_files import read_csv_folder
from tests.support.rows import (
    answers,
    parse_timestamp,
    create_df,
    make_submission,
    write_bucket,
)


def read_attempt_outcomes(spark, root) -> list[tuple]:
    attempts_df = read_attempts(spark, f"{root}/attempts").orderBy("run", "attempt")
    return [(row.outcome, row.failed_task) for row in attempts_df.collect()]


def test_daily_updates_send_each_message_once_despite_task_failures(spark, tmp_path):
    now = parse_timestamp("11-30 21:00")
    output_dir = f"{tmp_path}/out"

    def run_job():
        input_paths = [
            f"{tmp_path}/{name}" for name in ("bucket", "detected.csv", "resolved.csv")
        ]
        run_daily_updates(spark, now, *input_paths, output_dir)

    (tmp_path / "resolved.csv").write_text("form_id,resolution_id\nsafety,9\n")
    (tmp_path / "detected.csv").write_text("form_id\nsafety\n")
    with pytest.raises(RunFailed, match="in forms"):
        run_job()
    assert read_outbox(spark, output_dir, now.date()).count() == 0

    today = "2023-11-30\n"
    forms = {"quiet": f"todays_date\n{today}", "busy": f"todays_date\n{today * 2}"}
    write_bucket(
        tmp_path, {f"s1/clean-form/{name}.csv": body for name, body in forms.items()}
    )
    with pytest.raises(RunFailed, match="in anomalies.*lacks the columns"):
        run_job()
    sent_files = set(tmp_path.glob("out/outbox/*/forms/part-*"))

    (tmp_path / "detected.csv").write_text(
        "anomalies_reports_to_wid,anomalies_id,form_id,resolution_id\nW7,too_heavy,safety,1\n"
    )
    run_job()
    run_job()
    assert set(tmp_path.glob("out/outbox/*/forms/part-*")) == sent_files
    outbox_df = read_outbox(spark, output_dir, now.date())
    metadata_df = outbox_df.drop("title", "payload")
    assert_rows_equal(metadata_df, [("forms", "s1", 2, 3), ("anomalies", "all", 4, 1)])
    messages = {
        row.task: json.loads(row.payload)["text"] for row in outbox_df.collect()
    }
    assert messages["forms"].index("busy") < messages["forms"].index("quiet")
    assert all(
        substring in messages["anomalies"] for substring in ("50.0%", "too_heavy", "W7")
    )
    assert read_attempt_outcomes(spark, output_dir) == [
        ("failed", "forms"),
        ("failed", "anomalies"),
        ("succeeded", None),
        ("succeeded", None),
    ]


@pytest.fixture
def tables(spark):
    rule = {
        "anomalies_id": "x",
        "form_id": "safety",
        "question": "visit",
        "rule_kind": "required",
    }
    second_batch_time = parse_timestamp("11-25 21:00")
    submissions = [
        make_submission(1, "fixed"),
        make_submission(2, "unfixed"),
        make_submission(
            3, "fixed", landed_at=second_batch_time, answers=answers(visit="V1")
        ),
        make_submission(4, "new", landed_at=second_batch_time),
    ]
    return {
        "anomaly_rules": create_df(spark, "anomaly_rules", [rule]),
        "submissions": create_df(spark, "submissions", submissions),
    }


def test_retried_run_reports_changes_without_duplicates(spark, tables, tmp_path):
    root = str(tmp_path)
    pending_failures = ["anomaly_rules"]

    def load_with_transient_failure(table_name: str):
        if table_name in pending_failures:
            raise OSError(pending_failures.pop())
        return tables[table_name]

    first_run_df = run_extract_and_detect(
        spark, parse_timestamp("11-20 21:00"), tables.get, root
    )
    assert_rows_equal(first_run_df, [("safety", 2, 0, 2, 2, 0)])
    second_run_df = run_extract_and_detect(
        spark,
        parse_timestamp("11-30 21:00"),
        load_with_transient_failure,
        root,
        wait_seconds=0,
    )
    assert_rows_equal(second_run_df, [("safety", 3, 0, 2, 1, 1)])
    assert len(read_csv_folder(tmp_path / "clean-form/safety/safety.csv")) == 3
    assert len(read_csv_folder(tmp_path / "anomalies_detection")) == 2
    assert read_attempt_outcomes(spark, root) == [
        ("succeeded", None),
        ("failed", "detect"),
        ("succeeded", None),
    ]


def test_detection_is_skipped_when_extraction_fails(spark, tables, tmp_path):
    del tables["submissions"]
    with pytest.raises(RunFailed, match="in extract"):
        run_extract_and_detect(
            spark, parse_timestamp("11-30 21:00"), tables.__getitem__, str(tmp_path), 0
        )
    assert read_attempt_outcomes(spark, tmp_path) == [("failed", "extract")] * 4
    assert not (tmp_path / "anomalies_detection").exists()
