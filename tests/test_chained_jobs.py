"""End-to-end tests of the chained jobs, from landed submissions to worksheets and reports."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from fieldlake.plans.anomalies.digest import publish_digest
from fieldlake.plans.scheduled.attempts import read_attempts
from fieldlake.plans.scheduled.follow_up import FollowUp
from fieldlake.plans.scheduled.form_batch import FormBatch
from fieldlake.plans.scheduled.nightly import Night
from fieldlake.sources.storage import list_names
from fieldlake.sources.tables import read_table
from fieldlake.sources.workspace import get_checkpoint_dir
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.form_files import read_csv_folder
from tests.support.rows import (
    answers,
    parse_timestamp,
    make_submission,
    table,
    write_tables,
)

FIRST = parse_timestamp("11-20 21:00")
SECOND = parse_timestamp("11-22 21:00")
THIRD = parse_timestamp("11-24 21:00")
INDIVIDUAL_REPEAT_TABLE = "safety-repeat_individual"


@pytest.fixture
def load_table(spark, tmp_path_factory):
    weight_outliers = [
        {"extid": "p", "answers": answers(weight_kg="720", safety_status="in")}
    ]
    corrections = [
        ("11-21 08:00", "visit/individual[1]", "weight_kg", "72,0"),
        ("11-21 08:00", "undated", "todays_date", "19/11/2023"),
        ("11-23 08:00", "visit/individual[1]", "weight_kg", "7200"),
        ("11-23 08:00", "visit", "wid", "W2"),
        ("11-23 08:00", "undated", "hhid", None),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        submissions=[
            make_submission(
                1,
                "visit",
                wid=" w1",
                answers=answers(visit="V1"),
                individuals=weight_outliers,
            ),
            make_submission(
                2, "undated", todays_date="NA", individuals=[{"extid": "q"}]
            ),
            make_submission(
                3, "review", form_id="icf_review", answers=answers(pages_signed="4")
            )
            | {"landed_at": SECOND},
        ],
        anomalies_correction=[
            dict(
                correction_id=i,
                entered_at=parse_timestamp(time),
                record_key=key,
                question=question,
                new_answer=answer,
            )
            for i, (time, key, question, answer) in enumerate(corrections)
        ],
        anomaly_rules=table(
            "anomalies_id form_id question rule_kind high",
            ("named", "safety", "visit", "required"),
            ("home", "safety", "hhid", "required"),
            ("kg", INDIVIDUAL_REPEAT_TABLE, "weight_kg", "range", 200),
        ),
        ext_workers=[{"wid": "W1"}, {"wid": "W2"}],
        submission_participants=[{"instance_key": "review", "extid": "p"}],
    )
    return partial(read_table, spark, data_dir)


def test_retried_batch_publishes_and_checks_only_accepted_clean_records(
    spark, load_table, tmp_path
):
    pending_failures = ["anomalies_correction"]

    def load_with_transient_failure(name: str):
        if name in pending_failures:
            raise OSError(pending_failures.pop())
        return load_table(name)

    batch = FormBatch(spark, FIRST, load_with_transient_failure, str(tmp_path))
    batch.run(wait_seconds=0)
    assert_rows_equal(
        batch.summary(),
        [
            ("visit", "safety", "", 1, 2, 1),
            ("undated", "safety", "date_missing", 1, 0, 0),
        ],
    )
    raw_wids, clean_wids = (
        {
            row["key"]: row["wid"]
            for row in read_csv_folder(tmp_path / layer / "safety/safety.csv")
        }
        for layer in ("raw-form", "clean-form")
    )
    assert (raw_wids, clean_wids) == (
        {"visit": " w1", "undated": "W1"},
        {"visit": "W1"},
    )
    assert_rows_equal(
        batch.anomalies().drop("resolution_id"),
        [
            (
                INDIVIDUAL_REPEAT_TABLE,
                "visit/individual[1]",
                "kg",
                "720",
                "W1",
                "visit",
                FIRST,
            )
        ],
    )
    failed, retried = (
        read_attempts(spark, f"{tmp_path}/attempts").orderBy("attempt").collect()
    )
    assert [*map(failed.tasks.get, batch.tasks())] == ["succeeded", "failed"] + [
        "not_run"
    ] * 3
    assert set(retried.tasks.values()) == {"succeeded"}
    remaining_checkpoints = list_names(spark, get_checkpoint_dir(spark))
    assert not any(
        name.startswith(("datasets-", "staged-", "current-"))
        for name in remaining_checkpoints
    )


def test_publishing_and_detection_write_no_temporary_record_copies(
    spark, load_table, tmp_path, monkeypatch
):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def write_and_record_path(writer, path, *args):
        if "answers" in writer._df.columns:
            written_paths.append(path)
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_path)
    batch = FormBatch(spark, FIRST, load_table, str(tmp_path))
    batch.run()
    expected_outputs = ("extracted", "clean_submissions", "validated")
    assert written_paths == [f"{tmp_path}/{name}" for name in expected_outputs]
    assert batch.accepted().columns == [
        *load_table("submissions").columns,
        "corrections",
    ]
    anomalies_df = batch.anomalies().select("record_key", "anomalies_reports_to_wid")
    assert_rows_equal(anomalies_df, [("visit/individual[1]", "W1")])


def test_corrections_resolve_and_reopen_findings(spark, load_table, tmp_path):
    for run_time in (FIRST, SECOND, THIRD, THIRD):
        follow_up = FollowUp(spark, run_time, load_table, str(tmp_path))
        follow_up.run()
    assert_rows_equal(
        follow_up.states().drop("form_id", "resolution_id", "instance_key"),
        [
            ("visit/individual[1]", "kg", "W2", FIRST, THIRD, SECOND, "reopened", True),
            ("undated", "named", "W1", SECOND, SECOND, THIRD, "resolved", False),
        ],
    )
    assert [path.name for path in tmp_path.glob("sheets/sheet=*")] == [
        f"sheet=form-{INDIVIDUAL_REPEAT_TABLE}"
    ]
    csv_paths = [
        f"{tmp_path}/anomalies_{name}.csv" for name in ("detection", "resolution")
    ]
    digest_df = publish_digest(spark, *csv_paths, f"{tmp_path}/digest")
    assert_rows_equal(
        digest_df.filter("section = 'total'"), [("total", 1, "all", 1, 1, "50.0%")]
    )


def test_nightly_batch_uses_published_forms_and_preserves_other_run_dates(
    spark, load_table, tmp_path
):
    first_batch, second_batch = (
        Night(spark, time, load_table, str(tmp_path)) for time in (FIRST, SECOND)
    )
    first_batch.run()
    first_products = first_batch.products().collect()
    second_batch.run()
    assert_rows_equal(first_batch.products(), first_products)

    products = {
        row[:2]: row[2:] for row in first_products + second_batch.products().collect()
    }
    first_date = date(2023, 11, 20)
    second_date = date(2023, 11, 22)
    # On the first run date, q's visit is quarantined and p's review has not landed yet.
    assert (products[first_date, "snapshot"], products[second_date, "snapshot"]) == (
        (1, 0),
        (2, 1),
    )
    assert (
        products[first_date, "icf_metrics"]
        == products[second_date, "icf_metrics"]
        == (1, 0)
    )
    assert products[first_date, "data_operations"] == (8, 4) and products[
        first_date, "pharmacy"
    ] == (0, 0)
    assert products[first_date, "analysis"][1] == 1 and len(products) == 16


def test_every_current_submission_is_fully_published_or_quarantined(
    spark, awkward_dir, tmp_path
):
    batch = FormBatch(
        spark, THIRD, partial(read_table, spark, awkward_dir), str(tmp_path)
    )
    batch.run()
    record_counts = f"""
        SELECT instance_key, max_by(1 + coalesce(len(individuals), 0), landing_id)
        FROM submissions WHERE landed_at <= '{THIRD}' GROUP BY ALL
    """
    record_counts, rows = (
        dict(run_sql(awkward_dir, record_counts).fetchall()),
        batch.summary().collect(),
    )
    assert sorted(row.instance_key for row in rows) == sorted(record_counts)
    assert all(
        row.published_records == (0 if row.reasons else record_counts[row[0]])
        for row in rows
    )
    assert sum(row.anomalies for row in rows) == batch.anomalies().count() > 0
    corrections_df = spark.read.parquet(f"{tmp_path}/corrections")
    assert sum(row.changed_cells for row in rows) == corrections_df.count()
