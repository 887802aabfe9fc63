from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array_size

from fieldlake.errors import InvalidInput
from fieldlake.plans.anomalies.rules import detect_and_publish
from fieldlake.plans.forms import cleaning, layouts
from fieldlake.plans.forms.extraction import publish_forms
from fieldlake.plans.submissions import backup, loading, stores, validation
from fieldlake.plans.submissions.versions import (
    get_current_versions,
    get_versions_as_of,
)
from fieldlake.sources.tables import read_table
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import assert_rows_equal
from tests.support.form_files import read_csv_folder
from tests.support.rows import (
    answers,
    parse_timestamp,
    append_failing_task,
    create_df,
    make_submission,
)


@pytest.fixture
def landed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "submissions")


def test_versions_as_of_applies_group_limit_before_shuffle_without_aggregation(
    landed, capsys
):
    snapshot_df = get_versions_as_of(landed, parse_timestamp("11-24 21:00"))
    snapshot_df.explain()
    plan = capsys.readouterr().out
    assert (
        "Aggregate" not in plan and "WindowGroupLimit" in plan.rpartition("Exchange")[2]
    )
    filtered_df = landed.filter("landed_at <= TIMESTAMP_NTZ '2023-11-24 21:00:00'")
    assert (
        sorted(snapshot_df.collect())
        == sorted(get_current_versions(filtered_df).collect())
        != []
    )


def test_published_csv_round_trips_edge_case_strings(spark, tmp_path):
    questions = ["Notes", "notes", 'a,"b"\nc', " "]
    rows = [
        make_submission(n, f"k{n}", answers=answers(**dict.fromkeys(questions, text)))
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    publish_forms(create_df(spark, "submissions", rows), str(tmp_path))
    records = read_csv_folder(tmp_path / "clean-form/safety/safety.csv")
    assert list(records[0]) == ["key", "todays_date", "hhid", "wid", *sorted(questions)]
    assert {
        record["key"]: {record[question] for question in questions}
        for record in records
    } == {f"k{n}": {text} for n, text in enumerate(EDGE_CASE_STRINGS)}


def test_rerun_leaves_no_orphaned_individuals(spark, tmp_path):
    repeats_path = tmp_path / "clean-form/safety/safety-repeat_individual.csv"
    first_submission = make_submission(1, "k", individuals=[{"extid": "p"}])
    publish_forms(create_df(spark, "submissions", [first_submission]), str(tmp_path))
    assert read_csv_folder(repeats_path) == [
        {"key": "k/individual[1]", "parent_key": "k", "extid": "p"}
    ]
    publish_forms(
        create_df(spark, "submissions", [make_submission(2, "other")]), str(tmp_path)
    )
    assert read_csv_folder(repeats_path) == []


def test_cleaning_corrects_and_logs_data_entry_errors(spark, tmp_path):
    rules = [
        {
            "form_id": form_id,
            "question": question,
            "rule_kind": "choice",
            "allowed": allowed_values,
        }
        for form_id, question, allowed_values in [
            ("safety", "visit", ["V1"]),
            ("safety-repeat_individual", "safety_status", ["in"]),
        ]
    ]
    individual = {
        "extid": "p ",
        "answers": answers(weight_kg="12,5", safety_status="In", age="999"),
    }
    rows = [
        make_submission(
            1, "a", todays_date="19/11/2023", wid=" w1", individuals=[individual]
        ),
        make_submission(
            2,
            "b",
            todays_date="2023-02-30",
            answers=answers(visit=" v1", bednets="-99"),
        ),
        make_submission(
            3, "c", todays_date="1970-01-01", answers=answers(visit="V1", notes="1,250")
        ),
    ]
    manifest_df = cleaning.publish_clean_forms(
        create_df(spark, "submissions", rows),
        create_df(spark, "anomaly_rules", rules),
        create_df(spark, "anomalies_correction", []),
        create_df(
            spark,
            "anomalies_resolution",
            [{"resolution_id": "r", "form_id": "safety"}] * 2,
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/corrections").drop("dataset"),
        [
            ("a", "todays_date", "date_format", "19/11/2023", "2023-11-19"),
            ("a", "wid", "letter_case", " w1", "W1"),
            ("a/individual[1]", "extid", "trimmed", "p ", "p"),
            ("a/individual[1]", "weight_kg", "decimal_comma", "12,5", "12.5"),
            ("a/individual[1]", "safety_status", "letter_case", "In", "in"),
            ("b", "todays_date", "unreadable_date", "2023-02-30", None),
            ("b", "visit", "letter_case", " v1", "V1"),
            ("b", "bednets", "missing_code", "-99", None),
        ],
    )
    assert_rows_equal(
        manifest_df.select(
            "dataset", "records", "corrected_records", "resolved_by_hand"
        ),
        [("safety", 3, 2, 1), ("safety-repeat_individual", 1, 1, 0)],
    )
    [published_row] = read_csv_folder(
        tmp_path / "clean-form/safety/safety-repeat_individual.csv"
    )
    assert (published_row["weight_kg"], published_row["age"]) == ("12.5", "999")


def test_cleaning_applies_latest_correction_to_existing_fields(spark):
    individuals = [{"extid": "p", "answers": answers(weight_kg="125")}, {"extid": "q"}]
    rows = [
        make_submission(
            1, "a", answers=answers(visit="V9", notes="x"), individuals=individuals
        )
    ]
    corrections = [
        ("11-22 10:00", "a", "visit", "V1"),
        ("11-22 10:00", " a", "visit", "V2"),
        ("11-21 10:00", "a", "visit", "V3"),
        ("11-21 10:00", "a", "notes", None),
        ("11-21 10:00", "a", "wid", "w2"),
        ("11-21 10:00", "a", "hhid", "h1"),
        ("11-21 10:00", "a", "Visit", "no such question"),
        ("11-21 10:00", "a", "key", "not to be changed"),
        ("11-21 10:00", "a/individual[1]", "extid", "r"),
        ("11-21 10:00", "a/individual[2]", "weight_kg", "12,5"),
        ("11-21 10:00", "a/individual[3]", "extid", "past the end"),
        ("11-21 10:00", None, None, "nothing"),
    ]
    corrections = [
        dict(
            correction_id=n,
            entered_at=parse_timestamp(time),
            record_key=key,
            question=question,
            new_answer=answer,
        )
        for n, (time, key, question, answer) in enumerate(corrections)
    ]
    cleaned_df = cleaning.clean_submissions(
        create_df(spark, "submissions", rows),
        create_df(spark, "anomaly_rules", []),
        create_df(spark, "anomalies_correction", corrections),
    )
    assert_rows_equal(
        cleaning.build_correction_log(cleaned_df).drop("dataset"),
        [
            ("a", "visit", "by_hand", "V9", "V2"),
            ("a", "notes", "by_hand", "x", None),
            ("a", "wid", "by_hand", "W1", "W2"),
            ("a/individual[1]", "extid", "by_hand", "p", "r"),
            ("a/individual[2]", "weight_kg", "by_hand", None, "12.5"),
        ],
    )


def test_form_exceeding_column_limit_does_not_block_other_forms(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layouts, "MAX_COLUMNS", 2)
    wide_row = make_submission(
        1, "a", form_id="wide", answers=answers(x="1", y="2", z="3")
    )
    submissions_df = create_df(
        spark,
        "submissions",
        [wide_row, make_submission(2, "b", answers=answers(x="1", y="2"))],
    )
    with pytest.raises(InvalidInput, match="over 2 columns: wide$"):
        publish_forms(submissions_df, str(tmp_path))
    assert len(read_csv_folder(tmp_path / "clean-form/safety/safety.csv")) == 1


def test_cleaning_preserves_shape_and_is_idempotent(spark, data_dir):
    raw_df = get_current_versions(read_table(spark, data_dir, "submissions"))
    lookup_dfs = read_table(spark, data_dir, "anomaly_rules"), create_df(
        spark, "anomalies_correction", []
    )
    first_pass_df = (
        cleaning.clean_submissions(raw_df, *lookup_dfs).drop("corrections").checkpoint()
    )
    second_pass_df = cleaning.clean_submissions(first_pass_df, *lookup_dfs)
    assert cleaning.build_correction_log(second_pass_df).count() == 0
    shape_cols = ["landing_id", array_size("answers"), array_size("individuals")]
    assert_rows_equal(
        first_pass_df.select(*shape_cols), raw_df.select(*shape_cols).collect()
    )


def test_unknown_rule_kinds_are_reported(spark, awkward_dir, landed, tmp_path, caplog):
    rules_df = read_table(spark, awkward_dir, "anomaly_rules")
    findings_df = detect_and_publish(
        get_current_versions(landed), rules_df, f"{tmp_path}/csv", str(tmp_path)
    )
    unknown_rules_df = spark.read.parquet(f"{tmp_path}/unknown_rules")
    assert_rows_equal(
        unknown_rules_df.select("rule_kind"), [("pattern",), ("Required",)]
    )
    assert "unknown kind" in caplog.text
    resolution_ids = [
        record["resolution_id"] for record in read_csv_folder(tmp_path / "csv")
    ]
    assert len(set(resolution_ids)) == len(resolution_ids) == findings_df.count()


def test_backups_restore_point_in_time_snapshots(spark, landed, tmp_path):
    backup_times = [
        parse_timestamp("11-22 21:00") + timedelta(days=days) for days in range(9)
    ]
    for time in backup_times:
        backup.take_backup(landed, time, str(tmp_path))
    assert backup.list_backups(spark, str(tmp_path)) == backup_times
    for time in backup_times[::4]:
        expected_df = get_current_versions(
            landed.filter(f"landed_at <= TIMESTAMP_NTZ '{time}'")
        )
        assert_rows_equal(
            backup.restore_backup(spark, str(tmp_path), time), expected_df.collect()
        )


def test_backups_record_deletions_and_exclude_incomplete_writes(spark, tmp_path):
    path = str(tmp_path)
    rows = [make_submission(1, "a"), make_submission(2, "b")]
    backup.take_backup(
        create_df(spark, "submissions", rows), parse_timestamp("11-28 21:00"), path
    )
    with pytest.raises(PySparkException):
        backup.take_backup(
            append_failing_task(create_df(spark, "submissions", rows)),
            parse_timestamp("11-29 21:00"),
            path,
        )
    backup.take_backup(
        create_df(spark, "submissions", rows[:1]), parse_timestamp("11-30 21:00"), path
    )

    assert backup.list_backups(spark, path) == [
        parse_timestamp("11-28 21:00"),
        parse_timestamp("11-30 21:00"),
    ]
    with pytest.raises(InvalidInput):
        backup.restore_backup(spark, path, parse_timestamp("11-29 21:00"))
    assert (
        backup.restore_backup(spark, path, parse_timestamp("11-28 21:00")).count() == 2
    )
    assert (
        backup.restore_backup(spark, path, parse_timestamp("11-30 21:00")).count() == 1
    )


def test_incremental_backup_with_missing_parent_is_not_listed_or_restored(
    spark, tmp_path
):
    path = str(tmp_path)
    backup_times = [parse_timestamp(f"11-{day} 21:00") for day in (28, 29, 30)]
    rows = [
        make_submission(n, f"k{n}", landed_at=time)
        for n, time in enumerate(backup_times)
    ]
    for time in backup_times:
        backup.take_backup(create_df(spark, "submissions", rows), time, path)
    (tmp_path / "changes/20231129210000/_SUCCESS").unlink()
    assert backup.list_backups(spark, path) == backup_times[:1]
    with pytest.raises(InvalidInput, match="20231129210000 is missing"):
        backup.restore_backup(spark, path, backup_times[2])


def test_reconciliation_preserves_whole_rows_and_source_files(spark, landed, tmp_path):
    old_path = f"{tmp_path}/old"
    new_path = f"{tmp_path}/new"
    for store_df, path in zip(stores.split_stores(landed), (old_path, new_path)):
        store_df.write.parquet(path)
    source_files = set(tmp_path.rglob("*"))
    for overlapping_path in (old_path, f"file:{new_path}/inner", str(tmp_path)):
        with pytest.raises(InvalidInput):
            stores.reconcile_folders(spark, old_path, new_path, overlapping_path)
    for _ in range(2):
        reconciled_df = stores.reconcile_folders(
            spark, old_path, new_path, f"{tmp_path}/newer"
        )
        assert reconciled_df.select(*landed.columns).exceptAll(landed).isEmpty()
    assert (
        reconciled_df.count()
        == spark.read.parquet(old_path, new_path)
        .select("instance_key")
        .distinct()
        .count()
    )
    assert source_files <= set(tmp_path.rglob("*"))


def test_every_submission_is_accepted_or_quarantined(
    spark, awkward_dir, landed, tmp_path
):
    current_df = get_current_versions(landed)
    workers_df = read_table(spark, awkward_dir, "ext_workers")
    validation.publish_validated(current_df, workers_df, str(tmp_path))
    accepted_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/folder={partition}")
        for partition in ("accepted", "quarantine")
    )
    assert_rows_equal(
        accepted_df.union(quarantined_df).drop("reasons"), current_df.collect()
    )
    assert quarantined_df.filter("reasons = ''").isEmpty()


def test_merging_submissions_is_idempotent(spark, awkward_dir, landed, tmp_path):
    for table_name, open_table, merge in [
        ("form_safety", loading.visit_table, loading.upsert_visits),
        (
            "safety_repeat_individual",
            loading.individual_table,
            loading.replace_individuals,
        ),
    ]:
        initial_df = read_table(spark, awkward_dir, table_name)
        for _ in range(2):
            table = open_table(spark, f"{tmp_path}/{table_name}", initial_df)
            merge(table, get_current_versions(landed))
        assert_rows_equal(table.read(2), table.read(1).collect())


@pytest.mark.parametrize("left", [[], ["p"]])
def test_stale_load_does_not_restore_deleted_individuals(spark, tmp_path, left):
    initial_df = create_df(spark, "safety_repeat_individual", [])
    table = loading.individual_table(spark, str(tmp_path), initial_df)
    for landing_id, extids in [(1, "pq"), (2, left), (1, "pq")]:
        row = make_submission(
            landing_id, "v", individuals=[{"extid": extid} for extid in extids]
        )
        loading.replace_individuals(table, create_df(spark, "submissions", [row]))
    assert [row.extid for row in loading.read_individuals(table).collect()] == left
