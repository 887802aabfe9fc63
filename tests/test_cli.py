import json
import shlex

import pytest

from fieldlake.cli import main
from fieldlake.plans.reports.analyst_sql import EXAMPLE_QUERIES
from fieldlake.session import session_settings
from tests.support.rows import make_status_event, write_bucket


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    def invoke_cli(command: str, expected_exit_code: int = 0) -> str:
        command = command.format(data=f"--data {data_root}/sf0.001", tmp=tmp_path)
        timezone_key = "spark.sql.session.timeZone"
        with session_settings(spark, {timezone_key: spark.conf.get(timezone_key)}):
            assert main(shlex.split(command)) == expected_exit_code
        return "".join(capsys.readouterr())

    return invoke_cli


def test_query_and_sql(spark, run, tmp_path):
    assert "burn_rate" in run("query anomalies_burn_rate {data}")
    run("sql 'SELECT * FROM clean_form.household_size' {data} --save {tmp}/sizes")
    assert spark.read.parquet(f"{tmp_path}/sizes").columns == ["hhid", "members"]


@pytest.mark.parametrize(
    "command, written",
    [
        ("export-catalog", "dwh/test"),
        ("export-consent-metrics", "metrics"),
        (
            "extract-and-detect --time 2023-12-01T00:00+03:00",
            "runs/20231130T210000/summary",
        ),
        ("publish-sheets", "sheets"),
    ],
)
def test_job_writes_its_output(run, tmp_path, command, written):
    run(command + " {data} --out {tmp}")
    assert (tmp_path / written / "_SUCCESS").exists()


def test_appended_snapshot_is_queryable(run):
    run("append-snapshot {data} --night 2023-11-29 --out {tmp}")
    assert "2023-11-29" in run(
        "sql 'SELECT max(run_date) FROM metadata.icf_hist' --data {tmp}"
    )
    assert "2023-11-29" in run("query icf_snapshot_audit --data {tmp}")


def test_backup_restore_and_reconcile(run):
    run("back-up {data} --time 2023-11-01T21:00 --backups {tmp}/b")
    assert "no complete version" in run(
        "restore --time 2023-11-02T21:00 --backups {tmp}/b", 1
    )
    run("restore --time 2023-11-01T21:00 --backups {tmp}/b --save {tmp}/store")
    assert "both" in run("reconcile --old {tmp}/store --new {tmp}/store --out {tmp}")


def test_digests(run, tmp_path):
    anomalies_csv = (
        "form_id,resolution_id,anomalies_id,anomalies_reports_to_wid\nf,1,a,W1\n"
    )
    write_bucket(tmp_path, {"s/clean-form/a.csv": "", "anomalies.csv": anomalies_csv})
    form_args = "--bucket {tmp}/bucket --time 2023-11-30T21:00"
    anomaly_args = "--detections {tmp}/bucket/anomalies.csv --resolutions {tmp}/bucket/anomalies.csv"
    assert "a.csv was rejected: empty" in run(
        f"digest-forms {form_args} --strict --out {{tmp}}/f", 1
    )
    assert "50.0%" in run(f"digest-anomalies {anomaly_args} --out {{tmp}}/a")
    assert "Daily Anomalies Updates" in run(
        f"daily-updates {form_args} {anomaly_args} --out {{tmp}}/d"
    )


def test_report_failures(run, tmp_path):
    event = json.dumps(
        make_status_event("1", "11-01 10:00", "FAILED", "a"), default=str
    )
    write_bucket(tmp_path, {"events.json": event})
    run("report-failures --events {tmp}/bucket {data} --out {tmp}/out")
    outbox_json = "".join(
        part.read_text() for part in tmp_path.glob("out/outbox/*/part-*")
    )
    assert json.loads(outbox_json)["title"] == "*Reporting Failure Report*"


@pytest.mark.parametrize(
    "command, table, shown",
    [
        ("merge-ledger --load first", "ledger", "resolved"),
        ("merge-safety", "visits", "merge_action"),
        ("merge-consent-states", "consent-states", "2023-11-30"),
        ("keep findings", "findings", "still_firing"),
        ("keep run-states", "run-states --now 2023-11-30T21:00", "SUCCEEDED"),
    ],
)
def test_materialized_table_is_readable(run, command, table, shown):
    run(command + " {data} --out {tmp}")
    assert shown in run(f"read {table} {{tmp}}")


def test_digest_and_catalog_read_published_forms(spark, run, tmp_path):
    run("clean-forms {data} --time 2023-11-30T21:00 --out {tmp}/bucket/site")
    published_df = spark.read.parquet(f"{tmp_path}/bucket/site/clean_submissions")
    visit_count = published_df.filter("form_id = 'safety'").count()

    run(
        "digest-forms --bucket {tmp}/bucket --time 2023-11-30T21:00 --strict --out {tmp}/forms"
    )
    digest_df = spark.read.parquet(f"{tmp_path}/forms/digest").filter("fid = 'safety'")
    assert digest_df.first().submissions_total == visit_count

    assert "clean_form.bednet_check" in run(
        "refresh-catalog --bucket {tmp}/bucket --out {tmp}/sql"
    )
    spark.sql("DROP TABLE clean_form.safety")
    count_output = run(
        "sql 'SELECT count(key) FROM clean_form.safety' {data} --forms {tmp}/sql"
    )
    assert f" {visit_count}|" in count_output
    assert "members" in run(
        "sql 'TABLE clean_form.household_size' {data} --forms {tmp}/sql"
    )
    for statement in EXAMPLE_QUERIES.values():
        for source_args in ("--forms {tmp}/sql", ""):
            run(f'sql "{statement}" {{data}} {source_args}')


def test_as_of_applies_only_to_time_dependent_queries(run):
    assert "2023-08-20" not in run(
        "query form_submissions_history {data} --as-of 2023-08-19T21:00"
    )
    assert "does not depend" in run(
        "query top_workers {data} --as-of 2023-08-19T21:00", 1
    )


def test_imported_manual_file_is_queryable(spark, run, tmp_path):
    write_bucket(tmp_path, {"Bed nets.csv": "hhid,nets\n007,2\n"})
    assert "ext_data.bed_nets" in run(
        "import-files --files {tmp}/bucket --out {tmp}/manual"
    )
    spark.sql("DROP TABLE ext_data.bed_nets")
    assert "007" in run(
        "sql 'SELECT * FROM ext_data.bed_nets' {data} --manual {tmp}/manual"
    )


def test_reports_and_analysis_are_rebuilt_from_nightly_outputs(run, tmp_path):
    assert "site_monitoring" in run(
        "nightly {data} --time 2023-11-20T21:00 --out {tmp}"
    )
    for command, output_path in (
        ("report", "reports/pharmacy"),
        ("analyse", "analysis"),
    ):
        run(command + " {data} --time 2023-11-21T09:00 --out {tmp}")
        assert (tmp_path / "nights/2023-11-21" / output_path / "_SUCCESS").exists()
