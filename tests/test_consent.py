import re
from datetime import date

import pytest

from fieldlake.errors import InvalidInput, RunFailed
from fieldlake.plans.consent import current, history, metrics, queries
from fieldlake.plans.scheduled.attempts import read_attempts
from fieldlake.sources.tables import read_parquet, read_table
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.rows import (
    answers,
    parse_timestamp,
    append_failing_task,
    create_df,
    make_submission,
    write_tables,
)


def create_snapshots_df(spark, *rows):
    return create_df(
        spark, "icf_hist", [{"run_date": "2023-11-30", **row} for row in rows]
    )


@pytest.mark.parametrize("by_source, late", [(False, "Safety"), (True, "Efficacy")])
def test_aging_groups_begin_after_20_and_30_days(spark, by_source, late):
    signed_dates = ["2023-11-10", "2023-11-09", "2023-10-31", "2023-10-30"]
    df = create_snapshots_df(
        spark,
        *[{"efficacy_status": "in", "efficacy_date": day} for day in signed_dates],
    )
    assert_rows_equal(
        metrics.icf_metrics(df, by_source).select("age", "metric_aging_group"),
        [
            (20, None),
            (21, f"{late} ICF Unverified >20days"),
            (30, f"{late} ICF Unverified >20days"),
            (31, "Efficacy ICF Missing (Unverified >30 days)"),
        ],
    )


def test_strict_export_fails_only_on_invalid_dates_used_for_age(spark, tmp_path):
    paths = f"{tmp_path}/metrics", f"{tmp_path}/unreadable"
    invalid_unused_date_df = create_snapshots_df(
        spark, {"safety_date": "2023-11-29", "safety_verification_date": "NA"}
    )
    invalid_required_date_df = create_snapshots_df(spark, {"safety_date": "31/10/2023"})

    metrics.export_metrics(invalid_unused_date_df, *paths, strict=True)
    assert spark.read.parquet(paths[1]).count() == 1
    with pytest.raises(InvalidInput):
        metrics.export_metrics(invalid_required_date_df, *paths, strict=True)
    assert_rows_equal(spark.read.parquet(paths[0]).select("age"), [(1,)])
    assert_rows_equal(
        metrics.export_metrics(invalid_required_date_df, *paths).select("age"),
        [(None,)],
    )
    assert list(tmp_path.glob("metrics/*.snappy.parquet"))


def test_nightly_snapshot_overwrite_is_atomic(spark, tmp_path):
    history_path = f"{tmp_path}/history"
    log_path = f"{tmp_path}/log"

    def store_snapshot(day: int, df):
        history.store_nightly_snapshot(
            spark, date(2023, 11, day), lambda run_date: df, history_path, log_path, 0
        )

    store_snapshot(1, create_snapshots_df(spark, {"extid": "a"}, {"extid": "a"}))
    store_snapshot(2, create_snapshots_df(spark, {"extid": "b"}))
    store_snapshot(2, create_snapshots_df(spark, {"extid": None}))
    with pytest.raises(RunFailed, match="stopped on purpose"):
        store_snapshot(
            1, append_failing_task(create_snapshots_df(spark, {"extid": "lost"}))
        )
    with pytest.raises(RunFailed, match="is empty"):
        store_snapshot(
            2,
            create_snapshots_df(spark, {"extid": "a"})
            .repartition(2)
            .filter("extid = 'nobody'"),
        )

    assert_rows_equal(
        read_parquet(spark, history_path, "icf_hist").select("run_date", "extid"),
        [("2023-11-01", "a"), ("2023-11-01", "a"), ("2023-11-02", None)],
    )
    assert read_attempts(spark, log_path).filter("outcome = 'failed'").count() == 2 * 4


def test_current_states_match_for_full_and_incremental_loads(
    spark, awkward_dir, tmp_path
):
    history_df = read_table(spark, awkward_dir, "icf_hist")
    current.merge_snapshots(history_df, f"{tmp_path}/at_once")
    first_df, second_df = history_df.randomSplit([1.0, 1.0], seed=1)
    for batch_df in (
        history_df.filter("run_date > '2023-11-20'"),
        first_df,
        second_df,
        first_df,
    ):
        current.merge_snapshots(batch_df, f"{tmp_path}/in_parts")
    assert_rows_equal(
        current.current_states(spark, f"{tmp_path}/in_parts"),
        current.current_states(spark, f"{tmp_path}/at_once").collect(),
    )


def test_approx_participant_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """
        SELECT safety_icf_status, date_trunc('week', run_date::DATE)::DATE AS week,
            count(DISTINCT extid), count(*)
        FROM icf_hist WHERE extid IS NOT NULL
        GROUP BY safety_icf_status, ROLLUP (week)
        """,
    ).fetchall()
    approx_counts = {
        row[:2]: row
        for row in queries.approx_icf_participants(spark, data_dir).collect()
    }
    assert len(approx_counts) == len(exact_counts)
    for status, week, participant_count, row_count in exact_counts:
        assert approx_counts[status, week].participants == pytest.approx(
            participant_count, rel=0.05, abs=2
        )
        assert approx_counts[status, week].snapshot_rows == row_count


def make_dated_submission(
    landing_id: int, form_id: str, form_date: str, **columns
) -> dict:
    columns |= {
        "form_id": form_id,
        "todays_date": form_date,
        "landed_at": parse_timestamp(f"{form_date[5:]} 21:00"),
    }
    return make_submission(landing_id, f"r{landing_id}", **columns)


def test_review_applies_only_to_linked_participants_and_consent_form(spark, tmp_path):
    visits = [("v", date(2023, 9, 1), "abc"), ("stuck", date(1970, 1, 1), "cd")]
    data_dir = write_tables(
        tmp_path,
        form_safety=[
            dict(instance_key=key, hhid="h1", todays_date=day) for key, day, _ in visits
        ],
        safety_repeat_individual=[
            {"parent_key": key, "extid": extid}
            for key, _, extids in visits
            for extid in extids
        ],
        submissions=[
            make_dated_submission(1, "efficacy", "2023-09-02"),
            make_dated_submission(
                2, "icf_review", "2023-09-03", answers=answers(pages_signed="3")
            ),
            make_dated_submission(
                3, "icf_review", "2023-09-04", answers=answers(consent_shown="no")
            ),
            make_dated_submission(
                4, "icf_review", "2023-09-05", answers=answers(consent_shown="no")
            ),
        ],
        submission_participants=[
            {"instance_key": "r1", "extid": "a"},
            {"instance_key": "r2", "extid": " a", "icf_kind": "Efficacy"},
            {"instance_key": "r3", "extid": "b", "icf_kind": "safety"},
        ],
    )
    columns = ["extid", "safety_icf_status", "efficacy_icf_status", "misdated_visits"]
    assert_rows_equal(
        queries.metadata_refresh(spark, data_dir).select(*columns),
        [("a", None, "Verified", 0), ("b", "Lost-Not Found", None, 0)]
        + [(extid, None, None, 1) for extid in "cd"],
    )


def test_snapshot_uses_only_forms_dated_and_landed_by_run_date(spark, tmp_path):
    def make_review(landing_id, form_date, **answer_values):
        return make_dated_submission(
            landing_id, "icf_review", form_date, answers=answers(**answer_values)
        )

    # The second visit was loaded with participant 'gone', then edited on the server.
    individuals = [
        {"extid": " a", "answers": answers(safety_status="out")},
        {"extid": "newcomer"},
    ]
    data_dir = write_tables(
        tmp_path,
        metadata_safety=[
            {"extid": extid, "starting_safety_status": "in", "hhid": "h1"}
            for extid in ("a", "a", "unseen", "00000000-00", None)
        ],
        form_safety=[
            {
                "instance_key": "v1",
                "hhid": "h1",
                "visit": "V1",
                "todays_date": date(2023, 9, 1),
            },
            {
                "instance_key": "v2",
                "hhid": "h1",
                "visit": "V2",
                "todays_date": date(2023, 11, 20),
            },
        ],
        safety_repeat_individual=[
            {"parent_key": "v1", "repeat_no": 1, "extid": "a", "safety_status": "in"},
            {"parent_key": "v2", "repeat_no": 1, "extid": "gone"},
        ],
        submissions=[
            make_submission(
                1, "v2", answers=answers(visit="V2"), individuals=individuals
            ),
            make_dated_submission(2, "efficacy", "2023-09-15"),
            make_review(3, "2023-09-10", pages_signed="1"),
            {
                **make_review(5, "2023-09-20", pages_signed="4"),
                "landed_at": parse_timestamp("10-01 09:00"),
            },
            make_review(4, "2023-10-10", pages_signed="4", archive_box="NA"),
        ],
    )
    columns = [
        "extid",
        "safety_status",
        "most_recent_visit",
        "safety_date",
        "safety_icf_status",
    ]
    columns += ["efficacy_date", "efficacy_icf_status"]
    unvisited_row = ("unseen", "in", None, None, None, None, None)
    assert_rows_equal(
        queries.metadata_refresh(spark, data_dir, date(2023, 9, 30)).select(*columns),
        [
            ("a", "in", "V1", "2023-09-01", "Rectification", "2023-09-15", None),
            unvisited_row,
        ],
    )
    latest_snapshot_df = queries.metadata_refresh(spark, data_dir)
    assert_rows_equal(
        latest_snapshot_df.select(*columns),
        [
            ("a", "out", "V2", "2023-09-01", "Verified", "2023-09-15", "Verified"),
            ("newcomer", None, "V2", "2023-11-20", None, "2023-11-20", None),
            unvisited_row,
        ],
    )
    assert_rows_equal(
        metrics.icf_metrics(latest_snapshot_df).select("extid", "metric", "age"),
        [
            ("newcomer", "Safety ICF Unverified", 10),
            ("newcomer", "Efficacy ICF Unverified", 10),
        ],
    )


def test_audit_sizes_partitions_by_row_count_before_aggregating(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(history, "AUDIT_ROWS_PER_TASK", 5)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    rows = [
        *[{"extid": f"p{i}"} for i in range(num_partitions)] * 2,
        *[
            {"extid": "shared", "most_recent_visit": f"V{i}"}
            for i in range(num_partitions)
        ]
        * 2,
        *[{"safety_date": "2023-02-30"}] * num_partitions,
    ]
    audit_df = history.audit_snapshots(create_snapshots_df(spark, *rows))
    audit_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"hashpartitioning\(.*extid.*, (\d+)\)", plan)
        == [str(num_partitions)] * 2
    )
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert_rows_equal(
        audit_df,
        [
            (
                date(2023, 11, 30),
                5 * num_partitions,
                3 * num_partitions - 1,
                num_partitions,
                1,
                num_partitions,
            )
        ],
    )
