import json
import math

import pytest

from fieldlake.errors import InvalidInput
from fieldlake.plans.consent.queries import icf_monitoring
from fieldlake.plans.reports import analysis, analyst_sql, exports, queries
from fieldlake.sources.catalog import register_tables
from tests.support.compare import assert_rows_equal, run_sql
from tests.support.rows import answers, parse_timestamp, make_submission, write_tables


def test_default_consent_export_matches_metrics_job(spark, awkward_dir, tmp_path):
    register_tables(spark, awkward_dir, "metadata_safety", "icf_hist")
    exports.run_catalog(spark, exports.read_catalog(spark), str(tmp_path))
    exported_df = spark.read.parquet(f"{tmp_path}/dwh/summary_monitoring_icf_metrics")
    assert exported_df.dtypes == icf_monitoring(spark, awkward_dir).dtypes
    assert_rows_equal(exported_df, icf_monitoring(spark, awkward_dir).collect())


@pytest.mark.parametrize(
    "fault",
    [{"name": None}, {"query": " "}]
    + [{"prefix": prefix} for prefix in ("", "/", "../x", "/x", "a", "a/b/")],
)
def test_invalid_catalog_is_rejected(fault):
    valid_entry = {"name": "first", "prefix": "a/", "query": "SELECT 1"}
    second_entry = {**valid_entry, "prefix": "a-b/"}
    assert (
        len(exports.parse_catalog(json.dumps({"mapping": [valid_entry, second_entry]})))
        == 2
    )
    with pytest.raises(InvalidInput):
        invalid_entry = {**valid_entry, "prefix": "c/", **fault}
        exports.parse_catalog(
            json.dumps({"mapping": [valid_entry, second_entry, invalid_entry]})
        )


@pytest.mark.parametrize(
    "query, reason",
    [
        ("SELECT misspelt FROM range(3)", "UNRESOLVED_COLUMN"),
        ("DROP SCHEMA metadata CASCADE", "PARSE_SYNTAX_ERROR"),
        ("SELECT 1 DIV (id - 7) AS id FROM range(0, 8, 1, 8)", "DIVIDE_BY_ZERO"),
    ],
)
def test_failed_entry_aborts_catalog_and_preserves_previous_export(
    spark, tmp_path, query, reason
):
    def run_exports(*statements):
        entries = [
            exports.NamedQuery(name, name, sql) for name, sql in zip("abc", statements)
        ]
        exports.run_catalog(spark, entries, str(tmp_path))

    run_exports(*["SELECT id FROM range(1)"] * 3)
    with pytest.raises(exports.ExportFailed, match=f"'b' failed.*{reason}"):
        run_exports("SELECT id FROM range(2);", query, "SELECT id FROM range(2)")
    counts = [
        spark.read.schema("id long").parquet(f"{tmp_path}/{name}").count()
        for name in "abc"
    ]
    assert counts == [2, 1, 1]


def test_report_totals_match_submission_and_anomaly_counts(spark, data_dir):
    metrics_df = queries.monitoring_reports(spark, data_dir)
    totals_df = metrics_df.groupBy("report", "measure").sum("amount")
    totals = {row[:2]: row[2] for row in totals_df.collect()}
    submission_count, anomaly_count = run_sql(
        data_dir,
        """
        SELECT count(DISTINCT instance_key), (
            SELECT count(DISTINCT resolution_id) FROM anomalies_detection
            WHERE detected_at <= '2023-11-30 21:00'
        )
        FROM submissions WHERE landed_at <= '2023-11-30 21:00'
        """,
    ).fetchone()
    for report in ("data_operations", "site_monitoring"):
        assert totals[report, "submissions"] == submission_count
        assert totals[report, "anomalies"] == anomaly_count
    last_week_df = metrics_df.filter("measure = 'forms' AND week_start = '2023-11-27'")
    latest_snapshot_df = icf_monitoring(spark, data_dir).filter(
        "run_date = '2023-11-30'"
    )
    assert_rows_equal(
        last_week_df.groupBy().sum("amount"), [(latest_snapshot_df.count(),)]
    )


def test_pharmacy_and_laboratory_metrics(spark, tmp_path):
    entries = [
        ("pharmacy_stock", answers(tablets_out="100", tablets_back="20 ")),
        ("pharmacy_stock", answers(tablets_out="10", tablets_back="20")),
        ("pharmacy_stock", None),
        ("lab_sample", answers(test_result="positive", sample_barcode="B1")),
        ("lab_sample", answers(test_result="dk", sample_barcode="B1")),
        ("lab_sample", answers(test_result="negative", sample_barcode="NA")),
    ]
    rows = [
        make_submission(n, f"k{n}", form_id=form_id, answers=form_answers)
        for n, (form_id, form_answers) in enumerate(entries)
    ]
    metrics_df = queries.monitoring_reports(
        spark, write_tables(tmp_path, submissions=rows)
    )

    def get_amounts(report_name: str) -> list[float]:
        return [
            row.amount
            for row in metrics_df.filter(metrics_df.report == report_name).collect()
        ]

    assert get_amounts("pharmacy") == [3, 2, 100, 20, 80]
    assert get_amounts("laboratory") == [3, 1, 1, 0, 1, 1, 1]


def test_invalid_dates_count_as_neither_timely_nor_late(spark, tmp_path):
    days = ["2023-11-20", "2023-11-01", "1970-01-01", "2024-01-01", "NA"]
    rows = [make_submission(n, f"k{n}", todays_date=day) for n, day in enumerate(days)]
    metrics_df = queries.monitoring_reports(
        spark, write_tables(tmp_path, submissions=rows)
    )
    amounts = dict(
        metrics_df.filter("report = 'data_operations'")
        .select("measure", "amount")
        .collect()
    )
    assert [
        amounts[measure] for measure in ("timely_uploads", "late_uploads", "misdated")
    ] == [1, 1, 3]


def get_confidence_intervals(
    spark, is_share: bool, **strata: list[tuple[int, int]]
) -> dict:
    rows = [
        ("outcome", is_share, stratum, cluster, *counts)
        for stratum, clusters in strata.items()
        for cluster, counts in enumerate(clusters)
    ]
    columns = ["outcome", "is_share", "stratum", "cluster", "cases", "exposure"]
    estimates = analysis.estimate_ratios(spark.createDataFrame(rows, columns)).collect()
    return {row.stratum: (row.ci_low, row.ci_high) for row in estimates}


def test_independent_observations_yield_wilson_intervals(spark):
    intervals = get_confidence_intervals(
        spark,
        True,
        some=[(1, 1)] * 81 + [(0, 1)] * 182,
        none=[(0, 1)] * 20,
        every=[(1, 1)] * 20,
        alone=[(1, 2)],
    )
    # Wilson score intervals for 81/263 and 0/20, from Newcombe (1998).
    assert intervals["some"] == pytest.approx((0.2553, 0.3662), abs=2e-4)
    assert intervals["none"] == (0, pytest.approx(0.1611, abs=1e-4))
    assert intervals["every"] == (pytest.approx(1 - 0.1611, abs=1e-4), 1)
    assert intervals["alone"] == (None, None)


def test_homogeneous_clusters_count_as_one_observation_each(spark):
    intervals = get_confidence_intervals(
        spark, True, clustered=[(10, 10), (0, 10)] * 8, single=[(1, 1), (0, 1)] * 8
    )
    assert intervals["clustered"] == pytest.approx(intervals["single"])


def test_rate_upper_bound_is_positive_without_cases_and_not_capped_at_one(spark):
    intervals = get_confidence_intervals(
        spark, False, none=[(0, 500)] * 2, many=[(8, 4)] * 2
    )
    z = 1.959964
    margin = z * math.sqrt(16 + z * z / 4)
    assert intervals["none"] == (0, pytest.approx(z * z / 1000))
    assert intervals["many"] == pytest.approx(
        [(16 + z * z / 2 + offset) / 8 for offset in (-margin, margin)]
    )


def test_analysis_counts_only_valid_readings_of_known_households(spark, tmp_path):
    individuals = [
        {"extid": "a", "answers": answers(safety_status="in", age_years="3")},
        {"extid": "b", "answers": answers(safety_status="refusal")},
        {"extid": "c", "answers": answers(safety_status="dk")},
        {"extid": None},
    ]
    entries = [
        {
            "form_id": "efficacy",
            "answers": answers(test_result="positive", temperature_c="38,5"),
        },
        {
            "form_id": "efficacy",
            "answers": answers(test_result="negative", temperature_c="385"),
        },
        {"form_id": "efficacy", "answers": answers(test_result="invalid")},
        {
            "form_id": "efficacy",
            "answers": answers(test_result="positive"),
            "hhid": "00000000",
        },
        {"form_id": "adverse_event", "answers": answers(severity="severe")},
        {"individuals": individuals},
    ]
    data_dir = write_tables(
        tmp_path,
        submissions=[
            make_submission(n, f"k{n}", **entry) for n, entry in enumerate(entries)
        ],
        metadata_safety=[{"extid": "a", "sex": "female"}] * 2,
        household_arms=[
            {"hhid": "h1", "cluster_id": "c", "arm": arm} for arm in ("control", None)
        ],
    )
    rows = queries.study_analysis(spark, data_dir).collect()
    counts = {(row.outcome, row.stratum): (row.cases, row.exposure) for row in rows}
    assert counts["test_positivity", "all"] == (1, 2)
    assert counts["test_positivity", "arm=control"] == (1, 2)
    assert counts["left_out", "form_id=efficacy"] == (1, 4)
    assert counts["fever", "month=2023-11"] == (1, 1)
    assert counts["retention", "all"] == (1, 2)
    assert counts["retention", "sex=female"] == counts["retention", "age=0-4"] == (1, 1)
    assert counts["adverse_events_severe", "all"] == (1, 4)
    assert counts["adverse_events_mild", "all"] == (0, 4)


def test_strata_sum_to_outcome_totals(spark, data_dir):
    rows = queries.study_analysis(spark, data_dir).collect()
    for total in (row for row in rows if row.stratum == "all"):
        strata = [
            row for row in rows if row.outcome == total.outcome and row is not total
        ]
        dimension_count = len({row.stratum.split("=")[0] for row in strata})
        assert sum(row.cases for row in strata) == dimension_count * total.cases
        assert sum(row.exposure for row in strata) == dimension_count * total.exposure
        assert total.ci_low <= total.estimate <= total.ci_high


def test_example_queries_and_saved_views_run_on_loaded_tables_and_form_files(
    spark, tmp_path
):
    csv_bodies = {
        "safety": "KEY,hhid\nv1,h1\nv2,NA\nv3,h3\n",
        "safety-repeat_individual": 'parent_key,extid\nv1,a\nv1,""\nv2,b\nv2,c\nv3,"NA"\n',
    }
    data_dir = write_tables(
        tmp_path,
        form_safety=[{"instance_key": "v1", "hhid": "h1"}],
        safety_repeat_individual=[
            {"parent_key": "v1", "extid": extid} for extid in "aab"
        ],
        metadata_safety=[{"extid": "a", "starting_safety_status": "in"}],
        icf_hist=[
            {"run_date": f"2023-11-0{day}", "most_recent_visit": "V1"}
            for day in (4, 5, 6)
        ],
        form_files=[
            dict(
                object_key=f"s/clean-form/safety/{name}.csv",
                body=body,
                modified_at=parse_timestamp("11-01"),
            )
            for name, body in csv_bodies.items()
        ],
    )
    assert_rows_equal(
        queries.analyst_sql_session(spark, data_dir),
        [("loaded", name, 2, 1, 1, 1, 2) for name in ("members", "view")]
        + [("files", name, 2, 3, 2, 3, 3) for name in ("members", "view")]
        + [
            ("loaded", "status", 2, 2, 1, 1, None),
            ("files", "status", 2, 1, 1, 1, None),
        ]
        + [(source, "history", 2, 2, 0, 1, None) for source in ("loaded", "files")],
    )
    history_df = spark.sql(analyst_sql.EXAMPLE_QUERIES["history"])
    assert history_df.first().asDict() == {
        "extid": None,
        "starting_safety_status": "V1",
    }
