from fieldlake.plans.anomalies import digest, ledger, sheets
from tests.support.compare import assert_rows_equal
from tests.support.form_files import read_csv_folder
from tests.support.rows import parse_timestamp, create_df


def reports(spark, detections, resolutions):
    """Build detection and resolution DataFrames from (resolution_id, form_id, timestamp) rows."""
    return [
        create_df(
            spark,
            table_name,
            [
                dict(zip(("resolution_id", "form_id", timestamp_col), row))
                for row in rows
            ],
        )
        for table_name, timestamp_col, rows in [
            ("anomalies_detection", "detected_at", detections),
            ("anomalies_resolution", "resolved_at", resolutions),
        ]
    ]


def test_digest_handles_unmatched_forms_closed_forms_and_null_ids(spark):
    detections = [
        ("1", "a"),
        ("1", "a"),
        ("2", "b"),
        (None, "c"),
        ("3", "v0demography"),
        ("4", None),
    ]
    resolutions = [("5", "a"), ("6", "only_resolved"), (None, "c")]
    assert_rows_equal(
        digest.build_digest(*reports(spark, detections, resolutions)),
        [
            ("completion", 1, "a", 1, 1, "50.0%"),
            ("completion", 2, "b", 1, None, "0.0%"),
            ("completion", 3, "c", 0, 0, "0.0%"),
            ("total", 1, "all", 2, 2, "50.0%"),
        ],
    )


def test_digest_burn_rate_is_null_for_empty_input(spark):
    assert_rows_equal(
        digest.build_digest(*reports(spark, [], [])), [("total", 1, "all", 0, 0, None)]
    )


def test_sheet_is_removed_when_last_open_anomaly_is_resolved(spark, tmp_path):
    def read_published_ids():
        sheet_dirs = tmp_path.glob("sheets/sheet=*")
        return {
            path.name: [row["resolution_id"] for row in read_csv_folder(path)]
            for path in sheet_dirs
        }

    detections = [("1", "a"), ("2", "no-form"), ("3", None), (None, "a")]
    sheets.publish_sheets(*reports(spark, detections, []), str(tmp_path))
    assert read_published_ids() == {
        "sheet=form-a": ["1"],
        "sheet=form-no-form": ["2"],
        "sheet=no-form": ["3"],
    }
    sheets.publish_sheets(
        *reports(spark, detections, [("1", "x"), ("2", None)]), str(tmp_path)
    )
    assert read_published_ids() == {"sheet=no-form": ["3"]}
    assert len(read_csv_folder(tmp_path / "without_id")) == 1


def test_ledger_marks_reopened_anomalies_and_ignores_duplicate_load(spark, tmp_path):
    loads = {
        "first": (
            [("1", "a", parse_timestamp("10-01 09:00")), (None, "a")],
            [("1", "a", parse_timestamp("10-02 09:00"))],
        ),
        "second": (
            [("1", "a", parse_timestamp("11-01 09:00")), ("2", None)],
            [("3", "b"), (None, "b")],
        ),
    }
    for load_id in ("first", "second", "first"):
        ledger.merge_load(*reports(spark, *loads[load_id]), load_id, str(tmp_path))
    assert_rows_equal(
        ledger.read_ledger(spark, str(tmp_path)).select(
            "resolution_id", "anomaly_state"
        ),
        [("1", "reopened"), ("2", "open"), ("3", "resolved_only")],
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine/*").count() == 2
