"""Test the form file jobs against reference results parsed with Python's csv module."""

import re
from collections import defaultdict

import pytest

from fieldlake.errors import InvalidInput
from fieldlake.plans.forms import digest, queries
from fieldlake.plans.forms.catalog import refresh_form_tables
from fieldlake.plans.forms.files import find_form_files
from fieldlake.plans.forms.manual_files import import_manual_files
from fieldlake.sources.bucket import list_objects, read_csv_objects
from tests.support.compare import assert_rows_equal
from tests.support.form_files import (
    expected_digest,
    parse_csv,
    parse_date,
    read_stored_files,
)
from tests.support.rows import parse_timestamp, create_df, read_rows, write_bucket


def test_digest(spark, data_dir):
    assert_rows_equal(
        queries.form_submissions(spark, data_dir), expected_digest(data_dir)
    )


def test_validation(spark, data_dir):
    expected = []
    for file in read_stored_files(data_dir):
        verdicts = {
            "empty": not file.header,
            "no_date_column": file.bad_dates is None,
            "bad_dates": file.bad_dates,
            "no_records": not file.records,
            "ok": True,
        }
        verdict = next(name for name, applies in verdicts.items() if applies)
        result = (verdict, len(file.records), file.bad_dates)
        is_stale = file.modified_at < parse_timestamp("11-30 09:00")
        expected.append(
            (file.key, *(result if file.is_form else ("ignored", None, None)), is_stale)
        )
    assert_rows_equal(queries.form_file_validation(spark, data_dir), expected)


def test_union_of_records(spark, data_dir):
    expected = []
    for file in filter(lambda file: file.is_form, read_stored_files(data_dir)):
        for row_number, record in enumerate(file.records, 1):
            cleaned = {
                name: value for name, value in record.items() if value not in ("", "NA")
            }
            cleaned["todays_date"] = parse_date(cleaned.get("todays_date"))
            values = map(cleaned.get, ["key", "todays_date", "hhid", "wid", "notes"])
            expected.append((file.key, row_number, file.fid, *values))
    assert_rows_equal(queries.form_records_union(spark, data_dir), expected)


def test_column_profile(spark, data_dir):
    files_by_form = defaultdict(list)
    for file in read_stored_files(data_dir):
        if file.is_form and file.header:
            files_by_form[file.fid].append(file)
    expected = []
    for fid, files in files_by_form.items():
        for name in {name for file in files for name in file.header}:
            files_with_column = [file for file in files if name in file.header]
            values = [
                record[name] for file in files_with_column for record in file.records
            ]
            non_null = [value for value in values if value not in ("", "NA")]
            numeric_count = sum(
                bool(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)) for value in non_null
            )
            expected.append(
                (
                    fid,
                    name,
                    len(files_with_column),
                    len(files) - len(files_with_column),
                    len(values) - len(non_null),
                )
                + (
                    len(non_null),
                    len(set(non_null)),
                    numeric_count,
                    max(map(len, non_null), default=None),
                )
            )
    assert_rows_equal(queries.form_column_profile(spark, data_dir), expected)


def test_catalog_refresh_loads_all_records_and_is_idempotent(spark, data_dir, tmp_path):
    files_by_table = defaultdict(list)
    for file in read_stored_files(data_dir):
        match file.key.split("/"):
            case [_, "clean-form", folder, name] if file.header and re.fullmatch(
                rf"{re.escape(folder)}(-repeat_.+)?\.csv", name
            ):
                files_by_table[file.fid.lower().replace("-", "_")].append(file)
    expected = []
    for table, files in files_by_table.items():
        columns = sorted({name.lower() for file in files for name in file.header})
        record_count = sum(len(file.records) for file in files)
        expected.append(("clean_form", table, ",".join(columns), record_count))
    for source, sql_name in [
        ("metadata_safety", ("metadata", "safety")),
        ("icf_hist", ("metadata", "icf_hist")),
        ("ext_workers", ("ext_data", "workers")),
    ]:
        rows = read_rows(data_dir, source)
        expected.append((*sql_name, ",".join(sorted(rows[0])), len(rows)))

    for _ in range(2):
        assert_rows_equal(
            queries.form_catalog_refresh(spark, data_dir, str(tmp_path)), expected
        )
    raw_rows = [
        (row.get("key"), row.get("wid"))
        for file in files_by_table["safety"]
        for row in file.records
    ]
    assert_rows_equal(
        spark.sql("SELECT key, wid FROM clean_form.safety"),
        [[None if value in ("", "NA") else value for value in row] for row in raw_rows],
    )


@pytest.fixture(scope="module")
def bodies(awkward_dir):
    return {
        row["object_key"]: row["body"] for row in read_rows(awkward_dir, "form_files")
    }


def test_bucket_listing_includes_empty_and_hidden_files(spark, bodies, tmp_path):
    objects_df = list_objects(spark, write_bucket(tmp_path, bodies))
    assert_rows_equal(
        objects_df, [(key, len(body.encode())) for key, body in bodies.items()]
    )


@pytest.mark.parametrize("piece_bytes", [2, 37, 5_000])
def test_csv_chunks_repeat_header_and_contain_each_record_once(
    spark, bodies, tmp_path, piece_bytes
):
    bodies = {
        key: bodies[key].replace("long " * 1_990, "") for key in bodies if ".csv" in key
    }
    bucket = write_bucket(tmp_path, bodies)
    records_by_key = defaultdict(list)
    for key, chunk in read_csv_objects(
        list_objects(spark, bucket), bucket, piece_bytes
    ).collect():
        assert parse_csv(chunk)[:1] == parse_csv(bodies[key])[:1]
        records_by_key[key] += parse_csv(chunk)[1:]
    assert {key: sorted(records) for key, records in records_by_key.items()} == {
        key: sorted(parse_csv(body)[1:]) for key, body in bodies.items()
    }


def test_digest_reports_invalid_files_as_rejected(spark, awkward_dir, bodies, tmp_path):
    bucket = write_bucket(tmp_path, bodies)
    digest_df = digest.publish_digest(
        spark, bucket, parse_timestamp("11-30 21:00"), f"{tmp_path}/out"
    )
    assert_rows_equal(digest_df, expected_digest(awkward_dir))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/rejected").select("object_key"),
        [
            (file.key,)
            for file in read_stored_files(awkward_dir)
            if file.is_form and file.bad_dates != 0
        ],
    )


def test_strict_digest_fails_on_invalid_file(spark, tmp_path):
    bucket = write_bucket(
        tmp_path, {"s/clean-form/a/a.csv": "todays_date\n2023-02-30\n"}
    )
    with pytest.raises(InvalidInput, match="a.csv was rejected: bad_dates"):
        digest.publish_digest(
            spark,
            bucket,
            parse_timestamp("11-30 21:00"),
            f"{tmp_path}/out",
            strict=True,
        )
    assert not (tmp_path / "out/digest").exists()


@pytest.mark.parametrize("run_time, recent", [("11-30 00:00", 3), ("11-30 00:01", 2)])
def test_seven_day_window_includes_start_date_only_at_midnight(spark, run_time, recent):
    body = "todays_date\n2023-11-22\n2023-11-23\n2023-11-30\n2025-01-01\nNA\n"
    files_df = create_df(
        spark, "form_files", [{"object_key": "s/clean-form/a/a.csv", "body": body}]
    )
    counts_df = digest.count_submissions(files_df, parse_timestamp(run_time))
    assert_rows_equal(counts_df.select(*digest.COUNT_COLUMNS), [(5, 1, recent)])


def test_ranking_breaks_ties_by_object_key(spark):
    keys = [f"s/clean-form/f{i:03}/f{i:03}.csv" for i in range(300)]
    rows = [(key, "ok", 9, 0, 2 if key == keys[-1] else 1) for key in reversed(keys)]
    counts_df = spark.createDataFrame(
        rows, ["object_key", "verdict", *digest.COUNT_COLUMNS]
    )
    ranked_df = digest.rank_forms(counts_df).select("place", "object_key")
    assert_rows_equal(ranked_df, list(enumerate([keys[-1], *keys[:-1]], 1)))


def test_multi_megabyte_field_is_read_intact(spark, tmp_path):
    notes = '""quoted"",\n' * 300_000
    body = f'n,todays_date\n"{notes}",2023-11-30'
    bucket = write_bucket(tmp_path, {"s/clean-form/a/a.csv": body})
    for chunk_bytes in (1_000_000, 10_000_000):
        chunks_df = read_csv_objects(list_objects(spark, bucket), bucket, chunk_bytes)
        counts_df = digest.count_submissions(chunks_df, parse_timestamp("11-30 21:00"))
        assert_rows_equal(
            counts_df.select("verdict", *digest.COUNT_COLUMNS), [("ok", 1, 1, 1)]
        )


def test_escaped_table_names_and_column_case_conflicts_are_logged(
    spark, tmp_path, caplog
):
    file = {"object_key": "s/clean-form/a b/a b.csv", "body": "Visit,visit\nV1,\n,V2\n"}
    table_names = refresh_form_tables(
        create_df(spark, "form_files", [file]), str(tmp_path)
    )
    assert_rows_equal(spark.table(table_names["a b"]), [("V1",), ("V2",)])
    assert (
        "as clean_form.a_x20b" in caplog.text
        and "['visit'] in several ways" in caplog.text
    )


def test_manual_import_creates_tables_and_reports_invalid_files(spark, tmp_path):
    valid_files = {
        "Drug Lots (new).CSV": 'Lot,note,\n007,"two\nlines",NA\n,,\n',
        "kept.csv": "a\n1\n",
    }
    invalid_files = {
        "x y.csv": "a",
        "X-Y.csv": "a",
        "blank.csv": "",
        "twice.csv": "a,A",
        "!.csv": "a",
    }
    input_dir = write_bucket(tmp_path, valid_files | invalid_files)
    warehouse_dir = f"{tmp_path}/tables"
    report = import_manual_files(spark, input_dir, warehouse_dir)
    assert report.rejected.keys() == invalid_files.keys()
    lots_df = spark.table("ext_data.drug_lots_new")
    assert lots_df.columns == ["Lot", "note", "_c2"]
    assert_rows_equal(lots_df, [("007", "two\nlines", "NA"), (None, None, None)])

    write_bucket(tmp_path, {"Drug Lots (new).CSV": "batch\n b \n", "kept.csv": ""})
    import_manual_files(spark, input_dir, warehouse_dir)
    [lot] = spark.table("ext_data.drug_lots_new").collect()
    assert lot.asDict() == {"batch": " b "}
    assert_rows_equal(spark.table("ext_data.kept"), [("1",)])


def test_find_form_files_filters_by_object_key(spark):
    form_ids_by_key = {
        "s/clean-form/a/a.csv": "a",
        "s/clean-form-old/b.csv.bak": "b.csv",
    }
    ignored_keys = [
        "s/raw-form/a/a.csv",
        "s/clean-form/a/a-repeat_x.csv",
        "s/clean-form/a.CSV",
        "a.csv",
    ]
    files_df = create_df(
        spark,
        "form_files",
        [{"object_key": key} for key in [*form_ids_by_key, *ignored_keys]],
    )
    assert_rows_equal(
        find_form_files(files_df),
        [(key, "s", form_id) for key, form_id in form_ids_by_key.items()],
    )
