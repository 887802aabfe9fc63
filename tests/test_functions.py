import os
from datetime import date

from pyspark.sql.functions import col, explode, expr, lit

from fieldlake.functions import dates, names, text
from fieldlake.functions.answers import first_answer
from fieldlake.sources.storage import encode_path_segment
from tests.support.rows import parse_timestamp


def apply_column_function(spark, function, values):
    df = spark.range(1).select(explode(lit(list(values))).alias("value"))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def test_date_parsers_reject_invalid_and_malformed_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2023-1-5",
        "2023",
        " 2023-01-05",
        "2023-01-05\n",
        "0000-01-01",
        None,
    ]
    assert (
        apply_column_function(
            spark, dates.iso_date, invalid_dates + ["2023-01-05 10:00:00"]
        )
        == [None] * 8
    )
    assert apply_column_function(spark, dates.iso_date, ["2024-02-29"]) == [
        date(2024, 2, 29)
    ]
    timestamps = ["2023-01-05 23:59:59", "2023-01-05 24:00:00", "2023-01-05T10:00:00"]
    assert apply_column_function(spark, dates.form_date, timestamps) == [
        date(2023, 1, 5),
        None,
        None,
    ]


def test_timestamp_functions_ignore_session_timezone_dst(spark):
    before_dst = dates.timestamp_ntz_literal(parse_timestamp("03-12 01:30"))
    in_dst_gap = dates.timestamp_ntz_literal(parse_timestamp("03-12 02:30:00.000001"))
    result_df = spark.range(1).select(
        dates.micros_between(before_dst, in_dst_gap),
        dates.epoch_hour(in_dst_gap) - dates.epoch_hour(before_dst),
        dates.format_timestamp(in_dst_gap),
    )
    assert tuple(result_df.first()) == (3_600_000_001, 1, "12-03-2023 02:30:00")


def test_format_percent_matches_python_formatting(spark):
    fractions_df = spark.range(4_001).select(
        col("id"), explode(lit([4_000, 4_096, 7_919]))
    )
    numerator, denominator = col("id"), col("col")
    result_df = fractions_df.select(
        numerator,
        denominator,
        text.format_percent(100 * (numerator / denominator)),
        text.format_percent(100 * numerator / denominator),
    )
    for n, total, divided_first, multiplied_first in result_df.collect():
        assert divided_first == f"{100 * (n / total):.1f}%"
        assert multiplied_first == f"{100 * n / total:.1f}%"


def test_plain_decimals(spark):
    values = ["-0.50", "007", "12,5", "1e1", " 3", "3.", ".5", "٣", "3\n", "+3", "NaN"]
    assert (
        apply_column_function(spark, text.plain_decimal, values)
        == [-0.5, 7.0] + [None] * 9
    )


def test_worker_id_uppercases_ascii_only(spark):
    assert apply_column_function(spark, text.worker_id, [" w1 ", "wé", "\tw1"]) == [
        "W1",
        "Wé",
        "\tW1",
    ]


def test_file_stem_matches_python_splitext(spark):
    filenames = [
        "a.csv",
        "a.csv.bak",
        ".csv",
        "..a.csv",
        "a",
        "a.",
        "a..csv",
        "",
        "...",
    ]
    stems = apply_column_function(
        spark, names.file_stem, [f"s/x.y/{filename}" for filename in filenames]
    )
    assert stems == [os.path.splitext(filename)[0] for filename in filenames]


def test_state_machine_is_null_when_run_name_has_too_few_segments(spark):
    assert apply_column_function(
        spark, names.machine_of_run, ["a:s:execution:M:1", ":1", "M"]
    ) == ["M", "", None]


def test_first_answer_does_not_skip_nulls(spark):
    answers_sql = (
        "array(('q' question, string(NULL) answer), ('q' question, 'b' answer))"
    )
    result_df = spark.range(1).select(
        first_answer(expr(answers_sql), "q"), first_answer(expr(answers_sql), "x")
    )
    assert tuple(result_df.first()) == (None, None)


def test_encoded_path_segments_are_unique_and_path_safe():
    edge_cases = ["", "%", "..", "a/b", "a%2Fb", "_a", "*", "é"]
    encoded = [encode_path_segment(name) for name in edge_cases]
    assert len(set(encoded)) == len(edge_cases)
    assert not any(set(name) & set("/.*") or name.startswith("_") for name in encoded)
    assert encode_path_segment("bednet-check_2") == "bednet-check_2"
