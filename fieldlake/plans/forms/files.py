"""Inspect the form bucket. ``files`` has one row per stored file, with its object_key and body."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from fieldlake.functions.dates import form_date, timestamp_ntz_literal
from fieldlake.functions.names import (
    extract_area_from_key,
    file_stem,
    extract_site_from_key,
)
from fieldlake.functions.text import is_missing, is_plain_decimal, null_if_missing
from fieldlake.sources.form_csv import (
    parse_header,
    extract_columns,
    split_records,
    unquote,
)
from fieldlake.study import PULL_INTERVAL

# Columns shared by all forms, mapped to their CSV header names.
COMMON_COLUMNS = {
    "instance_key": "key",
    "todays_date": "todays_date",
    "hhid": "hhid",
    "wid": "wid",
    "notes": "notes",
}


def is_form_file() -> Column:
    """Check whether ``object_key`` is a form's parent CSV file rather than a repeat group's."""
    key = col("object_key")
    is_clean = coalesce(extract_area_from_key(key).startswith("clean-form"), lit(False))
    return is_clean & key.contains(".csv") & ~key.contains("-repeat")


def extract_form_id() -> Column:
    return file_stem(col("object_key")).alias("fid")


def find_form_files(files: DataFrame) -> DataFrame:
    """Return the site and form ID of each form file without reading its body."""
    site = extract_site_from_key(col("object_key")).alias("site")
    return files.filter(is_form_file()).select("object_key", site, extract_form_id())


def check_files(files: DataFrame, **count_conditions: Column) -> DataFrame:
    """Validate each file and return its ``verdict``, ``records`` and ``bad_dates``.

    Each keyword argument adds a count of the records matching a condition on the parsed date
    column ``day``. A file may be split into multiple chunks.
    """
    is_record = col("record_no") > 0
    raw_date = col("todays_date")
    counts = (
        extract_columns(files, {"todays_date": "todays_date"})
        .withColumn("day", form_date(raw_date))
        .groupBy(*[name for name in files.columns if name != "body"])
        .agg(
            (count("record_no") > 0).alias("has_header"),
            (count(raw_date) > 0).alias("has_dates"),
            count_if(is_record).alias("records"),
            count_if(is_record & ~is_missing(raw_date) & col("day").isNull()).alias(
                "bad_dates"
            ),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
    )
    verdict = (
        when(~col("has_header"), "empty")
        .when(~col("has_dates"), "no_date_column")
        .when(col("bad_dates") > 0, "bad_dates")
        .when(col("records") == 0, "no_records")
        .otherwise("ok")
    )
    result_columns = {
        "verdict": verdict,
        "bad_dates": when(col("has_dates"), col("bad_dates")),
    }
    return counts.withColumns(result_columns).drop("has_header", "has_dates")


def validate_files(files: DataFrame, now: datetime) -> DataFrame:
    """Classify each stored file and flag it as stale if it missed the latest pull."""
    checked = check_files(
        files.select(
            "object_key",
            (col("modified_at") < timestamp_ntz_literal(now - PULL_INTERVAL)).alias(
                "stale"
            ),
            when(is_form_file(), col("body")).alias("body"),
        )
    )
    return checked.select(
        "object_key",
        when(is_form_file(), col("verdict")).otherwise("ignored").alias("verdict"),
        when(is_form_file(), col("records")).alias("records"),
        "bad_dates",
        "stale",
    )


def union_records(files: DataFrame) -> DataFrame:
    """Return the common columns of all form records, with their source file and record number."""
    forms = files.filter(is_form_file()).select("object_key", extract_form_id(), "body")
    values = [null_if_missing(col(name)).alias(name) for name in COMMON_COLUMNS]
    return (
        extract_columns(forms, COMMON_COLUMNS)
        .filter(col("record_no") > 0)
        .select("object_key", col("record_no").cast("long"), "fid", *values)
        .withColumn("todays_date", form_date(col("todays_date")))
    )


def profile_columns(files: DataFrame) -> DataFrame:
    """Compute file coverage and value statistics for each form column across all sites."""
    forms = files.filter(is_form_file()).select(
        extract_form_id(), parse_header(col("body")).alias("header"), "body"
    )
    cells = split_records(forms).select(
        "fid",
        (col("record_no") == 0).alias("in_header"),
        posexplode(arrays_zip("header", "fields")).alias("column_index", "cell"),
    )
    in_header = col("in_header")
    value = col("value")
    value_counts = cells.groupBy(
        "fid",
        col("cell.header").alias("column_name"),
        when(~in_header, null_if_missing(unquote(col("cell.fields")))).alias("value"),
    ).agg(
        count_if(~in_header).alias("cells"),
        count_if(in_header).alias("headers"),
        # Each file has exactly one first column, so these sum to the form's file count.
        count_if(in_header & (col("column_index") == 0)).alias("first_in_header"),
    )

    def count_cells_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("cells"))))

    file_count = F.sum(F.sum("first_in_header")).over(Window.partitionBy("fid"))
    return value_counts.groupBy("fid", "column_name").agg(
        F.sum("headers").alias("files_with"),
        (file_count - F.sum("headers")).alias("files_without"),
        count_cells_where(value.isNull()).alias("missing"),
        count_cells_where(value.isNotNull()).alias("filled"),
        count(value).alias("distinct_values"),
        count_cells_where(is_plain_decimal(value)).alias("numeric_values"),
        F.max(length(value)).alias("max_length"),
    )
