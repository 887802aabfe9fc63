"""Daily form digest: total, same-day and past-week submission counts for each form file."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from fieldlake.errors import InvalidInput
from fieldlake.functions.dates import timestamp_ntz_literal
from fieldlake.functions.messages import (
    build_json_message,
    concat_ordered_lines,
    format_monospaced_table,
    format_table_row,
)
from fieldlake.functions.names import extract_site_from_key
from fieldlake.operators.ordered import position, scan_in_order
from fieldlake.plans.forms.files import check_files, extract_form_id, is_form_file
from fieldlake.sources.bucket import read_bucket
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.workspace import materialize

RECENT_WINDOW = timedelta(days=7)
COUNT_COLUMNS = ("submissions_total", "submissions_today", "submissions_p7d")
REJECTED_VERDICTS = ("empty", "no_date_column", "bad_dates")


def count_submissions(form_files: DataFrame, run_time: datetime) -> DataFrame:
    """Validate each file and count its submissions in a single pass.

    Dates are treated as midnight timestamps and are recent if at most seven days before
    ``run_time``. The date one week ago therefore counts only in a midnight run, and future dates
    always count.
    """
    counts = check_files(
        form_files.select("object_key", "body"),
        submissions_today=col("day") == run_time.date(),
        submissions_p7d=col("day").cast("timestamp_ntz")
        >= timestamp_ntz_literal(run_time - RECENT_WINDOW),
    )
    return materialize(counts.withColumnRenamed("records", "submissions_total"))


def rank_forms(counts: DataFrame) -> DataFrame:
    """Rank each site's valid files with recent submissions by descending past-week count.

    Ranking is range-partitioned, so a site's files are distributed even when their counts tie.
    """
    active = counts.filter(
        (col("verdict") == "ok") & (col("submissions_p7d") > 0)
    ).select(
        "object_key",
        extract_site_from_key(col("object_key")).alias("site"),
        extract_form_id(),
        *COUNT_COLUMNS,
    )
    ranked = scan_in_order(
        active.withColumn("busiest_first", -col("submissions_p7d")),
        ["site"],
        ["busiest_first", "object_key"],
        place=position(),
    )
    return ranked.select(*active.columns, col("place").cast("int"))


def publish_digest(
    spark: SparkSession,
    bucket: str,
    run_time: datetime,
    output_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Write and return the digest of the form files under ``bucket``.

    Files that are empty, lack a date column or contain an unparseable date are excluded entirely
    and listed under ``rejected``. With ``strict``, any rejection fails the run before the digest
    is written.
    """
    counts = count_submissions(read_bucket(spark, bucket, is_form_file()), run_time)
    rejected = counts.filter(col("verdict").isin(*REJECTED_VERDICTS)).select(
        "object_key", col("verdict").alias("reason"), "bad_dates"
    )
    rejected = overwrite_parquet(rejected, f"{output_folder}/rejected")
    if strict and (first_rejected := rejected.first()):
        raise InvalidInput(
            f"{first_rejected.object_key} was rejected: {first_rejected.reason}"
        )
    return overwrite_parquet(rank_forms(counts), f"{output_folder}/digest")


def build_site_messages(digest: DataFrame, day: date) -> DataFrame:
    """Build one chat message per site from that site's digest rows."""
    title = lit(f"*{day} Daily Form Updates (with submissions past 7 days):*")
    lines = concat_ordered_lines(
        col("place"), format_table_row(col("fid"), *map(col, COUNT_COLUMNS))
    )
    text = concat_ws(
        "\n",
        title,
        format_monospaced_table(format_table_row("fid", *COUNT_COLUMNS), lines),
    )
    return digest.groupBy(col("site").alias("audience")).agg(
        title.alias("title"),
        count("*").alias("table_rows"),
        F.sum("submissions_p7d").alias("headline"),
        build_json_message(text).alias("payload"),
    )
