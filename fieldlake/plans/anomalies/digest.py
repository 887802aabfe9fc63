"""The daily anomalies digest: completion per form, the overall burn rate and two top-ten lists.

The same anomaly is reported repeatedly, so every metric counts distinct resolution ids.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    nullif,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from fieldlake.functions.messages import (
    build_json_message,
    concat_ordered_lines,
    format_monospaced_table,
    format_table_row,
)
from fieldlake.functions.text import format_percent
from fieldlake.sources.csv_files import read_csv_columns
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.workspace import materialize

# The baseline census is closed, and its anomalies are no longer worked on.
CLOSED_FORMS = ("v0demography", "v0demography-repeat_individual")

TOP_N = 10

DETECTION_COLUMNS = """
    resolution_id string, form_id string, anomalies_id string, anomalies_reports_to_wid string
"""
RESOLUTION_COLUMNS = "resolution_id string, form_id string"

# Heading and column headers for each section of the chat message.
_SECTIONS = {
    "total": ("*Anomalies Burn Rate:*", ("", "anomalies", "resolved", "burn_rate")),
    "completion": (
        "*Anomalies Completion:*",
        ("form_id", "anomalies", "resolved", "completion"),
    ),
    "top_anomalies": ("*Top 10 Anomalies:*", ("anomalies_id", "anomalies")),
    "top_workers": ("*Top 10 Workers with most anomalies:*", ("wid", "anomalies")),
}


def count_anomalies_by_value(df: DataFrame, *columns: str) -> DataFrame:
    """Count distinct ``anomalies`` per value (``item``) of each ``column`` in a single pass."""
    resolution_id = nullif("resolution_id", lit("")).alias("resolution_id")
    return (
        df.unpivot([resolution_id], list(columns), "column", "item")
        .filter(col("item") != "")
        .groupBy("column", "item")
        .agg(count_distinct("resolution_id").alias("anomalies"))
    )


def _join_form_counts(
    detected_counts: DataFrame, resolved_counts: DataFrame, how: str
) -> DataFrame:
    def select_open_forms(counts: DataFrame, count_alias: str) -> DataFrame:
        is_open_form = (col("column") == "form_id") & ~col("item").isin(*CLOSED_FORMS)
        return counts.filter(is_open_form).select(
            "item", col("anomalies").alias(count_alias)
        )

    return select_open_forms(detected_counts, "anomalies").join(
        select_open_forms(resolved_counts, "resolved"), "item", how
    )


def compute_completion_rates(
    detected_counts: DataFrame, resolved_counts: DataFrame
) -> DataFrame:
    """Compute the percentage of anomalies resolved for each open form that has detections."""
    completion_rate = try_divide("resolved", col("anomalies") + col("resolved"))
    form_counts = _join_form_counts(detected_counts, resolved_counts, "left")
    return form_counts.withColumn(
        "percent_text", format_percent(zeroifnull(100 * completion_rate))
    )


def burn_rate(detected_counts: DataFrame, resolved_counts: DataFrame) -> DataFrame:
    """Compute the overall percentage resolved, including forms that only have resolutions."""
    totals = _join_form_counts(detected_counts, resolved_counts, "full").agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in ("anomalies", "resolved")]
    )
    percent = try_divide(100 * col("resolved"), col("anomalies") + col("resolved"))
    return totals.withColumn("percent_text", format_percent(percent))


def get_top_items(detected_counts: DataFrame, column: str) -> DataFrame:
    """Return the ``TOP_N`` values of ``column`` by anomaly count."""
    items = detected_counts.filter(col("column") == column).select("item", "anomalies")
    return items.orderBy(desc("anomalies"), "item").limit(TOP_N)


def build_digest(detections: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Build the four digest sections as one DataFrame, reading each input once."""
    detected_counts = materialize(
        count_anomalies_by_value(
            detections, "form_id", "anomalies_id", "anomalies_reports_to_wid"
        )
    )
    resolved_counts = materialize(count_anomalies_by_value(resolutions, "form_id"))
    digest = compute_completion_rates(detected_counts, resolved_counts).withColumn(
        "section", lit("completion")
    )
    for section, section_df in {
        "total": burn_rate(detected_counts, resolved_counts).withColumn(
            "item", lit("all")
        ),
        "top_anomalies": get_top_items(detected_counts, "anomalies_id"),
        "top_workers": get_top_items(detected_counts, "anomalies_reports_to_wid"),
    }.items():
        section_df = section_df.withColumn("section", lit(section))
        digest = digest.unionByName(section_df, allowMissingColumns=True)

    by_count = when(col("section") != "completion", col("anomalies")).desc()
    rank = row_number().over(Window.partitionBy("section").orderBy(by_count, "item"))
    return digest.select(
        "section", rank.alias("place"), "item", "anomalies", "resolved", "percent_text"
    )


def publish_digest(
    spark: SparkSession, detections_csv: str, resolutions_csv: str, output_path: str
) -> DataFrame:
    """Build the digest from the two CSV files, write it to Parquet and return it."""
    detections = read_csv_columns(spark, detections_csv, DETECTION_COLUMNS)
    resolutions = read_csv_columns(spark, resolutions_csv, RESOLUTION_COLUMNS)
    return overwrite_parquet(build_digest(detections, resolutions), output_path)


def build_digest_message(digest: DataFrame, report_date: date) -> DataFrame:
    """Format the digest as a single chat message for the ``all`` audience."""
    title = lit(f"*{report_date} Daily Anomalies Updates:*")
    section = col("section")
    cells = [col(name) for name in ("item", "anomalies", "resolved", "percent_text")]
    parts = [title]
    for name, (heading, column_headers) in _SECTIONS.items():
        line = when(section == name, format_table_row(*cells[: len(column_headers)]))
        table = format_monospaced_table(
            format_table_row(*column_headers), concat_ordered_lines(col("place"), line)
        )
        parts += [lit(heading), table]
    return digest.agg(
        lit("all").alias("audience"),
        title.alias("title"),
        count("*").alias("table_rows"),
        F.max(when(section == "total", col("anomalies"))).alias("headline"),
        build_json_message(concat_ws("\n", *parts)).alias("payload"),
    )
