"""Import manually delivered CSV files as tables in the ext_data schema."""

import logging
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    length,
    lit,
    nullif,
    posexplode,
    zeroifnull,
)

from fieldlake.plans.forms.layouts import MAX_COLUMNS, staged_by_dataset
from fieldlake.sources.bucket import read_bucket
from fieldlake.sources.catalog import create_schemas, register_text_table
from fieldlake.sources.form_csv import parse_header, extract_columns
from fieldlake.sources.sinks import overwrite_parquet, run_concurrently

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImportReport:
    """The SQL name of each imported table and the rejection reason for each skipped file."""

    tables: dict[str, str]
    rejected: dict[str, str]


def table_name(file: str) -> str:
    """Derive a file's table name, e.g. 'Household-Arms (v2).csv' becomes 'household_arms_v2'."""
    stem = file.rpartition("/")[2].rpartition(".")[0]
    return re.sub("[^a-z0-9]+", "_", stem.lower()).strip("_")


def import_manual_files(
    spark: SparkSession, folder: str, warehouse: str
) -> ImportReport:
    """Write and register each CSV file under ``folder`` as a Parquet table of string columns.

    Each table takes its columns from the file's header and overwrites any previous import. Empty
    strings become null; all other values are preserved. A file that cannot be imported is reported,
    and any existing table with the same name is left unchanged.
    """
    files = read_bucket(spark, folder, col("object_key").ilike("%.csv")).toDF(
        "dataset", "body"
    )
    create_schemas(spark)
    with staged_by_dataset(files) as (staged, read_dataset):
        header = F.max(F.slice(parse_header(col("body")), 1, MAX_COLUMNS + 1))
        headers = dict(sorted(staged.groupBy("dataset").agg(header).collect()))
        files_per_table = Counter(
            table_name(file) for file, names in headers.items() if names
        )
        reasons = {
            file: _get_rejection_reason(table_name(file), names, files_per_table)
            for file, names in headers.items()
        }
        accepted = [file for file, reason in reasons.items() if not reason]

        def import_file(file: str) -> str:
            column_map = {f"c{index}": name for index, name in enumerate(headers[file])}
            records = extract_columns(
                read_dataset(file).select("body"), column_map
            ).filter("record_no > 0")
            values = [
                nullif(alias, lit("")).alias(column_map[alias] or f"_{alias}")
                for alias in column_map
            ]
            path = f"{warehouse}/{table_name(file)}"
            stored = overwrite_parquet(records.select(*values), path)
            return register_text_table(spark, "ext_data", path, stored.columns)

        sql_names = run_concurrently(spark, import_file, accepted)
    rejected = {file: reason for file, reason in reasons.items() if reason}
    for file, reason in rejected.items():
        logger.warning("%s was not imported: %s", file, reason)
    return ImportReport(dict(zip(map(table_name, accepted), sql_names)), rejected)


def _get_rejection_reason(
    table: str, header: list[str] | None, files_per_table: Counter
) -> str | None:
    if not header:
        return "it has no header"
    if not table:
        return "its name has no letter or digit"
    if files_per_table[table] > 1:
        return f"another file would be the table {table} too"
    if len(header) > MAX_COLUMNS:
        return f"it has over {MAX_COLUMNS} columns"
    if len({name.lower() for name in header}) < len(header):
        return "its header has a name twice"
    return None


def profile_table_columns(table: DataFrame) -> DataFrame:
    """Compute the completeness and cardinality of each string column, even for an empty table."""
    cells = table.select(
        posexplode(array("*")).alias("index", "value"), lit(1).alias("rows")
    )
    column_indexes = table.sparkSession.range(len(table.columns)).select(
        col("id").cast("int")
    )
    return (
        cells.union(column_indexes.select("id", lit(None), lit(0)))
        .groupBy(
            lit(table.columns)[col("index")].alias("column_name"),
            (col("index") + 1).alias("column_no"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            count("value").alias("filled"),
            count_distinct("value").alias("distinct_values"),
            zeroifnull(F.sum(length("value"))).alias("total_chars"),
        )
    )
