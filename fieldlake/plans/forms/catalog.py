"""Register form files as queryable tables in the clean_form SQL schema."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    regexp_extract,
    translate,
)

from fieldlake.functions.text import null_if_missing
from fieldlake.plans.forms.layouts import (
    collect_layouts,
    raise_if_too_wide,
    staged_by_dataset,
)
from fieldlake.sources.catalog import create_schemas, register_text_table
from fieldlake.sources.form_csv import parse_header, extract_columns
from fieldlake.sources.sinks import overwrite_parquet, run_concurrently
from fieldlake.sources.storage import encode_path_segment

logger = logging.getLogger(__name__)

# Matches <site>/clean-form/<form>/<form>.csv, or <form>-repeat_<group>.csv in the same directory.
_TABLE_FILE_PATTERN = r"\A[^/]+/clean-form/([^/]+)/(\1(?:-repeat_[^/]+)?)\.csv\z"


def is_table_file() -> Column:
    """Return whether ``object_key`` matches the table file pattern, excluding ad hoc copies."""
    return col("object_key").rlike(_TABLE_FILE_PATTERN)


def refresh_form_tables(files: DataFrame, warehouse_dir: str) -> dict[str, str]:
    """Write and register one Parquet table per form and repeat group, combining all sites.

    Each table's schema is the union of its files' columns, with lowercase names and string types.
    Missing columns, empty values and 'NA' become null. Returns the SQL name of each table.
    """
    spark = files.sparkSession
    table_name = translate(
        lower(regexp_extract("object_key", _TABLE_FILE_PATTERN, 2)), "-", "_"
    )
    table_files = files.filter(is_table_file()).select(
        table_name.alias("dataset"), "body"
    )
    create_schemas(spark)
    with staged_by_dataset(table_files) as (staged, read_dataset):
        layouts, too_wide = collect_layouts(staged, parse_header(col("body")))
        tables = [table for table, column_names in layouts.items() if column_names]

        def write_and_register(table: str) -> str:
            path = f"{warehouse_dir}/{encode_path_segment(table)}"
            records = overwrite_parquet(
                _parse_table_records(table, read_dataset(table), layouts[table]), path
            )
            sql_name = register_text_table(spark, "clean_form", path, records.columns)
            if sql_name != f"clean_form.{table}":
                logger.warning("SQL reaches the table %r as %s", table, sql_name)
            return sql_name

        sql_names = dict(
            zip(tables, run_concurrently(spark, write_and_register, tables))
        )
    raise_if_too_wide(too_wide)
    return sql_names


def _parse_table_records(
    table: str, files: DataFrame, column_names: list[str]
) -> DataFrame:
    """Parse records, coalescing columns whose names differ only in case, since SQL ignores case."""
    names_by_alias = {f"c{index}": name for index, name in enumerate(column_names)}
    columns_by_name = {}
    for alias, name in names_by_alias.items():
        columns_by_name.setdefault(name.lower(), []).append(null_if_missing(col(alias)))
    if duplicate_names := [
        name for name, columns in columns_by_name.items() if len(columns) > 1
    ]:
        logger.warning(
            "%s spells %s in several ways; the first filled value counts",
            table,
            duplicate_names,
        )
    records = extract_columns(files.select("body"), names_by_alias).filter(
        col("record_no") > 0
    )
    return records.select(
        *[
            coalesce(*columns_by_name[name]).alias(name)
            for name in sorted(columns_by_name)
        ]
    )


def describe_tables(
    spark: SparkSession, tables: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Return column names and row counts for ``tables``, a map of (schema, table) to SQL name."""
    summaries = []
    for (schema, table), sql_name in tables.items():
        df = spark.table(sql_name)
        summaries.append(
            df.agg(
                lit(schema).alias("schema_name"),
                lit(table).alias("table_name"),
                lit(",".join(sorted(df.columns))).alias("column_names"),
                count("*").alias("row_count"),
            )
        )
    return reduce(DataFrame.union, summaries)
