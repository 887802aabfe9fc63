"""Parse CSV files that each have their own header.

Spark's CSV reader applies one header to all files in a read, and one read per header would grow the
query plan with the number of sites. Instead, file contents are stored as rows and parsed with
regular expressions in the JVM, without a shuffle. Quoted fields may contain commas, newlines and
doubled quotes. A leading byte-order mark and blank lines are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'
_FIELD_AND_COMMA_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'


def _strip_leading_bom_and_newlines(body: Column) -> Column:
    return ltrim(body, lit("\ufeff\r\n"))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(body: Column) -> Column:
    """Return the column names of a CSV body, or null if it has no header."""
    first_record = regexp_extract(
        _strip_leading_bom_and_newlines(body), _RECORD_PATTERN, 0
    )
    return transform(split_raw_fields(nullif(first_record, lit(""))), unquote)


def split_records(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per record, with its ``record_no`` and raw ``fields``.

    The header is record 0. A file without a header yields one row with a null ``record_no``.
    """
    passthrough_columns = [name for name in files.columns if name != "body"]
    records = regexp_extract_all(
        _strip_leading_bom_and_newlines(col("body")), lit(_RECORD_PATTERN), 0
    )
    return files.select(
        *passthrough_columns, posexplode_outer(records).alias("record_no", "record")
    ).select(
        *passthrough_columns,
        "record_no",
        split_raw_fields(col("record")).alias("fields")
    )


def extract_columns(files: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Like ``split_records``, but return the selected columns instead of ``fields``.

    ``column_mapping`` maps each output column to a header name. A value is null only if its file
    lacks that name or the record is truncated.
    """
    header = parse_header(col("body"))
    positions = array(
        *[array_position("_header", name) - 1 for name in column_mapping.values()]
    )
    with_positions = files.withColumn("_header", header).select(
        *files.columns, positions.cast("array<int>").alias("_positions")
    )
    values = {
        column: unquote(get("fields", col("_positions")[index]))
        for index, column in enumerate(column_mapping)
    }
    return (
        split_records(with_positions).withColumns(values).drop("fields", "_positions")
    )
