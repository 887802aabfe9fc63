"""Column helpers for building the JSON messages that jobs queue for the team's chat."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)


def concat_ordered_lines(sort_key: Column, line: Column) -> Column:
    """Aggregate a group's non-null lines into a newline-separated string in ``sort_key`` order."""
    entry = when(
        line.isNotNull(), struct(sort_key.alias("position"), line.alias("line"))
    )
    return array_join(sort_array(collect_list(entry))["line"], "\n")


def format_table_row(label: Column | str, *values: Column | str) -> Column:
    """Format a monospaced table row as a label and right-aligned values, without truncation."""
    cells = [coalesce(lit(cell).cast("string"), lit("")) for cell in (label, *values)]
    return format_string("%-40s" + " %17s" * len(values), *cells)


def format_monospaced_table(header: Column, lines: Column) -> Column:
    return concat_ws("\n", lit("```"), header, lines, lit("```"))


def build_json_message(text: Column, **fields: Column) -> Column:
    """Build a JSON object with a 'text' field and any additional ``fields``."""
    extra_columns = [value.alias(name) for name, value in fields.items()]
    return to_json(
        struct(text.alias("text"), *extra_columns), {"ignoreNullFields": "false"}
    )
