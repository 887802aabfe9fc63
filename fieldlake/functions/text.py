"""Predicates and conversions for manually entered text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_number,
    lit,
    sha2,
    struct,
    to_json,
    translate,
    trim,
    when,
)

# Placeholders that form files and devices use for missing values.
MISSING_VALUE_MARKERS = ("", "NA")


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def is_missing(text: Column) -> Column:
    return text.isNull() | text.isin(*MISSING_VALUE_MARKERS)


def null_if_missing(text: Column) -> Column:
    return when(~text.isin(*MISSING_VALUE_MARKERS), text)


def is_plain_decimal(text: Column) -> Column:
    """Check whether the text is ASCII digits with an optional minus sign and fractional part."""
    return text.rlike(r"\A-?\d++(?:\.\d++)?\z")


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal as a double; return null for formats such as '12,5', '1e1' or ' 3'."""
    return when(is_plain_decimal(text), text.try_cast("double"))


def worker_id(text: Column) -> Column:
    """Normalize a worker ID for comparison by trimming spaces and uppercasing ASCII letters."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def format_percent(percent: Column) -> Column:
    """Format a percentage up to 100 with one decimal place, like '24.1%'.

    ``format_number`` applies half-even rounding to the exact binary value, whereas
    ``format_string`` would render 12.25 as '12.3%'.
    """
    return concat(format_number(percent, 1), lit("%"))


def concat_matching_labels(**conditions: Column) -> Column:
    """Return the comma-separated names of the conditions that are true, in argument order."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )


def hash_columns(*columns: Column | str) -> Column:
    """Hash the values with SHA-256, including nested ones and distinguishing null from empty."""
    return sha2(to_json(struct(*columns), {"ignoreNullFields": "false"}), 256)
