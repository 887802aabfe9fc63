"""Column helpers for parsing object keys, execution ARNs and state machine ARNs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_replace,
    split,
    substring_index,
    try_element_at,
)


def _split_part(column: Column, separator: str, position: int) -> Column:
    return try_element_at(split(column, separator), lit(position))


def extract_site_from_key(object_key: Column) -> Column:
    return substring_index(object_key, "/", 1)


def extract_area_from_key(object_key: Column) -> Column:
    """Return a key's second segment, such as 'clean-form' or 'raw-form', or null if absent."""
    return _split_part(object_key, "/", 2)


def file_stem(object_key: Column) -> Column:
    """Return the file name without its last extension; leading dots do not start an extension."""
    file_name = substring_index(object_key, "/", -1)
    return regexp_replace(file_name, r"(?s)\A(\.*+.+)\.[^.]*\z", "$1")


def machine_of_run(execution_arn: Column) -> Column:
    """Extract the state machine name from '...:<site>:execution:<machine>:<id>'.

    Return null if the ARN has too few segments.
    """
    return _split_part(execution_arn, ":", -2)


def extract_site_from_execution_arn(execution_arn: Column) -> Column:
    return _split_part(execution_arn, ":", -4)


def extract_state_machine_name(state_machine_arn: Column) -> Column:
    """The machine in '...:<site>:stateMachine:<machine>'."""
    return substring_index(state_machine_arn, ":", -1)


def extract_site_from_state_machine_arn(state_machine_arn: Column) -> Column:
    return _split_part(state_machine_arn, ":", -3)
