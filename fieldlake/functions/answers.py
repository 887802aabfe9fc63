"""Column helpers for a submission's nested answers and its repeat group names and keys."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, array_size, coalesce, concat, get, lit

REPEAT_SUFFIX = "-repeat_individual"


def first_answer(answers: Column, question: Column | str) -> Column:
    """Return the first answer to a question in a (question, answer) array, or null if absent."""
    position = array_position(answers["question"], lit(question))
    return get(answers, (position - 1).cast("int"))["answer"]


def list_length(items: Column) -> Column:
    """Return the array length, or 0 for null."""
    return coalesce(array_size(items), lit(0))


def repeat_form_name(form_id: Column) -> Column:
    """Return the name of a form's repeat group."""
    return concat(form_id, lit(REPEAT_SUFFIX))


def repeat_key(instance_key: Column, repeat_no: Column) -> Column:
    """Build the key for the n-th individual in a submission (1-based)."""
    return concat(instance_key, lit("/individual["), repeat_no.cast("string"), lit("]"))
