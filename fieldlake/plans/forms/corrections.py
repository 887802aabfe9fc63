"""Validate and apply manual corrections to submission records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from fieldlake.functions.answers import list_length
from fieldlake.operators.skew import join_small_table
from fieldlake.plans.submissions.versions import split_into_records
from fieldlake.sources.workspace import materialize

# Fields that can be corrected in addition to the answers.
SUBMISSION_FIELDS = ("todays_date", "hhid", "wid")
PERSON_FIELDS = ("extid",)

_INDIVIDUAL_KEY_PATTERN = r"/individual\[([1-9]\d{0,8})\]\z"


def group_corrections_by_submission(
    corrections: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Build an ``entries`` map of (repeat_no, question) to corrected value per ``instance_key``.

    The latest correction takes precedence. A correction is ignored if its record does not exist, or
    if no record of that form has the question, so that a typo never creates a new column.
    """
    record_key = trim("record_key")
    repeat_no = col("repeat_no")
    latest_corrections = corrections.groupBy(
        regexp_replace(record_key, _INDIVIDUAL_KEY_PATTERN, "").alias("instance_key"),
        zeroifnull(
            regexp_extract(record_key, _INDIVIDUAL_KEY_PATTERN, 1).try_cast("int")
        ).alias("repeat_no"),
        "question",
    ).agg(
        F.max(struct("entered_at", "correction_id", "new_answer"))["new_answer"].alias(
            "value"
        )
    )

    repeat_count = list_length(col("individuals")).alias("size")
    repeat_counts = submissions.select("instance_key", "form_id", repeat_count)
    matched = latest_corrections.join(repeat_counts, "instance_key").filter(
        repeat_no <= col("size")
    )
    fields = when(repeat_no > 0, lit([*PERSON_FIELDS])).otherwise(
        lit([*SUBMISSION_FIELDS])
    )
    known_questions = split_into_records(submissions).select(
        col("parent_form_id").alias("form_id"),
        (repeat_no > 0).alias("is_repeat"),
        explode(concat(fields, coalesce("answers.question", array()))).alias(
            "question"
        ),
    )
    valid_corrections = join_small_table(
        matched.withColumn("is_repeat", repeat_no > 0),
        materialize(known_questions.distinct()),
        known_questions.columns,
        ["instance_key"],
    )
    entry = struct(_cell_key(repeat_no, col("question")), "value")
    return valid_corrections.groupBy("instance_key").agg(
        map_from_entries(sort_array(collect_list(entry))).alias("entries")
    )


def has_manual_correction(repeat_no: Column, question: Column) -> Column:
    """Return whether the row's ``entries`` map has a correction for this record and question."""
    return map_contains_key("entries", _cell_key(repeat_no, question)).eqNullSafe(True)


def add_missing_questions(submission: Column) -> Column:
    """Append a null answer for each manually corrected question missing from its record."""

    def extend_record(
        record: Column, repeat_no: Column, fields: tuple[str, ...]
    ) -> dict[str, Column]:
        def is_missing(cell_key: Column) -> Column:
            question = cell_key["question"]
            is_answered = array_contains(
                record["answers"]["question"], question
            ).eqNullSafe(True)
            return (
                (cell_key["repeat_no"] == repeat_no)
                & ~question.isin(*fields)
                & ~is_answered
            )

        missing_keys = F.filter(map_keys("entries"), is_missing)
        null_answers = arrays_zip(
            missing_keys["question"].alias("question"), array().alias("answer")
        )
        extended = concat(coalesce(record["answers"], array()), null_answers)
        answers = when(size(missing_keys) > 0, extended).otherwise(record["answers"])
        return {**{name: record[name] for name in fields}, "answers": answers}

    return _transform_records(submission, extend_record)


def apply_manual_corrections(submission: Column) -> Column:
    """Replace the submission's values with the corrections in the row's ``entries`` map."""

    def correct_record(
        record: Column, repeat_no: Column, fields: tuple[str, ...]
    ) -> dict[str, Column]:
        def resolve_value(question: Column, original: Column) -> Column:
            correction = col("entries")[_cell_key(repeat_no, question)]
            return when(
                has_manual_correction(repeat_no, question), correction
            ).otherwise(original)

        answers = transform(
            record["answers"],
            lambda entry: entry.withField(
                "answer", resolve_value(entry["question"], entry["answer"])
            ),
        )
        return {
            **{name: resolve_value(lit(name), record[name]) for name in fields},
            "answers": answers,
        }

    return _transform_records(submission, correct_record)


def _cell_key(repeat_no: Column, question: Column) -> Column:
    return struct(repeat_no.alias("repeat_no"), question.alias("question"))


def _transform_records(submission: Column, transform_fn) -> Column:
    """Apply ``transform_fn`` to the parent record and each corrected person if ``entries`` is set.

    Each struct is built in a single expression because ``withField`` recomputes it for every field.
    """

    def build_struct(values: dict[str, Column]) -> Column:
        return struct(*[value.alias(name) for name, value in values.items()])

    def transform_person(person: Column, index: Column) -> Column:
        has_corrections = array_contains(map_keys("entries")["repeat_no"], index + 1)
        transformed = build_struct(transform_fn(person, index + 1, PERSON_FIELDS))
        return when(person.isNotNull() & has_corrections, transformed).otherwise(person)

    individuals = transform(submission["individuals"], transform_person)
    transformed = build_struct(
        {
            **transform_fn(submission, lit(0), SUBMISSION_FIELDS),
            "individuals": individuals,
        }
    )
    return when(col("entries").isNull(), submission).otherwise(transformed)
