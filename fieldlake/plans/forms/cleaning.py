"""Clean submissions by applying manual corrections and fixing unambiguous data entry errors.

- ``by_hand``: a manual correction, which is normalized like any other value.
- ``trimmed``: leading and trailing spaces are removed from IDs and answers.
- ``missing_code``: missing-value codes are replaced with null.
- ``decimal_comma``: '12,5' becomes '12.5'.
- ``letter_case``: worker IDs and choices are normalized to the case in the staff list and rules.
- ``date_format``: dd/MM/yyyy dates are converted to yyyy-MM-dd.
- ``unreadable_date``: any other unparseable date is set to null, since the daily digest would
  otherwise reject the whole file.

No values are imputed: missing dates and implausible answers are left for validation and the
anomaly rules to report. Every change is logged with the original value.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_replace,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    upper,
    when,
    zip_with,
)

from fieldlake.functions.answers import REPEAT_SUFFIX, repeat_form_name, repeat_key
from fieldlake.functions.dates import iso_date, timestamp_ntz_literal
from fieldlake.functions.text import MISSING_VALUE_MARKERS, null_if_missing, worker_id
from fieldlake.operators.skew import join_small_table
from fieldlake.plans.forms.corrections import (
    PERSON_FIELDS,
    SUBMISSION_FIELDS,
    group_corrections_by_submission,
    has_manual_correction,
    apply_manual_corrections,
    add_missing_questions,
)
from fieldlake.plans.forms.extraction import publish_forms
from fieldlake.plans.submissions.versions import split_into_records, get_versions_as_of
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_tables
from fieldlake.sources.workspace import temporary_tables

CORRECTION_TYPES = (
    "by_hand",
    "trimmed",
    "missing_code",
    "decimal_comma",
    "letter_case",
    "date_format",
    "unreadable_date",
)

# Missing-value codes, including those workers enter for "don't know" and "not measured".
NO_ANSWER_CODES = (*MISSING_VALUE_MARKERS, "dk", "-99")

_CORRECTED_COLUMNS = ("todays_date", "hhid", "wid", "answers", "individuals")


def clean_submissions(
    submissions: DataFrame, rules: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Clean the current submissions, keeping them nested and adding a ``corrections`` array."""
    prepared = (
        join_small_table(
            submissions,
            _build_spelling_lookup(rules),
            ["form_id"],
            ["landing_id"],
            "left",
        )
        .join(
            group_corrections_by_submission(corrections, submissions),
            "instance_key",
            "left",
        )
        .withColumn("landed", struct(*_CORRECTED_COLUMNS))
        .withColumn("raw", add_missing_questions(col("landed")))
        .withColumn("entered", apply_manual_corrections(col("raw")))
    )

    def clean_person(person: Column) -> Column:
        return struct(
            null_if_missing(trim(person["extid"])).alias("extid"),
            _clean_answers(person["answers"], col("repeat_spellings")).alias("answers"),
        )

    cleaned = prepared.withColumns(
        {
            "todays_date": _clean_date(col("entered.todays_date")),
            "hhid": null_if_missing(trim("entered.hhid")),
            "wid": null_if_missing(worker_id(col("entered.wid"))),
            "answers": _clean_answers(col("entered.answers"), col("own_spellings")),
            "individuals": transform("entered.individuals", clean_person),
        }
    )
    changes = _diff_submission(col("raw"), struct(*_CORRECTED_COLUMNS))
    return cleaned.select(*submissions.columns, changes.alias("corrections"))


def filter_corrections_as_of(corrections: DataFrame, as_of: datetime) -> DataFrame:
    return corrections.filter(col("entered_at") <= timestamp_ntz_literal(as_of))


def read_clean_submissions(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read and clean the submissions in ``data_dir`` as of the given time."""
    submissions, rules, corrections = read_tables(
        spark, data_dir, "submissions", "anomaly_rules", "anomalies_correction"
    )
    return clean_submissions(
        get_versions_as_of(submissions, as_of),
        rules,
        filter_corrections_as_of(corrections, as_of),
    )


def _build_spelling_lookup(rules: DataFrame) -> DataFrame:
    """Map 'question=choice' keys to their canonical spelling for each form and its repeat group."""
    choices = rules.filter(col("rule_kind") == "choice").withColumn(
        "choice", explode("allowed")
    )
    unambiguous = (
        choices.groupBy(
            "form_id", _choice_key(col("question"), col("choice")).alias("key")
        )
        .agg(F.min("choice").alias("choice"), F.max("choice").alias("other"))
        .filter(col("choice") == col("other"))
    )
    is_repeat = col("form_id").endswith(REPEAT_SUFFIX)
    entry = struct("key", "choice")
    parent_form = regexp_replace("form_id", rf"{REPEAT_SUFFIX}\z", "").alias("form_id")
    return unambiguous.groupBy(parent_form).agg(
        map_from_entries(collect_list(when(~is_repeat, entry))).alias("own_spellings"),
        map_from_entries(collect_list(when(is_repeat, entry))).alias(
            "repeat_spellings"
        ),
    )


def _choice_key(question: Column, answer: Column) -> Column:
    return concat(question, lit("="), lower(answer))


def _clean_answers(answers: Column, spellings: Column) -> Column:
    def clean_answer(entry: Column) -> Column:
        trimmed = trim(entry["answer"])
        answer = (
            when(trimmed.isin(*NO_ANSWER_CODES), None)
            .when(~trimmed.contains(","), trimmed)
            .when(trimmed.rlike(r"\A-?\d++,\d{1,2}\z"), translate(trimmed, ",", "."))
            .otherwise(trimmed)
        )
        canonical_choice = try_element_at(
            spellings, _choice_key(entry["question"], trimmed)
        )
        return entry.withField("answer", coalesce(canonical_choice, answer))

    return transform(answers, clean_answer)


def _reformat_date_to_iso(date_str: Column) -> Column:
    return regexp_replace(trim(date_str), r"\A(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1")


def _clean_date(date_str: Column) -> Column:
    return iso_date(_reformat_date_to_iso(date_str)).cast("string")


def _build_correction_entry(
    repeat_no: Column, field: Column, old: Column, new: Column
) -> Column:
    """Build the correction log entry for a value, or null if the value is unchanged."""
    missing_codes = [code.upper() for code in NO_ANSWER_CODES]
    correction_type = (
        when(has_manual_correction(repeat_no, field), "by_hand")
        .when(new.isNull() & upper(trim(old)).isin(missing_codes), "missing_code")
        .when(new.isNull(), "unreadable_date")
        .when(new == trim(old), "trimmed")
        .when(new == _reformat_date_to_iso(old), "date_format")
        .when(lower(new) == lower(trim(old)), "letter_case")
        .otherwise("decimal_comma")
    )
    correction = struct(
        repeat_no.alias("repeat_no"),
        field.alias("field"),
        correction_type.alias("fix"),
        old.alias("raw_value"),
        new.alias("clean_value"),
    )
    return when(~old.eqNullSafe(new), correction)


def _diff_submission(raw: Column, cleaned: Column) -> Column:
    """Diff the raw and cleaned submission by position, since cleaning preserves array positions."""

    def diff_record(
        old: Column, new: Column, repeat_no: Column, fields: tuple[str, ...]
    ) -> Column:
        field_changes = [
            _build_correction_entry(repeat_no, lit(name), old[name], new[name])
            for name in fields
        ]
        answer_changes = zip_with(
            old["answers"],
            new["answers"],
            lambda before, after: _build_correction_entry(
                repeat_no, before["question"], before["answer"], after["answer"]
            ),
        )
        return concat(array(*field_changes), coalesce(answer_changes, array()))

    def diff_person(person: Column, index: Column) -> Column:
        return diff_record(
            person, get(cleaned["individuals"], index), index + 1, PERSON_FIELDS
        )

    parent_changes = diff_record(raw, cleaned, lit(0), SUBMISSION_FIELDS)
    person_changes = flatten(transform(raw["individuals"], diff_person))
    changes = array_compact(concat(parent_changes, coalesce(person_changes, array())))
    return when(raw != cleaned, changes).otherwise(array())


def build_correction_log(cleaned: DataFrame) -> DataFrame:
    """Return one row per changed value, with its dataset and record key."""
    form_id = col("form_id")
    key = col("instance_key")
    repeat_no = col("repeat_no")
    return cleaned.select(form_id, key, inline("corrections")).select(
        when(repeat_no > 0, repeat_form_name(form_id))
        .otherwise(form_id)
        .alias("dataset"),
        when(repeat_no > 0, repeat_key(key, repeat_no))
        .otherwise(key)
        .alias("record_key"),
        "field",
        "fix",
        "raw_value",
        "clean_value",
    )


def write_clean_submissions(
    submissions: DataFrame, rules: DataFrame, corrections: DataFrame, root: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite and return ``clean_submissions`` and the ``corrections`` log under ``root``."""
    with temporary_tables():
        cleaned = clean_submissions(submissions, rules, corrections)
        cleaned = overwrite_parquet(cleaned, f"{root}/clean_submissions")
    return cleaned, overwrite_parquet(
        build_correction_log(cleaned), f"{root}/corrections"
    )


def publish_clean_forms(
    submissions: DataFrame,
    rules: DataFrame,
    corrections: DataFrame,
    resolutions: DataFrame,
    root: str,
) -> DataFrame:
    """Publish the cleaned form files and their correction log, and return a manifest.

    For each dataset, the manifest reports record counts, correction counts by type and the number
    of manually resolved anomalies.
    """
    cleaned, correction_log = write_clean_submissions(
        submissions, rules, corrections, root
    )
    publish_forms(cleaned, root)

    correction_counts = correction_log.groupBy("dataset").agg(
        count_distinct("record_key").alias("corrected_records"),
        *[
            count_if(col("fix") == correction_type).alias(correction_type)
            for correction_type in CORRECTION_TYPES
        ],
    )
    dataset = col("form_id").alias("dataset")
    resolution_counts = resolutions.groupBy(dataset).agg(
        count_distinct("resolution_id").alias("resolved_by_hand")
    )
    record_counts = (
        split_into_records(cleaned).groupBy(dataset).agg(count("*").alias("records"))
    )
    return (
        record_counts.join(correction_counts, "dataset", "left")
        .join(resolution_counts, "dataset", "left")
        .fillna(0)
    )
