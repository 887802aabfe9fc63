"""Validation of submissions against a user-maintained rule table.

- ``required`` fires where the answer is absent, null or empty.
- ``range`` fires on an answer that is not a plain decimal within the bounds; null means unbounded.
- ``choice`` fires on an answer that is not among the allowed values.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from fieldlake.functions.answers import first_answer
from fieldlake.functions.dates import timestamp_ntz_literal
from fieldlake.functions.text import hash_columns, is_blank, plain_decimal
from fieldlake.operators.skew import join_small_table
from fieldlake.plans.submissions.versions import split_into_records
from fieldlake.sources.csv_files import read_written_csv, overwrite_csv
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.study import REPORTING_TIME

RULE_KINDS = ("required", "range", "choice")

ANOMALY_COLUMNS = (
    "form_id",
    "record_key",
    "anomalies_id",
    "answer",
    "anomalies_reports_to_wid",
    "resolution_id",
)

# The anomalies file includes every column needed by the digest, the worksheets and the ledger.
FILE_COLUMNS = (*ANOMALY_COLUMNS, "instance_key", "detected_at")

logger = logging.getLogger(__name__)


def _violates_rule(answer: Column) -> Column:
    rule_kind = col("rule_kind")
    numeric_answer = plain_decimal(answer)
    low = coalesce("low", lit(float("-inf")))
    high = coalesce("high", lit(float("inf")))
    return (
        when(is_blank(answer), rule_kind == "required")
        .when(rule_kind == "range", ~numeric_answer.between(low, high).eqNullSafe(True))
        .when(
            rule_kind == "choice", ~array_contains("allowed", answer).eqNullSafe(True)
        )
    )


def _join_answers_to_rules(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each record to its form's rules and add its ``answer`` to each rule's question."""
    records_with_rules = join_small_table(records, rules, ["form_id"], records.columns)
    # Explode evaluates the lookup once; a plain column would be inlined into each filter predicate.
    answer = explode(array(first_answer(col("answers"), col("question"))))
    return records_with_rules.withColumn("answer", answer)


def check_records(
    records: DataFrame, rules: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per record and violated rule, passing through any ``extra_columns``.

    Rules are joined to records by form, so adding a rule does not change the query plan. The
    ``resolution_id`` depends only on the record and rule, so it is stable across reruns and edits.
    """
    return (
        _join_answers_to_rules(records, rules)
        .filter(_violates_rule(col("answer")))
        .withColumn("anomalies_reports_to_wid", col("wid"))
        .withColumn(
            "resolution_id", hash_columns("form_id", "record_key", "anomalies_id")
        )
        .select(*ANOMALY_COLUMNS, "instance_key", *extra_columns)
    )


def find_anomalies(submissions: DataFrame, rules: DataFrame) -> DataFrame:
    """Flatten nested submissions and their individuals into records and run ``check_records``."""
    return check_records(
        split_into_records(submissions), rules, "parent_form_id", "landing_id"
    )


def compute_rule_hit_rates(
    current_submissions: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return the number of records checked, the number of violations and the hit rate per rule.

    A rule that checks no records refers to an unused form. One that fires on most records more
    likely indicates a bad rule than bad data.
    """
    counts = (
        _join_answers_to_rules(split_into_records(current_submissions), rules)
        .groupBy("anomalies_id")
        .agg(
            count("*").alias("checked"),
            count_if(_violates_rule(col("answer"))).alias("fired"),
        )
    )
    return (
        rules.select("anomalies_id", "form_id", "question", "rule_kind")
        .join(counts, "anomalies_id", "left")
        .fillna(0)
        .withColumn("hit_rate", try_divide("fired", "checked"))
    )


def detect_and_publish(
    current_submissions: DataFrame,
    rules: DataFrame,
    anomalies_csv: str,
    run_folder: str,
    run_time: datetime = REPORTING_TIME,
) -> DataFrame:
    """Validate nested submissions and write the results with ``publish_findings``."""
    findings = find_anomalies(current_submissions, rules)
    return publish_findings(findings, rules, run_time, anomalies_csv, run_folder)


def publish_findings(
    findings: DataFrame,
    rules: DataFrame,
    run_time: datetime,
    anomalies_csv: str,
    run_folder: str,
) -> DataFrame:
    """Overwrite the anomalies file and return the stored findings.

    Also writes two Parquet outputs to ``run_folder``: ``findings``, because CSV cannot distinguish
    a null answer from an empty one, and ``unknown_rules``, which never fire and need manual review.
    """
    unknown_rules = rules.filter(~col("rule_kind").isin(*RULE_KINDS))
    if not overwrite_parquet(unknown_rules, f"{run_folder}/unknown_rules").isEmpty():
        logger.warning(
            "rules of an unknown kind were skipped, see %s/unknown_rules", run_folder
        )
    timestamped_findings = findings.withColumn(
        "detected_at", timestamp_ntz_literal(run_time)
    )
    stored_findings = overwrite_parquet(timestamped_findings, f"{run_folder}/findings")
    overwrite_csv(stored_findings.select(*FILE_COLUMNS), anomalies_csv)
    return stored_findings


def read_anomalies_file(spark: SparkSession, anomalies_csv: str) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in FILE_COLUMNS])
    anomalies = read_written_csv(spark, anomalies_csv, schema)
    non_nullable_columns = ["form_id", "record_key", "anomalies_id", "instance_key"]
    return anomalies.fillna("", non_nullable_columns).withColumn(
        "detected_at", col("detected_at").cast("timestamp_ntz")
    )
