"""Reconcile the old store with the new one used after a server restore, to avoid data loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_union, coalesce, col, explode, when

from fieldlake.errors import InvalidInput
from fieldlake.functions.answers import first_answer, list_length
from fieldlake.plans.submissions.versions import get_current_versions
from fieldlake.sources import storage
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_parquet


def split_stores(submissions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split submissions into the rows of the old store and those of the new store."""
    store = col("store_name")
    return submissions.filter(store == "old"), submissions.filter(store == "new")


def _join_stores(old: DataFrame, new: DataFrame, how: str) -> DataFrame:
    """Join current versions. Both sides are partitioned by instance_key, so this adds no shuffle."""
    return (
        get_current_versions(old)
        .alias("old")
        .join(get_current_versions(new).alias("new"), "instance_key", how)
    )


def _has_later_edit(store: str, other_store: str) -> Column:
    """Check whether ``store`` has the more recent edit; a null ``updated_at`` sorts first."""
    updated_at = col(f"{store}.updated_at")
    other_updated_at = col(f"{other_store}.updated_at")
    return updated_at.isNotNull() & (
        other_updated_at.isNull() | (other_updated_at < updated_at)
    )


def reconcile(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one complete version per submission, preferring the new store over the old.

    ``lost_edit`` flags submissions whose old version was edited later than the selected one.
    """
    in_old = col("old.landing_id").isNotNull()
    in_new = col("new.landing_id").isNotNull()
    resolved_columns = [
        when(in_new, col(f"new.{name}")).otherwise(col(f"old.{name}")).alias(name)
        for name in new.columns
        if name != "instance_key"
    ]
    return _join_stores(old, new, "full").select(
        "instance_key",
        when(~in_new, "old_only")
        .when(~in_old, "new_only")
        .otherwise("both")
        .alias("found_in"),
        *resolved_columns,
        (in_new & _has_later_edit("old", "new")).alias("lost_edit"),
    )


def reconcile_folders(
    spark: SparkSession, old_path: str, new_path: str, output_path: str
) -> DataFrame:
    """Reconcile two Parquet stores, write the result to ``output_path`` and return it."""
    if any(storage.overlap(spark, output_path, path) for path in (old_path, new_path)):
        raise InvalidInput(f"writing to {output_path} would change one of the stores")
    stores = [read_parquet(spark, path, "submissions") for path in (old_path, new_path)]
    return overwrite_parquet(reconcile(*stores), output_path)


def build_reconciliation_report(reconciled: DataFrame) -> DataFrame:
    """Return the reconciled submissions without their nested columns."""
    return reconciled.select(
        "instance_key",
        "found_in",
        "landing_id",
        "form_id",
        "updated_at",
        "todays_date",
        "hhid",
        "wid",
        list_length(col("individuals")).alias("individual_count"),
        "lost_edit",
    )


def find_answer_conflicts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per submission and question whose answer differs between the two stores."""
    old_answers = col("old.answers")
    new_answers = col("new.answers")
    questions = array_union(
        coalesce(old_answers["question"], array()),
        coalesce(new_answers["question"], array()),
    )
    later_store = (
        when(_has_later_edit("old", "new"), "old")
        .when(_has_later_edit("new", "old"), "new")
        .otherwise("tie")
    )
    return (
        _join_stores(old, new, "inner")
        .filter(~old_answers.eqNullSafe(new_answers))
        .withColumn("question", explode(questions))
        .select(
            "instance_key",
            "question",
            "new.form_id",
            first_answer(old_answers, col("question")).alias("old_answer"),
            first_answer(new_answers, col("question")).alias("new_answer"),
            later_store.alias("later_store"),
        )
        .filter(~col("old_answer").eqNullSafe(col("new_answer")))
    )
