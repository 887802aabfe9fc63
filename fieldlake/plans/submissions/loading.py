"""Load safety submissions into the typed visit and individual tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode, translate, when

from fieldlake.functions.answers import first_answer, repeat_form_name, repeat_key
from fieldlake.functions.dates import iso_date
from fieldlake.functions.text import plain_decimal
from fieldlake.plans.visits.participants import get_visit_attendance
from fieldlake.sources.keyed_table import KeyedTable
from fieldlake.sources.workspace import materialize

SAFETY_FORM = "safety"


def explode_individuals(current: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode the individuals of all forms into a typed child table linked by ``parent_key``.

    ``extra_columns`` are copied from the parent submission to each row.
    """
    exploded = current.select(
        col("instance_key").alias("parent_key"),
        translate(repeat_form_name(col("form_id")), "-", "_").alias("table_name"),
        *extra_columns,
        posexplode("individuals").alias("index", "person"),
    )
    answers = col("person.answers")
    repeat_no = col("index") + 1
    age = first_answer(answers, "age_years")
    return exploded.select(
        "parent_key",
        repeat_no.alias("repeat_no"),
        repeat_key(col("parent_key"), repeat_no).alias("repeat_key"),
        "table_name",
        "person.extid",
        when(age.rlike(r"\A\d{1,3}\z"), age.try_cast("int")).alias("age_years"),
        plain_decimal(first_answer(answers, "weight_kg")).alias("weight_kg"),
        first_answer(answers, "safety_status").alias("safety_status"),
        *extra_columns,
    )


def _filter_safety_submissions(current: DataFrame) -> DataFrame:
    return current.filter(col("form_id") == SAFETY_FORM)


def _build_visit_rows(safety_submissions: DataFrame, *extra_columns: str) -> DataFrame:
    return safety_submissions.select(
        "instance_key",
        "landing_id",
        "hhid",
        "wid",
        iso_date(col("todays_date")).alias("todays_date"),
        first_answer(col("answers"), "visit").alias("visit"),
        *extra_columns,
    )


def visit_table(
    spark: SparkSession, path: str, loaded: DataFrame | None = None
) -> KeyedTable:
    """Open the visit table, seeding it from ``loaded`` if it does not exist yet."""
    table = KeyedTable(spark, path, ["instance_key"])
    if loaded is not None and not table.exists():
        initial_metadata = {
            "merge_action": lit("kept"),
            "landing_id": lit(None).cast("long"),
        }
        table.upsert(loaded.withColumns(initial_metadata))
    return table


def upsert_visits(table: KeyedTable, current: DataFrame) -> None:
    """Insert or update a visit for each current safety submission.

    Each row stores its source ``landing_id``, so merging the same or an older landing is a no-op.
    Columns that submissions do not provide keep their existing values.
    """
    changes = materialize(_build_visit_rows(_filter_safety_submissions(current)))
    existing = table.lookup(changes.select("instance_key"))
    retained_columns = [
        name for name in existing.columns if name not in changes.columns
    ]
    applied_landing_id = col("applied_landing_id")
    merged = changes.join(
        existing.select(
            "instance_key",
            col("landing_id").alias("applied_landing_id"),
            *retained_columns,
        ),
        "instance_key",
        "left",
    ).filter(applied_landing_id.isNull() | (applied_landing_id < col("landing_id")))
    action = when(col("merge_action").isNull(), "inserted").otherwise("updated")
    table.upsert(merged.withColumn("merge_action", action).select(*existing.columns))


def individual_table(
    spark: SparkSession, path: str, loaded: DataFrame | None = None
) -> KeyedTable:
    """Open the individual table, seeding it from deduplicated ``loaded`` if it does not exist yet.

    In addition to its individuals, each merged visit has one marker row with its source landing ID.
    """
    table = KeyedTable(spark, path, ["parent_key", "repeat_no", "is_person"])
    if loaded is not None and not table.exists():
        table.upsert(_as_individual_rows(loaded.distinct(), "loaded"))
    return table


def read_individuals(table: KeyedTable) -> DataFrame:
    return table.read().filter("is_person").drop("is_person", "landing_id")


def _as_individual_rows(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumns(
        {
            "origin": lit(origin),
            "is_person": lit(True),
            "landing_id": lit(None).cast("long"),
        }
    )


def replace_individuals(table: KeyedTable, current: DataFrame) -> None:
    """Replace all rows of each current safety submission with its latest individuals.

    Deletes and inserts are committed as one table version, so readers never see a partial update.
    A landing that is no newer than the one already merged is ignored.
    """
    parent_key = col("instance_key").alias("parent_key")
    incoming = materialize(
        _filter_safety_submissions(current).select(
            parent_key, "landing_id", "form_id", "individuals"
        )
    )
    existing = materialize(table.lookup(incoming.select("parent_key")))
    applied_landings = existing.filter("NOT is_person").select(
        "parent_key", col("landing_id").alias("merged")
    )
    changes = incoming.join(applied_landings, "parent_key", "left").filter(
        "merged IS NULL OR merged < landing_id"
    )
    individuals = explode_individuals(
        changes.withColumnRenamed("parent_key", "instance_key")
    )
    markers = changes.withColumns({"repeat_no": lit(0), "is_person": lit(False)})
    inserts = (
        _as_individual_rows(
            individuals.withColumn("height_cm", lit(None).cast("double")), "submission"
        )
        .unionByName(markers, allowMissingColumns=True)
        .select(*existing.columns)
    )
    table.replace(existing.join(changes, "parent_key", "left_semi"), inserts)


def get_current_attendance(
    load_table: Callable[[str], DataFrame], current: DataFrame
) -> DataFrame:
    """Return each safety visit's attendees from its submission, falling back to the loaded tables."""
    visits = load_table("form_safety")
    individuals = load_table("safety_repeat_individual")
    safety_submissions = _filter_safety_submissions(current)
    detail_columns = ("repeat_no", "age_years", "safety_status")
    loaded = get_visit_attendance(
        visits.join(safety_submissions, "instance_key", "left_anti"),
        individuals,
        *detail_columns,
    )
    # Each submission has one current version with nested individuals: no join or deduplication needed.
    submitted_visits = _build_visit_rows(safety_submissions, "form_id", "individuals")
    submitted_attendance = explode_individuals(
        submitted_visits, "hhid", "wid", "todays_date", "visit"
    )
    return loaded.union(submitted_attendance.select(*loaded.columns))
