"""Household sizes and groups of households linked by shared participants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fieldlake.operators.graph import aggregate_by_component
from fieldlake.plans.visits.participants import get_visit_attendance
from fieldlake.sources.catalog import save_view
from fieldlake.sources.workspace import materialize
from fieldlake.study import PLACEHOLDER_EXTID, PLACEHOLDER_HHID

HOUSEHOLD_SIZE_VIEW = "clean_form.household_size"

HOUSEHOLD_SIZE_SQL = """
    SELECT visit.hhid, count(DISTINCT person.extid) AS members
    FROM clean_form.safety AS visit
    JOIN (SELECT DISTINCT parent_key, extid FROM clean_form.safety_repeat_individual) AS person
        ON person.parent_key = visit.key
    GROUP BY visit.hhid
"""


def save_size_view(spark: SparkSession) -> None:
    save_view(spark, HOUSEHOLD_SIZE_VIEW, HOUSEHOLD_SIZE_SQL)


def compute_size_distribution(spark: SparkSession) -> DataFrame:
    """Count households by size, using the current contents of the saved view."""
    return spark.sql(
        f"SELECT members, count(*) AS households FROM {HOUSEHOLD_SIZE_VIEW} GROUP BY members"
    )


def link_households(visits: DataFrame, individuals: DataFrame) -> DataFrame:
    """Group households into connected components linked by shared participants.

    Placeholder IDs are excluded because they represent many unrelated households and participants.
    """
    members = materialize(
        get_visit_attendance(visits, individuals)
        .filter((col("hhid") != PLACEHOLDER_HHID) & (col("extid") != PLACEHOLDER_EXTID))
        .select("hhid", "extid")
        .distinct()
    )
    # Count each participant only under their minimum hhid, so component sums need no deduplication.
    member_counts = (
        members.groupBy("extid")
        .agg(F.min("hhid").alias("hhid"))
        .groupBy("hhid")
        .count()
    )
    households = members.select("hhid").distinct().join(member_counts, "hhid", "left")
    return aggregate_by_component(
        households,
        members,
        "hhid",
        group_hhid=F.min("hhid"),
        households=count("*"),
        participants=F.sum("count"),
    )
