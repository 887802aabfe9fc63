"""Visit and participant queries that run against the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.visits import (
    duplicates,
    households,
    participants,
    quality,
    weights,
)
from fieldlake.sources.catalog import register_tables
from fieldlake.sources.tables import read_table, read_tables
from fieldlake.study import TRAINING_CUTOFF

_VISIT_TABLES = ("form_safety", "safety_repeat_individual")


def registered_extids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extid of every row in the register, read through the catalog."""
    register_tables(spark, data_dir, "metadata_safety")
    return spark.table("metadata.safety").select("extid")


def household_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct participants seen in each household."""
    register_tables(spark, data_dir, *_VISIT_TABLES)
    return spark.sql(households.HOUSEHOLD_SIZE_SQL)


def household_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the household size view and use it to count households by size."""
    register_tables(spark, data_dir, *_VISIT_TABLES)
    households.save_size_view(spark)
    return households.compute_size_distribution(spark)


def status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each visit attendee to their starting status in the register."""
    register_tables(spark, data_dir, "safety_repeat_individual", "metadata_safety")
    return spark.sql(participants.STARTING_STATUS_SQL)


def household_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of households that share participants."""
    return households.link_households(*read_tables(spark, data_dir, *_VISIT_TABLES))


def participant_visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's visit date range, longest gap, household count and latest status."""
    return participants.build_visit_history(
        *read_tables(spark, data_dir, *_VISIT_TABLES)
    )


def visit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registered participants seen at each visit, and those not seen afterwards."""
    return participants.compute_visit_coverage(
        *read_tables(spark, data_dir, "metadata_safety", *_VISIT_TABLES)
    )


def duplicate_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that were entered more than once."""
    return duplicates.find_duplicate_visits(read_table(spark, data_dir, "form_safety"))


def duplicate_participant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find participants who are registered under multiple IDs."""
    return duplicates.find_duplicate_registrations(
        read_table(spark, data_dir, "metadata_safety")
    )


def repeat_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referential integrity violations across visits, individuals and the register."""
    return quality.check_referential_integrity(
        *read_tables(spark, data_dir, *_VISIT_TABLES, "metadata_safety")
    )


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits by the same worker whose recorded times overlap."""
    return quality.find_overlapping_visits(read_table(spark, data_dir, "form_safety"))


def visit_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 5% random sample of each worker's visits for monitors to audit."""
    return quality.sample_visits_for_audit(read_table(spark, data_dir, "form_safety"))


def weight_outlier_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compare each recent weight with the weight predicted from age and height."""
    visits, individuals = read_tables(spark, data_dir, *_VISIT_TABLES)
    return weights.detect_weight_outliers(individuals, visits, cutoff)
