"""Form queries over the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.forms import catalog, cleaning, digest, extraction, files
from fieldlake.plans.submissions.versions import (
    get_current_versions,
    get_versions_as_of,
)
from fieldlake.sources.catalog import SQL_NAMES, register_tables
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_table, read_tables
from fieldlake.sources.workspace import new_scratch_path
from fieldlake.study import REPORTING_TIME


def form_file_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored form files with their site and form ID."""
    return files.find_form_files(read_table(spark, data_dir, "form_files"))


def form_submissions(
    spark: SparkSession, data_dir: str, run_time: datetime = REPORTING_TIME
) -> DataFrame:
    """Count each form file's submissions in total, today and in the past seven days."""
    form_files = read_table(spark, data_dir, "form_files").filter(files.is_form_file())
    return digest.rank_forms(digest.count_submissions(form_files, run_time))


def form_file_validation(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Flag stored files that are stale or would break the daily digest."""
    return files.validate_files(read_table(spark, data_dir, "form_files"), now)


def form_records_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records of all form files to one Parquet table and return it."""
    records = files.union_records(read_table(spark, data_dir, "form_files"))
    return overwrite_parquet(records, new_scratch_path(spark, "form-records"))


def form_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every form column for schema drift, missing values and mixed types."""
    return files.profile_columns(read_table(spark, data_dir, "form_files"))


def form_catalog_refresh(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Register form files, metadata and manual files as SQL tables, and describe those tables."""
    form_tables = catalog.refresh_form_tables(
        read_table(spark, data_dir, "form_files"),
        warehouse or new_scratch_path(spark, "clean-form"),
    )
    tables = {
        ("clean_form", table): sql_name for table, sql_name in form_tables.items()
    }
    for name in ("metadata_safety", "icf_hist", "ext_workers"):
        register_tables(spark, data_dir, name)
        schema, table = SQL_NAMES[name].split(".")
        tables[schema, table] = SQL_NAMES[name]
    return catalog.describe_tables(spark, tables)


def form_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current submissions as flat CSV and profile each output column."""
    root = new_scratch_path(spark, "forms")
    submissions = get_current_versions(read_table(spark, data_dir, "submissions"))
    return extraction.profile_datasets(
        spark, extraction.publish_forms(submissions, root), root
    )


def form_cleaning(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Publish corrected form files and summarise the corrections for each dataset."""
    rules, corrections, resolutions = read_tables(
        spark, data_dir, "anomaly_rules", "anomalies_correction", "anomalies_resolution"
    )
    return cleaning.publish_clean_forms(
        get_versions_as_of(read_table(spark, data_dir, "submissions"), now),
        rules,
        cleaning.filter_corrections_as_of(corrections, now),
        resolutions,
        new_scratch_path(spark, "clean-forms"),
    )
