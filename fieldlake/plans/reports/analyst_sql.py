"""Set up analyst SQL access to the clean_form, metadata and ext_data schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, zeroifnull

from fieldlake.plans.visits.households import HOUSEHOLD_SIZE_VIEW, save_size_view
from fieldlake.sources import storage
from fieldlake.sources.catalog import SQL_NAMES, register_stored_tables, register_tables
from fieldlake.sources.tables import table_path

# Starter queries for analysts, which must run unmodified. The last one is missing a comma, so it
# returns most_recent_visit aliased as starting_safety_status.
EXAMPLE_QUERIES = {
    "members": """
        select hhid, count(distinct extid)
        from clean_form.safety s
        inner join clean_form.safety_repeat_individual sr
        on s.key = sr.parent_key
        group by 1
    """,
    "status": """
        select sr.extid,
               ms.starting_safety_status
        from clean_form.safety_repeat_individual sr
        inner join metadata.safety ms
        on sr.extid = ms.extid
    """,
    "history": """
        select extid,
                most_recent_visit
                starting_safety_status
        from metadata.icf_hist
        where run_date in ('2023-11-05', '2023-11-06')
    """,
}

_SIZE_VIEW_REQUIRED_COLUMNS = {
    "clean_form.safety": {"key", "hhid"},
    "clean_form.safety_repeat_individual": {"parent_key", "extid"},
}


def register_analyst_tables(
    spark: SparkSession,
    data_dir: str,
    forms_dir: str | None = None,
    manual_files_dir: str | None = None,
) -> None:
    """Register the tables in ``data_dir`` and the household size view for use in ``spark.sql``.

    ``forms_dir`` holds the tables written by a form refresh, which override the loaded ones.
    ``manual_files_dir`` holds the tables written by a manual file import. No data is copied.
    """
    existing_tables = [
        name for name in SQL_NAMES if storage.exists(spark, table_path(data_dir, name))
    ]
    register_tables(spark, data_dir, *existing_tables)
    for schema, warehouse in (
        ("clean_form", forms_dir),
        ("ext_data", manual_files_dir),
    ):
        if warehouse:
            register_stored_tables(spark, schema, warehouse)
    if not spark.catalog.tableExists(HOUSEHOLD_SIZE_VIEW) and all(
        spark.catalog.tableExists(table)
        and required_columns <= set(spark.table(table).columns)
        for table, required_columns in _SIZE_VIEW_REQUIRED_COLUMNS.items()
    ):
        save_size_view(spark)


def summarise_query_result(result: DataFrame, sum_second_column: bool) -> DataFrame:
    """Return a one-row summary of a query result's shape and its first two columns."""
    column_count = len(result.columns)
    total = zeroifnull(F.sum("c1")) if sum_second_column else lit(None)
    return result.toDF(*[f"c{index}" for index in range(column_count)]).agg(
        lit(column_count).alias("column_count"),
        count("*").alias("row_count"),
        count_distinct("c0").alias("first_distinct"),
        count_distinct("c1").alias("second_distinct"),
        total.cast("long").alias("members_total"),
    )
