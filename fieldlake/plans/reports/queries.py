"""Export and report queries over the tables in a data directory."""

from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldlake.functions.dates import timestamp_ntz_literal
from fieldlake.plans.forms.cleaning import read_clean_submissions
from fieldlake.plans.forms.queries import form_catalog_refresh
from fieldlake.plans.reports import analysis, analyst_sql, exports, monitoring
from fieldlake.sources.catalog import register_tables, save_view
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.tables import read_table
from fieldlake.sources.workspace import materialize, new_scratch_path
from fieldlake.study import END_OF_DAY, REPORTING_TIME


def standard_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard export catalog and summarise the output under each prefix."""
    register_tables(spark, data_dir, "metadata_safety", "icf_hist")
    entries = exports.read_catalog(spark)
    output_root = new_scratch_path(spark, "exports")
    exports.run_catalog(spark, entries, output_root)
    return exports.describe_exports(spark, entries, output_root)


def monitoring_reports(
    spark: SparkSession, data_dir: str, now: datetime = REPORTING_TIME
) -> DataFrame:
    """Return weekly data operations, consent, pharmacy, laboratory and site monitoring metrics."""

    def read_as_of_now(table_name: str, time_col: str) -> DataFrame:
        is_future = col(time_col).cast("timestamp_ntz") > timestamp_ntz_literal(now)
        return read_table(spark, data_dir, table_name).filter(
            ~is_future.eqNullSafe(True)
        )

    anomalies_df = monitoring.deduplicate_anomalies(
        read_as_of_now("anomalies_detection", "detected_at"),
        read_as_of_now("anomalies_resolution", "resolved_at"),
    )
    return monitoring.publish_reports(
        materialize(read_clean_submissions(spark, data_dir, now).drop("individuals")),
        read_as_of_now("icf_hist", "run_date"),
        materialize(anomalies_df),
        new_scratch_path(spark, "reports"),
    )


def study_analysis(
    spark: SparkSession, data_dir: str, today: date = REPORTING_TIME.date()
) -> DataFrame:
    """Estimate test positivity, fever, retention and adverse events by study arm.

    Estimates include confidence intervals.
    """
    clean_df = read_clean_submissions(
        spark, data_dir, datetime.combine(today, END_OF_DAY)
    )
    clean_df = materialize(clean_df.drop("corrections"))
    load_table = partial(read_table, spark, data_dir)
    estimates_df = analysis.analyse_study(clean_df, load_table, today)
    return overwrite_parquet(estimates_df, new_scratch_path(spark, "analysis"))


def analyst_sql_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example queries and a saved view against the loaded tables, then the form files."""
    view_name = "clean_form.household_members"
    statements = {**analyst_sql.EXAMPLE_QUERIES, "view": f"SELECT * FROM {view_name}"}

    def run_statements(catalog_source: str) -> DataFrame:
        summaries = [
            analyst_sql.summarise_query_result(
                spark.sql(sql), name in ("members", "view")
            ).select(
                lit(catalog_source).alias("catalog_source"),
                lit(name).alias("statement"),
                "*",
            )
            for name, sql in statements.items()
        ]
        return materialize(reduce(DataFrame.union, summaries))

    analyst_sql.register_analyst_tables(spark, data_dir)
    save_view(
        spark, view_name, analyst_sql.EXAMPLE_QUERIES["members"], ["hhid", "members"]
    )
    loaded_results_df = run_statements("loaded")
    form_catalog_refresh(spark, data_dir)
    return loaded_results_df.union(run_statements("files"))
