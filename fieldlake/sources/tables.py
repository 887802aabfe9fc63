"""Schemas and readers for the study's tables.

Explicit schemas avoid a schema inference job, and schema drift fails the read instead of silently
changing a column's type.
"""

from pyspark.sql import DataFrame, SparkSession

_ANSWERS_TYPE = "array<struct<question: string, answer: string>>"

SCHEMAS = {
    "icf_hist": """
        run_date string, extid string, safety_icf_status string, efficacy_icf_status string,
        efficacy_status string, safety_date string, efficacy_date string,
        safety_verification_date string, efficacy_verification_date string,
        most_recent_visit string, starting_safety_status string
    """,
    "submissions": f"""
        landing_id bigint, store_name string, landed_at timestamp_ntz, instance_key string,
        form_id string, submitted_at timestamp_ntz, updated_at timestamp_ntz, todays_date string,
        hhid string, wid string, answers {_ANSWERS_TYPE},
        individuals array<struct<extid: string, answers: {_ANSWERS_TYPE}>>
    """,
    "form_files": "object_key string, modified_at timestamp_ntz, body string",
    "form_safety": """
        instance_key string, hhid string, wid string, todays_date date, visit string,
        start_time timestamp_ntz, end_time timestamp_ntz, num_members int, notes string
    """,
    "safety_repeat_individual": """
        parent_key string, repeat_no int, extid string, safety_status string, age_years int,
        height_cm double, weight_kg double
    """,
    "metadata_safety": """
        extid string, starting_safety_status string, hhid string, full_name string, sex string,
        dob date
    """,
    "anomalies_detection": """
        resolution_id string, form_id string, anomalies_id string,
        anomalies_reports_to_wid string, instance_key string, detected_at timestamp_ntz
    """,
    "anomalies_resolution": """
        resolution_id string, form_id string, resolved_at timestamp_ntz, remark string
    """,
    "execution_history": """
        execution_arn string, seq bigint, event_type string, ts timestamp_ntz,
        state_entered struct<state_name: string>, error_name string, cause string
    """,
    "status_events": """
        event_id string, event_time timestamp_ntz, event_source string, detail_type string,
        detail struct<status: string, state_machine_arn: string, execution_arn: string>
    """,
    "anomaly_rules": """
        anomalies_id string, form_id string, question string, rule_kind string, low double,
        high double, allowed array<string>
    """,
    "ext_workers": """
        wid string, worker_name string, team string, job_title string, supervisor_wid string
    """,
    "anomalies_correction": """
        correction_id bigint, entered_at timestamp_ntz, record_key string, question string,
        new_answer string
    """,
    "submission_participants": "instance_key string, extid string, icf_kind string",
    "household_arms": "hhid string, cluster_id string, arm string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet from ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from the file or directory ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
