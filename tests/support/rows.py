"""Helpers for building small test tables from dictionaries. Omitted columns default to null."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from fieldlake.sources.tables import SCHEMAS, table_path


def parse_timestamp(text: str) -> datetime:
    """Parse a timestamp in 2023, e.g. parse_timestamp('11-30 21:00')."""
    return datetime.fromisoformat(f"2023-{text}")


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pq.read_schema(
        table_path(f"{os.environ['TEST_DATA_DIR']}/sf0.001", table_name)
    )
    return pa.Table.from_pylist(rows, schema.remove_metadata())


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables as Parquet and return the directory path. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def table(columns: str, *rows: tuple) -> list[dict]:
    """Convert row tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row)) for row in rows]


def day(text: str) -> date:
    """Parse a date in 2023, e.g. day('11-30')."""
    return parse_timestamp(text).date()


def answers(**responses: str | None) -> list[dict]:
    return [
        {"question": question, "answer": answer}
        for question, answer in responses.items()
    ]


def make_submission(landing_id: int, instance_key: str, **overrides) -> dict:
    return {
        "landing_id": landing_id,
        "instance_key": instance_key,
        "store_name": "new",
        "form_id": "safety",
        "landed_at": parse_timestamp("11-20 21:00"),
        "submitted_at": parse_timestamp("11-20 10:00"),
        "todays_date": "2023-11-20",
        "hhid": "h1",
        "wid": "W1",
        **overrides,
    }


def make_status_event(
    event_id: str,
    event_time: str,
    status: str,
    execution_name: str,
    state_machine: str = "Reporting",
):
    return {
        "event_id": event_id,
        "event_time": parse_timestamp(event_time),
        "event_source": "aws.states",
        "detail_type": "Step Functions Execution Status Change",
        "detail": {
            "status": status,
            "state_machine_arn": f"arn:s1:stateMachine:{state_machine}",
            "execution_arn": f"arn:s1:execution:{state_machine}:{execution_name}",
        },
    }


def write_bucket(folder: Path, bodies_by_key: dict[str, str]) -> str:
    """Write each body to its object key in a local bucket directory and return the bucket path."""
    for key, body in bodies_by_key.items():
        file_path = folder / "bucket" / key
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(body.encode())
    return str(folder / "bucket")


def append_failing_task(df: DataFrame) -> DataFrame:
    """Union the DataFrame with a branch that raises an error to simulate a mid-job failure."""
    return df.union(df.filter(raise_error("stopped on purpose").isNull()))
