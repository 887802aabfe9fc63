"""Queries that execute a series of scheduled runs over the tables in a data directory."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldlake.plans.scheduled.follow_up import FollowUp
from fieldlake.sources.tables import read_table
from fieldlake.sources.workspace import new_scratch_path
from fieldlake.study import REPORTING_TIME


def anomaly_followup_run(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REPORTING_TIME,
    earlier_runs: Sequence[datetime] = (
        datetime(2023, 11, 8, 21),
        datetime(2023, 11, 11, 21),
    ),
) -> DataFrame:
    """Track findings in the ledger across several runs and return each anomaly's state."""
    output_root = new_scratch_path(spark, "follow-up")
    load_table = partial(read_table, spark, data_dir)
    for run_time in [*sorted(time for time in earlier_runs if time < now), now]:
        batch = FollowUp(spark, run_time, load_table, output_root)
        batch.run()
    return batch.states()
