"""Retry handling and attempt logging for scheduled runs."""

import json
import logging
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from fieldlake.errors import RunFailed, summarize_error
from fieldlake.sources import storage

MAX_RETRIES = 3
RETRY_WAIT_SECONDS = 10

ATTEMPT_SCHEMA = """
    run string, attempt int, outcome string, failed_task string, reason string,
    tasks map<string, string>
"""

logger = logging.getLogger(__name__)


def run_with_retries(
    spark: SparkSession,
    run: str,
    tasks: Mapping[str, Callable[[], object]],
    log_path: str,
    retries: int = MAX_RETRIES,
    wait_seconds: float = RETRY_WAIT_SECONDS,
) -> None:
    """Run the tasks sequentially, ending the attempt at the first failure.

    Each retry restarts from the first task, so every task must be idempotent. Raises
    ``RunFailed`` once retries are exhausted.
    """
    for retries_left in range(retries, -1, -1):
        outcomes = dict.fromkeys(tasks, "not_run")
        for task_name, task in tasks.items():
            try:
                task()
                outcomes[task_name] = "succeeded"
            except Exception as error:
                outcomes[task_name], reason = "failed", summarize_error(error)
                details = {
                    "failed_task": task_name,
                    "reason": reason,
                    "tasks": outcomes,
                }
                _log_attempt(spark, log_path, run, "failed", **details)
                if not retries_left:
                    raise RunFailed(f"{run} failed in {task_name}: {reason}") from error
                logger.warning(
                    "%s failed in %s and will be retried: %s", run, task_name, reason
                )
                time.sleep(wait_seconds)
                break
        else:
            _log_attempt(spark, log_path, run, "succeeded", tasks=outcomes)
            return


def read_attempts(spark: SparkSession, log_path: str) -> DataFrame:
    """Read all logged attempts with their task outcomes.

    Attempt numbers start at 1 for each run and continue across restarts.
    """
    return (
        spark.read.schema(ATTEMPT_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(log_path)
    )


def _log_attempt(
    spark: SparkSession, log_path: str, run: str, outcome: str, **details
) -> None:
    run_log_dir = f"{log_path}/{storage.encode_path_segment(run)}"
    attempt_number = len(storage.list_names(spark, run_log_dir)) + 1
    record = json.dumps(
        {"run": run, "attempt": attempt_number, "outcome": outcome, **details}
    )
    storage.write_text(spark, f"{run_log_dir}/attempt-{attempt_number}.json", record)
