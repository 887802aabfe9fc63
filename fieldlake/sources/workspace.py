"""Storage for intermediate data that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fieldlake.session import session_settings
from fieldlake.sources.storage import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Paths materialized within the innermost ``temporary_tables`` block.
_MATERIALIZED_PATHS: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("written")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a local session gets a temporary folder that goes away with the process. On
    a cluster that folder would exist on one machine only, so there the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="fieldlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a session-scoped table in the checkpoint directory and read it back.

    ``DataFrame.checkpoint`` also truncates lineage, but it keeps Spark's size estimate, which
    compounds with each join in a loop. A Parquet table has an accurate size and supports column
    pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, "errorifexists")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _MATERIALIZED_PATHS.get([]).append((spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(build: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize ``build(*args)`` and delete the intermediate tables it created."""
    with temporary_tables():
        result = materialize(build(*args))
        result_entry = _MATERIALIZED_PATHS.get().pop()
    _MATERIALIZED_PATHS.get([]).append(result_entry)
    return result


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables that ``materialize`` writes within the block and delete them on exit."""
    materialized_paths = []
    token = _MATERIALIZED_PATHS.set(materialized_paths)
    try:
        yield
    finally:
        _MATERIALIZED_PATHS.reset(token)
        for spark, path in materialized_paths:
            _remove_own(spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the checkpoint directory and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        _remove_own(spark, path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to a staging table that is deleted when the block exits."""
    with scratch_folder(rows.sparkSession, "staged") as path:
        rows.write.parquet(path, "errorifexists")
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within the block. Partitions lost with an executor are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def _remove_own(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
