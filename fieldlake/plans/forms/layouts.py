"""Split a table into datasets that each have their own schema."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode_outer,
    lit,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from fieldlake.errors import InvalidInput
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.workspace import scratch_folder

# Exceeding this column count indicates that data values have ended up in a dataset's header.
MAX_COLUMNS = 16_384

SHARD_COLUMN = "shard"


def with_shard(rows: DataFrame, column: str) -> DataFrame:
    """Add the ``SHARD_COLUMN`` partition key, hashed because ``column`` holds arbitrary values."""
    return rows.withColumn(SHARD_COLUMN, xxhash64(column))


def from_shard(stored: DataFrame, column: str, value: str) -> DataFrame:
    """Return the rows whose shard key ``column`` equals ``value``, pruning all other partitions."""
    return stored.filter(
        (col(SHARD_COLUMN) == xxhash64(lit(value))) & (col(column) == value)
    )


@contextmanager
def staged_by_dataset(
    rows: DataFrame,
) -> Iterator[tuple[DataFrame, Callable[[str], DataFrame]]]:
    """Temporarily stage rows partitioned by ``dataset``, yielding them and a per-dataset reader.

    Each dataset needs a separate write. Partitioned staging lets those writes scan the rows once
    in total instead of once per dataset.
    """
    with scratch_folder(rows.sparkSession, "datasets") as folder:
        staged = overwrite_parquet(
            with_shard(rows, "dataset"), folder, SHARD_COLUMN, rebalance=False
        )
        yield staged, partial(from_shard, staged, "dataset")


def collect_layouts(
    rows: DataFrame, column_names: Column
) -> tuple[dict[str, list[str]], list[str]]:
    """Collect the sorted, distinct elements of the ``column_names`` array for each ``dataset``.

    These become the dataset's output columns. Datasets exceeding ``MAX_COLUMNS`` are returned
    separately so that the others can still be processed.
    """
    window = Window.partitionBy("dataset").orderBy(asc_nulls_last("name"))
    dataset_columns = (
        rows.select("dataset", explode_outer(column_names).alias("name"))
        .distinct()
        .withColumn("column_no", row_number().over(window))
        .filter(col("column_no") <= MAX_COLUMNS + 1)
        .groupBy("dataset")
        .agg(when(count("name") <= MAX_COLUMNS, sort_array(collect_list("name"))))
    )
    layouts = dict(sorted(dataset_columns.collect()))
    too_wide = [dataset for dataset, columns in layouts.items() if columns is None]
    return {
        name: columns for name, columns in layouts.items() if columns is not None
    }, too_wide


def raise_if_too_wide(datasets: Sequence[str]) -> None:
    if datasets:
        raise InvalidInput(
            f"left out for having over {MAX_COLUMNS} columns: {', '.join(datasets)}"
        )
