"""Skew-resistant window functions over groups of any size.

A standard window sorts each group in a single task, so one very long job run or high-volume site
stalls the whole stage. This module splits each group into blocks of consecutive rows and aggregates
each block to a one-row summary. A window over the summaries computes each block's carry (the state
it needs from the other blocks), and the blocks are then processed independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fieldlake.sources.workspace import materialize

_BLOCK_COLUMN = "_block"
_IS_ROW_COLUMN = "_is_row"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps for block-wise evaluation."""

    value: Column
    summarise: Callable[[Column, Column], Column]
    over_blocks: Callable[[Column, WindowSpec], Column]
    over_rows: Callable[[Column, Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> Scan:
    """Compute the cumulative sum through the current row; a true boolean counts as 1."""
    return Scan(
        value.cast("long"),
        lambda value, order: F.sum(value),
        lambda summary, blocks: F.sum(summary).over(_preceding_frame(blocks)),
        lambda value, carry, rows: (
            zeroifnull(carry) + zeroifnull(F.sum(value).over(_cumulative_frame(rows)))
        ),
    )


def position() -> Scan:
    """Compute the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> Scan:
    """Compute the sum over the row's entire group."""
    return Scan(
        value.cast("long"),
        lambda value, order: F.sum(value),
        lambda summary, blocks: F.sum(summary).over(_unbounded_frame(blocks)),
        lambda value, carry, rows: coalesce(
            carry, F.sum(value).over(_unbounded_frame(rows))
        ),
    )


def group_size() -> Scan:
    return group_sum(lit(1))


def last_non_null(value: Column) -> Scan:
    """Get the last non-null value at or before the current row (forward fill)."""
    return Scan(
        value,
        lambda value, order: max_by(value, when(value.isNotNull(), order)),
        lambda summary, blocks: last(summary, ignorenulls=True).over(
            _preceding_frame(blocks)
        ),
        lambda value, carry, rows: coalesce(
            last(value, ignorenulls=True).over(_cumulative_frame(rows)), carry
        ),
    )


def first_non_null(value: Column) -> Scan:
    """Get the first non-null value at or before the current row."""
    return Scan(
        value,
        lambda value, order: min_by(value, when(value.isNotNull(), order)),
        lambda summary, blocks: first(summary, ignorenulls=True).over(
            _preceding_frame(blocks)
        ),
        lambda value, carry, rows: coalesce(
            carry, first(value, ignorenulls=True).over(_cumulative_frame(rows))
        ),
    )


def lag_value(value: Column) -> Scan:
    """Get the previous row's ``value``, which must not be null; wrap nullable values in a struct."""
    return Scan(
        value,
        max_by,
        lambda summary, blocks: lag(summary).over(blocks),
        lambda value, carry, rows: coalesce(lag(value).over(rows), carry),
    )


def lead_value(value: Column) -> Scan:
    """Get the next row's ``value``, which must not be null; wrap nullable values in a struct."""
    return Scan(
        value,
        min_by,
        lambda summary, blocks: lead(summary).over(blocks),
        lambda value, carry, rows: coalesce(lead(value).over(rows), carry),
    )


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` and sorted ascending by ``order``.

    ``block`` must be non-decreasing in the sort order, e.g. a timestamp truncated to the hour. If
    omitted, the blocks are roughly equal range partitions that Spark finds by sampling. That works
    for any data but costs an extra shuffle, plus a write to keep the partition boundaries stable.
    """
    columns = rows.columns
    if block is None:
        partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
            _BLOCK_COLUMN, spark_partition_id()
        )
        rows = materialize(partitioned_df)
        block = col(_BLOCK_COLUMN)
    blocked_df = rows.select(
        *columns,
        block.alias(_BLOCK_COLUMN),
        lit(True).alias(_IS_ROW_COLUMN),
        *[scan.value.alias(f"_value_{name}") for name, scan in scans.items()],
    )

    # Pass each block its carry as an extra header row that sorts first within the block.
    with_carries_df = blocked_df.unionByName(
        _compute_block_carries(blocked_df, keys, order, scans), allowMissingColumns=True
    )
    window = Window.partitionBy(_BLOCK_COLUMN, *keys).orderBy(_IS_ROW_COLUMN, *order)
    result_cols = [
        scan.over_rows(
            col(f"_value_{name}"),
            first(f"_carried_{name}").over(_cumulative_frame(window)),
            window,
        ).alias(name)
        for name, scan in scans.items()
    ]
    return (
        with_carries_df.select(*columns, _IS_ROW_COLUMN, *result_cols)
        .filter(_IS_ROW_COLUMN)
        .drop(_IS_ROW_COLUMN)
    )


def _compute_block_carries(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    """Return one row of carry values per block, for groups that span multiple blocks."""
    summaries = blocked_df.groupBy(*keys, _BLOCK_COLUMN).agg(
        *[
            scan.summarise(col(f"_value_{name}"), struct(*order)).alias(
                f"_summary_{name}"
            )
            for name, scan in scans.items()
        ]
    )
    block_window = Window.partitionBy(*keys).orderBy(_BLOCK_COLUMN)
    carry_cols = [
        scan.over_blocks(col(f"_summary_{name}"), block_window).alias(
            f"_carried_{name}"
        )
        for name, scan in scans.items()
    ]
    is_split = (count("*").over(_unbounded_frame(block_window)) > 1).alias("_is_split")
    carries = summaries.select(
        *keys, _BLOCK_COLUMN, lit(False).alias(_IS_ROW_COLUMN), is_split, *carry_cols
    )
    return carries.filter("_is_split").drop("_is_split")
