"""Exact quantiles from a histogram.

Spark's exact percentile collects all distinct values of a group in a single task. Counting each
value first and then ranking the histogram block by block avoids that bottleneck.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, when

from fieldlake.operators.ordered import group_sum, running_sum, scan_in_order


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: int = 65_536
) -> DataFrame:
    """Return one row per group and distinct integer in ``value_col``, with its ``frequency``.

    ``rank`` is the cumulative frequency in ascending order and ``total`` is the group's value
    count; nulls get a row but are excluded from both. Each block ranks at most ``block_width``
    distinct values of a group.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    non_null_frequency = when(col(value_col).isNotNull(), col("frequency"))
    return scan_in_order(
        histogram,
        keys,
        [value_col],
        block=floor(col(value_col) / block_width),
        rank=running_sum(non_null_frequency),
        total=group_sum(non_null_frequency),
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the value at rank ceil(total * percent / 100)."""
    return F.min(when(col("rank") * 100 >= col("total") * percent, col(value_col)))
