"""Deduplicate a DataFrame to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by


def get_latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return each key's row with the highest ``order_col``, which must be unique within the key.

    Partial aggregation shuffles at most one row per key per task. Aggregating each column
    separately, rather than as a single struct, lets Spark prune unused columns.
    """
    latest_cols = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_cols).select(*df.columns)


def get_latest_per_key_by_rank(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Like ``get_latest_per_key``, but for wide or nested rows. ``order_col`` must not be null.

    An aggregate would unpack and copy every nested value, whereas ranking passes rows through
    unchanged. Spark also applies the rank limit within each task, so no extra rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(desc(order_col)))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
