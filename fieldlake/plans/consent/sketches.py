"""Approximate distinct participant counts over any date range, using fixed-size sketches.

Distinct counts are not additive across dates, but HyperLogLog sketches are mergeable. Storing one
per run date and status lets date range queries avoid rescanning the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from fieldlake.functions.dates import week_start
from fieldlake.plans.consent.nights import night

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_nightly_sketches(history: DataFrame) -> DataFrame:
    """Build a participant HLL sketch and an exact row count per run date and safety status."""
    # Hash the ID first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("extid"), SKETCH_PRECISION)
    return (
        history.filter(col("extid").isNotNull())
        .groupBy(night(), "safety_icf_status")
        .agg(sketch.alias("sketch"), count("*").alias("snapshot_rows"))
    )


def estimate_weekly_participants(sketches: DataFrame) -> DataFrame:
    """Estimate distinct participants per status and week; a null ``week_start`` means all time."""
    periods = explode(array(week_start(col("run_date")), lit(None)))
    return (
        sketches.withColumn("week_start", periods)
        .groupBy("safety_icf_status", "week_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("participants"),
            F.sum("snapshot_rows").alias("snapshot_rows"),
        )
    )
