"""Data quality checks for visits: referential integrity, time overlaps and audit sampling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, shiftright, xxhash64

from fieldlake.functions.text import is_blank
from fieldlake.operators.ordered import group_size, position, scan_in_order
from fieldlake.operators.skew import salted_join
from fieldlake.operators.timeline import count_overlaps
from fieldlake.sources.workspace import materialize

AUDIT_ONE_IN = 20

# The high bits of the sampling hash split each worker's visits evenly into 1,024 blocks.
_SAMPLE_HASH_BLOCK_BITS = 10


def check_referential_integrity(
    visits: DataFrame, individuals: DataFrame, register: DataFrame
) -> DataFrame:
    """Return one row per integrity violation across visits, individuals and the register."""
    row_key = ["parent_key", "repeat_no"]
    attendees = materialize(individuals.select(*row_key, "extid").distinct())
    with_extid = attendees.filter(~is_blank(col("extid")))
    parent_keys = visits.select(col("instance_key").alias("parent_key"))
    registered_ids = register.select("extid").distinct()
    duplicate_keys = (
        with_extid.groupBy("parent_key", "extid")
        .agg(F.min("repeat_no").alias("first_no"), count("*").alias("listings"))
        .filter(col("listings") > 1)
    )
    duplicate_rows = salted_join(
        with_extid,
        duplicate_keys,
        ["parent_key", "extid"],
        ["repeat_no"],
        fact_counts="listings",
    ).filter(col("repeat_no") > col("first_no"))
    empty_visits = parent_keys.join(
        attendees.select("parent_key").distinct(), "parent_key", "left_anti"
    )
    violations = {
        "no_parent": attendees.join(parent_keys, "parent_key", "left_anti"),
        "extid_missing": attendees.filter(is_blank(col("extid"))),
        "not_registered": salted_join(
            with_extid, registered_ids, ["extid"], row_key, "left_anti"
        ),
        "listed_twice": duplicate_rows,
        "no_individuals": empty_visits.withColumns(
            {"repeat_no": lit(None), "extid": lit(None)}
        ),
    }
    violation_dfs = [
        df.select(*row_key, lit(violation_type).alias("problem"), "extid")
        for violation_type, df in violations.items()
    ]
    return reduce(DataFrame.union, violation_dfs)


def find_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Find visits that overlap other visits by the same worker, with the count in ``others``.

    An overlap indicates a shared login or forms that were filled in off-site.
    Visits without a positive duration are excluded.
    """
    valid_visits = visits.filter(
        col("wid").isNotNull() & (col("start_time") < col("end_time"))
    )
    overlaps = count_overlaps(
        valid_visits, valid_visits, "wid", "instance_key", "start_time", "end_time"
    )
    other_visit_count = (col("overlaps") - 1).alias("others")
    return valid_visits.join(
        overlaps.filter(other_visit_count > 0), "instance_key"
    ).select("instance_key", "wid", "hhid", "start_time", "end_time", other_visit_count)


def sample_visits_for_audit(
    visits: DataFrame, one_in_n: int = AUDIT_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each worker's visits, rounding up so there is at least one.

    Visits are ranked by a seeded hash of their key, and the lowest hashes are selected. The sample
    is deterministic for a given seed, regardless of row order.
    """
    hashed = visits.select(
        "instance_key",
        "wid",
        "todays_date",
        xxhash64(lit(seed), "instance_key").alias("lot"),
    )
    ranked = scan_in_order(
        hashed,
        ["wid"],
        ["lot", "instance_key"],
        block=shiftright("lot", 64 - _SAMPLE_HASH_BLOCK_BITS),
        draw_no=position(),
        worker_visits=group_size(),
    )
    sample_size = ceil(col("worker_visits") / one_in_n)
    return (
        ranked.filter(col("draw_no") <= sample_size)
        .withColumn("sample_weight", col("worker_visits") / sample_size)
        .drop("lot", "draw_no")
    )
