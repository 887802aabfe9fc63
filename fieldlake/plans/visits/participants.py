"""Participant attendance, visit history and visit coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_or,
    col,
    collect_set,
    count,
    count_distinct,
    create_map,
    datediff,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from fieldlake.study import VISITS

# Inner join of visit attendees with the register. To avoid skew, both sides are pre-aggregated to
# duplicate counts, so the placeholder ID is a single row in the shuffle. The duplicates are expanded
# after the join, in batches that are rebalanced across tasks.
STARTING_STATUS_SQL = """
    WITH seen AS (
        SELECT extid, count(*) AS copies FROM clean_form.safety_repeat_individual GROUP BY ALL
    ),
    registered AS (
        SELECT extid, starting_safety_status, count(*) AS copies FROM metadata.safety GROUP BY ALL
    ),
    matched AS (
        SELECT extid, starting_safety_status, seen.copies * registered.copies AS copies
        FROM seen JOIN registered USING (extid)
    ),
    lots AS (
        SELECT /*+ REBALANCE */ extid, starting_safety_status, least(copies - made, 1000) AS copies
        FROM matched LATERAL VIEW explode(sequence(0, copies - 1, 1000)) AS made
    )
    SELECT extid, starting_safety_status
    FROM lots LATERAL VIEW explode(sequence(1, copies)) AS copy
"""


def get_visit_attendance(
    visits: DataFrame, individuals: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each visit's attendees with the visit's household, worker, date and name.

    ``individuals`` is deduplicated on parent_key, extid and any ``extra_columns``. This happens
    before the join because identical rows have no distinguishing key to partition them by.
    """
    parent_visits = visits.select(
        col("instance_key").alias("parent_key"), "hhid", "wid", "todays_date", "visit"
    )
    attendees = individuals.select("parent_key", *extra_columns, "extid").distinct()
    return attendees.join(parent_visits, "parent_key")


def build_visit_history(visits: DataFrame, individuals: DataFrame) -> DataFrame:
    """Summarize dated visits per participant: counts, date range, longest gap and latest status."""
    latest_record = F.max(
        struct("todays_date", "parent_key", "repeat_no", "safety_status")
    )
    # collect_set is bounded by the number of distinct dates, even for the placeholder ID.
    history = (
        get_visit_attendance(visits, individuals, "repeat_no", "safety_status")
        .dropna(subset=["extid", "todays_date"])
        .groupBy("extid")
        .agg(
            count_distinct("parent_key").alias("visits"),
            count_distinct("hhid").alias("households"),
            sort_array(collect_set("todays_date")).alias("days"),
            latest_record["safety_status"].alias("latest_status"),
        )
    )
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    return history.select(
        "extid",
        "visits",
        "households",
        array_min("days").alias("first_visit"),
        array_max("days").alias("last_visit"),
        array_max(gaps).alias("longest_gap_days"),
        "latest_status",
    )


def compute_visit_coverage(
    register: DataFrame, visits: DataFrame, individuals: DataFrame
) -> DataFrame:
    """Compute coverage and last-seen counts of registered participants by starting status and visit."""
    # Encode attendance as a bitmask with one bit per visit, giving a low-cardinality grouping key.
    visit_to_bit = create_map(
        *[
            lit(item)
            for index, visit in enumerate(VISITS)
            for item in (visit, 1 << index)
        ]
    )
    attendance = (
        get_visit_attendance(visits.filter(col("visit").isin(*VISITS)), individuals)
        .groupBy("extid")
        .agg(bit_or(visit_to_bit[col("visit")]).alias("attended"))
    )
    pattern_counts = (
        register.filter(col("extid").isNotNull())
        .groupBy("extid")
        .agg(F.min("starting_safety_status").alias("starting_safety_status"))
        .join(attendance, "extid", "left")
        .groupBy("starting_safety_status", zeroifnull("attended").alias("attended"))
        .agg(count("*").alias("people"))
    )
    attendance_mask = col("attended")
    bit = col("bit")
    participant_count = col("people")
    was_seen = attendance_mask.bitwiseAND(bit) != 0
    return (
        pattern_counts.select("*", explode(visit_to_bit).alias("visit", "bit"))
        .groupBy("starting_safety_status", "visit")
        .agg(
            F.sum(participant_count).alias("registered"),
            F.sum(participant_count * was_seen.cast("int")).alias("seen"),
            F.sum(
                participant_count * (was_seen & (attendance_mask < 2 * bit)).cast("int")
            ).alias("last_seen_here"),
        )
        .withColumn("coverage", col("seen") / col("registered"))
    )
