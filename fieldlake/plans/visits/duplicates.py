"""Detect duplicate visits and duplicate participant registrations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    left,
    length,
    lit,
    lower,
    posexplode,
    right,
    sequence,
    shiftright,
    struct,
    substr,
    trim,
)

from fieldlake.operators.graph import aggregate_by_component
from fieldlake.operators.ordered import first_non_null, position, scan_in_order
from fieldlake.operators.skew import salted_join
from fieldlake.sources.workspace import materialize


def find_duplicate_visits(visits: DataFrame) -> DataFrame:
    """Return all but the first entry per household and visit, each referencing the first entry."""
    entries = visits.dropna(subset=["hhid", "visit"]).select(
        "instance_key",
        "hhid",
        "visit",
        "wid",
        "todays_date",
        "start_time",
        col("start_time").isNull().alias("is_untimed"),
    )
    ranked = scan_in_order(
        entries,
        ["hhid", "visit"],
        ["is_untimed", "start_time", "instance_key"],
        entry_no=position(),
        first=first_non_null(struct("instance_key", "todays_date", "wid")),
    )
    return ranked.filter(col("entry_no") > 1).select(
        "instance_key",
        "hhid",
        "visit",
        "entry_no",
        col("first.instance_key").alias("first_key"),
        datediff("todays_date", "first.todays_date").alias("days_apart"),
        (col("wid") == col("first.wid")).eqNullSafe(True).alias("same_worker"),
    )


def find_duplicate_registrations(register: DataFrame) -> DataFrame:
    """Cluster participant IDs with the same sex and birth date and names within edit distance 1.

    Pairwise name comparison would be quadratic because birth dates are skewed towards 1 January.
    Instead, each name is expanded into patterns with one wildcard that replaces a character or is
    inserted in a gap. Two names share a pattern if and only if they differ by at most one
    insertion, deletion or substitution.
    """
    normalized_name = lower(trim("full_name")).alias("name")
    complete_records = register.select("extid", "sex", "dob", normalized_name).dropna()
    candidates = materialize(_find_match_candidates(complete_records))

    # Wildcard slot 2n is the gap after n characters; slot 2n + 1 is the character that follows it.
    slot = col("slot")
    patterns = candidates.withColumn(
        "slot", explode(sequence(lit(0), 2 * length("name")))
    )
    patterns = patterns.select(
        "extid",
        "sex",
        "dob",
        left("name", shiftright(slot, 1)).alias("before"),
        substr("name", shiftright(slot + 1, 1) + 1).alias("after"),
    )
    groups = aggregate_by_component(
        candidates.select("extid").distinct(),
        patterns,
        "extid",
        group_extid=F.min("extid"),
        group_size=count("*"),
    )
    return groups.filter(col("group_size") > 1)


def _find_match_candidates(participants: DataFrame) -> DataFrame:
    """Return the distinct rows that could have a match, using four blocking keys per name.

    A single edit leaves either the first or the last half of the shorter name intact, so blocking
    produces no false negatives.
    """
    name_length = length("name")
    half_length = shiftright("shorter", 1)
    name_halves = posexplode(
        array(left("name", half_length), right("name", half_length))
    )
    keyed_participants = (
        participants.distinct()
        .withColumn("shorter", explode(array(name_length, name_length - 1)))
        .select("*", name_halves.alias("side", "half"))
    )
    blocking_keys = ["sex", "dob", "shorter", "side", "half"]
    shared_blocks = materialize(
        keyed_participants.groupBy(*blocking_keys).count().filter(col("count") > 1)
    )
    candidates = salted_join(
        keyed_participants,
        shared_blocks,
        blocking_keys,
        participants.columns,
        "left_semi",
        fact_counts="count",
    )
    return candidates.select(*participants.columns).distinct()
