"""As-of joins and interval overlap counts that avoid a per-key cross join.

Both operations union the two sides into one timeline per key and scan it once. The timeline is
evenly range-partitioned, so even a key whose rows all share one timestamp is spread across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    col,
    explode,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from fieldlake.functions.dates import MICROS_PER_SECOND, epoch_micros, micros_between
from fieldlake.operators.ordered import last_non_null, running_sum, scan_in_order

# Slot widths, from one second to more than the full 10,000-year timestamp range.
_SLOT_MICROS = [MICROS_PER_SECOND * 4**power for power in range(21)]


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
    forward: bool = False,
) -> DataFrame:
    """Add to each probe row its key's latest ``event_time_col`` at or before ``probe_time_col``.

    With ``forward``, use the earliest one at or after it instead. Unmatched probes get null.
    """
    direction = -1 if forward else 1
    timeline = (
        probes.withColumns({"_time": col(probe_time_col), "_is_probe": lit(True)})
        .unionByName(
            events.select(
                *keys, col(event_time_col).alias("_time"), lit(False).alias("_is_probe")
            )
            .dropna()
            .distinct(),
            allowMissingColumns=True,
        )
        .withColumn("_place", epoch_micros(col("_time")) * direction)
        .withColumn("_tie", xxhash64(*probes.columns))
    )
    scanned = scan_in_order(
        timeline,
        keys,
        ["_place", "_is_probe", "_tie"],
        **{event_time_col: last_non_null(when(~col("_is_probe"), col("_time")))},
    )
    return scanned.filter("_is_probe").select(*probes.columns, event_time_col)


def count_overlaps(
    probes: DataFrame,
    intervals: DataFrame,
    key: str,
    probe_id_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Count ``overlaps`` per ``probe_id_col``: intervals with the same key that start strictly
    before the probe ends and end strictly after it starts. Rows with a null time are excluded.
    """
    probes = probes.select(
        key, probe_id_col, col(start_col).alias("_start"), col(end_col).alias("_end")
    )
    intervals = intervals.groupBy(
        key, col(start_col).alias("_start"), col(end_col).alias("_end")
    ).agg(F.count("*").alias("_copies"))
    is_valid = col("_start") < col("_end")
    partial_counts = (
        _count_overlaps_by_sweep(
            probes.filter(is_valid), intervals.filter(is_valid), key, probe_id_col
        )
        .unionByName(
            _count_invalid_range_overlaps(
                probes.filter(is_valid), intervals.filter(~is_valid), key, probe_id_col
            )
        )
        .unionByName(
            _count_invalid_range_overlaps(
                intervals.filter(is_valid), probes.filter(~is_valid), key, probe_id_col
            )
        )
        .unionByName(
            probes.filter(~is_valid).select(probe_id_col, lit(0).alias("_part"))
        )
    )
    return partial_counts.groupBy(probe_id_col).agg(F.sum("_part").alias("overlaps"))


def _count_overlaps_by_sweep(
    probes: DataFrame, intervals: DataFrame, key: str, probe_id_col: str
) -> DataFrame:
    """Count intervals that start before a probe ends, minus those that end by the time it starts."""

    def make_event(time_col: str, tie_order: int, **counts: Column) -> Column:
        fields = [count.cast("long").alias(name) for name, count in counts.items()]
        return struct(
            col(time_col).alias("_time"), lit(tie_order).alias("_turn"), *fields
        )

    # Order ties as interval ends, probes, interval starts, so adjacent ranges do not overlap.
    interval_count, zero = col("_copies"), lit(0)
    interval_events = array(
        make_event("_end", 0, _begins=zero, _ends=interval_count),
        make_event("_start", 2, _begins=interval_count, _ends=zero),
    )
    probe_events = array(
        make_event("_start", 1, _closes=zero), make_event("_end", 1, _closes=lit(1))
    )
    timeline = probes.select(key, probe_id_col, inline(probe_events)).unionByName(
        intervals.dropna().select(key, inline(interval_events)),
        allowMissingColumns=True,
    )
    scanned = scan_in_order(
        timeline,
        [key],
        ["_time", "_turn", probe_id_col],
        _begun=running_sum(col("_begins")),
        _over=running_sum(col("_ends")),
    )
    partial_count = when(col("_closes") == 1, col("_begun")).otherwise(-col("_over"))
    return scanned.filter(col("_turn") == 1).select(
        probe_id_col, partial_count.alias("_part")
    )


def _count_invalid_range_overlaps(
    valid_ranges: DataFrame, invalid_ranges: DataFrame, key: str, probe_id_col: str
) -> DataFrame:
    """Count overlaps for ranges with zero or negative duration caused by clock errors.

    An invalid range only overlaps ranges that contain it. Each valid range is indexed under the one
    or two time slots it intersects, using the smallest slot width that is at least its duration.
    Each invalid range is then joined on the slot containing its start, at every width.
    """

    def get_slot(time_col: str) -> Column:
        return call_function("div", epoch_micros(col(time_col)), col("_width"))

    widths = lit(_SLOT_MICROS)
    duration = micros_between(col("_start"), col("_end"))
    valid_with_width = valid_ranges.withColumn(
        "_width", array_min(F.filter(widths, lambda width: width >= duration))
    )
    invalid_with_slots = (
        invalid_ranges.withColumn("_width", explode(widths))
        .withColumn("_slot", get_slot("_start"))
        .withColumnsRenamed({"_start": "_inner_start", "_end": "_inner_end"})
    )
    return (
        valid_with_width.withColumn(
            "_slot", explode(sequence(get_slot("_start"), get_slot("_end")))
        )
        .join(invalid_with_slots, [key, "_width", "_slot"])
        .filter(
            (col("_inner_start") < col("_end")) & (col("_inner_end") > col("_start"))
        )
        .select(probe_id_col, col("_copies").alias("_part"))
    )
