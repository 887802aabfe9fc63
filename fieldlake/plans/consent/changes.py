"""Changes in each participant's consent state across nightly snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from fieldlake.functions.text import concat_matching_labels
from fieldlake.operators.skew import salted_join
from fieldlake.plans.consent.nights import build_run_calendar, aggregate_nightly_values
from fieldlake.plans.visits.participants import get_visit_attendance
from fieldlake.sources.workspace import materialize

STATUS_COLUMNS = ("safety_icf_status", "efficacy_icf_status")
TRACKED_COLUMNS = (*STATUS_COLUMNS, "efficacy_status", "most_recent_visit")


def build_status_periods(history: DataFrame) -> DataFrame:
    """Compact the snapshots into SCD Type 2 periods in which neither consent status changed.

    A participant's absence from a snapshot does not end a period. ``valid_to`` is exclusive: it is
    the next period's first run date.
    """
    participant_window = Window.partitionBy("extid")
    ordered_window = participant_window.orderBy("run_date")
    statuses = struct(*STATUS_COLUMNS)
    period_starts = (
        aggregate_nightly_values(history, *STATUS_COLUMNS)
        .withColumns(
            {
                "starts_period": ~statuses.eqNullSafe(
                    lag(statuses).over(ordered_window)
                ),
                "night_no": row_number().over(ordered_window),
                "all_nights": count("*").over(participant_window),
            }
        )
        .filter("starts_period")
    )
    next_start = coalesce(lead("night_no").over(ordered_window), col("all_nights") + 1)
    return period_starts.select(
        "extid",
        col("run_date").alias("valid_from"),
        lead("run_date").over(ordered_window).alias("valid_to"),
        *STATUS_COLUMNS,
        (next_start - col("night_no")).alias("nights"),
    )


def build_change_feed(history: DataFrame) -> DataFrame:
    """Return the participants added, removed or changed between consecutive snapshots."""
    ordered_window = Window.partitionBy("extid").orderBy("run_date")
    change_flags = {
        name: ~col(name).eqNullSafe(lag(name).over(ordered_window))
        for name in TRACKED_COLUMNS
    }
    snapshot_diffs = aggregate_nightly_values(history, *TRACKED_COLUMNS).select(
        "extid",
        "run_date",
        lag("run_date").over(ordered_window).alias("seen_before"),
        lead("run_date").over(ordered_window).alias("seen_next"),
        concat_matching_labels(**change_flags).alias("differences"),
    )

    # Each row can emit an event for its own run date, plus a removal if absent from the next run.
    previous_run_date = col("previous_night")
    next_run_date = col("next_night")
    was_present = col("seen_before").eqNullSafe(previous_run_date)
    is_changed = (
        previous_run_date.isNotNull() & was_present & (col("differences") != "")
    )
    is_removed = ~col("seen_next").eqNullSafe(next_run_date)
    change_events = stack(
        lit(2),
        col("run_date"),
        when(~was_present, "added").when(is_changed, "changed"),
        when(is_changed, col("differences")),
        next_run_date,
        when(is_removed, "removed"),
        lit(None).cast("string"),
    ).alias("night", "change_kind", "changed_columns")
    return (
        snapshot_diffs.join(broadcast(build_run_calendar(history)), "run_date")
        .select("extid", change_events)
        .filter(col("change_kind").isNotNull())
        .select(
            col("night").alias("run_date"), "extid", "change_kind", "changed_columns"
        )
    )


def get_status_at_visit(
    history: DataFrame, visits: DataFrame, individuals: DataFrame
) -> DataFrame:
    """Return each attendee's safety ICF status as of their latest snapshot before the visit."""
    attendance = materialize(
        get_visit_attendance(visits, individuals, "repeat_no").select(
            "parent_key", "repeat_no", "extid", col("todays_date").alias("visit_date")
        )
    )

    # Union visit dates and snapshots into a timeline with at most two rows per participant and day.
    # On the same date the visit sorts first, because that day's snapshot is taken after it.
    snapshots = aggregate_nightly_values(history, "safety_icf_status").select(
        "extid",
        col("run_date").alias("visit_date"),
        struct(col("run_date").alias("snapshot_date"), "safety_icf_status").alias(
            "snapshot"
        ),
    )
    visit_dates = attendance.select("extid", "visit_date").dropna().distinct()
    as_of_window = (
        Window.partitionBy("extid")
        .orderBy("visit_date", col("snapshot").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_statuses = (
        snapshots.unionByName(visit_dates, allowMissingColumns=True)
        .withColumn("known", last("snapshot", ignorenulls=True).over(as_of_window))
        .filter(col("snapshot").isNull())
        .select("extid", "visit_date", "known.*")
    )
    joined = salted_join(
        attendance,
        as_of_statuses,
        ["extid", "visit_date"],
        ["parent_key", "repeat_no"],
        "left",
    )
    return joined.select(*attendance.columns, "snapshot_date", "safety_icf_status")
