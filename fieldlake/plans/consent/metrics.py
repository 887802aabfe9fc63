"""Daily metrics and aging for unresolved, unverified and missing informed consent forms (ICFs)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, datediff, greatest, lit, stack, when

from fieldlake.errors import InvalidInput
from fieldlake.functions.dates import iso_date
from fieldlake.plans.consent.nights import night
from fieldlake.sources.sinks import overwrite_parquet

DATE_COLUMNS = (
    "safety_date",
    "efficacy_date",
    "safety_verification_date",
    "efficacy_verification_date",
)

# The review statuses that put a form in a backlog. A null status means not reviewed yet.
RECTIFICATION = "Rectification"
LOST_STATUS = "Lost-Not Found"

# Metric names expected by the dashboards, keyed by consent form type.
METRICS = {
    "Safety ICF": {
        "unresolved": "Safety ICF Unresolved",
        "unverified": "Safety ICF Unverified",
        "missing": "Safety ICF Missing",
    },
    "Efficacy ICF": {
        "unresolved": "Efficacy ICF Unresolved",
        "unverified": "Efficacy ICF Unverified",
        "missing": "Efficacy ICF Missing (Lost-Not Found)",
    },
}

# Age thresholds above which a form is late and an unverified form counts as missing, respectively.
LATE_THRESHOLD_DAYS = 20
OVERDUE_THRESHOLD_DAYS = 30


def get_metric_names(*kinds: str) -> list[str]:
    return [names[kind] for names in METRICS.values() for kind in kinds]


def icf_metrics(history: DataFrame, label_by_source: bool = False) -> DataFrame:
    """Return one row per snapshot row and backlogged consent form, with its age in days.

    Both forms are handled in a single scan, without a shuffle. Existing dashboards expect the two
    '>20days' groups to be labeled 'Safety ICF' even for efficacy forms; set ``label_by_source`` to
    use the actual form type instead.
    """
    source = col("source")
    kind = col("kind")
    age = col("age")
    late_label_prefix = source if label_by_source else lit("Safety ICF")
    aging_group = (
        when(
            (kind == "unverified") & (age > OVERDUE_THRESHOLD_DAYS),
            concat(
                source, lit(f" Missing (Unverified >{OVERDUE_THRESHOLD_DAYS} days)")
            ),
        )
        .when(
            (kind == "unverified") & (age > LATE_THRESHOLD_DAYS),
            concat(late_label_prefix, lit(f" Unverified >{LATE_THRESHOLD_DAYS}days")),
        )
        .when(
            (kind == "unresolved") & (age > LATE_THRESHOLD_DAYS),
            concat(late_label_prefix, lit(f" Unresolved >{LATE_THRESHOLD_DAYS}days")),
        )
    )
    backlog_with_age = _build_backlog_entries(history).withColumn(
        "age", datediff("run_date", iso_date(col("since"))).cast("long")
    )
    return backlog_with_age.select(
        "run_date",
        "metric",
        aging_group.alias("metric_aging_group"),
        "source",
        "extid",
        "age",
    )


def _build_backlog_entries(history: DataFrame) -> DataFrame:
    entries = stack(
        lit(2),
        *_build_backlog_columns("Safety ICF", "safety", applies=lit(True)),
        *_build_backlog_columns(
            "Efficacy ICF", "efficacy", applies=col("efficacy_status").isNotNull()
        ),
    ).alias("source", "kind", "metric", "since")
    return history.select(night(), "extid", entries).filter(col("kind").isNotNull())


def _build_backlog_columns(source: str, prefix: str, applies: Column) -> list[Column]:
    """Build a consent form's source, backlog type, metric and aging start date (string) columns."""
    status = col(f"{prefix}_icf_status")
    signed_date = col(f"{prefix}_date")

    def select_by_kind(
        unresolved: Column | str, unverified: Column | str, missing: Column | str
    ):
        return (
            when(applies & (status == RECTIFICATION), unresolved)
            .when(applies & status.isNull() & signed_date.isNotNull(), unverified)
            .when(applies & (status == LOST_STATUS), missing)
        )

    return [
        lit(source),
        select_by_kind("unresolved", "unverified", "missing"),
        select_by_kind(**METRICS[source]),
        select_by_kind(col(f"{prefix}_verification_date"), signed_date, signed_date),
    ]


def _is_invalid_date(date_str: Column) -> Column:
    return date_str.isNotNull() & iso_date(date_str).isNull()


def has_invalid_date() -> Column:
    """Return whether any of a snapshot row's four date columns is non-null but unparseable."""
    return greatest(*[_is_invalid_date(col(name)) for name in DATE_COLUMNS])


def export_metrics(
    history: DataFrame, export_path: str, invalid_rows_path: str, strict: bool = False
) -> DataFrame:
    """Overwrite the metrics export and return its rows.

    Snapshot rows with an invalid date stay in the metrics, with a null age if it depends on that
    date, and are also written to ``invalid_rows_path`` for correction. With ``strict``, an invalid
    date needed for an age fails the run before the previous export is overwritten.
    """
    invalid_rows = overwrite_parquet(
        history.filter(has_invalid_date()), invalid_rows_path
    )
    if (
        strict
        and not _build_backlog_entries(invalid_rows)
        .filter(_is_invalid_date(col("since")))
        .isEmpty()
    ):
        raise InvalidInput(f"ages depend on unreadable dates, see {invalid_rows_path}")
    return overwrite_parquet(icf_metrics(history), export_path)
