"""Derive versions and records from submissions, which are re-ingested on every pull and edit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    unhex,
    when,
)

from fieldlake.functions.answers import repeat_form_name, repeat_key
from fieldlake.functions.dates import timestamp_ntz_literal
from fieldlake.functions.text import hash_columns
from fieldlake.operators.latest import get_latest_per_key, get_latest_per_key_by_rank
from fieldlake.operators.ordered import (
    lead_value,
    group_size,
    position,
    lag_value,
    scan_in_order,
)
from fieldlake.sources.workspace import materialize

CONTENT_COLUMNS = ("form_id", "todays_date", "hhid", "wid", "answers", "individuals")


def get_current_versions(submissions: DataFrame) -> DataFrame:
    """Return the row with the highest landing_id for each submission."""
    return get_latest_per_key(submissions, ["instance_key"], "landing_id")


def get_versions_as_of(submissions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each submission's latest version at ``as_of``, ignoring later landings."""
    landed = submissions.filter(col("landed_at") <= timestamp_ntz_literal(as_of))
    return get_latest_per_key_by_rank(landed, ["instance_key"], "landing_id")


def split_into_records(submissions: DataFrame) -> DataFrame:
    """Explode each submission into a parent record (repeat_no 0) and one record per individual.

    ``form_id``, ``record_key`` and ``answers`` are specific to the record; the other columns are
    inherited from the submission.
    """
    parent_record = struct(lit(None).cast("string").alias("extid"), "answers")
    records = concat(array(parent_record), coalesce("individuals", array()))
    shared_columns = ["landing_id", "instance_key", "todays_date", "hhid", "wid"]
    form_id = col("form_id")
    key = col("instance_key")
    repeat_no = col("repeat_no")
    exploded = submissions.select(
        *shared_columns, form_id, posexplode(records).alias("repeat_no", "own")
    )
    return exploded.select(
        *shared_columns,
        form_id.alias("parent_form_id"),
        repeat_no,
        when(repeat_no > 0, repeat_form_name(form_id))
        .otherwise(form_id)
        .alias("form_id"),
        when(repeat_no > 0, repeat_key(key, repeat_no))
        .otherwise(key)
        .alias("record_key"),
        "own.extid",
        "own.answers",
    )


def build_version_history(submissions: DataFrame) -> DataFrame:
    """Return one row per submission version with its content and validity interval (SCD Type 2).

    A landing starts a new version if its content differs from the previous landing. The sort carries
    only content hashes; the full content is joined back only for landings that start a version.
    """
    window_args = {"keys": ["instance_key"], "order": ["landing_id"]}
    content_hash = unhex(hash_columns(*CONTENT_COLUMNS)).alias("content")
    landings = scan_in_order(
        materialize(
            submissions.select("instance_key", "landing_id", "landed_at", content_hash)
        ),
        **window_args,
        earlier_content=lag_value(col("content")),
        landing_no=position(),
        all_landings=group_size(),
    )
    version_starts = landings.filter(~col("content").eqNullSafe(col("earlier_content")))
    versions = scan_in_order(
        materialize(version_starts.drop("content", "earlier_content")),
        **window_args,
        version_no=position(),
        successor=lead_value(struct("landed_at", "landing_no")),
    )
    next_version_start = coalesce("successor.landing_no", col("all_landings") + 1)
    return versions.join(
        submissions.select("landing_id", *CONTENT_COLUMNS), "landing_id"
    ).select(
        "instance_key",
        col("version_no").cast("int"),
        "landing_id",
        "form_id",
        col("landed_at").alias("valid_from"),
        col("successor.landed_at").alias("valid_to"),
        (next_version_start - col("landing_no")).alias("landings"),
        *CONTENT_COLUMNS[1:],
    )
