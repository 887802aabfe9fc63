"""Publish nested submissions as flat CSV, with one dataset per form and per repeat group."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    length,
    lit,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from fieldlake.functions.answers import REPEAT_SUFFIX, first_answer, repeat_key
from fieldlake.plans.forms.layouts import (
    SHARD_COLUMN,
    collect_layouts,
    from_shard,
    raise_if_too_wide,
    with_shard,
)
from fieldlake.plans.submissions.versions import CONTENT_COLUMNS
from fieldlake.session import session_settings
from fieldlake.sources import storage
from fieldlake.sources.csv_files import read_written_csv, overwrite_csv
from fieldlake.sources.sinks import overwrite_parquet, run_concurrently
from fieldlake.sources.workspace import scratch_folder

# Output columns that precede the questions, mapped to their source columns.
PARENT_COLUMNS = {
    "key": "record_key",
    "todays_date": "todays_date",
    "hhid": "hhid",
    "wid": "wid",
}
REPEAT_COLUMNS = {"key": "record_key", "parent_key": "instance_key", "extid": "extid"}

# Areas of a site's bucket: raw forms as ingested, and clean forms for downstream jobs.
RAW_AREA, CLEAN_AREA = "raw-form", "clean-form"

# 'Visit' and 'visit' are distinct questions and need separate columns.
_CASE_SENSITIVE_CONF = {"spark.sql.caseSensitive": "true"}


@dataclass(frozen=True)
class Dataset:
    """The CSV dataset for a form or its repeat group, and the questions it contains."""

    form_id: str
    is_repeat: bool
    questions: Sequence[str] = ()

    @property
    def name(self) -> str:
        return self.form_id + REPEAT_SUFFIX if self.is_repeat else self.form_id

    def path(self, root: str, area: str = CLEAN_AREA) -> str:
        form = storage.encode_path_segment(self.form_id)
        name = storage.encode_path_segment(self.name)
        return f"{root}/{area}/{form}/{name}.csv"

    @property
    def header(self) -> list[str]:
        fixed_columns = REPEAT_COLUMNS if self.is_repeat else PARENT_COLUMNS
        return list(dict.fromkeys([*fixed_columns, *filter(None, self.questions)]))

    def columns(self) -> dict[str, Column]:
        """Map each header name to the column expression that populates it."""
        fixed_columns = REPEAT_COLUMNS if self.is_repeat else PARENT_COLUMNS
        return {
            name: (
                col(fixed_columns[name])
                if name in fixed_columns
                else first_answer(col("answers"), name)
            )
            for name in self.header
        }


def write_by_form(submissions: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the submissions, partitioned by form, and return them."""
    return overwrite_parquet(
        with_shard(submissions, "form_id"), path, SHARD_COLUMN, rebalance=False
    )


def publish_forms(
    submissions: DataFrame, root: str, area: str = CLEAN_AREA
) -> list[Dataset]:
    """Stage the submissions partitioned by form, then call ``publish_stored_forms``."""
    with scratch_folder(submissions.sparkSession, "datasets") as folder:
        partitioned = write_by_form(
            submissions.select("instance_key", *CONTENT_COLUMNS), folder
        )
        return publish_stored_forms(partitioned, root, area)


def _select_records(submissions: DataFrame, is_repeat: bool) -> DataFrame:
    """Return one record per individual if ``is_repeat``, otherwise one per submission."""
    key = col("instance_key")
    if not is_repeat:
        return submissions.withColumn("record_key", key)
    individuals = submissions.select(
        key, "form_id", posexplode("individuals").alias("index", "own")
    )
    record_key = repeat_key(key, col("index") + 1).alias("record_key")
    return individuals.select(key, "form_id", record_key, "own.extid", "own.answers")


def publish_stored_forms(
    submissions: DataFrame, root: str, area: str = CLEAN_AREA
) -> list[Dataset]:
    """Overwrite each form's CSV datasets under ``<root>/<area>/<form>/`` and return them.

    The submissions must be stored partitioned by form, so each write scans only its own form.
    A previously published dataset with no remaining records is truncated rather than left stale.
    """
    spark = submissions.sparkSession

    def dataset_from_label(label: str, questions: Sequence[str] = ()) -> Dataset:
        record_type, form_id = label.split(":", 1)
        return Dataset(form_id, record_type == "repeat", questions)

    def select_questions(record_type: str) -> DataFrame:
        label = concat_ws(":", lit(record_type), "form_id").alias("dataset")
        return _select_records(submissions, record_type == "repeat").select(
            label, "answers.question"
        )

    layouts, too_wide = collect_layouts(
        select_questions("parent").union(select_questions("repeat")), col("question")
    )
    forms = map(unquote, storage.list_names(spark, f"{root}/{area}"))
    labels = {f"{name}:{form}" for form in forms for name in ("parent", "repeat")}
    stale_labels = [
        label
        for label in sorted(labels - {*layouts, *too_wide})
        if storage.is_complete(spark, dataset_from_label(label).path(root, area))
    ]

    def write_dataset(label: str) -> None:
        dataset = dataset_from_label(label, layouts.get(label, ()))
        columns = dataset.columns()
        records = _select_records(
            from_shard(submissions, "form_id", dataset.form_id), dataset.is_repeat
        )
        overwrite_csv(
            records.select(*columns.values()).toDF(*columns), dataset.path(root, area)
        )

    with session_settings(spark, _CASE_SENSITIVE_CONF):
        run_concurrently(spark, write_dataset, [*layouts, *stale_labels])
    raise_if_too_wide([dataset_from_label(label).name for label in too_wide])
    return [
        dataset_from_label(label, questions) for label, questions in layouts.items()
    ]


def _read_cells(spark: SparkSession, dataset: Dataset, root: str) -> DataFrame:
    """Read a published dataset, returning each record as a ``cells`` array in header order."""
    fields = [
        StructField(f"c{index}", StringType()) for index in range(len(dataset.header))
    ]
    df = read_written_csv(spark, dataset.path(root), StructType(fields))
    return df.select(array("*").alias("cells"))


def read_published(
    spark: SparkSession, datasets: Sequence[Dataset], root: str
) -> DataFrame:
    """Read the clean files, including every column of each record in its ``answers``.

    ``wid`` is populated only for parent records.
    """
    empty_array = array().cast("array<string>")
    dfs = [spark.range(0).select(lit(""), lit(False), empty_array, empty_array)]
    for dataset in datasets:
        literals = map(lit, (dataset.name, dataset.is_repeat, dataset.header))
        dfs.append(_read_cells(spark, dataset, root).select(*literals, "cells"))
    records = reduce(DataFrame.union, dfs).toDF(
        "form_id", "is_repeat", "question", "answer"
    )
    is_repeat = col("is_repeat")
    answers = arrays_zip("question", "answer")
    key, parent_key = (coalesce(get("answer", index), lit("")) for index in (0, 1))
    return records.select(
        "form_id",
        is_repeat,
        key.alias("record_key"),
        when(is_repeat, parent_key).otherwise(key).alias("instance_key"),
        when(~is_repeat, first_answer(answers, "wid")).alias("wid"),
        answers.alias("answers"),
    )


def profile_datasets(
    spark: SparkSession, datasets: Sequence[Dataset], root: str
) -> DataFrame:
    """Read the published datasets and compute completeness metrics for each column."""
    cell_dfs = [spark.range(0).select(lit(""), lit(""), lit(0), lit(""))]
    for dataset in datasets:
        values = _read_cells(spark, dataset, root).select(posexplode("cells"))
        column_name = lit(dataset.header)[col("pos")]
        cell_dfs.append(
            values.select(lit(dataset.name), column_name, col("pos") + 1, "col")
        )
    return (
        reduce(DataFrame.union, cell_dfs)
        .toDF("dataset", "column_name", "column_no", "value")
        .groupBy("dataset", "column_name", "column_no")
        .agg(
            count("*").alias("records"),
            count_if(col("value") != "").alias("filled"),
            zeroifnull(F.sum(length("value"))).alias("total_chars"),
        )
    )
