"""Export a catalog of named SQL queries, each to its own Parquet prefix.

A catalog is a JSON file: ``{"mapping": [{"name": ..., "prefix": ..., "query": ...}, ...]}``.
Each query is Spark SQL, given as a single string or a list of lines.
"""

import json
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from importlib import resources
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from fieldlake.errors import InvalidInput, RunFailed, summarize_error
from fieldlake.sources import storage
from fieldlake.sources.sinks import overwrite_parquet
from fieldlake.sources.workspace import staged


@dataclass(frozen=True)
class NamedQuery:
    name: str
    prefix: str
    query: str

    def path(self, output_root: str) -> str:
        return f"{output_root}/{self.prefix.rstrip('/')}"


class ExportFailed(RunFailed):
    """Raised when an entry fails. ``exported`` lists earlier entries; later ones were not run."""

    def __init__(self, failed: NamedQuery, exported: Sequence[NamedQuery], reason: str):
        super().__init__(f"the export of '{failed.name}' failed: {reason}")
        self.failed = failed
        self.exported = list(exported)


def parse_catalog(text: str) -> list[NamedQuery]:
    """Parse catalog entries in file order, rejecting the whole catalog if any entry is invalid."""
    try:
        catalog = json.loads(text)
    except json.JSONDecodeError as error:
        raise InvalidInput(f"the catalog is not JSON: {error}") from error
    mapping = catalog.get("mapping") if isinstance(catalog, dict) else None
    if not mapping or not isinstance(mapping, list):
        raise InvalidInput("a catalog needs an array 'mapping' with at least one entry")
    entries = [
        _parse_entry(entry_no, entry) for entry_no, entry in enumerate(mapping, 1)
    ]

    # An export overwrites everything under its prefix, so prefixes must not overlap.
    for prefix, next_prefix in pairwise(
        sorted(entry.path("") + "/" for entry in entries)
    ):
        if next_prefix.startswith(prefix):
            raise InvalidInput(f"the prefixes {prefix} and {next_prefix} overlap")
    return entries


def _parse_entry(entry_no: int, entry: object) -> NamedQuery:
    fields = dict(entry) if isinstance(entry, dict) else {}
    if isinstance(fields.get("query"), list):
        fields["query"] = "\n".join(map(str, fields["query"]))
    for field in ("name", "prefix", "query"):
        if not isinstance(fields.get(field), str) or not fields[field].strip():
            raise InvalidInput(f"entry {entry_no} of the catalog has no {field}")
    if {"", ".", ".."} & set(fields["prefix"].rstrip("/").split("/")):
        raise InvalidInput(
            f"the prefix of entry {entry_no} does not lie inside the output root"
        )
    return NamedQuery(fields["name"], fields["prefix"], fields["query"])


def read_catalog(spark: SparkSession, path: str | None = None) -> list[NamedQuery]:
    """Read the catalog at ``path``, defaulting to the standard exports bundled with the package."""
    if path is None:
        default_catalog = resources.files(__package__).joinpath("standard_exports.json")
        return parse_catalog(default_catalog.read_text("utf-8"))
    return parse_catalog(storage.read_text(spark, path))


def run_catalog(
    spark: SparkSession, entries: Sequence[NamedQuery], output_root: str
) -> None:
    """Export the entries in order, raising ``ExportFailed`` on the first failure.

    Results are fully staged before an existing export is overwritten. A failed query therefore
    leaves that export intact, even if it fails mid-execution, and a query can read its own
    previous export.
    """
    for index, entry in enumerate(entries):
        try:
            # Wrap the SQL in a subquery so an entry cannot run DDL or DML.
            df = spark.sql(f"SELECT * FROM (\n{entry.query.strip().rstrip(';')}\n)")
            path = entry.path(output_root)
            with (
                staged(df) if storage.exists(spark, path) else nullcontext(df)
            ) as result:
                overwrite_parquet(result, path)
        except Exception as error:
            raise ExportFailed(
                entry, entries[:index], summarize_error(error)
            ) from error


def describe_exports(
    spark: SparkSession, entries: Sequence[NamedQuery], output_root: str
) -> DataFrame:
    """Read each export and return its column names, row count and distinct participant count."""
    summaries = []
    for entry_no, entry in enumerate(entries, 1):
        df = spark.read.parquet(entry.path(output_root))
        extid_count = (
            count_distinct("extid") if "extid" in df.columns else lit(None).cast("long")
        )
        summaries.append(
            df.agg(
                lit(entry_no).alias("entry_no"),
                lit(entry.name).alias("query_name"),
                lit(entry.prefix).alias("prefix"),
                lit(",".join(df.columns)).alias("column_names"),
                count("*").alias("row_count"),
                extid_count.alias("distinct_extids"),
            )
        )
    return reduce(DataFrame.union, summaries)
