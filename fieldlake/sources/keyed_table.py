"""Upserts on plain Parquet whose cost scales with the affected data rather than the table size.

Rows are hash-bucketed on the first key column. Each version writes only its changed rows, adding
one file set to each affected bucket, and reads return the latest row per key. A lookup scans only
the buckets for its keys. File sets are compacted once a bucket's newer ones together reach the size
of an older one, so each row is rewritten a logarithmic number of times.

The manifest ``versions/<version>.json`` is written last and records the layout: for each bucket,
the size in bytes of each of its folders, oldest first. This makes commits atomic and lets readers
detect missing data. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct
from pyspark.sql.types import StructType

from fieldlake.errors import InvalidInput
from fieldlake.operators.latest import get_latest_per_key
from fieldlake.sources import storage
from fieldlake.sources.sinks import overwrite_parquet

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_BUCKET_COLUMN = "key_bucket"


class KeyedTable:
    """A versioned Parquet table with primary key ``keys``, whose values must not be null.

    ``buckets`` sets the bucket count of a new table and defaults to the session's shuffle partition
    count. A bucket with more than ``merge_after`` file sets is eligible for compaction. The latest
    ``keep_versions`` versions are retained, or all if it is None. A writer expires only the data it
    wrote itself; ``obsolete_folders`` lists what previous writers left behind.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
        merge_after: int = 4,
        keep_versions: int | None = 30,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.merge_after = merge_after
        self.keep_versions = keep_versions
        self._own_versions: dict[int, dict] = {}
        self._own_folders: dict[str, set[str]] = {}

    def versions(self) -> list[int]:
        """Return the readable versions, oldest first."""
        is_complete = cache(self._is_complete)
        return [
            version
            for version in self._committed()
            if all(
                map(is_complete, _get_layout_folders(self._describe(version)["layout"]))
            )
        ]

    def latest_version(self) -> int | None:
        return max(self._own_versions or self._committed(), default=None)

    def exists(self) -> bool:
        return self.latest_version() is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        manifest = self._describe(version)
        df, changes_df = (
            self._scan(
                manifest,
                {b: list(sets)[part] for b, sets in manifest["layout"].items()},
            )
            for part in (slice(1), slice(1, None))
        )
        if any(len(sets) > 1 for sets in manifest["layout"].values()):
            unchanged_df = df.join(changes_df, self.keys, "left_anti").select(
                *df.columns
            )
            df = unchanged_df.union(
                get_latest_per_key(changes_df, self.keys, _VERSION_COLUMN)
            )
        return _drop_tombstones(df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns are a prefix of the key."""
        manifest = self._describe()
        bucket_ids = keys_df.agg(collect_set(self._bucket(manifest))).first()[0]
        df = self._scan(
            manifest, {b: manifest["layout"].get(b, ()) for b in map(str, bucket_ids)}
        )
        # Reading the keys directly from a shuffle lets AQE split skewed keys in the join.
        matched_df = df.join(
            keys_df.distinct().hint("rebalance"), keys_df.columns, "left_semi"
        )
        return _drop_tombstones(
            get_latest_per_key(
                matched_df.select(*df.columns), self.keys, _VERSION_COLUMN
            )
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Insert or update rows, deleting keys whose optional ``DELETED_COLUMN`` is true.

        Passing an explicit ``version``, such as a streaming batch ID, makes retries idempotent: a
        committed version is never rewritten. Returns whether anything was written.
        """
        latest = self.latest_version()
        if version is None:
            version = 0 if latest is None else latest + 1
        elif storage.exists(self.spark, self._version_file(version)):
            return False
        elif latest is not None and version < latest:
            raise InvalidInput(
                f"{self.path} is at version {latest}, past version {version}"
            )

        if DELETED_COLUMN not in df.columns:
            df = df.withColumn(DELETED_COLUMN, lit(False))
        df = df.withColumn(_VERSION_COLUMN, lit(version).cast("long"))
        empty_manifest = {
            "buckets": self.buckets,
            "schema": df.schema.jsonValue(),
            "layout": {},
        }
        manifest = empty_manifest if latest is None else self._describe(latest)
        manifest = self._with_folder(manifest, f"changes/{version}", df, {})
        manifest = self._merged(manifest, f"merged/{version}")
        storage.write_text_atomically(
            self.spark, self._version_file(version), json.dumps(manifest)
        )
        self._own_versions[version] = manifest
        self._expire()
        return True

    def replace(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> bool:
        """Replace the existing rows ``old_df`` with ``new_df``, writing only the differences."""
        row_struct = struct(*new_df.columns)
        changes_df = (
            new_df.withColumn("_new", row_struct)
            .join(
                old_df.select(*self.keys, row_struct.alias("_old")), self.keys, "full"
            )
            .filter(~col("_new").eqNullSafe(col("_old")))
            .select(*new_df.columns, col("_new").isNull().alias(DELETED_COLUMN))
        )
        return self.upsert(changes_df, version)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> bool:
        """Union the updates with existing rows for the same keys, apply ``combine`` and upsert."""
        df = updates_df
        if self.exists():
            df = df.unionByName(self.lookup(updates_df.select(*self.keys)))
        return self.upsert(combine(df), version=version)

    def obsolete_folders(self) -> list[str]:
        """List folders that no retained version references, for a retention policy to delete."""
        retained = self._committed()[-(self.keep_versions or 0) :]
        referenced = set().union(
            *[
                _get_layout_folders(self._describe(version)["layout"])
                for version in retained
            ]
        )
        return [
            f"{self.path}/{kind}/{name}"
            for kind in ("changes", "merged")
            for name in storage.list_names(self.spark, f"{self.path}/{kind}")
            if f"{kind}/{name}" not in referenced
            and int(name) <= max(retained, default=-1)
        ]

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _committed(self) -> list[int]:
        names = storage.list_names(self.spark, f"{self.path}/versions")
        stems = (name.removesuffix(".json") for name in names)
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def _describe(self, version: int | None = None) -> dict:
        if version is None and (version := self.latest_version()) is None:
            raise InvalidInput(f"{self.path} holds no table")
        if version in self._own_versions:
            return self._own_versions[version]
        if not storage.exists(self.spark, self._version_file(version)):
            raise InvalidInput(f"{self.path} has no complete version {version}")
        return json.loads(storage.read_text(self.spark, self._version_file(version)))

    def _is_complete(self, folder: str) -> bool:
        return storage.is_complete(self.spark, f"{self.path}/{folder}")

    def _bucket(self, manifest: dict) -> Column:
        key_type = StructType.fromJson(manifest["schema"])[self.keys[0]].dataType
        return pmod(F.hash(col(self.keys[0]).cast(key_type)), lit(manifest["buckets"]))

    def _scan(self, manifest: dict, layout: dict[str, Iterable[str]]) -> DataFrame:
        if missing := [
            folder
            for folder in _get_layout_folders(layout)
            if not self._is_complete(folder)
        ]:
            raise InvalidInput(
                f"{self.path} holds no whole table: {min(missing)} is missing"
            )
        paths = [
            f"{self.path}/{folder}/{_BUCKET_COLUMN}={b}"
            for b in layout
            for folder in layout[b]
        ]
        reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _with_folder(
        self, manifest: dict, folder: str, df: DataFrame, replaced: dict[str, list[str]]
    ) -> dict:
        """Write ``df`` to ``folder`` and return a manifest that adds it and drops ``replaced``."""
        path = f"{self.path}/{folder}"
        overwrite_parquet(
            df.withColumn(_BUCKET_COLUMN, self._bucket(manifest)), path, _BUCKET_COLUMN
        )
        bucket_sizes = Counter()
        for file, size in storage.get_file_sizes(self.spark, path).items():
            bucket_sizes[file.split("/")[-2].removeprefix(f"{_BUCKET_COLUMN}=")] += size
        self._own_folders[folder] = set(bucket_sizes)

        layout = {
            bucket: {
                name: sets[name]
                for name in sets
                if name not in replaced.get(bucket, ())
            }
            for bucket, sets in manifest["layout"].items()
        }
        for bucket, size in bucket_sizes.items():
            layout.setdefault(bucket, {})[folder] = size
        return {**manifest, "layout": layout}

    def _merged(self, manifest: dict, folder: str) -> dict:
        layout = manifest["layout"]
        candidates = (
            bucket for bucket, sets in layout.items() if len(sets) > self.merge_after
        )
        to_compact = {
            bucket: sets
            for bucket in candidates
            if (sets := _select_file_sets_to_compact(layout[bucket]))
        }
        if not to_compact:
            return manifest
        # A tombstone must be retained while an older file set may still contain its key.
        fully_compacted = [
            int(bucket)
            for bucket, sets in to_compact.items()
            if len(sets) == len(layout[bucket])
        ]
        df = get_latest_per_key(
            self._scan(manifest, to_compact), self.keys, _VERSION_COLUMN
        )
        df = df.filter(
            ~(col(DELETED_COLUMN) & self._bucket(manifest).isin(fully_compacted))
        )
        return self._with_folder(manifest, folder, df, to_compact)

    def _expire(self) -> None:
        if self.keep_versions is None or len(self._own_versions) <= self.keep_versions:
            return
        oldest = min(self._own_versions)
        del self._own_versions[oldest]
        self._remove_own(self._version_file(oldest))
        layouts = [manifest["layout"] for manifest in self._own_versions.values()]
        for folder, buckets in list(self._own_folders.items()):
            for bucket in list(buckets):
                if not any(folder in layout.get(bucket, ()) for layout in layouts):
                    self._remove_own(f"{self.path}/{folder}/{_BUCKET_COLUMN}={bucket}")
                    buckets.remove(bucket)
            if not buckets:
                self._remove_own(f"{self.path}/{folder}")
                del self._own_folders[folder]

    def _remove_own(self, path: str) -> None:
        fs, hadoop_path = storage.resolve_hadoop_path(self.spark, path)
        fs.delete(hadoop_path, True)


def _get_layout_folders(layout: dict[str, Iterable[str]]) -> set[str]:
    return set().union(*layout.values())


def _select_file_sets_to_compact(file_sets: dict[str, int]) -> list[str]:
    """Return the file sets starting at the first that is no larger than all newer ones combined."""
    sizes = list(file_sets.values())
    start_indices = (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :]))
    return list(file_sets)[next(start_indices, len(file_sets)) :]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN, _VERSION_COLUMN)
