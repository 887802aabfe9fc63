"""Directory listing and small control file I/O on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"

# Matches markers, checksums and in-progress writes, which Spark's readers also ignore.
_HIDDEN_PATH_PATTERN = re.compile(r"/[._][^/=]*\Z")


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme, host and working directory that Spark would use."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def overlap(spark: SparkSession, path: str, other_path: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    folders = [qualify_path(spark, p).rstrip("/") + "/" for p in (path, other_path)]
    shorter, longer = sorted(folders, key=len)
    return longer.startswith(shorter)


def get_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return the size in bytes of each data file at or under ``path``, keyed by qualified path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    sizes = {}
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath().toString()
        if not _HIDDEN_PATH_PATTERN.search(entry_path):
            sizes |= (
                get_file_sizes(spark, entry_path)
                if status.isDirectory()
                else {entry_path: status.getLen()}
            )
    return sizes


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], hadoop_path):
        raise OSError(f"could not commit {path}")


def encode_path_segment(value: str) -> str:
    """Encode a data value as a single, collision-free path segment.

    Everything except ASCII letters, digits, '-' and non-leading '_' is percent-encoded, so the
    value cannot cause path traversal, act as a glob or be treated as hidden by readers.
    """

    def percent_encode(match: re.Match) -> str:
        return "".join(f"%{byte:02X}" for byte in match.group().encode())

    return re.sub(r"\A_|[^A-Za-z0-9_-]", percent_encode, value) or "%"
