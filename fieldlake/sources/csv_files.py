"""Read and write single-header CSV datasets in the RFC 4180 dialect used by spreadsheets and R."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    nullif,
    raise_error,
)
from pyspark.sql.types import StructType

from fieldlake.errors import InvalidInput
from fieldlake.sources import storage
from fieldlake.sources.bucket import CHUNK_BYTES, read_csv_headers, read_csv_objects
from fieldlake.sources.form_csv import parse_header, extract_columns

# Escape quotes by doubling, treat backslashes as literals, and preserve surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def overwrite_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV, optionally partitioned by a column."""
    if partition_by is None:
        writer = df.write
    else:
        writer = df.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.options(**CSV_OPTIONS, lineSep="\n", partitionOverwriteMode="static").csv(
        path, "overwrite"
    )


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read the output of ``overwrite_csv``, matching columns by position."""
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine="true", lineSep="\n", mode="FAILFAST"
    )
    return reader.option("recursiveFileLookup", "true").schema(schema).csv(path)


def read_csv_columns(
    spark: SparkSession, path: str, columns_ddl: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the columns declared in ``columns_ddl`` from a CSV file or directory.

    Spark's built-in reader applies the schema by position and reads each multiline file in a single
    task. This reader resolves columns by name from each file's header and reads large files in
    chunks. Missing required columns and truncated records raise an error. Empty strings are read
    as null.
    """
    file_sizes = (
        storage.get_file_sizes(spark, path) if storage.exists(spark, path) else {}
    )
    if not file_sizes:
        raise InvalidInput(f"{path} holds no file")
    root = storage.qualify_path(spark, path).rpartition("/")[0]
    object_keys = [file_path.removeprefix(f"{root}/") for file_path in file_sizes]
    files = spark.createDataFrame(
        pa.table({"object_key": object_keys, "size": list(file_sizes.values())})
    )

    schema = StructType.fromDDL(columns_ddl)
    missing_per_file = array_except(
        lit(schema.names), coalesce(parse_header(col("body")), array())
    )
    missing_df = read_csv_headers(files, root).select(
        explode(missing_per_file).alias("name")
    )
    if missing_columns := missing_df.agg(collect_set("name")).first()[0]:
        raise InvalidInput(
            f"{path} lacks the columns {', '.join(sorted(missing_columns))}"
        )

    column_mapping = {f"c{index}": name for index, name in enumerate(schema.names)}
    records = extract_columns(
        read_csv_objects(files, root, chunk_bytes).select("body"), column_mapping
    )
    truncation_error = raise_error(f"a record of {path} is cut short")
    values = [
        nullif(coalesce(column, truncation_error), lit("")) for column in column_mapping
    ]
    return records.filter(col("record_no") > 0).select(
        *[
            value.cast(field.dataType).alias(field.name)
            for value, field in zip(values, schema)
        ]
    )
