"""Manage the three SQL schemas that analysts query: clean_form, metadata and ext_data.

Tables are external, so registering one does not copy data and dropping one does not delete it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fieldlake.errors import InvalidInput
from fieldlake.session import session_settings
from fieldlake.sources.storage import is_complete, list_names
from fieldlake.sources.tables import SCHEMAS, table_path
from fieldlake.sources.workspace import new_scratch_path

SQL_SCHEMAS = {
    "clean_form": "Form data, one table per form and per repeat group",
    "metadata": "The participant register and its nightly history",
    "ext_data": "Files kept by hand",
}

SQL_NAMES = {
    "form_safety": "clean_form.safety",
    "safety_repeat_individual": "clean_form.safety_repeat_individual",
    "metadata_safety": "metadata.safety",
    "icf_hist": "metadata.icf_hist",
    "ext_workers": "ext_data.workers",
}

# Backing table for clean_form.safety when that name is a view over the loaded visits.
LOADED_VISITS_TABLE = "clean_form._loaded_safety"
_TABLE_ALIAS_COMMENT = "The loaded visits, with the key that form files have"


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def create_schemas(spark: SparkSession) -> None:
    # Without a configured warehouse, Spark would create one in the local working directory.
    is_default_warehouse = re.fullmatch(
        "file:.*/spark-warehouse/?", spark.conf.get("spark.sql.warehouse.dir")
    )
    for schema, comment in SQL_SCHEMAS.items():
        if not spark.catalog.databaseExists(schema):
            statement = f"CREATE SCHEMA IF NOT EXISTS {schema} COMMENT {_quote_sql_literal(comment)}"
            if is_default_warehouse:
                statement += " LOCATION " + _quote_sql_literal(
                    new_scratch_path(spark, schema)
                )
            spark.sql(statement)


def register_parquet(
    spark: SparkSession,
    sql_name: str,
    path: str,
    columns_ddl: str,
    partition_by: str | None = None,
) -> None:
    """Register the Parquet data at ``path`` as the external table ``sql_name`` (``schema.table``)."""
    create_schemas(spark)
    unregister(spark, sql_name)
    partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
    location = _quote_sql_literal(path)
    spark.sql(
        f"CREATE TABLE {sql_name} ({columns_ddl}) USING parquet {partition_clause} LOCATION {location}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(sql_name)


def register_tables(spark: SparkSession, data_dir: str, *table_names: str) -> None:
    """Register the given tables from a data directory under their SQL names.

    Form files store the submission ID as ``key``. The loaded visits are exposed through a view that
    adds ``key`` as an alias of ``instance_key``, so the same SQL works on either source.
    """
    for name in table_names:
        sql_name = SQL_NAMES[name]
        path = table_path(data_dir, name)
        if name != "form_safety":
            register_parquet(spark, sql_name, path, SCHEMAS[name])
            continue
        register_parquet(spark, LOADED_VISITS_TABLE, path, SCHEMAS[name])
        unregister(spark, sql_name)
        spark.sql(
            f"CREATE VIEW {sql_name} COMMENT {_quote_sql_literal(_TABLE_ALIAS_COMMENT)} "
            f"AS SELECT *, instance_key AS key FROM {LOADED_VISITS_TABLE}"
        )


def register_text_table(
    spark: SparkSession, schema: str, path: str, columns: Sequence[str]
) -> str:
    """Register an all-string Parquet table named after its directory, and return the SQL name."""
    # The catalog only allows letters, digits and '_' in table names.
    table = path.rpartition("/")[2].replace("%", "_x").lower()
    sql_name = f"{schema}.{table if table.isidentifier() else quoted(table)}"
    register_parquet(
        spark, sql_name, path, ", ".join(f"{quoted(name)} string" for name in columns)
    )
    return sql_name


def register_stored_tables(
    spark: SparkSession, schema: str, warehouse_dir: str
) -> None:
    """Register tables written by a refresh or import, for sessions without a persistent metastore."""
    for path in (
        f"{warehouse_dir}/{dir_name}" for dir_name in list_names(spark, warehouse_dir)
    ):
        if is_complete(spark, path):
            register_text_table(spark, schema, path, spark.read.parquet(path).columns)


def unregister(spark: SparkSession, sql_name: str) -> None:
    """Drop a catalog entry. Raise for managed tables and analysts' views to avoid losing them."""
    if not spark.catalog.tableExists(sql_name):
        return
    table = spark.catalog.getTable(sql_name)
    if table.tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {sql_name}")
    elif table.description == _TABLE_ALIAS_COMMENT:
        spark.sql(f"DROP VIEW {sql_name}")
    else:
        raise InvalidInput(f"{sql_name} exists and is not an external table")


def save_view(
    spark: SparkSession, sql_name: str, query: str, columns: Sequence[str] = ()
) -> None:
    """Create or replace a view. The query is re-evaluated each time the view is read."""
    create_schemas(spark)
    column_clause = f"({', '.join(map(quoted, columns))})" if columns else ""
    # By default, Spark requires an alias for every expression even if the view has a column list.
    alias_settings = {
        "spark.sql.legacy.allowAutoGeneratedAliasForView": str(bool(columns))
    }
    with session_settings(spark, alias_settings):
        spark.sql(f"CREATE OR REPLACE VIEW {sql_name} {column_clause} AS {query}")


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
