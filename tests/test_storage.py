from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from fieldlake.errors import InvalidInput
from fieldlake.sources.bucket import list_objects
from fieldlake.sources.catalog import create_schemas, register_parquet
from fieldlake.sources.csv_files import read_csv_columns
from fieldlake.sources.keyed_table import DELETED_COLUMN, KeyedTable
from fieldlake.sources.storage import list_names, resolve_hadoop_path
from fieldlake.sources.workspace import (
    materialize,
    materialize_with_cleanup,
    get_checkpoint_dir,
    new_scratch_path,
)
from tests.support.compare import assert_rows_equal
from tests.support.rows import append_failing_task, write_bucket


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


def test_all_versions_remain_readable_after_compaction(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=1, merge_after=2)
    table.upsert(rows(a=1, b=2))
    table.upsert(rows(b=None, c=3))
    table.replace(table.lookup(rows(a=0, c=0).select("key")), rows(c=4))
    table.upsert(rows(a=5))

    assert (tmp_path / "merged/2").exists()
    reopened = KeyedTable(spark, str(tmp_path), ["key"])
    assert [
        dict(reopened.read(version).collect()) for version in reopened.versions()
    ] == [
        {"a": 1, "b": 2},
        {"a": 1, "b": None, "c": 3},
        {"b": None, "c": 4},
        {"a": 5, "b": None, "c": 4},
    ]


def test_merge_writes_only_affected_keys_and_is_idempotent(spark, rows, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").cast("int").alias("value"))

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.merge(rows(a=1, b=1), sum_by_key, version=0)
    assert table.merge(rows(b=1), sum_by_key, version=1)
    assert not table.merge(rows(b=1), sum_by_key, version=1)
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])
    assert spark.read.parquet(f"{tmp_path}/changes/1").count() == 1


def test_interrupted_upsert_preserves_previous_version(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(a=1))
    with pytest.raises(PySparkException):
        table.upsert(append_failing_task(rows(a=2)))
    assert_rows_equal(table.read(), [("a", 1)])

    # Simulate a crash after all data files are written but before the commit.
    table.upsert(rows(a=3, b=3), version=2)
    (tmp_path / "versions/2.json").unlink()
    table = KeyedTable(spark, str(tmp_path), ["key"])
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(rows(a=4), version=2)
    assert_rows_equal(table.read(), [("a", 4)])


@pytest.mark.parametrize("lost", [0, 1])
def test_read_fails_when_success_marker_is_missing(spark, rows, tmp_path, lost):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(a=1))
    table.upsert(rows(b=2))
    table.upsert(rows(c=3))
    (tmp_path / f"changes/{lost}/_SUCCESS").unlink()
    assert table.versions() == list(range(lost))
    with pytest.raises(InvalidInput, match="no whole table"):
        table.read()


def test_lookup_reads_only_matching_bucket(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], buckets=8)
    table.upsert(rows(**{f"k{i}": i for i in range(100)}))
    result_df = table.lookup(rows(k7=0).select("key"))
    assert (len(table.read().inputFiles()), len(result_df.inputFiles())) == (8, 1)
    assert_rows_equal(result_df, [("k7", 7)])


def test_small_deltas_compact_without_rewriting_base_and_old_versions_expire(
    spark, rows, tmp_path
):
    base_df = spark.range(20_000).selectExpr("md5(string(id)) AS key", "0 AS value")
    KeyedTable(spark, str(tmp_path), ["key"], buckets=1).upsert(
        base_df.union(rows(gone=9))
    )
    KeyedTable(spark, str(tmp_path), ["key"]).upsert(
        rows(gone=9).withColumn(DELETED_COLUMN, lit(True))
    )
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_after=2, keep_versions=2)
    for value in range(1, 7):
        table.upsert(rows(busy=value))

    assert_rows_equal(table.read().filter("value > 0"), [("busy", 6)])
    assert_rows_equal(table.read(6).filter("value > 0"), [("busy", 5)])
    files = table.read().inputFiles()
    assert len(files) <= 3 and any("/changes/0/" in file for file in files)
    assert table.versions() == [0, 1, 6, 7] and not (tmp_path / "changes/2").exists()
    assert table.obsolete_folders() == [f"{tmp_path}/changes/1"]


def test_out_of_order_version_is_rejected(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(rows(a=1), version=5)
    with pytest.raises(InvalidInput):
        table.upsert(rows(a=2), version=4)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        '\ufeffb,other,a\r\n"x,\n""y""",1,7\r\n,2,\r\n'.encode()
    )
    result_df = read_csv_columns(spark, f"{tmp_path}/a.csv", "a int, b string")
    assert_rows_equal(result_df, [(7, 'x,\n"y"'), (None, None)])
    with pytest.raises(InvalidInput, match="lacks the columns c"):
        read_csv_columns(spark, f"{tmp_path}/a.csv", "a int, c string")


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    assert_rows_equal(read_csv_columns(spark, str(tmp_path), "a int"), [(1,), (1,)])
    (tmp_path / "3.csv").write_text("b,a\n2\n")
    with pytest.raises(PySparkException, match="cut short"):
        read_csv_columns(spark, str(tmp_path), "a int").collect()
    (tmp_path / "4.csv").write_text("")
    with pytest.raises(InvalidInput, match="lacks the columns a"):
        read_csv_columns(spark, str(tmp_path), "a int")


def test_multiline_csv_is_split_across_partitions(spark, tmp_path):
    records = "".join(f'"line\n""{i}""\n",{i}\n' for i in range(5_000))
    (tmp_path / "large.csv").write_text(f"remark,id\n{records}")
    result_df = read_csv_columns(
        spark, f"{tmp_path}/large.csv", "id int, remark string", 4_000
    )
    assert_rows_equal(result_df, [(i, f'line\n"{i}"\n') for i in range(5_000)])
    assert result_df.select(spark_partition_id()).distinct().count() > 1


def test_path_without_scheme_resolves_against_hadoop_working_directory(spark, tmp_path):
    write_bucket(tmp_path, {"site/a.csv": "x"})
    file_system, hadoop_path = resolve_hadoop_path(spark, str(tmp_path))
    original_working_dir = file_system.getWorkingDirectory()
    file_system.setWorkingDirectory(hadoop_path)
    try:
        assert_rows_equal(list_objects(spark, "bucket"), [("site/a.csv", 1)])
    finally:
        file_system.setWorkingDirectory(original_working_dir)


def test_register_parquet_does_not_replace_managed_table(spark, tmp_path):
    create_schemas(spark)
    spark.range(3).write.saveAsTable("ext_data.kept_by_hand")
    with pytest.raises(InvalidInput):
        register_parquet(spark, "ext_data.kept_by_hand", str(tmp_path), "id bigint")
    assert spark.table("ext_data.kept_by_hand").count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cleanup_removes_intermediate_checkpoints_and_preserves_inputs(spark):
    input_df = materialize(spark.range(3))
    checkpoints_before = set(list_names(spark, get_checkpoint_dir(spark)))
    result_df = materialize_with_cleanup(
        lambda df: materialize(materialize_with_cleanup(materialize, df)), input_df
    )
    assert (
        len(set(list_names(spark, get_checkpoint_dir(spark))) - checkpoints_before) == 1
    )
    assert result_df.count() == input_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
