"""Tests for table storage, catalog registration, and scratch space."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhouse import Warehouse
from tallyhouse.sources.files import Folder
from tallyhouse.sources.partitioning import MAX_KEY_RANGES, by_key_range, by_value
from tallyhouse.sources.scratch import materialize, new_scratch_path
from tallyhouse.sources.warehouse import MARTS, RAW
from tests.support import to_multiset, create_df


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.fixture(params=["whole", "partitioned"])
def table(request, warehouse):
    return warehouse.table(
        RAW,
        "numbers",
        by_key_range("id", bits=2) if request.param == "partitioned" else None,
    )


def test_replace_updates_catalog_without_affecting_existing_readers(spark, table):
    assert not table.exists() and not spark.catalog.databaseExists(table.namespace)
    table.replace(spark.range(6))
    old_snapshot_df = table.read()
    assert ids(spark.table(table.qualified_name)) == [0, 1, 2, 3, 4, 5]

    assert table.replace(spark.range(10, 13)).written_rows == 3
    assert ids(table.read()) == ids(spark.table(table.qualified_name)) == [10, 11, 12]
    assert ids(old_snapshot_df) == [0, 1, 2, 3, 4, 5]


def test_replace_accepts_empty_dataframe_with_different_schema(spark, table):
    table.replace(spark.range(3))
    table.replace(spark.range(0).withColumn("odd name", F.lit("x")))
    for df in (table.read(), spark.table(table.qualified_name)):
        assert (df.columns, df.count()) == (["id", "odd name"], 0)


def test_task_failure_during_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.replace(
            spark.range(100).select(
                F.expr("if(id = 99, raise_error('made-up failure'), id) AS id")
            )
        )
    assert ids(table.read()) == ids(spark.table(table.qualified_name)) == [0, 1, 2]


def test_replace_partitions_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.table(RAW, "tagged", by_value(F.col("tag")))
    table.replace(
        create_df(
            spark,
            [(1, "a/b: 5%"), (2, "c"), (3, None), (4, "d")],
            "id long, tag string",
        )
    )
    unchanged_files = table.read(["c"]).inputFiles()
    replaced_files = table.read(["d"]).inputFiles()

    updates_df = create_df(spark, [(5, "a/b: 5%"), (6, None)], "id long, tag string")
    table.replace_partitions(updates_df, table.partitions_of(updates_df) | {"d"})
    assert (
        to_multiset(table.read())
        == to_multiset(spark.table(table.qualified_name))
        == to_multiset([(2, "c"), (5, "a/b: 5%"), (6, None)])
    )
    assert table.read(["c"]).inputFiles() == unchanged_files
    assert table.read(["d"]).isEmpty()
    unused_dirs = {Path(folder).parts[-2:] for folder in table.unused_folders()}
    assert len(unused_dirs) == 3 and Path(replaced_files[0]).parts[-3:-1] in unused_dirs


def test_append_compacts_partitions_that_exceed_folder_limit(spark, table, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 2)
    for row_id in (0, 8, 9, 1, 2):
        table.append(spark.range(row_id, row_id + 1))
    assert (
        ids(table.read()) == ids(spark.table(table.qualified_name)) == [0, 1, 2, 8, 9]
    )
    assert sorted(table.snapshot().folders.values()) == (
        ["0", "2", "2"] if table.partitioning else ["whole"]
    )


def test_append_rejects_partitioning_or_schema_mismatch(spark, warehouse):
    warehouse.table(RAW, "numbers", by_key_range("id", bits=2)).replace(spark.range(9))
    with pytest.raises(ValueError, match="2-bit"):
        warehouse.table(RAW, "numbers", by_key_range("id", bits=3)).append(
            spark.range(1)
        )
    with pytest.raises(ValueError, match="unlike the new rows"):
        warehouse.table(RAW, "numbers", by_key_range("id", bits=2)).append(
            spark.range(1).withColumn("x", F.lit(1))
        )


def test_key_range_count_is_bounded_for_sparse_ids(spark, warehouse):
    table = warehouse.table(RAW, "scattered", by_key_range("id"))
    assert (
        len(
            table.partitions_of(
                spark.range(100_000).select(F.xxhash64("id").alias("id"))
            )
        )
        == MAX_KEY_RANGES
    )


def test_register_adds_existing_tables_to_new_catalog(spark, tmp_path):
    root = str(tmp_path / "it's a root")
    original_warehouse = Warehouse(spark, root, prefix="first_catalog_")
    original_warehouse.table(RAW, "numbers", by_key_range("id", bits=2)).replace(
        spark.range(9)
    )
    original_warehouse.table(MARTS, "few").replace(spark.range(2))

    Warehouse(spark, root, prefix="second_catalog_").register()
    assert spark.table("second_catalog_bronze.numbers").count() == 9
    assert spark.table("second_catalog_gold.few").count() == 2


def test_control_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("pointer", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("pointer", "second")
    assert (folder.names(), folder.read_text("pointer")) == (["pointer"], "first")


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        mock_spark.sparkContext.master = master
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(mock_spark, "stage")


def test_replace_does_not_overwrite_managed_table_with_same_name(
    spark, warehouse, tmp_path
):
    table = warehouse.table(MARTS, "taken")
    spark.sql(f"CREATE DATABASE {table.namespace} LOCATION '{tmp_path}'")
    spark.range(2).write.saveAsTable(table.qualified_name)
    with pytest.raises(ValueError, match="managed table"):
        table.replace(spark.range(5).toDF("other"))
    assert ids(spark.table(table.qualified_name)) == [0, 1]


def test_stream_cannot_append_to_snapshot_table(spark, warehouse):
    warehouse.table(RAW, "numbers").replace(spark.range(2))
    with pytest.raises(ValueError, match="separate storage roots"):
        warehouse.append_only(RAW, "numbers").writer(
            spark.readStream.format("rate").load()
        )
