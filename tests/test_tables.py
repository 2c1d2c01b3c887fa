"""Tests that stored tables tolerate repeated loads, out-of-order loads and partial job failures."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from faultlens.operators.traffic import count_by_status
from faultlens.sources import parquet_table, scratch
from faultlens.sources.replay import split_by_range
from tests.support import timestamp_at, make_event, create_df, collect_sorted_rows


def test_rewrite_adds_placeholder_row_only_to_emptied_partitions(spark, tmp_path):
    table = parquet_table.ParquetTable(
        spark, str(tmp_path), "number bigint, day int", ["day"]
    )
    table.append(create_df(spark, "number bigint, day int", [(1, 1), (2, 1), (3, 2)]))
    existing_df = table.read_for_rewrite()
    table.rewrite(existing_df.filter("number = 1"), old_rows=existing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(None, 2), (1, 1)]


def test_append_does_not_commit_temp_files_from_failed_job(spark, tmp_path):
    table = parquet_table.ParquetTable(
        spark, str(tmp_path), "number bigint, day int", ["day"]
    )
    df = create_df(spark, "number bigint, day int", [(7, 1)])
    df.drop("day").write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / "day=1")
    )
    table.append(df)
    assert collect_sorted_rows(table.read()) == [(7, 1)]


def test_split_by_range_includes_each_row_exactly_once(spark):
    for numbers in ([], [7] * 9, list(range(-5, 20))):
        batches = split_by_range(
            create_df(spark, "number bigint", [(n,) for n in numbers]), "number"
        )
        assert [
            number
            for batch_df in batches
            for (number,) in collect_sorted_rows(batch_df)
        ] == numbers


def test_scratch_files_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        materialized_df = scratch.materialize(
            spark.range(3).select(F.rand().alias("draw"))
        )
        assert materialized_df.collect() == materialized_df.collect()
        files = materialized_df.inputFiles()
        assert all(
            scratch.get_shared_folder(spark).removeprefix("file:") in file
            for file in files
        )
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        materialized_df.select("draw").collect()


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = scratch.IterationCheckpointer(spark)
    first_df = checkpointer.save(spark.range(3))
    assert collect_sorted_rows(checkpointer.save(first_df.filter("id > 1"))) == [(2,)]
    with pytest.raises(Py4JJavaError, match="FILE_NOT_EXIST"):
        first_df.collect()
