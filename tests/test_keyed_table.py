"""Tests for append-based upserts with periodic compaction."""

import pytest
from pyspark.sql import functions as F

from faultlens.sources.keyed_table import KeyedTable
from faultlens.sources.parquet_table import ParquetTable
from tests.support import list_parquet_files, create_df, collect_sorted_rows

SCHEMA = "key bigint, version bigint, value string"


def make_keyed_table(spark, path, **options):
    return KeyedTable(spark, str(path), SCHEMA, ["key"], "version", **options)


def test_upsert_keeps_highest_version_and_limits_file_count(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, max_recent_files=2)
    assert collect_sorted_rows(table.read()) == []
    for rows in (
        [],
        [(1, 1, "a"), (2, 1, "b")],
        [(1, 3, None)],
        [(1, 3, None)],
        [(1, 2, "late"), (3, 1, "")],
    ):
        table.upsert(create_df(spark, SCHEMA, rows))
    assert collect_sorted_rows(table.read()) == [(1, 3, None), (2, 1, "b"), (3, 1, "")]
    assert len(list_parquet_files(tmp_path)) <= 3


def test_compaction_drops_superseded_rows_when_delta_exceeds_base_size(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path)
    id_col = F.col("id")
    versions = spark.range(50_000).select(
        id_col % 10, id_col, F.sha2(id_col.cast("string"), 256)
    )
    table.upsert(versions.toDF("key", "version", "value"))
    assert collect_sorted_rows(table.read(), "key", "version") == [
        (key, 49_990 + key) for key in range(10)
    ]
    assert sum(file.stat().st_size for file in list_parquet_files(tmp_path)) < 10_000


def test_next_upsert_completes_interrupted_compaction(spark, tmp_path, monkeypatch):
    def raise_executor_lost(*_):
        raise OSError("executor lost")

    table = make_keyed_table(spark, tmp_path, max_recent_files=1)
    table.upsert(create_df(spark, SCHEMA, [(1, 1, "a")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "_apply", raise_executor_lost)
        table.upsert(create_df(spark, SCHEMA, [(2, 1, "b")]))
    assert collect_sorted_rows(table.read()) == [(1, 1, "a"), (2, 1, "b")]
    table.upsert(create_df(spark, SCHEMA, [(1, 2, "c")]))
    assert collect_sorted_rows(table.read()) == [(1, 2, "c"), (2, 1, "b")]
