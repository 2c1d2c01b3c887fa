"""Test data builders and assertion helpers."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlens.sources.inputs import SCHEMAS
from faultlens.streaming.runtime import StreamRun

START = datetime(2025, 3, 3, tzinfo=UTC)
DAY_SECONDS = 86_400

_log_ids = count(1)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START`` (midnight UTC)."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_event(
    time,
    status=200,
    message=None,
    *,
    received=None,
    user="u",
    kind="search",
    log_id=None,
):
    """Build a ``service_logs`` row. Arrival time defaults to the event time."""
    received = (time or 0) if received is None else received
    return (
        log_id or next(_log_ids),
        timestamp_at(received),
        timestamp_at(time),
        user,
        kind,
        status,
        message,
    )


def message(time, status=200, error=None, *, received=None):
    """Build a ``log_messages`` row. Arrival time defaults to the event time."""
    payload = {
        "timestamp": timestamp_at(time) and timestamp_at(time).isoformat(),
        "status_code": status,
        "error_message": error,
    }
    return (
        0,
        next(_log_ids),
        timestamp_at(time if received is None else received),
        json.dumps(payload).encode(),
    )


def make_error_burst(time, errors=6, others=0, message="down"):
    """Build events sharing one timestamp; by default, the minimum needed to trigger an incident."""
    return [make_event(time, 500, message) for _ in range(errors)] + [
        make_event(time) for _ in range(others)
    ]


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples; ``schema`` is a DDL string or an input table name."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_row_sort_key)


def _row_sort_key(row: tuple) -> tuple:
    """Return a sort key that uses floats only as tiebreakers, so rounding errors do not reorder rows."""
    return [
        (value is not None, 0 if isinstance(value, float) else value) for value in row
    ], row


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert all(map(_is_close, actual_row, expected_row)) and len(actual_row) == len(
            expected_row
        ), (actual_row, expected_row)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_dataframes_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC and register a view for each input table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def normalize_vectors(vectors: list) -> np.ndarray:
    """Round vectors to float32 to match table storage, then L2-normalize them in float64."""
    matrix = np.array(vectors, np.float32).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def list_parquet_files(folder: Path) -> set[Path]:
    """List Parquet files under a directory recursively. Every write produces new file names."""
    files = set(folder.rglob("part-*.parquet"))
    assert files
    return files


class StreamHarness:
    """A file source for test micro-batches, with a ``StreamRun`` that processes all available data."""

    def __init__(self, spark: SparkSession, folder: Path, table: str) -> None:
        self.spark, self.table = spark, table
        self.run = StreamRun(
            spark, str(folder / "checkpoints"), interval=None, state_partitions=2
        )
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self._numbers = count(1)

    def deliver(self, *batches: list[tuple]) -> DataFrame:
        for rows, batch_number in zip(batches, self._numbers):
            file = self._inbox / f"{batch_number}.parquet"
            parquet.write_table(create_df(self.spark, self.table, rows).toArrow(), file)
            os.utime(file, (batch_number, batch_number))
        return self.stream(self.spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(SCHEMAS[self.table]).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self._inbox))

    def forget_last_commits(self) -> None:
        """Delete each query's latest checkpoint commit to simulate a crash after writing its last batch."""
        for commits_dir in Path(self.run.checkpoint_dir).glob("*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
