"""Run a stateful, sequential detector over the windows of each stream.

Window functions cannot express recursive state, so the detector runs in Python. Each call processes
one time block of one stream. All blocks first run in parallel from an empty state, and a block is
rerun whenever the final state of the preceding block changes. The initial state stops affecting a
detector long before a block ends, so this converges in about two passes. It always terminates, after
one pass per block at worst, and the result is identical to a single sequential pass over the stream.
"""

import json
from collections.abc import Iterator, Sequence
from datetime import timedelta
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlens.functions.times import period_number
from faultlens.sources.scratch import IterationCheckpointer, materialize

# 86,400 windows of 30 seconds.
BLOCK_DURATION = timedelta(days=30)

_BLOCK_KEY = ["stream_id", "block"]


class WindowSeries(NamedTuple):
    """Consecutive windows as arrays. Timestamps here and in detector output are epoch microseconds."""

    start: np.ndarray
    total: np.ndarray
    failed: np.ndarray

    def one_by_one(self) -> Iterator[tuple[int, int, int]]:
        return zip(*(column.tolist() for column in self))


class Detector(Protocol):
    columns: str

    def run(
        self, state: list | None, series: WindowSeries
    ) -> tuple[list[Sequence], list | None]:
        """Return the output columns, if any, and the final state. A stream's initial state is ``None``."""


def run_detector(
    windows: DataFrame, detector: Detector, block_duration: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Run ``detector`` on ``compute_window_totals`` output, returning ``stream_id`` and the detector's columns."""
    blocks = materialize(
        windows.withColumn("block", period_number("window_start", block_duration))
    )
    schema = StructType.fromDDL(f"stream_id bigint, {detector.columns}")
    arrow_schema = to_arrow_schema(schema)

    def compute_block_output(block_table: pa.Table) -> pa.Table:
        columns, _ = _run_block(detector, block_table)
        if not columns:
            return arrow_schema.empty_table()
        stream_ids = pa.repeat(block_table["stream_id"][0], len(columns[0]))
        return pa.table([stream_ids, *map(pa.array, columns)], schema=arrow_schema)

    return (
        _with_initial_states(blocks, detector)
        .groupBy(*_BLOCK_KEY)
        .applyInArrow(compute_block_output, schema)
    )


def _run_block(
    detector: Detector, block_table: pa.Table
) -> tuple[list[Sequence], list | None]:
    sorted_table = block_table.sort_by("window_start")
    fields = ("window_start", "total_count", "failed_count")
    columns = [sorted_table[name].cast(pa.int64()).to_numpy() for name in fields]
    return detector.run(
        json.loads(block_table["entry"][0].as_py() or "null"), WindowSeries(*columns)
    )


def _with_initial_states(blocks: DataFrame, detector: Detector) -> DataFrame:
    """Add ``entry``, the JSON-encoded detector state at the start of each window's block."""
    next_block = F.lead("block").over(Window.partitionBy("stream_id").orderBy("block"))
    block_links = (
        blocks.select(*_BLOCK_KEY)
        .distinct()
        .withColumn("next_block", next_block)
        .dropna()
    )

    def propagate_state(block_table: pa.Table) -> pa.Table:
        _, state = _run_block(detector, block_table)
        next_block_key = (
            block_table.select(["stream_id", "next_block"])
            .slice(0, 1)
            .rename_columns(_BLOCK_KEY)
        )
        return next_block_key.append_column("entry", pa.array([json.dumps(state)]))

    null_state = F.lit(None).cast("string")
    pending = block_links.withColumn("entry", null_state)
    states = pending.drop("next_block").limit(0)
    update_ckpt, pending_ckpt, state_ckpt = (
        IterationCheckpointer(blocks.sparkSession) for _ in range(3)
    )
    while not pending.isEmpty():
        updates = update_ckpt.save(
            blocks.join(pending, _BLOCK_KEY)
            .groupBy(*_BLOCK_KEY)
            .applyInArrow(
                propagate_state, "stream_id bigint, block bigint, entry string"
            )
        )
        changed = updates.join(states, [*_BLOCK_KEY, "entry"], "left_anti")
        pending = pending_ckpt.save(changed.join(block_links, _BLOCK_KEY))
        states = state_ckpt.save(
            states.join(updates, _BLOCK_KEY, "left_anti").unionByName(updates)
        )
    return blocks.join(states, _BLOCK_KEY, "left")
