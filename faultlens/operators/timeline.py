"""Skew-resistant window aggregations for series that may be too large for one task.

A window function partitioned by key shuffles all rows of a key to one task. These helpers split
each series into blocks, so that hot keys are distributed across the cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.times import DAY, to_micros, period_number, shift_time


class RunningAggregate(NamedTuple):
    """An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and the value it accumulates."""

    combine: Callable[[str], Column]
    value: Column


class SlidingAggregate(NamedTuple):
    """An aggregate over a range frame. ``start`` and ``end`` are inclusive offsets from the current row."""

    aggregate: Column
    start: timedelta
    end: timedelta


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    folds: Mapping[str, RunningAggregate],
    *,
    include_current: bool = True,
) -> DataFrame:
    """Add a per-key running aggregate column for each entry in ``folds``.

    ``block`` must be non-decreasing in ``order_by`` order. Each block is pre-aggregated to one row.
    Only those rows are accumulated per key, and each result is prepended to the next block as a seed row.
    """
    prepared = df.withColumns(
        {"_block": block, **{name: fold.value for name, fold in folds.items()}}
    )

    def aggregate_over(window_spec: Window) -> dict[str, Column]:
        return {
            name: fold.combine(name).over(window_spec) for name, fold in folds.items()
        }

    key_window = Window.partitionBy(*keys).orderBy("_block")
    seed_rows = (
        prepared.groupBy(*keys, "_block")
        .agg(*[fold.combine(name).alias(name) for name, fold in folds.items()])
        .withColumns(
            aggregate_over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
    frame_end = Window.currentRow if include_current else -1
    return (
        prepared.withColumn("_is_row", F.lit(True))
        .unionByName(
            seed_rows.withColumn("_is_row", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(
            aggregate_over(
                block_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    block: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a ``previous`` struct with the ``position`` and ``carry`` columns of the key's preceding row."""
    folds = {"previous": RunningAggregate(F.max, F.struct(position, *carry))}
    return with_running_aggregates(
        df, keys, [position], block, folds, include_current=False
    )


def with_sliding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frames: Mapping[str, SlidingAggregate],
    block: timedelta = DAY,
) -> DataFrame:
    """Add per-key aggregates over time ranges relative to each row.

    Rows near a block boundary are replicated to the neighbouring blocks whose frames include them.
    """
    lookback = -min(timedelta(0), *[frame.start for frame in frames.values()])
    lookahead = max(timedelta(0), *[frame.end for frame in frames.values()])
    target_blocks = F.sequence(
        period_number(shift_time(time_col, -lookahead), block),
        period_number(shift_time(time_col, lookback), block),
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_instant")
    aggregates = {
        name: frame.aggregate.over(
            block_window.rangeBetween(to_micros(frame.start), to_micros(frame.end))
        )
        for name, frame in frames.items()
    }
    return (
        df.select(
            "*",
            F.unix_micros(time_col).alias("_instant"),
            F.explode(target_blocks).alias("_block"),
        )
        .withColumns(aggregates)
        .filter(F.col("_block") == period_number(time_col, block))
        .drop("_instant", "_block")
    )
