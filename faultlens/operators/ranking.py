"""Top-N and deduplication helpers that avoid shuffling an entire group to one task."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.times import from_micros


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], priority: Column
) -> DataFrame:
    """Keep the row with the highest ``priority`` per key. Null is treated as a regular key value."""
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(value_struct, priority).alias("best"))
        .select(*keys, "best.*")
    )


def newest(df: DataFrame, time_col: str) -> datetime | None:
    """Return the maximum timestamp in UTC, or None. Unlike a subquery, the value allows file skipping."""
    return _collect_timestamp(df, F.max(time_col))


def get_min_timestamp(df: DataFrame, time_col: str) -> datetime | None:
    """Return the minimum timestamp in UTC, or None."""
    return _collect_timestamp(df, F.min(time_col))


def _collect_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    epoch_micros = df.agg(F.unix_micros(aggregate)).first()[0]
    return None if epoch_micros is None else from_micros(epoch_micros)
