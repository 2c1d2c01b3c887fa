"""Salted joins and prefix sums that stay balanced under data skew.

Each key's rows are distributed over ``NUM_SALT_BUCKETS`` buckets by the hash of ``spread_by``, which should
vary within the key. Only one summary row per bucket is combined across a key's buckets. The input is read
twice, so it should be cheap to read. Null keys never match; wrap the key in a struct to make it null-safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024

_SALT_COL = "_hot_key_lane"
_SALT_OFFSET_COL = "_hot_key_lane_start"


def _with_salt(df: DataFrame, spread_by: Column | str) -> DataFrame:
    return df.withColumn(
        _SALT_COL, F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS)).cast("int")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with few rows per key, replicating them only to the salt buckets in use."""
    salted = _with_salt(df, spread_by)
    salted_lookup = salted.select(key, _SALT_COL).distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, _SALT_COL], how).drop(_SALT_COL)


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: Column | str, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates like a window function, without shuffling a key's rows to one partition."""
    salted = _with_salt(df, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = salted.groupBy(key).agg(
        F.collect_set(_SALT_COL).alias(_SALT_COL), *agg_exprs
    )
    return salted.join(
        aggregated.withColumn(_SALT_COL, F.explode(_SALT_COL)), [key, _SALT_COL]
    ).drop(_SALT_COL)


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, key: str, spread_by: Column, weight: Column
) -> DataFrame:
    """Order each key's rows pseudo-randomly and add the total ``weight`` of the preceding rows.

    The order depends only on ``spread_by``, so the sums are deterministic across reruns.
    """
    salted = _with_salt(df, spread_by)
    bucket_weight = F.sum(weight)
    offset = (
        F.sum(bucket_weight).over(Window.partitionBy(key).orderBy(_SALT_COL))
        - bucket_weight
    )
    bucket_offsets = salted.groupBy(key, _SALT_COL).agg(offset.alias(_SALT_OFFSET_COL))
    bucket_window = Window.partitionBy(key, _SALT_COL).orderBy(
        F.xxhash64(spread_by), spread_by
    )
    running_sum = F.sum(weight).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = salted.join(bucket_offsets, [key, _SALT_COL]).withColumn(
        output_col, F.col(_SALT_OFFSET_COL) + running_sum - weight
    )
    return result.drop(_SALT_COL, _SALT_OFFSET_COL)
