"""Partition documents into size-bounded shards using extendible hashing (Fagin et al., TODS 1979).

A document's address is the hash of its id. A bucket holds all addresses that share a prefix, and is split
on the next bit only while it exceeds the size limit. As the corpus grows, documents move only when their
own shard splits. A prefix is encoded as an integer: a leading 1 bit followed by the prefix bits.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.corpus import shuffle_file_cleanup, checkpoint_to_storage, text_bytes
from faultlens.operators.hot_keys import with_exclusive_prefix_sum

_ADDRESS_BITS = 62
_BITS_PER_LEVEL = 8
_SLOT = "_sharding_slot"
_ENTRY = "_sharding_entry"
_FOUND = "_sharding_found"
_ROW = "_sharding_row"
_BEFORE = "_sharding_before"


@dataclass(frozen=True)
class ShardDirectory:
    """A hash directory where ``levels[depth]`` maps each ``depth``-bit prefix (``slot``) to its ``bucket``.

    There is usually one level. Buckets that are still oversized at that depth get their own deeper level,
    so a single huge document cannot repeatedly double the whole directory. ``page_bytes`` is set for
    buckets where rows with the same id exceed the limit, and ``overflows`` is true if any such bucket exists.
    """

    levels: dict[int, DataFrame]
    overflows: bool


def build_directory(documents: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build the directory by splitting buckets until each holds at most ``max_bytes`` of UTF-8 text."""
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    sizes = documents.select(
        _hash_address().alias("bucket"), text_bytes().alias("bytes")
    ).groupBy("bucket")
    sizes = sizes.agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"))
    pending = checkpoint_to_storage(sizes.withColumn("addresses", F.lit(1)))
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    is_too_large = F.col("bytes") > max_bytes
    needs_split = F.coalesce(is_too_large & (F.col("addresses") > 1), F.lit(False))
    needs_pages = is_too_large & (F.col("bytes") > F.col("largest"))
    page_bytes = F.when(
        needs_pages, F.greatest(max_bytes - F.col("largest") + 1, F.lit(1))
    )

    levels, has_overflow = {}, False
    roots = documents.sparkSession.range(1, 2, numPartitions=1).toDF("bucket")
    root_depth = 0
    depth = min((total_bytes // max_bytes).bit_length() + 2, _ADDRESS_BITS)
    while True:
        tree = checkpoint_to_storage(_bucket_sizes(pending, root_depth, depth))
        parents = tree.filter(needs_split & (_bucket_depth() < depth))
        children = parents.select(
            F.explode(F.array(2 * F.col("bucket"), 2 * F.col("bucket") + 1))
        )
        leaves = roots.union(children).join(tree, "bucket", "left").filter(~needs_split)
        n_slots = F.call_function(
            "shiftleft", F.lit(1).cast("long"), depth - _bucket_depth()
        )
        slot = F.explode(
            F.sequence(
                F.col("bucket") * n_slots, F.col("bucket") * n_slots + (n_slots - 1)
            )
        )
        levels[depth] = checkpoint_to_storage(
            leaves.select(slot.alias("slot"), "bucket", page_bytes.alias("page_bytes"))
        )
        has_overflow |= (
            levels[depth].filter(F.col("page_bytes").isNotNull()).count() > 0
        )
        roots = tree.filter(needs_split & (_bucket_depth() == depth)).select("bucket")
        if not roots.count():
            return ShardDirectory(levels, has_overflow)
        has_root_prefix = _prefix(F.col("bucket"), depth) == F.col("root")
        pending = checkpoint_to_storage(
            pending.join(roots.toDF("root"), has_root_prefix, "left_semi")
        )
        root_depth = depth
        depth = min(depth + _BITS_PER_LEVEL, _ADDRESS_BITS)


def _hash_address() -> Column:
    digest = F.xxhash64(F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(digest, 64 - _ADDRESS_BITS) + (1 << _ADDRESS_BITS)


def _prefix(address: Column, depth: int) -> Column:
    return F.shiftright(address, _ADDRESS_BITS - depth)


def _bucket_depth() -> Column:
    return F.length(F.bin("bucket")) - 1


def _bucket_sizes(addresses: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Aggregate the size of every non-empty bucket bottom-up, from ``max_depth`` to ``min_depth`` bits."""

    def aggregate_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        grouped = df.withColumn("bucket", bucket).groupBy("bucket")
        return grouped.agg(F.sum("bytes"), F.max("largest"), F.sum("addresses")).toDF(
            *df.columns
        )

    ancestors = F.array(
        *(F.shiftright("bucket", bits) for bits in range(max_depth - min_depth + 1))
    )
    return aggregate_by_bucket(
        aggregate_by_bucket(addresses, _prefix(F.col("bucket"), max_depth)),
        F.explode(ancestors),
    )


def assign_shards(documents: DataFrame, directory: ShardDirectory) -> DataFrame:
    """Add a ``shard`` column: ``h`` followed by the bucket's bits, e.g. ``h0110``. Every id maps to a bucket.

    Null text counts as zero bytes, and all null ids are treated as one id. Hashing cannot separate rows with
    the same id, so if together they exceed the limit they go to overflow pages such as ``h0110-2``. A shard
    exceeds the limit only if a single text does, in which case it holds no other bytes. No rows are dropped
    or duplicated. Other columns pass through, and an existing ``shard`` column is replaced.
    """

    def join_level(df: DataFrame, depth: int) -> DataFrame:
        level = (
            directory.levels[depth]
            .select("slot", F.struct("bucket", "page_bytes"))
            .toDF(_SLOT, _ENTRY)
        )
        joined = df.join(level, _prefix(_hash_address(), depth) == F.col(_SLOT), "left")
        return joined.withColumn(_FOUND, F.coalesce(_FOUND, _ENTRY)).drop(_SLOT, _ENTRY)

    assigned = reduce(
        join_level, directory.levels, documents.withColumn(_FOUND, F.lit(None))
    )
    assigned = assigned.withColumn(
        "shard", F.overlay(F.bin(F.col(_FOUND)["bucket"]), F.lit("h"), 1)
    )
    if directory.overflows:
        page_bytes = F.col(_FOUND)["page_bytes"]
        overflow_rows = checkpoint_to_storage(
            assigned.filter(page_bytes.isNotNull()).withColumn(
                _ROW, F.monotonically_increasing_id()
            )
        )
        paged = with_exclusive_prefix_sum(
            overflow_rows, _BEFORE, "shard", F.col(_ROW), text_bytes()
        )
        paged = paged.withColumn(
            "shard", F.concat_ws("-", "shard", F.floor(F.col(_BEFORE) / page_bytes))
        )
        assigned = assigned.filter(page_bytes.isNull()).unionByName(
            paged.drop(_ROW, _BEFORE)
        )
    return assigned.drop(_FOUND)


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = 16 << 20
) -> DataFrame:
    """Write one Parquet file per shard under ``<path>/shard=<name>/`` and return a DataFrame that reads them.

    ``path`` must not exist. Empty input produces no shards; see ``assign_shards`` for other edge cases.
    """
    spark = documents.sparkSession
    assigned = assign_shards(documents, build_directory(documents, max_bytes))
    with shuffle_file_cleanup(spark):
        assigned.repartition("shard").write.partitionBy("shard").parquet(
            path, compression="zstd"
        )
    return spark.read.schema(assigned.schema).parquet(path)
