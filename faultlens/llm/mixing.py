"""Mixing sources to target weights, and dealing the mix into shuffled shards.

Each source's documents are lined up at random, as many times over as its target needs, and the line is
cut into blocks. A tree of multivariate hypergeometric draws splits the exact block quotas of all sources
among the shards, as one global shuffle of the blocks would. Each shard then takes its own range of every
source's permuted blocks and shuffles their documents. All chance comes from the seed, so reruns agree.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlens.llm.corpus import (
    WORD_PATTERN,
    document_key,
    checkpoint_to_storage,
    text_or_empty,
)
from faultlens.operators.hot_keys import salted_join, with_exclusive_prefix_sum
from faultlens.operators.ranking import deduplicate_by_key

# NumPy draws from fewer than a billion items.
_MAX_BLOCKS = 500_000_000
_LEVELS_PER_PASS = 6
# A prime above every quota, so that multiplying by it permutes the numbers below the quota.
_STRIDE = 2**61 - 1
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "end_shard", "source_no", "first", "quota"], pa.int64())
)
_KEY = "_mixing_key"


@dataclass(frozen=True)
class MixConfig:
    """The mix has ``scale`` times the words of the corpus, and no document over ``max_epochs`` times.

    Blocks of about ``block_words`` stay together in a shard. There are as many shards of about
    ``shard_words`` as that takes, and at least ``min_shards``.
    """

    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 1 << 10
    shard_words: int = 1 << 20
    min_shards: int = 8
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """``shares`` is ``(document, size, source_size, target)``, in words.

    ``draws`` has a row for each time that a document is taken: ``(document, size, epoch, shard, position)``.
    """

    shares: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """``(doc_id, size, source_size, target, taken)`` in words, and the ``shards`` that hold it."""
        shards = F.concat_ws(
            ",", F.sort_array(F.collect_list("shard")).cast("array<string>")
        )
        taken = self.draws.groupBy("document").agg(
            F.sum("size").alias("taken"), shards.alias("shards")
        )
        report = self.shares.join(taken, "document", "left").fillna(
            {"taken": 0, "shards": ""}
        )
        return report.select(
            "document.doc_id", "size", "source_size", "target", "taken", "shards"
        )

    def repeat(self, documents: DataFrame, *places: str) -> DataFrame:
        """A row of ``documents`` per draw. ``places`` names columns of the draws to add or replace."""
        keyed = (
            documents.withColumn(_KEY, document_key("source"))
            .drop(*places)
            .repartition(_KEY)
        )
        draws = self.draws.select(F.col("document").alias(_KEY), *places)
        return keyed.dropDuplicates([_KEY]).join(draws, _KEY).drop(_KEY)


def mix_sources(
    documents: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> Mix:
    """Mix ``(doc_id, source, text)`` so that sources get words in proportion to ``(source, weight)``.

    A target stops at ``max_epochs`` times its source's size, and the excess is shared out again by weight.
    Documents are taken whole, so a source misses its target by at most half of one document, and the
    numbers of times that two of its documents are taken differ by at most one.

    Null is a source like any other. A source without a positive weight gets nothing, and a text without
    words, or null, is never drawn. Rows that agree in id, source and text are one document; ids may be
    null. Other columns are ignored, and an empty table gives an empty mix.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sized = documents.select(
        document_key("source").alias("document"),
        _null_safe_source_key(),
        size.alias("size"),
    )
    sized = checkpoint_to_storage(sized.distinct())
    sources = checkpoint_to_storage(_compute_targets(sized, weights, recipe))
    lot = F.struct("document", F.lit(recipe.seed))
    lined_up = with_exclusive_prefix_sum(sized, "before", "source", lot, F.col("size"))
    shares = checkpoint_to_storage(
        salted_join(lined_up, sources, "source", lot).drop("source")
    )
    return Mix(
        shares.drop("source_no", "before"),
        _assign_draws_to_shards(shares, sources, recipe),
    )


def _null_safe_source_key() -> Column:
    """Wrapped, so that null joins with null."""
    return F.struct(F.col("source").cast("string").alias("name")).alias("source")


def _compute_targets(
    sized: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Water-filling over one row per source.

    Sources reach their caps in the order of cap per weight. If those before a source are capped, the
    others share the rest at some number of words per weight; the true level is the highest of these.
    """
    weight = F.col("weight")
    cap = recipe.max_epochs * F.col("source_size")
    wanted = (
        weights.where(weight > 0)
        .groupBy(_null_safe_source_key())
        .agg(F.max(weight.cast("double")).alias("weight"))
    )
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(wanted, "source", "left")
    )
    order = Window.orderBy((cap / weight).asc_nulls_last(), "source")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = (
        recipe.scale * F.sum("source_size").over(everything)
        - F.sum(cap).over(so_far)
        + cap
    )
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(so_far) + weight
    ranked = sources.withColumns(
        {"level": words_left / weight_left, "source_no": F.row_number().over(order)}
    )
    target = F.least(
        cap.cast("double"),
        F.coalesce(weight * F.max("level").over(everything), F.lit(0.0)),
    )
    return ranked.select("source", "source_no", "source_size", target.alias("target"))


def _explode_epochs(shares: DataFrame) -> DataFrame:
    """Each time that a document is taken, with its ``epoch`` and its ``start`` in its source's line.

    The line ends before the first document that would cross the target. Of those that are then left in
    that epoch, the one that brings the source nearest to its target closes the gap.
    """
    size = F.col("size")
    start = F.col("start")
    target = F.col("target")
    epochs = F.sequence(F.lit(0), F.floor(target / F.col("source_size")).cast("int"))
    line = shares.where(size > 0).withColumn("epoch", F.explode(epochs))
    line = line.withColumn(
        "start", F.col("epoch") * F.col("source_size") + F.col("before")
    )
    beyond = line.where(start + size > target)
    ends = beyond.where(start < target).select("source_no", "start")
    rivals = salted_join(beyond.drop("start"), ends, "source_no", "document").where(
        start + size / 2 <= target
    )
    nearness = F.struct(-F.abs(start + size - target), -F.col("before"))
    return line.where(start + size <= target).unionByName(
        deduplicate_by_key(rivals, ["source_no"], nearness)
    )


def _assign_draws_to_shards(
    shares: DataFrame, sources: DataFrame, recipe: MixConfig
) -> DataFrame:
    """A block's ticket is its place in its source's permutation, and each shard holds a range of tickets."""
    words = sources.agg(F.sum(F.ceil("target"))).first()[0] or 0
    block_words = max(recipe.block_words, words // _MAX_BLOCKS + 1)
    n_shards = max(recipe.min_shards, words // recipe.shard_words + 1)
    quota = F.ceil(F.col("target") / block_words)
    seed = F.lit(recipe.seed)
    ranges = split_quotas(
        sources.select("source_no", quota.alias("quota")), n_shards, recipe.seed
    )
    ticket = F.explode(F.sequence("first", F.col("first") + F.col("quota") - 1))
    # There is a ticket per block, but the planner would size them by the few sources and broadcast them.
    tickets = ranges.select("source_no", "shard", ticket.alias("ticket")).hint("merge")

    block = F.floor(F.col("start") / block_words).cast("decimal(18, 0)")
    permuted = F.pmod(
        block * _STRIDE + F.xxhash64("source_no", seed), F.greatest(quota, F.lit(1))
    )
    drawn = (
        _explode_epochs(shares)
        .withColumn("ticket", permuted.cast("long"))
        .join(tickets, ["source_no", "ticket"])
    )
    shuffled = Window.partitionBy("shard").orderBy(
        F.xxhash64("epoch", "document", seed), "document", "epoch"
    )
    position = F.row_number().over(shuffled) - 1
    return drawn.select(
        "document", "size", "epoch", "shard", position.alias("position")
    )


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Deal ``(source_no, quota)`` to shards of equal size, as rows of ``(shard, source_no, first, quota)``.

    A source's ranges are disjoint and cover the numbers below its quota. Each pass lets one task descend
    a few levels from one node, so no task sees more than a few dozen shards.
    """

    def descend(node: pa.Table) -> pa.Table:
        node = node.sort_by("source_no")
        shards = range(node["shard"][0].as_py(), node["end_shard"][0].as_py())
        sources, first, quota = (
            node[name].to_numpy() for name in ("source_no", "first", "quota")
        )
        tables = []
        for part, starts, counts in _split_subtree(
            shards, first, quota, seed, _LEVELS_PER_PASS
        ):
            borders = np.full(len(sources), part.start), np.full(
                len(sources), part.stop
            )
            tables.append(
                pa.table(
                    [*borders, sources, starts, counts], schema=_NODE_SCHEMA
                ).filter(counts > 0)
            )
        return pa.concat_tables(tables)

    root = F.lit(0), F.lit(n_shards), F.col("source_no"), F.lit(0), F.col("quota")
    nodes = (
        quotas.where("quota > 0")
        .select(*(value.cast("long") for value in root))
        .toDF(*_NODE_SCHEMA.names)
    )
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_PASS):
        nodes = nodes.groupBy("shard").applyInArrow(
            descend, from_arrow_schema(_NODE_SCHEMA)
        )
    return nodes.drop("end_shard")


def _split_subtree(
    shards: range, first: np.ndarray, quota: np.ndarray, seed: int, levels: int
) -> Iterator[tuple[range, np.ndarray, np.ndarray]]:
    """The left half of the shards draws its blocks without replacement, and the right gets the rest."""
    if len(shards) == 1 or not levels:
        yield shards, first, quota
        return
    half = len(shards) // 2
    chance = np.random.default_rng([seed, shards.start, shards.stop])
    left = chance.multivariate_hypergeometric(
        quota, int(quota.sum()) * half // len(shards)
    )
    yield from _split_subtree(shards[:half], first, left, seed, levels - 1)
    yield from _split_subtree(
        shards[half:], first + left, quota - left, seed, levels - 1
    )
