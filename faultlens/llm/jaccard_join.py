"""Exact Jaccard similarity self-join on word shingles using prefix filtering (PPJoin+; Xiao et al., WWW 2008).

Two similar sets must share one of their rarest shingles, so sets are joined on those prefixes only. Length,
positional and suffix filters prune most candidate pairs, and each remaining pair is verified once.
Identical sets are deduplicated into a single node. Shingles are compared by hash.

A document's set contains its distinct word shingles, with A-Z lowercased. A text shorter than the shingle
width yields a single shingle. A null or blank text yields the empty set and matches nothing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.corpus import document_key, checkpoint_to_storage
from faultlens.llm.shingles import (
    PARITY_WORDS,
    SimilarityConfig,
    shared_prefix_length,
    build_shingle_profiles,
)
from faultlens.operators.components import connected_components
from faultlens.operators.hot_keys import salted_join, with_group_aggregates

# Approximate maximum number of a shingle's postings per join key, on each side of the join.
TILE_SIDE = 512
_SUFFIX_DEPTH = 2
_KEY = "_near_duplicate_key"


def compute_similarity_classes(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.

    Each set is first compared with one likely match per prefix shingle. The full join then skips pairs
    that are already connected, which avoids quadratic work on large clusters of near-duplicates without
    missing any edge between components.

    Rows are matched on text only: duplicate rows are preserved, and a null id is never chosen as a
    component id. Other columns are ignored, and empty input returns an empty result.
    """
    classes = _assign_classes(documents, similarity)
    return classes.select(
        "document.doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each similarity class, preserving all columns."""
    representatives = (
        _assign_classes(documents, similarity)
        .filter("document = first")
        .select(F.col("document").alias(_KEY))
    )
    retained_rows = documents.withColumn(_KEY, document_key()).join(
        checkpoint_to_storage(representatives), _KEY, "left_semi"
    )
    return retained_rows.dropDuplicates([_KEY]).drop(_KEY)


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct shingle sets, and map each document to its set.

    Each set is represented by its smallest document id. Returns ``(left_id, right_id, jaccard)`` with the
    smaller id first, and ``(doc_id, representative_id)`` for each row. Unlike similarity classes, the
    output grows quadratically with the size of a near-duplicate cluster.
    """
    profiles = build_shingle_profiles(documents, similarity)
    sets = _deduplicate_sets(profiles)
    postings = _build_postings(
        profiles, sets.select("node", F.col("node").alias("group"))
    )
    edges = _verified(
        checkpoint_to_storage(_find_candidate_pairs(postings, similarity)),
        profiles,
        similarity,
    )
    for side, other_side in (("a", "b"), ("b", "a")):
        edges = salted_join(
            edges,
            sets.select("node", "first.doc_id").toDF(side, f"{side}_id"),
            side,
            other_side,
        )
    sorted_ids = F.sort_array(F.array("a_id", "b_id"))
    pairs = edges.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )
    members = _with_representatives(profiles, sets)
    return pairs, members.select(
        "document.doc_id", F.col("first.doc_id").alias("representative_id")
    )


def _assign_classes(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    profiles = build_shingle_profiles(documents, similarity)
    sets = _deduplicate_sets(profiles)

    def assign_groups(components: DataFrame) -> DataFrame:
        return sets.join(components, "node", "left").withColumn(
            "group", F.coalesce("root", "node")
        )

    seed_pairs = checkpoint_to_storage(
        _find_likely_pairs(_build_postings(profiles, sets.select("node")), similarity)
    )
    seed_components = connected_components(
        _verified(seed_pairs, profiles, similarity).select("a", "b")
    )
    postings = _build_postings(
        profiles, assign_groups(seed_components).select("node", "group")
    )
    remaining_pairs = _find_candidate_pairs(postings, similarity).join(
        seed_pairs, ["a", "b"], "left_anti"
    )
    edges = _verified(
        checkpoint_to_storage(remaining_pairs), profiles, similarity
    ).select("a", "b")
    grouped = assign_groups(
        connected_components(seed_components.union(edges))
    ).withColumnRenamed("first", "own_first")
    return _with_representatives(
        profiles,
        with_group_aggregates(
            grouped, "group", "node", first=_min_document_key("own_first")
        ),
    )


def _min_document_key(document: str) -> Column:
    """Return the minimum document key in a group, ordering null ids last."""
    return F.min(
        F.struct(F.col(document)["doc_id"].isNull(), F.col(document).alias("key"))
    )["key"]


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    by_fingerprint = profiles.filter(F.col("node").isNotNull()).groupBy("fingerprint")
    return checkpoint_to_storage(
        by_fingerprint.agg(
            F.min("node").alias("node"), _min_document_key("document").alias("first")
        )
    )


def _with_representatives(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each row's representative document as ``first``. Rows without a fingerprint represent themselves."""
    rows = profiles.select("document", F.col("size").alias("n_shingles"), "fingerprint")
    singletons = rows.filter(F.col("fingerprint").isNull()).withColumn(
        "first", F.col("document")
    )
    return salted_join(
        rows, sets.select("fingerprint", "first"), "fingerprint", "document"
    ).unionByName(singletons)


def _build_postings(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build an inverted index with one row per prefix shingle. ``slack`` counts the prefix shingles after it."""
    sets = profiles.select("node", "size", "n_shared", "parity", "prefix").join(
        nodes, "node"
    )
    exploded_prefix = F.posexplode(F.reverse("prefix")).alias("slack", "shingle")
    return sets.select(*nodes.columns, "size", "n_shared", "parity", exploded_prefix)


def _suffix_length(posting: Column, similarity: SimilarityConfig) -> Column:
    """Return the number of shingles in the set at or after this posting's position."""
    numerator, denominator = similarity.ratio()
    return posting["slack"] + F.ceil(posting["size"] * numerator / denominator)


def _meets_threshold(
    overlap: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether two sets with the given overlap and sum of sizes meet the Jaccard threshold."""
    numerator, denominator = similarity.ratio()
    return overlap * (numerator + denominator) >= total_size * numerator


def _passes_length_and_position_filters(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Apply the length and positional filters. Similar sets always pass at their first shared shingle."""
    numerator, denominator = similarity.ratio()
    sizes = left["size"], right["size"]
    max_overlap = F.least(
        _suffix_length(left, similarity), _suffix_length(right, similarity)
    )
    passes_length_filter = (
        F.least(*sizes) * denominator >= F.greatest(*sizes) * numerator
    )
    return passes_length_filter & _meets_threshold(
        max_overlap, sizes[0] + sizes[1], similarity
    )


def _passes_parity_filter(
    left: Column, right: Column, similarity: SimilarityConfig
) -> Column:
    """Apply the parity bitmap filter. Each differing bit implies a shingle found in only one of the sets."""
    xor_words = (
        left["parity"][i].bitwiseXOR(right["parity"][i]) for i in range(PARITY_WORDS)
    )
    twice_max_overlap = (
        left["n_shared"] + right["n_shared"] - sum(map(F.bit_count, xor_words))
    )
    return _meets_threshold(
        twice_max_overlap, 2 * (left["size"] + right["size"]), similarity
    )


def _to_distinct_pairs(joined: DataFrame) -> DataFrame:
    node_columns = "left.node", "right.node"
    return joined.select(
        F.least(*node_columns).alias("a"), F.greatest(*node_columns).alias("b")
    ).distinct()


def _find_likely_pairs(postings: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each posting with the set in which its shingle has the earliest relative position."""
    left, right = F.col("left"), F.col("right")
    rows = postings.select("shingle", F.struct("node", "size", "slack").alias("left"))
    centrality = F.struct(
        _suffix_length(left, similarity) / left["size"], -left["node"]
    )
    joined = with_group_aggregates(
        rows, "shingle", left["node"], right=F.max_by(left, centrality)
    )
    return _to_distinct_pairs(
        joined.filter(
            (left["node"] != right["node"])
            & _passes_length_and_position_filters(left, right, similarity)
        )
    )


def _find_candidate_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find pairs of nodes from different groups that share a prefix shingle and pass the filters.

    The smaller set of each pair is on the left and contributes only its ``is_early`` shingles: the shorter
    prefix needed to match a set of equal size. To avoid joining a shingle's largest group with itself,
    the join is split in two by ``insiders_heat``. Left postings in that group join only postings outside
    it, while the other left postings join all postings. Both parts are partitioned into tiles so that a
    frequent shingle does not become a hot key.
    """
    posting = F.col("posting")
    largest_group = F.col("largest")
    is_largest_group_join = F.col("insiders_heat")
    rows = _filter_cross_group_postings(postings, similarity)
    in_largest_group = posting["group"] == largest_group["group"]
    left_postings = rows.filter("is_early").withColumn(
        "insiders_heat", in_largest_group
    )
    right_postings = rows.withColumn("insiders_heat", F.explode(F.lit([False, True])))
    right_postings = right_postings.filter(~(in_largest_group & is_largest_group_join))
    n_left = F.when(is_largest_group_join, largest_group["early"]).otherwise(
        F.col("early") - largest_group["early"]
    )
    n_right = F.col("members") - F.when(
        is_largest_group_join, largest_group["members"]
    ).otherwise(0)
    n_buckets = {
        "left": F.floor(n_left / TILE_SIDE) + 1,
        "right": F.floor(n_right / TILE_SIDE) + 1,
    }

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.filter(n_left > 0).select(
            "shingle",
            "insiders_heat",
            F.pmod(F.xxhash64(posting["node"]), n_buckets[side]).alias(f"{side}_strip"),
            F.explode(F.sequence(F.lit(0), n_buckets[other_side] - 1)).alias(
                f"{other_side}_strip"
            ),
            posting.alias(side),
        )

    join_keys = ["shingle", "insiders_heat", "left_strip", "right_strip"]
    joined = assign_tiles(left_postings, "left", "right").join(
        assign_tiles(right_postings, "right", "left"), join_keys
    )
    joined = joined.filter(
        "left.group != right.group AND (left.size, left.node) < (right.size, right.node)"
    )
    left, right = F.col("left"), F.col("right")
    return _to_distinct_pairs(
        joined.filter(
            _passes_length_and_position_filters(left, right, similarity)
            & _passes_parity_filter(left, right, similarity)
        )
    )


def _filter_cross_group_postings(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep postings whose shingle spans multiple groups, adding total and largest-group posting counts."""
    posting = F.col("posting")
    fields = F.struct("node", "size", "slack", "group", "n_shared", "parity")
    rows = postings.select("shingle", fields.alias("posting"))
    rows = rows.withColumn(
        "is_early",
        _meets_threshold(
            _suffix_length(posting, similarity), 2 * posting["size"], similarity
        ),
    )
    groups = rows.groupBy("shingle", posting["group"].alias("group"))
    groups = groups.agg(
        F.count("*").alias("members"), F.count_if("is_early").alias("early")
    )
    shingle_stats = groups.groupBy("shingle").agg(
        F.max(F.struct("members", "early", "group")).alias("largest"),
        F.sum("members").alias("members"),
        F.sum("early").alias("early"),
    )
    cross_group_shingles = checkpoint_to_storage(
        shingle_stats.filter("members > largest.members AND early > 0")
    )
    return checkpoint_to_storage(
        salted_join(rows, cross_group_shingles, "shingle", posting["node"])
    )


def _verified(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidate pairs and return ``(a, b, jaccard)`` for those that meet the threshold."""
    for side, other_side in (("a", "b"), ("b", "a")):
        sets = profiles.select("node", "size", "shared").toDF(
            side, f"{side}_size", f"{side}_shared"
        )
        pairs = salted_join(pairs, sets, side, other_side)
    threshold_ratio = similarity.ratio()

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(
                *batch.select(["a_size", "a_shared", "b_size", "b_shared"]).columns
            )
            scores = [
                _jaccard(threshold_ratio, *(value.as_py() for value in row))
                for row in rows
            ]
            yield batch.select(["a", "b"]).append_column(
                "jaccard", pa.array(scores, "double")
            ).drop_null()

    return checkpoint_to_storage(
        pairs.mapInArrow(verify_batches, "a long, b long, jaccard double")
    )


def _jaccard(
    threshold_ratio: tuple[int, int],
    a_size: int,
    a_set: bytes,
    b_size: int,
    b_set: bytes,
) -> float | None:
    """Return the Jaccard index of two sets, or None if it is below the threshold."""
    a = np.frombuffer(a_set, "<i8")
    b = np.frombuffer(b_set, "<i8")
    min_overlap = -(-(a_size + b_size) * threshold_ratio[0] // sum(threshold_ratio))
    a_prefix_end = a[shared_prefix_length(a_size, len(a), threshold_ratio) - 1]
    b_prefix_end = b[shared_prefix_length(b_size, len(b), threshold_ratio) - 1]
    a_split, b_split = (
        ranks.searchsorted(min(a_prefix_end, b_prefix_end), "right") for ranks in (a, b)
    )
    overlap = len(np.intersect1d(a[:a_split], b[:b_split], assume_unique=True))
    if (
        overlap + suffix_overlap_bound(a[a_split:], b[b_split:], _SUFFIX_DEPTH)
        < min_overlap
    ):
        return None
    overlap += len(np.intersect1d(a[a_split:], b[b_split:], assume_unique=True))
    return overlap / (a_size + b_size - overlap) if overlap >= min_overlap else None


def suffix_overlap_bound(a: np.ndarray, b: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap of two sets sorted in ascending order (the suffix filter).

    Both sets are split recursively at a pivot. On each side, the overlap is at most the smaller slice's length.
    """
    if not (depth and len(a) and len(b)):
        return min(len(a), len(b))
    b_mid = len(b) // 2
    a_split = int(a.searchsorted(b[b_mid]))
    pivot_found = int(a_split < len(a) and a[a_split] == b[b_mid])
    left_bound = suffix_overlap_bound(a[:a_split], b[:b_mid], depth - 1)
    return (
        left_bound
        + pivot_found
        + suffix_overlap_bound(a[a_split + pivot_found :], b[b_mid + 1 :], depth - 1)
    )
