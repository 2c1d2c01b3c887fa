from collections import defaultdict

from pyspark.sql import functions as F

from faultlens.llm import queries
from faultlens.llm.sharding import assign_shards, build_directory, write_shards
from tests.llm.samples import EDGE_CASE_ROWS, documents, create_documents_from_texts
from tests.support import assert_same_rows, collect_sorted_rows


def split_recursively(rows, max_bytes, prefix=""):
    """Map each doc_id to its shard by splitting ``(doc_id, hash bits, size)`` rows on their hash prefix."""
    if len(rows) <= 1 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"h{prefix}" for doc_id, *_ in rows}
    zero_bucket, one_bucket = (
        [row for row in rows if row[1].startswith(prefix + bit)] for bit in "01"
    )
    return split_recursively(zero_bucket, max_bytes, f"{prefix}0") | split_recursively(
        one_bucket, max_bytes, f"{prefix}1"
    )


def get_shard_assignments(df, directory):
    return dict(collect_sorted_rows(assign_shards(df, directory), "doc_id", "shard"))


def test_only_oversized_buckets_split(spark):
    df = create_documents_from_texts(
        spark, ["é" * (i % 7) for i in range(3000)] + ["x" * 2000, "x" * 2001]
    )
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    hashed_rows = collect_sorted_rows(
        df.select("doc_id", hash_bits, F.octet_length("text"))
    )
    directory = build_directory(df, 2000)
    assert get_shard_assignments(df, directory) == split_recursively(hashed_rows, 2000)
    assert len(directory.levels) > 1 and not directory.overflows


def test_documents_are_reassigned_only_when_their_shard_splits(spark):
    full_df = create_documents_from_texts(spark, ["x" * 10] * 500)
    shards_before = get_shard_assignments(
        full_df, build_directory(full_df.filter("doc_id < 12"), 20)
    )
    shards_after = get_shard_assignments(full_df, build_directory(full_df, 20))
    assert all(
        shards_after[doc_id].startswith(shard)
        for doc_id, shard in shards_before.items()
    )


def test_shards_respect_size_limit_with_edge_case_rows_and_hot_key(spark, tmp_path):
    rows = EDGE_CASE_ROWS + [(77, "x" * (i % 3 * 40), "a") for i in range(300)]
    df = documents(spark, rows)
    written_df = write_shards(df, str(tmp_path / "shards"), max_bytes=1000)
    assert sorted(written_df.columns) == sorted(df.columns)
    assert_same_rows(collect_sorted_rows(written_df, "doc_id", "text", "source"), rows)
    doc_sizes_by_shard = defaultdict(list)
    for shard, text in collect_sorted_rows(written_df, "shard", "text"):
        doc_sizes_by_shard[shard].append(len((text or "").encode()))
    assert all(
        sum(sizes) <= 1000 or sum(sizes) == max(sizes)
        for sizes in doc_sizes_by_shard.values()
    )
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == len(
        doc_sizes_by_shard
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_shards(documents(spark, []), str(tmp_path / "shards"))
        )
        == []
    )


def test_full_corpus_is_sharded_within_size_limit(spark, large_data_dir):
    shards_df = queries.document_shards(spark, large_data_dir)
    input_df = spark.read.parquet(f"{large_data_dir}/documents.parquet")
    assert collect_sorted_rows(shards_df, "doc_id", "n_bytes") == collect_sorted_rows(
        input_df.select("doc_id", F.octet_length("text"))
    )
    shard_sizes = dict(shards_df.groupBy("shard").sum("n_bytes").collect())
    assert len(shard_sizes) > 1 and max(shard_sizes.values()) <= 16 << 20
