import zlib
from collections import Counter

import pytest

import corpus_pipeline
from faultlens.llm.corpus import load, checkpoint_to_storage
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_packing import validate_and_count_sequences, compute_expected_pieces
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def write_tables(spark, output_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_rows = [
        (i, generate_text(i, 200, vocabulary=300), "abc"[i % 3]) for i in range(200)
    ]
    duplicate_rows = [
        (200, clean_rows[5][1], "a"),
        (201, f"{clean_rows[6][1]} w1 w2", "b"),
    ]
    # Synthetic low-quality documents: too short, repetitive, and symbol-heavy.
    low_quality_rows = [
        (300, "w1 w2", "a"),
        (301, "w1 w2 " * 50, "a"),
        (302, clean_rows[7][1].replace(" ", "### "), "a"),
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(0, 200, 2)] + [
        (302, 0, 0),
        (1, None, None),
    ]
    input_dir = write_tables(
        spark, tmp_path, clean_rows + duplicate_rows + low_quality_rows, labels
    )
    results = [load(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], input_dir)))
    assert all(result.columns == results[0].columns for result in results[:-1])

    filtered_rows, deduplicated_rows, mixed_rows = (
        collect_sorted_rows(result, "doc_id", "text", "source")
        for result in results[1:-1]
    )
    assert filtered_rows == clean_rows + duplicate_rows
    assert deduplicated_rows == clean_rows
    assert set(mixed_rows) <= set(clean_rows) and max(Counter(mixed_rows).values()) == 2
    assert Counter(source for *_, source in mixed_rows) == {"a": 134, "b": 111, "c": 55}
    expected_pieces = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in compute_expected_pieces(mixed_rows, 2048)
    ]
    assert_same_rows(
        collect_sorted_rows(
            results[-1], "doc_id", "piece", "start", "length", "ids_crc32"
        ),
        expected_pieces,
    )
    assert validate_and_count_sequences(results[-1], 2048) < len(mixed_rows) / 3


@pytest.mark.parametrize(
    ("rows", "survivors"), [(EDGE_CASE_ROWS, {7, 9, 10, -(2**63)}), ([], set())]
)
def test_edge_case_and_empty_tables(spark, tmp_path, rows, survivors):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows, []))
    assert {
        doc_id for (doc_id,) in collect_sorted_rows(packed_df, "doc_id")
    } == survivors
