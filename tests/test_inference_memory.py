"""Tests that inference uses bounded text batches and keeps results aligned with input rows."""

import pytest
from pyspark.sql import functions as F

from faultlens.models.base import Embedder, Writer
from faultlens.operators import inference
from tests.support import collect_sorted_rows


@pytest.fixture
def texts(spark):
    return spark.range(1_000, numPartitions=1).withColumn(
        "text", F.rpad("id", 1_000, " ")
    )


def assert_embedded_in_batches(embed_fn, texts):
    model = Embedder(
        "call sizes", lambda: lambda batch: [[int(text), len(batch)] for text in batch]
    )
    rows = collect_sorted_rows(embed_fn(texts, "text", model), "id", "embedding")
    assert [(row_id, vector[0]) for row_id, vector in rows] == [
        (row_id, row_id) for row_id in range(1_000)
    ]
    assert max(vector[1] for _, vector in rows) < 300


def test_embed_limits_batch_size_for_long_texts(texts):
    assert_embedded_in_batches(inference.embed, texts)


def test_try_embed_limits_batch_size_for_long_texts(texts):
    assert_embedded_in_batches(inference.try_embed, texts)


def test_generate_aligns_responses_with_prompts_across_batches(texts):
    responses = inference.generate(texts, "text", Writer("echo", lambda: str.strip))
    assert collect_sorted_rows(responses, "id", "insight_text") == [
        (row_id, str(row_id)) for row_id in range(1_000)
    ]
