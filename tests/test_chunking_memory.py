"""Tests that chunking bounds memory use by processing small batches of whole texts."""

import pyarrow as pa
from pyspark.sql import functions as F

from faultlens.functions.portions import MAX_TEXT_BATCH_BYTES, iter_text_batches
from faultlens.operators.chunking import Chunker, chunk_documents
from tests.support import collect_sorted_rows


def test_text_batches_preserve_content_and_order():
    texts = [None, "", *["é" * 5_000] * 60, "x" * 2 * MAX_TEXT_BATCH_BYTES, "last"]
    input_batches = [
        pa.array(batch, pa.string()) for batch in (texts[:40], [], texts[40:])
    ]
    output_batches = [batch.to_pylist() for batch in iter_text_batches(input_batches)]
    assert [text for batch in output_batches for text in batch] == texts
    multi_text_batches = [batch for batch in output_batches if len(batch) > 1]
    assert (
        max(len("".join(filter(None, batch)).encode()) for batch in multi_text_batches)
        <= MAX_TEXT_BATCH_BYTES
    )


def test_chunking_limits_chunk_lists_in_memory(spark):
    class TrackedList(list):
        alive = 0

        def __del__(self):
            TrackedList.alive -= 1

    class CountingChunker(Chunker):
        def split(self, text):
            TrackedList.alive += 1
            return TrackedList([str(TrackedList.alive)])

    documents = spark.range(2_000, numPartitions=1).select(
        F.rpad("id", 2_000, "x").alias("body")
    )
    live_counts = [
        int(count)
        for (count,) in collect_sorted_rows(
            chunk_documents(documents, CountingChunker()), "chunk_text"
        )
    ]
    assert len(live_counts) == 2_000 and max(live_counts) < 300
