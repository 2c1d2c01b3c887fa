"""Helpers for locating tokenizer files and tokenizing each distinct run of text only once."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES = 4 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver opens the file; its content is shipped to executors with the tasks.
    """
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def iter_batch_slices(texts: pa.StringArray) -> Iterator[slice]:
    """Yield consecutive slices covering a few megabytes each, without splitting any text."""
    start = batch_bytes = 0
    for end, text in enumerate(texts, 1):
        batch_bytes += text.as_buffer().size
        if batch_bytes >= _BATCH_BYTES or end == len(texts):
            yield slice(start, end)
            start, batch_bytes = end, 0


class Runs(NamedTuple):
    """Dictionary-encoded runs of text.

    Text i is the concatenation of ``distinct[n]`` for each n in ``numbers[borders[i]:borders[i + 1]]``.
    """

    distinct: list[str]
    numbers: np.ndarray
    borders: np.ndarray


def split_into_runs(texts: list[str], split_table: np.ndarray) -> Runs:
    """Split texts between adjacent UTF-8 bytes a and b wherever ``split_table[a, b]`` is true."""
    encoded_texts = [text.encode() for text in texts]
    data = np.frombuffer(b"".join(encoded_texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, encoded_texts)])
    is_run_start = np.zeros(len(data) + 1, bool)
    is_run_start[1:-1] = split_table.ravel()[
        (data[:-1].astype(np.uint16) << 8) | data[1:]
    ]
    is_run_start[text_offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    runs = pa.LargeStringArray.from_buffers(
        len(run_offsets) - 1, pa.py_buffer(run_offsets), pa.py_buffer(data)
    )
    encoded_runs = runs.dictionary_encode()
    distinct_runs = encoded_runs.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Runs(
        distinct_runs,
        encoded_runs.indices.to_numpy(),
        run_offsets.searchsorted(text_offsets),
    )


class RunCache(dict):
    """Memoizes ``compute(run)`` as ``cache[run]``. Runs longer than ``longest_run`` are not cached.

    When full, the cache evicts the newest quarter of its entries, because frequent runs tend to appear early.
    """

    def __init__(
        self, compute: Callable, most_runs: int = 600_000, longest_run: int = 64
    ) -> None:
        super().__init__()
        self._compute = compute
        self._most_runs = most_runs
        self._longest_run = longest_run

    def __missing__(self, run: str):
        value = self._compute(run)
        if len(run) <= self._longest_run:
            if len(self) >= self._most_runs:
                for _ in range(self._most_runs // 4 + 1):
                    self.popitem()
            self[run] = value
        return value


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Callable]
) -> Callable[[], Callable]:
    """Return a getter that calls ``factory`` once per Python worker.

    The worker's later tasks reuse the result, including any cache it holds.
    """
    instance_holder = spark.sparkContext.broadcast([])

    def get_or_create() -> Callable:
        if not instance_holder.value:
            instance_holder.value.append(factory())
        return instance_holder.value[0]

    return get_or_create
