"""Split documents into overlapping chunks at natural boundaries."""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.functions.portions import iter_text_batches

# Separators in priority order: paragraphs, lines, words. The fallback is to split at any character.
SEPARATORS = ("\n\n", "\n", " ")

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks of at most ``size`` code points that overlap by up to ``overlap``."""

    size: int = 1_000
    overlap: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.overlap < self.size:
            raise ValueError("overlap must be at least 0 and less than size")

    def split(self, text: str) -> list[str]:
        stripped = (chunk.strip(WHITE_SPACE) for chunk in self._cut(text, SEPARATORS))
        return [chunk for chunk in stripped if chunk]

    def _cut(self, text: str, separators: Sequence[str]) -> Iterator[str]:
        """Split on the highest-priority separator and merge the segments, recursing on oversized ones."""
        matching_separators = [
            separator for separator in separators if separator in text
        ]
        if not matching_separators:
            yield from self._pack(text, range(len(text) + 1))
            return
        boundaries = [0]
        for boundary in [
            *(match.start() for match in re.finditer(matching_separators[0], text)),
            len(text),
        ]:
            if boundary - boundaries[-1] >= self.size:
                yield from self._pack(text, boundaries)
                yield from self._cut(
                    text[boundaries[-1] : boundary], matching_separators[1:]
                )
                boundaries = []
            boundaries.append(boundary)
        yield from self._pack(text, boundaries)

    def _pack(self, text: str, boundaries: Sequence[int]) -> Iterator[str]:
        """Yield boundary-aligned chunks that cover the text from the first boundary to the last."""
        start = boundaries[0]
        while boundaries[-1] - start > self.size:
            overflow_idx = bisect_right(boundaries, start + self.size)
            end = boundaries[overflow_idx - 1]
            yield text[start:end]
            start = boundaries[
                bisect_left(
                    boundaries,
                    max(end - self.overlap, boundaries[overflow_idx] - self.size),
                )
            ]
        yield text[start : boundaries[-1]]


DEFAULT_CHUNKER = Chunker()


def chunk_documents(
    documents: DataFrame,
    chunker: Chunker = DEFAULT_CHUNKER,
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode ``body`` into one row per chunk, with a zero-based ``chunk_no`` and ``chunk_text``.

    With ``keep_empty``, a document without chunks is kept as one row in which both are null.
    """

    @F.arrow_udf("array<string>")
    def chunk_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bodies in iter_text_batches(batches):
            chunk_lists = [chunker.split(body or "") for body in bodies.to_pylist()]
            yield pa.array(chunk_lists, pa.list_(pa.string()))

    explode = F.posexplode_outer if keep_empty else F.posexplode
    chunk_cols = explode(chunk_udf("body")).alias("chunk_no", "chunk_text")
    return documents.select("*", chunk_cols).drop("body")
