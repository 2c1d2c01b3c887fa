"""Run distributed inference on a column with an embedding model or a text model."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.functions.portions import iter_text_batches
from faultlens.functions.vectors import from_matrix
from faultlens.models.base import Embedder, Writer


def _limit_concurrency(rows: DataFrame, model: Embedder | Writer) -> DataFrame:
    """Repartition to cap concurrent model calls, since each task makes one call at a time."""
    return (
        rows.repartition(model.max_concurrent_calls)
        if model.max_concurrent_calls
        else rows
    )


def _to_embedding_matrix(
    response: ArrayLike, expected_count: int, model: Embedder
) -> np.ndarray:
    matrix = np.array(response, np.float32)
    if (
        matrix.ndim != 2
        or len(matrix) != expected_count
        or not np.isfinite(matrix).all()
    ):
        raise ValueError(f"{model.name} must return one finite vector per text")
    return matrix


def _split_into_batches(texts: list[str], model: Embedder) -> list[list[str]]:
    batch_size = model.texts_per_call
    return [
        texts[start : start + batch_size] for start in range(0, len(texts), batch_size)
    ]


def _encode_batch(batch: pa.Array, encode: Callable, model: Embedder) -> pa.Array:
    """Embed a batch of texts, sending each distinct non-null text to the model once."""
    dict_array = batch.dictionary_encode()
    model_batches = _split_into_batches(dict_array.dictionary.to_pylist(), model)
    matrices = [
        _to_embedding_matrix(encode(texts), len(texts), model)
        for texts in model_batches
    ]
    return from_matrix(np.concatenate(matrices or [np.empty((0, 0), np.float32)])).take(
        dict_array.indices
    )


def _load_model_or_defer_error(model: Embedder | Writer) -> Callable:
    """Load the model. If loading fails, return a stub that re-raises the error on every call."""
    try:
        return model.load()
    except Exception as exc:
        load_error = exc

    def raise_load_error(_: object) -> None:
        raise load_error.with_traceback(None)

    return raise_load_error


def _embedding_column(text: Column | str, model: Embedder) -> Column:
    @F.arrow_udf("array<float>")
    def embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = model.load()
        for batch in iter_text_batches(batches):
            yield _encode_batch(batch, encode, model)

    # Marking the UDF as non-deterministic stops the optimizer from duplicating it into a filter.
    return embed_udf.asNondeterministic()(text)


def embed(rows: DataFrame, text: Column | str, model: Embedder) -> DataFrame:
    """Add the ``embedding`` of each text. Null texts are not sent to the model and get a null embedding."""
    return _limit_concurrency(rows, model).withColumn(
        "embedding", _embedding_column(text, model)
    )


def try_embed(rows: DataFrame, text: Column | str, model: Embedder) -> DataFrame:
    """Like ``embed``, but record a model failure in ``embedding_error`` for the failing text only.

    The texts of a failed batch are retried individually.
    """

    def try_encode(
        encode: Callable, texts: list[str]
    ) -> list[tuple[np.ndarray | None, str | None]]:
        try:
            return [
                (vector, None)
                for vector in _to_embedding_matrix(encode(texts), len(texts), model)
            ]
        except Exception as exc:
            if len(texts) == 1:
                return [(None, _format_error(exc))]
        return [try_encode(encode, [input_text])[0] for input_text in texts]

    @F.arrow_udf("embedding array<float>, embedding_error string")
    def try_embed_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _load_model_or_defer_error(model)
        result_type = pa.struct(
            [("embedding", pa.list_(pa.float32())), ("embedding_error", pa.string())]
        )
        for batch in iter_text_batches(batches):
            dict_array = batch.dictionary_encode()
            model_batches = _split_into_batches(
                dict_array.dictionary.to_pylist(), model
            )
            results = [
                result
                for texts in model_batches
                for result in try_encode(encode, texts)
            ]
            yield pa.array(results, result_type).take(dict_array.indices)

    embedded = _limit_concurrency(rows, model).withColumn(
        "attempt", try_embed_udf.asNondeterministic()(text)
    )
    return embedded.select(*rows.columns, "attempt.*")


def embed_sparse(rows: DataFrame, text: Column | str, model: Embedder) -> DataFrame:
    """Return one row per non-zero dimension (``slot``) of each embedding, with its L2-normalized ``weight``."""

    @F.arrow_udf("array<struct<slot: int, weight: double>>")
    def to_sparse_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            values = vectors.flatten().to_numpy()
            nonzero_idx = np.flatnonzero(values)
            offsets = np.append(0, np.cumsum(vectors.value_lengths().fill_null(0)))
            row_idx = np.searchsorted(offsets, nonzero_idx, side="right") - 1
            weights = values[nonzero_idx].astype(np.float64)
            weights /= np.sqrt(np.bincount(row_idx, weights**2))[row_idx]
            dim_idx = (nonzero_idx - offsets[row_idx]).astype(np.int32)
            entries = pa.StructArray.from_arrays([dim_idx, weights], ["slot", "weight"])
            yield pa.ListArray.from_arrays(
                np.searchsorted(nonzero_idx, offsets), entries
            )

    # Chained UDFs run in one Python worker, so the dense vectors never reach the JVM.
    embedded = _limit_concurrency(rows, model).withColumn(
        "entries", to_sparse_udf(_embedding_column(text, model))
    )
    return embedded.select(*rows.columns, F.inline("entries"))


def generate(rows: DataFrame, prompt: Column | str, model: Writer) -> DataFrame:
    """Add the model's response as ``insight_text``, or the failure reason as ``insight_error``.

    Every action on the result calls the model again; materialize it before reusing it.
    """

    @F.arrow_udf("insight_text string, insight_error string")
    def generate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        call_model = _load_model_or_defer_error(model)

        def try_generate(prompt_text: str | None) -> tuple[str | None, str | None]:
            if prompt_text is None:
                return None, "there was no prompt"
            try:
                response = call_model(prompt_text)
            except Exception as exc:
                return None, _format_error(exc)
            if not isinstance(response, str):
                return (
                    None,
                    f"the model returned {type(response).__name__} instead of text",
                )
            return _sanitize_utf8(response), None

        result_type = pa.struct(
            [("insight_text", pa.string()), ("insight_error", pa.string())]
        )
        for batch in iter_text_batches(batches):
            yield pa.array(
                [try_generate(prompt_text) for prompt_text in batch.to_pylist()],
                result_type,
            )

    generated = _limit_concurrency(rows, model).withColumn(
        "reply", generate_udf.asNondeterministic()(prompt)
    )
    return generated.select(
        *rows.columns, "reply.*", F.lit(model.name).alias("model_name")
    )


def _format_error(exc: Exception) -> str:
    return _sanitize_utf8(f"{type(exc).__name__}: {exc}")


def _sanitize_utf8(text: str) -> str:
    """Replace unpaired surrogates so that a response truncated mid-pair does not fail the whole task."""
    return text.encode(errors="replace").decode()
