"""Deterministic fallback models that need no weights. Matching is lexical, not semantic."""

import hashlib
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultlens.functions.prompts import PROMPT_SUFFIX, PROMPT_MIDDLE, PROMPT_PREFIX
from faultlens.models.base import Embedder, Writer

_NUM_HASH_BUCKETS = 256


def count_hashed_tokens(texts: Sequence[str]) -> np.ndarray:
    """Count tokens in 256 buckets keyed by the first MD5 byte (feature hashing; Weinberger et al., 2009).

    Counts are not normalized: float32 represents them exactly, and cosine similarity is scale-invariant.
    """
    token_lists = pc.split_pattern_regex(
        pc.ascii_lower(pa.array(texts, pa.string())), "[^a-z0-9]+"
    )
    tokens = pc.list_flatten(token_lists)
    is_nonempty = pc.not_equal(tokens, "")
    encoded_tokens = tokens.filter(is_nonempty).dictionary_encode()
    buckets = np.array(
        [
            hashlib.md5(token.encode()).digest()[0]
            for token in encoded_tokens.dictionary.to_pylist()
        ],
        int,
    )
    row_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    flat_indices = (
        row_indices * _NUM_HASH_BUCKETS + buckets[encoded_tokens.indices.to_numpy()]
    )
    return np.bincount(flat_indices, minlength=len(texts) * _NUM_HASH_BUCKETS).reshape(
        -1, _NUM_HASH_BUCKETS
    )


def generate_extractive_answer(prompt: str) -> str:
    """Build a response from the first sampled error and the first cause and solution in the context."""
    prompt_body = prompt.removeprefix(PROMPT_PREFIX).removesuffix(PROMPT_SUFFIX)
    error_sample, _, context = prompt_body.partition(PROMPT_MIDDLE)
    error = error_sample.strip().partition("\n")[0]
    summary = (
        f'Requests are failing with errors such as "{error}".'
        if error
        else "Requests fail."
    )
    cause = (
        _first_sentence(context, "Root Cause|Common Error")
        or "The runbooks name no cause."
    )
    recommendation = (
        _first_sentence(context, "Solution") or "Ask the owners of the failing service."
    )
    return f"Summary: {summary}\nHypothesis: {cause}\nRecommendation: {recommendation}"


def _first_sentence(context: str, label_pattern: str) -> str | None:
    match = re.search(rf"\*\*(?:{label_pattern}):\*\*(.*)", context)
    return match and re.split(r"(?<=\.) ", match[1].strip(), maxsplit=1)[0]


HASHING_EMBEDDER = Embedder("stand-in/token-hashing-256", lambda: count_hashed_tokens)
EXTRACTIVE_WRITER = Writer("stand-in/extractive", lambda: generate_extractive_answer)
