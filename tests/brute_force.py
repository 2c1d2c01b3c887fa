"""Brute-force reference implementations used to verify the text operators."""

import hashlib
import json
import re

import numpy as np


def split_into_chunks(
    text: str | None, size=1_000, overlap=100, separators=("\n\n", "\n", " ")
) -> list[str]:
    text = text or ""
    while separators and separators[0] not in text:
        separators = separators[1:]
    if separators:
        head, *rest = text.split(separators[0])
        splits = [head, *[separators[0] + split for split in rest]]
    else:
        splits = list(text)
    chunks, buffer = [], []
    for split in splits:
        if len(split) >= size and separators:
            chunks += [
                "".join(buffer),
                *split_into_chunks(split, size, overlap, separators[1:]),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(split)):
                buffer = buffer[1:]
        buffer.append(split)
    return [chunk.strip() for chunk in [*chunks, "".join(buffer)] if chunk.strip()]


def hash_vectorize(text: str) -> np.ndarray:
    vector = np.zeros(256)
    for token in re.findall("[A-Za-z0-9]+", text):
        vector[hashlib.md5(token.lower().encode()).digest()[0]] += 1
    return vector


def find_nearest_runbook_chunks(
    samples: list[str], runbooks: list[tuple[int, str]], *, need_words: bool
) -> dict[str, list[tuple]]:
    """Return each sample's top two chunks by cosine similarity: (doc_id, chunk_no, similarity, chunk_text)."""
    chunks = [
        (doc_id, chunk_no, hash_vectorize(text), text)
        for doc_id, body in runbooks
        for chunk_no, text in enumerate(split_into_chunks(body))
    ]
    nearest = {}
    for sample in samples:
        query_vec = hash_vectorize(sample)
        scored = [
            (
                doc_id,
                chunk_no,
                float(
                    query_vec
                    @ chunk_vec
                    / np.sqrt((query_vec @ query_vec) * (chunk_vec @ chunk_vec) or 1)
                ),
                text,
            )
            for doc_id, chunk_no, chunk_vec, text in chunks
            if (query_vec.any() and chunk_vec.any()) or not need_words
        ]
        nearest[sample] = sorted(scored, key=lambda row: (-round(row[2], 6), row[:2]))[
            :2
        ]
    return nearest


def decode_payload(payload: bytes) -> tuple:
    """Parse a payload with ``json`` into (user_id, event_type, status_code, error_message, is_corrupt)."""
    try:
        record = json.loads(payload.decode())
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return None, None, None, None, True

    def get_string(name: str) -> str | None:
        value = record.get(name)
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    status = record.get("status_code")
    is_corrupt = status is not None and not (
        type(status) is int and -(2**31) <= status < 2**31
    )
    return (
        get_string("user_id"),
        get_string("event_type"),
        None if is_corrupt else status,
        get_string("error_message"),
        is_corrupt,
    )
