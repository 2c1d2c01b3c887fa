"""Clients for OpenAI-compatible ``/embeddings`` and ``/chat/completions`` HTTP endpoints."""

import json
import urllib.request
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from faultlens.models.base import Embedder, Writer
from faultlens.models.offline import EXTRACTIVE_WRITER, HASHING_EMBEDDER

DEFAULT_MODEL = "llama3"


@dataclass(frozen=True)
class ModelServer:
    """Client for a model server such as Ollama or vLLM. ``url`` is the base URL, usually ending in ``/v1``."""

    url: str
    max_concurrent_calls: int = 8
    timeout_seconds: float = 120
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)

    def embedder(self, name: str = DEFAULT_MODEL, texts_per_call: int = 64) -> Embedder:
        def embed(texts: Sequence[str]) -> list[list[float]]:
            items = self._post("embeddings", {"model": name, "input": list(texts)})[
                "data"
            ]
            return [
                item["embedding"]
                for item in sorted(items, key=lambda item: item["index"])
            ]

        return Embedder(name, lambda: embed, texts_per_call, self.max_concurrent_calls)

    def writer(self, name: str = DEFAULT_MODEL) -> Writer:
        def generate(prompt: str) -> str:
            body = {"model": name, "messages": [{"role": "user", "content": prompt}]}
            return self._post("chat/completions", body)["choices"][0]["message"][
                "content"
            ]

        return Writer(name, lambda: generate, self.max_concurrent_calls)

    def _post(self, endpoint: str, body: dict) -> dict:
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{endpoint}",
            json.dumps(body).encode(),
            {"Content-Type": "application/json", **self.headers},
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)


def get_configured_embedder(spark: SparkSession) -> Embedder:
    """Return the model configured by ``spark.faultlens.embedder.*``, or the offline fallback if no URL is set."""
    server, name = _read_model_config(spark, "embedder")
    return server.embedder(name) if server else HASHING_EMBEDDER


def get_configured_writer(spark: SparkSession) -> Writer:
    """The model named by ``spark.faultlens.writer.*``; the stand-in if no URL is set."""
    server, name = _read_model_config(spark, "writer")
    return server.writer(name) if server else EXTRACTIVE_WRITER


def _read_model_config(
    spark: SparkSession, role: str
) -> tuple[ModelServer | None, str]:
    def get_setting(key: str, default: str | None) -> str | None:
        return spark.conf.get(f"spark.faultlens.{role}.{key}", default)

    url = get_setting("url", None)
    max_concurrent_calls = int(
        get_setting("maxConcurrentCalls", str(ModelServer.max_concurrent_calls))
    )
    return ModelServer(url, max_concurrent_calls) if url else None, get_setting(
        "model", DEFAULT_MODEL
    )
