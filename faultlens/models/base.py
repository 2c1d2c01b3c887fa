"""How a model is handed to a job. ``load`` runs once in each task, never where the job starts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from numpy.typing import ArrayLike


@dataclass(frozen=True)
class Embedder:
    """``load()`` returns a function from texts to a matrix with one row per text."""

    name: str
    load: Callable[[], Callable[[Sequence[str]], ArrayLike]]
    texts_per_call: int = 2_048
    max_concurrent_calls: int | None = None


@dataclass(frozen=True)
class Writer:
    """``load()`` returns a function from a prompt to the reply."""

    name: str
    load: Callable[[], Callable[[str], str]]
    max_concurrent_calls: int | None = None
