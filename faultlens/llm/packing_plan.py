"""Build a bin-packing plan for training sequences from a histogram of piece lengths.

Running time and plan size depend on the capacity, not the corpus size: each pattern is repeated as often
as its scarcest length allows, which exhausts or nearly exhausts that length.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3


class Pattern(NamedTuple):
    """A sequence layout with ``pieces[length]`` pieces of each length, used ``repeats`` times."""

    pieces: Counter
    repeats: int


class _PieceInventory:
    """Counts of unassigned pieces by length, with a subset-sum index over up to three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        # DP table: _ways[n, s] is the number of multisets of n available lengths that sum to s.
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            for n_pieces in range(1, _MAX_COMPLEMENT_PIECES + 1):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]

    def consume(self, pieces: Counter) -> Pattern:
        repeats = min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                for n_pieces in range(_MAX_COMPLEMENT_PIECES, 0, -1):
                    self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]
        return Pattern(pieces, repeats)

    def longest_up_to(self, gap: int, reserved: Counter) -> int:
        """Return the longest available length that fits ``gap``, excluding ``reserved`` pieces, or 0 if none."""
        lengths = map(int, np.flatnonzero(self.counts[: gap + 1])[::-1])
        return next(
            (length for length in lengths if self.counts[length] > reserved[length]), 0
        )

    def complement(self, gap: int, reserved: Counter) -> list[int] | None:
        """Return the fewest available lengths that sum to ``gap``, excluding ``reserved`` pieces."""
        for n_pieces in range(1, _MAX_COMPLEMENT_PIECES + 1):
            if self._ways[n_pieces, gap] and (
                lengths := self._split(gap, n_pieces, 1, reserved)
            ):
                return lengths
        return None

    def _split(
        self, gap: int, n_pieces: int, min_length: int, reserved: Counter
    ) -> list[int] | None:
        """Split ``gap`` into lengths, preferring even splits to save short pieces for gaps nothing else fits."""
        if n_pieces == 1:
            return [gap] if self.counts[gap] > reserved[gap] else None
        candidates = np.arange(gap // n_pieces, min_length - 1, -1)
        candidates = candidates[
            (self.counts[candidates] > 0)
            & (self._ways[n_pieces - 1, gap - candidates] > 0)
        ]
        for length in map(int, candidates):
            if self.counts[length] > reserved[length]:
                if rest := self._split(
                    gap - length, n_pieces - 1, length, reserved + Counter([length])
                ):
                    return [length, *rest]
        return None


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return patterns covering exactly the pieces in ``counts``, whose lengths must be 1 to ``capacity``.

    Each sequence starts with the longest remaining piece and is filled exactly by up to three others. Pieces
    with no exact fit are deferred to a final best-fit pass. Pieces over half the capacity are never deferred:
    each needs its own sequence anyway, and larger gaps would otherwise consume the few pieces that fit.
    """
    inventory = _PieceInventory(counts, capacity)
    plan = []
    long_lengths = range(capacity, capacity // 2, -1)
    short_lengths = range(capacity // 2, 0, -1)
    for first_lengths, require_exact in (
        (long_lengths, False),
        (short_lengths, True),
        (short_lengths, False),
    ):
        for length in first_lengths:
            while inventory.counts[length] and (
                pieces := _fill_sequence(inventory, length, capacity, require_exact)
            ):
                plan.append(inventory.consume(pieces))
    return plan


def _fill_sequence(
    inventory: _PieceInventory, first_length: int, capacity: int, require_exact: bool
) -> Counter | None:
    """Fill a sequence by adding best-fit pieces until an exact complement is found or nothing fits."""
    pieces = Counter([first_length])
    gap = capacity - first_length
    while gap:
        if complement := inventory.complement(gap, pieces):
            return pieces + Counter(complement)
        best_fit = inventory.longest_up_to(gap, pieces)
        if not best_fit:
            return None if require_exact else pieces
        pieces[best_fit] += 1
        gap -= best_fit
    return pieces
