"""Plan sequence packing from a histogram of chunk lengths.

The histogram has one count per length up to the sequence capacity, and each planning step exhausts
a length. Planning therefore takes the same time for a thousand documents as for a billion.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_COMBINATION_SIZE = 3


class Pattern(NamedTuple):
    """The chunk lengths packed into one sequence, and the number of sequences with that layout."""

    lengths: tuple[int, ...]
    repeats: int


class PieceInventory:
    """Counts of unpacked chunks, with a subset-sum index over combinations of up to three.

    ``_ways[k, total]`` counts the combinations of ``k`` available chunks that sum to ``total``.
    Sums are small integers, so they index the array directly.
    """

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = np.zeros_like(counts)
        self._ways = np.zeros((MAX_COMBINATION_SIZE + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts):
            self.change(length, counts[length])

    def change(self, length: int, delta: int) -> None:
        """Add or remove chunks of one length. No combination can use more than three of them."""
        indexed_before = min(self.counts[length], MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        indexed_delta = min(self.counts[length], MAX_COMBINATION_SIZE) - indexed_before
        for _ in range(indexed_delta):
            for size in range(MAX_COMBINATION_SIZE, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(-indexed_delta):
            for size in range(1, MAX_COMBINATION_SIZE + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def take_best_fit(self, free_space: int) -> list[int]:
        """Remove and return the longest chunk that fits in ``free_space``, if any."""
        best_fit = np.flatnonzero(self.counts[: free_space + 1])[-1:].tolist()
        for length in best_fit:
            self.change(length, -1)
        return best_fit

    def take_complement(self, free_space: int) -> list[int]:
        """Remove and return the fewest chunks (up to three) that sum to ``free_space``, if any."""
        sizes = np.flatnonzero(self._ways[:, free_space])
        selected: list[int] = []
        for n_remaining in reversed(range(sizes[0] if len(sizes) else 0)):
            selected.append(self._take_part(free_space - sum(selected), n_remaining))
        return selected

    def _take_part(self, free_space: int, n_remaining: int) -> int:
        """Remove a chunk that exactly fills ``free_space`` together with ``n_remaining`` others.

        The most frequent lengths are tried first, to keep more combinations available.
        """
        availability = self.counts[: free_space + 1] * (
            self._ways[n_remaining, free_space::-1] > 0
        )
        if n_remaining == 1:
            availability = np.minimum(availability, self.counts[free_space::-1])
        while True:
            length = free_space - int(availability[::-1].argmax())
            self.change(length, -1)
            if self._ways[n_remaining, free_space - length]:
                return length
            self.change(length, 1)
            availability[length] = 0


def plan_sequences(counts: np.ndarray) -> list[Pattern]:
    """Return patterns that pack ``counts[n]`` chunks of each length n; the last n is the capacity.

    Exactly full sequences are built first, and the remaining chunks are packed by best fit. Exact
    fills can use up short chunks that long ones need, so single-pass packing is also tried unless
    the first plan already reaches the lower bound on the sequence count.
    """
    exact_patterns, residual = _pack_longest_first(counts, exact_only=True)
    plan = exact_patterns + _pack_longest_first(residual, exact_only=False)[0]
    capacity = len(counts) - 1
    if (sequence_count(plan) - 1) * capacity < counts @ np.arange(capacity + 1):
        return plan
    return min(
        plan, _pack_longest_first(counts, exact_only=False)[0], key=sequence_count
    )


def sequence_count(plan: list[Pattern]) -> int:
    """Return the number of sequences in a plan."""
    return sum(pattern.repeats for pattern in plan)


def _pack_longest_first(
    counts: np.ndarray, exact_only: bool
) -> tuple[list[Pattern], np.ndarray]:
    """Pack greedily, longest chunk first; return the patterns and the counts of unpacked chunks."""
    inventory = PieceInventory(counts)
    capacity = len(counts) - 1
    patterns, residual = [], np.zeros_like(counts)
    while lengths := inventory.take_best_fit(capacity):
        while free_space := capacity - sum(lengths):
            additions = inventory.take_complement(
                free_space
            ) or inventory.take_best_fit(free_space)
            if not additions:
                break
            lengths += additions
        usage = Counter(lengths)
        if free_space and exact_only:
            for length, count in usage.items():
                inventory.change(length, count)
            residual[lengths[0]] = inventory.counts[lengths[0]]
            inventory.change(lengths[0], -residual[lengths[0]])
            continue
        extra_repeats = min(
            int(inventory.counts[length]) // count for length, count in usage.items()
        )
        for length, count in usage.items():
            inventory.change(length, -extra_repeats * count)
        patterns.append(Pattern(tuple(lengths), 1 + extra_repeats))
    return patterns, residual
