"""Word shingling and the Jaccard similarity threshold for near-duplicate detection."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

# Odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


@dataclass(frozen=True)
class Similarity:
    """Texts match if the Jaccard similarity of their ``width``-word shingles reaches ``percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than
    ``width`` words is a single shingle; a text without words has none and matches nothing.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the percentage must be 1 to 100."
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a UTF-8 text."""
        words = text.lower().split()
        return set(
            zip(*(words[i:] for i in range(min(self.width, len(words)))), strict=False)
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash for each distinct shingle, in ascending order."""
        words = text.lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        n_shingles = max(len(words) - self.width + 1, min(len(words), 1))
        hashes = np.zeros(n_shingles, np.uint64)
        for i in range(min(self.width, len(words))):
            hashes = (hashes ^ word_hashes[i : i + n_shingles]) * HASH_MULTIPLIERS[
                i % 2
            ]
            hashes ^= hashes >> np.uint64(31)
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, intersection_size, left_size, right_size):
        """Check whether the Jaccard similarity meets the threshold; accepts scalars or arrays."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )
