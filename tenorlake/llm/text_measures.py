"""Per-document text statistics used by the quality operators.

Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from typing import NamedTuple

import numpy as np

SYMBOLS = b"#*$%&|<>"
CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "other_letter",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "emphasis",
    "symbol",
)
# Classes are looked up by character, then by Unicode category, then by the category's first letter.
CLASS_BY_CHARACTER = {
    "\t": "space",
    **dict.fromkeys("\n\x0b\x0c\r", "line_break"),
    **dict.fromkeys("!?", "emphasis"),
    **dict.fromkeys("#%&*/@\\_{}", "symbol"),
}
CLASS_BY_CATEGORY = {
    "Ll": "lower_case",
    "Lu": "upper_case",
    "L": "other_letter",
    "M": "other_letter",
    "N": "digit",
    "Z": "space",
    "P": "punctuation",
}
# Unicode assigns no letters or digits at or above this code point.
MAX_CLASSIFIED_CODE_POINT = 0x3FFFF


class WordCounts(NamedTuple):
    """Size and repetition statistics for a text."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def word_counts(text: str) -> WordCounts:
    """Count words, their code points, symbols, duplicate lines and words in repeated trigrams."""
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    n_whitespace = len(encoded) - sum(map(len, words))
    return WordCounts(
        n_words=len(words),
        word_chars=len(text) - n_whitespace,
        n_symbols=len(encoded) - len(encoded.translate(None, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
    )


class CharacterClassCounter:
    """Counts the characters of a text by ``CHARACTER_CLASSES``, in any script."""

    def __init__(self) -> None:
        class_names = map(
            _classify_character, map(chr, range(MAX_CLASSIFIED_CODE_POINT + 1))
        )
        self._table = np.fromiter(map(CHARACTER_CLASSES.index, class_names), np.uint8)

    def histogram(self, text: str) -> np.ndarray:
        """Return the number of characters in each class."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        class_ids = self._table.take(code_points, mode="clip")
        return np.bincount(class_ids, minlength=len(CHARACTER_CLASSES))


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    return (
        CLASS_BY_CHARACTER.get(character)
        or CLASS_BY_CATEGORY.get(category)
        or CLASS_BY_CATEGORY.get(category[0], "symbol")
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool))))
