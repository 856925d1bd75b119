"""A chat template that operates on token ids and round-trips losslessly."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from tenorlake.llm.encoders import TOKEN_ID_DTYPE, ByteLevelBpeEncoder


class Marks(NamedTuple):
    """Turn delimiters: ``<s>user[INST]text[/INST]`` or ``<s>assistant[REPLY]text</s>``.

    The second form is used for roles that contribute to the loss.
    """

    turn_start: str = "<s>"
    prompt_start: str = "[INST]"
    prompt_end: str = "[/INST]"
    reply_start: str = "[REPLY]"
    reply_end: str = "</s>"


class SpecialTokens:
    """Chat template that inserts reserved token ids between separately encoded roles and texts.

    Delimiters are assigned ids beyond the vocabulary, so input text can never encode to one. A
    literal delimiter or special token in the text is escaped with a backslash after its first
    character, and backslashes are doubled. This keeps the rendered text as unambiguous as the ids.
    """

    def __init__(
        self,
        encoder: ByteLevelBpeEncoder,
        delimiters: Marks | None = None,
        trained_roles: Collection[str] = ("assistant",),
        train_on_end: bool = True,
    ) -> None:
        if not isinstance(encoder, ByteLevelBpeEncoder):
            raise TypeError(
                "Only a byte-level tokenizer gives every text back unchanged."
            )
        self._encoder = encoder
        self._marks = delimiters or Marks()
        self._trained_roles = frozenset(trained_roles)
        self._train_on_end = train_on_end
        self.reserved_ids = {
            t: encoder.vocabulary_size + i for i, t in enumerate(self._marks)
        }

        control_tokens = [*self._marks, *encoder.special_ids]
        start_chars = {"\\", *(token[0] for token in control_tokens)}
        if any(
            len(t) < 2 or t[0] == "\\" or start_chars & set(t[1:])
            for t in control_tokens
        ):
            raise ValueError(
                "No mark may be one character, or hold a backslash or a mark's start."
            )
        start_patterns = (
            f"{re.escape(t[0])}(?={re.escape(t[1:])})" for t in control_tokens
        )
        self._needs_escape = re.compile("|".join([r"\\", *start_patterns]))
        self._any_mark = re.compile("|".join(map(re.escape, self._marks)))

    def escape(self, text: str) -> str:
        """Escape control tokens and backslashes in ``text``."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def assemble(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode one or more ``(role, text)`` turns and return the token ids and loss mask."""
        segments, in_loss = zip(
            *(s for turn in turns for s in self._segments(*turn)), strict=True
        )
        offsets = np.cumsum([0, *map(len, segments)])
        deltas = np.zeros(offsets[-1] + 1, np.int64)
        np.add.at(deltas, offsets, np.diff([0, *in_loss, 0]))
        return (
            np.concatenate(segments).astype(TOKEN_ID_DTYPE),
            np.cumsum(deltas[:-1]) > 0,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode assembled token ids to text, including the delimiters."""
        delimiter_positions = np.flatnonzero(ids >= self._encoder.vocabulary_size)
        return "".join(
            self._marks[span[0] - self._encoder.vocabulary_size]
            + self._encoder.decode(span[1:])
            for span in np.split(ids, delimiter_positions)[1:]
        )

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse rendered text into ``(role, text)`` turns."""
        fields = [self.unescape(field) for field in self._any_mark.split(rendered)]
        return list(zip(fields[1::3], fields[2::3], strict=True))

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the text selected by the loss mask, unescaped and without delimiters."""
        is_text = ids < self._encoder.vocabulary_size
        return self.unescape(self._encoder.decode(ids[mask & is_text]))

    def _segments(self, role: str, text: str) -> Iterator[tuple[np.ndarray, bool]]:
        delimiters = self._marks
        is_reply = role in self._trained_roles
        yield self._mark(delimiters.turn_start), False
        yield self._encoder.encode(self.escape(role)), False
        yield self._mark(
            delimiters.reply_start if is_reply else delimiters.prompt_start
        ), False
        yield self._encoder.encode(self.escape(text)), is_reply
        end_token = delimiters.reply_end if is_reply else delimiters.prompt_end
        yield self._mark(end_token), is_reply and self._train_on_end

    def _mark(self, delimiter: str) -> np.ndarray:
        return np.array([self.reserved_ids[delimiter]], TOKEN_ID_DTYPE)
