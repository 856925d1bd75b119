"""A common interface for public tokenizer files.

Each file is read once on the driver, and its contents are serialized with the tasks.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_BPE_FILE = "piece_bpe_32k.model"
# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Pre-tokenization regex that splits text into words before byte-level BPE merges are applied.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# The character SentencePiece uses to represent a space.
SENTENCEPIECE_SPACE = "▁"


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self._processor.id_to_piece(list(range(self._processor.vocab_size())))
        self._joined = {
            piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
        }
        probe = " A  ﬁé\t\n "
        preserves_text = self._processor.normalize(probe).endswith(
            probe.replace(" ", SENTENCEPIECE_SPACE)
        )
        self._has_barriers = preserves_text and "<0x00>" in pieces

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids without adding BOS or EOS tokens."""
        return np.array(self._processor.encode(text, num_threads=1), TOKEN_ID_DTYPE)

    def token_starts(self, text: str) -> np.ndarray:
        """Return the starting character offset of each token."""
        offsets = self._processor.encode_as_offset_mapping(text)["offsets"]
        return np.fromiter((start for start, _ in offsets), np.int64, len(offsets))

    def is_barrier(self, char_pair: str) -> bool:
        """Return whether text on either side of a two-character boundary tokenizes independently.

        This holds if no vocabulary piece contains the character pair, provided the model neither
        changes the text during normalization nor fuses unknown characters.
        """
        return (
            self._has_barriers
            and char_pair.replace(" ", SENTENCEPIECE_SPACE) not in self._joined
        )


class HuggingFaceEncoder:
    """Encoder for any ``tokenizers`` config. Special tokens in text encode to their special ids."""

    def __init__(self, config: dict) -> None:
        self._definition = json.dumps({**config, "truncation": None, "padding": None})
        self._tokenizer = None

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids without adding BOS or EOS tokens."""
        return np.array(self._encoding(text).ids, TOKEN_ID_DTYPE)

    def token_starts(self, text: str) -> np.ndarray:
        """Return the starting character offset of each token."""
        return np.array([start for start, _ in self._encoding(text).offsets], np.int64)

    def is_barrier(self, char_pair: str) -> bool:
        """Return False, since no split point is known to be safe for an arbitrary tokenizer."""
        return False

    def _encoding(self, text: str):
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
        return self._tokenizer.encode(text, add_special_tokens=False)


class ByteLevelBpeEncoder(HuggingFaceEncoder):
    """Encoder for plain byte-level BPE, which round-trips text losslessly.

    Token ids follow merge order, so ``tiktoken`` can use the same vocabulary. It produces the same
    ids as ``tokenizers`` and is five times as fast.
    """

    def __init__(self, config: dict) -> None:
        super().__init__({**config, "post_processor": None})
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        unicode_to_byte = dict(_byte_alphabet())
        self._ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self.special_ids
        }
        self.vocabulary_size = 1 + max(
            [*self._ranks.values(), *self.special_ids.values()]
        )
        self._token_bytes = np.zeros(self.vocabulary_size, np.int32)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))
        for special_token, special_id in self.special_ids.items():
            self._token_bytes[special_id] = len(special_token.encode())
        self._merger = None

    @staticmethod
    def fits(config: dict) -> bool:
        """Return whether ``config`` is byte-level BPE in merge order with no extra options."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
            return False
        options = [
            config["normalizer"],
            pre_tokenizer["add_prefix_space"],
            not pre_tokenizer["use_regex"],
        ]
        options += map(
            model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        for token in config["added_tokens"]:
            options += map(token.get, ("single_word", "lstrip", "rstrip"))
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        return not any(options) and merge_ids == sorted(set(merge_ids))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids without adding BOS or EOS tokens."""
        try:
            return self._loaded().encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            return super().encode(text)

    def token_starts(self, text: str) -> np.ndarray:
        """Return the starting character offset of each token."""
        byte_lengths = self._token_bytes[self.encode(text)]
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        return np.cumsum(is_char_start)[np.cumsum(byte_lengths) - byte_lengths] - 1

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids produced by :meth:`encode`."""
        return self._loaded().decode(ids.tolist(), errors="strict")

    def is_barrier(self, char_pair: str) -> bool:
        """Return whether it is safe to split between two characters.

        BPE merges never cross word boundaries, and a space after non-whitespace starts a new word.
        """
        in_special_token = any(char_pair in token for token in self.special_ids)
        return (
            char_pair[1] == " " and not char_pair[0].isspace() and not in_special_token
        )

    def _loaded(self) -> tiktoken.Encoding:
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "byte-level",
                pat_str=BYTE_LEVEL_SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens=self.special_ids,
            )
        return self._merger


Encoder = SentencePieceEncoder | HuggingFaceEncoder


def load_encoder(file_name: str, directory: str | None = None) -> Encoder:
    """Load a ``.model`` or ``.json`` tokenizer from ``directory`` (default ``$TOKENIZER_DIR``)."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", "")) / file_name
    if path.suffix == ".model":
        return SentencePieceEncoder(path.read_bytes())
    config = json.loads(path.read_text("utf-8"))
    return (
        ByteLevelBpeEncoder(config)
        if ByteLevelBpeEncoder.fits(config)
        else HuggingFaceEncoder(config)
    )


def _byte_alphabet() -> Iterator[tuple[int, int]]:
    """Yield ``(code point, byte)`` pairs, remapping space and non-printables from U+0100 up."""
    unused_code_points = iter(range(0x100, 0x200))
    for byte in range(256):
        yield (
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(unused_code_points)
        ), byte
