"""Public tokenizers read from their files, once per Python process."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken

#: How byte-level BPE splits a text before merging: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of that pattern.  Python's \s also holds the four separators U+001C to U+001F.
SPACE = r"[^\S\x1c-\x1f]"
#: Runs so long that the pattern matcher gives up; without the last character, a run is one piece.
_LONG_SPACE = re.compile(SPACE + r"{100000,}(?=\S|[\x1c-\x1f])|" + SPACE + r"{100000,}$")


def _byte_of_character() -> dict[str, int]:
    """Byte-level BPE writes printable bytes as themselves, and the others, in order, as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE vocabulary: ``encode`` gives the ids of a text, ``tokens`` the bytes of every id."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in self.special}
        self._encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        of_id = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}
        self.tokens = [of_id.get(i, b"") for i in range(max(of_id) + 1)]

    def encode(self, text: str) -> list[int]:
        """Ids of the text; special tokens' strings count as plain text."""
        ids, start = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encoding.encode_ordinary(text[start : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : end])
            start = end
        return ids + self._encoding.encode_ordinary(text[start:])


class PieceBPE:
    """A sentencepiece model: ``encode`` gives the ids of texts, ``tokens`` the bytes of every id."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBPE:
    return ByteBPE(path)


@lru_cache(maxsize=2)
def piece_bpe(path: str) -> PieceBPE:
    return PieceBPE(path)


def lengths(tokens: list[bytes]) -> np.ndarray:
    """Bytes of every token."""
    return np.array([len(t) for t in tokens], np.int64)
