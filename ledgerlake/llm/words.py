"""Words of a text as lower-case letters and digits, found on its UTF-8 bytes."""

from __future__ import annotations

import re

import numpy as np

#: A-Z to a-z; every other ASCII character but digits and a-z to a space. Bytes of
#: non-ASCII characters stay, so those characters count as parts of words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_RUN = re.compile(rb"[^ ]+")


def words_of(text: bytes | None) -> list[bytes]:
    """The words in order; none for a missing text."""
    return text.translate(_FOLD).split() if text else []


def spaced(words: list[bytes]) -> bytes:
    """The words with one space before, between and after them."""
    return b" " + b" ".join(words) + b" "


def word_spans(text: bytes) -> np.ndarray:
    """Start and end of every word as code points of the original text, one row per word."""
    at = np.array([m.span() for m in _RUN.finditer(text.translate(_FOLD))], dtype=np.int64).reshape(-1, 2)
    begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
    return np.concatenate([[0], np.cumsum(begins)])[at]
