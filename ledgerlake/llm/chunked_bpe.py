"""Byte-level BPE of whole texts that encodes passages shared by several documents only once.

A rolling hash over the text's bytes decides where a text is cut, so equal
passages give equal chunks wherever they stand.  A worker process encodes a chunk
once and then takes its ids from memory.  Tokens can cross the cut between two
chunks.  So only what lies between the first and the last word end of a chunk is
kept: a white-space character after another character always starts a new token.
The words at the join are encoded anew, and the join grows by further chunks until
it reaches a word end that both sides agree on.  The ids are therefore exactly those
of the whole text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.batches import with_results
from ledgerlake.llm.vocabularies import SPACE, byte_bpe

#: Bytes that the rolling hash covers, the fewest bytes of a chunk, and how many hashes there are for each cut.
WINDOW, LEAST, CUT_BITS = 16, 256, 10
#: Chunks that a worker remembers, and the longest of them.
REMEMBERED, LONGEST = 16_384, 8_192

_FACTOR = 0x9E3779B97F4A7C15
_FIRST_WORD_END = re.compile(r"\S(?=" + SPACE + ")")
_LAST_WORD_END = re.compile(r".*\S(?=" + SPACE + ")", re.DOTALL)


def cut_chunks(text: bytes) -> list[bytes]:
    """The text in content-defined chunks; no character is cut."""
    letters = np.frombuffer(text, np.uint8)
    if len(letters) < LEAST + WINDOW:
        return [text] if text else []
    rolling, width = letters.astype(np.uint64) + np.uint64(1), 1
    while width < WINDOW:  # the hash of 2n bytes from those of n
        rolling = rolling[:-width] * np.uint64(pow(_FACTOR, width, 2**64)) + rolling[width:]
        width *= 2
    chosen = np.flatnonzero((rolling * np.uint64(_FACTOR)) >> np.uint64(64 - CUT_BITS) == 0) + WINDOW
    chunks, start = [], 0
    for cut in chosen.tolist():
        if cut - start < LEAST:
            continue
        while cut < len(text) and text[cut] & 0xC0 == 0x80:
            cut += 1
        chunks.append(text[start:cut])
        start = cut
    return [*chunks, text[start:]] if start < len(text) else chunks


def _encode_chunk(path: str, chunk: bytes) -> tuple[str, np.ndarray | None, str]:
    """What stands before the first word end, the ids from there to the last one, and the rest; no ids without a word end."""
    text = chunk.decode()
    first = _FIRST_WORD_END.search(text)
    if first is None:
        return text, None, ""
    start, end = first.end(), _LAST_WORD_END.match(text).end()
    return text[:start], np.array(byte_bpe(path).encode(text[start:end]), np.int32), text[end:]


_remembered_chunk = lru_cache(maxsize=REMEMBERED)(_encode_chunk)


def encode_text(path: str, text: bytes | None) -> np.ndarray:
    """The ids of a text; strings of special tokens become those tokens."""
    vocabulary = byte_bpe(path)
    found, ids = [], [np.zeros(0, np.int32)]
    if vocabulary.special:
        found = re.split("(" + "|".join(map(re.escape, vocabulary.special)) + ")", (text or b"").decode())
    for part in found or [(text or b"").decode()]:
        if part in vocabulary.special:
            ids.append(np.array([vocabulary.special[part]], np.int32))
            continue
        join: list[str] = []
        for chunk in cut_chunks(part.encode()):
            before, inside, after = (_remembered_chunk if len(chunk) <= LONGEST else _encode_chunk)(path, chunk)
            join.append(before)
            if inside is not None:
                ids += [np.array(vocabulary.encode("".join(join)), np.int32), inside]
                join = [after]
        ids.append(np.array(vocabulary.encode("".join(join)), np.int32))
    return np.concatenate(ids)


def encode(df: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``df``'s rows as struct ``row`` with the ``ids`` of their whole texts.

    ``vocabulary`` is the path of a byte-level BPE file in the JSON format of the
    tokenizers library, which every machine can read.  Missing and empty texts
    have no ids.  Rows are independent: repeated rows stay, and no data is shuffled.
    """

    def ids_of(texts):
        return [[encode_text(vocabulary, t) for t in texts]]

    return with_results(df, [F.col(text).cast("binary")], ids_of, "ids array<int>", keep)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", keep: list[str] | None = None) -> DataFrame:
    """``df``'s rows as struct ``row`` with the ``decoded`` text of their ids; '' for missing or empty ids.

    Bytes that are not UTF-8, as in a cut sequence of ids, become U+FFFD.
    """

    def texts_of(sequences):
        tokens = byte_bpe(vocabulary).tokens
        return [[b"".join([tokens[i] for i in s or ()]).decode("utf-8", "replace") for s in sequences]]

    return with_results(df, [F.col(ids)], texts_of, "decoded string", keep)
