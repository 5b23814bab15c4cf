"""Sets of word shingles as sorted 64-bit hashes, and groups of similar sets."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 2**64))

#: A number for every byte of a word.  A-Z count as a-z; all other bytes of UTF-8 stay.
_BYTES = np.random.default_rng(20240501).integers(1, 2**63, 256, np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_BYTES[_SPACE] = 0


@lru_cache(maxsize=2)
def _powers(factor: np.uint64, bits: int) -> np.ndarray:
    """The first ``2**bits`` powers of a factor."""
    powers = np.full(1 << bits, factor)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _hashed(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word."""
    space = np.ones(len(letters) + 2, bool)
    space[1:-1] = _SPACE[letters]
    changes = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = changes[::2], changes[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    # a word is a polynomial of its bytes; dividing by the power at its start makes it the same at every place
    bits = max(16, len(letters).bit_length())
    values = _BYTES[letters] * _powers(_FACTOR, bits)[: len(letters)]
    return mixed(np.add.reduceat(values, starts) * _powers(_INVERSE, bits)[starts]), starts, ends


def hashed_words(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and last byte of every word between spaces, tabs and line breaks, A-Z in lower case."""
    letters = np.frombuffer(text or b"", np.uint8)
    words, _, ends = _hashed(letters)
    return words, letters[ends - 1]


def words_in_a_row(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of several texts one after the other, and where each text's begin, the end included."""
    joined = b" ".join([t or b"" for t in texts])
    words, starts, _ = _hashed(np.frombuffer(joined, np.uint8))
    return words, np.searchsorted(starts, np.cumsum([0, *(len(t or b"") + 1 for t in texts)]))


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of the value (a finaliser for 64-bit hashes)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words in order; of the whole sequence if it is shorter; none without words."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i]
    return mixed(total)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(sequence_hashes(hashed_words(text)[0], size))


def similar_groups(sets: list[np.ndarray], percent: int, may_match) -> np.ndarray:
    """For each set the first place of its group: sets chained by links of at least ``percent`` Jaccard similarity.

    Every link is decided on the full sets.  ``may_match(i, others)`` says which
    others are worth comparing with set ``i``.  A set that joins a group leaves
    the search, so a group of n alike sets costs about n comparisons, not n * n.
    """
    values, all_places = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    places = np.split(all_places, starts[1:])
    group = np.arange(len(sets))
    rest = np.arange(len(sets))
    held = np.zeros(len(values), np.int64)
    while len(rest):
        waiting, rest = [rest[0]], rest[1:]
        first = waiting[0]
        while waiting and len(rest):
            i = waiting.pop()
            smaller, larger = np.minimum(sizes[i], sizes[rest]), np.maximum(sizes[i], sizes[rest])
            others = rest[100 * smaller >= percent * larger]
            others = others[may_match(i, others)]
            if not len(others):
                continue
            held[places[i]] = 1
            if len(all_places) < 1000 * len(others):  # many short sets: faster all at once than one by one
                common = np.add.reduceat(held[all_places], starts)[others]
            else:
                common = np.array([held[places[j]].sum() for j in others])
            held[places[i]] = 0
            linked = others[100 * common >= percent * (sizes[i] + sizes[others] - common)]
            group[linked] = first
            waiting.extend(linked)
            rest = rest[~np.isin(rest, linked, assume_unique=True)]
    return group
