"""Word shingles of whole texts as 64-bit hashes, computed on arrays of bytes.

A word is a run of bytes other than space and the control characters 9 to 13;
A-Z count as a-z.  The hashes depend only on the text, never on the process.
"""

from __future__ import annotations

import numpy as np

from stratum.llm.tables import text_slices

_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C13
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The hash of every word of every text, in order."""
    data = np.frombuffer((b" ".join(texts) + b" ").lower(), np.uint8)
    space = _SPACE[data]
    before = np.empty_like(space)
    before[0], before[1:] = True, space[:-1]
    starts = np.flatnonzero(before & ~space)
    if not len(starts):
        return [np.zeros(0, np.uint64) for _ in texts]
    value = _BYTE[data]
    value[space] = 0
    reach = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, reach)
    value = value[starts[0]:] * powers(int(reach.max()))[place]
    hashes = mixed(np.add.reduceat(value, starts - starts[0]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.split(hashes, np.searchsorted(starts, ends[:-1]))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` words in a row; fewer words count as one shingle, none as no shingle."""
    if not len(words):
        return words
    n = min(size, len(words))
    count = len(words) - n + 1
    total = np.full(count, n, np.uint64)
    for i in range(n):
        total += words[i:i + count] * _PLACE[i]
    return np.unique(mixed(total))


def text_slices_hashed(batch, column: str):
    """The word hashes of each text of an Arrow batch, row by row."""
    for _, texts in text_slices(batch, column):
        yield from word_hashes(texts)


def text_grams(data: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` bytes in a row, by doubling."""
    part, length, factor, found, done = _BYTE[data], 1, _STEP, None, 0
    while True:
        if size & length:
            # what is found so far, followed by this part
            found = part if found is None else found[: len(part) - done] * np.uint64(factor) + part[done:]
            done += length
        if done == size:
            return mixed(found)
        part = part[:-length] * np.uint64(factor) + part[length:]
        length, factor = 2 * length, factor * factor % 2**64


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values
