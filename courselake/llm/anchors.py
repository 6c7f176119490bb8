"""Content-defined anchors: places in a text that any two equal stretches of bytes agree on."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes that identify an anchor.
GRAM = 32
#: Stretches of a text that are looked at together.
BLOCK = 1 << 22
_PLACE_BITS = 28
_GRAM_BASE = 0x9E3779B97F4A7C15
#: Stretches that are looked through together for known anchors, few enough for the processor's cache.
_LOOK = 1 << 14


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    up = np.full(size, base, np.uint64)
    down = np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


class RollingHash:
    """Hash of any stretch of ``data`` in constant time, from running sums."""

    def __init__(self, data: np.ndarray, base: int):
        up, self.down = _powers(base, 1 << max(16, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values().take(data) * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def of_all(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` bytes."""
        return self._mixed((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])

    @staticmethod
    def _mixed(mixed: np.ndarray) -> np.ndarray:
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        return mixed


def find_anchors(data: np.ndarray, length: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text (bytes as uint8): position, hash of the anchor's bytes, hash of its surroundings.

    Every stretch of ``length`` bytes contains the anchor that its own bytes determine: the lowest
    hash of ``GRAM`` bytes, the last one if several tie. The surroundings are all bytes that a
    stretch of that length around the anchor can hold, and where the text ends inside them. Texts are
    taken in blocks of ``block`` stretches with what surrounds them; an anchor at a border may come twice.
    """
    found = [(np.zeros(0, np.int64),) * 3]
    for begin in range(0, len(data) - length + 1, block):
        first = max(begin - length, 0)
        at, gram, around = _anchors_of(data[first:begin + block + 2 * length], length, begin - first, begin - first + block)
        found.append((at + first, gram, around))
    return tuple(np.concatenate(column) for column in zip(*found))


def _anchors_of(data: np.ndarray, length: int, begin: int, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of the stretches that start from ``begin`` up to ``end``."""
    width = length - GRAM + 1
    gram = RollingHash(data, _GRAM_BASE).of_all(GRAM)
    # The upper bits of the hash, and below them the place counted backwards.
    rank = (gram | np.uint64((1 << _PLACE_BITS) - 1)) - np.arange(len(gram), dtype=np.uint64)
    held = 1
    while held < width:
        step = min(held, width - held)
        rank = np.minimum(rank[:-step], rank[step:])
        held += step
    rank = rank[begin:end]
    rank = np.append(rank[:1], rank[1:][rank[1:] != rank[:-1]])
    at = np.int64((1 << _PLACE_BITS) - 1) - (rank & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    start, end = np.maximum(at + GRAM - length, 0), np.minimum(at + length, len(data))
    around = RollingHash(data, 0xD6E8FEB86659FD93).of(start, end) ^ ((end - at) * 1000 + at - start).astype(np.uint64)
    return at, gram[at].view(np.int64), around.view(np.int64)


def texts_holding(data: np.ndarray, ends: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Numbers of the texts with the bytes of one of the anchors ``grams``, and maybe some that only border on them.

    The texts lie one after another in ``data``; text i ends before ``ends[i]``. Finding all anchors takes much longer.
    """
    grams = grams.view(np.uint64)
    marked = np.zeros(1 << 20, bool)
    marked[grams >> np.uint64(44)] = True
    found = [np.zeros(0, np.int64)]
    for begin in range(0, len(data) - GRAM + 1, _LOOK):
        gram = RollingHash(data[begin:begin + _LOOK + GRAM - 1], _GRAM_BASE).of_all(GRAM)
        at = np.flatnonzero(marked.take((gram >> np.uint64(44)).view(np.int64)))
        found.append(at[np.isin(gram[at], grams)] + begin)
    return np.unique(np.searchsorted(ends, np.concatenate(found), "right"))
