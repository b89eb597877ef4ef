"""Word shingles as sorted 64-bit hashes, and exact comparison of two texts by them."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text hashed at once.
_PART = 1 << 20
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def random_words(n: int, seed: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15) + _U(seed))


class Rebuilt:
    """A large table that is made where it is first used.

    Functions are sent to Python workers with all that they refer to, and Spark
    keeps what it sends in the driver's memory.  Of this table only the recipe is sent.
    """

    def __init__(self, make: Callable[..., np.ndarray], *args: int) -> None:
        self._make, self._args, self._table = make, args, None

    def __reduce__(self) -> tuple:
        return Rebuilt, (self._make, *self._args)

    def __call__(self) -> np.ndarray:
        if self._table is None:
            self._table = self._make(*self._args)
        return self._table


def _powers(base: int) -> np.ndarray:
    """The powers of ``base`` from 0 on, modulo 2^64, for every place in a part."""
    table = np.full(_PART, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = random_words(256, 1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]  # A to Z count as a to z
_BYTE[_SPACE] = 0
_BASE = 0x5851F42D4C957F2D
_POWERS = Rebuilt(_powers, _BASE)
_INVERSES = Rebuilt(_powers, pow(_BASE, -1, 1 << 64))


def _word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word; words are runs of bytes other than ASCII white space."""
    data, found, start = np.frombuffer(text, np.uint8), [], 0
    while start < len(data):
        end = min(start + _PART, len(data))
        if end < len(data):
            spaces = np.flatnonzero(_SPACE[data[start:end]])
            if len(spaces) == 0:
                # One word fills the part: hash it piece by piece.
                rest = np.flatnonzero(_SPACE[data[end:]])
                end = end + int(rest[0]) if len(rest) else len(data)
                digest = hashlib.blake2b(text[start:end].lower(), digest_size=8).digest()
                found.append(np.frombuffer(digest, np.uint64))
                start = end
                continue
            end = start + int(spaces[-1]) + 1
        part = data[start:end]
        space = _SPACE[part]
        starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
        if len(starts):
            sums = np.add.reduceat(_BYTE[part] * _POWERS()[: len(part)], starts)
            found.append(mix(sums * _INVERSES()[starts]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of every run of ``size`` words; of all words if there are fewer."""
    words = _word_hashes((text or "").encode("utf-8", "surrogatepass"))
    if len(words) == 0:
        return words
    size = min(size, len(words))
    factors = random_words(size, 10 + size) | _U(1)
    total = words[: len(words) - size + 1] * factors[0]
    for i in range(1, size):
        total = total + words[i : len(words) - size + 1 + i] * factors[i]
    return np.unique(mix(total))


def alike(left: Column, right: Column, size: int, percent: int) -> Column:
    """Whether two texts share at least ``percent`` of the shingles of both, counted on the whole sets."""

    @F.pandas_udf("boolean")
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, known = None, None
        for a_texts, b_texts in batches:
            found = []
            for a, b in zip(a_texts, b_texts):
                if b != last:  # rows of one centre come together
                    last, known = b, shingles(b, size)
                own = shingles(a, size)
                both = len(np.intersect1d(own, known, assume_unique=True))
                found.append(100 * both >= percent * (len(own) + len(known) - both) > 0)
            yield pd.Series(found, dtype=bool)

    return compared(left, right)
