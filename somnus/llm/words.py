"""Words of a text, and work done once per distinct word of a Python worker."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash

#: Odd, so it has an inverse modulo 2**64 and rolling hashes can be shifted.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


class Memo(dict):
    """Results of ``compute`` by key; forgets everything once ``limit`` keys are held.

    Python workers live across tasks, so frequent words are computed once per
    worker while memory stays bounded.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


_kept: dict = {}


def kept_by_worker(make: Callable, *args):
    """What ``make(*args)`` returns, until this Python worker turns to another operator.

    Workers outlive the stages of a pipeline; so they hold one operator's words, not those of all.
    """
    if (make, *args) not in _kept:
        forget_words()
        _kept[(make, *args)] = make(*args)
    return _kept[(make, *args)]


def forget_words() -> None:
    """Drop what this worker keeps, to make room for something else."""
    _kept.clear()
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system, where the executor's JVM may need it.

    Arrow and the C library hold on to it otherwise, several hundred MB for
    every worker after batches of long texts.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


class WordRows:
    """One row of numbers per distinct word, looked up for whole texts at once.

    ``compute`` gives the rows of a list of words.  They are held in about
    ``max_bytes``, which is what every Python worker of an executor may take
    beside the JVM; a text's own words always fit.
    """

    WORD_BYTES = 160  # of a word and its entry in the index

    def __init__(self, compute: Callable[[list], Iterable], width: int, max_bytes: int = 128_000_000):
        self.index: dict = {}
        self.compute = compute
        self.limit = max_bytes // (self.WORD_BYTES + 8 * width)
        self.rows = np.zeros((1024, width))

    def numbers(self, words: list) -> np.ndarray:
        """Row numbers of ``words``; valid until the next call."""
        if len(self.index) > self.limit:
            self.index.clear()
        new = list(set(words).difference(self.index))
        if new:
            begin, end = len(self.index), len(self.index) + len(new)
            while end > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.rows[begin:end] = self.compute(new)
            self.index.update(zip(new, range(begin, end), strict=True))
        return np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class RollingHash:
    """Hashes of any run of words of one text, from prefix sums."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(BASE, n), out=self.sums[1:])
        self.shifts = powers(INVERSE, n + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of words ``start`` to ``end`` (exclusive), for arrays of positions."""
        return mix((self.sums[end] - self.sums[start]) * self.shifts[start])
