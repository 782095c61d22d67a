"""Per-word results, computed once for each distinct word that a task meets."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np

_latest: dict[tuple, Any] = {}


def latest(make: Callable[..., Any], *args: Any) -> Any:
    """make(*args), kept in this process until another object is asked for.

    Spark gives a Python process to one task after another, also of other stages.  Their
    tokenizers and caches are large, so only the last one stays.
    """
    if (make, args) not in _latest:
        _latest.clear()
        _latest[make, args] = make(*args)
    return _latest[make, args]


def release() -> None:
    """Forget what latest() keeps, after a task whose stage is followed by others that need the memory."""
    _latest.clear()


class WordCache:
    """Remembers a list of integers, such as token ids, for each word.

    Words repeat so often in running text that few are computed anew.  Once `most`
    words or values are held, the cache starts over, which bounds its memory and
    changes no result.
    """

    def __init__(self, most: int = 1_000_000, most_values: int = 8_000_000):
        self.most, self.most_values = most, most_values
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.first = np.zeros(1024, np.int64)
        self.size = np.zeros(1024, np.int64)
        self.values = np.zeros(8192, np.int32)
        self.used = 0

    @staticmethod
    def _grown(array: np.ndarray, need: int) -> np.ndarray:
        if need <= len(array):
            return array
        out = np.zeros(max(need, 2 * len(array)), array.dtype)
        out[: len(array)] = array
        return out

    def lookup(self, keys: np.ndarray, compute: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, size, values): the values of word i are values[first[i] : first[i] + size[i]].

        keys: a hash of each word.  compute: takes the numbers of some words and
        returns how many values each has, and all their values one after another.
        """
        distinct, at, inverse = np.unique(keys, return_index=True, return_inverse=True)
        names = distinct.tolist()
        if len(self.slots) + len(names) > self.most or self.used > self.most_values:
            self._clear()
        slot = np.fromiter(map(self.slots.get, names, [-1] * len(names)), np.int64, len(names))
        missing = np.flatnonzero(slot < 0)
        if len(missing):
            sizes, values = compute(at[missing])
            n, k = len(self.slots), len(missing)
            slot[missing] = np.arange(n, n + k)
            self.slots.update(zip(distinct[missing].tolist(), range(n, n + k)))
            self.first, self.size = self._grown(self.first, n + k), self._grown(self.size, n + k)
            self.first[n : n + k] = self.used + np.cumsum(sizes) - sizes
            self.size[n : n + k] = sizes
            self.values = self._grown(self.values, self.used + len(values))
            self.values[self.used : self.used + len(values)] = values
            self.used += len(values)
        slot = slot[inverse]
        return self.first[slot], self.size[slot], self.values


def gather(first: np.ndarray, size: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The values of all words one after another."""
    total = np.cumsum(size)
    if not len(total) or not total[-1]:
        return values[:0]
    return values[np.arange(total[-1]) + np.repeat(first - (total - size), size)]
