"""64-bit hashes of any stretch of a byte string, from one pass over it."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)
_VALUES = np.random.default_rng(20250101).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Stretches:
    """Polynomial prefix sums of ``data``; equal stretches have equal hashes wherever they stand.

    ``data`` holds bytes or the 64-bit hashes of longer units, such as words.
    """

    _powers = _inverses = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        self._grow(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        values = data if data.dtype == np.uint64 else _VALUES[data]
        np.cumsum(values * self._powers[: len(data)], out=self._sums[1:])

    @classmethod
    def _grow(cls, n: int) -> None:
        if len(cls._powers) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("_powers", _BASE), ("_inverses", _INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverses[start] + (end - start).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """The hash of every stretch of ``width`` bytes, by its start."""
        n = len(self._sums) - width
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._sums[width:] - self._sums[:n]) * self._inverses[:n])


class Words:
    """The words of several texts and their hashes; ``in_word`` tells which bytes belong to words."""

    def __init__(self, texts: list[bytes], in_word: np.ndarray):
        data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(in_word[data])) + 1
        self.start, self.end = edges[::2], edges[1::2]
        self.hash = Stretches(data)(self.start, self.end)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(ends, self.start, side="right")  # number of the text each word is in
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))  # first word of each text
