"""Hashed n-gram counts of a text, worked out with numpy."""

from __future__ import annotations

import numpy as np

#: Bytes that separate words in hashed character n-grams: everything ASCII but letters.
_NON_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_SPREAD = 2654435761  # Knuth's multiplicative hash


def hashed_bytes(data: bytes, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """Counts of the byte n-grams of ``data`` in 2**bits buckets."""
    a = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(1 << bits, dtype=np.float32)
    for n in orders:
        if len(a) < n:
            continue
        code = a[: len(a) - n + 1].copy()
        for k in range(1, n):
            code <<= np.uint32(8)
            code ^= a[k: len(a) - n + 1 + k]
        code += np.uint32(n * 40503)
        code *= np.uint32(_SPREAD)
        code >>= np.uint32(32 - bits)
        counts += np.bincount(code, minlength=1 << bits)
    return counts


def letters_only(text: str) -> bytes:
    """Lower-cased UTF-8 with each run of ASCII non-letters turned into one space."""
    return b" " + b" ".join(text.lower().encode().translate(_NON_LETTERS).split()) + b" "


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; a zero row stays zero."""
    length = np.linalg.norm(v, axis=-1, keepdims=True)
    return v / np.where(length == 0, 1, length)
