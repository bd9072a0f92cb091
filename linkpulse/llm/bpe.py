"""Vocabulary of a byte-level BPE tokenizer and its split of texts into pieces."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from functools import cached_property

import regex
from tokenizers import pre_tokenizers

#: The split pattern of byte-level BPE: contractions, words, numbers, symbols, white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Outside these ranges, Unicode versions disagree on what is a letter.
UNSETTLED = re.compile("[^\x00-՗ -⁯぀-ヿ一-鿿가-힣]")
#: Pieces whose result a worker remembers before it starts afresh.
CACHE_PIECES = 300_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@dataclass
class ByteBPE:
    """Tokens, merge ranks and special tokens; small enough to send to every task."""

    vocab: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a ``tokenizers`` JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        return cls(spec["model"]["vocab"], merges, {t["content"]: t["id"] for t in spec.get("added_tokens", [])})

    @cached_property
    def ranks(self) -> dict[tuple[str, str], int]:
        return {pair: rank for rank, pair in enumerate(self.merges)}

    @cached_property
    def id_merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """(left id, right id) -> (rank, id of the merged token)."""
        v = self.vocab
        return {(v[a], v[b]): (rank, v[a + b]) for rank, (a, b) in enumerate(self.merges)}

    @cached_property
    def byte_ids(self) -> list[int]:
        """The token id of each single byte."""
        symbols = byte_symbols()
        return [self.vocab[symbols[b]] for b in range(256)]

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        """The bytes each token id stands for."""
        back = {s: b for b, s in byte_symbols().items()}
        return {i: bytes(back[c] for c in t) for t, i in self.vocab.items() if t not in self.special} | {
            i: t.encode() for t, i in self.special.items()}

    @cached_property
    def _special_split(self) -> re.Pattern | None:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def segments(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special tokens: (part, whether it is a special token)."""
        if self._special_split is None or not any(t in text for t in self.special):
            return [(text, False)]
        return [(part, k % 2 == 1) for k, part in enumerate(self._special_split.split(text)) if part]


def pieces(text: str) -> list[str]:
    """Split plain text into the pieces that merges never cross."""
    if text.isascii() or not UNSETTLED.search(text):
        return PIECE.findall(text)
    spans = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[a:b] for _, (a, b) in spans]
