"""Benchmark items found in training texts, also in edited form.

A Smith-Waterman alignment of an item with the words of a text gives the score.
Only places that can reach the wanted score are aligned: a match of ``n`` words
with score ``s`` has ``2 s - n - 1`` pairs of neighbouring words of the item at
least, within ``3 n - 2 s`` words of the text, because each edit costs half a
word and splits one run of equal words.  Where that leaves no pair, as for very
short items, ``s`` single words are asked for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import id_and_text, text_chunks
from linkpulse.llm.hashing import Words, mix

LEAST_WORDS = 3  # of an item, by default; shorter ones are in every other text
COMMON = 100  # items that may share a seed before it is set aside where matches can spare it
#: Bytes of benchmark text that every task holds at once; more text takes more passes over the corpus.
BLOCK_BYTES = 8_000_000
CHUNK_BYTES = 1_000_000
GAP, MISMATCH = 0.5, -0.5
_IS_WORD = np.array([b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 for b in range(256)])


def word_seeds(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of one or two words that lies within one text."""
    if size == 1:
        return words.hash, np.arange(len(words.hash))
    at = np.flatnonzero(words.text[:-1] == words.text[1:])
    return mix(words.hash[at] * np.uint64(3) + words.hash[at + 1]), at


def lower_words(texts: list[str | None]) -> Words:
    """Runs of letters, digits and non-ASCII characters, in lower case."""
    return Words([(t or "").lower().encode() for t in texts], _IS_WORD)


class Lookup:
    """Places of given hashes in a long array; a small table spares most of them the search."""

    def __init__(self, wanted: np.ndarray):
        self.wanted = np.unique(wanted)
        self.table = np.zeros(1 << 20, dtype=bool)
        self.table[self.wanted >> np.uint64(44)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``hashes`` and into ``wanted`` of the equal ones."""
        at = np.flatnonzero(self.table[hashes >> np.uint64(44)])
        if not len(at):
            return at, at
        k = np.minimum(np.searchsorted(self.wanted, hashes[at]), len(self.wanted) - 1)
        same = self.wanted[k] == hashes[at]
        return at[same], k[same]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and the passage word it ends on."""
    slope = GAP * np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1), 0.0, -1
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, 1.0, MISMATCH)
        here = np.maximum(0, row - GAP)
        np.maximum(here[1:], diagonal, out=here[1:])
        row = np.maximum.accumulate(here + slope) - slope  # gaps along the passage
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax()) - 1
    return best, end


class Seeds:
    """The seeds of some items, and how many of them each match has at least."""

    def __init__(self, words: Words, size: int, needed: np.ndarray):
        """``needed`` is 0 for the items to leave out."""
        self.size = size
        seeds, at = word_seeds(words, size)
        own = needed[words.text[at]] > 0
        order = np.lexsort((words.text[at][own], seeds[own]))
        seeds, items = seeds[own][order], words.text[at][own][order]
        new = np.ones(len(seeds), dtype=bool)
        new[1:] = (seeds[1:] != seeds[:-1]) | (items[1:] != items[:-1])
        times = np.diff(np.append(np.flatnonzero(new), len(seeds)))
        seeds, items = seeds[new], items[new]
        kept, self.needed = self._set_aside(seeds, items, times, needed)
        self.hash, self.item = seeds[kept], items[kept]

    @staticmethod
    def _set_aside(seeds: np.ndarray, items: np.ndarray, times: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which seeds to look up, and how many of those a match still has.

        An item gives up common seeds only while every match keeps another one.
        """
        _, which, shared = np.unique(seeds, return_inverse=True, return_counts=True)
        order = np.lexsort((-shared[which], items))
        total = np.cumsum(times[order])
        first = np.searchsorted(items[order], items[order])
        given_up = total - (total - times[order])[first]
        gone = order[(shared[which][order] > COMMON) & (given_up < needed[items[order]])]
        kept = np.ones(len(seeds), dtype=bool)
        kept[gone] = False
        return kept, needed - np.bincount(items[gone], times[gone], len(needed)).astype(np.int64)

    def places(self, words: Words, lookup: Lookup, reach: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text number, item, first word, end) of each stretch that has enough seeds of an item close together."""
        seeds, at = word_seeds(words, self.size)
        hits, _ = lookup(seeds)
        low, high = (np.searchsorted(self.hash, seeds[hits], side=side) for side in ("left", "right"))
        n = high - low
        item = self.item[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]
        order = np.argsort(item, kind="stable")
        item, word = item[order], np.repeat(at[hits], n)[order]
        a = np.arange(len(item))
        b = a + self.needed[item] - 1  # the last of just enough seeds from a on
        a, b = a[b < len(item)], b[b < len(item)]
        near = (item[a] == item[b]) & (words.text[word[a]] == words.text[word[b]]) & (word[b] + self.size - word[a] <= reach[item[a]])
        a, b = a[near], b[near]
        item, text = item[a], words.text[word[a]]
        first = np.maximum(word[b] + self.size - reach[item], words.first[text])
        end = np.minimum(word[a] + reach[item], words.first[text + 1])
        new = np.ones(len(a), dtype=bool)
        new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (first[1:] >= end[:-1])
        last = np.append(np.flatnonzero(new)[1:], len(a)) - 1 if len(a) else new
        yield from zip(text[new].tolist(), item[new].tolist(), first[new].tolist(), end[last].tolist())


class Benchmark:
    """Items with their word hashes and the seeds to look for."""

    def __init__(self, rows: list[tuple[int, str]], min_score: float, least_words: int = LEAST_WORDS):
        self.ids, self.min_score = [i for i, _ in rows], min_score
        words = lower_words([t for _, t in rows])
        self.words = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
        n = np.diff(words.first)
        self.least = np.maximum(np.ceil(min_score * n - 1e-6), 1).astype(np.int64)  # equal words of a match
        self.reach = np.floor(3 * n - 2 * min_score * n + 1e-6).astype(np.int64)  # words of a text that a match spans
        pairs = np.ceil(2 * min_score * n - n - 1 - 1e-6).astype(np.int64)
        self.seeds = [Seeds(words, 2, np.where(n >= least_words, np.maximum(pairs, 0), 0)),
                      Seeds(words, 1, np.where((n >= least_words) & (pairs < 1), self.least, 0))]
        self.seeds = [s for s in self.seeds if len(s.hash)]

    def lookups(self) -> list[Lookup]:
        return [Lookup(s.hash) for s in self.seeds]

    def matches(self, texts: list[str | None], lookups: list[Lookup]) -> Iterator[tuple[int, int, float, int]]:
        """(text number, item id, score, last word) of each item that a text holds, best place only."""
        words = lower_words(texts)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for seeds, lookup in zip(self.seeds, lookups):
            for text, item, first, end in seeds.places(words, lookup, self.reach):
                own, passage = self.words[item], words.hash[first:end]
                equal = np.concatenate([[0], np.cumsum(np.isin(passage, own))])
                width = min(self.reach[item], len(passage))
                if (equal[width:] - equal[: len(equal) - width]).max() < self.least[item]:
                    continue  # no alignment can reach the score
                score, last = align(own, passage)
                score /= len(own)
                if score >= self.min_score and score > best.get((text, item), (0.0, 0))[0]:
                    best[text, item] = (score, first + last - int(words.first[text]))
        for (text, item), (score, last) in sorted(best.items()):
            yield text, self.ids[item], score, last


def _benchmarks(items: DataFrame, item_col: str, item_text_col: str, min_score: float, least_words: int) -> Iterator[Benchmark]:
    """The items in blocks of bounded size."""
    items = items.select(items[item_col].cast("long").alias("item_id"), items[item_text_col].alias("text")).where(
        "item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        benchmark = Benchmark(sorted((r["item_id"], r["text"]) for r in rows), min_score, least_words)
        if benchmark.seeds:
            yield benchmark


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", min_score: float = 0.6,
               least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, item_id, score, last_word`` for each item that a document holds.

    The score is 1 for a verbatim copy; each changed, added or missing word
    costs part of it.  Null texts match nothing, and neither do items of fewer
    than ``least_words`` words; 1 looks for every item that has a word.  Without
    items the result is empty.
    """
    texts = id_and_text(docs, id_col, text_col)
    schema = "doc_id long, item_id long, score double, last_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for benchmark in _benchmarks(items, item_col, item_text_col, min_score, least_words):

        def search(batches, benchmark=benchmark):
            lookups = benchmark.lookups()
            for batch, chunk in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[t], item, score, end) for t, item, score, end in
                        benchmark.matches(chunk, lookups)]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("doc_id", "item_id", "score", "last_word"), r)) for r in rows], schema=_FOUND)

        found = found.unionByName(texts.mapInArrow(search, schema))
    return found


_FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())])


def drop_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", min_score: float = 0.6,
               least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no item, with all their columns; see ``find_leaks``."""
    kept = docs
    for benchmark in _benchmarks(items, item_col, item_text_col, min_score, least_words):

        def clean(batches, benchmark=benchmark):
            lookups = benchmark.lookups()
            for batch, chunk in text_chunks(batches, text_col, CHUNK_BYTES):
                bad = {t for t, *_ in benchmark.matches(chunk, lookups)}
                yield batch.filter(pa.array([t not in bad for t in range(len(chunk))], pa.bool_()))

        kept = kept.mapInArrow(clean, docs.schema)
    return kept
