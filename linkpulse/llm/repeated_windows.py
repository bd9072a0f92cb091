"""Removal of runs of words that an earlier document, or the same one, holds already.

Every window of ``length`` words contains an anchor: the core of fewer words
with the lowest hash.  Equal windows have equal anchors, so a window occurs at
most as often as its anchor's core.  That makes three passes over the texts:

1. Each partition counts the cores of its anchors in a count-min sketch, and the
   partitions' counters are added up.  Only the cells above one stay, as bits of
   a map whose size is fixed.
2. Windows whose core may be repeated are grouped exactly, to find the first
   place of each.  A full map would only let more windows through, and lose none.
3. A text loses the windows of step 2 that aren't the first of their kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import NO_ID, id_and_text, store, text_chunks
from linkpulse.llm.hashing import Stretches, Words

CORE_SHARE = 0.4  # of a window's words
DEPTH = 2  # counters for each core
ROW_BITS = 28  # cells in a row of the sketch, as a power of two: 64 MB for the whole map
SLICE_BITS = 20
CHUNK_BYTES = 1_000_000
_IN_WORD = np.ones(256, dtype=np.int8)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = 0


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


class Windows:
    """The windows of several texts: where they start, and their anchors."""

    def __init__(self, texts: list[str | None], length: int):
        self.words = words = Words([(t or "").encode() for t in texts], _IN_WORD)
        core = max(1, int(length * CORE_SHARE))
        self.span, self.length = length - core + 1, length
        n = max(0, len(words.hash) - length + 1)
        self.inside = words.text[:n] == words.text[length - 1:] if n else np.zeros(0, dtype=bool)
        self.stretches = Stretches(words.hash)
        self.cores = self.stretches.windows(core)
        self.anchor = _sliding(self.cores, self.span, np.minimum) if n else self.cores[:0]

    def anchored_cores(self) -> np.ndarray:
        """The core at each place that is the anchor of a window."""
        if not len(self.anchor):
            return self.anchor
        edge = np.zeros(self.span - 1, dtype=np.uint64)
        highest = _sliding(np.concatenate([edge, np.where(self.inside, self.anchor, 0), edge]), self.span, np.maximum)
        return self.cores[self.cores == highest]

    def keys(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """96 bits that identify the windows starting at ``at``."""
        whole = self.stretches(at, at + self.length)
        parts = self.cores[at] ^ self.cores[at + self.span // 2] * np.uint64(3) ^ self.cores[at + self.span - 1] * np.uint64(5)
        return whole.view(np.int64), (parts >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _cells(cores: np.ndarray, row: int) -> np.ndarray:
    own = cores >> np.uint64(row * ROW_BITS) & np.uint64((1 << ROW_BITS) - 1)
    return (own + np.uint64(row << ROW_BITS)).astype(np.int64)


def repeated_cells(texts: DataFrame, length: int) -> list[tuple[int, bytes]]:
    """Slices of the merged sketch as bit maps of the cells that count more than one."""

    def counters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            cores, n = np.unique(Windows(chunk, length).anchored_cores(), return_counts=True)
            cells = np.concatenate([_cells(cores, row) for row in range(DEPTH)])
            yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(np.tile(np.minimum(n, 2), DEPTH).astype(np.int32))],
                                             names=["cell", "n"])

    def packed(table: pa.Table) -> pa.Table:
        cells = table.column("cell").to_numpy()
        bits = np.zeros(1 << SLICE_BITS, dtype=np.uint8)
        bits[cells & ((1 << SLICE_BITS) - 1)] = 1
        return pa.table({"slice": pa.array(cells[:1] >> SLICE_BITS, pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    merged = texts.select("text").mapInArrow(counters, "cell int, n int").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    return [tuple(r) for r in merged.groupBy(F.expr(f"cell >> {SLICE_BITS}").alias("slice")).applyInArrow(packed, "slice int, bits binary").collect()]


class Sketch:
    """The bit map of repeated cells, sent to the executors once."""

    def __init__(self, spark, slices: list[tuple[int, bytes]]):
        size = 1 << SLICE_BITS - 3
        bits = np.zeros(DEPTH << ROW_BITS - 3, dtype=np.uint8)
        for k, part in slices:
            bits[k * size: (k + 1) * size] = np.frombuffer(part, dtype=np.uint8)
        self.sent = spark.sparkContext.broadcast(bits)

    def may_repeat(self, windows: Windows) -> np.ndarray:
        """Starts of the windows whose anchor may occur more than once."""
        at = np.flatnonzero(windows.inside)
        for row in range(DEPTH):
            cells = _cells(windows.anchor[at], row)
            at = at[self.sent.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 == 1]
        return at


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 20) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row.

    A word goes if a run of ``length`` words around it also starts earlier: in a
    document with a smaller id, or earlier in the same text.  ``kept`` joins the
    remaining words by one space.  A null text has no words.  Missing ids rank
    last.  Rows that repeat both id and text are all kept; of other rows with
    one id, one keeps a passage that they share.
    """
    texts = id_and_text(docs, id_col, text_col).select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
        F.xxhash64("text").bitwiseAND(0x7FFFFFFF).alias("tag"))  # tells rows with one id apart
    sketch = Sketch(docs.sparkSession, repeated_cells(texts, length))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            windows = Windows(chunk, length)
            at = sketch.may_repeat(windows)
            h, g = windows.keys(at)
            text = windows.words.text[at]
            order = np.lexsort((g, h, text))  # stable, so the first of equal windows in a text stays first
            text, h, g, at = text[order], h[order], g[order], at[order]
            new = np.ones(len(at), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (h[1:] != h[:-1]) | (g[1:] != g[:-1])
            text, at = text[new], at[new]
            doc, tag = (batch.column(c).to_numpy()[text] for c in ("doc", "tag"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[new]), pa.array(g[new]), pa.array(doc), pa.array((tag << 32) + at - windows.words.first[text])],
                names=["h", "g", "doc", "place"])

    found = texts.select("text", "doc", "tag").mapInArrow(suspects, "h long, g int, doc long, place long")
    first = found.groupBy("h", "g").agg(F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"))
    first = store(first.select("doc", F.expr("place >> 32").alias("tag"), F.expr("cast(place & 4294967295 as int)").alias("at")))
    first = first.groupBy("doc", "tag").agg(F.collect_list("at").alias("first"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            windows = Windows(chunk, length)
            begin = windows.words.first
            repeated = np.zeros(len(windows.words.hash) + 1, dtype=np.int64)
            repeated[sketch.may_repeat(windows)] = 1
            kept = batch.column("first")
            for i, own in enumerate(kept):
                if own.is_valid:
                    repeated[begin[i] + own.values.to_numpy()] = 0
            covered = np.cumsum(repeated)
            covered[length:] -= covered[:-length].copy()
            keep = covered[:-1] == 0
            texts = []
            for i, text in enumerate(chunk):
                words = (text or "").encode().split()
                mine = keep[begin[i]: begin[i + 1]]
                texts.append(b" ".join(words if mine.all() else compress(words, mine.tolist())).decode())
            n = np.diff(begin)
            left = np.concatenate([[0], np.cumsum(keep)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(n - (left[begin[1:]] - left[begin[:-1]]), pa.int64()), pa.array(texts, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(first.hint("shuffle_hash"), ["doc", "tag"], "left").select("doc_id", "text", "first")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
