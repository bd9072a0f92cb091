"""Removal of long passages that occur more than once, judged byte by byte.

A suffix array sorted by prefix doubling would tell which strings of a given
length repeat, but it ranks every byte position anew at each length.  Here the
ranks are fingerprints, and only few positions take part:

1. Every string of the wanted length contains an anchor: the place where the
   fingerprint of a shorter core is lowest.  Equal strings have equal anchors.
2. Anchors whose core occurs once are done: nothing around them repeats.
3. Anchors whose whole surroundings repeat are done as well: everything does.
4. The others go on with longer cores for a part of their surroundings each,
   until every string is known to be unique or repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import id_and_text, row_key, store, text_chunks
from linkpulse.llm.hashing import Stretches, mix

CORE_SHARE = 0.4  # of the wanted length
PART = 11  # string starts that one fingerprint covers in the second step
CHUNK_BYTES = 1_000_000
_PLACE_BITS = 32  # room for any text that fits into a row
_ROW = "row struct<a:bigint,b:bigint>"


def anchors(data: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Anchor places with the first and last string start each one stands for.

    ``begin`` and ``end`` delimit the texts in ``data``; no string crosses them.
    """
    width = length - core + 1
    starts = np.concatenate([np.arange(b, e - length + 1) for b, e in zip(begin, end)] or [np.zeros(0, np.int64)])
    if not len(starts):
        return starts, starts, starts
    lowest = Stretches(data).windows(core)
    lowest = (lowest >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) + np.arange(len(lowest), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    lowest = np.minimum(lowest[: len(lowest) - (width - span)], lowest[width - span:])
    place = (lowest[starts] & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    turn = np.flatnonzero(np.diff(place)) + 1
    first, last = np.concatenate([[0], turn]), np.concatenate([turn, [len(place)]]) - 1
    return place[first], starts[first], starts[last]


def stretch_hashes(stretches: Stretches, start: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of stretches cut off at the ends of their texts; where they were cut is part of the hash."""
    a, b = np.maximum(start, low), np.minimum(end, high)
    return mix(stretches(a, b) + ((a - start) * 1009 + (end - b)).astype(np.uint64)).view(np.int64)


def _repeated(rows: DataFrame, column: str) -> DataFrame:
    return rows.groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column)


def _settle(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose surroundings repeat as a whole, and the rows to look at more closely.

    The latter have one row for each different surroundings of a core: it may
    share a part of them with the others.
    """
    rows = store(rows)
    hulls = rows.groupBy("core", "hull").agg(F.count("*").alias("n"), F.min(F.struct("row", "at", "first", "last")).alias("one"))
    mixed = hulls.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core")
    whole = rows.join(hulls.where("n > 1").select("core", "hull"), ["core", "hull"]).select("row", "first", "last")
    return whole, hulls.join(mixed, "core").select("one.*")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``row, spans``: first and last start of repeated strings of ``length`` bytes, for rows that have any.

    Texts count as UTF-8.  A string repeats if it starts anywhere else, in the
    same text or another.
    """
    docs = id_and_text(docs, id_col, text_col).select(row_key().alias("row"), "text")
    core = max(1, int(length * CORE_SHARE))
    reach = length - core  # an anchor stands for strings that start up to this far before it

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            parts = [(t or "").encode() for t in texts]
            data = np.frombuffer(b"".join(parts), dtype=np.uint8)
            end = np.cumsum([len(p) for p in parts])
            begin = end - [len(p) for p in parts]
            at, first, last = anchors(data, begin, end, length, core)
            text = np.searchsorted(end, at, side="right")
            s, low, high = Stretches(data), begin[text], end[text]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)), pa.array(s(at, at + core).view(np.int64)),
                 pa.array(stretch_hashes(s, at - reach, at + length, low, high)),
                 pa.array(at - low), pa.array(first - low), pa.array(last - low)],
                names=["row", "core", "hull", "at", "first", "last"])

    found = docs.mapInArrow(anchored, f"{_ROW}, core long, hull long, at long, first long, last long")
    spans, rest = _settle(found.join(_repeated(found.select("core"), "core"), "core"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            rows = [(i, a["at"], a["first"], a["last"], min(a["at"], reach), t[max(0, a["at"] - reach): a["at"] + length])
                    for i, (t, open_) in enumerate(zip(map(str.encode, texts), batch.column("open").to_pylist())) for a in open_]
            i, at, first, last, before, near = zip(*rows) if rows else ((),) * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(i, pa.int64())), *(pa.array(x, pa.int64()) for x in (at, first, last, before)),
                 pa.array(near, pa.binary())], names=["row", "at", "first", "last", "before", "near"])

    per_text = rest.groupBy("row").agg(F.collect_list(F.struct("at", "first", "last")).alias("open"))
    near = store(docs.join(per_text.hint("shuffle_hash"), "row").dropDuplicates(["row"]).mapInArrow(
        surroundings, f"{_ROW}, at long, first long, last long, before long, near binary"))

    def refined(rows: DataFrame, part: int) -> DataFrame:
        parts = rows.mapInArrow(_refine(length, part), f"{_ROW}, at long, core long, hull long, first long, last long")
        return parts.join(_repeated(parts.select("core"), "core"), "core")

    more, rest = _settle(refined(near, PART))
    single = refined(rest.join(near.drop("first", "last"), ["row", "at"]), 1)
    spans = spans.union(more).union(single.select("row", "first", "last"))
    return spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _refine(length: int, part: int):
    """Fingerprints of the strings around each anchor, ``part`` starts at a time."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 5000):
                batch = whole.slice(k, 5000)
                near = batch.column("near").to_pylist()
                at, first, last, before = (batch.column(c).to_numpy() for c in ("at", "first", "last", "before"))
                end = np.cumsum([len(x) for x in near])
                low = end - [len(x) for x in near]
                # Parts are counted from the anchor, so equal strings fall into equal parts.
                lowest, highest = (at - last) // part, (at - first) // part
                n = highest - lowest + 1
                row = np.repeat(np.arange(len(near)), n)
                block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + lowest[row]
                anchor = low[row] + before[row]
                near_end, far_end = anchor - block * part, anchor - (block + 1) * part + 1
                s = Stretches(np.frombuffer(b"".join(near), dtype=np.uint8))
                core = stretch_hashes(s, near_end, far_end + length, low[row], end[row])
                hull = stretch_hashes(s, far_end, near_end + length, low[row], end[row])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(row)), pa.array(at[row]), pa.array(mix(core.view(np.uint64) + block.astype(np.uint64)).view(np.int64)),
                     pa.array(mix(hull.view(np.uint64) + block.astype(np.uint64)).view(np.int64)),
                     pa.array(np.maximum(first[row], at[row] - (block + 1) * part + 1)),
                     pa.array(np.minimum(last[row], at[row] - block * part))],
                    names=["row", "at", "core", "hull", "first", "last"])

    return refine


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row.

    ``kept`` holds the bytes outside all repeated strings, which may cut through
    a character.  A null text has no bytes.
    """
    spans = repeated_spans(docs, id_col, text_col, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches):
            rows = [_cut((t or "").encode(), s or [], length) for t, s in zip(texts, batch.column("spans").to_pylist())]
            n, removed, runs, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    keyed = id_and_text(docs, id_col, text_col).select(row_key().alias("row"), "doc_id", "text")
    return keyed.join(spans.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _cut(data: bytes, spans: list[dict], length: int) -> tuple[int, int, int, bytes]:
    kept, runs, done = [], 0, 0
    for first, last in sorted((s["first"], s["last"]) for s in spans):
        if first > done or not runs:
            kept.append(data[done:first])
            runs += 1
        done = max(done, last + length)
    kept.append(data[done:])
    left = b"".join(kept)
    return len(data), len(data) - len(left), runs, left
