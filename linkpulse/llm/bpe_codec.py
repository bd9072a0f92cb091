"""Byte-pair encoding and decoding of document texts.

A task keeps an index from each pair's merge rank to all places where the pair
stands among its new pieces.  It applies the ranks in ascending order, merging
every listed place at once and listing the pairs that each merge creates.
"""

from __future__ import annotations

import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from linkpulse.llm.bpe import CACHE_PIECES, ByteBPE, pieces
from linkpulse.llm.common import text_chunks


#: Bytes of text whose new pieces a task merges together.
CHUNK_BYTES = 2_000_000


class PairRanks:
    """Merge rank and merged token of pairs of token ids, looked up for whole arrays."""

    def __init__(self, model: ByteBPE):
        pairs = sorted((a << 32 | b, rank, merged) for (a, b), (rank, merged) in model.id_merges.items())
        self.pairs, self.ranks, self.merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pairs that can merge, and their entries here."""
        wanted = left.astype(np.int64) << 32 | right
        k = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        at = np.flatnonzero((self.pairs[k] == wanted) & (left >= 0) & (right >= 0))
        return at, k[at]


def merge_pieces(new: list[str], model: ByteBPE, table: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all distinct pieces in a row, and the number of ids of each."""
    data = [p.encode() for p in new]
    ends = np.cumsum([len(p) + 1 for p in data])  # every piece ends in a mark that no pair crosses
    ids = np.append(np.array(model.byte_ids, dtype=np.int32), np.int32(-1))[
        np.frombuffer(b"\xff".join([*data, b""]), dtype=np.uint8)]
    ids[ends - 1] = -1
    after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
    places: dict[int, list[np.ndarray]] = {}
    active: list[tuple[int, int]] = []

    def note(starts: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        """List the places of mergeable pairs under their ranks."""
        at, entry = table(left, right)
        if not len(at):
            return
        order = np.argsort(entry, kind="stable")
        at, entry = starts[at[order]], entry[order]
        cuts = np.flatnonzero(np.diff(entry)) + 1
        for e, where in zip(entry[np.append(0, cuts)].tolist(), np.split(at, cuts)):
            if e not in places:
                places[e] = []
                heapq.heappush(active, (int(table.ranks[e]), e))
            places[e].append(where)

    note(np.arange(len(ids) - 1), ids[:-1], ids[1:])
    while active:
        entry = heapq.heappop(active)[1]
        left, right = divmod(int(table.pairs[entry]), 1 << 32)
        i = np.unique(np.concatenate(places.pop(entry)))
        i = i[ids[i] == left]
        i = i[ids[after[i]] == right]  # an earlier merge may have taken either symbol
        if left == right:  # in a run of equal symbols, every other pair merges
            i = _every_other(i, after)
        ids[i], ids[after[i]] = table.merged[entry], -2
        after[i] = after[after[i]]
        before[after[i]] = i
        behind = before[i]
        behind = behind[behind >= 0]
        starts = np.concatenate([behind, i])
        note(starts, ids[starts], ids[after[starts]])
    alive = ids != -2
    counts = np.diff(np.concatenate([[0], np.cumsum(alive)[ends - 1]])) - 1
    return ids[ids >= 0], counts


def _every_other(i: np.ndarray, after: np.ndarray) -> np.ndarray:
    kept, taken = [], -1
    for start, end in zip(i.tolist(), after[i].tolist()):
        if start != taken:
            kept.append(start)
            taken = end
    return np.array(kept, dtype=np.int64)


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after the other."""
    shift = starts - (np.cumsum(counts) - counts)
    return values[np.repeat(shift, counts) + np.arange(counts.sum())]


class PieceIds:
    """Token ids of the pieces met so far, in one array."""

    def __init__(self, model: ByteBPE):
        self.model, self.table = model, PairRanks(model)
        self.reset()

    def reset(self) -> None:
        special = self.model.special
        self.number = {(t,): k for k, t in enumerate(special)}  # apart from a plain piece of the same text
        self.ids = np.array(list(special.values()), dtype=np.int32)
        self.counts = np.ones(len(special), dtype=np.int64)
        self.starts = np.arange(len(special))

    def encode(self, rows: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the rows of pieces, and the number of ids of each row."""
        if len(self.number) > CACHE_PIECES:
            self.reset()
        new = list({p for row in rows for p in row if p not in self.number})
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            ids, counts = merge_pieces(new, self.model, self.table)
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(counts) - counts)
            self.ids, self.counts = np.append(self.ids, ids), np.append(self.counts, counts)
        sizes = [len(row) for row in rows]
        which = np.fromiter(map(self.number.__getitem__, chain.from_iterable(rows)), np.int64, sum(sizes))
        counts = self.counts[which]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        return gather(self.ids, self.starts[which], counts), np.diff(np.concatenate([[0], ends]))


def _with(docs: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*docs.schema.fields, T.StructField(name, kind)])


def encode(docs: DataFrame, model: ByteBPE, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text; a null text has none.

    Special tokens inside a text become their own ids.  All other columns pass
    through; an existing column named ``ids_col`` is replaced.
    """
    docs = docs.drop(ids_col)

    def run(batches):
        known = PieceIds(model)
        for batch, texts in text_chunks(batches, text_col, CHUNK_BYTES):
            ids, counts = known.encode([
                [p for part, special in model.segments(text or "") for p in ([(part,)] if special else pieces(part))]
                for text in texts])
            ends = np.concatenate([[0], np.cumsum(counts)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, ids_col])

    return docs.mapInArrow(run, _with(docs, ids_col, T.ArrayType(T.IntegerType())))


def decode(docs: DataFrame, model: ByteBPE, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row's token ids, special tokens included.

    Null ids decode to an empty text; bytes that are not UTF-8 become U+FFFD.
    """
    docs = docs.drop(text_col)

    def run(batches):
        tokens = [model.token_bytes.get(i, b"") for i in range(max(model.token_bytes) + 1)]
        table = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        counts = np.array([len(t) for t in tokens])
        starts = np.cumsum(counts) - counts
        for batch in batches:
            texts = []
            for row in batch.column(ids_col):
                ids = row.values.to_numpy() if row.is_valid else np.zeros(0, dtype=np.int64)
                texts.append(gather(table, starts[ids], counts[ids]).tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text_col])

    return docs.mapInArrow(run, _with(docs, text_col, T.StringType()))
