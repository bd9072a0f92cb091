"""Token counts by heap-driven byte-pair merging, without producing token ids.

Each piece is a linked list of symbols.  A heap yields the adjacent pair with
the lowest merge rank; a merge removes one symbol, so the count is the number
of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame

from linkpulse.llm.bpe import CACHE_PIECES, ByteBPE, byte_symbols, pieces
from linkpulse.llm.common import id_and_text, text_chunks


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of tokens left after all merges of one piece."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i in range(n - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if not symbols[i] or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # an earlier merge has changed this pair
        symbols[i] += symbols[j]
        symbols[j] = ""
        after[i] = k = after[j]
        merges += 1
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        if (h := before[i]) >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return n - merges


class PieceLengths(dict):
    """Token count of each piece, worked out on first use."""
    def __init__(self, model: ByteBPE):
        self.ranks, self.symbols = model.ranks, byte_symbols()

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHE_PIECES:
            self.clear()
        self[piece] = n = merged_length([self.symbols[b] for b in piece.encode()], self.ranks)
        return n


def count_tokens(docs: DataFrame, model: ByteBPE, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    A null or empty text has no bytes and no tokens.  A special token inside a
    text counts as one.  Rows are judged one by one, so repeated rows and
    repeated or null ids pass through.
    """
    def count(batches):
        lengths = PieceLengths(model)
        for batch, texts in text_chunks(batches):
            n_bytes, n_tokens = [], []
            for text in texts:
                text = text or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(sum(1 if special else sum(map(lengths.__getitem__, pieces(part)))
                                    for part, special in model.segments(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > limit for n in n_tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
