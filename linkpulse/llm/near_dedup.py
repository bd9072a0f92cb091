"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping.

1. Copies with the same word sequence become one node.
2. Each node's shingles give every slot of its signature a rank; a text's lowest
   rank per slot forms the signature.  Ranks of one shingle are a permutation of
   the slots, so once every slot has a value, later ranks cannot change it.
3. Nodes that share a band of slots are compared with one leader of the band, not
   with each other.  Links are confirmed on the whole shingle sets.
4. Where the nodes of a band still belong to several groups, the smaller groups are
   compared with all others in blocks of bounded size, so no link is lost and no
   pair but a link is ever a row.
5. Linked nodes form groups by repeated hooking to the smallest neighbour, a
   union-find spread over joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import NO_ID, cut_lineage, id_and_text, row_key, text_chunks
from linkpulse.llm.hashing import Words, mix

BANDS, ROWS = 40, 6  # a pair of similarity 0.8 shares no band in 5 of a million cases
SLOTS = 241  # a prime above BANDS * ROWS, so that steps through the slots never repeat
CHUNK_BYTES = 1_000_000
BLOCK_BYTES = 4_000_000  # of text that a block of a cluster holds
_NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The SuperMinHash signature of each of ``n`` sets; ``owner`` says whose a shingle is."""
    lowest = np.full(n * SLOTS, 2**32 - 1, dtype=np.uint32)
    start = (shingles % np.uint64(SLOTS)).astype(np.int64)
    stride = (mix(shingles + _STEP) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    for rank in range(SLOTS):
        slot = (start + rank * stride) % SLOTS
        noise = mix(shingles + np.uint64((rank + 2) * int(_STEP) % 2**64)) >> np.uint64(40)
        np.minimum.at(lowest, owner * SLOTS + slot, (noise + np.uint64(rank << 24)).astype(np.uint32))
        open_sets = (lowest.reshape(n, SLOTS) == 2**32 - 1).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            shingles, owner, start, stride = shingles[going], owner[going], start[going], stride[going]
    return lowest.reshape(n, SLOTS)


def shingle_hashes(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and owner of every distinct shingle; a shorter text is one shingle, a wordless one has none."""
    words = Words([(t or "").encode().lower() for t in texts], _NOT_SPACE)
    hashes, owners = [], []
    for t, (a, b) in enumerate(zip(words.first, words.first[1:])):
        if a == b:
            continue
        k = min(size, b - a)
        h = words.hash[a: b - k + 1].copy()
        for i in range(1, k):
            h = mix(h * np.uint64(3) + words.hash[a + i: b - k + 1 + i])
        h = np.unique(h)
        hashes.append(h)
        owners.append(np.full(len(h), t))
    none = np.zeros(0, np.int64)
    return np.concatenate([none.astype(np.uint64), *hashes]), np.concatenate([none, *owners])


def shingle_set(text: str, size: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(zip(*(words[i:] for i in range(size)))) if len(words) >= size else {tuple(words)} if words else set()


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Word fingerprint, set size and band hashes of each row."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_no = np.arange(BANDS, dtype=np.uint64) * _STEP
        for batch, texts in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            prints = [hashlib.md5(b" ".join(w)).digest() if (w := (t or "").encode().lower().split()) else None for t in texts]
            shingles, owner = shingle_hashes(texts, size)
            slots = signatures(shingles, owner, len(texts))[:, : BANDS * ROWS].reshape(len(texts), BANDS, ROWS)
            bands = np.zeros((len(texts), BANDS), dtype=np.uint64) + band_no
            for r in range(ROWS):
                bands = mix(bands + slots[:, :, r])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc"), pa.array(prints, pa.binary()),
                 pa.array(np.bincount(owner, minlength=len(texts)), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(texts) * BANDS + 1, BANDS), pa.int32()),
                                          pa.array(bands.view(np.int64).ravel()))],
                names=["row", "doc", "print", "n_shingles", "bands"])

    rows = docs.select(row_key().alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
    return rows.mapInArrow(sketch, "row struct<a:bigint,b:bigint>, doc long, print binary, n_shingles long, bands array<long>")


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (u, v) whose whole shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=64)(lambda text: shingle_set(text, size))
        for batch in batches:
            same = []
            for a, b in zip(batch.column("text_u"), batch.column("text_v")):
                x, y = shingles(a.as_py()), shingles(b.as_py())
                common = len(x & y)
                same.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["u", "v"]).filter(pa.array(same, pa.bool_()))

    both = (pairs.join(texts.select(F.col("node").alias("u"), F.col("text").alias("text_u")), "u")
            .join(texts.select(F.col("node").alias("v"), F.col("text").alias("text_v")), "v"))
    return both.select("u", "v", "text_u", "text_v").mapInArrow(confirm, "u long, v long")


def groups(links: DataFrame) -> DataFrame:
    """``node, root`` for each linked node but the smallest of its group, which is the root."""
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct()
    links, before = cut_lineage(links), None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = size
        # Each node passes its smallest neighbour on to its larger ones, then to its smaller ones.
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        up = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = up.groupBy("u").agg(F.min("v").alias("low"))
        down = up.join(low, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                        F.col("low").alias("v"))
        links = cut_lineage(down.distinct())


def _join_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` (node, root) with the roots that new links between their groups give."""
    of = members.select("node", "root")
    between = (links.join(of.toDF("u", "root_u"), "u").join(of.toDF("v", "root_v"), "v")
               .selectExpr("root_u AS u", "root_v AS v"))
    merged = groups(between).toDF("root", "new_root")
    return cut_lineage(members.join(merged, "root", "left").select("node", F.coalesce("new_root", "root").alias("root")))


def _compare_rest(members: DataFrame, roots: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (u, v) between groups that still share a band.

    Bands that overlap form a cluster.  Its texts outside the largest group are
    compared with all its texts, a block of each at a time; only links leave the
    blocks, and one for two groups is enough.
    """
    members = members.select("band", "leader", "node").join(roots, "node")
    split = members.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    unsettled = cut_lineage(members.join(split.select("band"), "band"))
    cluster = groups(unsettled.selectExpr("leader AS u", "node AS v")).toDF("node", "cluster")
    rows = (unsettled.select("node", "root").distinct().join(cluster, "node", "left").join(texts, "node")
            .select(F.coalesce("cluster", "node").alias("cluster"), "node", "root", "text"))
    rows = cut_lineage(rows)
    sizes = rows.groupBy("cluster", "root").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes"))
    largest = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("bytes").alias("total"),
                                           F.max_by("bytes", F.struct("n", "root")).alias("main_bytes"))
    blocks = largest.selectExpr("cluster", "main", f"total div {BLOCK_BYTES} + 1 AS all_blocks",
                                f"(total - main_bytes) div {BLOCK_BYTES} + 1 AS rest_blocks")
    rows = rows.join(blocks, "cluster")
    asking = rows.where("root <> main").selectExpr(
        "*", "true AS asks", "pmod(xxhash64(node), rest_blocks) AS i", "explode(sequence(0, all_blocks - 1)) AS j")
    asked = rows.selectExpr(
        "*", "false AS asks", "explode(sequence(0, rest_blocks - 1)) AS i", "pmod(xxhash64(node), all_blocks) AS j")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = rows[rows["asks"]].reset_index(), rows[~rows["asks"]].reset_index()
        hashes, owner = shingle_hashes(list(x["text"]), size)
        order = np.argsort(hashes)
        hashes, owner, n_x = hashes[order], owner[order], np.bincount(owner, minlength=len(x))
        links: dict[tuple[int, int], tuple[int, int]] = {}
        for at in range(0, len(y), 50):
            part = y.iloc[at: at + 50]
            own, of = shingle_hashes(list(part["text"]), size)
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, side="right")
            n = high - low
            same = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
            common = np.bincount(np.repeat(of, n) * len(x) + owner[same], minlength=len(part) * len(x)).reshape(len(part), len(x))
            union = np.bincount(of, minlength=len(part))[:, None] + n_x - common
            for j, i in np.argwhere(100 * common >= percent * union):
                pair = x["root"][i], part["root"].iloc[j]
                if pair[0] != pair[1]:
                    links.setdefault(pair, (x["node"][i], part["node"].iloc[j]))
        return pd.DataFrame(list(links.values()), columns=["u", "v"], dtype="int64")

    return (asking.union(asked).select("cluster", "i", "j", "node", "root", "text", "asks")
            .groupBy("cluster", "i", "j").applyInPandas(compare, "u long, v long"))


def _first_of_groups(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """``row, doc, n_shingles, first`` for each row: the smallest (doc, row) of its group, null without words."""
    docs = id_and_text(docs, id_col, text_col)
    rows = cut_lineage(_sketches(docs, shingle_words))
    nodes = cut_lineage(rows.where("print IS NOT NULL").groupBy("print")
                        .agg(F.min(F.struct("doc", "row")).alias("of"), F.first("bands").alias("bands"))
                        .select(F.monotonically_increasing_id().alias("node"), "print", "of", "bands"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    members = cut_lineage(banded.join(shared.drop("last"), "band"))
    wanted = members.select("node").distinct().join(nodes.select("node", "of.row"), "node")
    texts = cut_lineage(docs.select(row_key().alias("row"), "text").join(wanted.hint("shuffle_hash"), "row")
                        .select("node", "text").dropDuplicates(["node"]))

    to_leader = members.selectExpr("leader AS u", "node AS v").where("u <> v").distinct()
    roots = _join_groups(members.selectExpr("node", "node AS root").distinct(),
                         _confirm(to_leader, texts, shingle_words, percent))
    roots = _join_groups(roots, _compare_rest(members, roots, texts, shingle_words, percent))
    grouped = nodes.select("node", "print", "of").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    first = grouped.groupBy("root").agg(F.min("of").alias("first"))
    return (rows.join(grouped.join(first, "root").select("print", "first"), "print", "left")
            .select("row", "doc", "n_shingles", "first"))


def find_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                percent: int = 80) -> DataFrame:
    """``row, doc_id, n_shingles, component_id`` for each row.

    Texts are linked when their sets of word shingles overlap in at least
    ``percent`` of their union.  Words are separated by ASCII white space; ASCII
    case does not count.  ``component_id`` is the smallest id that links reach.
    A text without words is linked with nothing.  A row without an id ranks after
    all others.  Rows that share an id are judged by their own texts.
    """
    found = _first_of_groups(docs, id_col, text_col, shingle_words, percent)
    return found.select("row", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_shingles",
                        F.nullif(F.coalesce("first.doc", "doc"), F.lit(NO_ID)).alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
             percent: int = 80) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id.

    Rows that share that id are one group only if their texts are alike; then one
    of them stays, also of rows stored twice.  Texts without words all stay.
    """
    found = cut_lineage(_first_of_groups(docs, id_col, text_col, shingle_words, percent).where("first IS NOT NULL"))
    extra = found.where("row <> first.row").select("row").distinct()
    repeated = found.where("row = first.row").groupBy("row").count().where("count > 1").select("row")
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                        docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    keyed = keyed.select("doc", row_key().alias("row"))
    if repeated.isEmpty():
        return keyed.join(extra.hint("shuffle_hash"), "row", "left_anti").select("doc.*")
    once = keyed.join(repeated, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
    return keyed.join(extra.union(repeated).hint("shuffle_hash"), "row", "left_anti").select("doc.*").union(once)
