"""Language identification by nearest centroid.

Texts become normalised TF-IDF vectors of hashed byte n-grams.  Each language
has several centroids, found by clustering a bounded sample of its texts.  The
language of the centroid with the highest cosine wins; a text much farther from
that centroid than the centroid's own members is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import cut_lineage, id_and_text, text_chunks
from linkpulse.llm.ngrams import hashed_bytes, letters_only, unit

BITS = 13
ORDERS = (2, 3, 4)
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Centroids of all languages; its size depends on the languages, not on the corpus."""

    idf: np.ndarray
    centroids: np.ndarray
    langs: list[str]
    reach: np.ndarray  # cosine below which a text counts as too far, per centroid


def _counts(text: str) -> np.ndarray:
    return hashed_bytes(letters_only(text), ORDERS, BITS)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: unit centroids and each row's cosine to its own."""
    centroids = vectors[:1]
    while len(centroids) < min(k, len(vectors)):  # start from rows far from those chosen
        centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = unit(np.stack([vectors[own == c].sum(axis=0) if (own == c).any() else centroids[c]
                                   for c in range(len(centroids))]))
    return centroids, vectors @ centroids.T


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  sample_per_language: int = 400, clusters: int = 4, reject_share: float = 0.5) -> LanguageModel | None:
    """Centroids from about ``sample_per_language`` texts of each language.

    The sample is drawn by a hash of the id, so it does not depend on how rows
    are stored.  Rows without a language or without a letter are left out.
    ``None`` if nothing is left.
    """
    labelled = labelled.select(labelled[id_col].cast("long").alias("doc_id"), labelled[text_col].alias("text"),
                               labelled[lang_col].cast("string").alias("lang")).where("lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map([F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000

    def vectors(batches):
        for batch, texts in text_chunks(batches):
            rows = [(lang, _counts(t)) for lang, t in zip(batch.column("lang").to_pylist(), texts)
                    if t and LETTER.search(t)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in rows], pa.string()),
                 pa.array([np.flatnonzero(c).astype(np.int32) for _, c in rows], pa.list_(pa.int32())),
                 pa.array([c[c > 0] for _, c in rows], pa.list_(pa.float32()))], names=["lang", "bucket", "n"])

    sample = cut_lineage(labelled.where(draw < share[F.col("lang")])
                         .mapInArrow(vectors, "lang string, bucket array<int>, n array<float>"))
    total = sample.count()
    if total == 0:
        return None
    seen = np.zeros(1 << BITS)
    for r in sample.select(F.explode("bucket").alias("b")).groupBy("b").count().collect():
        seen[r["b"]] = r["count"]
    idf = (np.log((1 + total) / (1 + seen)) + 1).astype(np.float32)

    def centroids(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        dense = np.zeros((len(rows), 1 << BITS), dtype=np.float32)
        for i, (b, n) in enumerate(zip(rows["bucket"], rows["n"])):
            dense[i, b] = n
        found, cosines = _cluster(_weigh(dense, idf), clusters)
        own = cosines.argmax(axis=1)
        typical = [float(np.median(cosines[own == c, c])) if (own == c).any() else 1.0 for c in range(len(found))]
        return pd.DataFrame({"lang": key[0], "centroid": [c.astype(np.float32).tobytes() for c in found],
                             "reach": [reject_share * t for t in typical]})

    rows = sorted(sample.groupBy("lang").applyInPandas(centroids, "lang string, centroid binary, reach double")
                  .collect(), key=lambda r: (r["lang"], bytes(r["centroid"])))
    return LanguageModel(idf, np.stack([np.frombuffer(r["centroid"], np.float32) for r in rows]),
                         [r["lang"] for r in rows], np.array([r["reach"] for r in rows]))


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return unit(np.log1p(counts) * idf)


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for each row, from its text alone.

    ``lang_pred`` is the nearest learned language and ``score`` the cosine to
    its centroid.  ``rejected`` marks texts too far from every centroid.  A null
    text, one without a letter, or any text under no model gives ``und``, score
    0 and is rejected.
    """
    def predict(batches):
        for batch, texts in text_chunks(batches):
            langs, scores, far = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), dtype=bool)
            known = [i for i, t in enumerate(texts) if model is not None and t and LETTER.search(t)]
            for at in (known[i:i + 256] for i in range(0, len(known), 256)):
                cosines = _weigh(np.stack([_counts(texts[i]) for i in at]), model.idf) @ model.centroids.T
                for i, row in zip(at, cosines):
                    best = int(row.argmax())
                    langs[i], scores[i], far[i] = model.langs[best], min(1.0, max(0.0, row[best])), row[best] < model.reach[best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores), pa.array(far)],
                names=["doc_id", "lang_pred", "score", "rejected"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean")
