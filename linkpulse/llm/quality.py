"""Quality rules: fixed text statistics and a learned quality score.

The statistics reject short and repetitive texts outright.  A logistic
regression over hashed word and character n-grams, trained on labelled
documents and calibrated on a part it has not seen, judges the rest against a
fixed probability.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import cut_lineage, id_and_text, text_chunks
from linkpulse.llm.ngrams import hashed_bytes, unit

BITS = 11
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class TextStats:
    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0

    @property
    def failed(self) -> bool:
        return self.n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words


def repeated_words(ids: np.ndarray, n_distinct: int) -> int:
    """Words inside a three-word window that occurs at least twice."""
    if len(ids) < 3:
        return 0
    pairs = ids[:-1] * n_distinct + ids[1:]
    if n_distinct >= 1 << 20:  # three ids no longer fit in 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n_distinct + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.zeros(len(windows), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(3):
        covered[k: k + len(windows)] |= twice
    return int(covered.sum())


def describe(text: str | None) -> tuple[TextStats, np.ndarray]:
    """The statistics of a text and its hashed n-gram vector.

    Words are runs of anything but ASCII white space.
    """
    data = (text or "").encode()
    words = data.split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    seen: set[str] = set()
    repeated_lines = 0
    for line in (text or "").split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.encode().strip():
            seen.add(line)
    joined = b" ".join(words)
    stats = TextStats(len(words), len(joined.decode()) - max(0, len(words) - 1),
                      len(data) - len(data.translate(None, SYMBOLS)), repeated_lines,
                      repeated_words(ids, len(number)))
    hashes = np.fromiter(map(zlib.crc32, number), np.uint64, len(number))[ids] if len(ids) else np.zeros(0, np.uint64)
    grams = np.concatenate([hashes, hashes[:-1] * np.uint64(31) + hashes[1:]]) * _MIX >> np.uint64(64 - BITS)
    by_word = np.bincount(grams.astype(np.int64), minlength=1 << BITS)
    by_char = hashed_bytes(joined, (2, 3), BITS)
    return stats, np.concatenate([unit(np.sqrt(by_word)), unit(np.sqrt(by_char))]).astype(np.float32)


@dataclass
class QualityModel:
    weights: np.ndarray
    intercept: float
    slope: float  # calibration: probability = sigmoid(slope * margin + shift)
    shift: float

    def probability(self, vector: np.ndarray) -> float:
        margin = float(vector @ self.weights) + self.intercept
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -50, 50))))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = 6000) -> QualityModel | None:
    """Train on about ``sample_rows`` labelled documents, chosen by a hash of the id.

    A fifth of them is kept apart to calibrate the probabilities.  ``None`` if
    the labels do not hold both classes in both parts.
    """
    labels = labels.select(labels[id_col].cast("long").alias("doc_id"), labels[label_col].cast("double").alias("label"))
    labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    share = min(1.0, sample_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def vectors(batches):
        for batch, texts in text_chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), batch.column("part"),
                 pa.array([describe(t)[1] for t in texts], pa.list_(pa.float32()))], names=["label", "part", "v"])

    rows = (id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
            .select("text", "label", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)).alias("part"))
            .mapInArrow(vectors, "label double, part long, v array<float>"))
    rows = cut_lineage(rows).select("label", "part", array_to_vector("v").alias("features"))
    classes = {(r["held"], r["label"]) for r in
               rows.select((F.col("part") == 0).alias("held"), "label").distinct().collect()}
    if len(classes) < 4:
        return None
    train = rows.where("part <> 0").coalesce(8)
    fitted = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False).fit(train)
    weights = fitted.coefficients.toArray()
    margins = (fitted.transform(rows.where("part = 0"))
               .select("label", F.array(vector_to_array("rawPrediction")[1]).alias("m"))
               .select("label", array_to_vector("m").alias("features")))
    scale = LogisticRegression(maxIter=40, regParam=1e-3, standardization=False).fit(margins.coalesce(1))
    return QualityModel(weights, float(fitted.intercept), float(scale.coefficients[0]), float(scale.intercept))


_COLUMNS = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, quality double, kept boolean")


def quality_rules(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text",
                  min_quality: float = 0.5) -> DataFrame:
    """Statistics, quality score and verdict for each row.

    A null text has no words and fails.  Without a model the score is null and
    the statistics alone decide.
    """
    def judge(batches):
        for batch, texts in text_chunks(batches):
            rows = [_judge(t, model, min_quality) for t in texts]
            table = pa.RecordBatch.from_pylist(
                [{"n_words": s.n_words, "word_chars": s.word_chars, "n_symbols": s.n_symbols,
                  "n_dup_lines": s.n_dup_lines, "n_repeat_words": s.n_repeat_words, "base_failed": s.failed,
                  "quality": p, "kept": kept} for s, p, kept in rows], schema=_RESULT)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *table.columns], names=["doc_id", *table.schema.names])

    return id_and_text(docs, id_col, text_col).mapInArrow(judge, _COLUMNS)


_RESULT = pa.schema([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [("base_failed", pa.bool_()), ("quality", pa.float64()), ("kept", pa.bool_())])


def _judge(text: str | None, model: QualityModel | None, min_quality: float) -> tuple[TextStats, float | None, bool]:
    stats, vector = describe(text)
    score = model.probability(vector) if model else None
    return stats, score, not stats.failed and (score is None or score >= min_quality)


def keep_good(docs: DataFrame, model: QualityModel | None, text_col: str = "text", min_quality: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    def keep(batches):
        for batch, texts in text_chunks(batches, text_col):
            yield batch.filter(pa.array([_judge(t, model, min_quality)[2] for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
