"""Prepare the documents of a folder of tables for language-model training.

Each stage takes the documents that the stage before it kept and returns them
with the same columns; the last one adds the token ids.  ``run`` stores the
result of every stage in a folder of its own, so a stage never repeats the work
of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import bpe_codec, decontamination, line_dedup, near_dedup, quality
from linkpulse.llm.common import read_documents
from linkpulse.llm.queries import byte_bpe
from linkpulse.session import new_run_dir


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that fail the text statistics or the learned quality score."""
    return quality.keep_good(docs, quality.fit_quality(docs, read_documents(spark, tables_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that a document with a smaller id holds already, and count the characters anew.

    A document that loses every line goes: it holds nothing of its own.
    """
    lines, dropped = _unused(docs, "n_lines"), _unused(docs, "n_dropped")
    cut = line_dedup.drop_lines(docs, count_cols=(lines, dropped)).where(F.col(dropped) < F.col(lines)).select(docs.columns)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.char_length("text").cast(kind))
    return cut


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.keep_one(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold an item of the benchmark, also an edited one."""
    return decontamination.drop_leaks(docs, read_documents(spark, tables_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add ``token_ids``, and in ``exact`` whether they decode to the text they came from."""
    model, decoded = byte_bpe(), _unused(docs, "decoded")
    coded = bpe_codec.decode(bpe_codec.encode(docs, model), model, text_col=decoded)
    return coded.withColumn("exact", F.col(decoded) == F.coalesce("text", F.lit(""))).drop(decoded)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs, folder = read_documents(spark, tables_dir), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
