"""Reading document tables and streaming their texts through Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.session import checkpoint_dir
from linkpulse.sources.tables import table_path

#: Bytes of text that a task holds at once; a longer text forms a chunk of its own.
CHUNK_BYTES = 4_000_000
#: Order value of a missing document id: after every real one.
NO_ID = 2**63 - 1
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator works on, under fixed names."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))


def row_key() -> Column:
    """128 bits that identify a (doc_id, text) row.

    Rows that repeat an id with another text stay apart; whole repeats share
    the key and get the same result.
    """
    return F.struct(F.xxhash64("doc_id", "text").alias("a"), F.xxhash64(F.lit(7), "text", "doc_id").alias("b"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, where it outlives lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` and free the shuffle files it was made from."""
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        return cut_lineage(df.select("*"))  # a query takes the setting on when it is made
    finally:
        conf.set(_DROP_SHUFFLES, before)


def text_chunks(batches: Iterator[pa.RecordBatch], text_col: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of the batches with their texts, of at most ``chunk_bytes`` each or a single text."""
    for batch in batches:
        texts, start, held = batch.column(text_col), 0, 0
        for i, n in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
            if held and held + n > chunk_bytes:
                yield batch.slice(start, i - start), texts.slice(start, i - start).to_pylist()
                start, held = i, 0
            held += n
        if start < batch.num_rows:
            yield batch.slice(start), texts.slice(start).to_pylist()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()  # Spark keeps the process for later tasks
