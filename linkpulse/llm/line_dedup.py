"""Removal of lines that other documents hold already.

Only hashes of the lines are grouped, to find the first and last document that
holds each line.  Counts are combined before the shuffle, so a line in a large
part of the corpus costs a task no more than others.  Lines that several
documents hold become a sparse bitmap of dropped lines per document; texts are
joined with it only when the lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import NO_ID, id_and_text, row_key

MIN_CHARS = 10
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Non-ASCII letters that have a lower case; a line without them can be lower-cased as a whole.
_OTHER_UPPER = r"[[\p{IsUppercase}\p{Lt}]&&[^\x00-\x7F]]"


def _fold(line: Column) -> Column:
    """The line with A to Z in lower case and all other characters as they are."""
    plain = (F.char_length(line) == F.octet_length(line)) | ~F.rlike(line, F.lit(_OTHER_UPPER))
    return F.when(plain, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = MIN_CHARS) -> DataFrame:
    """``row, dropped`` for each document that loses lines.

    ``row`` identifies the document's row; ``dropped`` maps the number of a
    block of 64 lines to the bits of its dropped lines.  A line is dropped if a
    document with a smaller id holds the same line, ignoring ASCII case and
    outer white space.  Shorter lines are never dropped.  Documents without an
    id rank last and count as one document.
    """
    docs = id_and_text(docs, id_col, text_col)
    lines = (docs.select(row_key().alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"),
                         F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
             .select("row", "doc", "pos", F.btrim("line", F.lit(_SPACE)).alias("line"))
             .where(F.char_length("line") >= min_chars).withColumn("line", _fold(F.col("line")))
             .select(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"), "doc", "pos", "row"))
    first = (lines.groupBy("h", "g").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
             .where("first < last").drop("last"))
    bit = F.expr("shiftleft(1L, pos % 64)")
    return (lines.join(first, ["h", "g"]).where("doc > first")
            .groupBy("row", F.expr("pos div 64").alias("block")).agg(F.bit_or(bit).alias("bits"))
            .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped")))


def drop_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               min_chars: int = MIN_CHARS, count_cols: tuple[str, str] = ("n_lines", "n_dropped")) -> DataFrame:
    """``docs`` with ``text_col`` reduced to its kept lines, and two counts.

    ``count_cols`` name the number of lines before dropping and of those dropped;
    they replace columns of these names.  A null text stays null and counts as
    one line.
    """
    marks = dropped_lines(docs, id_col, text_col, min_chars)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                        docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    keyed = keyed.select("doc", row_key().alias("row"))
    text = F.col("doc").getField(text_col)
    kept = F.expr("filter(lines, (line, i) -> coalesce(shiftright(dropped[i div 64], i % 64) & 1, 0) = 0)")
    cut = (keyed.join(marks.hint("shuffle_hash"), "row", "left")
           .select("doc", "dropped", _lines(text).alias("lines"))
           .select("doc", F.size("lines").cast("long").alias("n_lines"),
                   F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(kept).alias("kept")))
    columns = [F.when(text.isNotNull(), F.array_join("kept", "\n")).alias(c) if c == text_col
               else F.col("doc").getField(c).alias(c) for c in docs.columns if c not in count_cols]
    n_lines, n_dropped = count_cols
    return cut.select(*columns, F.col("n_lines").alias(n_lines), (F.col("n_lines") - F.size("kept")).alias(n_dropped))
