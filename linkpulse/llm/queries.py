"""The operators applied to a folder of tables, one function per query."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import (bpe_codec, decontamination, filter_audit, language_id, licenses, line_dedup, near_dedup,
                           personal_data, quality, repeated_windows, token_counts)
from linkpulse.llm import repeated_passages as passages
from linkpulse.llm.bpe import ByteBPE
from linkpulse.llm.common import read_documents


def byte_bpe() -> ByteBPE:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return ByteBPE.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of training."""
    docs = read_documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded text."""
    model = byte_bpe()
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    coded = bpe_codec.decode(bpe_codec.encode(docs, model).drop("text"), model)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = read_documents(spark, tables_dir)
    model = quality.fit_quality(docs, read_documents(spark, tables_dir, "labels"))
    return quality.quality_rules(docs, model)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), byte_bpe())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels found in every document."""
    found = licenses.find_licenses(read_documents(spark, tables_dir))
    phrases = found.select("*", F.filter("finds", lambda f: f["phrase"]).alias("phrases"))

    def labels(finds: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(finds)["label"])), ",")

    return phrases.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("phrases")["start"]).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("finds").alias("labels"),
        F.coalesce(F.array_max(F.col("finds")["score"]), F.lit(0.0)).alias("score"))


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that a document before it holds."""
    cut = line_dedup.drop_lines(read_documents(spark, tables_dir).select("doc_id", "text"))
    kept = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(joined(of(*personal_data.BASE_KINDS)).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment score."""
    return decontamination.find_leaks(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, by pairs of words."""
    found = near_dedup.find_groups(read_documents(spark, tables_dir), shingle_words=2)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the strings of 200 bytes that also start elsewhere."""
    cut = passages.drop_repeats(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order they could run."""
    docs, failing = filter_audit.judge(read_documents(spark, tables_dir))
    found = filter_audit.audit(docs, failing, read_documents(spark, tables_dir, "labels"))
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def repeated_word_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of 20 words that also start earlier."""
    cut = repeated_windows.drop_repeated_windows(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
