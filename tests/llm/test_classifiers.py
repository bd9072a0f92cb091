"""Language and quality models: held-out accuracy on the test tables, defined results for odd rows."""

import os
import re

import pytest
from pyspark.sql import functions as F

from linkpulse.llm import language_id, quality
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_languages_of_held_out_texts(tables, make_docs, odd_rows):
    docs = tables[0]
    held_out = F.col("doc_id") % 3 == 0
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.predict_languages(docs.where(held_out), model).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()
    odd = language_id.predict_languages(make_docs(odd_rows + [(9, "12 34 !?")]), model).collect()
    assert len(odd) == len(odd_rows) + 1
    for r in odd:
        assert 0 <= r["score"] <= 1
        if r["doc_id"] in (2, 3, 4, 9):
            assert r["lang_pred"] == "und" and r["rejected"]
        elif r["doc_id"]:
            assert r["lang_pred"] in model.langs


def test_no_labelled_language(make_docs):
    docs = make_docs([(1, "text")])
    model = language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert model is None
    assert language_id.predict_languages(docs, model).first()["lang_pred"] == "und"


def test_quality_of_held_out_labels(tables):
    docs, labels = tables
    held_out = F.col("doc_id") % 3 == 0
    model = quality.fit_quality(docs, labels.where(~held_out))
    judged = quality.quality_rules(docs, model).join(labels.where(held_out), "doc_id").where("NOT base_failed")
    right = judged.where(F.col("kept") == (labels["quality"] == 1))
    assert right.count() >= 0.95 * judged.count()


def test_statistics_match_a_plain_count(make_docs, odd_rows):
    rows = odd_rows + [(20, "a b c a b c d"), (21, "x\ny\nx\n\n\nx \n#$ *"), (22, "w " * 60), (23, " ".join(map(str, range(60))))]
    for r in quality.quality_rules(make_docs(rows), None).where("doc_id IN (2, 3, 4, 6, 20, 21, 22, 23)").collect():
        text = dict(rows)[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {w for w in set(windows) if windows.count(w) > 1}
        covered = {k + i for k, w in enumerate(windows) if w in twice for i in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert tuple(r)[1:6] == expected
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert r["kept"] != r["base_failed"] and r["quality"] is None


def test_kept_rows_have_all_columns(make_docs):
    docs = make_docs([(1, " ".join(map(str, range(60)))), (2, "short"), (None, None)])
    kept = quality.keep_good(docs, None)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_labels_of_one_class_give_no_model(spark, make_docs):
    labels = spark.createDataFrame([(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    assert quality.fit_quality(make_docs([(1, "a"), (2, "b")]), labels) is None
