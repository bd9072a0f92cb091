"""The corpus pipeline over small tables made up for the tests."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars int, n_lines string, n_dropped int, decoded string"
WORDS = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]


@pytest.fixture
def run(spark, tmp_path):
    def run(rows, labels, items):
        tables = {"documents": (rows, COLUMNS), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (items, "item_id long, text string")}
        for name, (values, columns) in tables.items():
            spark.createDataFrame(values, columns).write.parquet(f"{tmp_path}/{name}.parquet")
        return corpus_pipeline.run(spark, str(tmp_path))

    return run


def test_each_stage_takes_effect(run):
    rng = random.Random(8)
    good = [" ".join(rng.sample(WORDS, 200)) for _ in range(40)]
    junk = ["$$$ buy buy ### now " * 30 for _ in range(20)]
    shared, item = "a line that two documents share", " ".join(rng.sample(WORDS, 40))
    texts = good + junk + [f"{good[0]} end", f"{shared}\n{good[1][:900]}", f"{good[2][::-1]}\n{shared}", f"{good[3][:700]} {item}", None, ""]
    rows = [(i, t, len(t or ""), "own", 7, "mine") for i, t in enumerate(texts)]
    labels = [(i, int(i < 40), int(i >= 40)) for i in range(60)]
    got = {r["doc_id"]: r for r in run(rows, labels, [(1, item)]).collect()}
    assert set(range(40)) <= set(got) and not set(range(40, 61)) & set(got)  # 60 is a near copy of the first
    assert 63 not in got and not {64, 65} & set(got)
    assert shared not in (got[62]["text"] if 62 in got else "")
    for r in got.values():
        assert (r["n_chars"], r["n_lines"], r["n_dropped"], r["decoded"], r["exact"]) == (len(r["text"]), "own", 7, "mine", True)


def test_empty_tables(run):
    assert run([], [], []).count() == 0
