"""Small document tables made up for the tests."""

import pytest

SCHEMA = "doc_id long, text string, lang string, row string, n_tokens long, core long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with extra columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "x", 1, 2) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, repeated and very long texts; null and repeated ids."""
    long_text = "\n".join(f"line {i % 700} of a very long text, written for this test" for i in range(4000))
    return [(1, "The same text."), (1, "The same text."), (1, "Another text under the same id."), (2, None), (3, ""),
            (4, "  \n\t\n"), (None, "No id here."), (None, None), (5, "a" * 50_000), (6, long_text), (7, "é" * 300 + "\u0085힣 x")]
