"""Token counts and the codec against the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from linkpulse.llm import bpe_codec, token_counts
from linkpulse.llm.queries import byte_bpe

TEXTS = ["Hello  world, it's 2024!\n\n  x ", "<|endoftext|>a <|endoftext|><|endoftext|> b", "aaaaaaaaaaaaaaaa", "Größe naïve 漢字かな ٣٤ 🙂🙂",
         "՘֋ x", "\x1c\x85 y"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _rows(odd_rows):
    return odd_rows + list(enumerate(TEXTS, 100))


def test_counts_match_the_library(make_docs, odd_rows, library):
    rows = _rows(odd_rows)
    got = token_counts.count_tokens(make_docs(rows), byte_bpe()).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert sorted(map(str, [tuple(r)[:3] for r in got])) == sorted(map(str, expected))
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in got)


def test_ids_match_the_library_and_decode_to_the_text(make_docs, odd_rows, library):
    rows = _rows(odd_rows)
    docs = make_docs(rows)
    coded = bpe_codec.decode(bpe_codec.encode(docs, byte_bpe()), byte_bpe())
    assert coded.columns == [*docs.columns, "token_ids", "decoded"]
    for r in coded.collect():
        assert r["token_ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


def test_broken_utf8_decodes_to_replacement_characters(spark):
    first_byte = byte_bpe().byte_ids[0xC3]
    row = bpe_codec.decode(spark.createDataFrame([([first_byte],), (None,)], "token_ids array<int>"), byte_bpe()).collect()
    assert [r["decoded"] for r in row] == ["�", ""]


def test_empty_table(make_docs):
    assert token_counts.count_tokens(make_docs([]), byte_bpe()).count() == 0
    assert bpe_codec.encode(make_docs([]), byte_bpe()).count() == 0
