"""Personal data, licenses and benchmark leaks.  All personal data here is made up for the tests."""

import random
import re

import pytest

from linkpulse.llm import decontamination, licenses, personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = ["é a@b.c_d@e.f-g.h @x.y me@host you@@no.where", "1.2.3.4.5.6.7.8 300.1.1.1 001.2.3.4", "call +1 (555) 010-2030 +12 +1(((((",
         "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 4111 1111 1111 1111 2", "IBAN DE89 3704 0044 0532 0130 00 or DE89 3704 0044 0532 0130 01",
         "my ssn is 219-09-9999 but part 219-09-9999 is not"]


def test_spans_match_plain_patterns(make_docs, odd_rows):
    rows = list(enumerate(TEXTS, 50)) + odd_rows
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal_data.find_personal_data(make_docs(rows)).collect()}
    assert set(got) == {i for i, _ in rows}
    for i, text in enumerate(TEXTS, 50):
        for kind, pattern in PLAIN.items():
            found = [m for m in re.finditer(pattern, text)]
            if kind == "ip":
                found = [m for m in found if all(int(x) <= 255 for x in m[0].split("."))]
            if kind == "phone":
                found = [m for m in found if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [s for s in got[i] if s[0] == kind] == [(kind, m.start(), m.end()) for m in found]
    assert [s for s in got[53] if s[0] == "card"] == [("card", 5, 24)]
    assert [s for s in got[54] if s[0] == "iban"] == [("iban", 5, 32)]
    assert [s for s in got[55] if s[0] == "ssn"] == [("ssn", 10, 21)]


def test_long_runs_do_not_stall(make_docs):
    rows = [(1, "a" * 200_000), (2, "x@" + "a." * 50_000 + "b"), (3, "1 " * 100_000), (4, "+1" + "(" * 100_000)]
    assert personal_data.find_personal_data(make_docs(rows)).count() == 4


def test_many_finds_in_one_text(make_docs):
    text = " ".join(f"a{i}@b.example" for i in range(100_000))
    spans = personal_data.find_personal_data(make_docs([(1, text)])).first()["spans"]
    assert [(s["start"], s["end"]) for s in spans] == [m.span() for m in re.finditer(r"\S+", text)]


def test_license_phrases_and_labels(make_docs, odd_rows):
    rows = [(50, "Released under the MIT License. The mit-license, again."), (51, "SPDX-License-Identifier: GPL-3.0-or-later"),
            (52, "Licensed under the Apache License, Version 2.0."), (53, "GNU General Public License, version 3"), (54, "a license to sing")]
    got = {r["doc_id"]: r for r in licenses.find_licenses(make_docs(rows + odd_rows)).collect()}
    labels = {i: sorted({f["label"] for f in got[i]["finds"] if not f["phrase"]}) for i in range(50, 55)}
    assert labels == {50: ["mit"], 51: ["gpl-3.0"], 52: ["apache-2.0"], 53: ["gpl-3.0"], 54: []}
    assert [(f["label"], f["start"]) for f in got[50]["finds"] if f["phrase"]] == [("mit", 3), ("mit", 6)]
    assert got[2]["n_words"] == 0 and got[2]["finds"] == []


def test_license_texts_and_clear_names(make_docs):
    grant = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    wanted = {
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        f"{grant}, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        f"{grant}.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"": "0bsd",
        "to use, copy, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:\n\nThe above copyright notice shall be included": "mit",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Released under GPLv3": "gpl-3.0", "released under the GPL, version 2": "gpl-2.0", "dual MIT/GPL-2.0": "gpl-2.0,mit",
        "released into the public domain": "public-domain", "See the Unlicense": "unlicense", "It is under the AGPL": "agpl",
        "BSD-3-Clause": "bsd-3-clause", "photo: CC BY-SA 4.0": "cc-by-sa", "licensed under the GPL": "gpl",
        "ein Auto mit GPL": "", "Apache 2.0 serves pages": "", "a public domain name": "", "not in the public domain": "",
        "clause 3 was granted": "", "a 3 clause contract": "",
    }
    found = licenses.find_licenses(make_docs(list(enumerate(wanted)))).collect()
    got = {r["doc_id"]: ",".join(sorted({f["label"] for f in r["finds"]})) for r in found}
    assert {text: got[i] for i, text in enumerate(wanted)} == wanted


def test_rules_are_many_and_valid():
    patterns = [re.compile(pattern) for _, _, pattern, _, _ in licenses.rules()]
    assert len(patterns) > 200 and all(p.pattern.count("@") == 1 for p in patterns)


def test_leaks_are_found_in_edited_form(spark, make_docs, odd_rows):
    item = "what is the boiling point of water at the top of a very high mountain in winter"
    edited = item.replace("boiling", "freezing").replace("very ", "").replace("winter", "summer")
    filler = " ".join(f"filler{i}" for i in range(300))
    items = spark.createDataFrame([(7, item), (8, None), (9, "two words"), (None, "no id at all here")], "item_id long, text string")
    docs = make_docs([(50, f"{filler} {item.upper()}! {filler}"), (51, f"{edited}, {filler}"), (52, filler), (53, "the top of a hill"), *odd_rows])
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, items).collect()}
    assert set(got) == {(50, 7), (51, 7)} and got[50, 7] == 1 and 0.6 <= got[51, 7] < 1
    clean = decontamination.drop_leaks(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_evenly_edited_copies_are_found(spark, make_docs):
    words = [f"word{i}" for i in range(40)]
    edited = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(words))
    items = spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    found = decontamination.find_leaks(make_docs([(50, f"before {edited} after"), (51, " ".join(words)), (52, "other")]), items)
    assert {(r["doc_id"], r["score"]) for r in found.collect()} == {(50, 0.7125), (51, 1.0)}


@pytest.mark.parametrize("common", [0, decontamination.COMMON])
@pytest.mark.parametrize("min_score", [0.4, 0.6, 0.8])
def test_leaks_match_full_alignments(monkeypatch, common, min_score):
    monkeypatch.setattr(decontamination, "COMMON", common)
    rng = random.Random(3)
    vocabulary = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(2000)]
    items = [rng.choices(vocabulary, k=n) for n in [1, 2, 3, 4, 5, 6, 8, 10, 11, 15, 20, 30, 40, 59] * 2]
    texts = ["", None]
    for item in items * 6:
        copy, rate = [], rng.choice([0.1, 0.2, 0.3, 0.5])
        for word in item:
            edit = rng.choice(["change", "add", "drop"]) if rng.random() < rate else ""
            copy += {"change": ["new"], "add": [word, "new"], "drop": []}.get(edit, [word])
        texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 60)) + copy + rng.choices(vocabulary, k=rng.randint(0, 60))))
    benchmark = decontamination.Benchmark([(i, " ".join(item)) for i, item in enumerate(items)], min_score)
    got = {(t, i): score for t, i, score, _ in benchmark.matches(texts, benchmark.lookups())}
    whole = decontamination.lower_words(texts)
    wanted = {}
    for t in range(len(texts)):
        for i, own in enumerate(benchmark.words):
            score = decontamination.align(own, whole.hash[whole.first[t]: whole.first[t + 1]])[0] / len(own)
            if len(own) >= 3 and score >= min_score:
                wanted[t, i] = score
    assert got == wanted and len(wanted) > 50


def test_short_items_are_found_on_request(make_docs, spark):
    items = spark.createDataFrame([(1, "zebra"), (2, "two words"), (3, "three short words"), (4, "!")], "item_id long, text string")
    docs = make_docs([(10, "a zebra and two words"), (11, "these three short words"), (12, None)])

    def found(**options):
        return sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items, min_score=1.0, **options).collect())

    assert found() == [(11, 3)]
    assert found(least_words=1) == [(10, 1), (10, 2), (11, 3)]
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, items, min_score=1.0, least_words=1).collect()} == {12}
