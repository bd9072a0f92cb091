"""Line, near-duplicate and passage removal against brute force."""

import random
from collections import Counter

import numpy as np

from linkpulse.llm import line_dedup, near_dedup, repeated_passages
from linkpulse.llm.near_dedup import shingle_set

WORDS = [f"w{i}" for i in range(3000)]


def _copies():
    """Made-up texts: clean ones, exact copies, chains of edited copies and one group of many edits."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(40)]
    texts += texts[:10] * 3 + [t.upper() for t in texts[:5]]
    base = rng.choices(WORDS, k=150)
    for k in range(120):
        copy = list(base)
        for _ in range(k % 24):
            copy[rng.randrange(150)] = rng.choice(WORDS[:20])
        texts.append(" ".join(copy))
    return list(enumerate(texts, 10))


def test_groups_match_all_pairs(make_docs):
    rows = _copies() + [(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE")]
    sets = {i: shingle_set(t or "", 2) for i, t in rows}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if root[a] < root[b] and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[b], changed = root[a], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.find_groups(make_docs(rows), shingle_words=2).collect()}
    assert got == {i: (len(s), root[i]) for i, s in sets.items()}


def test_one_of_each_group_stays(make_docs, odd_rows):
    text = " ".join(WORDS[:60])
    docs = make_docs([(30, text), (31, text), (None, text), (32, text + " end"), *odd_rows])
    kept = near_dedup.keep_one(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 30 in ids and not {31, 32} & set(ids) and {2, 3, 4, 5, 6, 7} <= set(ids)


def test_one_row_stays_where_ids_repeat_or_are_missing(make_docs):
    one, two, three = (" ".join(WORDS[k: k + 60]) for k in (0, 100, 200))
    docs = make_docs([(1, one), (1, one), (1, one + " end"), (1, two), (None, three), (None, three), (None, three.upper()), (2, None), (2, None)])
    kept = [(r["doc_id"], (r["text"] or "").lower()[:9]) for r in near_dedup.keep_one(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one[:9]), (1, two[:9]), (None, three[:9]), (2, ""), (2, "")], key=str)


def test_lines_stay_only_where_they_come_first(make_docs, odd_rows):
    rows = [(10, "Shared line here\nown line number one\nshort"), (11, " shared LINE here\t\nshort\nÉcole de la ville"),
            (12, "école de la ville\nShared line here\nShared line here"), (13, None), (14, "\n\n"), (None, "shared line here\nx")]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_lines(make_docs(rows)).collect()}
    assert got == {10: (rows[0][1], 3, 0), 11: ("short\nÉcole de la ville", 3, 1), 12: ("école de la ville", 3, 2),
                   13: (None, 1, 0), 14: ("\n\n", 3, 0), None: ("x", 2, 1)}
    odd = line_dedup.drop_lines(make_docs(odd_rows))
    assert odd.count() == len(odd_rows) and odd.where("n_dropped > 0").count() == 0


def _without_repeats(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(b[k: k + length] for _, b in data for k in range(len(b) - length + 1))
    for i, b in data:
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - length + 1):
            if seen[b[k: k + length]] > 1:
                gone[k: k + length] = True
        edges = np.diff(np.concatenate([[0], gone.astype(int)]))
        yield i, len(b), int(gone.sum()), int((edges == 1).sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()


def test_repeated_passages_match_all_positions(make_docs):
    rng = random.Random(11)
    passages = ["".join(rng.choices("abcdé ", k=n)) for n in (19, 20, 21, 35, 60, 90)]
    rows = [(i, "".join(rng.choice(passages)[rng.randint(0, 9):] if rng.random() < 0.6 else "".join(rng.choices("abcdé ", k=15))
                        for _ in range(rng.randint(0, 8)))) for i in range(60)]
    rows += [(100, None), (101, "z" * 300), (102, passages[4]), (103, passages[4]), (None, passages[5])]
    got = repeated_passages.drop_repeats(make_docs(rows), length=20).collect()
    key = lambda r: str((r[0], r[1], r[2], r[3], bytes(r[4])))
    assert sorted(map(key, got)) == sorted(map(key, _without_repeats(rows, 20)))


def test_empty_tables(make_docs):
    assert near_dedup.find_groups(make_docs([])).count() == 0
    assert line_dedup.drop_lines(make_docs([])).count() == 0
    assert repeated_passages.drop_repeats(make_docs([])).count() == 0
