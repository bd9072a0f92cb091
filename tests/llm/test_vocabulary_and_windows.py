"""Filter audit, repeated word windows and spelling forms against brute force."""

import random
import re
from collections import Counter
from itertools import permutations

from linkpulse.llm import filter_audit, repeated_windows, spelling

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(rng):
    """Made-up texts that share passages, copies, symbols and capitals."""
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(3, 40))) for _ in range(12)]
    texts = [" ".join(rng.choice(passages) if rng.random() < 0.7 else rng.choice(["Big", "x$", "Q", "é\u0085"]) for _ in range(rng.randint(0, 15)))
             for _ in range(60)]
    return texts + texts[:9] + [" ".join(f"w{i}" for i in range(250)), "a " * 300, None, "", " \n"]


def _without_windows(rows, length):
    seen = set()
    for i, text in rows:
        words = WORDS.findall(text or "")
        keep = [True] * len(words)
        for a in range(len(words) - length + 1):
            window = tuple(words[a: a + length])
            if window in seen:
                keep[a: a + length] = [False] * length
            seen.add(window)
        yield i, len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)


def test_windows_match_all_positions(make_docs):
    rows = list(enumerate(_texts(random.Random(3))))
    for length in (20, 5, 1):
        got = repeated_windows.drop_repeated_windows(make_docs(rows), length=length).collect()
        assert sorted(map(tuple, got)) == list(_without_windows(rows, length))


def test_windows_of_odd_rows(make_docs, odd_rows):
    got = repeated_windows.drop_repeated_windows(make_docs(odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {r["doc_id"]: r["n_words"] for r in got if r["doc_id"] in (2, 3, 4, 5)} == {2: 0, 3: 0, 4: 0, 5: 1}
    long_text = next(r for r in got if r["doc_id"] == 6)
    words = WORDS.findall(odd_rows[-2][1])
    assert long_text["kept"] == " ".join(words[: len(long_text["kept"].split())])  # what repeats is the end
    same = " ".join(f"w{i}" for i in range(30))
    got = repeated_windows.drop_repeated_windows(make_docs([(1, same), (1, same), (None, same)])).collect()
    assert sorted((r["doc_id"] is None, r["n_removed"]) for r in got) == [(False, 0), (False, 0), (True, 30)]


def test_audit_matches_a_count_of_every_order(spark):
    rng = random.Random(4)
    texts = _texts(rng)
    rows = [(i, t, rng.choice(["web", "books", None])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(rows), 2)] + [(0, 1, 1), (None, 1, 1), (9999, 1, 1)]
    docs, failing = filter_audit.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = filter_audit.audit(docs, failing, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()

    first, fails = {}, {}
    for i, text, _ in rows:
        text = text or ""
        words = WORDS.findall(text)
        checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text), "E": text in first}
        first.setdefault(text, i)
        fails[i] = {name for name, bad in checks.items() if bad}
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, removals = {}, Counter()
    for part in ("web", "books", ""):
        ids = [i for i, _, source in rows if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                left = [i for i in ids if not fails[i] & set(order[: step - 1])]
                gone = [i for i in left if letter in fails[i]]
                failed = [i for i in ids if letter in fails[i]]
                removals[part, letter] += len(gone)
                want[part, order, step] = [len(left) - len(gone), len(gone), len(failed) - len(gone), sum(fails[i] == {letter} for i in ids),
                                           len(good & set(gone)), len(toxic & set(gone))]
    values = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert {(r["part"], r["filter_order"], r["step"]): [r[v] for v in values] for r in got} == {
        key: [*v, removals[key[0], key[1][key[2] - 1]]] for key, v in want.items()}


def test_audit_of_missing_and_repeated_ids(make_docs, odd_rows, spark):
    docs, failing = filter_audit.judge(make_docs(odd_rows), part_col="lang")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(docs, failing, labels).where("filter_order = 'EDCBA'").orderBy("step").collect()
    assert len(got) == 5 and all(r["kept"] + r["removed"] <= len(odd_rows) for r in got)
    assert got[0]["removed"] == 2  # an empty text and one without text and id repeat document 2


def _apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_forms_match_all_pairs(spark):
    rng = random.Random(6)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))): int(10 ** rng.uniform(0, 5)) for _ in range(500)}
    words |= {"a" * k: 10 ** (k // 4) for k in range(7, 24)} | {"x" * 3000: 2, "x" * 3001: 50}
    words = {w: n for w, n in words.items() if len(w) >= 7}
    got = {r["word"]: r for r in spelling.spelling_forms(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    near = {w: [v for v in words if abs(len(v) - len(w)) < 2 and _apart(v, w)] for w in words}
    form = {w: best for w, others in near.items() if others and words[best := min(others, key=lambda v: (-words[v], v))] >= 10 * words[w]}
    assert set(got) == set(words) and len(form) > 20
    for w, r in got.items():
        root = w
        while root in form:
            root = form[root]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (form.get(w), root, words[w], len(near[w]), words.get(form.get(w)))


def test_acceptor_shares_equal_endings():
    words = ["walked", "talked", "walking", "talking", "walk", "talk"]
    whole = spelling.Acceptor(words)
    assert len(whole.states) == 9  # the start, one after each letter of walk, and four for the endings
    assert whole.pairs_one_edit_apart() == {("talk", "walk"), ("talked", "walked"), ("talking", "walking")}


def test_words_are_counted_over_all_texts(make_docs, odd_rows):
    docs = make_docs([(1, "Letters, LETTERS; léttersÉ"), (2, "letters7letters short"), (3, None), *odd_rows])
    got = {r["word"]: r["n"] for r in spelling.count_words(docs, min_length=7).collect()}
    assert got["letters"] == 4 and "short" not in got and "lettersé" not in got


def test_empty_tables(make_docs, spark):
    assert repeated_windows.drop_repeated_windows(make_docs([])).count() == 0
    docs, failing = filter_audit.judge(make_docs([]), part_col="lang")
    assert filter_audit.audit(docs, failing, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert spelling.spelling_forms(spelling.count_words(make_docs([]))).count() == 0
