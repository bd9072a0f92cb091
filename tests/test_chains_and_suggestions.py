"""Following chains of links, and guessing the link that a missing code was meant for."""

from __future__ import annotations

from itertools import product

import pytest

from linkpulse.operators.chains import resolve_chains
from linkpulse.operators.suggestions import suggest_links

from .compare import diff, rows_of, spark_rows

BASE = "http://s.example/"


def _walk(links):
    """Each link followed step by step."""
    urls, by_code = {i: u for i, _, u in links}, {c: i for i, c, _ in sorted(links, reverse=True)}
    for i, code, url in links:
        seen, at = [i], i
        while (urls[at] or "").startswith(BASE) and (to := by_code.get(urls[at][len(BASE):])) is not None:
            if to in seen:
                yield i, code, None, None, to == i
                break
            seen.append(to)
            at = to
        else:
            yield i, code, urls[at], len(seen) - 1, False


def test_chains_of_any_shape(spark):
    def chain(name, n, last):
        return [(f"{name}{k}", f"{BASE}{name}{k + 1}") for k in range(n - 1)] + [(f"{name}{n - 1}", last)]

    rows = [*chain("long", 300, "https://end.example/"), *chain("ring", 37, f"{BASE}ring0"), *chain("tail", 90, f"{BASE}ring5"),
            ("self", f"{BASE}self"), ("near", f"{BASE}LONG0"), ("open", f"{BASE}nowhere"), ("bare", BASE), ("null", None),
            *((f"fan{k}", f"{BASE}long7") for k in range(50))]
    links = [(10 * k, code, url) for k, (code, url) in enumerate(rows)]
    got = spark_rows(resolve_chains(spark.createDataFrame(links, "id long, short_code string, original_url string"), BASE))
    want = rows_of(_walk(links))
    assert got == want, diff(got, want)


def test_registry_without_chains(spark):
    columns = "id long, short_code string, original_url string"
    assert resolve_chains(spark.createDataFrame([], columns), BASE).count() == 0
    assert spark_rows(resolve_chains(spark.createDataFrame([(1, "a", "u")], columns), BASE)) == [(1, "a", "u", 0, False)]


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long))) if len(long) == len(short) + 1 else False


@pytest.mark.parametrize("letters", ["aAb", "aé😀"])
def test_suggestions_equal_all_pairs(spark, letters):
    codes = ["".join(c) for n in range(4) for c in product(letters, repeat=n)]
    known, asked = codes[::3], [*codes, codes[1], codes[1], "a" * 5000]
    urls = spark.createDataFrame([(k, c, "u") for k, c in enumerate(known)], "id long, short_code string, original_url string")
    requests = spark.createDataFrame([(k, c, 0.0) for k, c in enumerate(asked)], "seq long, short_code string, timestamp double")
    lower = {c: "".join(x.lower() if x.isascii() else x for x in c) for c in codes}
    want = rows_of((m, k, c, "u", lower[m] == lower[c], asked.count(m)) for m in codes if m not in known
                   for k, c in enumerate(known) if lower[m] == lower[c] or _one_edit(m, c))
    got = spark_rows(suggest_links(requests, urls))
    assert got == want, diff(got, want)
