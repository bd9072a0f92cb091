"""Grouping of words that differ by one edit, each with its most common form.

The vocabulary is a finite-state acceptor.  Composed with a transducer that makes
one edit, and with the acceptor again, it accepts exactly the pairs of words that
are one edit apart.  An edit leaves the first or the last half of a word alone, so
the composition is done for one initial state at a time: the state that the
acceptor, or the acceptor of the reversed words, reaches after that half.
"""

from __future__ import annotations

import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import id_and_text, store, text_chunks

LETTERS = "[A-Za-zÀ-ÿ]"
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``word, n``: runs of letters with A to Z in lower case, and how often they occur in all texts."""
    run = re.compile(f"{LETTERS}+")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches):
            found: Counter = Counter()
            for text in texts:
                found.update(run.findall((text or "").translate(_LOWER)))
            rows = [(w, n) for w, n in found.items() if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int64())],
                                             names=["word", "n"])

    texts = id_and_text(docs, id_col, text_col).select("text")
    return (texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


class Acceptor:
    """The smallest deterministic acceptor of some words: states with equal endings are one state."""

    def __init__(self, words: Iterable[str]):
        self.states: list[tuple[bool, dict[str, int]]] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]  # open states along the last word
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                key = (final, tuple(arcs.items()))
                if key not in known:
                    known[key] = len(self.states)
                    self.states.append((final, arcs))
                path[-1][1][last[len(path) - 1]] = known[key]

        for word in sorted(words):
            shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            close(shared)
            path += [[False, {}] for _ in range(len(word) - shared)]
            path[-1][0] = True
            last = word
        close(0)
        self.start = len(self.states)
        self.states.append((path[0][0], path[0][1]))

    def pairs_one_edit_apart(self) -> set[tuple[str, str]]:
        """Accepted pairs of the composition; the second word is the longer one, or the greater of two equally long."""
        states, common, found = self.states, {}, set()

        def shared(p: int, q: int) -> list[str]:
            """Endings that both states accept."""
            if p == q:
                p, q = p, -1
            elif p > q:
                p, q = q, p
            if (p, q) not in common:
                (final, arcs), (other_final, other) = states[p], states[p if q < 0 else q]
                ends = [""] if final and other_final else []
                for letter, to in arcs.items():
                    if letter in other:
                        ends += [letter + e for e in shared(to, other[letter])]
                common[p, q] = ends
            return common[p, q]

        open_ = [(self.start, "")]
        while open_:
            state, before = open_.pop()
            arcs = sorted(states[state][1].items())
            for i, (letter, to) in enumerate(arcs):
                open_.append((to, before + letter))
                found.update((before + e, before + letter + e) for e in shared(state, to))
                for other, there in arcs[i + 1:]:
                    found.update((before + letter + e, before + other + e) for e in shared(to, there))
        return found


def near_words(words: DataFrame, min_length: int = 7) -> DataFrame:
    """``word, n_near, best``: for each word the number of words one edit away, and the most common of them.

    ``best`` holds ``less`` (its count, negated) and ``word``; of equally common
    words it is the smallest in code-point order.  A word has at most one row
    for each half of its letters.
    """
    length = F.char_length("word")
    halves = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))  # the shorter word of a pair has this size
              .where(F.col("size") >= min_length)
              .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("back"))
              .withColumn("key", F.expr("if(back, reverse(substr(word, -(size - size div 2))), left(word, size div 2))"))
              .select("size", "back", "key", "word", "n"))
    grouped = halves.repartition("size", "back", "key").sortWithinPartitions("size", "back", "key")

    def composed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 1_000_000))  # as deep as the longest word
        rows: list[tuple] = []
        for key, group in _groups(batches):
            if len(group) > 1:
                rows += _near_in_group(*key, group)
            if len(rows) > 50_000:
                yield _near_batch(rows)
                rows = []
        yield _near_batch(rows)

    return grouped.mapInArrow(composed, "word string, n_near long, best struct<less:bigint,word:string>")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, int]]]:
    """The words of each initial state, from rows sorted by it."""
    last, group = None, {}
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("size", "back", "key", "word", "n")]
        for size, back, key, word, n in zip(*columns):
            if (size, back, key) != last:
                if group:
                    yield last, group
                last, group = (size, back, key), {}
            group[word] = n
    if group:
        yield last, group


def _near_in_group(size: int, back: bool, key: str, group: dict[str, int]) -> Iterator[tuple]:
    step, skip = (-1 if back else 1), len(key)
    near = defaultdict(list)
    for a, b in Acceptor(word[::step][skip:] for word in group).pairs_one_edit_apart():
        a, b = (key + a)[::step], (key + b)[::step]
        # Two longer words meet under their own size, and words with the same first half under that half.
        if len(a) == size and not (back and a[: size // 2] == b[: size // 2]):
            near[a].append((-group[b], b))
            near[b].append((-group[a], a))
    return ((word, len(others), *min(others)) for word, others in near.items())


def _near_batch(rows: list[tuple]) -> pa.RecordBatch:
    word, n_near, less, best = zip(*rows) if rows else ((),) * 4
    both = pa.StructArray.from_arrays([pa.array(less, pa.int64()), pa.array(best, pa.string())], names=["less", "word"])
    return pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(n_near, pa.int64()), both], names=["word", "n_near", "best"])


def spelling_forms(words: DataFrame, times: int = 10, min_length: int = 7) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words`` (``word, n``; words are distinct).

    ``form`` is the most common word one edit away if it occurs at least
    ``times`` as often, else null.  ``root`` is where following the forms ends.
    Words shorter than ``min_length`` and nulls are left out.
    """
    words = store(words.where(F.char_length("word") >= min_length).select("word", F.col("n").cast("long").alias("n")))
    nothing = F.lit(None).cast("struct<less:bigint,word:string>")
    rows = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), nothing.alias("best")).unionByName(
        near_words(words, min_length).select("word", F.lit(0).cast("long").alias("n"), "n_near", "best"))
    judged = rows.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    judged = store(judged.select("word", "n", "n_near", F.when(common, F.col("best.word")).alias("form"),
                                 F.when(common, -F.col("best.less")).alias("form_n")))
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(judged: DataFrame) -> DataFrame:
    """``word, root`` for words with a form.

    Each round doubles the steps that a row has taken.  Counts rise with every
    step, so a few rounds reach the end.
    """
    links = judged.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = store(links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if links.where("moved").isEmpty():
            return links.drop("moved")
        links = links.drop("moved")
