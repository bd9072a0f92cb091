"""What each filter of a series removes, for every order in which they could run.

One table holds the ids that fail a filter.  A semi-join and an anti-join with
each of these tables tell which filters a document fails.  Documents that fail
the same ones share their fate in every order, so the survivors of each set of
filters are counted by these groups.  Texts are read once.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import NO_ID, cut_lineage

SPACES = r"[ \t-\r]+"


def text_rules(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: A few words, B repeated words, C capitals, D symbols."""
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 2 * F.char_length(text), "D": F.rlike(text, F.lit(r"[#$%&*|]"))}


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source",
          copies: str = "E") -> tuple[DataFrame, dict[str, DataFrame]]:
    """``key, part`` of every document, and for each filter a table of the keys that fail it.

    The filters are the text rules and one for copies: a document fails it if a
    smaller id has the same text.  A null text counts as empty, a null part as an
    empty string.  The key is the id, or a hash of the text where the id is
    missing; rows with one id are judged together.
    """
    doc, text = docs[id_col].cast("long"), F.coalesce(docs[text_col].cast("string"), F.lit(""))
    read = docs.select(doc.alias("doc"), F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"), text.alias("text"))
    rules = text_rules(F.col("text"))
    judged = cut_lineage(read.select(
        F.coalesce("doc", F.xxhash64(F.lit(2), "text")).alias("key"), F.coalesce("doc", F.lit(NO_ID)).alias("doc"), "part",
        *[c.alias(name) for name, c in rules.items()], F.xxhash64("text").alias("h"), F.xxhash64(F.lit(1), "text").alias("g")))
    first = judged.groupBy("h", "g").agg(F.min_by("key", "doc").alias("key"))
    failing = {name: judged.where(F.col(name)).select("key") for name in rules}
    failing[copies] = judged.select("key").join(first.select("key"), "key", "left_anti")
    return judged.select("key", "part"), {name: cut_lineage(keys) for name, keys in failing.items()}


def audit(docs: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """One row for each part of ``docs`` (``key, part``), order of the filters and step.

    ``failing`` maps a filter's letter to the table of keys that fail it.
    ``labels`` has ``doc_id, quality, toxic``; of repeated ids any 1 counts.
    ``kept`` and ``removed`` count documents after and in the step, ``redundant``
    those that fail its filter but went earlier, ``unique_fails`` those that no
    other filter removes.  ``good_lost`` and ``toxic_lost`` count labelled ones among
    the removed, and ``shapley`` adds up the filter's removals over all orders.
    An empty table gives no rows.
    """
    names = sorted(failing)
    flags = labels.groupBy(F.col("doc_id").cast("long").alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = docs.join(flags, "key", "left").withColumn("fails", F.lit(""))
    for name in names:
        passing, broken = (marked.join(failing[name], "key", how) for how in ("left_anti", "left_semi"))
        marked = cut_lineage(passing.union(broken.withColumn("fails", F.concat("fails", F.lit(name)))))
    groups = marked.groupBy("part", "fails").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    sets = F.lit(["".join(used) for n in range(len(names) + 1) for used in combinations(names, n)])
    survived = F.filter(sets, lambda used: F.call_function("translate", used, F.col("fails"), F.lit("")) == used)
    failed = F.transform(F.filter(F.split("fails", ""), lambda f: f != ""), lambda f: F.concat(F.lit("fails "), f))
    per_part = (groups.withColumn("kind", F.explode(F.concat(survived, failed)))
                .groupBy("part", "kind").agg(F.struct(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")]).alias("c"))
                .groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("kind", "c"))).alias("counts")))

    def of(kind: Column, what: str) -> Column:
        return F.coalesce(F.col("counts")[kind][what], F.lit(0))

    everything = "".join(names)
    orders = F.lit(["".join(order) for order in permutations(names)])
    steps = (per_part.select("part", "counts", F.explode(orders).alias("filter_order"))
             .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
             .withColumn("letter", F.expr("substr(filter_order, step, 1)"))
             .withColumn("before", _in_order(F.expr("substr(filter_order, 1, step - 1)")))
             .withColumn("after", _in_order(F.expr("substr(filter_order, 1, step)")))
             .withColumn("others", F.replace(F.lit(everything), F.col("letter"), F.lit(""))))
    lost = {what: of(F.col("before"), what) - of(F.col("after"), what) for what in ("n", "good", "toxic")}
    steps = steps.select(
        "part", "filter_order", "step", "letter", of(F.col("after"), "n").alias("kept"), lost["n"].alias("removed"),
        (of(F.concat(F.lit("fails "), F.col("letter")), "n") - lost["n"]).alias("redundant"),
        (of(F.col("others"), "n") - of(F.lit(everything), "n")).alias("unique_fails"),
        lost["good"].alias("good_lost"), lost["toxic"].alias("toxic_lost"))
    shapley = steps.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "letter"]).drop("letter")


def _in_order(letters: Column) -> Column:
    return F.array_join(F.array_sort(F.split(letters, "")), "")
