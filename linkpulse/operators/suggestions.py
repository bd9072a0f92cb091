"""Links that visitors probably meant when they asked for a code that doesn't exist.

Codes one edit apart are found by an equality join: two codes differ in the
character at one place if they are equal without it, and one code has an extra
character if it equals the other without that.  Each key is shared by few codes,
at most one for each character that could fill the gap and each gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.functions.hosts import ascii_lower

_LINK_LONGER, _LINK_SHORTER, _OTHER_CASE = 0, -1, -2  # places from 1 stand for a replaced character


def _key(how: Column | int, text: Column) -> Column:
    return F.struct(F.lit(how).cast("int").alias("how"), text.alias("text"))


def _keys(code: Column, whole: int, shortened: int) -> Column:
    """All keys of a code; ``whole`` and ``shortened`` mark it as it is and with one character left out."""
    places = F.filter(F.sequence(F.lit(0), F.length(code)), lambda i: i > 0)

    def without(i: Column) -> Column:
        return F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code)))

    return F.concat(F.transform(places, lambda i: _key(i, without(i))),
                    F.transform(F.array_distinct(F.transform(places, without)), lambda text: _key(shortened, text)),
                    F.array(_key(whole, code), _key(_OTHER_CASE, ascii_lower(code))))


def suggest_links(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """Each requested code without a link, with every link whose code nearly matches it.

    Codes match nearly if they differ only in the case of ASCII letters
    (``case_only``), or by one inserted, deleted or replaced character.
    ``requests`` counts the requests for the missing code.
    """
    links = urls.select("id", "short_code", "original_url").where(F.col("short_code").isNotNull())
    # Visitors can ask for codes of any length; only those near the length of a link's code get keys.
    lengths = (links.select(F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda d: F.length("short_code") + d)).alias("length"))
               .distinct())
    missing = (requests.groupBy("short_code").agg(F.count(F.lit(1)).alias("requests"))
               .join(links, "short_code", "left_anti")
               .withColumn("length", F.length("short_code")).join(lengths, "length", "left_semi")
               .select(F.col("short_code").alias("missing_code"), "requests"))
    asked = missing.withColumn("key", F.explode(_keys(F.col("missing_code"), whole=_LINK_LONGER, shortened=_LINK_SHORTER)))
    known = links.select("id", "short_code", F.explode(_keys(F.col("short_code"), whole=_LINK_SHORTER, shortened=_LINK_LONGER)).alias("key"))
    # A single letter in another case is also a replaced character, and found as such.
    once = (F.col("key.how") != _OTHER_CASE) | (F.levenshtein("missing_code", "short_code") > 1)
    case_only = ascii_lower("missing_code") == ascii_lower("short_code")
    pairs = asked.join(known, "key").where(once).select("missing_code", "id", case_only.alias("case_only"), "requests")
    return pairs.join(links, "id").select("missing_code", "id", "short_code", "original_url", "case_only", "requests")


SUGGEST_LINKS_SQL = """
WITH missing AS (
  SELECT short_code AS missing_code, count(*) AS requests FROM redirect_requests
  WHERE short_code NOT IN (SELECT short_code FROM urls) GROUP BY short_code),
pairs AS (
  SELECT missing_code, id, short_code, original_url, requests,
         translate(missing_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
         = translate(short_code, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS case_only
  FROM missing, urls WHERE abs(length(missing_code) - length(short_code)) <= 1)
SELECT missing_code, id, short_code, original_url, case_only, requests
FROM pairs WHERE case_only OR levenshtein(missing_code, short_code) = 1
"""
