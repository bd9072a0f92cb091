"""Taking down every link to a banned domain, with its traces in all stored tables.

The tables are stored in parts by a hash of the code.  A run rewrites only the
parts that hold rows to remove, and publishes all tables and its figures together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse import schemas
from linkpulse.functions.hosts import ascii_lower, url_host
from linkpulse.operators.state import code_part
from linkpulse.session import checkpoint_dir
from linkpulse.sources.runs import RunTables

TABLES = ("urls", "click_events", "url_analytics", "cache_entries")
PARTS = 8  # of each table; a part is rewritten whole, so use more for large tables, and keep to that number
FIGURES = "run string, table_name string, removed_rows long, kept_rows long"


def _code(table: str) -> Column:
    """The code that a row belongs to; for cache entries it follows ``clicks:`` or ``url:``."""
    if table != "cache_entries":
        return F.col("short_code")
    return F.when(F.col("key").rlike(r"\A(clicks|url):"), F.expr("substr(key, instr(key, ':') + 1)"))


def _url(table: str) -> Column:
    return F.when(F.startswith("key", F.lit("url:")), F.col("value")) if table == "cache_entries" else F.col("original_url")


def leads_to(url: Column, domain: str) -> Column:
    """Whether the URL's host is ``domain`` or lies below it; false for NULL."""
    host, name = url_host(url), ascii_lower(F.lit(domain))
    return F.coalesce((host == name) | F.endswith(host, F.concat(F.lit("."), name)), F.lit(False))


def import_tables(tables: RunTables, sources: dict[str, DataFrame], parts: int = PARTS) -> bool:
    """Store the four tables; false if that has been done."""
    return tables.publish("import", replace={name: sources[name].withColumn("part", code_part(_code(name), parts)) for name in TABLES})


def stored(tables: RunTables, table: str, parts: list[str] | None = None) -> DataFrame:
    return tables.read(table, schemas.TABLES[table], parts)


def take_down(tables: RunTables, run: str, domain: str, parts: int = PARTS) -> DataFrame:
    """Remove the links to ``domain`` and all rows with their codes or with a URL of the domain.

    Returns removed and kept rows per table.  Repeating a published run gives
    its figures again; a later run removes what has come in since.
    """
    if not tables.has_run(run):
        checkpoint_dir(tables.spark)
        banned = (stored(tables, "urls").where(leads_to(F.col("original_url"), domain))
                  .select(F.col("short_code").alias("banned")).distinct().checkpoint())

        def marked(table: str, only: list[str] | None = None) -> DataFrame:
            rows = stored(tables, table, only).withColumn("code", _code(table))
            gone = F.col("banned").isNotNull() | leads_to(_url(table), domain)
            return (rows.join(banned, F.col("code") == F.col("banned"), "left")
                    .withColumns({"gone": gone, "part": code_part(F.col("code"), parts)}).drop("code", "banned"))

        figures, changed, kept = [], {}, {}
        for table in TABLES:
            counts = marked(table).groupBy("part").agg(F.count_if("gone").alias("gone"), F.count_if(~F.col("gone")).alias("kept")).collect()
            figures.append((run, table, sum(r["gone"] for r in counts), sum(r["kept"] for r in counts)))
            changed[table] = [r["part"] for r in counts if r["gone"]]
            if changed[table]:
                kept[table] = marked(table, changed[table]).where(~F.col("gone")).drop("gone")
        tables.publish(run, add={"figures": tables.spark.createDataFrame(figures, FIGURES)}, replace=kept, drop=changed)
    return tables.read("figures", FIGURES).where(F.col("run") == run).drop("run")


TAKE_DOWN_SQL = r"""
WITH every AS (
  SELECT 'urls' AS table_name, short_code AS code, original_url AS url FROM urls
  UNION ALL SELECT 'click_events', short_code, original_url FROM click_events
  UNION ALL SELECT 'url_analytics', short_code, original_url FROM url_analytics
  UNION ALL SELECT 'cache_entries', regexp_extract(key, '^(clicks|url):(.*)$', 2), CASE WHEN key LIKE 'url:%' THEN value END
  FROM cache_entries),
judged AS (
  SELECT table_name, code, coalesce(regexp_matches(regexp_replace(regexp_replace(
    regexp_extract(url, '://([^/?#]*)', 1), '^.*@', ''), ':[0-9]*$', ''), '(^|\.)invalid$', 'i'), false) AS leads
  FROM every),
banned AS (SELECT DISTINCT code FROM judged WHERE table_name = 'urls' AND leads)
SELECT table_name, count(*) FILTER (leads OR b.code IS NOT NULL) AS removed_rows,
       count(*) FILTER (NOT leads AND b.code IS NULL) AS kept_rows
FROM judged j LEFT JOIN banned b ON j.code = b.code GROUP BY table_name
"""
