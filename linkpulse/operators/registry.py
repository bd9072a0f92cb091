"""Registering links in bulk: validation, ids, unique codes, constraint checks.

* ``validate_urls`` splits requests into accepted rows with the stored URL
  form and rejected rows with a reason.
* ``assign_link_ids`` gives ids above the registry's largest, rising with
  ``seq``: ``max(id) + 1 + (seq - min(seq))``.  Gaps are allowed, so no
  global window or sort is needed; the two scalars are scalar subqueries.
* ``allocate_codes`` draws a seeded code per request and redraws only the
  losers of a clash, against the registry, against codes drawn earlier and
  within the round.  Each round's labelled rows are checkpointed, which cuts the
  lineage between rounds; the job fails only if fewer codes are free than
  requests are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkpulse.functions.codes import candidate_code
from linkpulse.functions.urls import with_normalized_url
from linkpulse.session import checkpoint_dir

DEFAULT_SEED = "linkpulse"
ALPHABET_SIZE = 62  # letters and digits


class UnallocatedCodesError(RuntimeError):
    """Raised when code allocation leaves requests without a code."""


class RegistryConstraintError(RuntimeError):
    """Raised when new links would break the registry's declared constraints."""


def validate_urls(requests: DataFrame) -> DataFrame:
    """(seq, accepted, original_url, reject_reason) per request; original_url is the stored form."""
    judged = with_normalized_url(requests.select("seq", "original_url"))
    return judged.select("seq", F.col("url_accepted").alias("accepted"),
                         F.col("url_normalized").alias("original_url"),
                         F.col("url_reject_reason").alias("reject_reason"))


def normalize_urls(requests: DataFrame) -> DataFrame:
    """Every distinct non-NULL requested URL string with its stored form, or NULL if invalid."""
    distinct = requests.where(F.col("original_url").isNotNull()).select("original_url").distinct()
    return with_normalized_url(distinct).select("original_url", F.col("url_normalized").alias("normalized"))


def assign_link_ids(requests: DataFrame, urls: DataFrame) -> DataFrame:
    """(seq, id): ids unique, above every registry id and rising with seq."""
    return requests.select("seq", _link_id(requests, urls).alias("id"))


def _link_id(requests: DataFrame, urls: DataFrame) -> Column:
    top = urls.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    first = requests.agg(F.min("seq")).scalar()
    return top + F.lit(1) + (F.col("seq") - first)


def allocate_codes(requests: DataFrame, urls: DataFrame, seed: str = DEFAULT_SEED,
                   length: int = 6) -> DataFrame:
    """(seq, short_code): codes distinct from each other and from every registry code.

    Each round draws a code per pending request, finds the drawn codes that
    are already taken (a semi-join of the taken codes against the drawn
    ones, whose small side a later round can broadcast), and keeps the
    smallest seq of each free code.  The round's labelled rows are
    checkpointed once; winners and losers are both read from it.
    """
    checkpoint_dir(requests.sparkSession)
    taken = urls.select("short_code")
    pending = requests.select("seq", F.lit(0).alias("attempt"))
    rounds: list[DataFrame] = []
    while True:
        cand = pending.withColumn("short_code", candidate_code(seed, F.col("seq"), F.col("attempt"), length))
        clashing = (taken.join(cand.select("short_code"), "short_code", "left_semi")
                    .distinct().withColumn("_taken", F.lit(True)))
        first = F.row_number().over(Window.partitionBy("short_code").orderBy("seq")) == 1
        labelled = (cand.join(clashing, "short_code", "left")
                    .withColumn("_wins", first & F.col("_taken").isNull())
                    .checkpoint())
        winners = labelled.where("_wins").select("seq", "short_code")
        rounds.append(winners)
        taken = taken.unionByName(winners.select("short_code"))
        pending = labelled.where(~F.col("_wins")).select("seq", (F.col("attempt") + 1).alias("attempt"))
        if pending.isEmpty():
            break
        if winners.isEmpty() and _free_codes(taken, length) < (left := pending.count()):
            raise UnallocatedCodesError(f"{left} requests are without a code, and fewer codes are free")
    result = rounds[0]
    for more in rounds[1:]:
        result = result.unionByName(more)
    return result


def _free_codes(taken: DataFrame, length: int) -> int:
    drawable = F.col("short_code").rlike(f"^[A-Za-z0-9]{{{length}}}\\z")
    return ALPHABET_SIZE ** length - taken.where(drawable).distinct().count()


def new_link_violations(new_links: DataFrame, registry: DataFrame) -> DataFrame:
    """Constraint failures the new rows would add: (check_name, failures).

    Checks nulls and uniqueness inside the new rows, and clashes of their ids
    and codes with the registry, without rescanning the registry for its own
    duplicates.
    """
    inside = new_links.agg(
        F.count_if(F.col("id").isNull()).alias("id_not_null"),
        F.count_if(F.col("short_code").isNull()).alias("short_code_not_null"),
        F.count_if(F.col("original_url").isNull()).alias("original_url_not_null"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("id_unique"),
        (F.count(F.lit(1)) - F.count_distinct("short_code")).alias("short_code_unique"))
    id_clash = (new_links.select("id").join(registry.select("id"), "id", "left_semi")
                .agg(F.count(F.lit(1)).alias("failures"))
                .select(F.lit("id_unique").alias("check_name"), "failures"))
    code_clash = (new_links.select("short_code").join(registry.select("short_code"), "short_code", "left_semi")
                  .agg(F.count(F.lit(1)).alias("failures"))
                  .select(F.lit("short_code_unique").alias("check_name"), "failures"))
    names = ["id_not_null", "short_code_not_null", "original_url_not_null", "id_unique", "short_code_unique"]
    inside_rows = inside.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failures")) for n in names
    ])).alias("c")).select("c.check_name", "c.failures")
    return (inside_rows.unionByName(id_clash).unionByName(code_clash)
            .groupBy("check_name").agg(F.sum("failures").cast("long").alias("failures")))


def register_links(requests: DataFrame, urls: DataFrame, seed: str = DEFAULT_SEED,
                   length: int = 6) -> tuple[DataFrame, DataFrame]:
    """(new links, rejected requests) for a batch of link requests.

    New links: seq, id, original_url (stored form), short_code, clicks = 0,
    created_at = requested_at.  Rejected: seq, original_url (as given),
    reject_reason.
    """
    judged = (with_normalized_url(requests.select("seq", "requested_at", "original_url"))
              .select("seq", "requested_at", F.col("original_url").alias("requested_url"),
                      F.col("url_normalized").alias("original_url"),
                      F.col("url_reject_reason").alias("reject_reason"))
              .checkpoint())
    accepted = judged.where(F.col("reject_reason").isNull())
    rejected = judged.where(F.col("reject_reason").isNotNull()).select(
        "seq", F.col("requested_url").alias("original_url"), "reject_reason")
    codes = allocate_codes(accepted, urls, seed=seed, length=length)
    new_links = (accepted.withColumn("id", _link_id(accepted, urls)).join(codes, "seq")
                 .select("seq", "id", "original_url", "short_code",
                         F.lit(0).cast("long").alias("clicks"),
                         F.col("requested_at").alias("created_at")))
    return new_links, rejected
