"""Personal data in texts: proposed by patterns, confirmed by checksums, scored by context.

Each kind has a pattern that proposes spans.  A check on the matched text (Luhn
for cards, mod 97 for bank accounts, number ranges for addresses) confirms them,
and words just before and after a span raise its score.  Patterns are possessive
and start only where a run of their characters starts, so no text makes them
backtrack far.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import id_and_text

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,score:double>>"

_BLOCK = 256  # finds that are listed together; a longer list would be copied for each find


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """12 to 19 digits whose Luhn sum ends in 0."""
    backwards = F.reverse(_digits(value))
    doubled = F.translate(backwards, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(backwards)), F.lit(0),
                        lambda s, i: s + F.substr(F.when(i % 2 == 0, doubled).otherwise(backwards), i, F.lit(1)).cast("int"))
    return F.when(F.length(backwards).between(12, 19), total % 10 == 0).otherwise(False)


def _mod97(value: Column) -> Column:
    """An account number whose rearranged digits leave 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str
    hint: str  # a text without a match for this has no such data
    confirmed: Callable[[Column], Column]
    context: str  # words that make the find more likely
    score: float = 0.7
    least: float = 0.0


_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         lambda v: F.rlike(v, F.lit(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")), "ip|host|server|address|login"),
    Kind("card", r"[0-9](?:[ -]?[0-9]){11,}+", "[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]", _luhn,
         "card|visa|master|credit|debit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         lambda v: F.length(_digits(v)).between(9, 15), "phone|call|tel|mobile|fax|whatsapp"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         "[A-Z][A-Z][0-9][0-9]", _mod97, "iban|bank|account|transfer", 0.9),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9][0-9]-[0-9]",
         lambda v: ~F.rlike(v, F.lit("^(?:000|666|9)|-00-|-0000$")), "ssn|social security", 0.4, 0.6),
)
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(kind: Kind, rank: int) -> Column:
    """Spans of one kind from its matches and the texts between them."""
    found, between = F.col(f"{kind.name}_found"), F.col(f"{kind.name}_between")

    def place(acc: Column, i: Column) -> Column:
        value = F.element_at(found, i)
        start = acc["at"] + F.length(F.element_at(between, i))
        end = start + F.length(value)
        near = F.lower(F.concat(F.substr(F.element_at(between, i), F.lit(-30)), F.lit(" "),
                                F.substr(F.element_at(between, i + 1), F.lit(1), F.lit(15))))
        score = F.lit(kind.score) + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind.name).alias("kind"),
                        end.alias("end"), score.alias("score"))
        keep = kind.confirmed(value) & (score >= kind.least)
        return F.struct(end.alias("at"), F.when(keep, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    def block(acc: Column, first: Column) -> Column:
        last = F.least(first + _BLOCK - 1, F.size(found))
        begun = F.struct(acc["at"].alias("at"), none.alias("spans"))
        done = F.transform(F.array(F.aggregate(F.sequence(first, last), begun, place)),
                           lambda own: F.struct(own["at"].alias("at"), F.concat(acc["parts"], F.array(own["spans"])).alias("parts")))
        return done[0]

    none = F.array().cast(_SPAN)
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("parts"))
    located = F.aggregate(F.sequence(F.lit(1), F.size(found), F.lit(_BLOCK)), zero, block, lambda acc: F.flatten(acc["parts"]))
    return F.when(F.size(found) > 0, located).otherwise(none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for each row: kind, start, end and score of every find.

    Positions count code points from 0; the end is exclusive.  Spans are ordered
    by start, then kind.  Finds of one kind never overlap, those of two kinds
    may.  A null or empty text has none.
    """
    docs = id_and_text(docs, id_col, text_col)
    found = docs.select("*", *[
        F.when(F.col("text").rlike(k.hint), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(f"{k.name}_found") for k in KINDS])
    cut = found.select("*", *[F.when(F.size(f"{k.name}_found") > 0, F.split("text", k.pattern, -1))
                              .alias(f"{k.name}_between") for k in KINDS])
    spans = F.array_sort(F.flatten(F.array(*[_spans(k, rank) for rank, k in enumerate(KINDS)])))
    return cut.select("doc_id", spans.alias("spans"))
