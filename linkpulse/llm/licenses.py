"""License detection by ordered signature rules.

Rules are regular expressions over the words around an anchor: "license" where a
license is named, a word of its own for license texts and for names that are
clear by themselves.  A keyword test decides which rules are tried at all.  Where finds
overlap, one inside a longer find gives way, and of two finds over the same
words the rule listed first wins.  Plain phrase rules are exempt: each of their
places counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.common import id_and_text

#: Label, keyword and name pattern of each license, most specific first.  Words are lower-cased
#: and joined by one space; punctuation is gone, so "2.0" reads "2 0".
LICENSES = (
    ("agpl-3.0", "affero", "gnu affero general public(?: license)?(?: version)? 3(?: 0)?"),
    ("agpl-3.0", "agpl", "agpl(?: ?v| version)? ?3(?: 0)?(?: only| or later)?"),
    ("agpl", "agpl", "agpl"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("lgpl-3.0", "lesser", "gnu lesser general public(?: license)?(?: version)? 3(?: 0)?"),
    ("lgpl-2.1", "lesser", "gnu lesser general public(?: license)?(?: version)? 2 1"),
    ("lgpl-3.0", "lgpl", "lgpl(?: ?v| version)? ?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", "lgpl(?: ?v| version)? ?2(?: 1)?(?: only| or later)?"),
    ("lgpl", "lgpl", "lgpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl-2.0", "library", "gnu library general public"),
    ("gpl-3.0", "general public", "gnu general public(?: license)?(?: version)? 3(?: 0)?"),
    ("gpl-2.0", "general public", "gnu general public(?: license)?(?: version)? 2(?: 0)?"),
    ("gpl-1.0", "general public", "gnu general public(?: license)?(?: version)? 1(?: 0)?"),
    ("gpl-3.0", "gpl", "gpl(?: ?v| version)? ?3(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gpl", "gpl(?: ?v| version)? ?2(?: 0)?(?: only| or later)?"),
    ("gpl", "gpl", "gpl"),
    ("gpl", "general public", "gnu general public"),
    ("gfdl-1.3", "documentation", "gnu free documentation(?: license)?(?: version)? 1 3"),
    ("gfdl", "documentation", "gnu free documentation"),
    ("apache-2.0", "apache", "apache(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-1.0", "apache", "apache(?: software)?(?: license)?(?: version)? 1 0"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("mit", "mit", "(?:mit|expat)"),
    ("x11", "x11", "(?:mit )?x11"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("0bsd", "bsd", "(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("bsd", "bsd", "(?:berkeley software distribution|bsd)"),
    ("isc", "isc", "(?:isc|internet systems consortium)"),
    ("mpl-2.0", "mozilla", "mozilla public(?: license)?(?: version)? 2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public(?: license)?(?: version)? 1 1"),
    ("mpl-2.0", "mpl", "mpl(?: ?v)? ?2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public"),
    ("epl-2.0", "eclipse", "eclipse public(?: license)?(?: version)? 2(?: 0)?"),
    ("epl-1.0", "eclipse", "eclipse public(?: license)?(?: version)? 1(?: 0)?"),
    ("epl-2.0", "epl", "epl(?: ?v)? ?2(?: 0)?"),
    ("eupl-1.2", "european", "european union public(?: licen[sc]e)?(?: version)? 1 2"),
    ("cddl-1.0", "common development", "common development and distribution"),
    ("cpl-1.0", "common public", "common public(?: license)?(?: version)? 1 0"),
    ("artistic-2.0", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic-1.0", "artistic", "artistic"),
    ("bsl-1.0", "boost", "boost software(?: license)?(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business source", "business source(?: license)?(?: version)?(?: 1 1)?"),
    ("zlib", "zlib", "(?:zlib libpng|zlib)"),
    ("unlicense", "unlicense", "(?:the )?unlicense"),
    ("wtfpl", "wtf", "(?:wtfpl|do what the f[a-z]* you want to public)"),
    ("postgresql", "postgresql", "postgresql"),
    ("python-2.0", "python", "(?:python software foundation|psf|python)(?: license)?(?: version)?(?: 2(?: 0)?)?"),
    ("ruby", "ruby", "ruby"),
    ("php-3.01", "php", "php(?: license)?(?: version)? 3 01"),
    ("openssl", "openssl", "openssl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"),
    ("ofl-1.1", "open font", "(?:sil )?open font(?: license)?(?: version)?(?: 1 1)?"),
    ("odbl-1.0", "open database", "open database(?: license)?(?: version)?(?: 1 0)?"),
    ("osl-3.0", "open software", "open software(?: license)?(?: version)?(?: 3 0)?"),
    ("afl-3.0", "academic free", "academic free(?: license)?(?: version)?(?: 3 0)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "noderivatives", "creative commons attribution non ?commercial no ?derivatives"),
    ("cc-by-nc-sa", "commercial", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "commercial", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons", "creative commons attribution"),
    ("creative-commons", "creative commons", "creative commons"),
    ("proprietary", "proprietary", "proprietary"),
    ("public-domain", "public domain", "(?:the )?public domain"),
)
#: How a license is named around an anchor word (marked @), with the score of such a find.
FORMS = (
    ("spdx @license identifier {}", 1.0),
    ("@licensed under (?:the )?(?:terms of )?(?:the )?{}(?: licen[sc]e)?", 1.0),
    ("{} @licen[sc]e(?: version [0-9]+(?: [0-9]+)?)?", 0.9),
    ("@licen[sc]es? {}", 0.8),
)
#: Phrases whose every place is reported.
PHRASES = (("mit", "mit @license"), ("apache", "apache @license"), ("gpl", "general public @license"))
#: Passages that only the text of a license has, at the place where its variants part.
TEXTS = (
    ("bsd", "redistribution", "@redistribution and use in source and binary forms"),
    ("mit", "furnished", "@furnished to do so subject to the following conditions the above copyright"),
    ("mit-0", "furnished", "@furnished to do so the software is provided"),
    ("ncsa", "furnished", "@furnished to do so subject to the following conditions redistributions of source"),
    ("isc", "granted", "for any purpose with or without fee is hereby @granted provided that the above copyright"),
    ("0bsd", "granted", "for any purpose with or without fee is hereby @granted the software is provided"),
    ("postgresql", "granted", "without fee and without a written agreement is hereby @granted"),
    ("zlib", "granted", "permission is @granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public @domain"),
)
#: Names that mean a license also where no anchor such as "license" is near.  The bare words GPL (also a
#: fuel), MIT (also German for "with") and Apache (also a server) need more beside them.
CLEAR = ("agpl", "lgpl", "cc0", "cc by nc nd", "cc by nc sa", "cc by nc", "cc by nd", "cc by sa")
NAMES = tuple((label, keyword, f"@{name}") for label, keyword, name in LICENSES
              if keyword in CLEAR or keyword == "gpl" and name != "gpl") + tuple(
    (label, "commons", name.replace("creative commons", "creative @commons")) for label, _, name in LICENSES
    if name.startswith("creative commons ")) + (
    ("gpl", "gpl", "under (?:the )?(?:gnu )?@gpl(?! (?:v ?|version )?[0-9])"),
    ("mit", "dual", "@dual (?:licensed )?mit(?= (?:and |or )?(?:[al]?gpl|apache|bsd|mpl))"),
    ("cc-by", "cc by", "@cc by [1-4] [05]"),
    ("bsd-4-clause", "clause", "bsd 4 @clause"),
    ("bsd-4-clause", "clause", "4 @clause bsd"),
    ("bsd-3-clause", "clause", "bsd 3 @clause"),
    ("bsd-3-clause", "clause", "3 @clause bsd"),
    ("bsd-2-clause", "clause", "bsd 2 @clause"),
    ("bsd-2-clause", "clause", "2 @clause bsd"),
    ("unlicense", "unlicense", "@unlicense"),
    ("wtfpl", "wtfpl", "@wtfpl"),
    ("public-domain", "domain", "(?<!not )(?<!not in the )public @domain(?! names?)"),
)
ANCHORS = ("license", "licence", "licenses", "licences", "licensed", "redistribution", "furnished", "granted", "domain",
           "commons", "clause", "cc", "cc0", "dual", "unlicense", "wtfpl",
           *[f"{kind}gpl{version}" for kind in ("", "a", "l") for version in ("", "2", "3", "v2", "v3")])
#: Texts without a match of this hold no anchor that a rule can use.
GATE = "(?i)licen[sc]e|gpl|redistribution|furnished|granted|public[^a-z0-9]+domain|commons|clause|cc[^a-z]|wtfpl"
REACH = 12  # words on either side of an anchor that rules can see
_RULE = "array<struct<label:string,keyword:string,pattern:string,phrase:boolean,score:double>>"


def rules() -> list[tuple[str, str, str, bool, float]]:
    """All rules in order of priority: label, keyword, pattern, whether a plain phrase, score."""
    plain = [(label, p.split()[0], p, True, 0.7) for label, p in PHRASES]
    inner = "(?: license)?"  # where the anchor stands inside the name, before the version
    titles = [(label, keyword, name.replace(inner, " @license"), False, 1.0) for label, keyword, name in LICENSES if inner in name]
    return plain + titles + [(label, keyword, form.format(name), False, score)
                    for form, score in FORMS for label, keyword, name in LICENSES] + [
        (*rule, False, 1.0) for rule in TEXTS] + [(*rule, False, 0.8) for rule in NAMES]


def _rule_table() -> Column:
    return F.array(*[F.struct(F.lit(label), F.lit(keyword), F.lit(f"(?<= )(?:{pattern})(?= )"), F.lit(phrase), F.lit(score))
                     for label, keyword, pattern, phrase, score in rules()]).cast(_RULE)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, finds`` for each row.

    A find has label, start (word number from 0), end (exclusive), phrase and
    score.  Words are runs of letters, digits and non-ASCII characters.  A null
    or empty text has no words and no finds.
    """
    docs = id_and_text(docs, id_col, text_col)
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    gated = F.col("text").rlike(GATE)
    words = docs.select(
        "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0))
        .cast("long").alias("n_words"),
        F.when(gated, F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))).alias("words"))
    anchors = ", ".join(f"'{a}'" for a in ANCHORS)
    near = words.select("doc_id", "n_words", F.expr(f"""
        transform(filter(sequence(1, size(words)), i -> words[i - 1] IN ({anchors})), i -> struct(i AS at, concat(
            ' ', array_join(slice(words, greatest(i - {REACH}, 1), least(i - 1, {REACH})), ' '),
            ' @', array_join(slice(words, i, {REACH} + 1), ' '), ' ') AS words))""").alias("near"))
    near = near.withColumn("near", F.when(F.size("near") > 0, F.col("near"))).withColumn(
        "rules", F.when(F.size("near") > 0, _rule_table()))
    found = near.select("doc_id", "n_words", F.expr("""
        transform(near, c -> transform(
            filter(rules, r -> contains(c.words, r.keyword) AND c.words RLIKE r.pattern),
            r -> named_struct('at', c.at, 'words', regexp_extract(c.words, r.pattern, 0), 'label', r.label,
                              'rank', array_position(rules, r), 'phrase', r.phrase, 'score', r.score)))""").alias("found"))
    placed = found.select("doc_id", "n_words", F.expr("""
        transform(found, fs -> transform(fs, f -> named_struct(
            'start', f.at - size(split(substring_index(f.words, '@', 1), ' ')),
            'end', f.at - size(split(substring_index(f.words, '@', 1), ' ')) + size(split(f.words, ' ')),
            'label', f.label, 'rank', f.rank, 'phrase', f.phrase, 'score', f.score)))""").alias("found"))
    kept = F.expr(f"""
        flatten(transform(found, (fs, k) -> filter(fs, f -> f.phrase OR NOT exists(
            flatten(slice(found, greatest(k - {REACH}, 0) + 1, 2 * {REACH} + 1)),
            g -> NOT g.phrase AND g.start <= f.start AND g.end >= f.end
                 AND (g.end - g.start > f.end - f.start OR g.rank < f.rank)))))""")
    return placed.select("doc_id", "n_words", F.coalesce(kept, F.array().cast(
        "array<struct<start:int,end:int,label:string,rank:bigint,phrase:boolean,score:double>>")).alias("finds"))
