"""Validation and normalization of requested web URLs.

The stored form of a URL is its serialization under the WHATWG URL
Standard: lower-case scheme and host, punycode for non-ASCII hosts, default
port dropped, ``/`` for an empty path, dot segments removed, and spaces and
non-ASCII characters percent-encoded.  Only http and https URLs with a host
and at most 2,083 characters (after trimming) are accepted.

URLs are taken apart and put together by Spark expressions.  Only hosts other
than plain ASCII names (non-ASCII, percent-encoded or numeric ones) go to a
small Python function, once per distinct host of a batch.
"""

from __future__ import annotations

import re

import idna
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_URL_LENGTH = 2083

# Leading and trailing C0 control characters and spaces are stripped, as the standard does.
_EDGE = "".join(map(chr, range(0x21)))
_SCHEME = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
# Scheme, authority, path, query with its '?', and fragment with its '#'.  Each group repeats single characters only.
_PARTS = r"(?s)\A([Hh][Tt][Tt][Pp][Ss]?):[/\\]*([^/\\?#]*)([^?#]*)(\?[^#]*)?(#.*)?\z"
_PORT = r":[^:\]]*\z"
_DOT, _TWO_DOTS = r"(?i)\A(\.|%2e)\z", r"(?i)\A(\.|%2e){2}\z"
_DOT_SEGMENT = r"(?i)/(\.|%2e){1,2}(/|\z)"

# The characters that the standard percent-encodes in each part.
_IN_FRAGMENT = r'[\x00-\x20"<>`\x7F-\x{10FFFF}]'
_IN_QUERY = r"""[\x00-\x20"#<>'\x7F-\x{10FFFF}]"""
_IN_PATH = r'[\x00-\x20"#<>?`{}\x7F-\x{10FFFF}]'
_IN_USER_INFO = r'[\x00-\x20"#<>?`{}/:;=@\[\\\]^|\x7F-\x{10FFFF}]'

_PLAIN_HOST = r"\A[A-Za-z0-9-][A-Za-z0-9.-]*\z"
# A host whose last label is a number is an IPv4 address; encoded and empty labels need a check.
_SPECIAL_HOST = r"(?i)(\A|\.)([0-9]+|0x[0-9a-f]*)\z|xn--|\.(\.|\z)"


def _encoded(text: Column, characters: str) -> Column:
    """``text`` with the given characters percent-encoded as UTF-8."""
    one_by_one = F.transform(F.split(text, ""), lambda c: F.when(c.rlike(characters), F.regexp_replace(F.hex(c), "(..)", "%$1")).otherwise(c))
    return F.when(text.rlike(characters), F.array_join(one_by_one, "")).otherwise(text)


def _without_dot_segments(path: Column) -> Column:
    """``path``, which starts with ``/``, with ``.`` and ``..`` resolved."""
    segments = F.split(F.substr(path, F.lit(2)), "/")
    kept = F.aggregate(segments, F.array().cast("array<string>"), lambda done, segment: (
        F.when(segment.rlike(_TWO_DOTS), F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(segment.rlike(_DOT), done).otherwise(F.concat(done, F.array(segment)))))
    last = F.element_at(segments, -1)
    ends = F.when(last.rlike(_DOT) | last.rlike(_TWO_DOTS), F.array(F.lit(""))).otherwise(F.array().cast("array<string>"))
    return F.when(path.rlike(_DOT_SEGMENT), F.concat(F.lit("/"), F.array_join(F.concat(kept, ends), "/"))).otherwise(path)


def with_normalized_url(df: DataFrame, url_col: str = "original_url", prefix: str = "url_") -> DataFrame:
    """Add ``{prefix}accepted``, ``{prefix}normalized`` and ``{prefix}reject_reason`` for ``url_col``.

    Works in stages (trim, split into parts, split the authority, assemble),
    so each regular expression runs once per row and the generated code stays
    small.
    """
    def name(part: str) -> str:
        return f"{prefix}_{part}"

    def col(part: str) -> Column:
        return F.col(name(part))

    staged = df.withColumn(name("trimmed"), F.btrim(F.col(url_col), F.lit(_EDGE)))
    too_long = F.length(col("trimmed")) > MAX_URL_LENGTH
    staged = staged.withColumn(name("text"), F.when(~too_long, F.translate(col("trimmed"), "\t\n\r", "")))
    groups = ["scheme", "authority", "path", "query", "fragment"]
    staged = staged.withColumns({name(g): F.regexp_extract(col("text"), _PARTS, i) for i, g in enumerate(groups, 1)})
    staged = staged.withColumns({
        name("scheme"): F.lower(col("scheme")),
        name("place"): F.substring_index(col("authority"), "@", -1),
        name("path"): F.when(col("path") == "", F.lit("/")).otherwise(F.translate(col("path"), "\\", "/")),
    })
    staged = staged.withColumns({
        name("host"): F.regexp_replace(col("place"), _PORT, ""),
        name("port"): F.substr(F.regexp_extract(col("place"), _PORT, 0), F.lit(2)),
        name("login"): F.substr(col("authority"), F.lit(1), F.length(col("authority")) - F.length(col("place")) - 1),
    })
    plain = col("host").rlike(_PLAIN_HOST) & ~col("host").rlike(_SPECIAL_HOST)
    staged = staged.withColumns({
        name("plain"): plain, name("special"): normalized_host(F.when(~plain & (col("host") != ""), col("host")))})
    number = col("port").try_cast("int")
    bad_port = (col("port") != "") & (~col("port").rlike(r"\A[0-9]+\z") | number.isNull() | (number > 65535))
    reason = (F.when(F.col(url_col).isNull(), F.lit("missing"))
              .when(col("trimmed") == "", F.lit("empty"))
              .when(too_long, F.lit("too_long"))
              .when(~col("text").rlike(_SCHEME), F.lit("no_scheme"))
              .when(col("scheme") == "", F.lit("scheme_not_http"))
              .when(col("place") == "", F.lit("no_host"))
              .when(bad_port, F.lit("invalid_port"))
              .when(col("host") == "", F.lit("no_host"))
              .otherwise(col("special.reject_reason")))
    password = F.regexp_extract(col("login"), r"(?s)\A[^:]*:(.+)\z", 1)
    user_info = F.concat(_encoded(F.substring_index(col("login"), ":", 1), _IN_USER_INFO),
                         F.when(password != "", F.concat(F.lit(":"), _encoded(password, _IN_USER_INFO))).otherwise(F.lit("")), F.lit("@"))
    default = F.when(col("scheme") == "http", 80).otherwise(443)
    normalized = F.concat(
        col("scheme"), F.lit("://"), F.when(col("login").isin("", ":"), F.lit("")).otherwise(user_info),
        F.when(col("plain"), F.lower(col("host"))).otherwise(col("special.host")),
        F.when(number != default, F.concat(F.lit(":"), number.cast("string"))).otherwise(F.lit("")),
        _encoded(_without_dot_segments(col("path")), _IN_PATH), _encoded(col("query"), _IN_QUERY), _encoded(col("fragment"), _IN_FRAGMENT))
    staged = staged.withColumn(f"{prefix}reject_reason", reason)
    accepted = F.col(f"{prefix}reject_reason").isNull()
    staged = staged.withColumns({f"{prefix}accepted": accepted, f"{prefix}normalized": F.when(accepted, normalized)})
    return staged.drop(*map(name, ["trimmed", "text", *groups, "place", "host", "port", "login", "plain", "special"]))


# Hosts that are not plain ASCII names.

_FORBIDDEN_HOST = set("\x00\t\n\r #/:<>?@[\\]^|%") | {chr(i) for i in range(0x20)} | {"\x7f"}


class _Invalid(Exception):
    pass


def _percent_decode(text: str) -> str:
    data = text.encode("utf-8", "surrogatepass")
    out = bytearray()
    i = 0
    while i < len(data):
        if data[i] == 0x25 and i + 2 < len(data) + 0 and re.match(rb"[0-9A-Fa-f]{2}", data[i + 1:i + 3]):
            out.append(int(data[i + 1:i + 3], 16))
            i += 3
        else:
            out.append(data[i])
            i += 1
    return out.decode("utf-8", "replace")


def _ipv4_number(part: str) -> int:
    if part.lower().startswith("0x"):
        digits, base = part[2:], 16
    elif len(part) > 1 and part.startswith("0"):
        digits, base = part[1:], 8
    else:
        digits, base = part, 10
    if digits == "":
        return 0
    if not re.fullmatch({16: "[0-9A-Fa-f]+", 8: "[0-7]+", 10: "[0-9]+"}[base], digits):
        raise _Invalid("invalid_ipv4")
    return int(digits, base)


def _ends_in_number(host: str) -> bool:
    labels = host.split(".")
    if labels[-1] == "" and len(labels) > 1:
        labels = labels[:-1]
    last = labels[-1]
    return last != "" and (last.isdigit() and last.isascii() or re.fullmatch(r"0[xX][0-9A-Fa-f]*", last) is not None)


def _ipv4(host: str) -> str:
    parts = host.split(".")
    if parts[-1] == "" and len(parts) > 1:
        parts = parts[:-1]
    if len(parts) > 4 or any(p == "" for p in parts):
        raise _Invalid("invalid_ipv4")
    nums = [_ipv4_number(p) for p in parts]
    if any(n > 255 for n in nums[:-1]) or nums[-1] >= 256 ** (5 - len(nums)):
        raise _Invalid("invalid_ipv4")
    value = nums[-1]
    for i, n in enumerate(nums[:-1]):
        value += n * 256 ** (3 - i)
    return ".".join(str((value >> s) & 255) for s in (24, 16, 8, 0))


def _checked_punycode(label: str) -> str:
    """An encoded label, if it stands for a valid non-ASCII one."""
    try:
        plain = label[4:].encode("ascii").decode("punycode")
        valid = not plain.isascii() and idna.uts46_remap(plain, std3_rules=False, transitional=False) == plain
    except (UnicodeError, idna.IDNAError) as exc:
        raise _Invalid("invalid_host") from exc
    if not valid or plain.encode("punycode").decode("ascii") != label[4:]:
        raise _Invalid("invalid_host")
    return label


def _domain_to_ascii(domain: str) -> str:
    try:
        mapped = idna.uts46_remap(domain, std3_rules=False, transitional=False)
    except idna.IDNAError as exc:
        raise _Invalid("invalid_host") from exc
    labels = []
    for label in mapped.split("."):
        if label.lower().startswith("xn--"):
            labels.append(_checked_punycode(label.lower()))
        elif label.isascii():
            labels.append(label.lower())
        else:
            labels.append("xn--" + label.encode("punycode").decode("ascii"))
    result = ".".join(labels)
    if result == "" or any(ch in _FORBIDDEN_HOST for ch in result):
        raise _Invalid("invalid_host")
    return result


def _ipv6(text: str) -> str:
    """Parse the address inside brackets and serialize it as the standard does."""
    head, sep, tail = text.partition("::")
    if "::" in tail:
        raise _Invalid("invalid_ipv6")

    def pieces(part: str) -> list[int]:
        if part == "":
            return []
        out: list[int] = []
        items = part.split(":")
        for i, item in enumerate(items):
            if "." in item and i == len(items) - 1:
                v4 = _ipv4(item) if re.fullmatch(r"[0-9.]+", item) else None
                if v4 is None or len(item.split(".")) != 4:
                    raise _Invalid("invalid_ipv6")
                a, b, c, d = (int(x) for x in v4.split("."))
                out += [a * 256 + b, c * 256 + d]
            elif re.fullmatch(r"[0-9A-Fa-f]{1,4}", item):
                out.append(int(item, 16))
            else:
                raise _Invalid("invalid_ipv6")
        return out

    left, right = pieces(head), pieces(tail)
    if sep:
        if len(left) + len(right) > 7:
            raise _Invalid("invalid_ipv6")
        address = left + [0] * (8 - len(left) - len(right)) + right
    else:
        address = left
    if len(address) != 8:
        raise _Invalid("invalid_ipv6")
    best_start, best_len, i = -1, 1, 0
    while i < 8:
        if address[i] == 0:
            j = i
            while j < 8 and address[j] == 0:
                j += 1
            if j - i > best_len:
                best_start, best_len = i, j - i
            i = j
        else:
            i += 1
    if best_start < 0:
        return ":".join(f"{x:x}" for x in address)
    before = ":".join(f"{x:x}" for x in address[:best_start])
    after = ":".join(f"{x:x}" for x in address[best_start + best_len:])
    return f"{before}::{after}"


def _host(raw: str) -> str:
    if raw.startswith("["):
        if not raw.endswith("]"):
            raise _Invalid("invalid_host")
        return f"[{_ipv6(raw[1:-1])}]"
    domain = _percent_decode(raw)
    ascii_domain = _domain_to_ascii(domain)
    if _ends_in_number(ascii_domain):
        return _ipv4(ascii_domain)
    return ascii_domain


def host_or_reason(raw: str) -> tuple[str | None, str | None]:
    """The host as the standard writes it, or why it is invalid."""
    try:
        return _host(raw), None
    except _Invalid as exc:
        return None, str(exc)


@F.pandas_udf(T.StructType().add("host", "string").add("reject_reason", "string"))
def normalized_host(hosts: pd.Series) -> pd.DataFrame:
    known = {host: host_or_reason(host) for host in hosts.dropna().unique()}
    return pd.DataFrame([known.get(host, (None, None)) for host in hosts], columns=["host", "reject_reason"])
