"""Plain-Python statements of the rules, used as brute-force checks in tests."""

from __future__ import annotations

import json
import math
import re

_NUMERIC = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_SPECIAL = re.compile(r"(?i)([+-]?)(nan|inf|infinity)")


def _reject_constant(name):
    raise ValueError(name)


def decode(value: bytes):
    """(short_code, original_url, timestamp, reject_reason) of one click message."""
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text, parse_constant=_reject_constant)
    except (UnicodeDecodeError, ValueError):
        return (None, None, None, "malformed")
    if not isinstance(obj, dict):
        return (None, None, None, "malformed")
    code = obj.get("short_code")
    if not isinstance(code, str):
        return (None, None, None, "missing_code")
    ts = obj.get("timestamp")
    if ts is None:
        t = None
    elif isinstance(ts, bool):
        return (None, None, None, "bad_timestamp")
    elif isinstance(ts, (int, float)):
        t = float(ts)
    elif isinstance(ts, str):
        s = ts.strip()
        if _NUMERIC.fullmatch(s):
            t = float(s)
        elif _SPECIAL.fullmatch(s):
            sign, word = _SPECIAL.fullmatch(s).groups()
            t = math.nan if word.lower() == "nan" else (-math.inf if sign == "-" else math.inf)
        else:
            return (None, None, None, "bad_timestamp")
    else:
        return (None, None, None, "bad_timestamp")
    if "original_url" not in obj:
        url = ""
    elif obj["original_url"] is None:
        url = None
    elif isinstance(obj["original_url"], str):
        url = obj["original_url"]
    else:
        url = json.dumps(obj["original_url"])
    return (code, url, t, None)


def label_sources(clicks, created, ttl=3600.0, order="time"):
    """clicks: iterable of (seq, code, timestamp); created: code -> epoch or None.

    Returns {seq: (source, running count on that path)}.
    """
    by_code = {}
    for seq, code, t in clicks:
        by_code.setdefault(code, []).append((seq, t))
    out = {}
    for code, rows in by_code.items():
        rows.sort(key=(lambda r: (r[1], r[0])) if order == "time" else (lambda r: r[0]))
        c = created.get(code)
        expiry = -math.inf if c is None else c + ttl
        n_cache = n_db = 0
        for seq, t in rows:
            if t < expiry:
                n_cache += 1
                out[seq] = ("cache", n_cache)
            else:
                n_db += 1
                out[seq] = ("database", n_db)
                expiry = t + ttl
    return out
