"""The host of a stored URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """``text`` with the ASCII letters in lower case, and no others."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column | str) -> Column:
    """The part between ``://`` and the path, without user info and port, in lower case; ``''`` if there is none."""
    authority = F.substring_index(F.regexp_extract(url, "://([^/?#]*)", 1), "@", -1)
    return ascii_lower(F.regexp_replace(authority, r":[0-9]*\z", ""))
