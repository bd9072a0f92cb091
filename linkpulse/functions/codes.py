"""Random-looking link codes from a seeded hash.

A code is a function of (seed, request number, attempt): the first 15 hex
digits of an MD5 give a 60-bit number whose lowest base-62 digits, most
significant first, spell the code.  Retried tasks and reruns draw the same
codes, and a clash is settled by drawing again with the next attempt.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code characters: a-z, A-Z, 0-9.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
MAX_LENGTH = 10  # 62^10 < 2^60, so one hash covers codes up to ten characters


def candidate_code(seed: str, key: Column, attempt: Column, length: int = 6) -> Column:
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"code length must be between 1 and {MAX_LENGTH}")
    digest = F.md5(F.concat_ws(":", F.lit(seed), key.cast("string"), attempt.cast("string")))
    n = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    chars = []
    for i in range(length):
        place = 62 ** (length - 1 - i)
        digit = F.floor(n.cast("decimal(20,0)") / F.lit(place).cast("decimal(20,0)")) if place > 1 else n
        idx = F.pmod(digit, F.lit(62))
        chars.append(F.substring(F.lit(ALPHABET), (idx + 1).cast("int"), 1))
    return F.concat(*chars)
