"""Epoch-second doubles as timestamps, and active hours between two clicks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A timestamp counts microseconds in 64 bits, so epoch seconds beyond this do not fit.
_MAX_EPOCH = 9_223_372_036_853.0


def _fits(c: Column) -> Column:
    return c.between(-_MAX_EPOCH, _MAX_EPOCH)


def epoch_to_timestamp(c: Column) -> Column:
    """Epoch seconds as a timestamp rounded to the nearest microsecond.

    The whole seconds and the fraction are split first: the fraction of a
    double is exact, and so is its product with 10^6 for present-day times,
    so the rounding sees the double's true value.  NULL, NaN and infinite
    values give NULL.
    """
    whole = F.floor(c)
    micros = whole * F.lit(1_000_000) + F.round((c - whole) * F.lit(1e6)).cast("long")
    return F.when(_fits(c), F.timestamp_micros(micros))


def hours_active(first: Column, last: Column) -> Column:
    """(last - first) / 3600 as DECIMAL(10,2), rounded half away from zero.

    The double quotient is read through its shortest decimal form, so a span
    of 3,618 s (1.005 hours) gives 1.01.  NULL, NaN or infinite times and spans
    too long for the type give NULL.
    """
    q = (last - first) / F.lit(3600.0)
    return q.try_cast(T.DecimalType(10, 2))
