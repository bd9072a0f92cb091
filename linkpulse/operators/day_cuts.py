"""Cutting a code's clicks by day where each day depends on the one before.

A cached copy's expiry carries over from day to day, so days can't be labelled
one by one.  But what a day does to an expiry is a step function: it depends only
on the first click at or after the expiry that enters.  The functions of all days
are worked out at once.  Following them through a code's days gives the expiry
that enters each, and then all days can be labelled at once.

The first hour's clicks (one lifetime, in general) are the only ones that an
expiry from the day before can lead to.  Their chains of database clicks soon
run together, so a function has far fewer steps than the day has clicks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86_400.0
OUTSIDE = 1 << 44  # days this far from the epoch and beyond count as one; an expiry passes them unchanged
_BUFFERED = 1 << 20  # clicks


def day_number(t: Column) -> Column:
    """Days since the epoch.  Missing times come before all others and NaN after them."""
    days = F.greatest(F.lit(-OUTSIDE), F.least(F.lit(OUTSIDE), F.floor(F.when(~F.isnan(t), t) / F.lit(DAY))))
    return (F.when(t.isNull(), F.lit(-OUTSIDE - 1)).when(F.isnan(t), F.lit(OUTSIDE + 1)).otherwise(days)).cast("long")


class DayFunction:
    """The expiry that leaves a day for each expiry that may enter it.

    An expiry up to ``upto[i]``, and above ``upto[i - 1]``, leaves as ``leaving[i]``;
    one above all of them leaves as it came.
    """

    def __init__(self, day: int, ttl: float, registered: float):
        self.ttl, self.edges, self.before = ttl, (day * DAY + ttl, registered), -math.inf
        self.upto = self.leaving = np.zeros(0)
        self.waiting: list[np.ndarray] = []

    def add(self, times: np.ndarray) -> None:
        """Take in the next clicks, in order of time."""
        self.waiting.append(times)
        if sum(map(len, self.waiting)) >= _BUFFERED:
            self.finish()

    def finish(self) -> None:
        times = np.concatenate([np.zeros(0), *self.waiting])
        self.waiting = []
        if not len(times):
            return
        # Clicks where a chain of database clicks can start: those of the first lifetime, the next
        # one after it, and the first one after the registration's own expiry.
        starts = [times[: np.searchsorted(times, self.edges[0])]]
        for edge in self.edges:
            k = np.searchsorted(times, edge)
            if self.before < edge and k < len(times):
                starts.append(times[k: k + 1])
        new = np.unique(np.concatenate(starts))
        new = new[new > self.upto[-1]] if len(self.upto) else new
        self.before = times[-1]
        upto, leaving = np.concatenate([self.upto, new]), np.concatenate([self.leaving, new + self.ttl])
        due = np.flatnonzero(leaving <= times[-1])
        while len(due):
            leaving[due] = times[np.searchsorted(times, leaving[due])] + self.ttl
            last = np.append(leaving[1:] != leaving[:-1], True)  # chains that have run together
            upto, leaving = upto[last], leaving[last]
            due = np.flatnonzero(leaving <= times[-1])
        self.upto, self.leaving = upto, leaving


def _functions(batches: Iterator[pd.DataFrame], ttls: list[float]) -> Iterator[pd.DataFrame]:
    """Step functions of the days, from clicks sorted by code, day and time."""
    key, open_ = None, []

    def steps() -> Iterator[pd.DataFrame]:
        if key and abs(key[1]) >= OUTSIDE:
            yield pd.DataFrame({"short_code": key[0], "lifetime": range(len(ttls)), "day": key[1], "upto": -math.inf, "leaving": -math.inf})
        for k, f in enumerate(open_):
            f.finish()
            yield pd.DataFrame({"short_code": key[0], "lifetime": k, "day": key[1], "upto": f.upto, "leaving": f.leaving})

    for pdf in batches:
        times = pdf["timestamp"].to_numpy(dtype="float64", na_value=np.nan)
        for own, a, b in runs_of(pdf["short_code"], pdf["day"]):
            if own != key:
                yield from steps()
                key, created = own, pdf["created_epoch"].iloc[a]
                registered = -math.inf if pd.isna(created) else created
                open_ = [] if abs(own[1]) >= OUTSIDE else [DayFunction(own[1], ttl, registered + ttl) for ttl in ttls]
            for f in open_:
                f.add(times[a:b])
    yield from steps()


def _entries(batches: Iterator[pd.DataFrame], ttls: list[float]) -> Iterator[pd.DataFrame]:
    """The expiry that enters each day, from functions sorted by code, lifetime, day and step."""
    chain = key = None
    entering = leaving = -math.inf
    for pdf in batches:
        upto, left = pdf["upto"].to_numpy(), pdf["leaving"].to_numpy()
        rows = []
        for own, a, b in runs_of(pdf["short_code"], pdf["lifetime"], pdf["day"]):
            if own != key:
                if own[:2] != chain:
                    created = pdf["created_epoch"].iloc[a]
                    leaving = -math.inf if pd.isna(created) else created + ttls[own[1]]
                chain, key, entering, found = own[:2], own, leaving, False
                rows.append((*own, entering))
            k = a + np.searchsorted(upto[a:b], entering)
            if k < b and not found:
                leaving, found = left[k], True
        yield pd.DataFrame(rows, columns=["short_code", "lifetime", "day", "entering"])


def runs_of(*keys: pd.Series) -> Iterator[tuple[tuple, int, int]]:
    """Each stretch of rows with equal keys: the keys, its start and its end."""
    columns = [k.to_numpy() for k in keys]
    if not len(columns[0]):
        return
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    at = np.flatnonzero(new).tolist()
    for a, b in zip(at, [*at[1:], len(new)]):
        yield tuple(c[a] for c in columns), a, b


def with_entering_expiry(clicks: DataFrame, ttls: list[float]) -> DataFrame:
    """``clicks`` with ``day`` and ``entering``, the expiry that the day meets under each lifetime.

    ``clicks`` has ``short_code, timestamp, created_epoch``; ``created_epoch`` is the
    same in all rows of a code.
    """
    clicks = clicks.withColumn("day", day_number(F.col("timestamp")))
    ordered = (clicks.select("short_code", "day", "timestamp", "created_epoch")
               .repartition("short_code", "day").sortWithinPartitions("short_code", "day", "timestamp"))
    steps = ordered.mapInPandas(lambda it: _functions(it, ttls),
                                "short_code string, lifetime int, day long, upto double, leaving double")
    created = clicks.groupBy("short_code").agg(F.max("created_epoch").alias("created_epoch"))
    ordered = (steps.join(created, "short_code").repartition("short_code", "lifetime")
               .sortWithinPartitions("short_code", "lifetime", "day", "upto"))
    entries = (ordered.mapInPandas(lambda it: _entries(it, ttls), "short_code string, lifetime int, day long, entering double")
               .groupBy("short_code", "day")
               .agg(F.array_sort(F.collect_list(F.struct("lifetime", "entering")))["entering"].alias("entering")))
    return clicks.join(entries, ["short_code", "day"])
