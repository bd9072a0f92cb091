"""Tables that successive runs carry on.

A run writes its rows into folders of its own.  Then it publishes one list that
names the folders of every table, so readers see all of a run or nothing of it.
A run that failed halfway leaves folders that no list names, and can simply be
repeated.  A run is known by its name: repeating a published one changes nothing.
One run at a time may write.

Rows are either added, or replace whole parts of a table.  A part is a value of
the column ``part``, such as a day or a range of codes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkpulse.sources.tables import list_folder

_LIST = "table string, part string, folder string"
_RUNS = "_runs"  # in the list: the names of the published runs


def _schema(columns: str | T.StructType) -> T.StructType:
    return T.StructType.fromDDL(columns) if isinstance(columns, str) else columns


class RunTables:
    """The tables below ``root``, a folder that the whole cluster shares."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _published(self) -> tuple[int, dict[tuple[str, str], str]]:
        """Number of the newest list, and the folder of each table's part."""
        names = list_folder(self.spark, f"{self.root}/_published")
        for name in sorted(names, reverse=True):
            path = f"{self.root}/_published/{name}"
            if "_SUCCESS" in list_folder(self.spark, path):
                rows = self.spark.read.schema(_LIST).parquet(path).collect()
                return int(name.split("-")[0]), {(r["table"], r["part"]): r["folder"] for r in rows}
        return 0, {}

    def has_run(self, run: str) -> bool:
        return (_RUNS, run) in self._published()[1]

    def read(self, table: str, columns: str | T.StructType, parts: Iterable[str] | None = None) -> DataFrame:
        """The published rows, of all parts or the given ones; an empty table if there are none."""
        folders = {part: folder for (name, part), folder in self._published()[1].items() if name == table}
        wanted = folders.values() if parts is None else [folders[p] for p in parts if p in folders]
        if not wanted:
            return self.spark.createDataFrame([], _schema(columns))
        return self.spark.read.schema(_schema(columns)).parquet(*wanted)

    def publish(self, run: str, add: dict[str, DataFrame] | None = None, replace: dict[str, DataFrame] | None = None,
                drop: dict[str, Iterable[str]] | None = None) -> bool:
        """Store the rows of ``run``; false if it is published already.

        ``replace`` holds rows with a column ``part``, which isn't stored; its
        values may have letters, digits, ``-`` and ``_``.  ``drop`` names parts
        whose old rows go even if ``replace`` has no row for them.
        """
        number, folders = self._published()
        if (_RUNS, run) in folders:
            return False
        own = uuid.uuid4().hex
        for table, parts in (drop or {}).items():
            for part in parts:
                folders.pop((table, part), None)
        for table, rows in (add or {}).items():
            path = f"{self.root}/{table}/{own}"
            rows.write.parquet(path)
            folders[table, own] = path
        for table, rows in (replace or {}).items():
            path = f"{self.root}/{table}/{own}"
            rows.hint("rebalance", "part").write.partitionBy("part").parquet(path)
            for name in list_folder(self.spark, path):
                if name.startswith("part="):
                    folders[table, name.removeprefix("part=")] = f"{path}/{name}"
        folders[_RUNS, run] = ""
        rows = [(table, part, folder) for (table, part), folder in folders.items()]
        (self.spark.createDataFrame(rows, _LIST).coalesce(1)
         .write.parquet(f"{self.root}/_published/{number + 1:010d}-{own}"))
        return True
