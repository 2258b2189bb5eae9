"""The stored layers under one root folder.

Layers: raw (instruments, calendar, stock and index bars, flows, quarantine),
enriched (stock and index indicators, per-day cross-sections, the states from
which new bars are enriched) and sentiment (basic and index).

A table is a folder of numbered Parquet folders, one for each write. A write
either replaces all rows (``all``), replaces the months it holds (``months``) or
adds rows (``more``). It counts from the moment Spark marks the job as complete,
which is the last and smallest step, so a write that stops leaves the table as it
was. Folders that are no longer read stay until someone removes them;
:meth:`Warehouse.outdated` lists them. One job at a time may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark import schemas
from eodspark.sources.sinks import MONTH_COLUMN, by_month, month_of, read_table, write_table

TABLES = {
    "instruments": schemas.INSTRUMENTS,
    "calendar": schemas.CALENDAR,
    "stock_bars": schemas.BARS,
    "index_bars": schemas.BARS,
    "flows": schemas.STORED_FLOWS,
    "quarantine": schemas.QUARANTINE,
    "replaced_bars": schemas.BARS,
    "replaced_flows": schemas.STORED_FLOWS,
    "stock_indicators": schemas.STOCK_INDICATORS,
    "series_states": schemas.SERIES_STATES,
    "index_indicators": schemas.INDEX_INDICATORS,
    "cross_sections": schemas.STOCK_INDICATORS,
    "sentiment_basic": schemas.SENTIMENT_BASIC,
    "sentiment_index": schemas.SENTIMENT_INDEX,
    "refresh_from": schemas.REFRESH_FROM,
}

#: Tables in month folders, of which a run reads and replaces only some.
BY_MONTH = {"stock_bars", "stock_indicators", "cross_sections"}
# Tables written sorted by date within each file, so date-range reads skip row
# groups through their min/max statistics.
DATE_SORTED = {"index_bars", "index_indicators"}


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _hadoop(self, path: str):
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop, hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        """Names in a folder, in order; none if there is no such folder."""
        hadoop, fs = self._hadoop(path)
        return sorted(status.getPath().getName() for status in fs.listStatus(hadoop)) if fs.exists(hadoop) else []

    def _writes(self, table: str) -> list[tuple[str, list[str]]]:
        """The complete writes of a table, oldest first, with the names in each."""
        found = ((name, self._names(f"{self.path(table)}/{name}")) for name in self._names(self.path(table)))
        return [(name, inside) for name, inside in found if "_SUCCESS" in inside]

    def _live(self, table: str) -> dict[str, list[str]]:
        """The folders that hold the present rows, by month ('' for a table without months)."""
        live: dict[str, list[str]] = {}
        for name, inside in self._writes(table):
            if name.endswith("-all"):
                live = {}
            for part in [n for n in inside if n.startswith(MONTH_COLUMN)] if table in BY_MONTH else [""]:
                before = live.get(part, []) if name.endswith("-more") else []
                live[part] = [*before, f"{self.path(table)}/{name}/{part}"]
        return live

    def outdated(self, table: str) -> list[str]:
        """Folders that nothing reads any more, those of stopped writes included."""
        live = {path.rstrip("/") for paths in self._live(table).values() for path in paths}
        folders = []
        for name in self._names(self.path(table)):
            path = f"{self.path(table)}/{name}"
            months = [f"{path}/{n}" for n in self._names(path) if n.startswith(MONTH_COLUMN)]
            folders += [p for p in months or [path] if p not in live]
        return folders

    def exists(self, table: str) -> bool:
        return bool(self._writes(table))

    def read(self, table: str, since: date | None = None) -> DataFrame:
        """The present rows, or those dated from ``since`` on; earlier months aren't opened."""
        first = f"{MONTH_COLUMN}={since:%Y-%m}" if since and table in BY_MONTH else ""
        paths = [path for part, paths in self._live(table).items() if part >= first for path in paths]
        if not paths:
            return self.spark.createDataFrame([], TABLES[table])
        rows = self.spark.read.schema(TABLES[table]).parquet(*paths)
        return rows.where(F.col("trade_date") >= F.lit(since)) if since else rows

    def _put(self, table: str, df: DataFrame, kind: str, *extra: str) -> str:
        rows = df.select(*TABLES[table].fieldNames(), *extra)
        number = max((int(name.split("-")[0]) for name in self._names(self.path(table))), default=0) + 1
        path = f"{self.path(table)}/{number:08d}-{kind}"
        if table in BY_MONTH:
            by_month(rows).write.partitionBy(MONTH_COLUMN).parquet(path)
        else:
            write_table(rows.sortWithinPartitions("trade_date") if table in DATE_SORTED else rows, path)
        return path

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all rows; ``df`` may read the table itself."""
        self._put(table, df, "all")

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """:meth:`replace`, and return the table read back, which also cuts the lineage."""
        self.replace(table, df)
        return self.read(table)

    def write_with(self, table: str, df: DataFrame, column: str) -> DataFrame:
        """:meth:`write` for rows with one more column; returns the table read back with it.

        The column stays in the files, but later reads leave it out.
        """
        path = self._put(table, df, "all", column)
        return self.spark.read.schema(df.select(*TABLES[table].fieldNames(), column).schema).parquet(path)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Add rows to a table without touching the stored ones; returns them read back."""
        return self.spark.read.schema(TABLES[table]).parquet(self._put(table, df, "more"))

    def merge(self, table: str, rows: DataFrame, key: list[str]) -> None:
        """Add rows to a table in months; stored rows of the same key are replaced.

        Months where nothing is replaced only get the new rows. The others are
        written again, and first: what a stop then leaves out is new.
        """
        month = month_of("trade_date")
        touched = {r[0] for r in rows.select(month).distinct().collect()}
        if not touched:
            return
        stored, keys = self.read(table, date.fromisoformat(f"{min(touched)}-01")), rows.select(*key)
        replaced = {r[0] for r in stored.join(keys, key, "left_semi").select(month).distinct().collect()}
        if replaced:
            kept = stored.join(keys, key, "left_anti")
            self._put(table, rows.unionByName(kept).where(month.isin(*replaced)), "months")
        if touched - replaced:
            self._put(table, rows.where(month.isin(*(touched - replaced))), "more")

    @contextmanager
    def scratch(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """A function that stores rows for the time of a job; they are removed at its end."""
        base = f"{self.root.rstrip('/')}/_scratch-{uuid.uuid4().hex[:12]}"
        count = 0

        def store(df: DataFrame) -> DataFrame:
            nonlocal count
            count += 1
            write_table(df, f"{base}/{count}")
            return read_table(self.spark, f"{base}/{count}", df.schema)

        try:
            yield store
        finally:
            hadoop, fs = self._hadoop(base)
            fs.delete(hadoop, True)
