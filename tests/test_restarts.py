"""Jobs that stop at any write, and runs that only do what is new."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from eodspark import schemas
from eodspark.operators import indicators
from eodspark.plans.warehouse import Warehouse
from tests.builders import bars
from tests.compare import frames_match

SPLIT = dt.datetime(2025, 7, 1)
CLOCK = dt.datetime(2026, 1, 9, 10)
DERIVED = ("stock_indicators", "cross_sections", "sentiment_basic", "sentiment_index")


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, number: int) -> None:
    """Make the write of that number write its files and stop before it is complete."""
    put, seen = Warehouse._put, []

    def stopping(self, table, df, kind, *extra):
        path = put(self, table, df, kind, *extra)
        seen.append(table)
        if len(seen) == number:
            hadoop, fs = self._hadoop(f"{path}/_SUCCESS")
            fs.delete(hadoop, False)
            raise Stopped(table)
        return path

    monkeypatch.setattr(Warehouse, "_put", stopping)


def _until_done(monkeypatch, job, check) -> list[str]:
    """Repeat a job that stops one write later each time, until it gets through."""
    stops = []
    while True:
        with monkeypatch.context() as patched:
            _stop_at(patched, len(stops) + 1)
            try:
                job()
                return stops
            except Stopped as stop:
                stops.append(str(stop))
        check()


def test_later_bars_go_on_from_the_stored_state(spark):
    closes = [(10 + (i * i) % 7 + i / 4, 10.0 + i / 5) for i in range(300)]
    both = bars(spark, closes).union(bars(spark, closes[:90], code="600002.SH"))
    whole = indicators.stock_indicators(both)
    for cut in (1, 30, 251, 299):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=cut)
        earlier = indicators.stock_indicators(both.where(F.col("trade_date") < F.lit(day)), keep_state=True)
        states = earlier.where("series_state is not null").select("ts_code", "series_state")
        later = indicators.next_indicators(both.where(F.col("trade_date") >= F.lit(day)), states).drop("series_state")
        assert frames_match(later.toPandas(), whole.where(F.col("trade_date") >= F.lit(day)).toPandas(), rtol=0) == []


def test_a_merge_replaces_rows_by_key(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-merge-"))
    rows = lambda *days: bars(spark, [dict(ts_code="a", trade_date=d, close=v) for d, v in days])
    jan, feb, mar = (dt.date(2020, m, 5) for m in (1, 2, 3))
    wh.write("stock_bars", rows((jan, 1.0), (feb, 1.0), (feb.replace(day=1), 1.0)))
    wh.merge("stock_bars", rows((feb, 2.0), (mar, 2.0)), schemas.BAR_KEY)
    assert {r.trade_date: r.close for r in wh.read("stock_bars").collect()} == {jan: 1.0, feb: 2.0, feb.replace(day=1): 1.0, mar: 2.0}
    assert wh.read("stock_bars").count() == 4 and wh.read("stock_bars", feb).count() == 2
    assert [p.split("/")[-1] for p in wh.outdated("stock_bars")] == ["trade_month=2020-02"]
    wh.write("stock_bars", wh.read("stock_bars").where("close = 2"))
    assert wh.read("stock_bars").count() == 2 and len(wh.outdated("stock_bars")) == 4
