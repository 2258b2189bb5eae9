"""A store that lives on: new days and listings, stops, replays and rewrites."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

import pytest

from eodspark import schemas
from eodspark.operators.ingest import landed_before
from eodspark.plans import jobs
from eodspark.plans.warehouse import Warehouse
from eodspark.sources import sinks
from eodspark.sources.landed import Landed
from eodspark.streaming.ingest import ingest_batch, stored_bars
from tests.builders import bars, landed_bars

SPLIT = dt.datetime(2025, 7, 1)


def _store(spark, src) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-live-"))
    jobs.full_build(src, wh)
    return wh


def test_rewrite_by_instrument_drops_instruments_that_are_gone(spark):
    path = tempfile.mkdtemp(prefix="run-series-") + "/series"
    both = bars(spark, [(10.0, 9.0)]).union(bars(spark, [(5.0, 5.0)], code="600002.SH"))
    sinks.write_by_instrument(both, path)
    sinks.write_by_instrument(both.where("ts_code = '600002.SH'"), path)
    assert [r.ts_code for r in spark.read.parquet(path).collect()] == ["600002.SH"]


def test_repaired_flows_replace_only_their_dates(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-flows-"))
    day = lambda d: dt.date(2020, 1, d)
    wh.write("flows", spark.createDataFrame([(day(d), *[1.0] * 6, True) for d in (1, 2, 9)], schemas.STORED_FLOWS))
    landed = [(f"2020010{d}", None, *[v] * 5, seq) for d, v, seq in ((2, 5.0, 1), (2, 6.0, 4), (3, 5.0, 2), (8, 5.0, 3))]
    hsgt = spark.createDataFrame(landed, schemas.LANDED_FLOWS)
    for _ in range(2):
        found = {r.trade_date.day: (r.ggt_ss, r.hgt, r.reloaded) for r in jobs.repair_flows(hsgt, wh, day(7)).collect()}
        assert found == {1: (1.0, 1.0, False), 2: (None, 5.0, True), 3: (None, 5.0, True), 9: (1.0, 1.0, False)}
    assert jobs.pending_refresh(wh) == day(2)


def test_landing_times_do_not_depend_on_the_session_zone(spark, small):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), set()
    try:
        for name in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.add(landed_before(Landed(spark, small).daily_bars(), SPLIT).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == 1


def test_stored_bars_keep_the_first_landing_whatever_the_file_order(spark):
    base = tempfile.mkdtemp(prefix="run-order-")
    row = dict(ts_code="600001.SH", trade_date="20200102", open=9.0, high=12.0, low=8.0, pre_close=10.0, change=1.0, pct_chg=10.0, vol=1.0, amount=1.0)
    for seq, close in ((7, 11.0), (3, 10.5), (9, 9.5)):
        landed = landed_bars(spark, [row | dict(close=close, ingest_seq=seq, landed_at=dt.datetime(2020, 1, 2, 18))])
        ingest_batch(landed, f"{base}/bars", f"{base}/quarantine")
    assert [(r.ingest_seq, r.close) for r in stored_bars(spark, f"{base}/bars").collect()] == [(3, 10.5)]
