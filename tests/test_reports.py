"""Literal cases for the run history, industry breadth and flow reconciliation reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from eodspark.operators import performance, sectors, signals
from tests.builders import bars

D0 = dt.date(2020, 1, 1)


def _day(i: int) -> dt.date:
    return D0 + dt.timedelta(days=i)


def test_streak_history_lists_completed_and_running_runs(spark):
    # pre_close 10: limit-up at 11.00; bar 3 falls, bar 7 has no previous close.
    closes = [(11.0, 10.0), (11.0, 10.0), (9.5, 10.0), (11.0, 10.0), (11.1, 10.0), (10.0, 10.0), (11.0, None), (11.0, 10.0)]
    flagged = signals.limit_flags(bars(spark, closes))
    got = sorted(tuple(r) for r in signals.streak_history(flagged).select("start_date", "end_date", "length", "ongoing").collect())
    assert got == [
        (_day(0), _day(1), 2, False),
        (_day(3), _day(4), 2, False),
        (_day(7), _day(7), 1, True),
    ]


def test_streak_history_keeps_instruments_apart(spark):
    a = bars(spark, [(11.0, 10.0), (11.0, 10.0)], code="600001.SH")
    b = bars(spark, [(11.0, 10.0), (10.0, 10.0)], code="600002.SH")
    runs = signals.streak_history(signals.limit_flags(a.unionByName(b)))
    got = sorted((r["ts_code"], r["length"], r["ongoing"]) for r in runs.collect())
    assert got == [("600001.SH", 2, True), ("600002.SH", 1, False)]


def test_sector_breadth_groups_by_industry_and_drops_unlisted(spark):
    rows = (
        bars(spark, [(11.0, 10.0), (9.0, 10.0)], code="600001.SH")
        .unionByName(bars(spark, [(10.5, 10.0), (10.5, 10.5)], code="600002.SH"))
        .unionByName(bars(spark, [(9.0, 10.0)], code="600003.SH"))
        .unionByName(bars(spark, [(11.0, 10.0)], code="600009.SH"))
    )
    flagged = signals.limit_flags(signals.direction_flags(rows))
    instruments = spark.createDataFrame(
        [("600001.SH", "银行"), ("600002.SH", "银行"), ("600003.SH", None)],
        StructType([StructField("ts_code", StringType()), StructField("industry", StringType())]),
    )
    got = {
        (r["trade_date"], r["industry"]): (r["stocks"], r["rise"], r["fall"], r["rise_limit"], r["fall_limit"], r["limit_up_share"])
        for r in sectors.sector_breadth(flagged, instruments).collect()
    }
    assert got == {
        (_day(0), "银行"): (2, 2, 0, 1, 0, 0.5),
        (_day(1), "银行"): (2, 0, 1, 0, 1, 0.0),
        (_day(0), None): (1, 0, 1, 0, 1, 0.0),
    }


def test_board_limit_flags_use_each_boards_band(spark):
    main = bars(spark, [(11.0, 10.0), (11.0, 10.0), (9.0, 10.0)], code="600001.SH")
    growth = bars(spark, [(14.4, 10.0), (11.0, 10.0), (12.0, 10.0), (8.0, 10.0)], code="300001.SZ")
    boards = spark.createDataFrame(
        [("600001.SH", "主板", dt.date(2010, 1, 4)), ("300001.SZ", "创业板", _day(0))],
        "ts_code string, market string, list_date date",
    )
    got = {
        (r["ts_code"], r["trade_date"]): (r["band"], r["rise_limit"], r["fall_limit"])
        for r in signals.board_limit_flags(main.unionByName(growth), boards).collect()
    }
    assert got == {
        ("600001.SH", _day(0)): (0.1, 1, 0),
        ("600001.SH", _day(1)): (0.1, 1, 0),
        ("600001.SH", _day(2)): (0.1, 0, 1),
        ("300001.SZ", _day(0)): (0.44, 1, 0),
        ("300001.SZ", _day(1)): (0.2, 0, 0),
        ("300001.SZ", _day(2)): (0.2, 1, 0),
        ("300001.SZ", _day(3)): (0.2, 0, 1),
    }


def test_adjusted_prices_heed_only_quarantined_days_between_bars(spark):
    # Each close is 10.00 and each later pre_close 9.00; bars on days 0, 1, 3 and 4.
    rows = bars(spark, [(10.0, 9.0)] * 5).where(F.col("trade_date") != F.lit(_day(2)))
    days = [_day(1), _day(2), _day(2), _day(4), _day(6)]
    marks = spark.createDataFrame([("600001.SH", d.strftime("%Y%m%d")) for d in days] + [("600009.SH", "20200101")], "ts_code string, trade_date string")
    adjusted = performance.adjusted_bars(rows, marks)
    found = {r["trade_date"]: round(r["factor"], 6) for r in adjusted.collect()}
    assert found == {_day(0): 0.81, _day(1): 0.9, _day(3): 0.9, _day(4): 1.0}


def test_adjusted_prices_take_the_bars_once(spark):
    rows = bars(spark, [(10.0, 9.0)] * 3)
    marks = spark.createDataFrame([], "ts_code string, trade_date string")
    plan = performance.adjusted_bars(rows, marks)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
