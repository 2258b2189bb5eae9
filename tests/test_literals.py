"""Literal cases: warm-up boundaries, ties, zero divisors and the original
pipeline's quirks, on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from eodspark import schemas
from eodspark.operators import calendar as cal
from eodspark.operators import cleaning, indicators, resample, sentiment, signals, universe
from eodspark.operators.recurrences import series_recurrences
from tests.builders import bars, landed_bars, series_closes


def _r2(x):
    return None if x is None else round(x * 100) / 100


def test_recurrences_match_the_literal_vector():
    out, _ = series_recurrences(series_closes())
    expected = {
        7: (None, None, None, None, 52.27),
        12: (13.88, None, None, None, 68.57),
        13: (13.93, None, None, None, 52.26),
        33: (19.20, None, None, None, 67.00),
        34: (19.25, 1.81, 1.76, 0.10, 50.68),
        40: (20.95, 1.93, 1.78, 0.30, 66.98),
    }
    for bar, (ema12, diff, dea, macd, rsi) in expected.items():
        e12, _e24, _e50, d, signal, r = out[bar - 1]
        got_diff = _r2(d) if signal is not None else None
        got_dea = _r2(signal)
        got_macd = None if got_dea is None else _r2(2 * (got_diff - got_dea))
        assert (_r2(e12), got_diff, got_dea, got_macd, _r2(r)) == (ema12, diff, dea, macd, rsi)
    assert all(v is None for v in out[5][:5]) and out[5][5] is None


def test_index_indicators_on_the_literal_series(spark):
    df = bars(spark, [(c, c) for c in series_closes()])
    rows = indicators.index_indicators(df).orderBy("trade_date").collect()
    assert [rows[i]["ma5"] for i in (3, 4, 5, 6)] == [None, 13.35, 13.60, 13.05]
    assert rows[11]["ema12"] == 13.88 and rows[32]["ema12"] == 19.20
    assert (rows[33]["diff"], rows[33]["dea"], rows[33]["macd"]) == (1.81, 1.76, 0.10)
    assert rows[32]["diff"] is None and rows[6]["rsi1"] == 52.27 and rows[5]["rsi1"] is None


@pytest.mark.parametrize(
    "compat, rise, fall",
    [(False, [0, 0, 0, 1, 1], [1, 1, 0, 0, 0]), (True, [1, 1, 1, 1, 0], [0, 1, 1, 1, 1])],
)
def test_limit_flags_at_the_band_edges(spark, compat, rise, fall):
    df = bars(spark, [(c, 10.0) for c in (8.90, 9.00, 10.00, 11.00, 11.10)])
    rows = signals.limit_flags(df, compat=compat).orderBy("trade_date").collect()
    assert [r["rise_limit"] for r in rows] == rise
    assert [r["fall_limit"] for r in rows] == fall


def test_limit_up_streak_counts_bars(spark):
    closes = [11.0 if f else 10.0 for f in (1, 1, 0, 1, 1, 1, 0, 0, 1)]
    df = signals.limit_flags(bars(spark, [(c, 10.0) for c in closes]))
    rows = signals.limit_streaks(df).orderBy("trade_date").collect()
    assert [r["rise_limit_count"] for r in rows] == [1, 2, 0, 1, 2, 3, 0, 0, 1]


def test_direction_flags_ignore_zero_and_null(spark):
    df = bars(
        spark,
        [
            {"ts_code": "a", "trade_date": dt.date(2020, 1, 1), "close": 1.0, "pre_close": 1.0, "pct_chg": 0.0},
            {"ts_code": "a", "trade_date": dt.date(2020, 1, 2), "close": 1.0, "pre_close": 1.0, "pct_chg": None},
            {"ts_code": "a", "trade_date": dt.date(2020, 1, 3), "close": 1.0, "pre_close": 1.0, "pct_chg": 2.0},
            {"ts_code": "a", "trade_date": dt.date(2020, 1, 4), "close": 1.0, "pre_close": 1.0, "pct_chg": -2.0},
        ],
    )
    rows = signals.direction_flags(df).orderBy("trade_date").collect()
    assert [(r["rise"], r["fall"]) for r in rows] == [(0, 0), (0, 0), (1, 0), (0, 1)]


@pytest.mark.parametrize("compat, expected", [(False, 0), (True, 1)])
def test_trend_flags_on_a_short_series(spark, compat, expected):
    df = bars(spark, [(10.0 + i, 10.0) for i in range(10)])
    rows = indicators.stock_indicators(df, compat=compat).collect()
    assert {r["ema24_up"] for r in rows} == {expected}
    assert {r["ma120_up"] for r in rows} == {expected}


def test_compat_fills_warm_up_with_zero(spark):
    df = bars(spark, [(10.0 + i, 10.0) for i in range(10)])
    rows = indicators.stock_indicators(df, compat=True).collect()
    assert {r["ma20"] for r in rows} == {0.0}
    rows = indicators.stock_indicators(df).collect()
    assert {r["ma20"] for r in rows} == {None}


def test_breadth_counts_stocks_with_streaks_above_one(spark):
    rows = [
        (f"s{i}", dt.date(2020, 1, 2), 0, 0, 0, 0, streak, 0, 0)
        for i, streak in enumerate((0, 1, 2, 5))
    ]
    df = spark.createDataFrame(
        rows,
        "ts_code string, trade_date date, rise int, fall int, rise_limit int, fall_limit int, "
        "rise_limit_count long, ema24_up int, ma120_up int",
    )
    assert sentiment.market_breadth(df).first()["rise_limit_count"] == 2


def test_week_spanning_new_year_is_one_bar(spark):
    df = bars(
        spark,
        [
            {"ts_code": "a", "trade_date": dt.date(2018, 12, 31), "open": 1.0, "high": 2.0, "low": 0.5,
             "close": 1.5, "pre_close": 1.0, "change": 0.5, "vol": 10.0, "amount": 1.0},
            {"ts_code": "a", "trade_date": dt.date(2019, 1, 3), "open": None, "high": 3.0, "low": 1.0,
             "close": 2.0, "pre_close": 1.5, "change": 0.5, "vol": None, "amount": 2.0},
        ],
    )
    rows = resample.weekly_bars(df).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row["trade_date"] == dt.date(2019, 1, 3)
    assert (row["open"], row["high"], row["low"], row["close"], row["pre_close"]) == (1.0, 3.0, 0.5, 2.0, 1.0)
    assert (row["change"], row["vol"], row["amount"], row["pct_chg"]) == (1.0, 10.0, 3.0, 100.0)


def test_pending_days_respect_the_cutoff(spark):
    calendar = spark.createDataFrame(
        [("SSE", dt.date(2025, 12, d), 1) for d in (29, 30, 31)], schemas.CALENDAR
    )
    mark = dt.date(2025, 12, 1)
    before = cal.pending_days(calendar, mark, dt.datetime(2025, 12, 31, 16, 59))
    at = cal.pending_days(calendar, mark, dt.datetime(2025, 12, 31, 17, 0))
    assert dt.date(2025, 12, 31) not in {r[0] for r in before.collect()}
    assert dt.date(2025, 12, 31) in {r[0] for r in at.collect()}


def test_list_date_lookup_uses_plain_equality(spark):
    instruments = spark.createDataFrame(
        [("000001.SZ", "000001", "n", None, None, dt.date(2021, 4, 16))], schemas.INSTRUMENTS
    )
    codes = spark.createDataFrame([("000001.SZ",), ("000001XSZ",), ("999999.SH",)], "ts_code string")
    got = {r["ts_code"]: r["list_date"] for r in universe.lookup_list_date(codes, instruments).collect()}
    assert got == {
        "000001.SZ": dt.date(2021, 4, 16),
        "000001XSZ": dt.date(2005, 1, 1),
        "999999.SH": dt.date(2005, 1, 1),
    }


def test_sentiment_basic_defaults_and_drops(spark):
    day1, day2, day3 = dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 6)
    breadth = spark.createDataFrame(
        [(d, 1, 1, 0, 0, 0, 0, 0) for d in (day1, day2, day3)],
        "trade_date date, rise long, fall long, rise_limit long, fall_limit long, "
        "rise_limit_count long, ema24_up long, ma120_up long",
    )
    days = spark.createDataFrame([(d,) for d in (day1, day2, day3)], "trade_date date")
    bench = spark.createDataFrame(
        [(d, 1.0, 0.0, 1.0, 1.0, 1.0, 1.0) for d in (day1, day2)],
        "trade_date date, close double, pct_chg double, vol double, ema24 double, ma120 double, ma250 double",
    )
    stored_flows = spark.createDataFrame([(day2, None, None, None, None, None, None)], schemas.FLOWS)
    rows = {r["trade_date"]: r for r in sentiment.sentiment_basic(breadth, days, bench, stored_flows).collect()}
    assert set(rows) == {day1, day2}
    assert rows[day1]["north_money"] == 0.0
    assert rows[day2]["north_money"] is None


def test_sentiment_index_literal_table(spark):
    # Six consecutive sessions with fixed trend averages; expected scores
    # follow from the factor formulas by hand.
    table = [
        (100, 0, 100, 50, 50, 0, 0, 0, 50, 50, 0),
        (103, 3, 120, 80, 20, 9, 1, 2, 70, 60, 100),
        (100, -2.91, 80, 20, 80, 1, 3, 1, 40, 45, -200),
        (100, 0, 100, 0, 0, 0, 0, 0, 40, 45, 50),
        (101, 1, 150, 60, 40, 6, 2, 2, 60, 55, 50),
        (98, -2.97, 50, 10, 90, 0, 5, 0, 20, 30, -10),
    ]
    rows = [
        (dt.date(2020, 1, 1) + dt.timedelta(days=i), float(c), float(p), float(v), 100.0, 99.0, 102.0,
         r, f, rl, fl, rc, e, m, float(n))
        for i, (c, p, v, r, f, rl, fl, rc, e, m, n) in enumerate(table)
    ]
    basic = spark.createDataFrame(rows, schemas.SENTIMENT_BASIC)
    scored = sentiment.sentiment_index(basic).orderBy("trade_date").collect()
    assert [r["v"] for r in scored] == [-0.4, 2.4, -1.5, -0.4, 3.0, -2.4]
    assert [r["v_5"] for r in scored] == [None, None, None, None, 0.6, 0.2]
    fifth = scored[4]
    factors = [fifth[c] for c in schemas.FACTOR_COLUMNS if c != "north_money_v1"]
    assert factors == pytest.approx([3.35, 4.08, 5.0, 4.0, -3.0, 0.6, 1.5, 6.0, 4.6, 3.24, 4.0], abs=1e-12)
    assert fifth["north_money_v1"] is None


def test_trailing_means_need_five_values(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), None if i == 5 else float(i)) for i in range(8)]
    df = spark.createDataFrame(rows, "trade_date date, x double")
    got = [r["m"] for r in df.select("trade_date", sentiment.trailing_mean("x").alias("m")).orderBy("trade_date").collect()]
    assert got == [None, None, None, None, 2.0, None, None, None]


def test_quarantine_reasons_and_first_landing(spark):
    base = dict(ts_code="a", open=1.0, high=1.0, low=1.0, close=1.0, pre_close=1.0, landed_at=dt.datetime(2024, 1, 1))
    rows = [
        {**base, "trade_date": "20230230", "ingest_seq": 1},
        {**base, "trade_date": "20230301", "close": None, "ingest_seq": 2},
        {**base, "trade_date": "20230301", "close": float("nan"), "ingest_seq": 3},
        {**base, "trade_date": "20230301", "pre_close": 0.0, "ingest_seq": 4},
        {**base, "trade_date": "20230301", "close": 2.0, "amount": float("nan"), "ingest_seq": 6},
        {**base, "trade_date": "20230301", "close": 3.0, "ingest_seq": 5},
        {**base, "trade_date": "20230301", "close": 3.0, "ingest_seq": 5},
    ]
    landed = landed_bars(spark, rows)
    reasons = {r["ingest_seq"]: r["reason"] for r in cleaning.quarantine_bars(landed).collect()}
    assert reasons == {1: "bad_date", 2: "bad_close", 3: "bad_close", 4: "bad_pre_close"}
    clean = cleaning.dedupe_bars(landed).collect()
    assert [(r["ingest_seq"], r["close"]) for r in clean] == [(5, 3.0)]
    conflicts = cleaning.bar_conflicts(landed).collect()
    assert [(r["n_versions"], r["kept_close"], r["latest_close"]) for r in conflicts] == [(2, 3.0, 2.0)]
