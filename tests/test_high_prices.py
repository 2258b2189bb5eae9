"""Prices above 10^15, as a long run of limit-up closes leads to, pass through every job."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from eodspark import catalog
from eodspark.operators import indicators
from eodspark.reference_sql import REFERENCE_SQL
from tests.builders import bars
from tests.compare import duckdb_over, frames_match
from tests.soaring import write_soaring_extracts


@pytest.fixture(scope="module")
def soaring() -> str:
    return write_soaring_extracts(tempfile.mkdtemp(prefix="run-soaring-"))


def test_averages_of_high_prices_are_exact(spark):
    closes = [4008101817891022.5, 4008101817891023.5, 1.25, 3373327251881.15, 0.01, 7.77, 1e20]
    rows = indicators.with_moving_averages(bars(spark, [(c, c) for c in closes])).orderBy("trade_date").collect()
    exact = lambda window: float(round(sum(Decimal(repr(c)) for c in window) / 5, 2))
    assert [r["ma5"] for r in rows] == [None] * 4 + [exact(closes[i - 4 : i + 1]) for i in (4, 5, 6)]


JOBS = [
    "above_trend_flags",
    "append_sentiment_basic",
    "export_sentiment_report",
    "full_build",
    "hot_days",
    "market_breadth",
    "moving_averages",
    "overlay_series",
    "sentiment_basic",
    "sentiment_index",
    "sentiment_index_compat",
    "sentiment_trailing_means",
    "stock_indicators",
    "stock_indicators_compat",
    "write_by_date",
    "write_by_instrument",
]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_take_high_prices(spark, soaring, name):
    found = getattr(catalog, name)(spark, soaring).toPandas()
    assert frames_match(found, duckdb_over(soaring).execute(REFERENCE_SQL[name]).df()) == []


def test_forecast_takes_high_prices(spark, soaring):
    scores = catalog.limit_up_forecast(spark, soaring, split=dt.date(2025, 12, 1)).toPandas()
    assert set(scores["ts_code"]) == {"600001.SH", "600002.SH"}


FIRST = dt.date(2025, 12, 1)
