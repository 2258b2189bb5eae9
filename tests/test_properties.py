"""Properties of the enrichment: independent of input order and partitioning,
and earlier rows never change when later bars arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eodspark import catalog
from eodspark.operators import cleaning, indicators, universe
from eodspark.schemas import BAR_COLUMNS
from eodspark.sources.landed import Landed
from tests.compare import frames_match


def _clean_listed(spark, folder):
    landed = Landed(spark, folder)
    clean = cleaning.dedupe_bars(landed.daily_bars()).select(*BAR_COLUMNS)
    return universe.listed_universe(clean, universe.listed_instruments(landed.stock_list()))


def test_enrichment_ignores_order_and_partitioning(spark, small):
    bars = _clean_listed(spark, small)
    expected = indicators.stock_indicators(bars).toPandas()
    shuffled = bars.repartition(5).orderBy(F.rand(7)).repartition(3)
    assert frames_match(indicators.stock_indicators(shuffled).toPandas(), expected) == []


def test_later_bars_never_change_earlier_rows(spark, small):
    bars = _clean_listed(spark, small)
    cut = dt.date(2019, 6, 30)
    full = indicators.stock_indicators(bars).where(F.col("trade_date") <= F.lit(cut)).toPandas()
    truncated = indicators.stock_indicators(bars.where(F.col("trade_date") <= F.lit(cut))).toPandas()
    assert len(full) > 0
    assert frames_match(truncated, full) == []


def test_dedupe_ignores_later_landings(spark, odd):
    landed = Landed(spark, odd).daily_bars()
    everything = cleaning.dedupe_bars(landed).toPandas()
    first_half = landed.where(F.col("ingest_seq") <= 7000)
    early = cleaning.dedupe_bars(first_half)
    keys = early.select("ts_code", "trade_date")
    later_view = cleaning.dedupe_bars(landed).join(keys, ["ts_code", "trade_date"], "left_semi").toPandas()
    assert frames_match(later_view, early.toPandas()) == []
    assert len(everything) >= len(later_view)


def test_append_stock_bars_equals_dedupe_for_any_split(spark, odd):
    expected = catalog.dedupe_bars(spark, odd).toPandas()
    for t in (dt.datetime(2015, 1, 1), dt.datetime(2025, 12, 1)):
        assert frames_match(catalog.append_stock_bars(spark, odd, t=t).toPandas(), expected) == []


def test_append_sentiment_basic_equals_the_full_table(spark, small):
    expected = catalog.sentiment_basic(spark, small).toPandas()
    got = catalog.append_sentiment_basic(spark, small, cut=dt.date(2020, 1, 1)).toPandas()
    assert frames_match(got, expected) == []
