"""The limit-up forecast: its quality on later sessions, and what it may not look at."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from eodspark import catalog
from eodspark.operators import forecast, indicators
from tests.builders import bars

SPLIT = dt.date(2020, 2, 1)


def _labelled(spark, rows):
    return forecast.labelled_bars(indicators.stock_indicators(bars(spark, rows)))


def test_forecast_beats_the_constant_one(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    split = dt.date(2023, 1, 1)
    found = catalog.limit_up_forecast(spark, folder, split).cache()
    assert found.where("p is null or isnan(p) or p < 0 or p > 1").count() == 0
    assert found.count() == catalog.listed_universe(spark, folder).where(F.col("trade_date") >= F.lit(split)).count()
    known = forecast.labelled_bars(catalog.stock_indicators(spark, folder)).where(F.col("next_date") < F.lit(split))
    constant = known.agg(F.avg("y")).first()[0]
    error, plain = found.where("y is not null").agg(F.avg(F.pow(F.col("p") - F.col("y"), 2)), F.avg(F.pow(F.lit(constant) - F.col("y"), 2))).first()
    assert error <= 0.9 * plain, (error, plain)


def test_later_bars_change_no_score(spark):
    rows = [(11.0, 10.0) if i % 7 < 3 else (10.0, 10.0) for i in range(60)]
    model = forecast.learn(_labelled(spark, rows), SPLIT)
    score = lambda given: {r.trade_date: (r.p, r.y) for r in forecast.score(model, _labelled(spark, given), SPLIT).collect()}
    whole, short = score(rows), score(rows[:45])
    assert len(whole) == 29 and len(short) == 14
    assert all(whole[day][0] == p for day, (p, _) in short.items())
    assert short[max(short)][1] is None and whole[max(short)][1] is not None


def test_without_earlier_bars_the_forecast_is_even(spark):
    labelled = _labelled(spark, [(11.0, 10.0), (10.0, None)])
    model = forecast.learn(labelled, dt.date(2019, 1, 1))
    assert [round(r.p, 6) for r in forecast.score(model, labelled, dt.date(2019, 1, 1)).collect()] == [0.5, 0.5]
    assert forecast.score(model, labelled.limit(0), SPLIT).count() == 0
