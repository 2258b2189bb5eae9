"""Small hand-built inputs for literal tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eodspark import schemas


def bars(spark: SparkSession, rows, code: str = "600001.SH", start: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Stored bars from ``(close, pre_close)`` pairs on consecutive days, or from full dicts."""
    out = []
    for i, row in enumerate(rows):
        if isinstance(row, dict):
            values = {c: None for c in schemas.BARS.fieldNames()}
            values.update(row)
        else:
            close, pre_close = row
            change = None if pre_close is None else close - pre_close
            pct = None if pre_close is None else change / pre_close * 100
            values = dict(
                ts_code=code, trade_date=start + dt.timedelta(days=i), open=close, high=close, low=close,
                close=close, pre_close=pre_close, change=change, pct_chg=pct, vol=100.0, amount=1000.0,
            )
        out.append(tuple(values[c] for c in schemas.BARS.fieldNames()))
    return spark.createDataFrame(out, schemas.BARS)


def landed_bars(spark: SparkSession, rows) -> DataFrame:
    """Landed bar rows from dicts; absent columns are NULL."""
    names = schemas.LANDED_BARS.fieldNames()
    out = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(out, schemas.LANDED_BARS)


def series_closes(n: int = 40):
    """The literal test series ``close_i = 10 + (i*i mod 7) + i/4`` for bars 1..n."""
    return [10 + (i * i) % 7 + i / 4 for i in range(1, n + 1)]
