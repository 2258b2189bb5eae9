"""Landed extracts with a stock that closed limit-up for more than a year."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from eodspark import schemas

#: The last sessions of 2025 that the extracts cover, enough for prices above 10^15.
SESSIONS = 370


def _bars(days, code: str, closes, first_seq: int) -> pd.DataFrame:
    close = pd.Series(closes).round(2)
    before = close.shift(fill_value=closes[0])
    frame = pd.DataFrame({"ts_code": code, "trade_date": days.strftime("%Y%m%d"), "close": close, "pre_close": before})
    frame = frame.assign(open=close, high=close, low=close, change=close - before, pct_chg=(close / before - 1) * 100)
    frame = frame.assign(vol=1000.0 + np.arange(len(days)) % 7, amount=5000.0, ingest_seq=first_seq + np.arange(len(days)))
    return frame.assign(landed_at=(days + dt.timedelta(hours=17)).astype("datetime64[us]"))


def write_soaring_extracts(folder: str) -> str:
    """Two stocks and the benchmark, made up for the tests; one stock rises by 11 % a day."""
    days = pd.bdate_range(end="2025-12-31", periods=SESSIONS)
    i = np.arange(SESSIONS)
    wave = 10 + i * i % 7 + i / 4
    soaring = _bars(days, "600001.SH", 10 * 1.11**i, 1)
    steady = _bars(days, "600002.SH", wave, 10_000)
    resent = steady.tail(3).assign(close=lambda rows: rows["pre_close"] * 0.95, pct_chg=-5.0, ingest_seq=[20_000, 20_001, 20_002])
    index = _bars(days, "000001.SH", 3000 + wave, 1)
    stock = lambda code: {"ts_code": code, "symbol": code[:6], "name": code, "market": "主板", "list_status": "L", "list_date": "20200101"}
    tables = {
        "daily_bars": (pd.concat([soaring, steady, resent]), schemas.LANDED_BARS),
        "index_daily": (index, schemas.LANDED_BARS),
        "stock_list": (pd.DataFrame(map(stock, ("600001.SH", "600002.SH"))), schemas.LANDED_STOCK_LIST),
        "trade_calendar": (pd.DataFrame({"exchange": "SSE", "cal_date": days.strftime("%Y%m%d"), "is_open": 1}), schemas.LANDED_CALENDAR),
        "hsgt_flows": (pd.DataFrame({"trade_date": days.strftime("%Y%m%d"), "north_money": wave, "ingest_seq": i}), schemas.LANDED_FLOWS),
        "flow_pages": (pd.DataFrame(columns=schemas.LANDED_FLOW_PAGES.names, dtype=object), schemas.LANDED_FLOW_PAGES),
    }
    kinds = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(), "int": pa.int32(), "timestamp_ntz": pa.timestamp("us")}
    for name, (frame, schema) in tables.items():
        types = pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])
        frame = frame.reindex(columns=schema.names)
        pq.write_table(pa.Table.from_pandas(frame, types, preserve_index=False), os.path.join(folder, f"{name}.parquet"))
    return folder
