"""Building the raw stored tables from landed extracts.

Raw bars are the clean bars (first valid landing per session). Stock bars are
kept from each listed instrument's listing date; index bars for the tracked
indices from the first open day of the sentiment history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.operators.cleaning import dedupe_bars, valid_bars
from eodspark.operators.universe import bars_from_listing
from eodspark.schemas import BAR_COLUMNS

# The tracked indices: CSI 300, SZSE Component, ChiNext and the SSE Composite benchmark.
TRACKED_INDICES = ("000300.SH", "399001.SZ", "399006.SZ", "000001.SH")


def wall_clock(t: dt.datetime) -> Column:
    """A time without zone, comparable with landing times whatever the session's zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def landed_before(landed: DataFrame, t: dt.datetime) -> DataFrame:
    return landed.where(F.col("landed_at") < wall_clock(t))


def landed_from(landed: DataFrame, t: dt.datetime) -> DataFrame:
    return landed.where(F.col("landed_at") >= wall_clock(t))


def backfill_stock_bars(landed_bars: DataFrame, instruments: DataFrame, end_date: dt.date) -> DataFrame:
    """Clean bars of listed instruments from their listing date to ``end_date``."""
    return bars_from_listing(dedupe_bars(landed_bars).select(*BAR_COLUMNS), instruments, end_date)


def tracked_index_rows(landed_index: DataFrame, codes=TRACKED_INDICES) -> DataFrame:
    """Landed rows of the tracked codes (exact match; the filter reaches the scan)."""
    return landed_index.where(F.col("ts_code").isin(list(codes)))


def backfill_index_bars(
    landed_index: DataFrame, start: dt.date, end_date: dt.date, codes=TRACKED_INDICES
) -> DataFrame:
    """Clean bars of the tracked indices dated from ``start`` to ``end_date``."""
    clean = dedupe_bars(tracked_index_rows(landed_index, codes)).select(*BAR_COLUMNS)
    return clean.where(F.col("trade_date").between(F.lit(start), F.lit(end_date)))


def new_codes(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Codes in the feed with no stored row at all."""
    return feed.select("ts_code").distinct().join(stored.select("ts_code").distinct(), "ts_code", "left_anti")


__all__ = [
    "TRACKED_INDICES",
    "backfill_index_bars",
    "backfill_stock_bars",
    "landed_before",
    "landed_from",
    "new_codes",
    "tracked_index_rows",
    "valid_bars",
]


# Reference SQL (DuckDB dialect) for the operators above.


def _index_ctes() -> str:
    from eodspark.operators.calendar import SSE_CALENDAR_CTE
    from eodspark.operators.cleaning import clean_bars_ctes

    codes = ", ".join(f"'{c}'" for c in TRACKED_INDICES)
    return f"""tracked AS (SELECT * FROM index_daily WHERE ts_code IN ({codes})),
{clean_bars_ctes("tracked", "i_")},
{SSE_CALENDAR_CTE},
index_bars AS (
  SELECT {", ".join(BAR_COLUMNS)} FROM i_clean
  WHERE trade_date BETWEEN (SELECT min(cal_date) FROM sse WHERE is_open = 1 AND cal_date > DATE '2005-01-01')
                       AND DATE '2025-12-31'
)"""


INDEX_BARS_CTES = _index_ctes()

BACKFILL_INDEX_BARS_SQL = f"WITH {INDEX_BARS_CTES}\nSELECT * FROM index_bars"

INDEX_CLOSE_SERIES_SQL = f"WITH {INDEX_BARS_CTES}\nSELECT trade_date, close FROM index_bars WHERE ts_code = '000300.SH'"


def _append_index_sql() -> str:
    from eodspark.operators.cleaning import clean_bars_ctes

    codes = ", ".join(f"'{c}'" for c in TRACKED_INDICES)
    return f"""WITH tracked AS (SELECT * FROM index_daily WHERE ts_code IN ({codes})),
before AS (SELECT * FROM tracked WHERE landed_at < TIMESTAMP '2008-01-01 00:00:00'),
since AS (SELECT * FROM tracked WHERE landed_at >= TIMESTAMP '2008-01-01 00:00:00'),
{clean_bars_ctes("before", "b_")},
{clean_bars_ctes("since", "n_")}
SELECT {", ".join(BAR_COLUMNS)}, ingest_seq FROM b_clean
UNION ALL
SELECT {", ".join(BAR_COLUMNS)}, ingest_seq FROM n_clean n
WHERE n.ts_code IN (SELECT ts_code FROM b_clean)
  AND NOT EXISTS (SELECT 1 FROM b_clean b WHERE b.ts_code = n.ts_code AND b.trade_date = n.trade_date)"""


APPEND_INDEX_BARS_SQL = _append_index_sql()


def _new_listings_sql() -> str:
    from eodspark.operators.cleaning import CLEAN_BARS_CTES
    from eodspark.operators.universe import LISTED_INSTRUMENTS_SQL

    return f"""WITH {CLEAN_BARS_CTES},
listed AS ({LISTED_INSTRUMENTS_SQL}),
new_codes AS (
  SELECT DISTINCT ts_code FROM valid WHERE landed_at >= TIMESTAMP '2025-07-01 00:00:00'
  EXCEPT
  SELECT DISTINCT ts_code FROM valid WHERE landed_at < TIMESTAMP '2025-07-01 00:00:00'
)
SELECT {", ".join("c." + x for x in BAR_COLUMNS)} FROM clean c
JOIN new_codes USING (ts_code)
LEFT JOIN listed l USING (ts_code)
WHERE c.trade_date >= coalesce(l.list_date, DATE '2005-01-01')"""


BACKFILL_NEW_LISTINGS_SQL = _new_listings_sql()
