"""The instrument universe and the bars that belong to it.

The instrument table is one row per listed security: it is bounded by the
size of the market, not by the bar history, so joins against it are left to
Spark's planner, which broadcasts it while its measured size stays under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
beyond that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions import parse_yyyymmdd
from eodspark.schemas import BAR_COLUMNS

LISTED = "L"
UNKNOWN_LIST_DATE = dt.date(2005, 1, 1)


def listed_instruments(stock_list: DataFrame, status: str = LISTED) -> DataFrame:
    """Instrument snapshot: rows whose ``list_status`` is exactly ``status``.

    Text columns are copied unchanged; ``list_date`` becomes a DATE.
    """
    return stock_list.where(F.col("list_status") == F.lit(status)).select(
        "ts_code",
        "symbol",
        "name",
        "area",
        "industry",
        parse_yyyymmdd("list_date").alias("list_date"),
    )


def listed_universe(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep bars whose code is an instrument; a semi-join never repeats a bar."""
    return bars.join(instruments.select("ts_code"), "ts_code", "left_semi")


def lookup_list_date(codes: DataFrame, instruments: DataFrame, fallback: dt.date = UNKNOWN_LIST_DATE) -> DataFrame:
    """Listing date of every distinct code, or ``fallback`` for unknown codes.

    Codes match by plain equality, so ``.`` is an ordinary character.
    """
    distinct = codes.select("ts_code").distinct()
    dates = instruments.select("ts_code", "list_date")
    return distinct.join(dates, "ts_code", "left").select(
        "ts_code", F.coalesce(F.col("list_date"), F.lit(fallback)).alias("list_date")
    )


def bars_from_listing(bars: DataFrame, instruments: DataFrame, end_date: dt.date) -> DataFrame:
    """Bars of listed instruments dated from their listing date to ``end_date``."""
    dates = instruments.select("ts_code", F.col("list_date").alias("_list_date"))
    return (
        bars.join(dates, "ts_code")
        .where((F.col("trade_date") >= F.col("_list_date")) & (F.col("trade_date") <= F.lit(end_date)))
        .select(*BAR_COLUMNS)
    )


def cross_section(bars: DataFrame, date: dt.date) -> DataFrame:
    """All rows of one trading date."""
    return bars.where(F.col("trade_date") == F.lit(date))


# Reference SQL (DuckDB dialect) for the operators above.

LISTED_INSTRUMENTS_SQL = """
SELECT ts_code, symbol, name, area, industry,
       CASE WHEN regexp_full_match(list_date, '[0-9]{8}') THEN try_strptime(list_date, '%Y%m%d')::DATE END AS list_date
FROM stock_list WHERE list_status = 'L'
"""


def clean_listed_ctes() -> str:
    """CTEs ``valid``, ``clean``, ``listed`` and ``clean_listed``."""
    from eodspark.operators.cleaning import CLEAN_BARS_CTES

    return f"""{CLEAN_BARS_CTES},
listed AS ({LISTED_INSTRUMENTS_SQL}),
clean_listed AS (
  SELECT {", ".join(BAR_COLUMNS)} FROM clean WHERE ts_code IN (SELECT ts_code FROM listed)
)"""


CLEAN_LISTED_CTES = clean_listed_ctes()

LISTED_UNIVERSE_SQL = f"WITH {CLEAN_LISTED_CTES}\nSELECT * FROM clean_listed"

CROSS_SECTION_SQL = f"WITH {CLEAN_LISTED_CTES}\nSELECT * FROM clean_listed WHERE trade_date = DATE '2025-12-31'"

LOOKUP_LIST_DATE_SQL = f"""
WITH listed AS ({LISTED_INSTRUMENTS_SQL})
SELECT c.ts_code, coalesce(l.list_date, DATE '2005-01-01') AS list_date
FROM (SELECT DISTINCT ts_code FROM daily_bars) c LEFT JOIN listed l USING (ts_code)
"""

BACKFILL_STOCK_BARS_SQL = f"""
WITH {CLEAN_LISTED_CTES}
SELECT c.* FROM clean_listed c JOIN listed l USING (ts_code)
WHERE c.trade_date BETWEEN l.list_date AND DATE '2025-12-31'
"""

INGEST_INSTRUMENTS_SQL = LISTED_INSTRUMENTS_SQL
