"""Trading calendar logic: open days, bounds, high-water marks and pending days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions import parse_yyyymmdd

HISTORY_START = dt.date(2005, 1, 1)
CALENDAR_START = dt.date(1990, 12, 19)
DEFAULT_CUTOFF = dt.time(17, 0)
SHANGHAI = "SSE"


def exchange_calendar(trade_calendar: DataFrame, exchange: str = SHANGHAI) -> DataFrame:
    """One row per day of one exchange, ``cal_date`` as DATE; repeated extract rows collapse."""
    return (
        trade_calendar.where(F.col("exchange") == F.lit(exchange))
        .select("exchange", parse_yyyymmdd("cal_date").alias("cal_date"), "is_open")
        .dropDuplicates(["cal_date"])
    )


def calendar_snapshot(calendar: DataFrame, end_date: dt.date, start: dt.date = CALENDAR_START) -> DataFrame:
    """Open and closed days from ``start`` to ``end_date``; missing days stay missing."""
    return calendar.where(F.col("cal_date").between(F.lit(start), F.lit(end_date)))


def open_days(calendar: DataFrame, after: dt.date = HISTORY_START) -> DataFrame:
    """Open days strictly after ``after`` (future open days included)."""
    return (
        calendar.where((F.col("is_open") > 0) & (F.col("cal_date") > F.lit(after)))
        .select(F.col("cal_date").alias("trade_date"))
        .distinct()
    )


def calendar_bounds(calendar: DataFrame, after: dt.date = HISTORY_START) -> DataFrame:
    """First open day after ``after`` and the latest open day of the whole calendar."""
    is_open = F.col("is_open") > 0
    return calendar.agg(
        F.min(F.when(is_open & (F.col("cal_date") > F.lit(after)), F.col("cal_date"))).alias("first_open"),
        F.max(F.when(is_open, F.col("cal_date"))).alias("last_open"),
    )


def high_water_mark(table: DataFrame, fallback: dt.date = HISTORY_START, column: str = "trade_date") -> DataFrame:
    """Latest stored date of a layer, or ``fallback`` when the layer is empty."""
    return table.agg(F.coalesce(F.max(column), F.lit(fallback)).alias("mark"))


def last_processable_day(as_of: dt.datetime, cutoff: dt.time = DEFAULT_CUTOFF) -> dt.date:
    """The clock's own day counts once its data is final, at ``cutoff``."""
    today = as_of.date()
    return today if as_of.time() >= cutoff else today - dt.timedelta(days=1)


def pending_days(
    calendar: DataFrame, mark: dt.date, as_of: dt.datetime, cutoff: dt.time = DEFAULT_CUTOFF
) -> DataFrame:
    """Open days after ``mark`` up to the clock, today only from ``cutoff`` on."""
    last = last_processable_day(as_of, cutoff)
    return (
        calendar.where(
            (F.col("is_open") > 0) & (F.col("cal_date") > F.lit(mark)) & (F.col("cal_date") <= F.lit(last))
        )
        .select(F.col("cal_date").alias("trade_date"))
        .distinct()
    )


# Reference SQL (DuckDB dialect) for the operators above.

SSE_CALENDAR_CTE = """sse AS (
  SELECT DISTINCT exchange, try_strptime(cal_date, '%Y%m%d')::DATE AS cal_date, is_open
  FROM trade_calendar WHERE exchange = 'SSE'
)"""

OPEN_DAYS_SQL = f"""WITH {SSE_CALENDAR_CTE}
SELECT DISTINCT cal_date AS trade_date FROM sse WHERE is_open > 0 AND cal_date > DATE '2005-01-01'"""

CALENDAR_BOUNDS_SQL = f"""WITH {SSE_CALENDAR_CTE}
SELECT min(cal_date) FILTER (WHERE is_open > 0 AND cal_date > DATE '2005-01-01') AS first_open,
       max(cal_date) FILTER (WHERE is_open > 0) AS last_open
FROM sse"""

INGEST_CALENDAR_SQL = f"""WITH {SSE_CALENDAR_CTE}
SELECT exchange, cal_date, is_open FROM sse
WHERE cal_date BETWEEN DATE '1990-12-19' AND DATE '2025-12-31'"""

BENCHMARK_MARK_SQL = """
SELECT coalesce(max(try_strptime(trade_date, '%Y%m%d')::DATE), DATE '2005-01-01') AS mark
FROM index_daily
WHERE ts_code = '000001.SH' AND regexp_full_match(trade_date, '[0-9]{8}')
  AND close IS NOT NULL AND NOT isnan(close) AND close > 0
  AND pre_close IS NOT NULL AND NOT isnan(pre_close) AND pre_close > 0
"""

PENDING_DAYS_SQL = f"""WITH {SSE_CALENDAR_CTE}, mark AS ({BENCHMARK_MARK_SQL})
SELECT DISTINCT cal_date AS trade_date FROM sse, mark
WHERE is_open > 0 AND cal_date > mark.mark AND cal_date <= DATE '2026-01-08'"""
