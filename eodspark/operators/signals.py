"""Per-bar flags and streaks, all as built-in column and window expressions.

Streaks count bars, not days: a suspension does not break a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions import round_half_even

DEFAULT_BAND = 0.1


def series_window(key: str = "ts_code", order: str = "trade_date"):
    """One instrument's bars in date order."""
    return Window.partitionBy(key).orderBy(order)


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("int")


def direction_flags(df: DataFrame) -> DataFrame:
    """``rise`` when ``pct_chg > 0``, ``fall`` when ``pct_chg < 0``; zero or NULL sets neither."""
    return df.withColumns({"rise": _flag(F.col("pct_chg") > 0), "fall": _flag(F.col("pct_chg") < 0)})


def limit_prices(band: float = DEFAULT_BAND):
    """Limit-up and limit-down prices: the previous close moved by the band, to the cent."""
    up = round_half_even(F.col("pre_close") * F.lit(1.0 + band), 2)
    down = round_half_even(F.col("pre_close") * F.lit(1.0 - band), 2)
    return up, down


def limit_flags(df: DataFrame, band: float = DEFAULT_BAND, compat: bool = False) -> DataFrame:
    """``rise_limit`` for a close at or above the limit-up price, ``fall_limit``
    for a close at or below the limit-down price.

    ``compat=True`` reproduces the inverted comparisons of the original
    pipeline, where an ordinary day is both limit-up and limit-down.
    """
    up, down = limit_prices(band)
    close = F.col("close")
    if compat:
        return df.withColumns({"rise_limit": _flag(close <= up), "fall_limit": _flag(close >= down)})
    return df.withColumns({"rise_limit": _flag(close >= up), "fall_limit": _flag(close <= down)})


# Daily price-limit bands by board, as fractions of the previous close, and
# the band of a listing's first session.
BOARD_BANDS = {"主板": 0.1, "创业板": 0.2, "科创板": 0.2}
FIRST_DAY_BAND = 0.44


def board_limit_flags(bars: DataFrame, boards: DataFrame, default_band: float = DEFAULT_BAND) -> DataFrame:
    """Limit flags with each board's own band instead of one band for every stock.

    ``boards`` holds ``ts_code, market, list_date`` of the instruments (one
    row per code, so the inner join keeps only known instruments and never
    repeats a bar). The band is ``FIRST_DAY_BAND`` on the listing date, the
    board's band otherwise, and ``default_band`` for a board not listed in
    ``BOARD_BANDS``. Limit prices are rounded to the cent as in
    :func:`limit_flags`.
    """
    board_band = F.lit(default_band)
    for market, band in reversed(list(BOARD_BANDS.items())):
        board_band = F.when(F.col("market") == F.lit(market), F.lit(band)).otherwise(board_band)
    band = F.when(F.col("trade_date") == F.col("list_date"), F.lit(FIRST_DAY_BAND)).otherwise(board_band)
    joined = bars.join(boards.select("ts_code", "market", "list_date"), "ts_code").withColumn("band", band)
    up = round_half_even(F.col("pre_close") * (F.lit(1.0) + F.col("band")), 2)
    down = round_half_even(F.col("pre_close") * (F.lit(1.0) - F.col("band")), 2)
    close = F.col("close")
    return joined.withColumns({"rise_limit": _flag(close >= up), "fall_limit": _flag(close <= down)})


def streak(flag: str, bar_number: str = "_bar", window=None) -> Column:
    """Consecutive bars with ``flag = 1`` ending at this bar, 0 when the flag is 0.

    The bar number minus the bar number of the latest zero so far: one
    running maximum, which Spark evaluates incrementally per partition.
    """
    w = (window or series_window()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_zero = F.max(F.when(F.col(flag) == 0, F.col(bar_number))).over(w)
    return (F.col(bar_number) - F.coalesce(last_zero, F.lit(0))).cast("long")


def limit_streaks(df: DataFrame) -> DataFrame:
    """``rise_limit_count`` and ``fall_limit_count`` from the limit flags."""
    w = series_window()
    numbered = df.withColumn("_bar", F.row_number().over(w))
    return numbered.withColumns(
        {"rise_limit_count": streak("rise_limit"), "fall_limit_count": streak("fall_limit")}
    ).drop("_bar")


def streak_history(flagged: DataFrame, flag: str = "rise_limit") -> DataFrame:
    """Every maximal run of consecutive bars with ``flag = 1``, per instrument.

    One row per run: ``start_date``, ``end_date``, ``length`` in bars and
    ``ongoing``, true when the run reaches the instrument's latest bar (it may
    still grow), false for a completed run. Runs count bars, so a suspension
    inside a run does not break it. A run is identified by the bar number
    minus the streak, which is constant along the run; the window and the
    aggregation both cluster by ``ts_code``, so they share one shuffle.
    """
    w = series_window()
    numbered = flagged.withColumns(
        {
            "_bar": F.row_number().over(w),
            "_bars": F.count(F.lit(1)).over(Window.partitionBy("ts_code")),
        }
    )
    runs = numbered.withColumn("_streak", streak(flag)).where(F.col(flag) == 1)
    return runs.groupBy("ts_code", (F.col("_bar") - F.col("_streak")).alias("_run")).agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count(F.lit(1)).alias("length"),
        (F.max("_bar") == F.max("_bars")).alias("ongoing"),
    ).drop("_run")


def above_trend_flags(df: DataFrame) -> DataFrame:
    """``ema24_up`` / ``ma120_up``: close at or above the rounded average; 0 in warm-up."""
    return df.withColumns(
        {
            "ema24_up": _flag(F.col("close") >= F.col("ema24")),
            "ma120_up": _flag(F.col("close") >= F.col("ma120")),
        }
    )


# Reference SQL (DuckDB dialect): limit-up runs as islands of equal
# ``bar - row_number()`` among the limit-up bars.


def _streak_history_sql() -> str:
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    up = "round_even(pre_close * 1.1::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE"
    return f"""WITH {CLEAN_LISTED_CTES},
flagged AS (
  SELECT ts_code, trade_date, CASE WHEN close >= {up} THEN 1 ELSE 0 END AS rise_limit,
         row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS bar,
         count(*) OVER (PARTITION BY ts_code) AS bars
  FROM clean_listed
),
runs AS (
  SELECT *, bar - row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS run
  FROM flagged WHERE rise_limit = 1
)
SELECT ts_code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS length,
       max(bar) = max(bars) AS ongoing
FROM runs GROUP BY ts_code, run"""


STREAK_HISTORY_SQL = _streak_history_sql()


def _board_limit_flags_sql() -> str:
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    bands = " ".join(f"WHEN s.market = '{m}' THEN {b}::DOUBLE" for m, b in BOARD_BANDS.items())
    return f"""WITH {CLEAN_LISTED_CTES},
banded AS (
  SELECT c.ts_code, c.trade_date, c.close, c.pre_close, s.market,
         CASE WHEN c.trade_date = l.list_date THEN {FIRST_DAY_BAND}::DOUBLE
              ELSE CASE {bands} ELSE {DEFAULT_BAND}::DOUBLE END END AS band
  FROM clean_listed c JOIN listed l USING (ts_code) JOIN stock_list s USING (ts_code)
)
SELECT ts_code, trade_date, market, band,
       CASE WHEN close >= round_even(pre_close * (1.0::DOUBLE + band) * 100.0::DOUBLE, 0) / 100.0::DOUBLE THEN 1 ELSE 0 END AS rise_limit,
       CASE WHEN close <= round_even(pre_close * (1.0::DOUBLE - band) * 100.0::DOUBLE, 0) / 100.0::DOUBLE THEN 1 ELSE 0 END AS fall_limit
FROM banded"""


BOARD_LIMIT_FLAGS_SQL = _board_limit_flags_sql()
