"""Roll daily bars up into weeks, months, quarters, years or N-day buckets.

A bucket's bar takes ``open`` and ``pre_close`` from its earliest bar with
that value present, the greatest ``high``, the least ``low``, ``close`` and
``trade_date`` from its latest bar, and sums ``change``, ``vol`` and
``amount``; ``pct_chg`` is recomputed from the bucket's close and previous
close. Buckets without bars produce no row. All of it is one grouped
aggregation whose partial step runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions import round_half_even, safe_divide
from eodspark.schemas import BAR_COLUMNS

CALENDAR_UNITS = ("week", "month", "quarter", "year")


def _first_present(name: str) -> Column:
    c = F.col(name)
    return F.min_by(c, F.when(c.isNotNull(), F.col("trade_date"))).alias(name)


def rollup(bars: DataFrame, bucket: Column) -> DataFrame:
    """Aggregate bars per ``(ts_code, bucket)`` into one bar each."""
    grouped = bars.withColumn("_bucket", bucket).groupBy("ts_code", "_bucket").agg(
        _first_present("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        _first_present("pre_close"),
        F.sum("change").alias("change"),
        F.sum("vol").alias("vol"),
        F.sum("amount").alias("amount"),
        F.max("trade_date").alias("trade_date"),
    )
    ratio = safe_divide(F.col("close") - F.col("pre_close"), F.col("pre_close"))
    return grouped.withColumn("pct_chg", round_half_even(ratio, 4) * F.lit(100.0)).select(*BAR_COLUMNS)


def calendar_bars(bars: DataFrame, unit: str = "week") -> DataFrame:
    """Bars per calendar period; weeks run Monday to Sunday, so New Year does not split one."""
    if unit not in CALENDAR_UNITS:
        raise ValueError(f"unit must be one of {CALENDAR_UNITS}")
    return rollup(bars, F.trunc("trade_date", unit))


def weekly_bars(bars: DataFrame) -> DataFrame:
    return calendar_bars(bars, "week")


def nday_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """Bars of ``n`` calendar days counted from each series' first date."""
    first = F.min("trade_date").over(Window.partitionBy("ts_code"))
    bucket = F.floor(F.datediff(F.col("trade_date"), first) / F.lit(n)).cast("long")
    return rollup(bars, bucket)


# Reference SQL (DuckDB dialect) for the operators above.


def _rollup_sql(bucket: str) -> str:
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    return f"""WITH {CLEAN_LISTED_CTES},
bucketed AS (
  SELECT *, {bucket} AS bucket FROM (
    SELECT *, min(trade_date) OVER (PARTITION BY ts_code) AS first_day FROM clean_listed
  )
),
rolled AS (
  SELECT ts_code,
    arg_min(open, trade_date) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    arg_max(close, trade_date) AS close,
    arg_min(pre_close, trade_date) FILTER (WHERE pre_close IS NOT NULL) AS pre_close,
    sum(change) AS change, sum(vol) AS vol, sum(amount) AS amount,
    max(trade_date) AS trade_date
  FROM bucketed GROUP BY ts_code, bucket
)
SELECT ts_code, trade_date, open, high, low, close, pre_close, change,
  round_even((close - pre_close) / nullif(pre_close, 0) * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE * 100.0::DOUBLE AS pct_chg,
  vol, amount
FROM rolled"""


WEEKLY_BARS_SQL = _rollup_sql("date_trunc('week', trade_date)")
MONTHLY_BARS_SQL = _rollup_sql("date_trunc('month', trade_date)")
QUARTERLY_BARS_SQL = _rollup_sql("date_trunc('quarter', trade_date)")
YEARLY_BARS_SQL = _rollup_sql("date_trunc('year', trade_date)")
NDAY_BARS_SQL = _rollup_sql("floor(date_diff('day', first_day, trade_date) / 10)")
