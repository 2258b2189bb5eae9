"""Breadth per industry: where rises, falls and limit moves concentrate.

The flags are plain projections of the clean bars (no window and no
indicator pass). The industry comes from the instrument snapshot by an inner
join on ``ts_code``, which is unique there, so the join also keeps only
listed instruments and never repeats a bar. The counts per (day, industry)
are aggregated partially before the shuffle, so neither a busy day nor a
large industry reaches one task before it is reduced to one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions import round_half_even, safe_divide


def sector_breadth(flagged: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per day and industry: stocks traded, risers, fallers, limit-ups and limit-downs.

    ``flagged`` holds clean bars with the ``rise``, ``fall``, ``rise_limit``
    and ``fall_limit`` flags. Instruments without an industry form their own
    group (industry NULL). ``limit_up_share`` is the share of the group's
    stocks that closed limit-up, to four places.
    """
    counts = (
        flagged.join(instruments.select("ts_code", "industry"), "ts_code")
        .groupBy("trade_date", "industry")
        .agg(
            F.count(F.lit(1)).alias("stocks"),
            F.sum("rise").cast("long").alias("rise"),
            F.sum("fall").cast("long").alias("fall"),
            F.sum("rise_limit").cast("long").alias("rise_limit"),
            F.sum("fall_limit").cast("long").alias("fall_limit"),
        )
    )
    share = round_half_even(safe_divide(F.col("rise_limit").cast("double"), F.col("stocks").cast("double")), 4)
    return counts.withColumn("limit_up_share", share)


# Reference SQL (DuckDB dialect): the same counts from the clean listed bars.


def _sector_breadth_sql() -> str:
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    up = "round_even(pre_close * 1.1::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE"
    down = "round_even(pre_close * 0.9::DOUBLE * 100.0::DOUBLE, 0) / 100.0::DOUBLE"
    return f"""WITH {CLEAN_LISTED_CTES},
sector_counts AS (
  SELECT c.trade_date, l.industry, count(*) AS stocks,
         sum(CASE WHEN c.pct_chg > 0 THEN 1 ELSE 0 END)::BIGINT AS rise,
         sum(CASE WHEN c.pct_chg < 0 THEN 1 ELSE 0 END)::BIGINT AS fall,
         sum(CASE WHEN c.close >= {up} THEN 1 ELSE 0 END)::BIGINT AS rise_limit,
         sum(CASE WHEN c.close <= {down} THEN 1 ELSE 0 END)::BIGINT AS fall_limit
  FROM clean_listed c JOIN listed l USING (ts_code)
  GROUP BY c.trade_date, l.industry
)
SELECT *, round_even(rise_limit::DOUBLE / stocks * 10000.0::DOUBLE, 0) / 10000.0::DOUBLE AS limit_up_share
FROM sector_counts"""


SECTOR_BREADTH_SQL = _sector_breadth_sql()
