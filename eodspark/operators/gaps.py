"""Sessions that a stock should have and hasn't, found from calendar positions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions import parse_yyyymmdd
from eodspark.operators.performance import carried_forward


def missing_sessions(bars: DataFrame, days: DataFrame, quarantined: DataFrame, end_date: dt.date) -> DataFrame:
    """Every stretch of open days on which a stock has no bar, after its first one.

    Open days are numbered, so a gap shows between two neighbouring bars whose
    numbers don't follow each other; no table of every stock and day is needed.
    ``days`` are the open days. ``rejected`` counts the days of a gap on which a
    bar landed but was quarantined; ``ongoing`` gaps reach the last open day up
    to ``end_date``.
    """
    numbered = days.where(F.col("trade_date") <= F.lit(end_date)).withColumn("at", F.row_number().over(Window.orderBy("trade_date")))
    # Each date, open or not, with the number of open days up to it.
    dates = carried_forward(numbered.withColumn("_open", F.col("trade_date")), end_date)
    dates = dates.select("trade_date", "at", (F.col("trade_date") == F.col("_open")).alias("open"))

    first = Window.partitionBy("ts_code").orderBy("trade_date")
    stored = bars.select("ts_code", "trade_date").withColumn("_first", F.row_number().over(first) == 1).join(dates, "trade_date", "left")
    kept = stored.where("open or _first").select("ts_code", F.coalesce("at", F.lit(0)).alias("at"), F.lit(1).alias("bar"))
    landed = quarantined.select("ts_code", parse_yyyymmdd("trade_date").alias("trade_date")).distinct()
    landed = landed.join(dates.where("open"), "trade_date").join(bars.select("ts_code"), "ts_code", "left_semi")
    events = kept.unionByName(landed.select("ts_code", "at", F.lit(0).alias("bar"))).groupBy("ts_code", "at").agg(F.max("bar").alias("bar"))

    w = Window.partitionBy("ts_code").orderBy("at")
    counted = events.withColumn("_rejected", F.sum(1 - F.col("bar")).over(w)).withColumn("_all", F.sum(1 - F.col("bar")).over(Window.partitionBy("ts_code")))
    total = F.lit(numbered.count())
    gaps = (
        counted.where("bar = 1")
        .withColumns({"next": F.lead("at").over(w), "rejected": F.coalesce(F.lead("_rejected").over(w), "_all") - F.col("_rejected")})
        .withColumn("last", F.coalesce(F.col("next") - 1, total.cast("int")))
        .where("last > at")
    )
    day = lambda number, name: numbered.select(F.col("at").alias(number), F.col("trade_date").alias(name))
    return (
        gaps.withColumn("start", F.col("at") + 1)
        .join(day("start", "gap_start"), "start")
        .join(day("last", "gap_end"), "last")
        .select(
            "ts_code",
            "gap_start",
            "gap_end",
            (F.col("last") - F.col("at")).cast("long").alias("sessions"),
            F.col("rejected").cast("long").alias("rejected"),
            (F.col("last") == total).alias("ongoing"),
        )
    )


def _missing_sql() -> str:
    """Every stock with every open day, less the stored bars, as islands."""
    from eodspark.operators.calendar import SSE_CALENDAR_CTE
    from eodspark.operators.cleaning import LANDED_DATE_SQL, REJECTION_SQL
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    return f"""WITH {CLEAN_LISTED_CTES}, {SSE_CALENDAR_CTE},
stored AS (SELECT c.ts_code, c.trade_date FROM clean_listed c JOIN listed l USING (ts_code) WHERE c.trade_date BETWEEN l.list_date AND DATE '2025-12-31'),
days AS (
  SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n FROM (
    SELECT DISTINCT cal_date AS trade_date FROM sse WHERE is_open > 0 AND cal_date > DATE '2005-01-01' AND cal_date <= DATE '2025-12-31')
),
absent AS (
  SELECT s.ts_code, d.trade_date, d.n FROM (SELECT ts_code, min(trade_date) AS first FROM stored GROUP BY ts_code) s
  JOIN days d ON d.trade_date > s.first
  WHERE NOT EXISTS (SELECT 1 FROM stored x WHERE x.ts_code = s.ts_code AND x.trade_date = d.trade_date)
),
marked AS (
  SELECT a.*, n - row_number() OVER (PARTITION BY ts_code ORDER BY n) AS island,
         EXISTS (SELECT 1 FROM daily_bars q WHERE q.ts_code = a.ts_code AND ({LANDED_DATE_SQL}) = a.trade_date AND ({REJECTION_SQL}) IS NOT NULL) AS bad
  FROM absent a
)
SELECT ts_code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS sessions, count(*) FILTER (WHERE bad) AS rejected,
       max(n) = (SELECT max(n) FROM days) AS ongoing
FROM marked GROUP BY ts_code, island"""


MISSING_SESSIONS_SQL = _missing_sql()
