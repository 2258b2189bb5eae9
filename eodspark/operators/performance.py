"""Prices that compare across time, and what holding a stock would have earned.

Everything here is a window over one instrument's bars, so all of it shares the
one shuffle by ``ts_code``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions import parse_yyyymmdd
from eodspark.operators.signals import series_window

TRADING_DAYS = 250
PRICES = ("open", "high", "low", "close")


def adjusted_bars(bars: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Prices adjusted for dividends and splits, so that the latest bar's stay as they are.

    The vendor's ``pre_close`` is the close before, adjusted for what went off the
    price that day. Its ratio to that close is what all earlier prices shrink by;
    ``factor`` is the product of these ratios from the latest bar back. Where a
    quarantined bar lies between two bars, the later one's ``pre_close`` refers
    to it, and prices are taken to go on unchanged. A later bar whose
    ``pre_close`` equals the close before changes no earlier row.
    """
    marks = quarantined.select("ts_code", parse_yyyymmdd("trade_date").alias("trade_date")).where("trade_date is not null").distinct()
    rows = bars.select("ts_code", "trade_date", *PRICES, "pre_close").unionByName(marks, allowMissingColumns=True)
    # A mark dated like a bar comes right behind it and lies between no two bars.
    w = Window.partitionBy("ts_code").orderBy("trade_date", F.col("close").isNull())
    marked = F.lead("trade_date").over(w) == F.col("trade_date")
    after = F.when(marked, F.lead("pre_close", 2).over(w)).otherwise(F.lead("pre_close").over(w))
    stepped = rows.withColumn("_step", F.coalesce(after / F.col("close"), F.lit(1.0)))
    back = Window.partitionBy("ts_code").orderBy(F.col("trade_date").desc()).rowsBetween(Window.unboundedPreceding, 0)
    adjusted = stepped.withColumn("factor", F.product("_step").over(back)).where("close is not null")
    return adjusted.select("ts_code", "trade_date", "factor", *((F.col(c) * F.col("factor")).alias(c) for c in PRICES))


def _growth(of: str, w) -> Column:
    return F.product(1 + F.col(of)).over(w)


def risk_report(adjusted: DataFrame, bars: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return, volatility, worst drawdown and beta of each stock in each calendar year.

    ``bars`` are the unadjusted bars, whose ``pre_close`` gives the first day's
    return; ``benchmark`` holds the bars of one index.
    """
    first = bars.groupBy("ts_code").agg(F.min_by(F.col("close") / F.col("pre_close") - 1, "trade_date").alias("_first"))
    before = F.lag("close").over(series_window())
    market = benchmark.select("trade_date", (F.col("close") / F.col("pre_close") - 1).alias("market"))
    daily = (
        adjusted.withColumn("_change", F.col("close") / before - 1)
        .join(first, "ts_code")
        .select("ts_code", "trade_date", F.year("trade_date").alias("year"), F.coalesce("_change", "_first").alias("r"))
        .join(market, "trade_date", "left")
    )
    so_far = Window.partitionBy("ts_code", "year").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    valued = daily.withColumn("value", _growth("r", so_far))
    fallen = valued.withColumn("drawdown", 1 - F.col("value") / F.greatest(F.max("value").over(so_far), F.lit(1.0)))
    both = F.when(F.col("market").isNotNull(), F.col("r"))
    spread = F.var_samp("market")
    return fallen.groupBy("ts_code", "year").agg(
        F.count("*").alias("bars"),
        (F.max_by("value", "trade_date") - 1).alias("ret"),
        (F.stddev_samp("r") * F.sqrt(F.lit(float(TRADING_DAYS)))).alias("volatility"),
        F.max("drawdown").alias("max_drawdown"),
        F.when((F.count("market") > 1) & (F.min("market") < F.max("market")), F.covar_samp(both, "market") / spread).alias("beta"),
    )


def carried_forward(rows: DataFrame, until: dt.date) -> DataFrame:
    """Every date from the first row's on, each with the latest row's values; for one small series."""
    end = F.coalesce(F.date_sub(F.lead("trade_date").over(Window.orderBy("trade_date")), 1), F.greatest(F.lit(until), F.col("trade_date")))
    others = [c for c in rows.columns if c != "trade_date"]
    return rows.withColumn("_end", end).select(F.explode(F.sequence("trade_date", "_end")).alias("trade_date"), *others)


def backtest_streak_screen(
    flagged: DataFrame, adjusted: DataFrame, benchmark: DataFrame, until: dt.date, n: int = 31, times: int = 5, hold: int = 20
) -> DataFrame:
    """What the picks of the limit-up streak screen earned, had it run at every session.

    A stock enters the screen at a bar if a run of ``times`` limit-up closes
    reaches into its latest ``n`` bars. It is bought at the next bar's open and
    sold ``hold`` bars after the signal at the close. Values whose bars don't
    exist yet are NULL.
    """
    w = series_window()
    longest = F.max("rise_limit_count").over(w.rowsBetween(1 - n, 0))
    screened = flagged.select("ts_code", "trade_date", (longest >= times).alias("_in"))
    bars = screened.join(adjusted, ["ts_code", "trade_date"]).select(
        "ts_code",
        F.col("trade_date").alias("signal_date"),
        (F.col("_in") & ~F.coalesce(F.lag("_in").over(w), F.lit(False))).alias("_signal"),
        F.lead("trade_date").over(w).alias("buy_date"),
        F.lead("trade_date", hold).over(w).alias("sell_date"),
        F.lead("open").over(w).alias("_paid"),
        F.lead("close", hold).over(w).alias("_got"),
    )
    market = carried_forward(benchmark.select("trade_date", F.col("close").alias("_level")), until)
    at = lambda day, name: market.select(F.col("trade_date").alias(day), F.col("_level").alias(name))
    trades = bars.where("_signal").join(at("signal_date", "_from"), "signal_date", "left").join(at("sell_date", "_to"), "sell_date", "left")
    return trades.select(
        "ts_code",
        "signal_date",
        "buy_date",
        "sell_date",
        F.when(F.col("_paid") > 0, F.col("_got") / F.col("_paid") - 1).alias("ret"),
        (F.col("_to") / F.col("_from") - 1).alias("bench_ret"),
    )


def yearly_summary(trades: DataFrame) -> DataFrame:
    """Per year of signals: finished trades, their mean return and how many beat the benchmark."""
    return trades.where("ret is not null").groupBy(F.year("signal_date").alias("year")).agg(
        F.count("*").alias("trades"), F.avg("ret").alias("mean_ret"), F.avg((F.col("ret") > F.col("bench_ret")).cast("int")).alias("share_ahead")
    )


# Reference SQL (DuckDB dialect) for the operators above.


def _adjusted_ctes() -> str:
    from eodspark.operators.cleaning import LANDED_DATE_SQL, REJECTION_SQL
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    return f"""{CLEAN_LISTED_CTES},
rejected AS (SELECT DISTINCT ts_code, {LANDED_DATE_SQL} AS trade_date FROM daily_bars WHERE ({REJECTION_SQL}) IS NOT NULL),
followed AS (
  SELECT *, lead(trade_date) OVER w AS next_date, lead(pre_close) OVER w AS next_pre, lag(close) OVER w AS before
  FROM clean_listed WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
),
stepped AS (
  SELECT *, CASE WHEN next_date IS NULL OR EXISTS (
    SELECT 1 FROM rejected q WHERE q.ts_code = f.ts_code AND q.trade_date > f.trade_date AND q.trade_date < f.next_date
  ) THEN 1.0::DOUBLE ELSE next_pre / close END AS step FROM followed f
),
factored AS (SELECT *, product(step) OVER (PARTITION BY ts_code ORDER BY trade_date DESC) AS factor FROM stepped),
adjusted AS (
  SELECT ts_code, trade_date, factor, {", ".join(f"{c} * factor AS {c}" for c in PRICES)} FROM factored
)"""


ADJUSTED_CTES = _adjusted_ctes()
ADJUSTED_BARS_SQL = f"WITH {ADJUSTED_CTES}\nSELECT * FROM adjusted"


def _risk_sql() -> str:
    from eodspark.operators.ingest import INDEX_BARS_CTES

    return f"""WITH {ADJUSTED_CTES}, {INDEX_BARS_CTES},
market AS (SELECT trade_date, close / pre_close - 1 AS m FROM index_bars WHERE ts_code = '000001.SH'),
daily AS (
  SELECT a.ts_code, a.trade_date, year(a.trade_date) AS year, m.m,
         coalesce(a.close / lag(a.close) OVER (PARTITION BY a.ts_code ORDER BY a.trade_date), c.close / c.pre_close) - 1 AS r
  FROM adjusted a JOIN clean_listed c USING (ts_code, trade_date) LEFT JOIN market m USING (trade_date)
),
valued AS (SELECT *, product(1 + r) OVER (PARTITION BY ts_code, year ORDER BY trade_date) AS v FROM daily),
fallen AS (SELECT *, 1 - v / greatest(1.0, max(v) OVER (PARTITION BY ts_code, year ORDER BY trade_date)) AS fall FROM valued)
SELECT ts_code, year::INTEGER AS year, count(*) AS bars, product(1 + r) - 1 AS ret, stddev_samp(r) * sqrt(250) AS volatility,
       max(fall) AS max_drawdown, CASE WHEN count(m) > 1 AND min(m) < max(m) THEN regr_slope(r, m) END AS beta
FROM fallen GROUP BY ts_code, year"""


def _backtest_sql() -> str:
    from eodspark.operators.indicators import STOCK_ENRICHED_CTES
    from eodspark.operators.ingest import INDEX_BARS_CTES

    own = ADJUSTED_CTES[ADJUSTED_CTES.index("rejected AS") :]
    return f"""WITH RECURSIVE {STOCK_ENRICHED_CTES}, {own}, {INDEX_BARS_CTES},
screened AS (
  SELECT e.ts_code, e.trade_date, max(rise_limit_count) OVER (PARTITION BY e.ts_code ORDER BY e.trade_date ROWS 30 PRECEDING) >= 5 AS hit,
         a.open AS a_open, a.close AS a_close
  FROM s_enriched e JOIN adjusted a USING (ts_code, trade_date)
),
ahead AS (
  SELECT ts_code, trade_date AS signal_date, hit AND NOT coalesce(lag(hit) OVER w, false) AS signal,
         lead(trade_date) OVER w AS buy_date, lead(trade_date, 20) OVER w AS sell_date, lead(a_open) OVER w AS paid, lead(a_close, 20) OVER w AS got
  FROM screened WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
),
bench AS (SELECT trade_date, close FROM index_bars WHERE ts_code = '000001.SH')
SELECT ts_code, signal_date, buy_date, sell_date, CASE WHEN paid > 0 THEN got / paid - 1 END AS ret,
       (SELECT arg_max(close, trade_date) FROM bench b WHERE b.trade_date <= sell_date)
       / (SELECT arg_max(close, trade_date) FROM bench b WHERE b.trade_date <= signal_date) - 1 AS bench_ret
FROM ahead WHERE signal"""


RISK_REPORT_SQL = _risk_sql()
BACKTEST_SQL = _backtest_sql()
