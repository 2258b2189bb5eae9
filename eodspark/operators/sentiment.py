"""Market breadth and the eleven-factor sentiment index.

Breadth is a per-day aggregate over all enriched stock bars (partial
aggregation before the shuffle, one row per day after it). Everything after
that works on one row per trading day, a table bounded by the calendar
(about 250 rows a year) rather than by the data volume, which is why the
five-row trailing windows may run without a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions import round_half_even, safe_divide
from eodspark.schemas import BREADTH_COLUMNS, FACTOR_COLUMNS, SENTIMENT_BASIC

BENCHMARK = "000001.SH"
TRAILING_ROWS = 5
TRAILING_INPUTS = ("vol", "rise_limit_count", "ema24_up", "ma120_up", "north_money")

# Weights of the eleven factors.
WEIGHTS = {
    "pct_chg": 5.0,
    "pct_chg_scale": 1.5,
    "vol": 3.0,
    "ema24_on": 5.0,
    "ma120_on": 4.0,
    "ma250_on": 3.0,
    "rise_fall": 3.0,
    "rise_limit_fall_limit": 3.0,
    "rise_limit_count": 3.0,
    "ema24_up": 4.0,
    "ma120_up": 3.0,
    "north_money": 3.0,
    "north_money_cap": 4.0,
}


def market_breadth(enriched: DataFrame) -> DataFrame:
    """Per day: flag sums, and counts of stocks with a streak above 1 or above-trend closes."""
    return enriched.groupBy("trade_date").agg(
        F.sum("rise").cast("long").alias("rise"),
        F.sum("fall").cast("long").alias("fall"),
        F.sum("rise_limit").cast("long").alias("rise_limit"),
        F.sum("fall_limit").cast("long").alias("fall_limit"),
        F.count_if(F.col("rise_limit_count") > 1).alias("rise_limit_count"),
        F.count_if(F.col("ema24_up") > 0).alias("ema24_up"),
        F.count_if(F.col("ma120_up") > 0).alias("ma120_up"),
    )


def benchmark_row(index_enriched: DataFrame, code: str = BENCHMARK) -> DataFrame:
    """The benchmark's close and change to the cent, volume and trend averages, by date."""
    return index_enriched.where(F.col("ts_code") == F.lit(code)).select(
        "trade_date",
        round_half_even("close", 2).alias("close"),
        round_half_even("pct_chg", 2).alias("pct_chg"),
        "vol",
        "ema24",
        "ma120",
        "ma250",
    )


def sentiment_basic(breadth: DataFrame, days: DataFrame, benchmark: DataFrame, flows: DataFrame) -> DataFrame:
    """One row per open day with breadth and a benchmark row.

    Days without a benchmark row are dropped. ``north_money`` is 0 when no
    flow row exists for the day and stays NULL when the row holds NULL.
    """
    flow = flows.select("trade_date", "north_money", F.lit(True).alias("_has_flow"))
    joined = (
        breadth.join(days, "trade_date", "left_semi")
        .join(benchmark, "trade_date")
        .join(flow, "trade_date", "left")
    )
    north = F.when(F.col("_has_flow").isNull(), F.lit(0.0)).otherwise(F.col("north_money"))
    return joined.withColumn("north_money", north).select(*SENTIMENT_BASIC.fieldNames())


def _day_window():
    return Window.orderBy("trade_date").rowsBetween(-(TRAILING_ROWS - 1), 0)


def trailing_mean(name: str) -> Column:
    """Unrounded mean of this row and the four before it; NULL unless all five exist."""
    w = _day_window()
    x = F.col(name)
    return F.when(F.count(x).over(w) == TRAILING_ROWS, F.sum(x).over(w) / F.lit(float(TRAILING_ROWS)))


def sentiment_trailing_means(basic: DataFrame) -> DataFrame:
    """``x_5`` for the inputs used as divisors by the factors."""
    return basic.select("trade_date", *[trailing_mean(x).alias(f"{x}_5") for x in TRAILING_INPUTS])


def _ratio_factor(x: str, weight: float) -> Column:
    return round_half_even(safe_divide(F.col(x).cast("double"), F.col(f"{x}_5")), 2) * F.lit(weight)


def _balance_factor(up: str, down: str, weight: float) -> Column:
    a = F.col(up).cast("double")
    b = F.col(down).cast("double")
    return round_half_even(safe_divide(a - b, a + b), 2) * F.lit(weight)


def _above_factor(average: str, weight: float) -> Column:
    close = F.col("close")
    avg = F.col(average)
    return F.when(close > avg, F.lit(weight)).when(close <= avg, F.lit(-weight))


def sentiment_index(basic: DataFrame, weights: dict | None = None, keep=()) -> DataFrame:
    """The eleven factors, their sum as ``v`` and its five-day smoothing ``v_5``.

    Ratios are rounded before their weight is applied; a zero divisor gives
    NULL, and NULL factors count as 0 in ``v``. The northbound factor is
    clamped to ``[-cap, cap]``; when the trailing mean is exactly 0 it is
    ``cap * sign(north_money)``.

    ``keep`` names columns of ``basic`` carried beside the scores, so a report
    of basic rows and scores needs no second pass over the basic table.
    """
    wt = {**WEIGHTS, **(weights or {})}
    staged = basic.select("*", *[trailing_mean(x).alias(f"{x}_5") for x in TRAILING_INPUTS])

    north = F.col("north_money")
    north_mean = F.col("north_money_5")
    v1 = round_half_even(safe_divide(F.abs(north), F.when(F.abs(north_mean) < 1e-6, 0.0).otherwise(F.abs(north_mean))), 2)
    signed = F.when(north > 0, v1 * F.lit(wt["north_money"])).otherwise(-(v1 * F.lit(wt["north_money"])))
    cap = F.lit(wt["north_money_cap"])
    clamped = F.when(signed > cap, cap).when(signed < -cap, -cap).otherwise(signed)
    # Flows have at most a few decimals; a smaller mean is the rounding error of flows that cancel.
    north_v = F.when(F.abs(north_mean) < 1e-6, cap * F.signum(north)).otherwise(clamped)

    factors = {
        "pct_chg_v": round_half_even(F.col("pct_chg") / F.lit(wt["pct_chg_scale"]), 2) * F.lit(wt["pct_chg"]),
        "vol_v": _ratio_factor("vol", wt["vol"]),
        "ema24_on_v": _above_factor("ema24", wt["ema24_on"]),
        "ma120_on_v": _above_factor("ma120", wt["ma120_on"]),
        "ma250_on_v": _above_factor("ma250", wt["ma250_on"]),
        "rise_fall_v": _balance_factor("rise", "fall", wt["rise_fall"]),
        "rise_limit_fall_limit_v": _balance_factor("rise_limit", "fall_limit", wt["rise_limit_fall_limit"]),
        "rise_limit_count_v": _ratio_factor("rise_limit_count", wt["rise_limit_count"]),
        "ema24_up_v": _ratio_factor("ema24_up", wt["ema24_up"]),
        "ma120_up_v": _ratio_factor("ma120_up", wt["ma120_up"]),
        "north_money_v1": v1,
        "north_money_v": north_v,
    }
    scored = staged.select("trade_date", *keep, *[e.cast("double").alias(n) for n, e in factors.items()])
    summed = None
    for name in FACTOR_COLUMNS:
        if name == "north_money_v1":
            continue
        term = F.coalesce(F.col(name), F.lit(0.0))
        summed = term if summed is None else summed + term
    scored = scored.withColumn("v", round_half_even(summed / F.lit(11.0), 1))
    return scored.withColumn("v_5", round_half_even(trailing_mean("v"), 1))


def hot_days(index: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Days whose score ``v`` is strictly above ``threshold``."""
    return index.where(F.col("v") > F.lit(float(threshold))).select("trade_date", "v")


def overlay_series(basic: DataFrame) -> DataFrame:
    """Benchmark close beside ``v_5`` and ``north_money`` by date, for charting."""
    scored = sentiment_index(basic, keep=("close", "north_money"))
    return scored.select("trade_date", "close", "v_5", "north_money")


__all__ = [
    "BENCHMARK",
    "BREADTH_COLUMNS",
    "benchmark_row",
    "hot_days",
    "market_breadth",
    "overlay_series",
    "sentiment_basic",
    "sentiment_index",
    "sentiment_trailing_means",
    "trailing_mean",
]


# Reference SQL (DuckDB dialect) for the operators above.


def _r_sql(expr: str, places: int) -> str:
    scale = f"{10**places}.0::DOUBLE"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _div(a: str, b: str) -> str:
    return f"(({a})::DOUBLE / nullif(({b})::DOUBLE, 0))"


def sentiment_ctes(compat: bool = False, flows_cte: str | None = None) -> str:
    """CTEs ``breadth``, ``basic`` and ``scored`` over the landed extracts.

    ``flows_cte`` defines the CTE ``flows`` the basic rows read; by default
    the stored vendor flows.
    """
    from eodspark.operators.calendar import SSE_CALENDAR_CTE
    from eodspark.operators.flows import BACKFILL_FLOWS_CTE
    from eodspark.operators.indicators import indicator_ctes, stock_signal_ctes
    from eodspark.operators.ingest import INDEX_BARS_CTES

    stock = stock_signal_ctes(compat=compat)
    index_ctes = indicator_ctes("index_bars", "x_")
    def fill(c: str) -> str:
        return f"coalesce({c}, 0.0)" if compat else c

    sse = SSE_CALENDAR_CTE.replace("sse AS", "sse2 AS", 1)
    index_part = INDEX_BARS_CTES.replace(SSE_CALENDAR_CTE, sse).replace("FROM sse WHERE", "FROM sse2 WHERE")
    trailing = ",\n    ".join(
        f"CASE WHEN count({x}) OVER w = 5 THEN sum({x}) OVER w / 5.0::DOUBLE END AS {x}_5"
        for x in TRAILING_INPUTS
    )
    return f"""{stock},
{index_part},
{index_ctes},
{flows_cte or BACKFILL_FLOWS_CTE},
days AS (
  SELECT DISTINCT cal_date AS trade_date FROM sse2 WHERE is_open > 0 AND cal_date > DATE '2005-01-01'
),
breadth AS (
  SELECT trade_date, sum(rise)::BIGINT AS rise, sum(fall)::BIGINT AS fall,
    sum(rise_limit)::BIGINT AS rise_limit, sum(fall_limit)::BIGINT AS fall_limit,
    count(*) FILTER (WHERE rise_limit_count > 1) AS rise_limit_count,
    count(*) FILTER (WHERE ema24_up > 0) AS ema24_up,
    count(*) FILTER (WHERE ma120_up > 0) AS ma120_up
  FROM s_enriched GROUP BY trade_date
),
bench AS (
  SELECT trade_date, {_r_sql(fill("close"), 2)} AS close, {_r_sql(fill("pct_chg"), 2)} AS pct_chg,
         {fill("vol")} AS vol, {fill("ema24")} AS ema24, {fill("ma120")} AS ma120, {fill("ma250")} AS ma250
  FROM x_ind WHERE ts_code = '000001.SH'
),
basic AS (
  SELECT b.trade_date, k.close, k.pct_chg, k.vol, k.ema24, k.ma120, k.ma250,
         b.rise, b.fall, b.rise_limit, b.fall_limit, b.rise_limit_count, b.ema24_up, b.ma120_up,
         CASE WHEN f.trade_date IS NULL THEN 0.0 ELSE f.north_money END AS north_money
  FROM breadth b JOIN bench k USING (trade_date) LEFT JOIN flows f USING (trade_date)
  WHERE b.trade_date IN (SELECT trade_date FROM days)
),
means AS (
  SELECT *,
    {trailing}
  FROM basic WINDOW w AS (ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
factors AS (
  SELECT trade_date,
    {_r_sql("pct_chg / 1.5::DOUBLE", 2)} * 5.0 AS pct_chg_v,
    {_r_sql(_div("vol", "vol_5"), 2)} * 3.0 AS vol_v,
    CASE WHEN close > ema24 THEN 5.0 WHEN close <= ema24 THEN -5.0 END AS ema24_on_v,
    CASE WHEN close > ma120 THEN 4.0 WHEN close <= ma120 THEN -4.0 END AS ma120_on_v,
    CASE WHEN close > ma250 THEN 3.0 WHEN close <= ma250 THEN -3.0 END AS ma250_on_v,
    {_r_sql(_div("rise - fall", "rise + fall"), 2)} * 3.0 AS rise_fall_v,
    {_r_sql(_div("rise_limit - fall_limit", "rise_limit + fall_limit"), 2)} * 3.0 AS rise_limit_fall_limit_v,
    {_r_sql(_div("rise_limit_count", "rise_limit_count_5"), 2)} * 3.0 AS rise_limit_count_v,
    {_r_sql(_div("ema24_up", "ema24_up_5"), 2)} * 4.0 AS ema24_up_v,
    {_r_sql(_div("ma120_up", "ma120_up_5"), 2)} * 3.0 AS ma120_up_v,
    {_r_sql(_div("abs(north_money)", "CASE WHEN abs(north_money_5) < 1e-6 THEN 0 ELSE abs(north_money_5) END"), 2)} AS north_money_v1,
    north_money, north_money_5
  FROM means
),
northbound AS (
  SELECT * EXCLUDE (north_money, north_money_5, signed),
    CASE WHEN abs(north_money_5) < 1e-6 THEN 4.0 * sign(north_money)
         WHEN signed > 4.0 THEN 4.0 WHEN signed < -4.0 THEN -4.0 ELSE signed END AS north_money_v
  FROM (
    SELECT *, CASE WHEN north_money > 0 THEN 3.0 * north_money_v1 ELSE -(3.0 * north_money_v1) END AS signed
    FROM factors
  )
),
summed AS (
  SELECT *, {_r_sql(
        "(coalesce(pct_chg_v, 0) + coalesce(vol_v, 0) + coalesce(ema24_on_v, 0) + coalesce(ma120_on_v, 0)"
        " + coalesce(ma250_on_v, 0) + coalesce(rise_fall_v, 0) + coalesce(rise_limit_fall_limit_v, 0)"
        " + coalesce(rise_limit_count_v, 0) + coalesce(ema24_up_v, 0) + coalesce(ma120_up_v, 0)"
        " + coalesce(north_money_v, 0)) / 11.0::DOUBLE", 1)} AS v
  FROM northbound
),
scored AS (
  SELECT *, {_r_sql("CASE WHEN count(v) OVER w = 5 THEN sum(v) OVER w / 5.0::DOUBLE END", 1)} AS v_5
  FROM summed WINDOW w AS (ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)"""


SENTIMENT_CTES = sentiment_ctes()
_SCORE_COLUMNS = ", ".join(FACTOR_COLUMNS + ["v", "v_5"])

MARKET_BREADTH_SQL = f"WITH RECURSIVE {SENTIMENT_CTES}\nSELECT * FROM breadth"
SENTIMENT_BASIC_SQL = f"WITH RECURSIVE {SENTIMENT_CTES}\nSELECT * FROM basic"
SENTIMENT_TRAILING_MEANS_SQL = (
    f"WITH RECURSIVE {SENTIMENT_CTES}\nSELECT trade_date, "
    + ", ".join(f"{x}_5" for x in TRAILING_INPUTS)
    + " FROM means"
)
SENTIMENT_INDEX_SQL = f"WITH RECURSIVE {SENTIMENT_CTES}\nSELECT trade_date, {_SCORE_COLUMNS} FROM scored"
SENTIMENT_INDEX_COMPAT_SQL = (
    f"WITH RECURSIVE {sentiment_ctes(compat=True)}\nSELECT trade_date, {_SCORE_COLUMNS} FROM scored"
)
HOT_DAYS_SQL = f"WITH RECURSIVE {SENTIMENT_CTES}\nSELECT trade_date, v FROM scored WHERE v > 4"
OVERLAY_SERIES_SQL = (
    f"WITH RECURSIVE {SENTIMENT_CTES}\n"
    "SELECT b.trade_date, b.close, s.v_5, b.north_money FROM basic b JOIN scored s USING (trade_date)"
)
EXPORT_SENTIMENT_REPORT_SQL = (
    f"WITH RECURSIVE {SENTIMENT_CTES}\nSELECT strftime(trade_date, '%Y%m%d') AS trade_date, v, v_5 FROM scored"
)
