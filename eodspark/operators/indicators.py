"""Technical indicators of every price series, computed for all instruments at once.

Plan shape: one hash exchange on ``ts_code``; window operators for bar
numbers, exact moving averages and streaks; then one grouped pandas pass on
the same partitioning for the recursive indicators (EMA, MACD, RSI); then
rounding and flags as plain projections. A group is one instrument's series,
bounded by the number of sessions (about 250 a year), not by data volume.

Moving averages are exact: closes are summed as decimals of four places
(stock prices have two, index prices four) through a running sum, and the
decimal mean is rounded half to even. Decimals hold whatever a long series of
limit-up closes grows to, which integers of 64 bits don't.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from eodspark.functions import round_half_even
from eodspark.operators.recurrences import RAW_COLUMNS, series_recurrences
from eodspark.operators.series import MA_PERIODS, PRICE_UNITS, SeriesState
from eodspark.operators.signals import (
    DEFAULT_BAND,
    direction_flags,
    limit_flags,
    series_window,
    streak,
)
from eodspark.schemas import BAR_COLUMNS, INDICATOR_COLUMNS, SIGNAL_COLUMNS

STATE_COLUMN = "series_state"


def with_moving_averages(df: DataFrame, periods=MA_PERIODS) -> DataFrame:
    """Add ``maN``: mean close of this bar and the N-1 before it, to the cent; NULL before bar N."""
    w = series_window()
    staged = df.withColumns(
        {
            "_bar": F.row_number().over(w),
            "_cum": F.sum(F.col("close").cast("decimal(38,4)")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    # 34 digits leave the quotient eight places, enough to tell a tie from its neighbours.
    total = lambda n: (F.col("_cum") - F.coalesce(F.lag("_cum", n).over(w), F.lit(0))).cast("decimal(34,4)")
    sums = staged.withColumns({f"_sum{n}": total(n) for n in periods})
    averages = sums.withColumns(
        {
            f"ma{n}": F.when(F.col("_bar") >= n, F.bround(F.col(f"_sum{n}") / F.lit(n).cast("decimal(3,0)"), 2).cast("double"))
            for n in periods
        }
    )
    return averages.drop(*[f"_sum{n}" for n in periods])


def with_recurrences(df: DataFrame, key: str = "ts_code", order: str = "trade_date", keep_state: bool = False) -> DataFrame:
    """Add the raw (unrounded) EMA, MACD and RSI values with one grouped pandas pass.

    With ``keep_state``, each series' latest bar also carries the state from
    which :func:`next_indicators` goes on.
    """
    extra = [StructField(c, DoubleType()) for c in RAW_COLUMNS] + [StructField(STATE_COLUMN, StringType())] * keep_state
    schema = StructType(df.schema.fields + extra)
    names = [f.name for f in schema.fields]

    def enrich(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable").reset_index(drop=True)
        closes = pdf["close"].tolist()
        raw, recurrences = series_recurrences(closes)
        values = pd.DataFrame(raw, columns=RAW_COLUMNS, dtype="float64")
        out = pd.concat([pdf, values], axis=1)
        if keep_state:
            last = pdf.iloc[-1]
            state = SeriesState.after(closes, last[order], int(last["rise_limit_count"]), int(last["fall_limit_count"]), recurrences)
            out[STATE_COLUMN] = [None] * (len(out) - 1) + [state.dump()]
        return out[names]

    return df.groupBy(key).applyInPandas(enrich, schema)


def finish_recurrences(df: DataFrame) -> DataFrame:
    """Round the recurrence outputs; MACD is null before the signal line starts."""
    signal = F.col("_macd_signal")
    diff = F.when(signal.isNotNull(), round_half_even("_macd_d", 2))
    dea = round_half_even(signal, 2)
    return df.withColumns(
        {
            "ema12": round_half_even("_ema12", 2),
            "ema24": round_half_even("_ema24", 2),
            "ema50": round_half_even("_ema50", 2),
            "diff": diff,
            "dea": dea,
            "macd": round_half_even((diff - dea) * F.lit(2.0), 2),
            "rsi1": round_half_even("_rsi", 2),
        }
    )


def index_indicators(bars: DataFrame) -> DataFrame:
    """The twelve indicator columns for each bar of each series, warm-up values NULL."""
    staged = with_moving_averages(bars.select(*BAR_COLUMNS)).drop("_cum")
    enriched = finish_recurrences(with_recurrences(staged))
    return enriched.select(*BAR_COLUMNS, *INDICATOR_COLUMNS)


def stock_indicators(bars: DataFrame, band: float = DEFAULT_BAND, compat: bool = False, keep_state: bool = False) -> DataFrame:
    """Indicators, direction and limit flags, streaks and trend flags of every bar.

    ``compat=True`` reproduces the original pipeline: inverted limit tests,
    trend flags forced to 1 on series shorter than the average's period, and
    every NULL stored as 0. ``keep_state`` adds the column that
    :func:`next_indicators` goes on from.
    """
    flagged = limit_flags(direction_flags(bars.select(*BAR_COLUMNS)), band=band, compat=compat)
    staged = with_moving_averages(flagged).drop("_cum")
    staged = staged.withColumns(
        {
            "rise_limit_count": streak("rise_limit"),
            "fall_limit_count": streak("fall_limit"),
        }
    )
    if compat:
        staged = staged.withColumn("_bars_total", F.count(F.lit(1)).over(Window.partitionBy("ts_code")))
    enriched = finish_recurrences(with_recurrences(staged.drop("_bar"), keep_state=keep_state))
    out = _with_trend_flags(enriched, compat)
    if compat:
        out = fill_missing(out)
    return out


def _with_trend_flags(enriched: DataFrame, compat: bool = False) -> DataFrame:
    """The stored columns, the trend flags among them."""
    close = F.col("close")
    ema24_up = F.when(close >= F.col("ema24"), F.lit(1)).otherwise(F.lit(0))
    ma120_up = F.when(close >= F.col("ma120"), F.lit(1)).otherwise(F.lit(0))
    if compat:
        ema24_up = F.when(F.col("_bars_total") < 24, F.lit(1)).otherwise(ema24_up)
        ma120_up = F.when(F.col("_bars_total") < 120, F.lit(1)).otherwise(ma120_up)
    flagged = enriched.withColumns({"ema24_up": ema24_up.cast("int"), "ma120_up": ma120_up.cast("int")})
    state = [STATE_COLUMN] if STATE_COLUMN in enriched.columns else []
    return flagged.select(*BAR_COLUMNS, *INDICATOR_COLUMNS, *[n for n, _ in SIGNAL_COLUMNS], *state)


def next_indicators(bars: DataFrame, states: DataFrame, band: float = DEFAULT_BAND) -> DataFrame:
    """:func:`stock_indicators` of bars that follow those of the stored states.

    ``states`` has one row of ``ts_code`` and ``series_state`` for each series.
    Only the given bars are read and returned; each series' latest one carries
    the new state.
    """
    flagged = limit_flags(direction_flags(bars.select(*BAR_COLUMNS)), band=band)
    added = [f"ma{n}" for n in MA_PERIODS] + RAW_COLUMNS
    counts = ["rise_limit_count", "fall_limit_count"]
    schema = StructType(
        flagged.schema.fields
        + [StructField(c, DoubleType()) for c in added]
        + [StructField(c, LongType()) for c in counts]
        + [StructField(STATE_COLUMN, StringType())]
    )

    def go_on(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame(columns=schema.names)
        rows = rows.sort_values("trade_date", kind="stable").reset_index(drop=True)
        state = SeriesState.load(stored[STATE_COLUMN].iloc[0] if len(stored) else None)
        found = [state.accept(*bar) for bar in zip(rows["trade_date"], rows["close"], rows["rise_limit"], rows["fall_limit"], strict=True)]
        values = pd.DataFrame(found, columns=added + counts).astype(dict.fromkeys(added, "float64"))
        values[STATE_COLUMN] = [None] * (len(rows) - 1) + [state.dump()]
        return pd.concat([rows, values], axis=1)[schema.names]

    advanced = flagged.groupBy("ts_code").cogroup(states.groupBy("ts_code")).applyInPandas(go_on, schema)
    return _with_trend_flags(finish_recurrences(advanced))


def fill_missing(df: DataFrame) -> DataFrame:
    """Every NULL numeric value becomes 0, as the original pipeline stores warm-up values."""
    return df.na.fill(0.0).na.fill(0)


# Reference SQL (DuckDB dialect). The recurrences are recursive CTEs that
# carry the same state, in the same order of operations, as the grouped pass.


def _r(expr: str, places: int = 2) -> str:
    scale = f"{10**places}.0::DOUBLE"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


def _exact_mean(sum_expr: str, n: int) -> str:
    d = n * (PRICE_UNITS // 100)
    return (
        f"((({sum_expr}) // {d}) + CASE WHEN 2 * (({sum_expr}) % {d}) > {d} "
        f"OR (2 * (({sum_expr}) % {d}) = {d} AND (({sum_expr}) // {d}) % 2 = 1) THEN 1 ELSE 0 END) / 100.0::DOUBLE"
    )


def _k(n: int) -> str:
    return f"(2.0::DOUBLE / {n + 1})"


def _streak_sql(flag: str) -> str:
    return (
        f"(bar - coalesce(max(CASE WHEN {flag} = 0 THEN bar END) OVER "
        f"(PARTITION BY ts_code ORDER BY trade_date ROWS UNBOUNDED PRECEDING), 0))::BIGINT"
    )


def indicator_ctes(source: str, p: str) -> str:
    """CTEs computing ``<p>ind``: the bars of ``source`` with the twelve indicators."""
    gain = "CASE WHEN x.chg > 0 THEN x.chg ELSE 0.0::DOUBLE END"
    loss = "CASE WHEN x.chg < 0 THEN -x.chg ELSE 0.0::DOUBLE END"
    ema_cols = ",\n      ".join(
        f"CASE WHEN x.n = {n} THEN s.s{n} WHEN x.n > {n} THEN r.e{n} + (x.close - r.e{n}) * {_k(n)} END AS e{n}"
        for n in (12, 24, 50)
    )
    ma_cols = ",\n    ".join(
        f"CASE WHEN x.n >= {n} THEN {_exact_mean(f'x.cum - coalesce(x.cum_{n}, 0)', n)} END AS ma{n}"
        for n in MA_PERIODS
    )
    lags = ", ".join(f"lag(cum, {n}) OVER w AS cum_{n}" for n in MA_PERIODS)
    return f"""{p}numbered0 AS (
  SELECT *, row_number() OVER w AS n, close - lag(close) OVER w AS chg,
         sum(round_even(close * {float(PRICE_UNITS)}::DOUBLE, 0)::HUGEINT) OVER (w ROWS UNBOUNDED PRECEDING) AS cum
  FROM {source} WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
),
{p}numbered AS (
  SELECT *, {lags} FROM {p}numbered0 WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)
),
{p}seeds AS (
  SELECT ts_code,
    fsum(close) FILTER (WHERE n <= 12) / 12 AS s12,
    fsum(close) FILTER (WHERE n <= 24) / 24 AS s24,
    fsum(close) FILTER (WHERE n <= 50) / 50 AS s50,
    fsum(close) FILTER (WHERE n <= 26) / 26 AS slow0,
    fsum(close) FILTER (WHERE n BETWEEN 15 AND 26) / 12 AS fast0,
    fsum(CASE WHEN chg > 0 THEN chg ELSE 0.0 END) FILTER (WHERE n BETWEEN 2 AND 7) / 6 AS g0,
    fsum(CASE WHEN chg < 0 THEN -chg ELSE 0.0 END) FILTER (WHERE n BETWEEN 2 AND 7) / 6 AS l0
  FROM {p}numbered GROUP BY ts_code
),
{p}rec AS (
  SELECT ts_code, n, NULL::DOUBLE AS e12, NULL::DOUBLE AS e24, NULL::DOUBLE AS e50,
         NULL::DOUBLE AS slow, NULL::DOUBLE AS fast, NULL::DOUBLE AS g, NULL::DOUBLE AS l
  FROM {p}numbered WHERE n = 1
  UNION ALL
  SELECT x.ts_code, x.n,
      {ema_cols},
      CASE WHEN x.n = 26 THEN s.slow0 WHEN x.n > 26 THEN r.slow + (x.close - r.slow) * {_k(26)} END,
      CASE WHEN x.n = 26 THEN s.fast0 WHEN x.n > 26 THEN r.fast + (x.close - r.fast) * {_k(12)} END,
      CASE WHEN x.n = 7 THEN s.g0 WHEN x.n > 7 THEN (r.g * 5 + {gain}) / 6 END,
      CASE WHEN x.n = 7 THEN s.l0 WHEN x.n > 7 THEN (r.l * 5 + {loss}) / 6 END
  FROM {p}rec r
  JOIN {p}numbered x ON x.ts_code = r.ts_code AND x.n = r.n + 1
  JOIN {p}seeds s ON s.ts_code = x.ts_code
),
{p}dser AS (SELECT ts_code, n, fast - slow AS d FROM {p}rec WHERE n >= 26),
{p}sigseed AS (
  SELECT ts_code, fsum(d) FILTER (WHERE n <= 34) / 9 AS sig0 FROM {p}dser
  GROUP BY ts_code HAVING count(*) FILTER (WHERE n <= 34) = 9
),
{p}sig AS (
  SELECT d.ts_code, d.n, s.sig0 AS sig FROM {p}dser d JOIN {p}sigseed s USING (ts_code) WHERE d.n = 34
  UNION ALL
  SELECT d.ts_code, d.n, g.sig + (d.d - g.sig) * {_k(9)}
  FROM {p}sig g JOIN {p}dser d ON d.ts_code = g.ts_code AND d.n = g.n + 1
),
{p}ind0 AS (
  SELECT x.{", x.".join(BAR_COLUMNS)}, x.n,
    {ma_cols},
    {_r("r.e12")} AS ema12, {_r("r.e24")} AS ema24, {_r("r.e50")} AS ema50,
    CASE WHEN g.sig IS NOT NULL THEN {_r("d.d")} END AS diff,
    {_r("g.sig")} AS dea,
    {_r("CASE WHEN r.g + r.l = 0 THEN 0.0 ELSE 100.0 * r.g / (r.g + r.l) END")} AS rsi1
  FROM {p}numbered x
  JOIN {p}rec r ON r.ts_code = x.ts_code AND r.n = x.n
  LEFT JOIN {p}dser d ON d.ts_code = x.ts_code AND d.n = x.n
  LEFT JOIN {p}sig g ON g.ts_code = x.ts_code AND g.n = x.n
),
{p}ind AS (
  SELECT * EXCLUDE (n, macd0), macd0 AS macd FROM (
    SELECT *, {_r("(diff - dea) * 2.0::DOUBLE")} AS macd0 FROM {p}ind0
  )
)"""


def stock_signal_ctes(p: str = "s_", compat: bool = False) -> str:
    """CTE ``<p>enriched``: the clean listed bars with every indicator, flag and streak."""
    from eodspark.operators.universe import CLEAN_LISTED_CTES

    up = _r("pre_close * 1.1::DOUBLE")
    down = _r("pre_close * 0.9::DOUBLE")
    rise_cmp, fall_cmp = ("<=", ">=") if compat else (">=", "<=")
    ema_up = "CASE WHEN close >= ema24 THEN 1 ELSE 0 END"
    ma_up = "CASE WHEN close >= ma120 THEN 1 ELSE 0 END"
    if compat:
        ema_up = f"CASE WHEN total < 24 THEN 1 ELSE {ema_up} END"
        ma_up = f"CASE WHEN total < 120 THEN 1 ELSE {ma_up} END"
    cols = ", ".join(BAR_COLUMNS + INDICATOR_COLUMNS)
    return f"""{CLEAN_LISTED_CTES},
{indicator_ctes("clean_listed", p)},
{p}flags AS (
  SELECT *,
    CASE WHEN pct_chg > 0 THEN 1 ELSE 0 END AS rise,
    CASE WHEN pct_chg < 0 THEN 1 ELSE 0 END AS fall,
    CASE WHEN close {rise_cmp} {up} THEN 1 ELSE 0 END AS rise_limit,
    CASE WHEN close {fall_cmp} {down} THEN 1 ELSE 0 END AS fall_limit,
    row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS bar,
    count(*) OVER (PARTITION BY ts_code) AS total
  FROM {p}ind
),
{p}enriched AS (
  SELECT {cols}, rise, fall, rise_limit, {_streak_sql("rise_limit")} AS rise_limit_count,
         fall_limit, {_streak_sql("fall_limit")} AS fall_limit_count,
         {ema_up} AS ema24_up, {ma_up} AS ma120_up
  FROM {p}flags
)"""


STOCK_ENRICHED_CTES = stock_signal_ctes()
STOCK_ENRICHED_COMPAT_CTES = stock_signal_ctes(compat=True)

STOCK_INDICATORS_SQL = f"WITH RECURSIVE {STOCK_ENRICHED_CTES}\nSELECT * FROM s_enriched"

STOCK_INDICATORS_COMPAT_SQL = f"""WITH RECURSIVE {STOCK_ENRICHED_COMPAT_CTES}
SELECT ts_code, trade_date,
  {", ".join(f"coalesce({c}, 0.0) AS {c}" for c in BAR_COLUMNS[2:] + INDICATOR_COLUMNS)},
  rise, fall, rise_limit, rise_limit_count, fall_limit, fall_limit_count, ema24_up, ma120_up
FROM s_enriched"""


def _stock_projection(columns: str) -> str:
    return f"WITH RECURSIVE {STOCK_ENRICHED_CTES}\nSELECT {columns} FROM s_enriched"


DIRECTION_FLAGS_SQL = _stock_projection("ts_code, trade_date, rise, fall")
LIMIT_FLAGS_SQL = _stock_projection("ts_code, trade_date, rise_limit, fall_limit")
LIMIT_UP_STREAK_SQL = _stock_projection("ts_code, trade_date, rise_limit_count")
LIMIT_DOWN_STREAK_SQL = _stock_projection("ts_code, trade_date, fall_limit_count")
MOVING_AVERAGES_SQL = _stock_projection("ts_code, trade_date, ma5, ma20, ma60, ma120, ma250")
EXP_MOVING_AVERAGES_SQL = _stock_projection("ts_code, trade_date, ema12, ema24, ema50")
MACD_SQL = _stock_projection("ts_code, trade_date, diff, dea, macd")
RSI_SQL = _stock_projection("ts_code, trade_date, rsi1")
ABOVE_TREND_FLAGS_SQL = _stock_projection("ts_code, trade_date, ema24_up, ma120_up")
LIMIT_UP_BOARD_SQL = (
    f"WITH RECURSIVE {STOCK_ENRICHED_CTES}\n"
    "SELECT trade_date, ts_code, close, pct_chg, rise_limit_count FROM s_enriched WHERE rise_limit = 1"
)


def _index_indicators_sql() -> str:
    from eodspark.operators.ingest import INDEX_BARS_CTES

    return f"""WITH RECURSIVE {INDEX_BARS_CTES},
{indicator_ctes("index_bars", "x_")}
SELECT * FROM x_ind"""


INDEX_INDICATORS_SQL = _index_indicators_sql()
