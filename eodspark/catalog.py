"""Named jobs over a folder of landed extracts.

Every function takes a ``SparkSession`` and the folder holding the landed
extracts (``<name>.parquet`` per table) and returns a DataFrame. Jobs that
write tables or reports do so in a fresh folder under the session's shared
checkpoint folder and return what they read back. Parameters default to the
market's conventions and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark import schemas
from eodspark.functions import parse_yyyymmdd
from eodspark.operators import calendar as cal
from eodspark.operators import cleaning, flows, forecast, gaps, indicators, ingest, performance, resample, screens, sectors, sentiment, signals, universe
from eodspark.operators.appends import absent_rows
from eodspark.plans import jobs
from eodspark.plans.warehouse import Warehouse
from eodspark.schemas import BAR_COLUMNS, SENTIMENT_BASIC, SENTIMENT_INDEX
from eodspark.session import fresh_dir, ship_package
from eodspark.sources import sinks
from eodspark.sources.extracts import Extracts
from eodspark.sources.landed import Landed
from eodspark.sources.pages import channel_flows
from eodspark.sources.pages import extract_flow_pages as _extract_pages
from eodspark.streaming import indicators as stream_ind
from eodspark.streaming import ingest as stream_ing

DEFAULT_END = dt.date(2025, 12, 31)
DEFAULT_SPLIT = dt.datetime(2025, 7, 1)
DEFAULT_CLOCK = dt.datetime(2026, 1, 9, 10, 0)


# ---------------------------------------------------------------- inputs


def _landed(spark: SparkSession, root: str) -> Landed:
    ship_package(spark)
    return Landed(spark, root)


def _calendar(spark, root) -> DataFrame:
    return cal.exchange_calendar(_landed(spark, root).trade_calendar())


def _instruments(spark, root) -> DataFrame:
    return universe.listed_instruments(_landed(spark, root).stock_list())


def _clean_listed(spark, root) -> DataFrame:
    landed = _landed(spark, root)
    clean = cleaning.dedupe_bars(landed.daily_bars()).select(*BAR_COLUMNS)
    return universe.listed_universe(clean, _instruments(spark, root))


def _enriched(spark, root, compat: bool = False) -> DataFrame:
    return indicators.stock_indicators(_clean_listed(spark, root), compat=compat)


def _first_open(spark, root) -> dt.date:
    return cal.calendar_bounds(_calendar(spark, root)).first()["first_open"]


def _index_bars(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    return ingest.backfill_index_bars(_landed(spark, root).index_daily(), _first_open(spark, root), end_date)


def _index_enriched(spark, root) -> DataFrame:
    return indicators.index_indicators(_index_bars(spark, root))


def _flows(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    return flows.backfill_flows(_landed(spark, root).hsgt_flows(), end_date)


def _basic(spark, root, compat: bool = False) -> DataFrame:
    index_ind = _index_enriched(spark, root)
    if compat:
        index_ind = indicators.fill_missing(index_ind)
    return sentiment.sentiment_basic(
        sentiment.market_breadth(_enriched(spark, root, compat=compat)),
        cal.open_days(_calendar(spark, root)),
        sentiment.benchmark_row(index_ind),
        _flows(spark, root),
    )


# ---------------------------------------------------------------- calendar


def open_days(spark, root, after: dt.date = cal.HISTORY_START) -> DataFrame:
    """Open Shanghai trading days strictly after ``after``."""
    return cal.open_days(_calendar(spark, root), after)


def calendar_bounds(spark, root) -> DataFrame:
    """First open day after 2005-01-01 and the latest open day."""
    return cal.calendar_bounds(_calendar(spark, root))


def high_water_mark(spark, root, code: str = sentiment.BENCHMARK, fallback: dt.date = cal.HISTORY_START) -> DataFrame:
    """Latest valid stored session of one index, or ``fallback``."""
    rows = ingest.tracked_index_rows(_landed(spark, root).index_daily(), [code])
    return cal.high_water_mark(cleaning.valid_bars(rows), fallback)


def pending_days(spark, root, mark: dt.date | None = None, as_of: dt.datetime = DEFAULT_CLOCK, cutoff: dt.time = cal.DEFAULT_CUTOFF) -> DataFrame:
    """Open days after the benchmark's mark up to the clock."""
    if mark is None:
        mark = high_water_mark(spark, root).first()["mark"]
    return cal.pending_days(_calendar(spark, root), mark, as_of, cutoff)


# ---------------------------------------------------------------- universe and cleaning


def listed_universe(spark, root) -> DataFrame:
    """Clean bars of currently listed instruments."""
    return _clean_listed(spark, root)


def cross_section(spark, root, date: dt.date = DEFAULT_END) -> DataFrame:
    """Clean listed bars of one date; the date filter reaches the Parquet scan."""
    landed = _landed(spark, root).daily_bars().where(F.col("trade_date") == F.lit(date.strftime("%Y%m%d")))
    clean = cleaning.dedupe_bars(landed).select(*BAR_COLUMNS)
    return universe.cross_section(universe.listed_universe(clean, _instruments(spark, root)), date)


def lookup_list_date(spark, root) -> DataFrame:
    """Listing date of every code in the bar feed, 2005-01-01 when unknown."""
    return universe.lookup_list_date(_landed(spark, root).daily_bars(), _instruments(spark, root))


def quarantine_bars(spark, root) -> DataFrame:
    """Landed bar rows that cannot be stored, with the reason, written to a quarantine table."""
    out = fresh_dir(spark, "quarantine")
    sinks.write_table(cleaning.quarantine_bars(_landed(spark, root).daily_bars()), out)
    return sinks.read_table(spark, out, schemas.QUARANTINE)


def dedupe_bars(spark, root) -> DataFrame:
    """One stored bar per instrument and session, the first valid landing winning."""
    return cleaning.dedupe_bars(_landed(spark, root).daily_bars())


def scan_bars(spark, root, code: str | None = None) -> DataFrame:
    """Clean bars of one instrument (exact code) or of all."""
    landed = _landed(spark, root).daily_bars()
    if code is not None:
        landed = landed.where(F.col("ts_code") == F.lit(code))
    return cleaning.dedupe_bars(landed).select(*BAR_COLUMNS)


def late_bar_report(spark, root) -> DataFrame:
    """Bars that landed after a later session of the same instrument."""
    return cleaning.late_bar_report(_landed(spark, root).daily_bars())


def bar_conflicts(spark, root) -> DataFrame:
    """Sessions landed with differing values: kept and latest close."""
    return cleaning.bar_conflicts(_landed(spark, root).daily_bars())


# ---------------------------------------------------------------- ingest and appends


def ingest_instruments(spark, root) -> DataFrame:
    """The instrument snapshot, replacing any earlier one."""
    wh = Warehouse(spark, fresh_dir(spark, "instruments"))
    return wh.write("instruments", _instruments(spark, root))


def ingest_calendar(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """The Shanghai calendar snapshot from 1990-12-19 to ``end_date``."""
    wh = Warehouse(spark, fresh_dir(spark, "calendar"))
    return wh.write("calendar", cal.calendar_snapshot(_calendar(spark, root), end_date))


def backfill_stock_bars(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """The raw stock bar table; invalid rows go to quarantine."""
    wh = Warehouse(spark, fresh_dir(spark, "stock-backfill"))
    landed = _landed(spark, root).daily_bars()
    wh.write("quarantine", cleaning.quarantine_bars(landed))
    return wh.write("stock_bars", ingest.backfill_stock_bars(landed, _instruments(spark, root), end_date))


def backfill_index_bars(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """The raw index bar table of the tracked indices."""
    wh = Warehouse(spark, fresh_dir(spark, "index-backfill"))
    return wh.write("index_bars", _index_bars(spark, root, end_date))


def backfill_flows(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """The stored flow table from the yearly extracts, first landing per date."""
    wh = Warehouse(spark, fresh_dir(spark, "flows-backfill"))
    return jobs.repair_flows(_landed(spark, root).hsgt_flows(), wh, end_date).drop("reloaded")


def extract_flow_pages(spark, root) -> DataFrame:
    """Daily northbound net flows per channel read from scraped pages."""
    return _extract_pages(_landed(spark, root).flow_pages())


def northbound_flow(spark, root) -> DataFrame:
    """Flow-table rows built from the page values."""
    return flows.northbound_flow(extract_flow_pages(spark, root))


def append_flows(spark, root) -> DataFrame:
    """Stored flows plus page-built rows for absent dates, appended to the flow table."""
    wh = Warehouse(spark, fresh_dir(spark, "flows-append"))
    landed = _landed(spark, root)
    stored = wh.write("flows", jobs.vendor_flows(landed.hsgt_flows(), DEFAULT_END))
    wh.append("flows", absent_rows(stored, jobs.page_flows(landed.flow_pages()), "trade_date"))
    return wh.read("flows").select(*schemas.FLOW_COLUMNS)


def flow_reconciliation(spark, root) -> DataFrame:
    """Per day and channel, the stored vendor flow beside the scraped page value and their difference."""
    return flows.flow_reconciliation(_flows(spark, root), channel_flows(_landed(spark, root).flow_pages()))


def flow_coverage(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """Whether stored flow data exists, for every open day up to ``end_date``."""
    days = cal.open_days(_calendar(spark, root)).where(F.col("trade_date") <= F.lit(end_date))
    return flows.flow_coverage(days, _flows(spark, root))


def append_stock_bars(spark, root, t: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Bars landed before ``t`` as the store, then the later landings appended where absent."""
    landed = _landed(spark, root).daily_bars()
    wh = Warehouse(spark, fresh_dir(spark, "stock-append"))
    path = wh.path("stock_bars")
    sinks.write_table(cleaning.dedupe_bars(ingest.landed_before(landed, t)), path)
    stored = sinks.read_table(spark, path, schemas.BARS_WITH_SEQ)
    batch = cleaning.dedupe_bars(ingest.landed_from(landed, t))
    fresh = sinks.read_table(spark, _stage(wh, absent_rows(stored, batch, ["ts_code", "trade_date"], prune_on="trade_date")), schemas.BARS_WITH_SEQ)
    sinks.write_table(fresh, path, mode="append")
    return sinks.read_table(spark, path, schemas.BARS_WITH_SEQ)


def _stage(wh: Warehouse, df: DataFrame) -> str:
    path = fresh_dir(wh.spark, "staged")
    sinks.write_table(df, path)
    return path


def append_index_bars(spark, root, t: dt.datetime = dt.datetime(2008, 1, 1)) -> DataFrame:
    """Tracked index bars landed before ``t``, then later landings of indices with history appended where absent."""
    landed = ingest.tracked_index_rows(_landed(spark, root).index_daily())
    wh = Warehouse(spark, fresh_dir(spark, "index-append"))
    path = wh.path("index_bars")
    sinks.write_table(cleaning.dedupe_bars(ingest.landed_before(landed, t)), path)
    stored = sinks.read_table(spark, path, schemas.BARS_WITH_SEQ)
    batch = cleaning.dedupe_bars(ingest.landed_from(landed, t)).join(
        stored.select("ts_code").distinct(), "ts_code", "left_semi"
    )
    fresh = sinks.read_table(spark, _stage(wh, absent_rows(stored, batch, ["ts_code", "trade_date"], prune_on="trade_date")), schemas.BARS_WITH_SEQ)
    sinks.write_table(fresh, path, mode="append")
    return sinks.read_table(spark, path, schemas.BARS_WITH_SEQ)


def backfill_new_listings(spark, root, t: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Whole clean history of codes first seen in the feed landed at or after ``t``."""
    landed = _landed(spark, root).daily_bars()
    valid = cleaning.valid_bars(landed)
    stored = ingest.landed_before(valid, t)
    feed = ingest.landed_from(valid, t)
    codes = ingest.new_codes(stored, feed)
    history = cleaning.dedupe_bars(landed).select(*BAR_COLUMNS).join(codes, "ts_code", "left_semi")
    listing = universe.lookup_list_date(codes, _instruments(spark, root))
    return history.join(listing, "ts_code").where(F.col("trade_date") >= F.col("list_date")).select(*BAR_COLUMNS)


def missing_sessions(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """Every stretch of open days on which a listed stock has no stored bar."""
    landed = _landed(spark, root).daily_bars()
    stored = ingest.backfill_stock_bars(landed, _instruments(spark, root), end_date)
    return gaps.missing_sessions(stored, cal.open_days(_calendar(spark, root)), cleaning.quarantine_bars(landed), end_date)


# ---------------------------------------------------------------- signals and indicators


def direction_flags(spark, root) -> DataFrame:
    return signals.direction_flags(_clean_listed(spark, root)).select("ts_code", "trade_date", "rise", "fall")


def limit_flags(spark, root, band: float = signals.DEFAULT_BAND) -> DataFrame:
    return signals.limit_flags(_clean_listed(spark, root), band=band).select(
        "ts_code", "trade_date", "rise_limit", "fall_limit"
    )


def board_limit_flags(spark, root) -> DataFrame:
    """Limit flags of listed stock bars with each board's own band."""
    boards = (
        _landed(spark, root)
        .stock_list()
        .where(F.col("list_status") == F.lit(universe.LISTED))
        .select("ts_code", "market", parse_yyyymmdd("list_date").alias("list_date"))
    )
    flagged = signals.board_limit_flags(_clean_listed(spark, root), boards)
    return flagged.select("ts_code", "trade_date", "market", "band", "rise_limit", "fall_limit")


def limit_up_streak(spark, root, band: float = signals.DEFAULT_BAND) -> DataFrame:
    flagged = signals.limit_flags(_clean_listed(spark, root), band=band)
    return signals.limit_streaks(flagged).select("ts_code", "trade_date", "rise_limit_count")


def limit_down_streak(spark, root, band: float = signals.DEFAULT_BAND) -> DataFrame:
    flagged = signals.limit_flags(_clean_listed(spark, root), band=band)
    return signals.limit_streaks(flagged).select("ts_code", "trade_date", "fall_limit_count")


def moving_averages(spark, root) -> DataFrame:
    out = indicators.with_moving_averages(_clean_listed(spark, root))
    return out.select("ts_code", "trade_date", *[f"ma{n}" for n in indicators.MA_PERIODS])


def _recurrent(spark, root) -> DataFrame:
    return indicators.finish_recurrences(indicators.with_recurrences(_clean_listed(spark, root)))


def exp_moving_averages(spark, root) -> DataFrame:
    return _recurrent(spark, root).select("ts_code", "trade_date", "ema12", "ema24", "ema50")


def macd(spark, root) -> DataFrame:
    return _recurrent(spark, root).select("ts_code", "trade_date", "diff", "dea", "macd")


def rsi(spark, root) -> DataFrame:
    return _recurrent(spark, root).select("ts_code", "trade_date", "rsi1")


def above_trend_flags(spark, root) -> DataFrame:
    return _enriched(spark, root).select("ts_code", "trade_date", "ema24_up", "ma120_up")


def stock_indicators(spark, root) -> DataFrame:
    """The enriched stock table, written and read back."""
    wh = Warehouse(spark, fresh_dir(spark, "stock-indicators"))
    return wh.write("stock_indicators", _enriched(spark, root))


def stock_indicators_compat(spark, root) -> DataFrame:
    """The enriched stock table as the original pipeline computes it."""
    return _enriched(spark, root, compat=True)


def index_indicators(spark, root) -> DataFrame:
    """The enriched index table, written and read back."""
    wh = Warehouse(spark, fresh_dir(spark, "index-indicators"))
    return wh.write("index_indicators", _index_enriched(spark, root))


def recent_new_high(spark, root) -> DataFrame:
    return screens.recent_new_high(_clean_listed(spark, root))


# ---------------------------------------------------------------- resampling


def weekly_bars(spark, root) -> DataFrame:
    return resample.weekly_bars(_clean_listed(spark, root))


def monthly_bars(spark, root, unit: str = "month") -> DataFrame:
    return resample.calendar_bars(_clean_listed(spark, root), unit)


def quarterly_bars(spark, root) -> DataFrame:
    """Calendar-quarter bars of every listed stock."""
    return resample.calendar_bars(_clean_listed(spark, root), "quarter")


def yearly_bars(spark, root) -> DataFrame:
    """Calendar-year bars of every listed stock."""
    return resample.calendar_bars(_clean_listed(spark, root), "year")


def nday_bars(spark, root, n: int = 10) -> DataFrame:
    return resample.nday_bars(_clean_listed(spark, root), n)


# ---------------------------------------------------------------- screens


def latest_bars(spark, root, n: int = 31) -> DataFrame:
    return screens.latest_bars(_clean_listed(spark, root), n)


def _limit_runs(spark, root) -> DataFrame:
    """Clean listed bars with limit flags and streaks, without the other indicators."""
    return signals.limit_streaks(signals.limit_flags(_clean_listed(spark, root)))


def _screen(spark, root, duration: int, times: int) -> DataFrame:
    codes = screens.screen_limit_streaks(_limit_runs(spark, root), duration, times)
    out = f"{fresh_dir(spark, 'screens')}/rise_limit_times_{duration}_{times}"
    sinks.write_code_report(codes, out)
    return sinks.read_csv_report(spark, out, ["ts_code"])


def screen_limit_streaks_31_5(spark, root) -> DataFrame:
    """Codes with a five-bar limit-up run reaching into their latest 31 bars."""
    return _screen(spark, root, 31, 5)


def screen_limit_streaks_60_5(spark, root) -> DataFrame:
    """Codes with a five-bar limit-up run reaching into their latest 60 bars."""
    return _screen(spark, root, 60, 5)


def limit_up_board(spark, root) -> DataFrame:
    return screens.limit_up_board(_limit_runs(spark, root))


def streak_history(spark, root, band: float = signals.DEFAULT_BAND) -> DataFrame:
    """Every limit-up run of every listed stock: start, end, length, and whether it is still running."""
    flagged = signals.limit_flags(_clean_listed(spark, root), band=band)
    return signals.streak_history(flagged, "rise_limit")


def sector_breadth(spark, root, band: float = signals.DEFAULT_BAND) -> DataFrame:
    """Daily rise, fall and limit counts per industry of the listed stocks."""
    clean = cleaning.dedupe_bars(_landed(spark, root).daily_bars()).select(*BAR_COLUMNS)
    flagged = signals.limit_flags(signals.direction_flags(clean), band=band)
    return sectors.sector_breadth(flagged, _instruments(spark, root))


# ---------------------------------------------------------------- performance


def adjusted_bars(spark, root) -> DataFrame:
    """Prices of every listed stock adjusted for dividends and splits."""
    return performance.adjusted_bars(_clean_listed(spark, root), cleaning.quarantine_bars(_landed(spark, root).daily_bars()))


def _benchmark_bars(spark, root) -> DataFrame:
    return _index_bars(spark, root).where(F.col("ts_code") == F.lit(sentiment.BENCHMARK))


def stock_risk_report(spark, root) -> DataFrame:
    """Yearly return, volatility, worst drawdown and benchmark beta of every listed stock."""
    return performance.risk_report(adjusted_bars(spark, root), _clean_listed(spark, root), _benchmark_bars(spark, root))


def backtest_limit_screen(spark, root, n: int = 31, times: int = 5, hold: int = 20) -> DataFrame:
    """Every trade of the limit-up streak screen; its yearly summary is stored beside the trades."""
    out = fresh_dir(spark, "screen-backtest")
    trades = performance.backtest_streak_screen(
        _limit_runs(spark, root), adjusted_bars(spark, root), _benchmark_bars(spark, root), DEFAULT_END, n, times, hold
    )
    sinks.write_table(trades, f"{out}/trades")
    trades = sinks.read_table(spark, f"{out}/trades", trades.schema)
    sinks.write_table(performance.yearly_summary(trades), f"{out}/summary")
    return trades


def limit_up_forecast(spark, root, split: dt.date = dt.date(2023, 1, 1)) -> DataFrame:
    """How likely each stock is to close limit-up at its next bar, from ``split`` on.

    Learned on earlier bars; the model is stored and read back for the scores.
    """
    base = fresh_dir(spark, "limit-up-forecast")
    labelled = forecast.labelled_bars(_enriched(spark, root))
    sinks.write_table(labelled, f"{base}/bars")
    stored = sinks.read_table(spark, f"{base}/bars", labelled.schema)
    forecast.learn(stored, split).save(f"{base}/model")
    return forecast.score(PipelineModel.load(f"{base}/model"), stored, split)


# ---------------------------------------------------------------- sentiment


def market_breadth(spark, root) -> DataFrame:
    return sentiment.market_breadth(_enriched(spark, root))


def sentiment_basic(spark, root) -> DataFrame:
    """The sentiment basic table, written and read back."""
    wh = Warehouse(spark, fresh_dir(spark, "sentiment-basic"))
    return wh.write("sentiment_basic", _basic(spark, root))


def sentiment_trailing_means(spark, root) -> DataFrame:
    return sentiment.sentiment_trailing_means(_basic(spark, root))


def sentiment_index(spark, root) -> DataFrame:
    """The scored sentiment table, written and read back."""
    wh = Warehouse(spark, fresh_dir(spark, "sentiment-index"))
    basic = wh.write("sentiment_basic", _basic(spark, root))
    return wh.write("sentiment_index", sentiment.sentiment_index(basic))


def sentiment_index_compat(spark, root) -> DataFrame:
    return sentiment.sentiment_index(_basic(spark, root, compat=True))


def append_sentiment_basic(spark, root, cut: dt.date = DEFAULT_SPLIT.date()) -> DataFrame:
    """Sentiment rows before ``cut`` as the store, then later dates appended where absent."""
    wh = Warehouse(spark, fresh_dir(spark, "sentiment-append"))
    with wh.scratch() as store:
        basic = store(_basic(spark, root))
        stored = wh.write("sentiment_basic", basic.where(F.col("trade_date") < F.lit(cut)))
        wh.append("sentiment_basic", absent_rows(stored, basic.where(F.col("trade_date") >= F.lit(cut)), "trade_date"))
    return wh.read("sentiment_basic")


def hot_days(spark, root, threshold: float = 4.0) -> DataFrame:
    return sentiment.hot_days(sentiment.sentiment_index(_basic(spark, root)), threshold)


def overlay_series(spark, root) -> DataFrame:
    return sentiment.overlay_series(_basic(spark, root))


def index_close_series(spark, root, code: str = "000300.SH") -> DataFrame:
    return _index_bars(spark, root).where(F.col("ts_code") == F.lit(code)).select("trade_date", "close")


REPORT_COLUMNS = SENTIMENT_BASIC.fieldNames() + [c for c in SENTIMENT_INDEX.fieldNames() if c != "trade_date"]


def export_sentiment_report(spark, root) -> DataFrame:
    """The sentiment report as headed CSV, newest day first, read back."""
    basic = _basic(spark, root)
    report = sentiment.sentiment_index(basic, keep=[c for c in basic.columns if c != "trade_date"])
    out = fresh_dir(spark, "sentiment-report")
    sinks.export_csv_report(report, out, REPORT_COLUMNS)
    back = sinks.read_csv_report(spark, out, REPORT_COLUMNS)
    return back.select("trade_date", F.col("v").cast("double").alias("v"), F.col("v_5").cast("double").alias("v_5"))


# ---------------------------------------------------------------- sinks


def write_by_date(spark, root) -> DataFrame:
    """Per-day cross-sections of the enriched table, read back."""
    out = fresh_dir(spark, "cross-sections")
    rows = _enriched(spark, root).join(cal.open_days(_calendar(spark, root)), "trade_date", "left_semi")
    sinks.write_by_date(rows, out)
    back = spark.read.parquet(out)
    return back.select("trade_date", "ts_code", "close", "rise_limit_count", "ema24_up", "ma120_up")


def write_by_instrument(spark, root) -> DataFrame:
    """Per-instrument series of the enriched table, newest first, read back."""
    out = fresh_dir(spark, "series")
    sinks.write_by_instrument(_enriched(spark, root), out)
    back = sinks.read_table(spark, out, schemas.STOCK_INDICATORS)
    return back.select("ts_code", "trade_date", "close", "ma5", "rise_limit_count")


# ---------------------------------------------------------------- jobs


def full_build(spark, root, end_date: dt.date = DEFAULT_END) -> DataFrame:
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    return jobs.full_build(Extracts.read(_landed(spark, root)), wh, end_date)


# ---------------------------------------------------------------- streams


def stream_ingest_bars(spark, root, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed bars streamed into the stored bar table; returns the table."""
    ship_package(spark)
    base = fresh_dir(spark, "bar-stream")
    query = stream_ing.start_bar_ingest(
        spark,
        root,
        f"{base}/stock_bars",
        f"{base}/quarantine",
        f"{base}/checkpoint",
        max_files_per_trigger,
    )
    query.awaitTermination()
    return stream_ing.stored_bars(spark, f"{base}/stock_bars")


def stream_indicators(spark, root, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed bars enriched as a stream; returns the sink read back."""
    base = fresh_dir(spark, "indicator-stream")
    query = stream_ind.start_indicator_stream(
        spark,
        root,
        _instruments(spark, root),
        f"{base}/enriched",
        f"{base}/checkpoint",
        max_files_per_trigger,
    )
    query.awaitTermination()
    return stream_ind.read_enriched(spark, f"{base}/enriched")


__all__ = [name for name in dir() if not name.startswith("_") and callable(globals()[name])]
