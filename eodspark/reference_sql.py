"""Reference SQL (DuckDB dialect) for the named jobs whose result SQL can state.

Each query runs over the landed extracts registered as views under their
table names (``daily_bars``, ``stock_list``, ``trade_calendar``,
``index_daily``, ``hsgt_flows``, ``flow_pages``) and uses each job's default
parameters. The constants live beside the operators they describe; the tests
compare every job with its query.
"""

from __future__ import annotations

from eodspark.operators import calendar, cleaning, flows, gaps, indicators, ingest, performance, resample, sectors, sentiment, signals, universe
from eodspark.sources import sinks

REFERENCE_SQL = {
    "open_days": calendar.OPEN_DAYS_SQL,
    "calendar_bounds": calendar.CALENDAR_BOUNDS_SQL,
    "high_water_mark": calendar.BENCHMARK_MARK_SQL,
    "pending_days": calendar.PENDING_DAYS_SQL,
    "ingest_calendar": calendar.INGEST_CALENDAR_SQL,
    "quarantine_bars": cleaning.QUARANTINE_BARS_SQL,
    "dedupe_bars": cleaning.DEDUPE_BARS_SQL,
    "append_stock_bars": cleaning.DEDUPE_BARS_SQL,
    "stream_ingest_bars": cleaning.DEDUPE_BARS_SQL,
    "scan_bars": cleaning.SCAN_BARS_SQL,
    "late_bar_report": cleaning.LATE_BAR_REPORT_SQL,
    "bar_conflicts": cleaning.BAR_CONFLICTS_SQL,
    "listed_universe": universe.LISTED_UNIVERSE_SQL,
    "cross_section": universe.CROSS_SECTION_SQL,
    "lookup_list_date": universe.LOOKUP_LIST_DATE_SQL,
    "backfill_stock_bars": universe.BACKFILL_STOCK_BARS_SQL,
    "ingest_instruments": universe.INGEST_INSTRUMENTS_SQL,
    "backfill_index_bars": ingest.BACKFILL_INDEX_BARS_SQL,
    "index_close_series": ingest.INDEX_CLOSE_SERIES_SQL,
    "append_index_bars": ingest.APPEND_INDEX_BARS_SQL,
    "backfill_new_listings": ingest.BACKFILL_NEW_LISTINGS_SQL,
    "backfill_flows": flows.BACKFILL_FLOWS_SQL,
    "append_flows": flows.APPEND_FLOWS_SQL,
    "flow_coverage": flows.FLOW_COVERAGE_SQL,
    "stock_indicators": indicators.STOCK_INDICATORS_SQL,
    "stock_indicators_compat": indicators.STOCK_INDICATORS_COMPAT_SQL,
    "index_indicators": indicators.INDEX_INDICATORS_SQL,
    "direction_flags": indicators.DIRECTION_FLAGS_SQL,
    "limit_flags": indicators.LIMIT_FLAGS_SQL,
    "limit_up_streak": indicators.LIMIT_UP_STREAK_SQL,
    "limit_down_streak": indicators.LIMIT_DOWN_STREAK_SQL,
    "moving_averages": indicators.MOVING_AVERAGES_SQL,
    "exp_moving_averages": indicators.EXP_MOVING_AVERAGES_SQL,
    "macd": indicators.MACD_SQL,
    "rsi": indicators.RSI_SQL,
    "above_trend_flags": indicators.ABOVE_TREND_FLAGS_SQL,
    "limit_up_board": indicators.LIMIT_UP_BOARD_SQL,
    "weekly_bars": resample.WEEKLY_BARS_SQL,
    "monthly_bars": resample.MONTHLY_BARS_SQL,
    "quarterly_bars": resample.QUARTERLY_BARS_SQL,
    "yearly_bars": resample.YEARLY_BARS_SQL,
    "nday_bars": resample.NDAY_BARS_SQL,
    "market_breadth": sentiment.MARKET_BREADTH_SQL,
    "sentiment_basic": sentiment.SENTIMENT_BASIC_SQL,
    "append_sentiment_basic": sentiment.SENTIMENT_BASIC_SQL,
    "sentiment_trailing_means": sentiment.SENTIMENT_TRAILING_MEANS_SQL,
    "sentiment_index": sentiment.SENTIMENT_INDEX_SQL,
    "sentiment_index_compat": sentiment.SENTIMENT_INDEX_COMPAT_SQL,
    "hot_days": sentiment.HOT_DAYS_SQL,
    "overlay_series": sentiment.OVERLAY_SERIES_SQL,
    "export_sentiment_report": sentiment.EXPORT_SENTIMENT_REPORT_SQL,
    "write_by_date": sinks.WRITE_BY_DATE_SQL,
    "full_build": sentiment.SENTIMENT_INDEX_SQL,
    "write_by_instrument": sinks.WRITE_BY_INSTRUMENT_SQL,
    "adjusted_bars": performance.ADJUSTED_BARS_SQL,
    "stock_risk_report": performance.RISK_REPORT_SQL,
    "backtest_limit_screen": performance.BACKTEST_SQL,
    "missing_sessions": gaps.MISSING_SESSIONS_SQL,
    "streak_history": signals.STREAK_HISTORY_SQL,
    "board_limit_flags": signals.BOARD_LIMIT_FLAGS_SQL,
    "sector_breadth": sectors.SECTOR_BREADTH_SQL,
    "flow_reconciliation": flows.FLOW_RECONCILIATION_SQL,
}
