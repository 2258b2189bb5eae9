"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from eodspark import catalog
from eodspark.reference_sql import REFERENCE_SQL
from tests.compare import duckdb_over, frames_match

# The heaviest jobs (full recursive enrichment in SQL) are checked on the odd
# extracts only; everything is checked on the smallest scale.
ODD_CHECKED = [
    "dedupe_bars",
    "quarantine_bars",
    "late_bar_report",
    "bar_conflicts",
    "lookup_list_date",
    "listed_universe",
    "weekly_bars",
    "nday_bars",
    "stock_indicators",
    "stock_indicators_compat",
    "sentiment_index",
    "extract_flow_pages",
    "backfill_flows",
    "append_flows",
    "streak_history",
    "sector_breadth",
    "board_limit_flags",
    "adjusted_bars",
    "stock_risk_report",
    "backtest_limit_screen",
    "missing_sessions",
]


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, small, name):
    actual = getattr(catalog, name)(spark, small).toPandas()
    expected = duckdb_over(small).execute(REFERENCE_SQL[name]).df()
    assert frames_match(actual, expected) == []


def test_hot_days_with_a_lower_threshold(spark, small):
    actual = catalog.hot_days(spark, small, threshold=3.0).toPandas()
    expected = duckdb_over(small).execute(REFERENCE_SQL["hot_days"].replace("WHERE v > 4", "WHERE v > 3")).df()
    assert len(expected) > 0
    assert frames_match(actual, expected) == []
