"""Cross-border money flows: stored table, page-built rows, appends and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions import parse_yyyymmdd, round_half_even
from eodspark.operators.cleaning import first_landed
from eodspark.schemas import FLOW_COLUMNS, FLOW_VALUES

FLOWS_START = dt.date(2014, 1, 1)
# Northbound channels of the flow table that the scraped pages also report.
PAGE_CHANNELS = ("hgt", "sgt")


def backfill_flows(hsgt: DataFrame, end_date: dt.date, start: dt.date = FLOWS_START) -> DataFrame:
    """One row per date from the yearly extracts; a date's first landing wins over restatements."""
    rows = hsgt.select(parse_yyyymmdd("trade_date").alias("trade_date"), *FLOW_VALUES, "ingest_seq").where(
        F.col("trade_date").between(F.lit(start), F.lit(end_date))
    )
    return first_landed(rows, key=("trade_date",)).select(*FLOW_COLUMNS)


def latest_flows(hsgt: DataFrame) -> DataFrame:
    """One row per date from the extracts; the last restatement wins."""
    rows = hsgt.select(parse_yyyymmdd("trade_date").alias("trade_date"), *FLOW_VALUES, (-F.col("ingest_seq")).alias("ingest_seq"))
    return first_landed(rows.where(F.col("trade_date").isNotNull()), key=("trade_date",)).select(*FLOW_COLUMNS)


def replace_dates(stored: DataFrame, reloaded: DataFrame, key: str = "trade_date") -> DataFrame:
    """Stored rows whose date was not reloaded, plus every reloaded row."""
    kept = stored.join(reloaded.select(key), key, "left_anti")
    return kept.unionByName(reloaded)


def northbound_flow(extracted: DataFrame) -> DataFrame:
    """Flow-table rows from page values: ``north_money = hgt + sgt``; southbound columns 0."""
    zero = F.lit(0.0)
    return extracted.select(
        "trade_date",
        zero.alias("ggt_ss"),
        zero.alias("ggt_sz"),
        "hgt",
        "sgt",
        round_half_even(F.col("hgt") + F.col("sgt"), 2).alias("north_money"),
        zero.alias("south_money"),
    )


def flow_coverage(days: DataFrame, flows: DataFrame) -> DataFrame:
    """``has_flow`` for every day: whether a stored flow row exists, whatever its values."""
    present = flows.select("trade_date", F.lit(True).alias("_present")).distinct()
    return days.join(present, "trade_date", "left").select(
        "trade_date", F.coalesce(F.col("_present"), F.lit(False)).alias("has_flow")
    )


def flow_reconciliation(stored: DataFrame, page_channels: DataFrame) -> DataFrame:
    """The vendor's channel flow beside the page value, for every date and channel the pages cover.

    ``stored`` is the flow table, ``page_channels`` holds
    ``(trade_date, channel, value)`` from the pages. ``vendor`` is NULL when
    the flow table has no row that day (``vendor_row`` false) or holds NULL;
    ``difference`` is ``page - vendor`` to the cent. Both inputs hold one row
    per day and channel, so the join is bounded by the calendar.
    """
    vendor = stored.unpivot("trade_date", list(PAGE_CHANNELS), "channel", "vendor").withColumn(
        "vendor_row", F.lit(True)
    )
    joined = page_channels.join(vendor, ["trade_date", "channel"], "left")
    return joined.select(
        "trade_date",
        "channel",
        F.col("value").alias("page"),
        "vendor",
        round_half_even(F.col("value") - F.col("vendor"), 2).alias("difference"),
        F.coalesce(F.col("vendor_row"), F.lit(False)).alias("vendor_row"),
    )


# Reference SQL (DuckDB dialect) for the operators above.

BACKFILL_FLOWS_CTE = """flows AS (
  SELECT trade_date, ggt_ss, ggt_sz, hgt, sgt, north_money, south_money FROM (
    SELECT try_strptime(trade_date, '%Y%m%d')::DATE AS trade_date, ggt_ss, ggt_sz, hgt, sgt,
           north_money, south_money,
           row_number() OVER (PARTITION BY trade_date ORDER BY ingest_seq) AS rn
    FROM hsgt_flows
  ) WHERE rn = 1 AND trade_date BETWEEN DATE '2014-01-01' AND DATE '2025-12-31'
)"""

BACKFILL_FLOWS_SQL = f"WITH {BACKFILL_FLOWS_CTE}\nSELECT * FROM flows"


def _flow_reconciliation_sql() -> str:
    from eodspark.sources.pages import EXTRACTED_FLOWS_CTE

    return f"""WITH {BACKFILL_FLOWS_CTE}, {EXTRACTED_FLOWS_CTE},
vendor AS (
  SELECT trade_date, 'hgt' AS channel, hgt AS vendor FROM flows
  UNION ALL
  SELECT trade_date, 'sgt' AS channel, sgt AS vendor FROM flows
)
SELECT p.trade_date, p.channel, p.value AS page, v.vendor,
       round_even((p.value - v.vendor) * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS difference,
       v.trade_date IS NOT NULL AS vendor_row
FROM picked p LEFT JOIN vendor v ON v.trade_date = p.trade_date AND v.channel = p.channel"""


FLOW_RECONCILIATION_SQL = _flow_reconciliation_sql()


def _append_flows_sql() -> str:
    from eodspark.sources.pages import EXTRACTED_FLOWS_CTE

    return f"""WITH {BACKFILL_FLOWS_CTE}, {EXTRACTED_FLOWS_CTE},
page_rows AS (
  SELECT trade_date, 0.0::DOUBLE AS ggt_ss, 0.0::DOUBLE AS ggt_sz, hgt, sgt,
         round_even((hgt + sgt) * 100.0::DOUBLE, 0) / 100.0::DOUBLE AS north_money, 0.0::DOUBLE AS south_money
  FROM extracted
)
SELECT * FROM flows
UNION ALL
SELECT * FROM page_rows p WHERE NOT EXISTS (SELECT 1 FROM flows f WHERE f.trade_date = p.trade_date)"""


def _flow_coverage_sql() -> str:
    from eodspark.operators.calendar import SSE_CALENDAR_CTE

    return f"""WITH {SSE_CALENDAR_CTE}, {BACKFILL_FLOWS_CTE},
days AS (
  SELECT DISTINCT cal_date AS trade_date FROM sse
  WHERE is_open > 0 AND cal_date > DATE '2005-01-01' AND cal_date <= DATE '2025-12-31'
)
SELECT d.trade_date, EXISTS (SELECT 1 FROM flows f WHERE f.trade_date = d.trade_date) AS has_flow
FROM days d"""


APPEND_FLOWS_SQL = _append_flows_sql()
FLOW_COVERAGE_SQL = _flow_coverage_sql()
