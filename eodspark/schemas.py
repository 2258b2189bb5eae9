"""Explicit schemas of the landed extracts and of the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Price and volume columns of a daily bar, in stored order.
BAR_VALUES = ["open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]
BAR_KEY = ["ts_code", "trade_date"]
BAR_COLUMNS = BAR_KEY + BAR_VALUES

FLOW_VALUES = ["ggt_ss", "ggt_sz", "hgt", "sgt", "north_money", "south_money"]
FLOW_COLUMNS = ["trade_date"] + FLOW_VALUES


def _fields(names, dtype):
    return [StructField(n, dtype) for n in names]


# Landed extracts, as the vendor and the scraper deliver them.
LANDED_BARS = StructType(
    [StructField("ts_code", StringType()), StructField("trade_date", StringType())]
    + _fields(BAR_VALUES, DoubleType())
    + [StructField("ingest_seq", LongType()), StructField("landed_at", TimestampNTZType())]
)

LANDED_STOCK_LIST = StructType(
    _fields(
        ["ts_code", "symbol", "name", "area", "industry", "market", "list_status", "list_date", "delist_date"],
        StringType(),
    )
)

LANDED_CALENDAR = StructType(
    [
        StructField("exchange", StringType()),
        StructField("cal_date", StringType()),
        StructField("is_open", IntegerType()),
        StructField("pretrade_date", StringType()),
    ]
)

LANDED_FLOWS = StructType(
    [StructField("trade_date", StringType())]
    + _fields(FLOW_VALUES, DoubleType())
    + [StructField("ingest_seq", LongType())]
)

LANDED_FLOW_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("channel", StringType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("html", StringType()),
    ]
)

# Stored tables.
BARS = StructType(
    [StructField("ts_code", StringType()), StructField("trade_date", DateType())]
    + _fields(BAR_VALUES, DoubleType())
)
BARS_WITH_SEQ = StructType(BARS.fields + [StructField("ingest_seq", LongType())])

INSTRUMENTS = StructType(
    _fields(["ts_code", "symbol", "name", "area", "industry"], StringType())
    + [StructField("list_date", DateType())]
)

CALENDAR = StructType(
    [
        StructField("exchange", StringType()),
        StructField("cal_date", DateType()),
        StructField("is_open", IntegerType()),
    ]
)

FLOWS = StructType([StructField("trade_date", DateType())] + _fields(FLOW_VALUES, DoubleType()))

#: The stored flow table also tells rows built from scraped pages from the vendor's.
STORED_FLOWS = StructType(FLOWS.fields + [StructField("scraped", BooleanType())])

QUARANTINE = StructType(
    [
        StructField("ts_code", StringType()),
        StructField("trade_date", StringType()),
        StructField("ingest_seq", LongType()),
        StructField("reason", StringType()),
    ]
)

INDICATOR_COLUMNS = [
    "ma5", "ma20", "ma60", "ma120", "ma250",
    "ema12", "ema24", "ema50",
    "diff", "dea", "macd", "rsi1",
]
SIGNAL_COLUMNS = [
    ("rise", IntegerType()),
    ("fall", IntegerType()),
    ("rise_limit", IntegerType()),
    ("rise_limit_count", LongType()),
    ("fall_limit", IntegerType()),
    ("fall_limit_count", LongType()),
    ("ema24_up", IntegerType()),
    ("ma120_up", IntegerType()),
]

INDEX_INDICATORS = StructType(BARS.fields + _fields(INDICATOR_COLUMNS, DoubleType()))
STOCK_INDICATORS = StructType(
    INDEX_INDICATORS.fields + [StructField(n, t) for n, t in SIGNAL_COLUMNS]
)

BREADTH_COLUMNS = ["rise", "fall", "rise_limit", "fall_limit", "rise_limit_count", "ema24_up", "ma120_up"]

SENTIMENT_BASIC = StructType(
    [StructField("trade_date", DateType())]
    + _fields(["close", "pct_chg", "vol", "ema24", "ma120", "ma250"], DoubleType())
    + _fields(BREADTH_COLUMNS, LongType())
    + [StructField("north_money", DoubleType())]
)

FACTOR_COLUMNS = [
    "pct_chg_v", "vol_v", "ema24_on_v", "ma120_on_v", "ma250_on_v",
    "rise_fall_v", "rise_limit_fall_limit_v", "rise_limit_count_v",
    "ema24_up_v", "ma120_up_v", "north_money_v1", "north_money_v",
]
SENTIMENT_INDEX = StructType(
    [StructField("trade_date", DateType())]
    + _fields(FACTOR_COLUMNS + ["v", "v_5"], DoubleType())
)

STREAM_INDICATORS = StructType(
    [
        StructField("ts_code", StringType()),
        StructField("trade_date", DateType()),
        StructField("ingest_seq", LongType()),
        StructField("late", BooleanType()),
        StructField("close", DoubleType()),
        StructField("ma5", DoubleType()),
        StructField("ema12", DoubleType()),
        StructField("macd", DoubleType()),
        StructField("rsi1", DoubleType()),
        StructField("rise_limit", IntegerType()),
        StructField("rise_limit_count", LongType()),
    ]
)

# What the enrichment of each series' next bar goes on from.
SERIES_STATES = StructType(
    [StructField("ts_code", StringType()), StructField("trade_date", DateType()), StructField("series_state", StringType())]
)

# The earliest session that derived tables have yet to take up; null when they are complete.
REFRESH_FROM = StructType([StructField("trade_date", DateType())])
