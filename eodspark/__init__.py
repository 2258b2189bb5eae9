"""End-of-day equity analytics on Spark.

Loads landed vendor extracts of a stock market (instrument list, trading
calendar, stock and index daily bars, cross-border money flows and scraped
flow pages), cleans and stores them, enriches every price series with
moving averages, EMAs, MACD, RSI, price-limit flags and streaks, rolls bars
up into longer periods, turns daily market breadth into an eleven-factor
sentiment index and screens for runs of limit-up closes.

Every operator is a function from DataFrames to DataFrames; jobs in
:mod:`eodspark.plans` and streams in :mod:`eodspark.streaming` compose them
and own all storage.
"""

__version__ = "0.1.0"
