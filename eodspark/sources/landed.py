"""Typed readers of the landed extracts.

The extracts land as Parquet under one folder, one ``<name>.parquet`` path per
table (a file or a folder of files). Every read uses an explicit schema, so a
changed extract fails loudly instead of being re-inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eodspark import schemas


@dataclass(frozen=True)
class Landed:
    """The landed extracts under ``root``."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def daily_bars(self) -> DataFrame:
        """Stock daily bars as landed, repeats, corrections and late rows included."""
        return self._read("daily_bars", schemas.LANDED_BARS)

    def index_daily(self) -> DataFrame:
        """Index daily bars as landed."""
        return self._read("index_daily", schemas.LANDED_BARS)

    def stock_list(self) -> DataFrame:
        """Instrument extract: every code with its status and listing date."""
        return self._read("stock_list", schemas.LANDED_STOCK_LIST)

    def trade_calendar(self) -> DataFrame:
        """Exchange calendar extract, one row per exchange and day."""
        return self._read("trade_calendar", schemas.LANDED_CALENDAR)

    def hsgt_flows(self) -> DataFrame:
        """Concatenated yearly extracts of cross-border money flows."""
        return self._read("hsgt_flows", schemas.LANDED_FLOWS)

    def flow_pages(self) -> DataFrame:
        """Scraped HTML pages with the latest northbound flows per channel."""
        return self._read("flow_pages", schemas.LANDED_FLOW_PAGES)


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return False
    return os.path.isfile(local)


def landed_stream(spark: SparkSession, root: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed extract read as a file stream.

    ``<root>/<name>.parquet`` is normally a folder that receives one file per
    landing; a single file is streamed by filtering its parent folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
