"""Streaming ingest of landed bars into the stored bar table.

Landed files are read as a file stream. Each micro-batch quarantines the
rows that cannot be stored, reduces the rest to the first landing per
session and appends only sessions the store does not hold yet, or holds only
from a later landing; readers take the first landing. Appends are keyed, so a micro-batch replayed after a failure adds nothing twice; the
checkpoint records which files have been consumed, so a restart neither
loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark import schemas
from eodspark.sources.landed import landed_stream
from eodspark.operators.appends import absent_rows
from eodspark.operators.cleaning import dedupe_bars, first_landed, quarantine_bars
from eodspark.sources.sinks import read_table, table_exists, write_table


def _earlier_landings(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows whose session is absent, or stored only with a later landing."""
    low, high = rows.agg(F.min("trade_date"), F.max("trade_date")).first()
    inside = stored.where(F.col("trade_date").between(F.lit(low), F.lit(high)))
    known = inside.select("ts_code", "trade_date", F.col("ingest_seq").alias("_stored_seq"))
    joined = rows.join(known, ["ts_code", "trade_date"], "left")
    return joined.where(F.col("_stored_seq").isNull() | (F.col("ingest_seq") < F.col("_stored_seq"))).drop("_stored_seq")


def _append_absent(spark: SparkSession, rows: DataFrame, path: str, schema, key) -> None:
    if table_exists(spark, path):
        rows = absent_rows(read_table(spark, path, schema), rows, key)
    write_table(rows.select(*schema.fieldNames()), path, mode="append")


def ingest_batch(batch: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Handle one micro-batch of landed bars."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        _append_absent(spark, quarantine_bars(batch), quarantine_path, schemas.QUARANTINE, "ingest_seq")
        rows = dedupe_bars(batch)
        if table_exists(spark, store_path):
            rows = _earlier_landings(stored_bars(spark, store_path), rows)
        write_table(rows.select(*schemas.BARS_WITH_SEQ.fieldNames()).sortWithinPartitions("trade_date"), store_path, mode="append")
    finally:
        batch.unpersist()


def start_bar_ingest(
    spark: SparkSession,
    root: str,
    store_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream; with ``available_now`` it stops once the input is consumed."""
    landed = landed_stream(spark, root, "daily_bars", schemas.LANDED_BARS, max_files_per_trigger)
    writer = landed.writeStream.foreachBatch(
        lambda df, _batch_id: ingest_batch(df, store_path, quarantine_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stored_bars(spark: SparkSession, store_path: str) -> DataFrame:
    """The first landing of every session, in whatever order the files came."""
    return first_landed(read_table(spark, store_path, schemas.BARS_WITH_SEQ)).select(*schemas.BARS_WITH_SEQ.fieldNames())
