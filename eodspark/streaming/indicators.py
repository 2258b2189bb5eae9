"""Incremental enrichment of landed bars with per-instrument state.

Each accepted bar is enriched once, from state carried across micro-batches
instead of a recomputation of the history. Per instrument the state holds
the last accepted session, the latest 250 closes (as integers in units of
10^-4, for exact moving averages), the recurrence state of the EMAs, MACD
and RSI, and the current limit-up streak.

Rows are handled in ``ingest_seq`` order. A row is accepted when its session
is after the instrument's last accepted session; otherwise it is late (a
repeat, a correction or a late landing) and is emitted marked, with NULL
values and the state untouched. Whole rows landed twice (same
``ingest_seq``) are emitted once.

Plan of one micro-batch (``foreachBatch`` over a file stream):

1. Landings that an earlier batch has handled (the same ``ingest_seq``) are
   dropped; copies of one landing collapse to one row. Which rows are late
   depends on the order in which files arrive; that each comes out once does
   not.
2. Rows that are late whatever their order are found with plain DataFrame
   operations: every landing of a session but its first in the batch, and
   every session at or before the stored last session. This is where
   re-landed histories go, so a hot instrument never piles into one task.
3. Only the remaining candidates, at most one per instrument and session,
   are co-grouped with their instrument's state in one pandas pass, which
   bounds a group by the instrument's number of sessions.
4. The batch's rows go to ``<sink>/batch=<id>`` and the states that it changed
   to ``<state>/copy=changed/batch=<id>``; every now and then a batch stores
   all states instead, under ``copy=full``. Both are overwritten when a batch is
   replayed after a failure, and the next batch reads the newest full copy
   before its own id and what changed since, so a restart neither loses nor
   repeats rows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from eodspark import schemas
from eodspark.sources.landed import landed_stream
from eodspark.sources.sinks import table_exists
from eodspark.functions import round_half_even
from eodspark.operators.appends import absent_rows
from eodspark.operators.cleaning import valid_bars
from eodspark.operators.series import SeriesState
from eodspark.operators.signals import DEFAULT_BAND, limit_flags

STATE_TABLE = StructType(
    [
        StructField("ts_code", StringType()),
        StructField("last_date", DateType()),
        StructField("state", StringType()),
    ]
)
BATCH_COLUMN = "batch"
#: Every so many batches all states are stored, so that reading them stays short.
FULL_COPY_EVERY = 50
ADVANCED = StructType(
    [
        StructField("kind", StringType()),
        StructField("ts_code", StringType()),
        StructField("trade_date", DateType()),
        StructField("ingest_seq", LongType()),
        StructField("late", BooleanType()),
        StructField("close", DoubleType()),
        StructField("ma5", DoubleType()),
        StructField("_ema12", DoubleType()),
        StructField("_macd_d", DoubleType()),
        StructField("_macd_signal", DoubleType()),
        StructField("_rsi", DoubleType()),
        StructField("rise_limit", IntegerType()),
        StructField("rise_limit_count", LongType()),
        StructField("state", StringType()),
    ]
)
ROW_KIND = "row"
STATE_KIND = "state"


def _advance_batch(rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
    """Candidates of one instrument in ``ingest_seq`` order, from its stored state.

    Emits one ``row`` per candidate and one ``state`` row with the new state.
    """
    names = ADVANCED.fieldNames()
    if rows.empty:
        return pd.DataFrame(columns=names)
    code = rows["ts_code"].iloc[0]
    current = SeriesState.load(state["state"].iloc[0] if len(state) else None)
    rows = rows.sort_values("ingest_seq", kind="stable")
    out = []
    for seq, day, close, up, down in zip(*(rows[c] for c in ("ingest_seq", "trade_date", "close", "rise_limit", "fall_limit")), strict=True):
        if current.last_date is None or day > current.last_date:
            ma5, *_, ema12, _ema24, _ema50, d, signal, rsi, rising, _ = current.accept(day, float(close), int(up), int(down))
            out.append((ROW_KIND, code, day, int(seq), False, float(close), ma5, ema12, d, signal, rsi, int(up), rising, None))
        else:
            out.append((ROW_KIND, code, day, int(seq), True) + (None,) * 9)
    out.append((STATE_KIND, code, current.last_date) + (None,) * 10 + (current.dump(),))
    frame = pd.DataFrame(out, columns=names)
    for name in ("rise_limit", "rise_limit_count", "ingest_seq"):
        frame[name] = frame[name].astype("Int64")
    return frame


def _finish(raw: DataFrame) -> DataFrame:
    """Round the recurrence outputs and keep the published columns."""
    signal = F.col("_macd_signal")
    diff = F.when(signal.isNotNull(), round_half_even("_macd_d", 2))
    dea = round_half_even(signal, 2)
    return raw.select(
        "ts_code",
        "trade_date",
        "ingest_seq",
        "late",
        "close",
        "ma5",
        round_half_even("_ema12", 2).alias("ema12"),
        round_half_even((diff - dea) * F.lit(2.0), 2).alias("macd"),
        round_half_even("_rsi", 2).alias("rsi1"),
        F.col("rise_limit").cast("int").alias("rise_limit"),
        F.col("rise_limit_count").cast("long").alias("rise_limit_count"),
    )


def previous_state(spark: SparkSession, state_root: str, batch_id: int) -> DataFrame:
    """The newest state of every instrument written by a batch before ``batch_id``."""
    empty = spark.createDataFrame([], STATE_TABLE)
    if not table_exists(spark, state_root):
        return empty
    versioned = StructType(STATE_TABLE.fields + [StructField("copy", StringType()), StructField(BATCH_COLUMN, LongType())])
    earlier = spark.read.schema(versioned).parquet(state_root).where(F.col(BATCH_COLUMN) < F.lit(batch_id))
    full = earlier.where("copy = 'full'").agg(F.max(BATCH_COLUMN)).first()[0] or 0
    newest = F.max_by(F.struct("last_date", "state"), BATCH_COLUMN).alias("newest")
    return earlier.where(F.col(BATCH_COLUMN) >= F.lit(full)).groupBy("ts_code").agg(newest).select("ts_code", "newest.*")


def store_state(changed: DataFrame, state: DataFrame, state_root: str, batch_id: int) -> None:
    """Store the changed states, or now and then all of them."""
    full = batch_id % FULL_COPY_EVERY == 0
    if full:
        changed = changed.unionByName(state.join(changed.select("ts_code"), "ts_code", "left_anti"))
    changed.write.mode("overwrite").parquet(f"{state_root}/copy={'full' if full else 'changed'}/{BATCH_COLUMN}={batch_id}")


def tag_batch(
    batch: DataFrame, state: DataFrame, instruments: DataFrame, band: float = DEFAULT_BAND, handled: DataFrame | None = None
) -> DataFrame:
    """The batch's new landings of listed codes, one per ``ingest_seq``, with
    ``_candidate`` false where the row is late whatever its order.

    ``handled`` holds the ``ingest_seq`` of every row of earlier batches; only
    those very landings are left out, so files may arrive in any order."""
    listed = valid_bars(batch).join(instruments.select("ts_code"), "ts_code", "left_semi")
    flagged = limit_flags(listed, band=band).select("ts_code", "trade_date", "ingest_seq", "close", "rise_limit", "fall_limit")
    marks = state.select("ts_code", F.col("last_date").alias("_last_date"))
    distinct = flagged.dropDuplicates(["ingest_seq"])
    if handled is not None:
        distinct = absent_rows(handled, distinct, "ingest_seq", prune_on="ingest_seq")
    fresh = distinct.join(marks, "ts_code", "left")
    firsts = fresh.groupBy("ts_code", "trade_date").agg(F.min("ingest_seq").alias("_first_seq"))
    candidate = (F.col("ingest_seq") == F.col("_first_seq")) & (
        F.col("_last_date").isNull() | (F.col("trade_date") > F.col("_last_date"))
    )
    return fresh.join(firsts, ["ts_code", "trade_date"]).withColumn("_candidate", candidate)


def advance_tagged(tagged: DataFrame, state: DataFrame, work_path: str) -> tuple[DataFrame, DataFrame]:
    """The enriched rows of a tagged batch and the states that it changed.

    The pandas pass is materialised once under ``work_path``, which both
    results read.
    """
    candidates = tagged.where(F.col("_candidate")).select("ts_code", "trade_date", "ingest_seq", "close", "rise_limit", "fall_limit")
    touched = state.join(candidates.select("ts_code").distinct(), "ts_code", "left_semi")
    advanced = candidates.groupBy("ts_code").cogroup(touched.groupBy("ts_code")).applyInPandas(_advance_batch, ADVANCED)
    advanced.write.mode("overwrite").parquet(work_path)
    advanced = tagged.sparkSession.read.schema(ADVANCED).parquet(work_path)

    surely_late = tagged.where(~F.col("_candidate")).select(
        "ts_code",
        "trade_date",
        "ingest_seq",
        F.lit(True).alias("late"),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ADVANCED.fields[5:13]],
    )
    rows = _finish(advanced.where(F.col("kind") == F.lit(ROW_KIND)).unionByName(surely_late, allowMissingColumns=True))

    changed = advanced.where(F.col("kind") == F.lit(STATE_KIND)).select("ts_code", F.col("trade_date").alias("last_date"), "state")
    return rows, changed


def process_batch(
    batch: DataFrame,
    batch_id: int,
    instruments: DataFrame,
    sink_path: str,
    state_root: str,
    work_root: str,
    band: float = DEFAULT_BAND,
) -> None:
    """Enrich one micro-batch and store its rows and the next state under its id.

    The tagged batch is cached because the pandas pass and the late rows
    both read it; a lost cache block is recomputed from the
    batch's files.
    """
    spark = batch.sparkSession
    state = previous_state(spark, state_root, batch_id)
    handled = None
    if table_exists(spark, sink_path):
        earlier = StructType([StructField("ingest_seq", LongType()), StructField(BATCH_COLUMN, LongType())])
        handled = spark.read.schema(earlier).parquet(sink_path).where(F.col(BATCH_COLUMN) < F.lit(batch_id))
    tagged = tag_batch(batch, state, instruments, band, handled).persist()
    try:
        rows, changed = advance_tagged(tagged, state, f"{work_root}/{BATCH_COLUMN}={batch_id}")
        rows.write.mode("overwrite").parquet(f"{sink_path}/{BATCH_COLUMN}={batch_id}")
        store_state(changed, state, state_root, batch_id)
    finally:
        tagged.unpersist()


def start_indicator_stream(
    spark: SparkSession,
    root: str,
    instruments: DataFrame,
    sink_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    band: float = DEFAULT_BAND,
):
    """Run the enrichment into a Parquet folder of per-batch outputs.

    The stream's checkpoint records the consumed files; the instrument state
    lives beside it in the same folder, versioned by batch id.
    """
    landed = landed_stream(spark, root, "daily_bars", schemas.LANDED_BARS, max_files_per_trigger)
    state_root = f"{checkpoint.rstrip('/')}/instrument_state"
    work_root = f"{checkpoint.rstrip('/')}/instrument_work"
    writer = landed.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, batch_id, instruments, sink_path, state_root, work_root, band)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_enriched(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every enriched row written so far."""
    return spark.read.parquet(sink_path).select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.STREAM_INDICATORS.fields]
    )
