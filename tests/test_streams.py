"""Streams: results do not depend on how input is split into micro-batches,
and a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from eodspark import catalog, schemas
from eodspark.operators import cleaning, indicators, universe
from eodspark.schemas import BAR_COLUMNS
from eodspark.sources.landed import Landed
from eodspark.streaming import indicators as stream_ind
from eodspark.streaming import ingest as stream_ing
from tests.builders import landed_bars
from tests.compare import frames_match

SPLITS = (3000, 6000, 9000)


def _land_in_parts(spark, folder, parts):
    """Write the landed bars as several files in ``ingest_seq`` order, one per part."""
    landing = tempfile.mkdtemp(prefix="run-landing-")
    bars = Landed(spark, folder).daily_bars()
    bounds = [-1, *SPLITS, 1 << 62]
    for i in range(len(bounds) - 1):
        if i >= parts:
            break
        part = bars.where((F.col("ingest_seq") > bounds[i]) & (F.col("ingest_seq") <= bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(landing, "daily_bars.parquet", f"part={i}"))
    return landing


def _add_parts(spark, folder, landing, start):
    bars = Landed(spark, folder).daily_bars()
    bounds = [-1, *SPLITS, 1 << 62]
    for i in range(start, len(bounds) - 1):
        part = bars.where((F.col("ingest_seq") > bounds[i]) & (F.col("ingest_seq") <= bounds[i + 1]))
        part.coalesce(1).write.parquet(os.path.join(landing, "daily_bars.parquet", f"part={i}"))


def test_stream_ingest_equals_dedupe_across_restart(spark, odd):
    landing = _land_in_parts(spark, odd, 2)
    base = tempfile.mkdtemp(prefix="run-stream-")
    args = (f"{base}/bars", f"{base}/quarantine", f"{base}/checkpoint")
    stream_ing.start_bar_ingest(spark, landing, *args, max_files_per_trigger=1).awaitTermination()
    _add_parts(spark, odd, landing, 2)
    stream_ing.start_bar_ingest(spark, landing, *args, max_files_per_trigger=1).awaitTermination()
    got = stream_ing.stored_bars(spark, f"{base}/bars").toPandas()
    expected = catalog.dedupe_bars(spark, odd).toPandas()
    assert frames_match(got, expected) == []
    quarantined = spark.read.schema(schemas.QUARANTINE).parquet(f"{base}/quarantine").toPandas()
    assert frames_match(quarantined, catalog.quarantine_bars(spark, odd).toPandas()) == []


def _stream(spark, folder, landing, base, max_files):
    instruments = universe.listed_instruments(Landed(spark, folder).stock_list())
    stream_ind.start_indicator_stream(
        spark, landing, instruments, f"{base}/out", f"{base}/checkpoint", max_files_per_trigger=max_files
    ).awaitTermination()
    return stream_ind.read_enriched(spark, f"{base}/out")


def test_stream_indicators_survive_restart_and_match_batch(spark, odd):
    landing = _land_in_parts(spark, odd, 2)
    base = tempfile.mkdtemp(prefix="run-stream-")
    _stream(spark, odd, landing, base, 1)
    _add_parts(spark, odd, landing, 2)
    restarted = _stream(spark, odd, landing, base, 1).toPandas()

    single = catalog.stream_indicators(spark, odd).toPandas()
    assert frames_match(restarted, single) == []
    assert restarted["ingest_seq"].is_unique

    accepted = spark.createDataFrame(restarted).where(~F.col("late"))
    landed = Landed(spark, odd).daily_bars()
    rows = (
        cleaning.valid_bars(landed)
        .dropDuplicates(["ingest_seq"])
        .join(accepted.select("ingest_seq"), "ingest_seq", "left_semi")
    )
    batch = indicators.stock_indicators(rows.select(*BAR_COLUMNS)).select(
        "ts_code", "trade_date", "close", "ma5", "ema12", "macd", "rsi1", "rise_limit", "rise_limit_count"
    )
    streamed = accepted.select(*batch.columns)
    assert frames_match(streamed.toPandas(), batch.toPandas()) == []


def _landing(code, day, close, seq):
    when = dt.datetime(2024, 1, 1) + dt.timedelta(days=seq)
    return {
        "ts_code": code, "trade_date": (dt.date(2024, 1, 1) + dt.timedelta(days=day)).strftime("%Y%m%d"),
        "open": close, "high": close, "low": close, "close": close, "pre_close": 10.0,
        "change": close - 10.0, "pct_chg": (close - 10.0) * 10, "vol": 1.0, "amount": 1.0,
        "ingest_seq": seq, "landed_at": when,
    }


def test_relanded_history_is_late_without_reaching_the_state_step(spark):
    code = "000009.SZ"
    instruments = spark.createDataFrame([(code,)], "ts_code string")
    first = [_landing(code, d, 11.0 if d < 3 else 10.5, d + 1) for d in range(5)]
    relanded = [_landing(code, d, 11.0 if d < 3 else 10.5, d + 6) for d in range(5)]
    # A correction of session 2 and a whole row landed twice.
    tail = [_landing(code, 5, 11.0, 11), _landing(code, 2, 10.0, 12), _landing(code, 5, 11.0, 11)]
    state = spark.createDataFrame([], stream_ind.STATE_TABLE)
    work = tempfile.mkdtemp(prefix="run-work-")

    tagged = stream_ind.tag_batch(landed_bars(spark, first + relanded + tail), state, instruments)
    assert tagged.where(F.col("_candidate")).count() == 6
    rows, changed = stream_ind.advance_tagged(tagged, state, f"{work}/1")
    got = {r["ingest_seq"]: (r["late"], r["close"], r["rise_limit_count"]) for r in rows.collect()}
    assert len(got) == 12 and rows.count() == 12
    assert [got[s][0] for s in range(1, 13)] == [False] * 5 + [True] * 5 + [False, True]
    assert [got[s][2] for s in (1, 2, 3, 4, 5, 11)] == [1, 2, 3, 0, 0, 1]
    assert got[12] == (True, None, None)
    state = spark.createDataFrame(changed.collect(), stream_ind.STATE_TABLE)
    assert [r["last_date"] for r in state.collect()] == [dt.date(2024, 1, 6)]

    handled = spark.range(1, 13).toDF("ingest_seq")
    again = [_landing(code, d, 11.0, d + 13) for d in range(6)] + [_landing(code, 6, 11.0, 19), _landing(code, 0, 11.0, 3)]
    rows, _ = stream_ind.advance_tagged(
        stream_ind.tag_batch(landed_bars(spark, again), state, instruments, handled=handled), state, f"{work}/2"
    )
    got = {r["ingest_seq"]: (r["late"], r["ma5"], r["rise_limit_count"]) for r in rows.collect()}
    assert sorted(got) == list(range(13, 20))
    assert all(got[s][0] for s in range(13, 19))
    assert got[19] == (False, 10.8, 2)


def test_a_batch_stores_only_the_states_it_changed(spark, monkeypatch):
    monkeypatch.setattr(stream_ind, "FULL_COPY_EVERY", 3)
    root = tempfile.mkdtemp(prefix="run-states-") + "/states"
    rows = lambda *codes, text: spark.createDataFrame([(c, dt.date(2024, 1, 1), text) for c in codes], stream_ind.STATE_TABLE)
    expected = {}
    for batch, codes in enumerate((("a", "b", "c"), ("b",), ("c",), ("a",), ("b",))):
        stream_ind.store_state(rows(*codes, text=str(batch)), stream_ind.previous_state(spark, root, batch), root, batch)
        expected |= dict.fromkeys(codes, str(batch))
        assert {r.ts_code: r.state for r in stream_ind.previous_state(spark, root, batch + 1).collect()} == expected
    written = {r.batch: r["count"] for r in spark.read.parquet(root).groupBy("batch").count().collect()}
    assert written == {0: 3, 1: 1, 2: 1, 3: 3, 4: 1}
    # A batch that is repeated after a failure still starts from the states before it.
    assert {r.ts_code: r.state for r in stream_ind.previous_state(spark, root, 2).collect()} == {"a": "0", "b": "1", "c": "0"}
