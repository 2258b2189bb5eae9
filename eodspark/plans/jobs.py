"""Jobs over the stored layers.

* :func:`full_build` builds every layer from the landed extracts.
* :func:`daily_update` catches every layer up with newly landed extracts.
* :func:`replay_range` and :func:`replay_day` push missed sessions through every
  layer to fill a gap.
* :func:`repair_flows` replaces scraped money flows by the vendor's.
* :func:`repair_sentiment` reloads flows and re-supplies one day's sentiment row.

Raw tables are insert-only: a stored bar, index bar or flow row is never
replaced by a later landing. A new bar is enriched from the stored state of its
instrument, without reading the history; only an instrument with a bar inserted
before its latest one is enriched again as a whole. Everything after that is
recomputed from the earliest inserted session on.

Every run may stop at any point and be repeated. Before it touches anything, the
earliest session to refresh is stored; it is cleared when all layers are done.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.operators import calendar as cal
from eodspark.operators import cleaning, flows, indicators, ingest, sentiment, universe
from eodspark.operators.appends import absent_rows
from eodspark.plans.warehouse import Warehouse
from eodspark.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES, FLOW_COLUMNS, REFRESH_FROM
from eodspark.sources.csv_store import csv_store_bars
from eodspark.sources.extracts import Extracts
from eodspark.sources.pages import extract_flow_pages

DEFAULT_END = dt.date(2025, 12, 31)
#: A session before all others: refreshing from it builds the derived tables anew.
BEGINNING = dt.date(1900, 1, 1)


def _scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def page_flows(pages: DataFrame) -> DataFrame:
    """Flow-table rows built from scraped pages."""
    return flows.northbound_flow(extract_flow_pages(pages)).withColumn("scraped", F.lit(True))


def vendor_flows(hsgt: DataFrame, end_date: dt.date) -> DataFrame:
    """Flow-table rows of the vendor's extracts."""
    return flows.backfill_flows(hsgt, end_date).withColumn("scraped", F.lit(False))


def ingest_raw(src: Extracts, wh: Warehouse, end_date: dt.date = DEFAULT_END) -> None:
    """Write the instrument and calendar snapshots and the raw bar and flow tables.

    The benchmark index table is written last, so its presence marks a
    complete ingest.
    """
    instruments = wh.write("instruments", universe.listed_instruments(src.stock_list))
    calendar = wh.write(
        "calendar", cal.calendar_snapshot(cal.exchange_calendar(src.trade_calendar), end_date)
    )
    wh.replace("quarantine", cleaning.quarantine_bars(src.daily_bars))
    wh.replace("stock_bars", ingest.backfill_stock_bars(src.daily_bars, instruments, end_date))
    vendor = vendor_flows(src.hsgt_flows, end_date)
    wh.replace("flows", vendor.unionByName(absent_rows(vendor, page_flows(src.flow_pages), "trade_date")))
    start = _scalar(cal.calendar_bounds(calendar).select("first_open"))
    wh.replace("index_bars", ingest.backfill_index_bars(src.index_daily, start, end_date))


def import_csv_store(wh: Warehouse, stocks: str, indices: str) -> DataFrame:
    """Move a store of one CSV file per instrument into the raw bar tables.

    ``stocks`` and ``indices`` are the folders of the files. Both tables are
    replaced, so an import that stopped can simply run again. Returns the stored
    rows with their ``kind``, 'stock' or 'index'.
    """
    stored = [
        wh.write(table, csv_store_bars(wh.spark, folder)).select(F.lit(kind).alias("kind"), *BAR_COLUMNS)
        for kind, table, folder in (("stock", "stock_bars", stocks), ("index", "index_bars", indices))
    ]
    return stored[0].unionByName(stored[1])


def _on_open_days(wh: Warehouse, rows: DataFrame) -> DataFrame:
    return rows.join(cal.open_days(wh.read("calendar")), "trade_date", "left_semi")


def _listed_bars(wh: Warehouse, since: dt.date | None = None) -> DataFrame:
    return universe.listed_universe(wh.read("stock_bars", since), wh.read("instruments"))


def enrich_all(wh: Warehouse) -> None:
    """Enrich every stored stock bar; store the result, its states and its cross-sections."""
    state = indicators.STATE_COLUMN
    enriched = wh.write_with("stock_indicators", indicators.stock_indicators(_listed_bars(wh), keep_state=True), state)
    wh.replace("series_states", enriched.where(F.col(state).isNotNull()))
    wh.replace("cross_sections", _on_open_days(wh, enriched.drop(state)))


def latest_states(wh: Warehouse) -> DataFrame:
    """The newest state of every series."""
    return wh.read("series_states").groupBy("ts_code").agg(F.max_by(F.struct("trade_date", indicators.STATE_COLUMN), "trade_date").alias("s")).select("ts_code", "s.*")


def enrich_new(wh: Warehouse, since: dt.date) -> None:
    """Enrich the stored bars dated from ``since`` on whose values have no indicators yet.

    A bar after all earlier ones of its series goes on from the stored state. A
    series with a bar inserted further back is computed as a whole, and its rows
    from that bar on are replaced. The states are stored first and the
    indicators last, so a run that stopped finds its bars still without them.
    """
    state = indicators.STATE_COLUMN
    with wh.scratch() as store:
        recent = _listed_bars(wh, since)
        values = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in BAR_VALUES))
        same = [*(F.col(f"bar.{k}") == F.col(f"done.{k}") for k in BAR_KEY), values("bar").eqNullSafe(values("done"))]
        fresh = store(recent.alias("bar").join(wh.read("stock_indicators", since).alias("done"), same, "left_anti"))
        firsts = fresh.groupBy("ts_code").agg(F.min("trade_date").alias("first"))
        known = latest_states(wh).withColumnRenamed("trade_date", "last")
        series = store(firsts.join(known, "ts_code", "left"))
        follows = series.where("last < first")
        broken = series.where("last is null or last >= first").select("ts_code", "first")

        enriched = indicators.next_indicators(fresh.join(follows.select("ts_code"), "ts_code", "left_semi"), follows.select("ts_code", state))
        if broken.take(1):
            whole = indicators.stock_indicators(_listed_bars(wh).join(broken, "ts_code", "left_semi"), keep_state=True)
            enriched = enriched.unionByName(whole.join(broken, "ts_code").where("trade_date >= first").drop("first"))
        enriched = store(enriched)
        states = enriched.where(F.col(state).isNotNull())
        if states.take(1):
            wh.append("series_states", states)
            wh.merge("cross_sections", _on_open_days(wh, enriched.drop(state)), BAR_KEY)
            wh.merge("stock_indicators", enriched.drop(state), BAR_KEY)


def compute_sentiment_basic(wh: Warehouse, since: dt.date | None = None) -> DataFrame:
    """Sentiment basic rows dated from ``since`` on, scored with the vendor's flows alone."""
    return sentiment.sentiment_basic(
        sentiment.market_breadth(wh.read("stock_indicators", since)),
        cal.open_days(wh.read("calendar")),
        sentiment.benchmark_row(wh.read("index_indicators")),
        wh.read("flows").where("not scraped"),
    )


def rescore(wh: Warehouse) -> DataFrame:
    return wh.write("sentiment_index", sentiment.sentiment_index(wh.read("sentiment_basic")))


def refresh_derived(wh: Warehouse) -> DataFrame:
    """Bring the derived tables up to date from the marked session on, then clear the mark.

    The index table holds a few tracked series and is computed as a whole.
    """
    since = pending_refresh(wh)
    if since is None:
        return wh.read("sentiment_index")
    wh.replace("index_indicators", indicators.index_indicators(wh.read("index_bars")))
    if since == BEGINNING:
        enrich_all(wh)
        wh.replace("sentiment_basic", compute_sentiment_basic(wh))
    else:
        enrich_new(wh, since)
        kept = wh.read("sentiment_basic").where(F.col("trade_date") < F.lit(since))
        wh.replace("sentiment_basic", kept.unionByName(compute_sentiment_basic(wh, since)))
    index = rescore(wh)
    _mark(wh, None)
    return index


def full_build(src: Extracts, wh: Warehouse, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """Build every layer; ingest is skipped when the raw benchmark table exists.

    Returns the sentiment index as ``trade_date, v, v_5``.
    """
    if not wh.exists("index_bars"):
        ingest_raw(src, wh, end_date)
    _mark(wh, BEGINNING)
    return refresh_derived(wh).select("trade_date", "v", "v_5")


def _benchmark_mark(wh: Warehouse) -> dt.date:
    bench = wh.read("index_bars").where(F.col("ts_code") == F.lit(sentiment.BENCHMARK))
    return _scalar(cal.high_water_mark(bench))


def pending_refresh(wh: Warehouse) -> dt.date | None:
    """The earliest session whose derived rows are behind the raw tables; None if all are done."""
    return _scalar(wh.read("refresh_from").agg(F.min("trade_date")))


def _mark(wh: Warehouse, since: dt.date | None) -> None:
    wh.replace("refresh_from", wh.spark.createDataFrame([(since,)], REFRESH_FROM))


def mark_refresh(wh: Warehouse, *days: dt.date | None) -> None:
    """Have the derived tables refreshed from the earliest of ``days``, or from an earlier pending one."""
    earliest = min((day for day in (pending_refresh(wh), *days) if day is not None), default=None)
    if earliest is not None:
        _mark(wh, earliest)


def refresh_snapshots(feed: Extracts, wh: Warehouse, end_date: dt.date) -> None:
    """Replace the instrument and calendar snapshots by the feed's, where it has them.

    If a stored series joins or leaves the listed ones, all days change; if the
    calendar opens or closes a day, those from it on do.
    """
    instruments = universe.listed_instruments(feed.stock_list)
    if instruments.take(1):
        old, new = (df.select("ts_code") for df in (wh.read("instruments"), instruments))
        moved = old.exceptAll(new).union(new.exceptAll(old))
        if moved.take(1) and wh.read("stock_bars").join(moved, "ts_code", "left_semi").take(1):
            mark_refresh(wh, BEGINNING)
        wh.replace("instruments", instruments)
    calendar = cal.calendar_snapshot(cal.exchange_calendar(feed.trade_calendar), end_date)
    if calendar.take(1):
        old, new = (cal.open_days(df) for df in (wh.read("calendar"), calendar))
        mark_refresh(wh, _scalar(old.exceptAll(new).union(new.exceptAll(old)).agg(F.min("trade_date"))))
        wh.replace("calendar", calendar)


def append_feed(feed: Extracts, wh: Warehouse, end_date: dt.date, page_dates: Column | None = None) -> DataFrame:
    """Insert the feed's absent raw keys, after marking the earliest session to refresh.

    Returns the inserted stock bars.

    Page-built flows are limited to ``page_dates`` if it is given.

    Stock rows are limited to listed instruments from their listing date, as
    in a full build. Codes new to the store bring their whole history, index
    rows are added only for indices that already have history, and flows come
    first from the vendor extract, then from pages for dates still absent.
    """
    with wh.scratch() as store:
        clean = cleaning.dedupe_bars(feed.daily_bars).select(*BAR_COLUMNS)
        batch = store(universe.bars_from_listing(clean, wh.read("instruments"), end_date))
        new_stock = absent_rows(wh.read("stock_bars"), batch, BAR_KEY, prune_on="trade_date")

        stored_index = wh.read("index_bars")
        index_batch = cleaning.dedupe_bars(ingest.tracked_index_rows(feed.index_daily)).select(*BAR_COLUMNS)
        index_batch = store(
            index_batch.where(F.col("trade_date") <= F.lit(end_date)).join(stored_index.select("ts_code").distinct(), "ts_code", "left_semi")
        )
        new_index = absent_rows(stored_index, index_batch, BAR_KEY, prune_on="trade_date")

        stored_flows = wh.read("flows")
        new_vendor = absent_rows(stored_flows, vendor_flows(feed.hsgt_flows, end_date), "trade_date")
        from_pages = page_flows(feed.flow_pages).where(F.col("trade_date") <= F.lit(end_date))
        if page_dates is not None:
            from_pages = from_pages.where(page_dates)
        new_pages = absent_rows(stored_flows.unionByName(new_vendor), from_pages, "trade_date")

        inserted = {"stock_bars": store(new_stock), "index_bars": store(new_index), "flows": store(new_vendor.unionByName(new_pages))}
        starts = {table: _scalar(rows.agg(F.min("trade_date"))) for table, rows in inserted.items()}
        mark_refresh(wh, *starts.values())
        added = {table: wh.append(table, rows) for table, rows in inserted.items() if starts[table] is not None}
        rejected = store(absent_rows(wh.read("quarantine"), cleaning.quarantine_bars(feed.daily_bars), "ingest_seq"))
        if rejected.take(1):
            wh.append("quarantine", rejected)
    return added.get("stock_bars", wh.read("stock_bars").limit(0))


def daily_update(
    feed: Extracts,
    wh: Warehouse,
    as_of: dt.datetime,
    cutoff: dt.time = cal.DEFAULT_CUTOFF,
) -> DataFrame:
    """Catch every layer up with a newly landed feed.

    The feed's instrument and calendar snapshots replace the stored ones first,
    so newly listed codes come in with all of their landed history. Pending
    days run from the stored benchmark's high-water mark to the clock; nothing
    dated after them is stored. A run that stopped may simply be repeated.
    Returns the sentiment index rows dated after that mark. A second run with
    the same feed inserts nothing and leaves every table unchanged.
    """
    mark = _benchmark_mark(wh)
    refresh_snapshots(feed, wh, as_of.date())
    pending = cal.pending_days(wh.read("calendar"), mark, as_of, cutoff)
    append_feed(feed, wh, _scalar(pending.agg(F.max("trade_date"))) or mark)
    return refresh_derived(wh).where(F.col("trade_date") > F.lit(mark)).select("trade_date", "v", "v_5")


def replay_range(src: Extracts, wh: Warehouse, first: dt.date, last: dt.date, end_date: dt.date = DEFAULT_END) -> DataFrame:
    """Insert the landed rows of the sessions from ``first`` to ``last`` where
    absent and bring every layer up to date, ignoring the high-water mark.

    Codes that have a bar in the range but none in the store bring their whole
    history up to ``end_date``; otherwise no date outside the range is touched.
    Returns the added stock bars with ``close``, ``ma5`` and ``rise_limit_count``
    as stored after the run, and whether their code is new.
    """
    inside = lambda df: df.where(F.col("trade_date").between(first.strftime("%Y%m%d"), last.strftime("%Y%m%d")))
    known = wh.read("stock_bars").select("ts_code").distinct()
    in_range = ingest.backfill_stock_bars(inside(src.daily_bars), wh.read("instruments"), last)
    with wh.scratch() as store:
        newcomers = store(in_range.select("ts_code").distinct().join(known, "ts_code", "left_anti"))
        chosen = src.daily_bars.join(newcomers.withColumn("_new", F.lit(True)), "ts_code", "left")
        bars = inside(chosen.where("_new is null")).unionByName(chosen.where("_new")).select(*src.daily_bars.columns)
        feed = replace(src, daily_bars=bars, index_daily=inside(src.index_daily), hsgt_flows=inside(src.hsgt_flows))
        added = append_feed(feed, wh, max(last, end_date), F.col("trade_date").between(F.lit(first), F.lit(last)))
    refresh_derived(wh)
    after = wh.read("stock_indicators").select(*BAR_KEY, "close", "ma5", "rise_limit_count")
    new = known.select("ts_code", F.lit(False).alias("_new"))
    return after.join(added.select(*BAR_KEY), BAR_KEY, "left_semi").join(new, "ts_code", "left").select("*", F.col("_new").isNull().alias("new_code")).drop("_new")


def replay_day(src: Extracts, wh: Warehouse, date: dt.date) -> DataFrame:
    """:func:`replay_range` for one session; returns the sentiment index from it on."""
    replay_range(src, wh, date, date, date)
    return wh.read("sentiment_index").where(F.col("trade_date") >= F.lit(date)).select("trade_date", "v", "v_5")


def repair_flows(hsgt: DataFrame, wh: Warehouse, end_date: dt.date) -> DataFrame:
    """Replace stored flow rows by the vendor's, for the dates that it has up to ``end_date``.

    A reloaded row replaces a stored one whole, with its NULLs; all other dates
    stay. The next run that refreshes the derived tables starts from the first
    row that changed. Returns the stored rows and whether each was reloaded.
    """
    stored, reloaded = wh.read("flows"), vendor_flows(hsgt, end_date)
    changed = reloaded.exceptAll(stored)
    mark_refresh(wh, _scalar(changed.agg(F.min("trade_date"))))
    wh.replace("flows", flows.replace_dates(stored, reloaded))
    dates = reloaded.select("trade_date", F.lit(True).alias("_reloaded"))
    return wh.read("flows").join(dates, "trade_date", "left").select(*FLOW_COLUMNS, F.coalesce("_reloaded", F.lit(False)).alias("reloaded"))


def repair_sentiment(src: Extracts, wh: Warehouse, date: dt.date, with_flows: bool = True) -> DataFrame:
    """Optionally reload flows up to ``date`` (replacing only reloaded dates),
    then recompute that day's sentiment row, replace it and rescore."""
    if with_flows:
        repair_flows(src.hsgt_flows, wh, date)
    row = compute_sentiment_basic(wh, date).where(F.col("trade_date") == F.lit(date))
    wh.replace("sentiment_basic", flows.replace_dates(wh.read("sentiment_basic"), row))
    return rescore(wh).select("trade_date", "v", "v_5")


def _corrected(stored: DataFrame, latest: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose latest landing has other values, and those landings."""
    values = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in stored.columns if c not in key))
    pairs = stored.alias("old").join(latest.alias("new"), [F.col(f"old.{k}") == F.col(f"new.{k}") for k in key])
    differ = pairs.where(~values("old").eqNullSafe(values("new")))
    return differ.select("old.*"), differ.select("new.*")


def apply_corrections(src: Extracts, wh: Warehouse) -> DataFrame:
    """Replace stored bars and vendor flows by their latest valid landings.

    Replaced rows go to the tables ``replaced_bars`` and ``replaced_flows``. Bars
    whose values changed count as not yet enriched, so the refresh takes up
    exactly their series. Returns the days whose scores changed, before and
    after; a run over a corrected store returns none.
    """
    before = wh.read("sentiment_index").select("trade_date", F.col("v").alias("v_old"), F.col("v_5").alias("v_5_old"))
    tables = {
        "stock_bars": (cleaning.latest_bars_landed(src.daily_bars), BAR_KEY, "replaced_bars"),
        "index_bars": (cleaning.latest_bars_landed(ingest.tracked_index_rows(src.index_daily)), BAR_KEY, "replaced_bars"),
        "flows": (flows.latest_flows(src.hsgt_flows).withColumn("scraped", F.lit(False)), ["trade_date"], "replaced_flows"),
    }
    with wh.scratch() as store:
        for table, (latest, key, history) in tables.items():
            stored = wh.read(table)
            old, new = map(store, _corrected(stored, latest, key))
            first = _scalar(new.agg(F.min("trade_date")))
            if first is None:
                continue
            mark_refresh(wh, first)
            wh.append(history, old.exceptAll(wh.read(history)))
            if table == "stock_bars":
                wh.merge(table, new, key)
            else:
                wh.replace(table, stored.join(new.select(*key), key, "left_anti").unionByName(new))
    after = refresh_derived(wh).select("trade_date", F.col("v").alias("v_new"), F.col("v_5").alias("v_5_new"))
    both = before.join(after, "trade_date", "full")
    changed = ~(F.col("v_old").eqNullSafe(F.col("v_new")) & F.col("v_5_old").eqNullSafe(F.col("v_5_new")))
    return both.where(changed).select("trade_date", "v_old", "v_new", "v_5_old", "v_5_new")
