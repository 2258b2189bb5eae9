"""Validation and de-duplication of landed bars.

Landed bars repeat: whole rows land twice (same ``ingest_seq``), sessions are
re-sent with corrections, whole histories are re-landed by later runs, and
some rows arrive late. The stored bar of a session is always its first valid
landing. De-duplication is an aggregation on ``(ts_code, trade_date)`` whose
partial step runs before the shuffle, so repeated copies of a hot
instrument collapse inside each map task instead of piling into one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions import nan_to_null, parse_yyyymmdd, positive_number
from eodspark.schemas import BAR_VALUES

REJECT_BAD_DATE = "bad_date"
REJECT_BAD_CLOSE = "bad_close"
REJECT_BAD_PRE_CLOSE = "bad_pre_close"


def with_rejection(landed: DataFrame) -> DataFrame:
    """Add ``reason``: why a landed bar cannot be stored, NULL for a valid row.

    The first failing rule wins: an unparsable ``yyyyMMdd`` date, then a
    missing, NaN or non-positive ``close``, then the same for ``pre_close``.
    """
    reason = (
        F.when(parse_yyyymmdd("trade_date").isNull(), F.lit(REJECT_BAD_DATE))
        .when(~positive_number(F.col("close")), F.lit(REJECT_BAD_CLOSE))
        .when(~positive_number(F.col("pre_close")), F.lit(REJECT_BAD_PRE_CLOSE))
    )
    return landed.withColumn("reason", reason)


def quarantine_bars(landed: DataFrame) -> DataFrame:
    """Rejected rows, one per distinct ``ingest_seq``, with the raw date string."""
    rejected = with_rejection(landed).where(F.col("reason").isNotNull())
    return (
        rejected.groupBy("ingest_seq")
        .agg(
            F.first("ts_code").alias("ts_code"),
            F.first("trade_date").alias("trade_date"),
            F.first("reason").alias("reason"),
        )
        .select("ts_code", "trade_date", "ingest_seq", "reason")
    )


def valid_bars(landed: DataFrame) -> DataFrame:
    """Rows that can be stored, with ``trade_date`` as DATE and NaN as NULL.

    Keeps ``ingest_seq`` and, when present, ``landed_at``.
    """
    extra = [c for c in ("ingest_seq", "landed_at") if c in landed.columns]
    ok = with_rejection(landed).where(F.col("reason").isNull())
    return ok.select(
        "ts_code",
        parse_yyyymmdd("trade_date").alias("trade_date"),
        *[nan_to_null(c).alias(c) for c in BAR_VALUES],
        *extra,
    )


def first_landed(rows: DataFrame, key=("ts_code", "trade_date"), order: str = "ingest_seq") -> DataFrame:
    """Per key, the row with the least ``order`` value.

    One ``min_by`` per column: rows equal in ``order`` are copies, so every
    column comes from the same landing. Each aggregate buffer is fixed-width,
    so Spark plans a code-generated hash aggregate whose partial step runs
    before the shuffle; only one candidate per key and map task crosses it.
    """
    key = list(key)
    payload = [c for c in rows.columns if c not in key and c != order]
    picks = [F.min_by(F.col(c), F.col(order)).alias(c) for c in payload]
    return rows.groupBy(*key).agg(*picks, F.min(order).alias(order)).select(*key, *payload, order)


def dedupe_bars(landed: DataFrame) -> DataFrame:
    """Clean bars: per ``(ts_code, trade_date)`` the valid row landed first."""
    clean = first_landed(valid_bars(landed).drop("landed_at"))
    return clean.select("ts_code", "trade_date", *BAR_VALUES, "ingest_seq")


def latest_bars_landed(landed: DataFrame) -> DataFrame:
    """Per ``(ts_code, trade_date)`` the valid row landed last, as the vendor has corrected it."""
    newest_first = valid_bars(landed).drop("landed_at").withColumn("ingest_seq", -F.col("ingest_seq"))
    return first_landed(newest_first).select("ts_code", "trade_date", *BAR_VALUES)


def late_bar_report(landed: DataFrame) -> DataFrame:
    """Valid rows that landed after a later session of the same instrument.

    A row is late when some valid row of the same code with a later
    ``trade_date`` has a smaller ``ingest_seq``. Rows are first reduced to the
    least ``ingest_seq`` per session, so the window over each instrument holds
    one row per session however often a history was re-landed; the rows are
    then matched back to their session with an equi-join.
    """
    valid = valid_bars(landed)
    per_session = valid.groupBy("ts_code", "trade_date").agg(F.min("ingest_seq").alias("_first_seq"))
    later = Window.partitionBy("ts_code").orderBy(F.col("trade_date").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bounds = per_session.select(
        "ts_code", "trade_date", F.min("_first_seq").over(later).alias("_later_min_seq")
    ).where(F.col("_later_min_seq").isNotNull())
    rows = valid.groupBy("ingest_seq").agg(
        F.first("ts_code").alias("ts_code"),
        F.first("trade_date").alias("trade_date"),
        F.first("landed_at").alias("landed_at"),
    )
    return (
        rows.join(bounds, ["ts_code", "trade_date"])
        .where(F.col("ingest_seq") > F.col("_later_min_seq"))
        .select(
            "ts_code",
            "trade_date",
            "ingest_seq",
            "landed_at",
            F.datediff(F.to_date("landed_at"), F.col("trade_date")).alias("days_late"),
        )
    )


def bar_conflicts(landed: DataFrame) -> DataFrame:
    """Sessions landed with at least two different versions of their values.

    A version is the tuple of the nine value columns (NaN as NULL, NULLs
    equal). Versions are collapsed first, so the second aggregation sees one
    row per version rather than every repeated copy.
    """
    valid = valid_bars(landed)
    version = F.struct(*[F.col(c) for c in BAR_VALUES]).alias("_version")
    versions = valid.groupBy("ts_code", "trade_date", version).agg(
        F.min("ingest_seq").alias("_min_seq"),
        F.max("ingest_seq").alias("_max_seq"),
    )
    return (
        versions.groupBy("ts_code", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min_by(F.col("_version")["close"], F.col("_min_seq")).alias("kept_close"),
            F.max_by(F.col("_version")["close"], F.col("_max_seq")).alias("latest_close"),
        )
        .where(F.col("n_versions") >= 2)
    )


# Reference SQL (DuckDB dialect) over the landed extracts, used to test the
# operators above. Fragments are composed into whole queries.

LANDED_DATE_SQL = "CASE WHEN regexp_full_match(trade_date, '[0-9]{8}') THEN try_strptime(trade_date, '%Y%m%d')::DATE END"

REJECTION_SQL = f"""CASE
    WHEN {LANDED_DATE_SQL} IS NULL THEN 'bad_date'
    WHEN close IS NULL OR isnan(close) OR close <= 0 THEN 'bad_close'
    WHEN pre_close IS NULL OR isnan(pre_close) OR pre_close <= 0 THEN 'bad_pre_close'
  END"""

_NAN_AS_NULL = ",\n    ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in BAR_VALUES)


def clean_bars_ctes(table: str, prefix: str = "") -> str:
    """CTEs ``<prefix>valid`` and ``<prefix>clean`` over a landed bar table."""
    return f"""{prefix}valid AS (
  SELECT ts_code, {LANDED_DATE_SQL} AS trade_date,
    {_NAN_AS_NULL},
    ingest_seq, landed_at
  FROM {table}
  WHERE ({REJECTION_SQL}) IS NULL
),
{prefix}clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY ingest_seq) AS rn
    FROM {prefix}valid
  ) WHERE rn = 1
)"""


CLEAN_BARS_CTES = clean_bars_ctes("daily_bars")

QUARANTINE_BARS_SQL = f"""
SELECT ts_code, trade_date, ingest_seq, reason FROM (
  SELECT ts_code, trade_date, ingest_seq, {REJECTION_SQL} AS reason,
         row_number() OVER (PARTITION BY ingest_seq) AS rn
  FROM daily_bars
) WHERE reason IS NOT NULL AND rn = 1
"""

DEDUPE_BARS_SQL = f"""
WITH {CLEAN_BARS_CTES}
SELECT ts_code, trade_date, {", ".join(BAR_VALUES)}, ingest_seq FROM clean
"""

SCAN_BARS_SQL = f"""
WITH {CLEAN_BARS_CTES}
SELECT ts_code, trade_date, {", ".join(BAR_VALUES)} FROM clean
"""

LATE_BAR_REPORT_SQL = f"""
WITH {CLEAN_BARS_CTES},
rows AS (SELECT DISTINCT ts_code, trade_date, ingest_seq, landed_at FROM valid)
SELECT r.ts_code, r.trade_date, r.ingest_seq, r.landed_at,
       date_diff('day', r.trade_date, r.landed_at::DATE)::INTEGER AS days_late
FROM rows r
WHERE EXISTS (
  SELECT 1 FROM valid o
  WHERE o.ts_code = r.ts_code AND o.trade_date > r.trade_date AND o.ingest_seq < r.ingest_seq
)
"""

BAR_CONFLICTS_SQL = f"""
WITH {CLEAN_BARS_CTES},
versions AS (
  SELECT ts_code, trade_date, {", ".join(BAR_VALUES)},
         min(ingest_seq) AS min_seq, max(ingest_seq) AS max_seq
  FROM valid
  GROUP BY ALL
)
SELECT ts_code, trade_date, count(*) AS n_versions,
       arg_min(close, min_seq) AS kept_close, arg_max(close, max_seq) AS latest_close
FROM versions
GROUP BY ts_code, trade_date
HAVING count(*) >= 2
"""
