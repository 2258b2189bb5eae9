"""Writers of stored tables and reports, and their typed readers.

Tables are Parquet folders. Cross-sections are partitioned by month and
sorted by day, series by instrument, so a day or an instrument can be read
alone. A rewrite of cross-sections replaces only the days present in the new
data, a rewrite by instrument the whole copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from eodspark.functions import format_yyyymmdd


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


MONTH_COLUMN = "trade_month"


def month_of(day: str) -> Column:
    return F.date_format(F.col(day), "yyyy-MM")


def by_month(rows: DataFrame) -> DataFrame:
    """Rows with their month, dealt so that each month's files have a useful size.

    Spark sizes the tasks once it knows how much each month holds. Unlike a range
    partitioning this needs no sample, so what computes the rows runs once.
    """
    dealt = rows.withColumn(MONTH_COLUMN, month_of("trade_date")).hint("rebalance", F.col(MONTH_COLUMN))
    return dealt.sortWithinPartitions(MONTH_COLUMN, "trade_date", "ts_code")


def write_by_date(enriched: DataFrame, path: str) -> None:
    """Store per-day cross-sections, replacing exactly the days present in ``enriched``.

    Days are grouped into month partitions (``trade_month=yyyy-MM``) and
    sorted by day inside each file, so one day is read alone through partition
    pruning plus Parquet row-group statistics, and files stay a useful size
    instead of one small file per day. When some days of a month are rewritten,
    the month's other stored days are carried over unchanged; the merged months
    are staged in a new folder before they replace the stored ones, because the
    job reads the table it overwrites.
    """
    spark = enriched.sparkSession
    rows = enriched
    if table_exists(spark, path):
        stored = spark.read.parquet(path)
        days = rows.select("trade_date").distinct()
        months = rows.select(month_of("trade_date").alias(MONTH_COLUMN)).distinct()
        carried = stored.join(months, MONTH_COLUMN, "left_semi").join(days, "trade_date", "left_anti").select(*rows.columns)
        staging = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex[:12]}"
        rows.unionByName(carried).write.mode("overwrite").parquet(staging)
        rows = spark.read.schema(rows.schema).parquet(staging)
    by_month(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(path)


def read_cross_section(spark: SparkSession, path: str, day, schema: StructType | None = None) -> DataFrame:
    """One stored day: the month partition is pruned, then the day is filtered."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    table = reader.parquet(path)
    return table.where(
        (F.col(MONTH_COLUMN) == F.lit(day.strftime("%Y-%m"))) & (F.col("trade_date") == F.lit(day))
    ).drop(MONTH_COLUMN)


def write_by_instrument(enriched: DataFrame, path: str) -> None:
    """One series per instrument under ``ts_code=<code>``, newest session first.

    The whole earlier copy is replaced, so instruments that are gone do not stay.
    """
    series = enriched.repartition("ts_code").sortWithinPartitions("ts_code", F.col("trade_date").desc())
    series.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("ts_code").parquet(path)


def export_csv_report(df: DataFrame, path: str, columns, order: str = "trade_date") -> None:
    """A headed UTF-8 CSV with a fixed column order, ``yyyyMMdd`` dates and newest rows first.

    Reports are one row per trading day, so they are written as one file.
    """
    ordered = [format_yyyymmdd(c).alias(c) if c == order else F.col(c) for c in columns]
    (
        df.select(*ordered)
        .coalesce(1)
        .sortWithinPartitions(F.col(order).desc())
        .write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, columns) -> DataFrame:
    """A report read back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).option("header", True).csv(path)


def write_code_report(codes: DataFrame, path: str) -> None:
    """A one-column headed CSV of codes."""
    codes.select("ts_code").repartition(1).sortWithinPartitions("ts_code").write.mode("overwrite").option(
        "header", True
    ).csv(path)


# Reference SQL (DuckDB dialect): the rows the two layouts must hold after a
# write, stated over the enriched stock table.


def _write_by_date_sql() -> str:
    from eodspark.operators.calendar import SSE_CALENDAR_CTE
    from eodspark.operators.indicators import STOCK_ENRICHED_CTES

    return f"""WITH RECURSIVE {STOCK_ENRICHED_CTES}, {SSE_CALENDAR_CTE}
SELECT trade_date, ts_code, close, rise_limit_count, ema24_up, ma120_up FROM s_enriched
WHERE trade_date IN (SELECT cal_date FROM sse WHERE is_open > 0 AND cal_date > DATE '2005-01-01')"""


def _write_by_instrument_sql() -> str:
    from eodspark.operators.indicators import STOCK_ENRICHED_CTES

    return f"WITH RECURSIVE {STOCK_ENRICHED_CTES}\nSELECT ts_code, trade_date, close, ma5, rise_limit_count FROM s_enriched"


WRITE_BY_DATE_SQL = _write_by_date_sql()
WRITE_BY_INSTRUMENT_SQL = _write_by_instrument_sql()
