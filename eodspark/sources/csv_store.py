"""Reader of a store that keeps one headed CSV file per instrument, newest bars first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from eodspark.operators.cleaning import first_landed, valid_bars
from eodspark.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES

FILE_COLUMNS = StructType([StructField(c, StringType()) for c in BAR_KEY] + [StructField(c, DoubleType()) for c in BAR_VALUES])
#: Quotes inside a field are doubled, blanks belong to the text, and a header with other columns is an error.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_store_bars(spark: SparkSession, folder: str) -> DataFrame:
    """The bars in a folder of ``CODE.csv`` files, one per instrument and session.

    Of the lines of a file with the same date the first wins. Large files are
    read in blocks by several tasks, so a line's place is that of its block in
    the file and then its own within the block. Lines that could not be stored
    (no valid date, close or previous close) are left out; empty fields are NULL.
    """
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    lines = spark.read.schema(FILE_COLUMNS).options(**CSV_OPTIONS, enforceSchema=False).csv(folder)
    return first_landed(valid_bars(lines.withColumn("ingest_seq", place))).select(*BAR_COLUMNS)
