"""Document fingerprints of closed syncmers over words.

A window of ``WINDOW`` words is an anchor if, of the ``INNER``-word sequences
in it, one with the least hash stands at an edge of the window. Whether a
window is an anchor depends on nothing outside it, so two texts that share a
passage share its anchors, wherever it stands. The fingerprint lists the hashes
of the distinct anchors in text order. Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, stored

WINDOW = 10
INNER = 2
#: Words, and pieces of 24 characters where a text has no blanks.
TOKEN = r"[^\s]{1,24}"


def with_anchors(documents: DataFrame, text: str = "text", out: str = "anchors") -> DataFrame:
    """Add the anchors of every whole text as an array of hashes.

    Texts are padded with blank words on both sides, so that each has an
    anchor, short, empty and null ones too; equal texts have equal anchors. A
    column already named ``out`` is replaced.
    """
    pad = F.array_repeat(F.lit(0).cast("long"), WINDOW - 1)
    words = F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0)), lambda w: F.xxhash64(w))
    hashed = documents.withColumn(out, F.concat(pad, words, pad)).withColumn(
        "__inner", F.zip_with(F.col(out), F.slice(out, INNER, F.size(out)), lambda a, b: F.xxhash64(a, b))
    )
    span = WINDOW - INNER + 1

    def closed(i: Column) -> Column:
        least = F.array_min(F.slice("__inner", i, span))
        return (F.get("__inner", i - 1) == least) | (F.get("__inner", i + (span - 2)) == least)

    starts = F.filter(F.sequence(F.lit(1), F.size(out) - WINDOW + 1), closed)
    anchors = F.array_distinct(F.transform(starts, lambda i: F.shiftright(F.xxhash64(F.slice(out, i, WINDOW)), 32).cast("int")))
    return hashed.withColumn(out, anchors).drop("__inner")


def fingerprint(anchors: str) -> Column:
    return F.array_join(F.col(anchors).cast("array<string>"), " ")


def likeness(left: str, right: str) -> Column:
    """The share of anchors that two texts have in common, from 0 to 1."""
    return F.size(F.array_intersect(left, right)) * 2.0 / (F.size(left) + F.size(right))


def _range_of(key: str, bounds: list) -> Column:
    """How many of the sorted bounds lie above the key, found in two steps."""
    if not bounds:
        return F.lit(0)
    bounds = sorted(bounds, reverse=True)
    step = int(len(bounds) ** 0.5) + 1
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    above = lambda values: F.size(F.filter(values, lambda b: b > F.col(key)))
    skipped = above(F.lit([b[-1] for b in blocks]))
    rest = F.get(F.array(*map(F.lit, blocks)), skipped)
    return skipped * step + F.coalesce(above(rest), F.lit(0)) * (skipped < len(blocks)).cast("int")


def with_next(
    documents: DataFrame, columns: list[str], key: str = "doc_id", prepare: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Add ``next_<column>``: the value in the row with the next lower key.

    ``prepare`` may add some of the columns; it then runs once for each row.

    The row with the lowest key gets the values of the highest. Rows are dealt
    into ranges of the key; a copy of each range's first row is placed behind
    the range before it, so that no window spans more than one range. Rows with
    equal keys follow each other in the order of their columns; rows without a
    key are left out.
    """
    documents = documents.where(F.col(key).isNotNull())
    ranges = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [(i + 1) / ranges for i in range(ranges - 1)]
    found = documents.agg(F.percentile_approx(key, quantiles, 20 * ranges)).first()[0]
    ranged = documents.withColumn("__range", _range_of(key, sorted(set(found or []))))
    heads = ranged.groupBy("__range").agg(F.max(key).alias(key))
    order = Window.orderBy("__range")
    before, last = F.lag("__range").over(order), F.max("__range").over(Window.partitionBy())
    behind = heads.select(key, F.coalesce(before, last).alias("__range"))
    kept = sorted(set(columns) & set(documents.columns))
    first = Window.partitionBy(key).orderBy(*kept)
    copies = documents.join(stored(behind, "range-heads"), key).withColumn("__nth", F.row_number().over(first)).where("__nth = 1").drop("__nth")
    rows = prepare(ranged.withColumn("__copy", F.lit(False)).unionByName(copies.withColumn("__copy", F.lit(True))))
    window = Window.partitionBy("__range").orderBy("__copy", F.desc(key), *kept)
    return rows.select("*", *[F.lead(c).over(window).alias(f"next_{c}") for c in columns]).where(~F.col("__copy")).drop("__copy", "__range")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a copy whose second half comes from the next one."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(documents, ["text", "anchors"], prepare=with_anchors).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    both = with_anchors(paired.withColumn("edited", edited), "edited", "edited_anchors")
    return both.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("anchors").alias("fingerprint"),
        fingerprint("edited_anchors").alias("edited_fingerprint"),
        likeness("anchors", "edited_anchors").alias("near_edited"),
        likeness("anchors", "next_anchors").alias("near_next"),
    )
