"""Mixing sources to target weights by hash-threshold histograms.

Each source gets a budget of words. Whole copies of a source are taken while
its budget allows; the rest of the budget is filled by the documents whose
hash lies under a threshold. The threshold is found from a histogram of words
by source and hash bucket: only the bucket in which the budget ends is split
further, level by level. The mix is then a filter; nothing is sorted, and a
larger budget takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, stored

HASH_BITS = 60
#: Bits of the hash that each level of the histogram resolves.
LEVEL_BITS = 10
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """A target for every row of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words. None gets more than ``most`` times its own size;
    what it would have above that goes to the others by weight. This solves the
    final level directly: ordered by size per weight the capped sources come
    first, and what each number of them leaves to a unit of weight is highest
    when exactly those are capped. The table has one row a source.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    cycle = F.array(*map(F.lit, weights))
    capped = ranked.select(
        "source",
        "source_size",
        F.get(cycle, F.col("rank") % len(weights)).alias("weight"),
        (F.col("source_size") * most).alias("cap"),
    )
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, everything = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    final = F.max("level").over(everything)
    return capped.withColumn("level", level).select("source", "source_size", F.least("cap", final * F.col("weight")).alias("target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole copies to take and the hash below which one more is taken."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edge = stored(
        targets.withColumn("copies", copies.cast("long")).select(
            "*", (F.col("target") - F.col("copies") * F.col("source_size")).alias("room"), F.lit(0).cast("long").alias("bucket"), F.lit(False).alias("single")
        ),
        "mix-edge",
    )
    kept = ["source", "source_size", "target", "copies"]
    for bits in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        below = F.shiftright("hash", HASH_BITS - bits)
        inside = sized.join(edge, sized.source.eqNullSafe(edge.source) & (F.shiftright("hash", HASH_BITS - bits + LEVEL_BITS) == F.col("bucket")))
        words = inside.groupBy(edge.source, *kept[1:], "room", below.alias("bucket")).agg(
            F.sum("size").alias("words"), (F.min("hash") == F.max("hash")).alias("single")
        )
        over = Window.partitionBy("source").orderBy("bucket")
        summed = words.withColumn("room", F.col("room") - F.sum("words").over(over) + F.col("words"))
        ends = summed.where("room >= 0").groupBy("source", *kept[1:]).agg(F.max_by(F.struct("room", "bucket", "single", "words"), "bucket").alias("end"))
        edge = stored(ends.select(*kept, "end.*"), "mix-edge")
        if not edge.where("not single").take(1):
            break
    takes_edge = (F.col("room") * 2 >= F.col("words")).cast("long")
    return edge.select(*kept, (F.shiftleft(F.col("bucket") + takes_edge, HASH_BITS - bits)).alias("threshold"))


def _hash(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - HASH_BITS)


def _copies(hashed: str) -> Column:
    """How often a row is taken, from its source's limits and its own hash."""
    return F.col("copies") + (F.col(hashed) < F.col("threshold")).cast("long")


def _sized_and_limits(documents: DataFrame, key: str, source: str, text: str, **rule) -> tuple[DataFrame, DataFrame]:
    """Key, source, size and hash of every document, and one row of limits a source."""
    sized = stored(documents.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"), _hash(key).alias("hash")), "mix-sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, _thresholds(sized, source_targets(sizes, **rule))


def with_takes(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **rule) -> DataFrame:
    """How many times the mix takes each document.

    Returns ``key``, ``size`` (words), ``source``, ``source_size``, ``target``
    and ``copies``. ``rule`` goes to :func:`source_targets`. Rows with the same
    key share their fate, so keys should be unique; a null text has no words, a
    null source is a source of its own, and an empty table gives an empty one.
    Every run takes the same documents.
    """
    sized, limits = _sized_and_limits(documents, key, source, text, **rule)
    return sized.join(limits, sized.source.eqNullSafe(limits.source)).select(
        F.col("key").alias(key), "size", sized.source, "source_size", "target", _copies("hash").alias("copies")
    )


def mixed(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **rule) -> DataFrame:
    """The mix itself: every document as often as :func:`with_takes` says, with its own columns.

    This is a filter. Documents meet only the limits of their source, one row
    each, so no text is shuffled.
    """
    _, limits = _sized_and_limits(documents, key, source, text, **rule)
    limits = limits.select(F.col("source").alias("__source"), "copies", "threshold")
    rows = documents.select(F.struct("*").alias("__row"), F.col(source).alias("__of"), _hash(key).alias("__hash"))
    taken = rows.join(limits, F.col("__of").eqNullSafe(F.col("__source"))).withColumn("__times", _copies("__hash").cast("int"))
    return taken.where("__times > 0").select("__row", F.explode(F.sequence(F.lit(1), "__times"))).select("__row.*")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the standard mix takes from every document."""
    return with_takes(corpus_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
