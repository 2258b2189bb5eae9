"""How quality filters overlap, and what each order of them costs.

Every filter judges every document on its own. Copies of an earlier document
are found by a left semi-join of the table with itself. The failures are then
united by document and counted by combination of filters; there are at most 32
combinations, so the effect of all 120 orders follows from the counts alone.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, stored

WORD_GAPS = r"[\x20\x09-\x0D]+"
#: The filters by letter, each with its bit. E is the one that needs the whole table.
BITS = {letter: 1 << i for i, letter in enumerate("ABCDE")}
COPY = "E"
#: Copies of one text that are compared in one task.
COPIES_A_TASK = 10_000


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails on its own.

    A: under 200 words. B: fewer than half of the words are distinct. C: more
    than 3% of the characters are in A-Z. D: a character out of ``#$%&*|``.
    """
    words = F.filter(F.split(text, WORD_GAPS), lambda w: w != "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    tests = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": F.rlike(text, F.lit("[#$%&*|]")),
    }
    return sum((F.when(test, BITS[letter]).otherwise(0) for letter, test in tests.items()), F.lit(0))


def later_copies(documents: DataFrame, hashes: DataFrame) -> DataFrame:
    """The rows (``doc_id``, ``text`` and others) whose exact text also has a smaller ``doc_id``.

    ``hashes`` has ``doc_id`` and the ``hash`` of each text. Only texts whose
    hash repeats are moved. The copies of one text are dealt to as many tasks as
    their number needs, and each task compares them with the first one alone.
    """
    repeated = stored(
        hashes.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash", F.ceil(F.col("n") / COPIES_A_TASK).cast("int").alias("parts")),
        "repeated-hashes",
    )
    rows = documents.join(repeated, "hash").withColumn("part_of_copies", F.pmod(F.xxhash64("doc_id"), "parts"))
    firsts = rows.groupBy("hash", "text", "parts").agg(F.min("doc_id").alias("first_id"))
    firsts = firsts.select("hash", "text", "first_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part_of_copies"))
    a, b = rows.alias("a"), firsts.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("hash", "part_of_copies", "text")]
    return a.join(b, [*same, F.col("b.first_id") < F.col("a.doc_id")], "left_semi")


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by ``part`` (their language) and combination of failed filters.

    Returns ``part``, ``bits``, ``documents``, ``good`` and ``toxic`` (those of
    ``labels`` with quality or toxic 1). Each part has a row for ``bits`` 0,
    also where no document is clean.

    A null text counts as empty and a null language as the part ``''``. A
    document without an id is never a copy and has no label. Repeated rows count
    as often as they occur, and neither makes the other a copy. Of several
    labels of one document the highest counts. An empty table has no parts.
    """
    texts = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("hash", F.xxhash64("text"))
    own = stored(texts.select("doc_id", "part", "hash", text_failures(F.col("text")).alias("bits")), "text-failures")
    copies = later_copies(texts, own).select("doc_id", "part", "hash", F.lit(BITS[COPY]).alias("bits"))

    failures = own.where("bits > 0").unionByName(copies).groupBy("doc_id", "part", "hash").agg(
        F.bit_or("bits").alias("bits"),
        F.greatest(F.count_if(F.col("bits") < BITS[COPY]), F.count_if(F.col("bits") == BITS[COPY])).alias("n"),
    )
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counted = failures.join(known, "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("n").alias("documents"),
        F.sum(F.when(F.col("quality") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    )
    counted = stored(counted, "failure-counts")
    zero = F.lit(0).cast("long")
    totals = own.groupBy("part").agg(F.count("*").alias("n")).unionByName(counted.select("part", (-F.col("documents")).alias("n")))
    clean = totals.groupBy("part").agg(F.sum("n").alias("documents")).select("part", F.lit(0).alias("bits"), "documents", zero.alias("good"), zero.alias("toxic"))
    return counted.unionByName(clean)


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of all orders, from :func:`failure_counts`."""
    steps = [
        {"filter_order": "".join(order), "step": at + 1, "own": BITS[letter], "earlier": sum(BITS[x] for x in order[:at])}
        for order in permutations(BITS)
        for at, letter in enumerate(order)
    ]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, own int, earlier int>>")
    rows = counts.select("*", F.explode(table).alias("at")).select("part", "bits", "documents", "good", "toxic", "at.*")
    fails = F.col("bits").bitwiseAND(F.col("own")) > 0
    gone = F.col("bits").bitwiseAND(F.col("earlier")) > 0
    total = lambda when, value, name: F.sum(F.when(when, value).otherwise(0)).cast("long").alias(name)
    # Each of a document's k failed filters comes first in 120/k of the orders.
    share = F.col("documents") * (len(steps) // len(BITS)) / F.greatest(F.bit_count("bits"), F.lit(1))
    return rows.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, F.col("documents"), "kept"),
        total(fails & ~gone, F.col("documents"), "removed"),
        total(fails & gone, F.col("documents"), "redundant"),
        total(F.col("bits") == F.col("own"), F.col("documents"), "unique_fails"),
        total(fails & ~gone, F.col("good"), "good_lost"),
        total(fails & ~gone, F.col("toxic"), "toxic_lost"),
        total(fails, share, "shapley"),
    )


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of every order of the five filters on each language of the corpus."""
    return order_effects(failure_counts(*(corpus_table(spark, folder, name) for name in ("documents", "labels"))))
