"""Blocking and allowing web addresses by rules on hosts and folders.

An address is expanded into every expression that a rule could name: each
suffix of its host with each folder that its path lies in. Expressions and
rules meet in an equi-join on short prefixes of their digests; the whole digest
then confirms the match, and the longest rule decides. The work per address
depends on its own labels and folders, not on the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, stored

#: Rules on news and shop hosts: host, folder, verdict.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
DEFAULT_VERDICT = "allow"
PREFIX_DIGITS = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.char_length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*+", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*+([^?#]*+)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _tails(parts: Column, sep: str, most: Column) -> Column:
    """The last 1, 2, ... parts joined again, as many as ``most``."""
    return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), most)), lambda n: F.array_join(F.slice(parts, -n, n), sep))


def _heads(parts: Column, sep: str, most: Column) -> Column:
    """The first 1, 2, ... parts joined again, as many as ``most``."""
    return F.transform(F.sequence(F.lit(1), F.least(F.size(parts), most)), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), sep), F.lit(sep)))


def expressions(host: Column, path: Column, labels: Column, folders: Column) -> Column:
    """What a rule on this address could name, shorter hosts and then shorter folders first.

    Only hosts of up to ``labels`` labels and folders of up to ``folders``
    slashes are built: no rule is deeper than the deepest one.
    """
    hosts = F.when(host == "", F.array().cast("array<string>")).otherwise(_tails(F.split(host, r"\."), ".", labels))
    parts = F.split(path, "/")
    inner = F.slice(parts, 1, F.size(parts) - 1)
    places = F.when(F.startswith(path, F.lit("/")), _heads(inner, "/", folders)).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(places, lambda p: F.concat(h, p))))


def url_verdicts(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every address: ``key``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` (a folder: starts and ends with a slash)
    and ``verdict``. A rule fits its host and every subdomain where the path
    starts with the rule's. The rule with the longest text wins; of two rules on
    one folder, blocking wins. Without a fitting rule the verdict is ``allow``.

    A null address has an empty host and path; so has one without ``://``.
    Repeated rows are each returned. Rules that are null, have an empty host or
    no closing slash fit nothing. An empty table gives an empty one, and other
    columns of ``pages`` play no part.
    """
    named = rules.where("host != '' and path like '/%/' or host != '' and path = '/'").select(
        F.concat(F.translate("host", string.ascii_uppercase, string.ascii_lowercase), "path").alias("_rule"),
        F.size(F.split("host", r"\.")).alias("_labels"),
        (F.size(F.split("path", "/")) - 1).alias("_folders"),
        (F.col("verdict") == "block").cast("int").alias("_block"),
    )
    listed = named.groupBy("_rule", "_labels", "_folders").agg(F.max("_block").alias("_block")).withColumn("_digest", F.sha2("_rule", 256))
    # Stored, the rules have a known size, and Spark broadcasts them only while they are few.
    listed = stored(listed.withColumn("_short", F.substring("_digest", 1, PREFIX_DIGITS)).drop("_rule"), "url-rules")
    deepest = listed.agg(F.coalesce(F.max("_labels"), F.lit(1)), F.coalesce(F.max("_folders"), F.lit(1))).first()

    def parsed(df: DataFrame) -> DataFrame:
        host, path = host_and_path(F.col("_url"))
        return df.withColumns({"_host": host, "_path": path}).withColumn("_all", expressions(F.col("_host"), F.col("_path"), *map(F.lit, deepest)))

    rows = parsed(pages.select(F.col(key).alias("_key"), F.col(url).alias("_url")))
    asked = rows.select("_key", "_url", F.posexplode_outer("_all").alias("_at", "_expression")).withColumn("_asked", F.sha2("_expression", 256))
    met = asked.join(listed, (F.substring("_asked", 1, PREFIX_DIGITS) == F.col("_short")) & (F.col("_asked") == F.col("_digest")), "left")
    # One number holds length, place and verdict, so that the aggregate stays in hashed buffers.
    rank = F.char_length("_expression").cast("long") * (1 << 32) + F.col("_at") * 2 + F.col("_block")
    best = met.groupBy("_key", "_url").agg(
        F.max(F.when(F.col("_digest").isNotNull(), rank)).alias("_best"), F.count_if(F.coalesce("_at", F.lit(0)) == 0).alias("_times")
    )
    place = F.shiftright(F.col("_best").bitwiseAND(F.lit((1 << 32) - 1)), 1).cast("int")
    judged = parsed(best).select(
        F.col("_key").alias(key),
        F.coalesce("_host", F.lit("")).alias("host"),
        F.coalesce("_path", F.lit("")).alias("path"),
        F.get("_all", place).alias("rule"),
        F.when(F.col("_best") % 2 == 1, "block").otherwise(DEFAULT_VERDICT).alias("verdict"),
        F.explode(F.array_repeat(F.lit(0), F.col("_times").cast("int"))).alias("_repeat"),
    )
    return judged.drop("_repeat")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every page by the standard rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return url_verdicts(corpus_table(spark, folder, "pages"), rules)
