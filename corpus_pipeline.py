"""Prepares a corpus for training: five stages over the table of documents.

Toxic documents go, one document of each group of near duplicates stays,
secrets are masked, the sources are mixed to their target weights, and the
result is encoded into token ids. Each stage takes the documents that the one
before it kept and returns a table with the same columns; the last adds the
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm import byte_pairs, common, mixing, near_links, secrets, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out what the classifier, trained on the folder's labels, calls toxic."""
    return toxicity.without_toxic(spark, docs, sf_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and all without words.

    Rows are told apart by a hash of id and text, so that null or repeated ids
    do no harm; whole repeated rows count as one document.
    """
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_links.near_duplicates(keyed, "__row")
    extra = common.stored(groups.where(F.col("component") != F.col("__row")).select("__row").distinct(), "extra-rows")
    repeated = common.stored(keyed.groupBy("__row").agg(F.count("*").alias("n")).where("n > 1").select("__row"), "repeated-rows")
    kept = keyed.join(extra, "__row", "left_anti")
    once = kept.join(repeated, "__row", "left_semi").dropDuplicates(["__row"])
    return kept.join(repeated, "__row", "left_anti").unionByName(once).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows."""
    masked = secrets.without_secrets(docs, secrets.train(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    keyed = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return mixing.mixed(keyed, "__row").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text as little-endian 32-bit integers, with their number."""
    encoded = byte_pairs.with_token_ids(docs, byte_pairs.default_vocabulary())
    return encoded.select("doc_id", "lang", "source", "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing the result of each."""
    docs = common.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
