"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are
bound into one vector: the first is rotated twice, the second once, and the
three are multiplied. A text's profile is the sum of its n-gram vectors, a
language's prototype the sum of the unit profiles of its documents, and a text
gets the language whose prototype has the highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, held_out
from eodspark.session import ship_package

DIMENSIONS = 512
UNKNOWN = "und"
#: Characters whose n-gram vectors are formed together; bounds a worker's memory.
BLOCK = 400_000
#: Texts, and distinct trigrams, in one table of counts; they bound it for short texts and large alphabets.
TEXTS = 1000
GRAMS = 8192
#: Unit profiles are summed as whole numbers of this size, so that the sum does not depend on its order.
UNIT = 1 << 24


@lru_cache(1)
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


@lru_cache(4096)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter trigrams of a whole text as numbers, with their counts.

    Anything between two words counts as one blank; a text without letters has none.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(_letters()[codes], codes, 0).astype(np.uint64)
    codes = np.concatenate(([0], codes, [0])).astype(np.uint64)
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    grams = codes[:-2] << np.uint64(42) | codes[1:-1] << np.uint64(21) | codes[2:]
    return np.unique(grams[codes[1:-1] > 0], return_counts=True)


def _bound(grams: np.ndarray) -> np.ndarray:
    """The vectors of trigrams, one a row."""
    out = np.ones((len(grams), DIMENSIONS), np.float32)
    for place in (2, 1, 0):
        codes, at = np.unique(grams >> np.uint64(21 * place) & np.uint64(0x1FFFFF), return_inverse=True)
        out *= np.stack([np.roll(letter_vector(int(c)), place) for c in codes])[at]
    return out


def profiles(texts: list[str | None]) -> np.ndarray:
    """The profile of each whole text scaled to length one; all zeros without letters."""
    found = np.zeros((len(texts), DIMENSIONS), np.float32)
    start, held, block = 0, 0, []
    for i, text in enumerate(texts):
        block.append(_ngrams(text or ""))
        held += len(text or "")
        if held >= BLOCK or len(block) == TEXTS or i == len(texts) - 1:
            grams, at = np.unique(np.concatenate([g for g, _ in block]), return_inverse=True)
            row, count = np.repeat(np.arange(len(block)), [len(g) for g, _ in block]), np.concatenate([n for _, n in block])
            for low in range(0, len(grams), GRAMS):
                some, inside = grams[low : low + GRAMS], (at >= low) & (at < low + GRAMS)
                counts = np.zeros((len(block), len(some)), np.float32)
                counts[row[inside], at[inside] - low] = count[inside]
                found[start : i + 1] += counts @ _bound(some)
            start, held, block = i + 1, 0, []
    length = np.linalg.norm(found, axis=1, keepdims=True)
    return found / np.where(length > 0, length, 1)


def train(documents: DataFrame) -> dict[str, np.ndarray]:
    """A prototype for every non-null ``lang``, from the ``text`` of all its documents.

    The sums are formed where the data lies; one vector a language comes back.
    """
    ship_package(documents.sparkSession)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            units = np.rint(profiles(batch.text.tolist()) * UNIT).astype(np.int64)
            for lang, rows in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + units[rows].sum(axis=0)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "profile": [x.tolist() for x in sums.values()]})

    sums = documents.select("lang", "text").where("lang is not null and text is not null").mapInPandas(bundle, "lang string, profile array<long>")
    total = sums.select("lang", F.posexplode("profile")).groupBy("lang", "pos").agg(F.sum("col").alias("n"))
    rows = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "n"))).alias("profile")).collect()
    vectors = {r.lang: np.array([n for _, n in r.profile], np.float64) for r in rows}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(vectors.items()) if v.any()}


def with_language(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct of ``lang`` and ``score`` (the cosine, from 0 to 1) for every whole text.

    Null texts, texts without letters and all texts when there is no prototype
    get ``und`` and 0. Equal cosines go to the first language in code-point
    order. A column already named ``out`` is replaced.
    """
    ship_package(documents.sparkSession)
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names], axis=1).astype(np.float32) if names else np.zeros((DIMENSIONS, 0), np.float32)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = profiles(batch.tolist())
            known = vectors.any(axis=1) & bool(names)
            cosines = vectors @ matrix if names else np.zeros((len(batch), 1))
            best = cosines.argmax(axis=1) if len(batch) else []
            yield pd.DataFrame(
                {
                    "lang": [names[i] if k else UNKNOWN for i, k in zip(best, known, strict=True)],
                    "score": np.where(known, np.clip(cosines.max(axis=1, initial=0), 0, 1), 0.0).astype("float64"),
                }
            )

    return documents.withColumn(out, predict(F.col(text)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document by prototypes that never saw the held-out fifth."""
    documents = corpus_table(spark, folder, "documents")
    prototypes = train(documents.where(~held_out()))
    return with_language(documents.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score"
    )
