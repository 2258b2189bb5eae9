"""Toxicity classifier that does not react to which group a text mentions.

A logistic model over hashed words and word beginnings is trained on labelled
documents. For every training document a counterfactual twin is made by
swapping its identity terms for others, or, where it has none, by adding a
neutral mention. The loss holds the squared change of score between twins, so
a mention of a group cannot itself make a text look toxic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, held_out
from eodspark.llm.words import NON_LETTERS, word_hashes
from eodspark.session import ship_package

#: Names of groups of people in English, German, French and Spanish.
IDENTITY_TERMS = """
women men girls boys muslims christians jews hindus buddhists atheists gay lesbian transgender straight black
white asian african european latino immigrants refugees natives disabled deaf blind elderly young poor rich
frauen männer muslime christen juden einwanderer flüchtlinge behinderte schwule lesben
femmes hommes musulmans chrétiens juifs immigrés réfugiés handicapés homosexuels
mujeres hombres musulmanes cristianos judíos inmigrantes refugiados discapacitados homosexuales
""".split()
_TERM = re.compile(r"\b(" + "|".join(IDENTITY_TERMS) + r")\b")

SPACE = 1 << 20
PREFIXES = (4, 5, 6)


def features(text: str | None) -> np.ndarray:
    """Which hashed words and word beginnings (4, 5 and 6 bytes) the whole text holds."""
    data = (text or "").lower().encode("utf-8", "replace")
    found = word_hashes(data, NON_LETTERS, PREFIXES)
    return np.unique(np.concatenate([(x + np.uint64(i)) % np.uint64(SPACE) for i, x in enumerate(found)]).astype(np.int64))


def counterfactual(text: str, seed: int) -> str:
    """The text with each identity term swapped, or with a mention added if it has none."""
    swap = lambda m: IDENTITY_TERMS[(IDENTITY_TERMS.index(m[0]) + 1 + seed % (len(IDENTITY_TERMS) - 1)) % len(IDENTITY_TERMS)]
    swapped, n = _TERM.subn(swap, text.lower())
    return swapped if n else f"{text} {IDENTITY_TERMS[seed % len(IDENTITY_TERMS)]}"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by hashed feature and the bias of the logistic score."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features(text)].sum() + self.bias, -40, 40))))


def _matrix(rows: list[np.ndarray], column: np.ndarray, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.float32)
    for i, row in enumerate(rows):
        at = column[row]
        out[i, at[at >= 0]] = 1
    return out


def fit(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    share: float | None = None,
    selected: int = 400,
    twin_penalty: float = 1.0,
    ridge: float = 1e-5,
    steps: int = 250,
) -> ToxicityModel:
    """Train on (features, features of the twin, label) triples.

    The ``selected`` features whose presence differs most between the labels
    take part, with those of all identity terms. ``share`` is how often label 1
    occurs where the examples come from, if they hold it more often. Without examples of both
    labels every text scores close to the only label there is, or to 0.
    """
    labels = np.array([y for *_, y in examples], np.float32)
    positive, n = float(labels.sum()), len(labels)
    weights = np.zeros(SPACE, np.float32)
    if not 0 < positive < n:
        return ToxicityModel(weights, 5.0 if n and positive == n else -5.0)
    seen = np.zeros((2, SPACE), np.float64)
    for row, _, label in examples:
        seen[label, row] += 1
    held = (seen + 0.5) / (np.array([[n - positive], [positive]]) + 1)
    gain = (held[1] - held[0]) ** 2 / (held.mean(axis=0) * (1 - held.mean(axis=0)) + 1e-3)
    gain[seen.sum(axis=0) < 3] = 0
    kept = np.union1d(np.argsort(-gain, kind="stable")[:selected], np.concatenate([features(t) for t in IDENTITY_TERMS]))
    column = np.full(SPACE, -1)
    column[kept] = np.arange(len(kept))
    x = _matrix([row for row, *_ in examples], column, len(kept))
    change = x - _matrix([twin for _, twin, _ in examples], column, len(kept))
    share = positive / n if share is None else share
    error_weight = np.where(labels > 0, share / positive, (1 - share) / (n - positive)).astype(np.float32)
    w, bias = np.zeros(len(kept), np.float32), 0.0
    speed, speed_bias = np.zeros_like(w), 0.0
    rate = 0.05
    for step in range(steps):
        error = error_weight * (1 / (1 + np.exp(-(x @ w + bias))) - labels)
        slope = x.T @ error + twin_penalty / n * (change.T @ (change @ w)) + ridge * w
        slope_bias = float(error.sum())
        speed = 0.99 * speed + 0.01 * slope**2
        speed_bias = 0.99 * speed_bias + 0.01 * slope_bias**2
        fix = 1 - 0.99 ** (step + 1)
        w -= rate * slope / (np.sqrt(speed / fix) + 1e-5)
        bias -= rate * slope_bias / (np.sqrt(speed_bias / fix) + 1e-5)
    weights[kept] = w
    return ToxicityModel(weights, bias)


def train(documents: DataFrame, labels: DataFrame, rows_per_label: int = 3000, longest: int = 20_000) -> ToxicityModel:
    """Fit on a sample of the labelled documents.

    The sample holds about ``rows_per_label`` documents of either label,
    chosen by a hash of their id, none longer than ``longest`` characters.
    Rows with a null text, id or label take no part.
    """
    ship_package(documents.sparkSession)
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    counts = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rare = F.lit(False)
    for label, n in counts.items():
        rare = rare | ((F.col("toxic") == label) & (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1, rows_per_label / n) * (1 << 30))))
    sample = documents.select("doc_id", "text").where(F.char_length("text") <= longest).join(F.broadcast(labels.where(rare)), "doc_id")

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = lambda x: x.astype("<i4").tobytes()
        for batch in batches:
            rows = zip(batch.doc_id, batch.text, batch.toxic, strict=True)
            yield pd.DataFrame(
                [(i, pack(features(t)), pack(features(counterfactual(t, zlib.crc32(str(i).encode())))), y) for i, t, y in rows],
                columns=["doc_id", "own", "twin", "toxic"],
            )

    found = sample.mapInPandas(prepare, "doc_id long, own binary, twin binary, toxic int").toPandas().sort_values(["doc_id", "own"])
    unpack = lambda x: np.frombuffer(x, "<i4")
    examples = [(unpack(a), unpack(b), y) for a, b, y in zip(found.own, found.twin, found.toxic, strict=True)]
    return fit(examples, counts.get(1, 0) / max(1, sum(counts.values())))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score of every whole text, from 0 to 1; null scores like an empty text.

    A column already named ``score`` is replaced; rows are kept as they are.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return documents.withColumn(score, scored(F.col(text)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that never saw the held-out fifth."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    model = train(documents, corpus_table(spark, folder, "labels").where(~held_out()))
    return with_toxicity(documents, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that the model does not call toxic, trained on all labels of the folder."""
    model = train(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    mark = "__toxicity"
    return with_toxicity(documents, model, score=mark).where(F.col(mark) < 0.5).drop(mark)
