"""Secrets in text, told from harmless strings by a random forest.

Every long run of credential characters is a finding. Its features are its
length, the transitions between kinds of characters, how much of it a
dictionary covers, the path it comes from and the words beside it. A random
forest trained on labelled findings removes the false positives. Where nobody
has reviewed findings yet, those whose context settles the matter serve as
labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table, stored
from eodspark.session import ship_package

#: Equals signs belong to a finding only as padding at its end; before it they assign it to a name.
FINDING = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:=++(?![A-Za-z0-9+/_-]))?")
#: Characters on either side of a finding that count as its neighbourhood.
NEAR = 60
CREDENTIAL_WORDS = frozenset("token secret password passwd pwd key apikey api auth bearer credential credentials private access".split())
HARMLESS_WORDS = frozenset("sha commit hash md5 checksum digest uuid guid id version revision example sample card phone order isbn".split())
HARMLESS_PATHS = frozenset("test tests example examples sample docs fixture fixtures lock".split())
MASK = "[secret]"
_WORDS = re.compile(r"[^\W\d_]+")
_ASSIGNED = re.compile(r"[=:]\s*[\"'`]?$")


@dataclass(frozen=True)
class Finding:
    """A candidate with what surrounds it."""

    value: str
    before: str
    after: str
    path: str

    @classmethod
    def within(cls, text: str, match: re.Match, path: str | None) -> Finding:
        start, end = match.span()
        return cls(match[0], text[max(0, start - NEAR) : start], text[end : end + NEAR], path or "")

    def neighbours(self) -> list[str]:
        return [w.lower() for w in _WORDS.findall(self.before)[-3:] + _WORDS.findall(self.after)[:3]]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def _covered(value: str, dictionary: frozenset[str]) -> float:
    """The share of letters that lie in dictionary words of 4 to 12 letters."""
    value = value.lower()
    inside = bytearray(len(value))
    for i in range(len(value) - 3):
        for n in range(min(12, len(value) - i), 3, -1):
            if value[i : i + n] in dictionary:
                inside[i : i + n] = b"\1" * n
                break
    return sum(inside) / max(1, sum(map(str.isalpha, value)))


def features(finding: Finding, dictionary: frozenset[str]) -> list[float]:
    value = finding.value
    kinds = [_kind(c) for c in value]
    near = finding.neighbours()
    counts = Counter(value)
    return [
        float(len(finding.value)),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / len(value),
        kinds.count(0) / len(value),
        kinds.count(3) / len(value),
        -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values()),
        _covered(value, dictionary),
        float(any(w in HARMLESS_PATHS for w in re.split(r"\W+", finding.path.lower()))),
        float(finding.value.count("/")),
        float(sum(w in CREDENTIAL_WORDS for w in near)),
        float(sum(w in HARMLESS_WORDS for w in near)),
        float(bool(_ASSIGNED.search(finding.before))),
    ]


def settled_label(finding: Finding) -> int | None:
    """1 or 0 where the context leaves no doubt, else None.

    A mixed string assigned to the name of a credential is a secret. Strings that
    follow a word like "commit" or "checksum" are none, nor are letters or digits
    alone that are not assigned to anything.
    """
    named = _ASSIGNED.search(finding.before) and _WORDS.findall(finding.before)[-1:]
    mixed = any(map(str.isdigit, finding.value)) and any(map(str.isalpha, finding.value))
    if named and mixed and named[0].lower() in CREDENTIAL_WORDS:
        return 1
    if any(w.lower() in HARMLESS_WORDS for w in _WORDS.findall(finding.before)[-1:]):
        return 0
    return None if named or mixed else 0


def harmless_twins(finding: Finding, words: list[str]) -> list[Finding]:
    """A secret's look-alikes: the same string as a hash, named in a sentence and assigned, and a file path.

    Few corpora have as many of these as of secrets; without them a forest takes
    every mixed string for a secret. ``words`` make up the path; all choices
    follow from the finding.
    """
    rng = np.random.default_rng(list(blake2b(finding.value.encode("utf-8", "replace"), digest_size=8).digest()))
    name = sorted(HARMLESS_WORDS)[rng.integers(len(HARMLESS_WORDS))]
    twins = [Finding(finding.value, f"{name}{sign}", "", finding.path) for sign in (" ", " = ")]
    if words:
        parts = [words[i] for i in rng.integers(len(words), size=rng.integers(4, 8))]
        twins.append(Finding("/".join([*parts, f"{parts[0]}_{rng.integers(100)}"]), "in ", "", finding.path))
    return twins


@dataclass(frozen=True)
class Forest:
    """Decision trees as nested (feature, limit, below, above); a leaf is its share of secrets."""

    trees: tuple
    dictionary: frozenset[str]

    def score(self, finding: Finding) -> float:
        row = features(finding, self.dictionary)
        total = 0.0
        for node in self.trees:
            while isinstance(node, tuple):
                node = node[2] if row[node[0]] <= node[1] else node[3]
            total += node
        return total / max(1, len(self.trees))


def _grow(x: np.ndarray, y: np.ndarray, depth: int, rng: np.random.Generator):
    """The tree whose splits lower the Gini impurity most, among a few random features each."""
    share = float(y.mean())
    if depth == 0 or len(y) < 4 or share in (0.0, 1.0):
        return share
    best = (2 * share * (1 - share) * len(y) - 1e-9, None, None)
    for feature in rng.choice(x.shape[1], 4, replace=False):
        for limit in np.unique(np.quantile(x[:, feature], np.linspace(0.05, 0.95, 19))):
            below = x[:, feature] <= limit
            if 0 < (n := np.count_nonzero(below)) < len(y):
                a, b = y[below].mean(), y[~below].mean()
                best = min(best, (2 * a * (1 - a) * n + 2 * b * (1 - b) * (len(y) - n), int(feature), float(limit)), key=lambda s: s[0])
    if best[1] is None:
        return share
    below = x[:, best[1]] <= best[2]
    return best[1], best[2], _grow(x[below], y[below], depth - 1, rng), _grow(x[~below], y[~below], depth - 1, rng)


def fit(labelled: list[tuple[list[float], int]], dictionary: frozenset[str], trees: int = 30, depth: int = 6, seed: int = 7) -> Forest:
    """Train on the features of labelled findings; without any, nothing is a secret."""
    if not labelled:
        return Forest((), dictionary)
    rng = np.random.default_rng(seed)
    x, y = np.array([row for row, _ in labelled]), np.array([label for _, label in labelled], float)
    groups = [g for g in (np.flatnonzero(y == 0), np.flatnonzero(y == 1)) if len(g)]
    draw = lambda: np.concatenate([rng.choice(g, min(2000, max(map(len, groups)))) for g in groups])
    return Forest(tuple(_grow(x[rows], y[rows], depth, rng) for rows in (draw() for _ in range(trees))), dictionary)


def train(documents: DataFrame, text: str = "text", path: str = "source", sampled: int = 20_000, words: int = 5000) -> Forest:
    """Fit on the settled findings of about ``sampled`` documents, chosen by a hash of their text,
    and on the harmless twins of their secrets.

    The dictionary holds the ``words`` words of four letters or more that most
    of all documents use.
    """
    ship_package(documents.sparkSession)
    share = min(1.0, sampled / max(1, documents.count()))
    sample = documents.select(F.col(text).alias("text"), F.col(path).cast("string").alias("path")).where(
        F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    )
    common = documents.select(F.col(text).alias("text")).select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b\p{L}{4,12}\b"), F.lit(0)))).alias("word"))
    counted = common.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words).collect()

    dictionary = frozenset(r.word for r in counted)
    ordered = sorted(dictionary)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for whole, source in zip(batch.text, batch.path, strict=True):
                for match in FINDING.finditer(whole):
                    found = Finding.within(whole, match, source)
                    label = settled_label(found)
                    labelled = [] if label is None else [(found, label)]
                    if label:
                        labelled += [(twin, 0) for twin in harmless_twins(found, ordered)]
                    for one, verdict in labelled:
                        name = "\0".join((one.value, one.before, one.after, one.path)).encode("utf-8", "replace")
                        rows.append((blake2b(name, digest_size=16).hexdigest(), features(one, dictionary), verdict))
            yield pd.DataFrame(rows, columns=["name", "features", "label"])

    settled = stored(sample.mapInPandas(settle, "name string, features array<double>, label int").dropDuplicates(["name"]), "settled-findings")
    rows = [r for label in (0, 1) for r in settled.where(F.col("label") == label).orderBy("name").limit(sampled // 4).collect()]
    return fit([(r.features, r.label) for r in rows], dictionary)


_FOUND = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def with_findings(documents: DataFrame, forest: Forest, text: str = "text", path: str = "source", out: str = "findings") -> DataFrame:
    """Add start, end (code points, end exclusive) and score of every finding in the whole text.

    A score of 0.5 or more means a secret. Null and empty texts have no
    findings; a column already named ``out`` is replaced.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    @F.arrow_udf("array<struct<start int, end int, score double>>")
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, paths in batches:
            rows = []
            for value, source in zip(texts, paths, strict=True):
                whole = value.as_py() or ""
                rows.append(
                    [
                        {"start": m.start(), "end": m.end(), "score": shared.value.score(Finding.within(whole, m, source.as_py()))}
                        for m in FINDING.finditer(whole)
                    ]
                )
            yield pa.array(rows, _FOUND)

    return documents.withColumn(out, find(F.col(text), F.col(path).cast("string")))


def without_secrets(documents: DataFrame, forest: Forest, text: str = "text", path: str = "source") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``[secret]``."""
    marked = with_findings(documents, forest, text, path, "__findings")
    secrets = F.filter("__findings", lambda f: f.score >= 0.5)
    pieces = F.aggregate(
        secrets,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, f: F.struct(
            F.concat(done.text, F.substring(F.col(text), done["at"] + 1, f.start - done["at"]), F.lit(MASK)).alias("text"), f.end.alias("at")
        ),
        lambda done: F.concat(done.text, F.substring(F.col(text), done["at"] + 1, F.char_length(text))),
    )
    return marked.withColumn(text, F.when(F.size(secrets) > 0, pieces).otherwise(F.col(text))).drop("__findings")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every finding in the documents with its place, score and verdict; the value itself stays out."""
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text", "source")
    found = with_findings(documents, train(documents)).select("doc_id", F.explode("findings").alias("f"))
    return found.select("doc_id", "f.start", "f.end", "f.score", (F.col("f.score") >= 0.5).alias("secret"))
