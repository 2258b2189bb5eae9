"""Byte-level BPE by a segment tree over the byte positions of each piece.

A text is split into pieces by the tokenizer's pattern. For a piece, the
leaves of a segment tree hold the rank of the pair that starts at each live
byte position, and every inner node the least rank below it with the leftmost
position that has it. The root therefore names the next merge; a merge
changes two leaves and removes one, and each of these point updates walks up
one path. Many pieces of similar length are merged together, one tree a row,
so that numpy performs each step for all of them at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table
from eodspark.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NONE = np.int64(1) << 62
#: Pieces remembered by a worker before it starts afresh; bounds its memory.
REMEMBERED = 200_000
#: Pieces of texts held at once while their new ones are merged.
HELD = 300_000
#: Texts decoded at a time.
DECODED = 500
#: Tree nodes held at once while a batch of pieces is merged.
NODES = 1 << 21


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary in order of rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PairMerger:
    """Merges pieces into token ids by the ranks of a vocabulary."""

    def __init__(self, vocabulary: list[bytes]):
        rank = {token: i for i, token in enumerate(vocabulary)}
        self.whole = {token: np.uint32(i).tobytes() for token, i in rank.items()}
        self.single = np.array([rank[bytes([b])] for b in range(256)], np.int64)
        left_right = sorted(
            (rank[t[:i]] << 32 | rank[t[i:]], r) for t, r in rank.items() for i in range(1, len(t)) if t[:i] in rank and t[i:] in rank
        )
        self.pairs = np.array([p for p, _ in left_right] + [NONE], np.int64)
        self.merged = np.array([r for _, r in left_right] + [0], np.int64)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN)

    def _keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values: rank of the pair and its position, so that the least is the leftmost best."""
        pair = left << 32 | right
        i = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[i] == pair) & (right >= 0), self.merged[i] * width + at, NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes, a power of two."""
        n = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < sizes[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width][inside] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 2), (n, 1))
        before = np.tile(np.arange(-1, width), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int64)
        at = np.broadcast_to(np.arange(width), (n, width))
        tree[:, width:] = self._keys(ids[:, :width], ids[:, 1:], at, width)
        tree[:, width:][ids[:, :width] < 0] = NONE
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.flatnonzero(tree[:, 1] < NONE)
        while len(live):
            rank, i = np.divmod(tree[live, 1], width)
            gone = after[live, i]
            then = after[live, gone]
            ids[live, i] = rank
            ids[live, gone] = -1
            after[live, i] = then
            before[live, np.minimum(then, width)] = i
            first = before[live, i]
            has = first >= 0
            self._update(tree, live, gone, np.full(len(live), NONE), width)
            self._update(tree, live, i, self._keys(rank, ids[live, np.minimum(then, width)], i, width), width)
            rows, at = live[has], first[has]
            self._update(tree, rows, at, self._keys(ids[rows, at], rank[has], at, width), width)
            live = live[tree[live, 1] < NONE]
        kept = ids[:, :width] >= 0
        flat = ids[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, value: np.ndarray, width: int) -> None:
        node = at + width
        tree[rows, node] = value
        while width > 1:
            value = np.minimum(value, tree[rows, node ^ 1])
            node = node >> 1
            tree[rows, node] = value
            width //= 2

    def _merge_long(self, piece: bytes) -> bytes:
        """The same tree for one long piece, with plain numbers instead of rows."""
        n = len(piece)
        width = 1 << (n - 1).bit_length()
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist() + [-1]
        none, pairs = int(NONE), self._pair_ranks()
        tree = [none] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = pairs.get((ids[i], ids[i + 1]), none)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, n + 2)), list(range(-1, n))

        def update(i: int, value: int) -> None:
            node = i + width
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    return
                tree[node] = value

        while (rank := tree[1]) < none:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] != rank)
            i = node - width
            gone, first = after[i], before[i]
            then = after[gone]
            ids[i], ids[gone], after[i] = rank, -1, then
            update(gone, none)
            if then < n:
                before[then] = i
            update(i, pairs.get((rank, ids[then]), none) if then < n else none)
            if first >= 0:
                update(first, pairs.get((ids[first], rank), none))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        if not hasattr(self, "_ranks"):
            halves = self.pairs[:-1]
            self._ranks = dict(zip(zip((halves >> 32).tolist(), (halves & 0xFFFFFFFF).tolist(), strict=True), self.merged.tolist(), strict=False))
        return self._ranks

    def learn(self, pieces: set[str]) -> None:
        """Merge the pieces not met before and remember their ids."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if data in self.whole:
                self.known[piece] = self.whole[data]
            elif len(data) > 256:
                self.known[piece] = self._merge_long(data)
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for width, same in by_width.items():
            step = max(1, NODES // (8 * width))
            for i in range(0, len(same), step):
                names, data = zip(*same[i : i + step], strict=True)
                self.known.update(zip(names, self._merge(list(data), width), strict=True))

    def encode(self, texts: Iterable[str]) -> Iterator[list[bytes]]:
        """Token ids of each text as little-endian unsigned 32-bit integers.

        New pieces of many texts are merged together. The texts are taken one by
        one and their ids handed on block by block, so that only one block is held.
        """
        block: list[list[str]] = []
        new: set[str] = set()
        held = 0

        def finished() -> list[bytes]:
            self.learn(new)
            found = [b"".join(map(self.known.__getitem__, pieces)) for pieces in block]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            return found

        for text in texts:
            pieces = self.split.findall(text)
            new.update(set(pieces).difference(self.known))
            block.append(pieces)
            held += len(pieces)
            if held > HELD:
                yield finished()
                block, new, held = [], set(), 0
        if block:
            yield finished()


def unpack(ids: bytes, vocabulary: list[bytes]) -> bytes:
    return b"".join(map(vocabulary.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def with_token_ids(documents: DataFrame, vocabulary: list[bytes], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian 32-bit integers.

    A null text encodes like an empty one, to no ids. A column already named
    ``ids`` is replaced. Rows are neither dropped nor merged.
    """
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merger = PairMerger(shared.value)
        for batch in batches:
            for found in merger.encode(text.as_py() or "" for text in batch):
                yield pa.array(found, pa.binary())

    return documents.withColumn(ids, encode(F.col(text)))


def with_decoded(encoded: DataFrame, vocabulary: list[bytes], ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the packed token ids stand for; null ids give no bytes."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for i in range(0, len(batch), DECODED):
                yield pa.array([unpack(ids.as_py() or b"", shared.value) for ids in batch[i : i + DECODED]], pa.binary())

    return encoded.withColumn(decoded, decode(F.col(ids)))


def default_vocabulary() -> list[bytes]:
    """The multilingual vocabulary of the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    vocabulary = default_vocabulary()
    documents = corpus_table(spark, folder, "documents").select("doc_id", "text")
    encoded = with_token_ids(documents, vocabulary).drop("text")
    return with_decoded(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
