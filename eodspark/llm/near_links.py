"""Near-duplicate links by an exact Jaccard join with PartEnum signatures.

A document is its set of five-word shingles. Sets are put into bands of similar
size, and for each band the domain of shingle hashes is cut into partitions, and
each of these into three. A signature is what a set holds in two of the three.
Two sets with a Jaccard similarity of 0.75 differ in so few shingles that in at
least one partition two of the three parts are the same in both: they share that
signature.

A passage that many documents share would make them all share signatures. So
the domain leaves out frequent shingles wherever a set withstands the loss. Sets
made mostly of frequent ones, such as those of a large group of near copies, are
signed on the whole domain as well, where they meet only each other. No pair is
lost: if either set withstands the loss they meet on the rare shingles, otherwise
on all. Pairs with a common signature are checked on their whole texts: first
one for each document, then those that are still in different components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from eodspark.llm.common import corpus_table, stored
from eodspark.llm.words import mix, word_hashes
from eodspark.session import ship_package

WORDS = 5
#: Signatures that one bucket holds on average.
BUCKET = 250_000
#: Signatures a worker gathers before it hands them on.
HELD = 300_000
#: Documents that a worker describes at a time.
ROWS = 1000
#: Up to this many documents with one signature are paired at once; larger crowds go the longer way.
CROWD = 16
#: A signature of more documents than this is hot: no worker gathers all of them.
HOT = 250_000
#: One document in so many is looked at to find hot signatures.
ONE_IN = 100
#: Members of a crowd in one block; a worker compares two blocks at a time.
MEMBERS = 10_000
#: Rows of small crowds that go to one worker at once.
GATHERED = 100_000
#: What tells the worker's groups apart in which members of crowds are compared.
GROUP = ("alone", "dealt", "first", "second")
#: Cells of the histogram that rules out pairs.
CELLS = 512
#: The fewest cells whose parity crowds carry; larger sets have two to four for each shingle.
PARITIES = 1024
#: About so many documents show which shingles are frequent: those in at least ``OFTEN`` of them.
#: This only decides where sets meet, never which links are found.
SHOWN = 10_000
OFTEN = 4
#: Bits of a shingle's hash that tell whether it is frequent.
FREQUENT_BITS = 24
#: By the parts of a partition that a set fills (a bit each): the differing shingles it takes to spoil all its signatures,
_SPOILED_BY = np.array([min(2, filled.bit_count()) for filled in range(8)])
#: and whether leaving out part 0, 1 or 2 gives a signature that is neither empty nor there already.
_SIGNED = np.array([[(filled & ~(1 << j)) not in (0, *(filled & ~(1 << i) for i in range(j))) for filled in range(8)] for j in range(3)])
_TIMES = np.uint64(0xD6E8FEB86659FD93)


def shingles(text: bytes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; all its words are one if there are fewer than five."""
    words = word_hashes(text)[0]
    if not len(words):
        return words
    width = min(WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = total * _TIMES + words[i : len(words) - width + 1 + i]
    return np.unique(mix(total))


def _band(n: int) -> int:
    return n.bit_length() - 1


def _partition(hashes: np.ndarray, count: int) -> np.ndarray:
    """The partition of each hash, of ``count`` (at least 5) in all.

    More partitions come from halving 5, 10, 20 ... equal ones in turn. So they
    only split those of a smaller count, and a set never fills fewer of them.
    """
    equal = 5 << (count // 5).bit_length() - 1
    half = (hashes >> np.uint64(32)) * np.uint64(2 * equal) >> np.uint64(32)
    return np.where(half < np.uint64(2 * (count - equal)), half, half | np.uint64(1))


def _parts(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each filled partition starts, the part (0 to 2) of each hash, and the parts that each partition fills."""
    partition = _partition(hashes, count)
    starts = np.flatnonzero(np.concatenate(([True], partition[1:] != partition[:-1])))
    part = ((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(3) >> np.uint64(32)).astype(np.uint8)
    return starts, part, np.bitwise_or.reduceat(np.uint8(1) << part, starts)


def _withstands(hashes: np.ndarray, count: int) -> int:
    """A set that differs in fewer shingles than this shares a signature; finer partitions never lower it."""
    return int(_SPOILED_BY[_parts(hashes, count)[2]].sum()) if len(hashes) else 0


def _projections(hashes: np.ndarray, count: int) -> np.ndarray:
    """The sums of what the set holds in every two parts of each partition."""
    if not len(hashes):
        return hashes
    starts, part, filled = _parts(hashes, count)
    return np.concatenate([np.add.reduceat(np.where(part == j, np.uint64(0), hashes), starts)[_SIGNED[j][filled]] for j in range(3)])


def _rare_count(band: int) -> int:
    """The partitions of the rare shingles: few enough for telling signatures, and a set may lose two fifths of its shingles."""
    return max(5, (7 << band) // 16)


def _needed(hashes: np.ndarray) -> int:
    """The partitions this set's band must have for the set to share a signature with all similar ones that are no larger.

    Similar sets of sizes a and b differ in at most (a + b) / 7 shingles.
    """
    count = max(5, (5 << _band(len(hashes))) // 16)
    while 7 * _withstands(hashes, count) <= 2 * len(hashes):
        count += 1 + count // 20
    return count


def _rare(hashes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    cell = hashes & np.uint64((1 << FREQUENT_BITS) - 1)
    return hashes[frequent[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 == 0]


def _meets_on_rare(rare: np.ndarray, n: int, band: int) -> bool:
    """Whether a set of ``n`` shingles shares a rare signature of the band with every similar set, smaller or larger.

    The larger of two similar sets has at most 4/3 the size of the other, so they differ in at most n / 3.
    """
    return 3 * _withstands(rare, _rare_count(band)) > n


def _parities(hashes: np.ndarray) -> bytes:
    """A bit for each value of the lowest hash bits: whether the set has an odd number of shingles with it.

    Two sets differ in at least as many shingles as bits. The two halves of a
    long row, combined by exclusive or, are the row of half the length.
    """
    cells = max(PARITIES, 4 << _band(len(hashes)))
    odd = np.bincount((hashes & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _folded(parities: bytes, length: int) -> np.ndarray:
    """The parities of fewer cells, in ``length`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(parities, np.uint64).reshape(-1, length // 8), axis=0)


def _digest(hashes: np.ndarray) -> tuple[int, int]:
    with np.errstate(over="ignore"):
        return int(hashes.sum().astype(np.int64)), int(mix(hashes + _TIMES).sum().astype(np.int64))


def _keyed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Key and shingles of each document, read one by one from the bytes of its batch."""
    for batch in batches:
        for key, text in zip(batch["key"].to_pylist(), batch["text"], strict=True):
            yield key, shingles(text.as_buffer().to_pybytes() if text.is_valid else b"")


def _frequent(documents: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest hash bits: whether shingles with it are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _keyed_sets(batches)
        while some := [found for _, found in islice(sets, ROWS)]:
            cells, n = np.unique(np.concatenate(some) & np.uint64((1 << FREQUENT_BITS) - 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "n": n.astype(np.int64)})

    one_in = max(1, documents.count() // SHOWN)
    some = documents.where(F.pmod(F.xxhash64("key"), F.lit(one_in)) == 0)
    cells = some.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN).select("cell").toPandas()
    marked = np.zeros(1 << FREQUENT_BITS, bool)
    marked[cells.cell.to_numpy(np.int64)] = True
    return np.packbits(marked, bitorder="little")


def _described(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Size, digest, histogram, parities and needed partitions of every document's set; none are needed where the rare shingles do."""

    names = ["key", "n", "high", "low", "cells", "odd", "needed"]
    schema = pa.schema(zip(names, [*[pa.int64()] * 4, *[pa.binary()] * 2, pa.int32()], strict=True))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _keyed_sets(batches)
        while some := list(islice(sets, ROWS)):
            rows = []
            for key, found in some:
                if len(found):
                    cells = np.bincount((found >> np.uint64(55)).astype(np.int64), minlength=CELLS)
                    needed = 0 if _meets_on_rare(_rare(found, frequent), len(found), _band(len(found))) else _needed(found)
                    rows.append((key, len(found), *_digest(found), np.minimum(cells, 255).astype(np.uint8).tobytes(), _parities(found), needed))
                else:
                    rows.append((key, 0, 0, 0, b"", b"", 0))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return documents.mapInArrow(describe, "key long, n long, high long, low long, cells binary, odd binary, needed int")


def _signer(frequent: np.ndarray, partitions: dict[int, int], buckets: int, hot: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives the signatures of all documents, packed by bucket; each hot one has a negative bucket of its own.

    A set enters its own band and, if a similar one may be there, the next.
    Sets that a task has met before are left out; their copies are linked anyway.
    """

    def pack(signs: list[np.ndarray], keys: list[np.ndarray], guests: list[np.ndarray]) -> pa.RecordBatch:
        sign, key, guest = map(np.concatenate, (signs, keys, guests))
        bucket = ((sign >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        if len(hot):
            name = bucket << 32 | sign.astype(np.uint32).astype(np.int64)
            bucket = np.where(np.isin(name, hot), ~np.searchsorted(hot, name), bucket)
        order = np.argsort(bucket, kind="stable")
        found, starts = np.unique(bucket[order], return_index=True)
        cut = lambda x: [part.tobytes() for part in np.split(x[order], starts[1:])]
        return pa.RecordBatch.from_pydict({"bucket": found, "signs": cut(sign.astype(np.uint32)), "keys": cut(key), "guests": cut(guest)})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[tuple[int, int]] = set()
        signs, keys, guests, held = [], [], [], 0
        for key, found in _keyed_sets(batches):
            if not len(found) or (digest := _digest(found)) in met:
                continue
            met.add(digest)
            own, rare = _band(len(found)), _rare(found, frequent)
            for band in (own, own + 1) if 4 * len(found) >= 3 << (own + 1) else (own,):
                if band in partitions:
                    sums = _projections(rare, _rare_count(band))
                    if partitions[band] and not _meets_on_rare(rare, len(found), band):
                        sums = np.concatenate([sums, _projections(found, partitions[band])])
                    signs.append(mix(sums + np.uint64(band)))
                    keys.append(np.full(len(sums), key, np.int64))
                    guests.append(np.full(len(sums), band > own))
                    held += len(sums)
            if held >= HELD:
                yield pack(signs, keys, guests)
                signs, keys, guests, held = [], [], [], 0
        if held:
            yield pack(signs, keys, guests)

    return sign


def _hot(documents: DataFrame, frequent: np.ndarray, partitions: dict[int, int], buckets: int) -> np.ndarray:
    """The hot signatures, each with its bucket in the upper half, estimated from a part of the documents.

    They are signed and counted in one step, so that a task needs only one Python worker.
    """
    sign = _signer(frequent, partitions, buckets, np.empty(0, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in sign(batches):
            signs = [np.frombuffer(x, np.uint32).astype(np.int64) for x in packed["signs"].to_pylist()]
            names = np.repeat(packed["bucket"].to_numpy(), [len(x) for x in signs]) << 32 | np.concatenate(signs)
            yield pa.RecordBatch.from_pydict(dict(zip(("sign", "n"), np.unique(names, return_counts=True), strict=True)))

    some = documents.where(F.pmod(F.xxhash64("key"), F.lit(ONE_IN)) == 0)
    counts = some.mapInArrow(count, "sign long, n long").groupBy("sign").agg(F.sum("n").alias("n"))
    return np.array(sorted(r.sign for r in counts.where(F.col("n") * ONE_IN > HOT).collect()), np.int64)


def _meetings(bucket: pd.DataFrame) -> pd.DataFrame:
    """Pairs with a common signature (``crowd`` null), and who is in a crowd with one signature.

    A crowd's pairs are only those of its least key with each other member. Of
    a hot signature, whose documents come in parts, only the members are told.
    """
    join = lambda column, kind: np.frombuffer(b"".join(bucket[column]), kind)
    if bucket.bucket.iloc[0] < 0:
        return pd.DataFrame({"crowd": bucket.bucket.iloc[0], "a": join("keys", np.int64), "b": join("keys", np.int64)})
    sign, key, guest = join("signs", np.uint32), join("keys", np.int64), join("guests", bool)
    order = np.lexsort((key, sign))
    sign, key, guest = sign[order], key[order], guest[order]
    starts = np.flatnonzero(np.concatenate(([True], sign[1:] != sign[:-1])))
    size = np.diff(starts, append=len(sign))
    large = np.repeat(size > CROWD, size)
    first, second = [], []
    for apart in range(1, min(CROWD, int(size.max()))):
        same = np.flatnonzero((sign[apart:] == sign[:-apart]) & ~large[apart:] & ~(guest[apart:] & guest[:-apart]))
        first.append(key[same])
        second.append(key[same + apart])
    members, least = key[large], np.repeat(key[starts], size)[large]
    pairs = pd.DataFrame({"a": np.concatenate([*first, least]), "b": np.concatenate([*second, members])}).drop_duplicates()
    crowd = pd.DataFrame({"crowd": np.int64(bucket.bucket.iloc[0]) << 32 | sign[large].astype(np.int64), "a": members, "b": members})
    return pd.concat([x.astype({"crowd": "Int64"}) for x in (pairs[pairs.a != pairs.b].assign(crowd=pd.NA), crowd)])[["crowd", "a", "b"]]


def _outsiders(crowd: pd.DataFrame, nearest: bool) -> Iterator[np.ndarray]:
    """Pairs of a crowd from different components whose parities allow a link, for one member after another.

    With ``nearest``, each member outside the largest component names only the
    pair that looks most alike; once those are checked and joined, few are left to
    name all their pairs. Of two blocks, only pairs across them count. Members of the largest component are never
    compared with each other, so a crowd that is nearly one component costs little.
    """
    group = crowd.component.to_numpy()
    found, counts = np.unique(group, return_counts=True)
    most = found[counts.argmax()]
    order = np.lexsort((crowd.n.to_numpy(), group == most))
    node, group, n, block = (crowd[c].to_numpy()[order] for c in ("node", "component", "n", "block"))
    odd = crowd.odd.to_numpy()[order]
    length = np.array([len(x) for x in odd])
    coarse, long = np.stack([_folded(x, length.min()) for x in odd]), length == length.max()
    fine, at = (np.stack([_folded(x, length.max()) for x in odd[long]]), np.cumsum(long) - 1) if not long.all() else (coarse, None)
    alone, outside = block.min() == block.max(), np.count_nonzero(group != most)
    above = np.searchsorted(n[:outside], n[:outside] * 4 // 3, "right")
    least, last = (np.searchsorted(n[outside:], x, side) + outside for x, side in ((-(-n[:outside] * 3 // 4), "left"), (n[:outside] * 4 // 3, "right")))
    for i in range(outside):
        others = np.r_[i + 1 : above[i], least[i] : last[i]]
        others = others[(group[others] != group[i]) & (alone | (block[others] != block[i]))]
        apart = np.bitwise_count(coarse[others] ^ coarse[i]).sum(axis=1, dtype=np.int64)
        if at is not None and long[i]:
            both = long[others]
            apart[both] = np.bitwise_count(fine[at[others[both]]] ^ fine[at[i]]).sum(axis=1, dtype=np.int64)
        allowed = 7 * apart <= n[others] + n[i]
        others, apart = others[allowed], apart[allowed]
        if nearest:
            others = others[np.argsort(apart, kind="stable")[:1]]
        yield np.sort(np.column_stack([np.full(len(others), node[i]), node[others]]), axis=1)


@F.pandas_udf(BooleanType())
def _may_link(left: pd.Series, right: pd.Series, n: pd.Series) -> pd.Series:
    """Whether two histograms differ by no more than similar sets of ``n`` shingles together do."""
    cells = [np.frombuffer(b"".join(side), np.uint8).reshape(-1, CELLS).astype(np.int16) for side in (left, right)]
    return pd.Series(7 * np.abs(cells[0] - cells[1]).sum(axis=1, dtype=np.int64) <= n.to_numpy())


@F.arrow_udf(BooleanType())
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether 100 times the common shingles reach 75 times all of them."""
    found, last, known = [], None, None
    for a, b in zip(left, right, strict=True):
        text = a.as_buffer().to_pybytes()
        if text != last:
            last, known = text, shingles(text)
        other = shingles(b.as_buffer().to_pybytes())
        common = len(np.intersect1d(known, other, assume_unique=True))
        found.append(100 * common >= 75 * (len(known) + len(other) - common))
    return pa.array(found, pa.bool_())


def _links(pairs: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs of nodes that are similar enough, checked on their texts."""
    side = lambda df, x: df.select([F.col(c).alias(f"{c}_{x}") for c in df.columns])
    a, b = side(nodes, "a"), side(nodes, "b")
    near = pairs.join(a, pairs.a == a.node_a).join(b, pairs.b == b.node_b)
    near = near.where(F.least("n_a", "n_b") * 4 >= F.greatest("n_a", "n_b") * 3).where(_may_link("cells_a", "cells_b", F.col("n_a") + F.col("n_b")))
    near = stored(near.select("a", "b"), "near-pairs")
    wanted = near.select(F.col("a").alias("key")).union(near.select(F.col("b").alias("key"))).distinct()
    texts = stored(documents.join(wanted, "key"), "near-texts")
    a, b = side(texts, "a"), side(texts, "b")
    both = near.join(b, near.b == b.key_b).join(a, near.a == a.key_a)
    return stored(both.where(_linked("text_a", "text_b")).select("a", "b").distinct(), "near-links")


def components(links: DataFrame) -> DataFrame:
    """The least node that each linked ``node`` can reach, as ``component``.

    Each round ties the larger neighbours of every node to its least neighbour,
    then the smaller ones, until all components are stars. The rounds grow with
    the logarithm of the longest path.
    """
    edges, before = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _apart(pairs: DataFrame, joined: DataFrame) -> DataFrame:
    """The pairs whose nodes are not yet in one component."""
    sides = pairs.join(joined.toDF("a", "of_a"), "a", "left").join(joined.toDF("b", "of_b"), "b", "left")
    return sides.where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _mixed(crowds: DataFrame, joined: DataFrame) -> DataFrame:
    """The crowds whose members are in several components; of those with the same members one.

    Crowds that share most members mostly have the same ``kind``, the least hash of a member.
    """
    placed = crowds.join(joined, "node", "left").select("crowd", "node", F.coalesce("component", "node").alias("component"))
    members = [F.sum(F.xxhash64(F.lit(seed), "node").cast("decimal(38,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    seen = placed.groupBy("crowd").agg(
        F.min("component").alias("least"), F.max("component").alias("most"), *members, F.count("*").alias("size"), F.min(F.xxhash64("node")).alias("kind")
    )
    differ = seen.where("least < most").groupBy("sum_1", "sum_2", "size", "kind").agg(F.min("crowd").alias("crowd"))
    return stored(placed.join(differ.select("crowd", "size", "kind"), "crowd"), "crowd-members")


def _dealt(crowds: DataFrame, sized: DataFrame) -> DataFrame:
    """The members of all crowds by the worker's group that compares them.

    Large crowds are dealt to workers as pairs of blocks. Small ones of one kind
    share a worker's group, which names a pair once however many crowds it is in.
    All crowds of a kind have a member in common, so they are no more than its signatures.
    A group gets each member of a kind once, with the list of its ``crowds`` there:
    crowds of a kind have mostly the same members, whose parities are long.
    """
    blocks = F.ceil(F.col("size") / MEMBERS).cast("int")
    dealt = crowds.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
    before = Window.partitionBy("kind").orderBy("crowd").rowsBetween(Window.unboundedPreceding, -1)
    small = crowds.where(F.col("size") <= MEMBERS).select("crowd", "size", "kind").distinct()
    turns = small.select("crowd", F.floor(F.coalesce(F.sum("size").over(before), F.lit(0)) / GATHERED).alias("turn"))
    dealt = dealt.join(turns, "crowd", "left")
    shared = F.pmod(F.xxhash64("kind", "turn"), F.lit(1 + crowds.count() // MEMBERS))
    dealt = dealt.withColumns({"alone": F.col("blocks") > 1, "dealt": F.when(F.col("blocks") > 1, F.col("crowd")).otherwise(shared)})
    return dealt.groupBy(*GROUP, "kind", "block", "node", "component").agg(F.collect_list("crowd").alias("crowds")).join(sized, "node")


def _compared(members: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The crowds of one kind: all as a single one if that makes no more pairs, else one by one."""
    crowd = np.concatenate(members.crowds.to_numpy())
    size = np.unique(crowd, return_counts=True)[1]
    if len(members) ** 2 <= (size**2).sum():
        yield members
        return
    member = np.repeat(np.arange(len(members)), members.crowds.map(len))[np.argsort(crowd, kind="stable")]
    for rows in np.split(member, np.cumsum(size)[:-1]):
        yield members.iloc[rows]


def _crowd_pairs(crowds: DataFrame, sized: DataFrame, nearest: bool) -> DataFrame:
    """The pairs that :func:`_outsiders` names."""

    def pair(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, held = [np.empty((0, 2), np.int64)], 0
        for _, members in pd.concat(parts).groupby("kind"):
            for crowd in _compared(members):
                for some in _outsiders(crowd, nearest):
                    pairs.append(some)
                    held += len(some)
                    if held >= HELD:
                        yield pd.DataFrame(np.concatenate(pairs), columns=["a", "b"]).drop_duplicates()
                        pairs, held = [np.empty((0, 2), np.int64)], 0
        yield pd.DataFrame(np.concatenate(pairs), columns=["a", "b"]).drop_duplicates()

    return _dealt(crowds, sized).groupBy(*GROUP).applyInPandas(pair, "a long, b long")


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The near-duplicate component of every document.

    Returns ``key``, ``n_shingles`` and ``component``, the least key that can be
    reached over links. Documents without words, null texts among them, link
    with nothing. Keys are whole numbers and should be unique; rows that share
    one may fall into one component, and rows without a key are left out. An empty
    table gives an empty one.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    frequent = _frequent(documents)
    sets = stored(_described(documents, frequent), "shingle-sets")
    bands = sets.where("n > 0").groupBy(F.floor(F.log2("n") + 1e-12).cast("int").alias("band")).agg(F.max("needed").alias("count"), F.sum("n").alias("n"), F.count("*").alias("sets")).collect()
    buckets = max(1, round(sum(r.n for r in bands) / BUCKET))
    partitions = {r.band: r["count"] for r in bands}
    hot = _hot(documents, frequent, partitions, buckets) if sum(r.sets for r in bands) > HOT else np.empty(0, np.int64)
    packed = documents.mapInArrow(_signer(frequent, partitions, buckets, hot), "bucket long, signs binary, keys binary, guests binary")
    packed = packed.withColumn("part", F.when(F.col("bucket") < 0, F.xxhash64("keys")).otherwise(0))
    met = stored(packed.groupBy("bucket", "part").applyInPandas(_meetings, "crowd long, a long, b long"), "meetings")

    same = ["high", "low", "n"]
    classes = stored(sets.where("n > 0").groupBy(*same).agg(F.min("key").alias("node")), "set-classes")
    classed = stored(sets.where("n > 0").join(classes, same).select("key", "node", "n", "cells", "odd"), "set-nodes")
    nodes = classed.where("key = node").select("node", "n", "cells")
    of = classed.select("key", "node")
    pairs = met.where("crowd is null").select("a", "b")
    if len(hot):
        members = met.where("crowd < 0").select("crowd", "b")
        pairs = pairs.union(members.join(members.groupBy("crowd").agg(F.min("b").alias("a")), "crowd").where("a < b").select("a", "b"))
    pairs = pairs.distinct()
    pairs = pairs.join(of.toDF("a", "x"), "a").join(of.toDF("b", "y"), "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    pairs = stored(pairs, "candidate-pairs")
    joined = components(_links(pairs.groupBy("b").agg(F.min("a").alias("a")), nodes, documents))

    crowds = met.where("crowd is not null").select("crowd", F.col("a").alias("key")).join(of, "key").select("crowd", "node").distinct()
    sized = classed.where("key = node").select("node", "n", "odd")
    for nearest in (True, False):
        crowds = _mixed(crowds.select("crowd", "node"), joined)
        apart = _crowd_pairs(crowds, sized, nearest)
        left = stored(apart.distinct() if nearest else _apart(pairs, joined).union(apart).distinct(), "pairs-apart")
        if left.take(1):
            joined = components(joined.toDF("a", "b").union(_links(left, nodes, documents)))

    found = classed.select("key", "node").join(joined, "node", "left").select("key", F.coalesce("component", "node").alias("component"))
    return sets.join(found.distinct(), "key", "left").select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "key").alias("component"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of the folder."""
    return near_duplicates(corpus_table(spark, folder, "documents")).withColumnRenamed("component", "component_id")
