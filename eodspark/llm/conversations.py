"""Repairing conversations whose turns were lost, repeated or cut short.

A sound conversation is an optional system turn followed by pairs of a user's
and an assistant's turn. The cheapest edits that make one are found by
iterative-deepening A*: a depth-first search tries the edits of each turn in
alphabetical order under a cost bound, and the bound rises until a path is
accepted. States that failed are kept with the cost that was left there, so no
part of a conversation is searched twice for nothing.

The search sees one letter a turn; texts are only read again to write the
repaired conversation, in a stream of turns sorted by Spark. Neither step holds
the texts of a conversation, so a very long one takes time but little memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from eodspark.session import ship_package

USER, ASSISTANT = "user", "assistant"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: What a turn that was cut short adds unless it is deleted.
CUT_SHORT = 5

BLANK, DUPLICATE, TRUNCATED, SOUND, ABSENT = "bdt.-"
_LEGAL = {"su", "ua", "au"}

# Where a conversation stands: nothing said, a system turn, a question, an answer.
_START, _OPENED, _ASKED, _ANSWERED = range(4)
_STEPS = {(_START, "s"): _OPENED} | {(s, "u"): _ASKED for s in (_START, _OPENED, _ANSWERED)} | {(_ASKED, "a"): _ANSWERED}
_DUE = {_START: USER, _OPENED: USER, _ASKED: ASSISTANT, _ANSWERED: USER}
_ENDS = {_START, _ANSWERED}


def _least_costs(roles: Sequence[str], faults: Sequence[str]) -> tuple[list[int], list[int]]:
    """The least cost of the turns from each place on, by whether a user or an assistant is due.

    This is the search's estimate. It solves an easier task, in which system
    turns are never kept and a conversation may stop anywhere.
    """
    user, assistant = [0], [0]
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        if fault in (BLANK, DUPLICATE):
            new = (user[-1] + COSTS[DELETE], assistant[-1] + COSTS[DELETE])
        else:
            extra = CUT_SHORT if fault == TRUNCATED else 0
            new = (
                min(user[-1] + COSTS[DELETE], assistant[-1] + extra + (role != "u")),
                min(assistant[-1] + COSTS[DELETE], user[-1] + extra + (role != "a")),
            )
        user.append(min(new[0], new[1] + COSTS[INSERT]))
        assistant.append(min(new[1], new[0] + COSTS[INSERT]))
    return user[::-1], assistant[::-1]


def cheapest_repair(roles: Sequence[str], faults: Sequence[str]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones the first in ASCII order.

    ``roles`` has the first letter of each turn's role, ``faults`` its fault.
    """
    n = len(roles)
    if not n:
        return 0, ""
    user, assistant = _least_costs(roles, faults)

    def estimate(at: int, state: int) -> int:
        if state == _START:
            # Keeping a system turn saves its deletion, once.
            return max(0, user[at] - COSTS[DELETE])
        return assistant[at] if state == _ASKED else user[at]

    def moves(at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Edit, its cost, and the place and state after it, in ASCII order of the edits."""
        due = _STEPS[state, _DUE[state][0]]
        if at < n:
            yield DELETE, COSTS[DELETE], at + 1, state
        yield INSERT, COSTS[INSERT], at, due
        if at < n and faults[at] not in (BLANK, DUPLICATE):
            extra = CUT_SHORT if faults[at] == TRUNCATED else 0
            if (state, roles[at]) in _STEPS:
                yield KEEP, COSTS[KEEP] + extra, at + 1, _STEPS[state, roles[at]]
            yield REROLE, COSTS[REROLE] + extra, at + 1, due

    #: For each place and state the most that was left to spend when it failed.
    failed = [-1] * (4 * n + 4)
    bound = estimate(0, _START)
    while True:
        beyond: int | None = None
        path: list[str] = []
        open_states = [(0, _START, bound, moves(0, _START))]
        while open_states:
            at, state, left, untried = open_states[-1]
            for edit, cost, to, new in untried:
                rest = left - cost
                short = max(estimate(to, new), failed[4 * to + new] + 1) - rest
                if short > 0:
                    beyond = short if beyond is None else min(beyond, short)
                    continue
                path.append(edit)
                if to == n and new in _ENDS:
                    return bound - rest, "".join(path)
                open_states.append((to, new, rest, moves(to, new)))
                break
            else:
                failed[4 * at + state] = max(failed[4 * at + state], left)
                open_states.pop()
                if path:
                    path.pop()
        bound += beyond


def apply_edits(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of the repaired turns, as a stream."""
    turns, state = iter(turns), _START
    for edit in audit:
        if edit == INSERT:
            role, text = _DUE[state], ""
        else:
            role, text = next(turns)
            if edit == DELETE:
                continue
            if edit == REROLE:
                role = _DUE[state]
        yield role, text
        state = _STEPS[state, role[0]]


def _filled(turns: DataFrame) -> DataFrame:
    """The turns with nulls as one space, and a digest that orders those of one number."""
    texts = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    return turns.select("conv_id", "turn", *texts).withColumn("same", F.md5("text"))


def _with_faults(turns: DataFrame) -> DataFrame:
    """The first fault of each turn, without its text."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    ends = _filled(turns).select("conv_id", "turn", "role", "same", last.alias("last"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "same").orderBy(F.col("turn").asc_nulls_first())) > 1
    cut = ~F.col("last").isin(".", "!", "?")
    fault = F.when(F.col("last") == "", BLANK).when(seen, DUPLICATE).when(cut, TRUNCATED).otherwise(SOUND)
    return ends.withColumn("fault", fault).drop("last")


def _together(df: DataFrame, *first: Column) -> DataFrame:
    """Each conversation in one partition, in one piece and in order; the sort spills where it must."""
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.col("turn").asc_nulls_first(), "role", "same")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Conversation ids with an iterator over their rows, across batches."""
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterable[tuple], types: list[pa.DataType], names: list[str], size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as batches of about ``size`` characters."""
    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk, strict=True), types, strict=True)], names)

    chunk, held = [], 0
    for row in rows:
        chunk.append(row)
        held += 100 + sum(len(v) for v in row if isinstance(v, str))
        if held > size:
            yield batch()
            chunk, held = [], 0
    if chunk:
        yield batch()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
AUDIT = [*COUNTS, "audit"]


def _audit(rows: Iterable[tuple]) -> tuple:
    """The audit of one conversation from its ids, turn numbers, first letters of roles and faults."""
    roles: list[str] = []
    faults: list[str] = []
    first = last = None
    numbers = 0
    for _, turn, role, fault in rows:
        if fault != ABSENT:
            roles.append(role)
            faults.append(fault)
            if turn is not None and turn != last:
                first, last, numbers = turn if first is None else first, turn, numbers + 1
    gaps = last - first + 1 - numbers if numbers else 0
    illegal = sum(a + b not in _LEGAL for a, b in pairwise(roles))
    return gaps, *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_repair(roles, faults)


def audited(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``gaps`` counts
    the numbers missing between its first and last turn; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault, and
    ``illegal`` neighbours whose roles do not follow each other. ``cost`` and
    ``audit`` come from :func:`cheapest_repair`.

    Turns without a number come first, and those of one number by role and then
    by a digest of the text. A null role or text counts as one space. Repeated
    rows are duplicates. Turns without ``conv_id`` form one conversation.
    ``conversations`` may name ids to report even if they have no turn left,
    with zeros and an empty audit. Other columns play no part.
    """
    ship_package(turns.sparkSession)
    rows = _with_faults(turns)
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("fault", F.lit(ABSENT)), allowMissingColumns=True)
    kind = rows.schema["conv_id"]
    key = to_arrow_type(kind.dataType)

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv, *_audit(group)) for conv, group in _conversations(batches))
        return _batches(found, [key, *[pa.int64()] * len(COUNTS), pa.string()], ["conv_id", *AUDIT])

    schema = f"conv_id {kind.dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string"
    letters = _together(rows).select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault")
    return letters.mapInArrow(audit, schema)


def _beside_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """Each conversation's audit, followed by its turns in order."""
    heads = audits.select("conv_id", F.struct(*AUDIT).alias("found"))
    rows = _filled(turns).unionByName(heads, allowMissingColumns=True)
    return _together(rows, F.col("found").isNull()).select("conv_id", "role", "text", "found")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, audit and repaired turns of each conversation."""
    for conv, rows in _conversations(batches):
        found = next(rows)[3]
        yield conv, found, apply_edits(found["audit"], ((role, text) for _, role, text, _ in rows))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``.

    ``audits`` comes from :func:`audited` over the same turns.
    """
    kind = turns.schema["conv_id"].dataType
    key = to_arrow_type(kind)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, i, *turn) for conv, _, repaired in _repairs(batches) for i, turn in enumerate(repaired))
        return _batches(rows, [key, pa.int64(), pa.string(), pa.string()], ["conv_id", "turn", "role", "text"])

    return _beside_audits(turns, audits).mapInArrow(repair, f"conv_id {kind.simpleString()}, turn long, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The audit of every conversation with the SHA-256 of its repaired text.

    The text is each turn's ``role:text``, joined by newlines. Arguments and
    odd cases are those of :func:`audited`.
    """
    audits = audited(turns, conversations)
    kind = audits.schema["conv_id"].dataType
    key = to_arrow_type(kind)

    def digest(repaired: Iterable[tuple[str, str]]) -> str:
        total = sha256()
        for i, (role, text) in enumerate(repaired):
            total.update(f"{chr(10) * (i > 0)}{role}:{text}".encode())
        return total.hexdigest()

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, *(found[c] for c in AUDIT), digest(repaired)) for conv, found, repaired in _repairs(batches))
        return _batches(rows, [key, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()], ["conv_id", *AUDIT, "repaired_sha256"])

    schema = f"conv_id {kind.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, repaired_sha256 string"
    return _beside_audits(turns, audits).mapInArrow(report, schema)
