"""Personal identifiers in text, also when they are disguised.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the
text as it is. A transducer then rewrites the text: look-alike letters and
digits of other scripts become ASCII, spelled digits become digits, and forms
such as ``(at)`` or `` dot `` become signs. It keeps for every rewritten piece
where it came from, so that identifiers found in the rewritten text are
reported at their place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.llm.common import corpus_table
from eodspark.session import ship_package

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: list[int]) -> bool:
    return (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers written plainly, each kind leftmost first without overlaps.

    The time grows in proportion to the text, whatever it holds.
    """
    found: list[Span] = []
    if "@" in text:
        end = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > end and text[start - 1] in _MAILBOX:
                start -= 1
            if start < m.start():
                end = m.end()
                found.append((start, end, "email"))
    for m in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) < 4 and int(part or 0) < 256 for x in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = [int(c) for c in m[0] if c not in " -"]
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return found


#: Digits from 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = """
zero one two three four five six seven eight nine
null eins zwei drei vier fünf sechs sieben acht neun
zéro un deux trois quatre cinq six sept huit neuf
cero uno dos tres cuatro cinco seis siete ocho nueve
""".split()
#: Letters that a pattern which ignores case takes for s, i, i and k.
_CASES = str.maketrans("ſıİ\u212a", "siik")
_DIGIT_OF = {word: str(i % 10) for i, word in reversed(list(enumerate(DIGIT_WORDS)))}
AT_WORDS = ("at", "arroba", "arobase")
DOT_WORDS = ("dot", "punkt", "point", "punto")
#: Domain endings that tell "ann at mail dot org" from "look at the dot on page one".
ENDINGS = "com org net edu gov info biz io eu de at ch fr be es mx ar uk us ca au".split()

#: Greek and Cyrillic letters and the Latin letters they look like.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα", "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXova", strict=True))
#: Scripts, signs and invisible characters that disguises draw on.
_FOREIGN = re.compile("[­Ͱ-֏٠-٩۰-۹०-९​-‍‐-―․⁠。﹒﹫﻿！-～\U0001d7ce-\U0001d7ff]")
_SIGNS = {"․": ".", "。": ".", "﹒": ".", "﹫": "@"} | dict.fromkeys("‐‑‒–—―", "-") | dict.fromkeys("­​‌‍⁠﻿", "")

_DIGIT = "(?:" + "|".join(sorted(_DIGIT_OF, key=len, reverse=True)) + r")\b"
_AT, _DOT, _ENDING = "|".join(AT_WORDS), "|".join(DOT_WORDS), "|".join(ENDINGS)
#: White space before a form, tried only where it begins, so that long gaps take no longer than others.
_GAP = r"(?<!\s)\s++"
_DOT_FORM = rf"(?:(?:{_GAP})?[(\[{{<]\s*(?:{_DOT}|\.)\s*[)\]}}>]\s*|{_GAP}(?:{_DOT})\s+)"
_REWRITTEN = re.compile(
    rf"(?P<digit>\b{_DIGIT})(?:[ -](?=(?:{_DIGIT})))?"
    rf"|(?P<at>(?:{_GAP})?[(\[{{<]\s*(?:{_AT}|@)\s*[)\]}}>]\s*|{_GAP}(?:{_AT})\s+(?=(?:[a-z0-9-]+{_DOT_FORM})+(?:{_ENDING})\b))"
    rf"|(?P<dot>{_DOT_FORM})"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_DIGIT}))"
    rf"|(?P<foreign>{_FOREIGN.pattern})",
    re.IGNORECASE,
)


@lru_cache(4096)
def _plain(char: str) -> str:
    """The ASCII character that a foreign one stands for, or itself."""
    if char in _SIGNS:
        return _SIGNS[char]
    if (digit := unicodedata.digit(char, None)) is not None:
        return str(digit)
    return LOOK_ALIKES.get(char) or (chr(ord(char) - 0xFEE0) if "！" <= char <= "～" else char)


def normalised(text: str) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The rewritten text and its pieces: start there, start and end in the source, whether it was changed."""
    parts: list[str] = []
    pieces: list[tuple[int, int, int, bool]] = []
    at = done = 0

    def put(new: str, start: int, end: int, changed: bool) -> None:
        nonlocal at
        # What was deleted leaves an empty piece, so that text around it counts as changed.
        if new or changed:
            parts.append(new)
            pieces.append((at, start, end, changed))
            at += len(new)

    for m in _REWRITTEN.finditer(text):
        put(text[done : m.start()], done, m.start(), False)
        done = m.end()
        if m["digit"]:
            put(_DIGIT_OF[m["digit"].translate(_CASES).lower()], m.start(), m.end("digit"), True)
        elif m["foreign"]:
            put(new := _plain(m[0]), m.start(), done, new != m[0])
        else:
            put("@" if m["at"] else "." if m["dot"] else "+", m.start(), done, True)
    put(text[done:], done, len(text), False)
    return "".join(parts), pieces


def disguised_identifiers(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show only after rewriting, at their place in the source.

    One that overlaps a plain identifier of its kind is left out, unless it is
    an address that starts or ends further out.
    """
    new, pieces = normalised(text)
    if not any(p[3] for p in pieces):
        return []
    starts = [p[0] for p in pieces]
    found = []
    for start, end, kind in plain_identifiers(new):
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        if any(p[3] for p in pieces[first : last + 1]):
            at, source, _, changed = pieces[first]
            start = source if changed else source + start - at
            at, source, stop, changed = pieces[last]
            end = stop if changed else source + end - at
            inner = (start, end) if kind == "email" else (end - 1, start + 1)
            if not any(k == kind and a <= inner[0] and inner[1] <= b for a, b, k in plain):
                found.append((start, end, kind))
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])


def with_identifiers(documents: DataFrame, text: str = "text", out: str = "identifiers") -> DataFrame:
    """Add the identifiers of every whole text, by start and then kind.

    Each has its kind, start and end (code points, end exclusive) and whether
    it was disguised. Null and empty texts have none. A column already named
    ``out`` is replaced.
    """
    ship_package(documents.sparkSession)

    @F.arrow_udf("array<struct<kind string, start int, end int, disguised boolean>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                source = value.as_py() or ""
                plain = plain_identifiers(source)
                spans = [(*s, False) for s in plain] + [(*s, True) for s in disguised_identifiers(source, plain)]
                spans.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
                rows.append([{"kind": k, "start": a, "end": b, "disguised": d} for a, b, k, d in spans])
            yield pa.array(rows, pa.list_(_SPAN))

    return documents.withColumn(out, find(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def identifier_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Count and list the identifiers of every document."""
    found = with_identifiers(corpus_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("identifiers", lambda s: ~s.disguised)
    count = lambda kind: F.size(F.filter("identifiers", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("identifiers")).alias("spans"))
