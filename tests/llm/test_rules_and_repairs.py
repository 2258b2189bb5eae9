"""URL rules, filter orders and conversation repairs against brute force.

All addresses, texts and turns here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from heapq import heappop, heappush
from itertools import permutations

import pytest

from eodspark.llm import conversations, filter_audit, url_rules

PAGES = "page_id long, url string, host string, rule int"


def _judged(url: str | None, rules) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate({c: c + 32 for c in range(65, 91)}), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_verdicts_match_brute_force(spark):
    pick = random.Random(4).choice
    hosts = ["example.net", "a.EXAMPLE.net", "net", "example.com", "x.y.example.com", "badexample.com", "example.org", "", "ÄB.net", "example.net:80", "example.net."]
    paths = ["", "/", "/en/", "/en", "/en/1", "/de/a/b", "/fr/x", "//", "/en//x", "/" + "d/" * 300]
    urls = [pick(["http://", "https://", "", "://"]) + pick(hosts) + pick(paths) + pick(["", "?a=://b", "#top", "?"]) for _ in range(400)]
    urls += [None, "", "no address", "http://a\nb.net/x", urls[0]]
    rows = [(i, u, "kept out", 7) for i, u in enumerate(urls)] + [(0, urls[0], None, None), (None, urls[1], None, None)]
    pages = spark.createDataFrame(rows, PAGES)
    deeper = [("example.net", "/en/1/", "block"), ("y.example.com", "/de/a/", "allow"), ("example.org", "/", "block")]
    for rules in (url_rules.RULES, url_rules.RULES + deeper):
        table = spark.createDataFrame(rules + [("", "/", "block"), (None, "/", "block"), ("com", None, "block")], "host string, path string, verdict string")
        found = Counter(map(tuple, url_rules.url_verdicts(pages, table).collect()))
        assert found == Counter((r[0], *_judged(r[1], rules)) for r in rows)
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_rules.url_verdicts(pages, none).collect()} == {"allow"}
    assert url_rules.url_verdicts(pages.where("false"), none).count() == 0


def test_conflicting_rules_block(spark):
    rules = spark.createDataFrame([("a.b", "/", v) for v in ("allow", "block", "allow")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://A.b/c")], "page_id long, url string")
    assert url_rules.url_verdicts(pages, rules).first()[1:] == ("a.b", "/c", "a.b/", "block")


def _failures(rows) -> list[set]:
    """The filters that each document fails, one by one."""
    out = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text),
            "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows),
        }
        out.append({k for k, failed in tests.items() if failed})
    return out


def test_filter_orders_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_A_TASK", 7)
    pick = random.Random(2)
    texts = [" ".join(pick.choices(["one", "Two", "$3", "four\t", "é", "SIX", *map(str, range(400))][: 2 + 9 * (i % 40)], k=pick.choice([3, 230]))) for i in range(60)]
    rows = [(i, pick.choice(texts), pick.choice(["en", "de", None])) for i in range(300)]
    rows += [(400 + i, "the same text", "en") for i in range(50)] + [(500, None, "en"), (501, "", None), (None, "", "fr"), (None, "the same text", "en"), (502, "Q" * 40_000, "de")]
    rows += [rows[3], (7, "another text with this id", "de")]
    quality = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 600, 2)}
    documents = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, part string, bits int").repartition(5)
    labels = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in quality.items()] + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")

    failed = _failures(rows)
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    expected, shares = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for row, fails in zip(rows, failed, strict=True):
            part, (good, toxic) = row[2] or "", quality.get(row[0], (False, False))
            for step, letter in enumerate(order, 1):
                seen = expected.setdefault((part, order, step), Counter())
                gone = bool(fails & set(order[: step - 1]))
                here = letter in fails and not gone
                seen["kept"] += not gone and not here
                seen["redundant"] += letter in fails and gone
                seen["unique_fails"] += fails == {letter}
                seen["removed"] += here
                seen["good_lost"] += here and good
                seen["toxic_lost"] += here and toxic
                shares[part, letter] += here
    found = {(r.part, r.filter_order, r.step): r for r in filter_audit.order_effects(filter_audit.failure_counts(documents, labels)).collect()}
    assert found.keys() == expected.keys()
    for at, row in found.items():
        assert [row[c] for c in names] == [expected[at][c] for c in names], at
        assert row.shapley == shares[at[0], at[1][at[2] - 1]]
    assert filter_audit.order_effects(filter_audit.failure_counts(documents.where("false"), labels)).count() == 0


def _cheapest(roles, faults) -> tuple[int, str]:
    """All edit sequences by cost, then alphabetically, until one gives a sound conversation."""
    queue = [(0, "", 0, "")]
    while True:
        cost, audit, at, said = heappop(queue)
        if at == len(roles) and re.fullmatch("(s?(ua)+)?", said):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", said):
            continue
        moves = [("I", 5, 0, r) for r in "ua"]
        if at < len(roles):
            extra = 5 * (faults[at] == "t")
            moves.append(("D", 2, 1, ""))
            if faults[at] not in "bd":
                moves += [("K", extra, 1, roles[at] or "?")] + [("R", 1 + extra, 1, r) for r in "ua"]
        for edit, price, step, role in moves:
            heappush(queue, (cost + price, audit + edit, at + step, said + role))


@pytest.mark.parametrize("seed", range(6))
def test_repairs_are_the_cheapest(seed):
    pick = random.Random(seed)
    for _ in range(60):
        n = pick.randrange(8)
        roles, faults = [pick.choice(["s", "u", "u", "a", "a", "", "x"]) for _ in range(n)], "".join(pick.choices("bdt..", k=n))
        assert conversations.cheapest_repair(roles, faults) == _cheapest(roles, faults), (roles, faults)


def test_a_very_long_conversation_is_searched_quickly():
    pick = random.Random(3)
    n = 60_000
    cost, audit = conversations.cheapest_repair(pick.choices("suaaux", k=n), "".join(pick.choices("bdt....", k=n)))
    assert cost > n / 4 and len(audit) >= n


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "user", "Hello.", 5), (1, 3, "user", "Hello.", 5), (1, 4, "assistant", "Cut sh", 5), (1, 5, "assistant", "Yes!\n", 5),
        (2, None, "system", "Be kind.", 5), (2, 0, "user", "Why?", 5),
        (3, 1, None, None, 5), (None, 1, "user", "Who?", 5), (None, 1, "user", "Who?", 5), (None, 2, "assistant", "I.", 5),
        (5, 0, "user", "x" * 100_000 + "?", 5), (5, 1, "assistant", "No.", 5),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(4)
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    audits = conversations.audited(turns, ids)
    assert {r.conv_id: tuple(r)[1:] for r in audits.collect()} == {
        1: (2, 0, 1, 1, 2, 4, "KDDK"),
        2: (0, 0, 0, 0, 0, 2, "RR"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 0, ""),
        5: (0, 0, 0, 0, 0, 0, "KK"),
        None: (0, 0, 1, 0, 1, 2, "KDK"),
    }
    repaired = sorted(map(tuple, conversations.repaired_turns(turns, audits).where("conv_id = 1").collect()))
    assert repaired == [(1, 0, "user", "Hello."), (1, 1, "assistant", "Yes!\n")]
    assert conversations.repair_report(turns.where("false"), ids.where("false")).count() == 0
