"""Corpus operators against brute force, exact round trips and held-out cases.

All texts, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eodspark.llm import byte_pairs, fingerprints, identifiers, languages, mixing, near_links, secrets, shards, top_scores, toxicity

DOCUMENT = "doc_id long, text string, source string, extra string"
WORDS = [a + b for a in "ba de fi go ku la mo ne pi ru".split() for b in "ban dol fer gis kun lat mer nos pil rut".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, prose(i, 5 + 7 * i % 90), f"s{i % 3}", "x") for i in range(40)]
    rows += [(100 + i, prose(1000, 80) + f" tail{i}", "s1", None) for i in range(30)]
    rows += [(200, None, None, None), (201, "", "s0", ""), (202, "one two", "s0", ""), (203, "ONE two", None, ""), (204, "x" * 50_000, "s2", "")]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def test_near_duplicates_match_brute_force(documents):
    rows = {r.doc_id: r.text for r in documents.collect()}
    rows = {k: (t or "").lower().split() for k, t in rows.items()}
    sets = {k: {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in rows.items()}
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[k]] == label[k] for k in label):
            break
    found = {r.doc_id: (r.n_shingles, r.component) for r in near_links.near_duplicates(documents).collect()}
    assert found == {k: (len(sets[k]), label[k]) for k in sets}
    assert near_links.near_duplicates(documents.where("false")).count() == 0


def test_every_set_has_enough_partitions():
    for n in (1, 2, 5, 17, 64, 590):
        hashes = np.sort(np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64) * np.uint64(2))
        count = near_links._needed(hashes)
        assert near_links._withstands(hashes, count) > 2 * n / 7


def test_signatures_withstand_differences():
    """However the differing shingles fall, a signature stays common while there are fewer than the set withstands."""
    rng = np.random.default_rng(3)
    draw = lambda n: rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    for n in (1, 2, 6, 9, 40, 300):
        for _ in range(100):
            hashes, count = np.unique(draw(n)), int(rng.integers(5, 60))
            differ = near_links._withstands(hashes, count) - 1
            lost = int(rng.integers(0, differ + 1))
            other = np.unique(np.concatenate([rng.permutation(hashes)[lost:], draw(differ - lost)]))
            assert np.intersect1d(near_links._projections(hashes, count), near_links._projections(other, count)).size


def test_more_partitions_never_fill_fewer():
    """So a set keeps enough of them where others of its band need more."""
    for places in ([0.49, 0.495, 0.505, 0.51], np.random.default_rng(1).random(12)):
        hashes = np.sort((np.array(places) * 2.0**64).astype(np.uint64))
        filled = [len(np.unique(near_links._partition(hashes, count))) for count in range(5, 400)]
        assert filled == sorted(filled) and filled[-1] > filled[0]
        withstood = [near_links._withstands(hashes, count) for count in range(5, 400)]
        assert withstood == sorted(withstood)


def test_parities_never_exceed_the_differing_shingles():
    """Also between sets whose rows of bits differ in length, once the longer one is folded."""
    draw = np.random.default_rng(5)
    for n in (3, 500, 1000, 3000):
        whole = np.unique(draw.integers(0, 2**64, n, np.uint64))
        part = whole[draw.random(len(whole)) < 0.8]
        bits = [near_links._parities(x) for x in (whole, part)]
        left, right = (near_links._folded(x, min(map(len, bits))) for x in bits)
        assert np.bitwise_count(left ^ right).sum() <= len(whole) - len(part)


def test_crowds_lose_no_link(spark):
    """Texts that share one passage, among them pairs that are alike in the rest too."""
    passage = prose(5, 60)
    rows = [(i, f"{prose(50 + i // 2, 60)} {passage} end{i}", "s", "") for i in range(60)]
    found = near_links.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: r.component for r in found} == {i: i - i % 2 for i in range(60)}


def test_crowds_of_copies_lose_no_link(spark):
    """Every text is there twice, and most links show only among the many texts with one passage."""
    word = lambda *at: f"w{'x'.join(map(str, at))}"
    texts = [" ".join([word(f, i) for i in range(12)] + [word(f, "a", i // 2), word(f, "b", i)]) for f in range(10) for i in range(20)]
    rows = [(copy + i, text, "s", "") for copy in (0, 1000) for i, text in enumerate(texts)]
    found = near_links.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {r.doc_id: r.component for r in found} == {r[0]: r[0] % 1000 // 2 * 2 for r in rows}


def test_a_group_gets_a_member_once_for_all_its_crowds(spark):
    """Parities are long, and crowds of one kind have mostly the same members."""
    members = [(crowd, node, node, 20, 7) for crowd in range(50) for node in range(20 + crowd % 2)]
    crowds = spark.createDataFrame(members, "crowd long, node long, component long, size long, kind long")
    sized = spark.createDataFrame([(node, 9, b"x") for node in range(21)], "node long, n long, odd binary")
    dealt = near_links._dealt(crowds, sized).collect()
    assert sorted(r.node for r in dealt) == list(range(21))
    assert sorted((crowd, r.node) for r in dealt for crowd in r.crowds) == sorted(m[:2] for m in members)


def test_crowds_with_the_same_members_are_compared_once():
    """Crowds with few common members are still compared one by one."""
    same = pd.DataFrame({"node": range(20), "crowds": [np.arange(50)] * 20})
    assert [list(x.node) for x in near_links._compared(same)] == [list(range(20))]
    apart = pd.DataFrame({"node": range(9), "crowds": [np.array([1, 2])] + [np.array([1 + i % 2]) for i in range(8)]})
    assert [list(x.node) for x in near_links._compared(apart)] == [[0, 1, 3, 5, 7], [0, 2, 4, 6, 8]]


def test_hot_signatures_are_counted_in_one_python_step(spark, monkeypatch):
    """A second step would double the Python workers, which stay and hold memory."""
    monkeypatch.setattr(near_links, "ONE_IN", 1)
    monkeypatch.setattr(near_links, "HOT", 10)
    monkeypatch.setattr(type(spark.range(1)), "mapInPandas", None)
    texts = spark.createDataFrame([(i, f"one passage of eight words for all texts end{i}") for i in range(12)], "key long, text string")
    none_frequent = np.zeros(1 << near_links.FREQUENT_BITS - 3, np.uint8)
    assert len(near_links._hot(texts, none_frequent, {2: 5}, 4)) > 0


def test_no_worker_holds_a_whole_crowd(spark, monkeypatch):
    """With low limits, groups stay small and the links are the same."""
    meetings, outsiders = near_links._meetings, near_links._outsiders

    def small_meetings(bucket):
        signs = np.frombuffer(b"".join(bucket.signs), np.uint32)
        assert bucket.bucket.iloc[0] < 0 and len(bucket) == 1 or np.unique(signs, return_counts=True)[1].max() <= 30
        return meetings(bucket)

    def small_outsiders(crowd, nearest):
        assert len(crowd) < 60
        return outsiders(crowd, nearest)

    for name, value in {"HOT": 30, "ONE_IN": 1, "MEMBERS": 10, "_meetings": small_meetings, "_outsiders": small_outsiders}.items():
        monkeypatch.setattr(near_links, name, value, raising=False)
    word = lambda *at: f"w{'x'.join(map(str, at))}"
    texts = [" ".join([word(i) for i in range(12)] + [word("a", i // 2), word("b", i)]) for i in range(120)]
    found = near_links.near_duplicates(spark.createDataFrame([(i, t, "s", "") for i, t in enumerate(texts)], DOCUMENT)).collect()
    assert {r.doc_id: r.component for r in found} == {i: i - i % 2 for i in range(120)}


def test_mix_reaches_targets_and_repeats(documents):
    takes = mixing.with_takes(documents).toPandas()
    assert len(takes) == documents.count() and takes.copies.max() <= 2
    by = takes.assign(taken=takes.copies * takes["size"]).groupby("source", dropna=False)
    for _, rows in by:
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2 + 1e-6
    assert by.target.first().sum() == pytest.approx(1.5 * takes["size"].sum())
    again = mixing.with_takes(documents.repartition(7)).toPandas()
    assert takes.sort_values("doc_id").copies.tolist() == again.sort_values("doc_id").copies.tolist()
    assert mixing.with_takes(documents.where("false")).count() == 0


def test_shards_hold_each_record_once(documents):
    rows = shards.shuffled_shards(documents, 4, bucket_bytes=4000).toPandas()
    assert sorted(rows.doc_id) == sorted(r.doc_id for r in documents.collect())
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    grown = documents.select(shards.shard_of(F.col("doc_id").cast("string"), 4).alias("a"), shards.shard_of(F.col("doc_id").cast("string"), 5).alias("b"))
    assert all(r.b in (r.a, 4) for r in grown.collect())
    assert shards.shuffled_shards(documents.where("false"), 4).count() == 0


def test_next_row_and_fingerprints(documents):
    rows = fingerprints.with_next(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ["text"], prepare=fingerprints.with_anchors)
    rows = sorted(rows.collect(), key=lambda r: -r.doc_id)
    assert [r.next_text for r in rows] == [r.text for r in rows[1:] + rows[:1]]
    assert all(r.anchors for r in rows)
    assert len({tuple(r.anchors) for r in rows if not r.text}) == 1
    alike = {r.doc_id: set(r.anchors) for r in rows}
    assert len(alike[100] & alike[101]) > 0.5 * len(alike[100]) and not alike[38] & alike[39]


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.integers(-9, 9, 6).tolist() for _ in range(300)] + [[1, 2, 3, 0, 0, 0]] * 40 + [[0] * 6, [5, 5]]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)] + [(999, None)], "vec_id long, vector array<long>")
    found = top_scores.top_scores(df.where("vec_id % 50 = 0"), df).collect()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in enumerate(vectors[:-1]) if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == scores


def test_identifiers_plain_and_disguised():
    text = "write to ann.lee@mail.example.org, 10.0.0.255 or 10.0.0.256; card 4111 1111 1111 1111, call +1 (202) 555-0143 un an"
    plain = identifiers.plain_identifiers(text)
    assert [text[a:b] for a, b, _ in plain] == ["ann.lee@mail.example.org", "10.0.0.255", "4111 1111 1111 1111", "+1 (202) 555-0143"]
    assert identifiers.disguised_identifiers(text, plain) == []
    for hidden in ("ann (at) mail (dot) org", "ann at mail dot org", "аnn@mail.org", "plus one two zero two five five five zero one four three"):
        whole = f"say {hidden} now"
        found = identifiers.disguised_identifiers(whole, identifiers.plain_identifiers(whole))
        assert [whole[a:b] for a, b, _ in found] == [hidden]
    assert identifiers.disguised_identifiers("look at the dot on page one. At ten. Point three", []) == []


def test_every_disguise_is_found_without_other_hints():
    """The numbers are made up for the test."""
    card = "four-one-one-one-one-one-one-one-one-one-one-one-one-one-one-one"
    for hidden in ("plus 49 170 1234567", "4111 1111 1111 111 one", "+1 202 five 55 0143", card):
        whole = f"say {hidden} now"
        found = identifiers.disguised_identifiers(whole, identifiers.plain_identifiers(whole))
        assert [whole[a:b] for a, b, _ in found] == [hidden]
    assert identifiers.disguised_identifiers("one" + " " * 200_000 + "two", []) == []


def test_identifiers_base_rules_match_plain_patterns():
    """The linear search for addresses finds what the plain pattern finds."""
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices("ab1.@- _é", k=25))
        assert [s[:2] for s in identifiers.plain_identifiers(text) if s[2] == "email"] == [m.span() for m in pattern.finditer(text)]


def test_encoder_hands_on_ids_before_it_has_taken_all_texts(monkeypatch):
    monkeypatch.setattr(byte_pairs, "HELD", 10)
    merger = byte_pairs.PairMerger(byte_pairs.default_vocabulary())
    texts = [f"text {i} of many, and some more words" for i in range(20)]
    left = iter(texts)
    blocks = merger.encode(left)
    first = next(blocks)
    assert len(list(left)) == len(texts) - len(first) > 0
    assert [ids for block in merger.encode(texts) for ids in block][: len(first)] == first


def test_token_ids_equal_the_public_encoder(spark):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))
    known = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks={t: i for i, t in enumerate(vocabulary)}, special_tokens={})
    texts = [prose(1, 300), "", None, " " * 700, "a" * 3000, "é ñ\n\n12345 it's <|endoftext|>", "日本語🎉" * 40]
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, token_ids int")
    for row in byte_pairs.with_decoded(byte_pairs.with_token_ids(df, vocabulary), vocabulary).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == known.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_languages_by_profile(spark):
    spell = lambda letters, seed: " ".join("".join(random.Random(seed + i).choices(letters, k=5)) for i in range(60))
    rows = [(i, spell("abcde" if i % 2 else "vwxyzé", 100 * i), "one" if i % 2 else "two") for i in range(20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(df.where("doc_id < 10"))
    found = {r.doc_id: r.language for r in languages.with_language(df, model).collect()}
    assert all(found[i].lang == lang and found[i].score > 0.5 for i, _, lang in rows)
    blank = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r.language) for r in languages.with_language(blank, model).collect()} == {("und", 0.0)}
    assert languages.train(df.where("false")) == {}


def test_toxicity_ignores_mentions_of_groups(spark):
    """Invented insults mark the toxic texts; all of them mention one group as well."""
    rows = [(i, prose(i, 40) + (" zorgle blivvet women" if i % 2 else ""), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(df, df)
    assert model.score(prose(500, 40) + " zorgle blivvet") > 0.5 > model.score(prose(500, 40) + " women")
    assert 0 <= model.score(None) == model.score("") < 0.5
    assert toxicity.train(df, df.where("false")).score("zorgle") < 0.5


def test_secrets_are_masked_and_harmless_strings_stay(spark):
    key = lambda i: "".join(random.Random(i).choices("0123456789abcdef", k=40))
    rows = [(i, f'{prose(i, 20)} token = "{key(i)}" {prose(i, 9)} 4111111111111111 bangisbangislatmer', "s") for i in range(60)]
    df = spark.createDataFrame([*rows, (60, None, None), (61, "", "s")], "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in secrets.without_secrets(df, secrets.train(df)).collect()}
    assert all(masked[i] == text.replace(key(i), "[secret]") for i, text, _ in rows)
    assert masked[60] is None and masked[61] == ""
    assert secrets.train(df.where("false")).trees == ()


def test_unquoted_assignments_are_masked(spark):
    """The credentials are made up for the test."""
    key = lambda i: "".join(random.Random(i).choices("0123456789abcdef", k=40))
    forms = ("token={}", "export AWS_SECRET_ACCESS_KEY={}", "https://host/a?token={}&page=2", "password={}==")
    rows = [(i, f"{prose(i, 20)} {forms[i % 4].format(key(i))} {prose(i, 9)} 4111111111111111 bangisbangislatmer", "s") for i in range(60)]
    quoted = [(100 + i, f'{prose(i, 20)} token = "{key(100 + i)}" {prose(i, 9)} 4111111111111111 bangisbangislatmer', "s") for i in range(60)]
    schema = "doc_id long, text string, source string"
    df = spark.createDataFrame(rows, schema)
    for known in (df, spark.createDataFrame(quoted, schema)):
        masked = {r.doc_id: r.text for r in secrets.without_secrets(df, secrets.train(known)).collect()}
        assert all(masked[i] == text.replace(key(i) + "==" * (i % 4 == 3), "[secret]") for i, text, _ in rows)


def test_whole_findings_and_all_documents_count(spark):
    """Of a long string the end counts too; the dictionary is that of all documents, however few are sampled."""
    long = secrets.Finding("a" * 5000 + "0" * 5000, "", "", "")
    assert secrets.features(long, frozenset())[2] == 0.5
    df = spark.createDataFrame([(i, f"{WORDS[i]} common", "s") for i in range(60)], "doc_id long, text string, source string")
    assert secrets.train(df, sampled=1).dictionary == {*WORDS[:60], "common"}


@pytest.mark.parametrize("text", ["Karte ſechs eins eins eins", "call fıve five FİVE five", "4111\u200b1111\u00ad11111111", "ann@ma\u200bil.org"])
def test_odd_letters_and_invisible_signs_are_read(text):
    assert identifiers.disguised_identifiers(text, identifiers.plain_identifiers(text)) is not None
    new, _ = identifiers.normalised(text)
    assert new.isascii()


def test_identifiers_split_by_invisible_signs_are_found():
    for text, kind in (("pay 4111\u200b1111\u00ad1111\u20601111 now", "card"), ("call +49\u200b1701234567!", "phone"), ("mail ann@ma\u00adil.org.", "email")):
        spans = identifiers.disguised_identifiers(text, identifiers.plain_identifiers(text))
        assert any(k == kind and text[a:b] in text for a, b, k in spans), text


def _plainly(text: str) -> list:
    """The plain rules as patterns, without care for speed."""
    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        found += [(*m.span(), "card")] * (14 <= len(digits) <= 19 and sum(doubled) % 10 == 0)
    found += [(*m.span(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.findall("[0-9]", m[0])) <= 15]
    return found


def test_plain_rules_match_their_patterns_in_many_scripts():
    pick = random.Random(11)
    parts = ["a", "Z9", "@", ".", "-", " ", "+", "4", "11", "255", "256", "(", ")", "é", "ſ", "ı", "ж", "中", "٣", "\u200b", "4111111111111111", "a@b.c", "1.2.3.4", "+49 170", "\n"]
    for _ in range(4000):
        text = "".join(pick.choices(parts, k=pick.randrange(1, 25)))
        plain = identifiers.plain_identifiers(text)
        assert sorted(plain) == sorted(_plainly(text)), text
        identifiers.disguised_identifiers(text, plain)


def test_the_mix_takes_each_document_as_often_as_counted(documents):
    takes = {r.doc_id: r.copies for r in mixing.with_takes(documents).collect()}
    taken = mixing.mixed(documents)
    assert taken.columns == documents.columns
    counts = {r.doc_id: r["count"] for r in taken.groupBy("doc_id").count().collect()}
    assert counts == {k: n for k, n in takes.items() if n}


def test_hashes_and_paths_are_no_secrets(spark):
    """A forest trained on assigned credentials alone; all credentials and hashes are made up for the test."""
    rng = np.random.default_rng(11)
    string = lambda letters, n: "".join(rng.choice(list(letters), n))
    mixed, hexadecimal = "abcdefghijkmnpqrstuvwxyzABCDEFGHJK23456789", "0123456789abcdef"
    rows = [(i, f'{prose(i, 30)} token = "{string(mixed if i % 2 else hexadecimal, 32)}" {prose(i + 500, 10)}', "s", "") for i in range(60)]
    forest = secrets.train(spark.createDataFrame(rows, DOCUMENT))
    score = lambda before, value: forest.score(secrets.Finding(value, before, "", "s"))
    for _ in range(10):
        found = string(hexadecimal, 40)
        assert score("fixed in commit ", found) < 0.5 and score("checksum = ", found) < 0.5
        assert score("password: ", found) >= 0.5 and score("API_KEY=", string(mixed, 24)) >= 0.5
    assert score("see the file ", "src/main/java/service/AccountTest2") < 0.5


def test_profiles_do_not_depend_on_the_tables_that_count_them(monkeypatch):
    texts = [prose(i, 40) for i in range(30)] + ["", None, "一丁七万丈三上下不与丐丑", "a"]
    whole = languages.profiles(texts)
    monkeypatch.setattr(languages, "TEXTS", 7)
    monkeypatch.setattr(languages, "GRAMS", 50)
    assert np.array_equal(languages.profiles(texts), whole)
