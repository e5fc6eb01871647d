"""Collocations, page rules and conversation trees against plain Python over small invented rows."""

import hashlib
import random
import re
from collections import Counter

import pytest

from skytrail.llm import collocations, conversation_tree, url_filter


def plain_collocations(rows, top=2000):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    frequent = {k: a for k, a in counts.items() if a >= 10}
    found = []
    for (lang, *words), a in frequent.items():
        longer = [n for k, n in frequent.items() if k[0] == lang and len(k) == 4 > len(words) + 1 and words in (list(k[1:3]), list(k[2:4]))]
        if len(words) < 2 or any(100 * n >= 50 * a for n in longer):
            continue
        cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
        score, _, left, right = min((10**6 * a * a // (lp * rp), k, lp, rp) for k, (lp, rp) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    found.sort()
    ranks = Counter()
    out = []
    for lang, score, a, phrase, left, right in found:
        ranks[lang] += 1
        if ranks[lang] <= top:
            out.append((lang, ranks[lang], phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrase_rows():
    rng = random.Random(2)
    words = ["New", "new", "York", "of", "the", "é", "漢字", "end."]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(words, weights=[9, 5, 9, 4, 4, 2, 1, 2], k=30))) for _ in range(60)]
    return rows + [("en", None), ("en", ""), ("en", " \t ,\n"), ("xx", "alone"), ("en", "new york " * 3000), rows[0], rows[0]]


@pytest.mark.parametrize("top", [3, 2000])
def test_collocations_equal_brute_force(spark, phrase_rows, top):
    docs = spark.createDataFrame([(*r, 1, "x") for r in phrase_rows], "lang string, text string, n int, w1 string").repartition(3)
    got = collocations.collocations(docs, top=top)
    assert sorted(map(tuple, got.collect())) == plain_collocations(phrase_rows, top)


def test_words_with_clashing_numbers_are_counted_apart(spark, phrase_rows):
    docs = spark.createDataFrame(phrase_rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, bits=8).collect())) == plain_collocations(phrase_rows)


def test_windows_are_shuffled_once(spark, phrase_rows, monkeypatch):
    plans, stored = {}, collocations.stored

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(collocations, "stored", noted)
    collocations.phrase_counts(spark.createDataFrame([r for r in phrase_rows if r[0]], "lang string, text string"))
    shuffles = {re.sub(r"#\d+L?", "", line.split("hashpartitioning")[1].split("[plan_id")[0]) for line in plans["phrases"].splitlines() if "Exchange hashpartitioning" in line}
    assert len(shuffles) == 1


def test_collocations_of_no_documents(spark, no_docs):
    assert collocations.collocations(no_docs).collect() == []


RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("a.net", "/en/x", "block"), ("b.a.net", "/", "allow"),
         ("net", "/", "allow"), ("org", "", "block"), (None, "/", "block"), ("com", "/a/b/c", "block"), ("x.com", "/a/b", "allow")]
URLS = [None, "", "a.net/en/", "http://A.Net/en/1", "http://a.net/en/xyz?q=/", "http://b.a.net/en/", "https://xa.net/en/", "http://a.net",
        "http://a.net?x=/en/", "//x", "http://q.org#top", "http://q.org/fr/", "http://y.x.com/a/b/cd", "http://x.com/a/b/", "http://com/a/b/c",
        "http://x.com/a/", "http://É.net/", "http://net/", "see http://a.net/EN/ http://q.org", "http://" + "a." * 3000 + "net/" + "b/" * 3000,
        "http://a.net/en\n/x", "http:///x", "http://a.net./"]


def plain_verdict(url):
    found = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in RULES
        if h is not None and ("." + host).endswith("." + h) and path.startswith(p)
    ]
    return host, path, *(max(fitting)[3:] if fitting else (None, "allow"))


def test_page_rules_equal_brute_force(spark):
    pages = spark.createDataFrame([(i, u, "own", "own") for i, u in enumerate(URLS + URLS[:5])], "page_id long, url string, host string, rule string")
    got = url_filter.judged_pages(pages, spark.createDataFrame(RULES, url_filter.RULE_SCHEMA))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {i: plain_verdict(u) for i, u in enumerate(URLS + URLS[:5])}
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]


def test_pages_without_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (1, "http://a.net/"), (2, None)], "page_id long, url string")
    no_rules = spark.createDataFrame([], url_filter.RULE_SCHEMA)
    assert [r.verdict for r in url_filter.judged_pages(pages, no_rules, otherwise="block").collect()] == ["block"] * 3
    assert url_filter.judged_pages(pages.limit(0), no_rules).collect() == []


# Chat turns made up for the test.
HELLO, REPLY = ("user", "hello"), ("assistant", "how can I help?")
CHATS = {
    1: [HELLO, REPLY, ("user", "é" * 50)],
    2: [HELLO, REPLY],
    3: [HELLO, REPLY, ("user", "é" * 50)],
    4: [],
    5: [HELLO] * 20,
    6: [HELLO] * 17 + [REPLY] * 8,
    7: [HELLO] * 8,
    8: [("userhel", "lo"), REPLY],
    9: [("", ""), ("", "x" * 10_000)],
    12: [HELLO] * 20,
    100: [],
}


def plain_tree(chats):
    starts = {tuple(t[:n]) for t in chats.values() for n in range(len(t) + 1)}
    members = {s: sorted(c for c, t in chats.items() if tuple(t[: len(s)]) == s) for s in starts}
    children = Counter(s[:-1] for s in starts if s)
    rows = {}
    for s, m in members.items():
        below = [t for t in starts if t[: len(s)] == s]
        saved = sum((len(members[t]) - 1) * len(t[-1][1].encode()) for t in below if t)
        parent = members[s[:-1]][0] if s else None
        ends = [c for c in m if len(chats[c]) == len(s)]
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None
        rows[m[0], len(s)] = (len(m), parent, children[s], sum(not children[t] for t in below), saved, digest)
    return rows


def test_conversation_tree_equals_brute_force(spark):
    turns = [(c, n or None, r or None, t or None, "x", 1) for c, chat in CHATS.items() for n, (r, t) in enumerate(chat)]
    random.Random(1).shuffle(turns)
    turns = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, block string, depth int")
    ids = spark.createDataFrame([(c,) for c in CHATS] * 2, "conv_id long")
    tree, ends = conversation_tree.conversation_tree(turns, ids)
    rows = tree.join(conversation_tree.ending_digests(ends), "node", "left").collect()
    columns = ["n_convs", "parent_conv_id", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    assert {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in rows} == plain_tree(CHATS)
    assert len(rows) == len(plain_tree(CHATS))


def test_no_conversations_make_no_tree(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    tree, ends = conversation_tree.conversation_tree(turns, turns.select("conv_id"))
    assert tree.collect() == [] and ends.collect() == []
    assert conversation_tree.ending_digests(ends).collect() == []


def test_digests_go_on_over_many_batches(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        ends = spark.range(25).selectExpr("id AS conv_id", "if(id < 20, 'a', 'b') AS node")
        got = {r.node: r.ends_sha256 for r in conversation_tree.ending_digests(ends).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    lists = {"a": range(20), "b": range(20, 25)}
    assert got == {k: hashlib.sha256(",".join(map(str, v)).encode()).hexdigest() for k, v in lists.items()}
