"""Duplicates, repeated text and benchmark leaks against brute force on small documents."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from skytrail.llm import decontamination, near_duplicates, sentence_spans, substrings


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(docs, texts, no_docs):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == component
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert component[2] == 0 and component[9] == 8 and got[0].kept and not got[2].kept
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_short_documents_alone(spark):
    for n in range(6):
        table = spark.createDataFrame([(1, "word " * n)], "doc_id long, text string")
        assert [r.n_shingles for r in near_duplicates.near_duplicate_groups(table).collect()] == [min(n, 1)]


def test_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    for size, shared in ((3, 3), (4, 3), (2000, 1600)):
        both = rng.integers(0, 2**64, size, dtype=np.uint64, endpoint=False)
        other = np.concatenate([both[:shared], rng.integers(0, 2**64, size - shared, dtype=np.uint64)])
        a, b = (near_duplicates.registers(np.unique(s)) for s in (both, other))
        assert abs((a == b).mean() - shared / (2 * size - shared)) < 0.35


def test_repeated_strings_match_brute_force(docs, texts, no_docs):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            piece = data[at : at + 100]
            if piece in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        expected[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    assert {r[0]: tuple(r[1:]) for r in substrings.without_repeated_strings(docs).collect()} == expected
    assert expected[4][1] > 200
    repeated = substrings.without_repeated_strings(docs.union(docs)).collect()
    assert len(repeated) == 2 * len(texts) and {r[0]: tuple(r[1:]) for r in repeated} == expected
    assert substrings.without_repeated_strings(no_docs).count() == 0


def test_repeated_passage_stays_in_its_first_document(docs, texts, no_docs):
    got = {r.doc_id: r for r in sentence_spans.without_repeated_passages(docs).collect()}
    assert got[3].text == texts[3] and got[12].n_removed == 0
    assert got[4].removed_words >= 42 and texts[4].startswith(got[4].text[:100])
    assert got[5].text is None and got[6].text == "" and got[8].text == texts[8]
    assert sentence_spans.without_repeated_passages(no_docs).count() == 0


def test_repeated_passages_of_few_sentences_and_other_scripts(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    signs = lambda n, first: "".join(chr(first + rng.randrange(400)) for _ in range(n))
    hindi = lambda n: " ".join("".join(rng.choices("कखगघचछजझटठडढ", k=5)) for _ in range(n))
    cases = [
        (prose, prose(30) + "."), (prose, f'{prose(12)}." {prose(12)}.'), (prose, prose(120)),
        (lambda n: signs(n, 0x4E00), "。".join(signs(15, 0x4E00) for _ in range(4)) + "。"),
        (hindi, "। ".join(hindi(9) for _ in range(4)) + "।"),
    ]
    for other, passage in cases:
        stop = {"。": "。", "।": "। "}.get(passage[-1], ". " if passage[-1] == "." else " ")
        texts = [f"{other(30)}{stop}{passage} {other(30)}" for _ in range(2)]
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        first, second = sentence_spans.without_repeated_passages(table).orderBy("doc_id").collect()
        assert first.text == texts[0] and second.removed_words >= 20
        assert second.text.startswith(texts[1][:25]) and second.text.endswith(texts[1][-25:])


def test_benchmark_leaks(spark, docs, texts, no_docs):
    words = texts[3].split()
    items = {0: " ".join(words[45:85]), 1: " ".join(w for i, w in enumerate(words[45:85]) if i % 5), 2: "none of this occurs", 3: None, 4: ""}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.leaked_passages(docs, benchmark).collect()}
    assert got == {(3, 0), (4, 0), (3, 1), (4, 1)}
    assert decontamination.leaked_passages(no_docs, benchmark).count() == 0
    assert decontamination.leaked_passages(docs, benchmark.limit(0)).count() == 0


def test_exact_copies_of_many_and_of_long_passages(spark):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.randint(20, 50))) for i in range(390)] + [(i, prose(i - 200)) for i in range(400, 1000, 200)]
    texts = [(i, f"{prose(rng.randint(80, 120))} {text} {prose(100)}") for i, text in items]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # More passages than are searched at once.
    for more in (0, 450):
        others = spark.createDataFrame([(5000 + i, prose(30)) for i in range(more)], benchmark.schema)
        table = spark.createDataFrame(texts, "doc_id long, text string")
        found = decontamination.leaked_passages(table, benchmark.union(others)).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i, _ in items}


def test_texts_of_few_wanted_documents_are_picked_out_in_place(spark, docs):
    # The size of an aggregate is not known before it has run.
    wanted = spark.range(10**9, 10**9 + 5).union(spark.range(3)).groupBy("id").count().select(F.col("id").alias("doc_id"))
    picked = near_duplicates._documents(docs, wanted)
    assert {r.doc_id for r in picked.collect()} == {0, 1, 2}
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
