"""Languages, mixing, tokens, secrets, pseudonyms and vector search on small invented rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytrail.llm import ball_tree, language_id, mixing, pseudonyms, range_coder, secrets, token_files


def test_range_coder_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 255, 257, 140_000):
        ids = np.minimum(rng.zipf(1.3, n), 50_000).astype(np.uint32)
        table = range_coder.FrequencyTable.from_counts(np.bincount(ids))
        assert (range_coder.decode(range_coder.encode(ids, table), table) == ids).all()


def test_token_files_hold_the_tokenizers_ids(docs, texts, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, start = {}, 0
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.token_digests(docs).collect()} == expected
    assert token_files.token_digests(no_docs).count() == 0


@pytest.fixture(scope="module")
def word_tokenizer():
    return token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def joined(texts):
    data = [t.encode() for t in texts]
    return np.frombuffer(b"".join(data), np.uint8), np.append(0, np.cumsum([len(d) for d in data]))


def test_pieces_give_the_ids_of_whole_texts(word_tokenizer):
    rng = random.Random(3)
    # Odd texts made up for this test.
    parts = ["a", "Z", "the", " ", "  ", "\n", "\r\n", "\t", "'", "'s", "'re", ".", ",", "-", "23", "<|endoftext|>", "<|endof", "|>", "é", "×",
             "÷", "Ñ", "ɏ", "ж", "҂", "中", "\u00a0", "\u3000", "\x85", "\x1c", "\x00", "(", '"', "\u0301", "😀", "Ġ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(20_000)]
    ids, places = word_tokenizer.encode(*joined(texts))
    for text, start, end in zip(texts, places[:-1], places[1:]):
        assert ids[start:end].tolist() == [*word_tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, 0], repr(text)


def test_words_are_coded_once_whatever_follows(word_tokenizer, monkeypatch):
    coded = []

    class Counting:
        def __init__(self, tokenizer):
            self.tokenizer = tokenizer

        def encode_batch_fast(self, texts, **settings):
            coded.extend(word for text in texts for word in text.split("\n"))
            return self.tokenizer.encode_batch_fast(texts, **settings)

    for name in {"tokenizer", "words"} & set(vars(word_tokenizer)):
        monkeypatch.setattr(word_tokenizer, name, Counting(getattr(word_tokenizer, name)))
    word_tokenizer.encode(*joined([f"x qwertzui{mark} y" for mark in ["", ".", ",", "!", "?", ")", ":", ";"]]))
    assert sum("qwertzui" in word for word in coded) == 1


def test_remembered_words_take_little_memory():
    tokenizer = token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = joined([" ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676 % 26)}{'xyz'[i % 3]}" for i in range(50_000))])
    tokenizer.encode(*joined(["once"]))
    tracemalloc.start()
    tokenizer.encode(*texts)
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 80 * 50_000


def test_languages_of_held_out_documents(spark, sf_dir, docs, no_docs):
    table = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn("held_out", language_id.held_out())
    known = language_id.learn_languages(table.where("not held_out"))
    told = language_id.predict_language(table.where("held_out"), known, "lang")
    assert told.where("lang = lang_pred").count() >= 0.98 * told.count()
    odd = {r.doc_id: r for r in language_id.predict_language(docs, known, "doc_id").collect()}
    assert all(odd[i].lang_pred == "und" and odd[i].score == 0 for i in (5, 6, 7, 10))
    assert language_id.predict_language(docs, {}, "doc_id").where("lang_pred <> 'und'").count() == 0
    assert language_id.learn_languages(no_docs) == {}


def filled(sizes, weights, most):
    """Clamp sources above their limit and share the rest again until none is above."""
    targets, open_ones, left = {}, dict(weights), float(sum(sizes.values()))
    while open_ones:
        share = left / sum(open_ones.values())
        above = {s for s, w in open_ones.items() if w * share > most * sizes[s]}
        if not above:
            return targets | {s: w * share for s, w in open_ones.items()}
        for s in above:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_ones[s]
    return targets


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    rows = [(i, "w " * (1 + i % 9), [None, "a", "b", "B"][min(i % 7, 3)]) for i in range(400)] + [(400, None, "z"), (401, "w", "y")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.with_taken_words(table, mixing.mixing_plan(table)).collect()
    order = sorted({r.source for r in taken if r.source is not None}) + [None]
    sizes = {s: sum(r.size for r in taken if r.source == s) for s in order}
    targets = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3)
    for source in order:
        own = [r for r in taken if r.source == source]
        assert all(abs(r.target - targets[source]) < 1e-6 and 0 <= r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - targets[source]) <= 1
    assert sorted(taken) == sorted(mixing.with_taken_words(table, mixing.mixing_plan(table)).collect())
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mixed_documents(no_docs).count() == 0


def test_secret_patterns_and_random_strings(spark, no_docs):
    # All credentials here are made up for this test.
    texts = [
        "é token = \"abcdefghijkl\" x", "password=secret: abcdefghijklmnop", "AKIAABCDEFGHIJKLMN 0123456789abcdef0",
        "key kJ8xQz2LmW9vRt5YbN3cHs7DfG4pXa6E here", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", None, "",
    ]
    patterns = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 0),
        ("access", r"AKIA[A-Z0-9]+", 18), ("hex", r"[0-9a-f]+", 16),
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secrets.find_secrets(table).collect():
        found = [
            (m.start(), k, m.end(), kind)
            for k, (kind, pattern, least) in enumerate(patterns)
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if (len(m[2]) >= 12 if kind == "assign" else len(m[0]) >= least)
        ]
        base = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert ("random" in row.spans) == (row.doc_id == 3)
    assert secrets.find_secrets(no_docs).count() == 0


def test_pseudonyms_keep_format_and_links(spark, no_docs):
    # Invented personal data; the second card number has a wrong check digit.
    text = "card 4111 1111 1111 1111 or 4111111111111112, on 2020-02-29, mail jo.doe7@mail.example.com from 10.0.0.1"
    table = spark.createDataFrame([(0, text), (1, "again 4111 1111 1111 1111"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(table, b"test").collect()}
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4}) or 4111111111111112, on \d{4}-\d\d-\d\d, mail [a-z]{2}\.[a-z]{3}\d@mail", got[0].text)
    assert card[1] != "4111 1111 1111 1111" and got[1].text == f"again {card[1]}"
    digits = card[1].replace(" ", "")
    assert pseudonyms.check_digit(digits[:-1]) == digits[-1]
    assert (got[0].n_card, got[0].n_date, got[0].n_mail, got[0].n_address) == (1, 1, 1, 1)
    assert got[2].text is None and got[3].text == ""
    names = pseudonyms.Pseudonyms(b"k")
    assert sorted(names.permuted(i, 1000, "x") for i in range(1000)) == list(range(1000))
    assert pseudonyms.pseudonymised(no_docs, b"test").count() == 0


def test_phone_pseudonyms_do_not_depend_on_spacing(spark):
    # Invented phone numbers.
    texts = ["+12125551234", "+1 (212) 555-1234", "+4930 1234567", "+49 30 1234567", "+49301234567", "+353 1 234 5678", "+999 1234 5678"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymised(table, b"test").orderBy("doc_id").collect()]
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(got, texts))
    digits = [re.sub(r"\D", "", t) for t in got]
    assert digits[0] == digits[1] != "12125551234" and digits[2] == digits[3] == digits[4]
    assert digits[0][0] == "1" and digits[2][:2] == "49" and digits[2][2:4] != "30" and digits[5][:3] == "353"


def test_cards_beside_other_numbers(spark):
    # Invented phone number and dates; the card numbers are the usual ones for trials.
    card = "4111 1111 1111 1111"
    texts = [
        card, f"{card} 12/27", f"{card} 123", f"123 {card}", f"2024 {card} 99", f"{card} 5500 0000 0000 0004",
        f"212-555-1234 {card}", f"{card} 2024-01-31", "378-282-2463-10005", "4111 1111 1111 1112 12", " ".join("123456789" * 9),
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = pseudonyms.pseudonymised(table, b"test").orderBy("doc_id").collect()
    assert [r.n_card for r in got] == [1, 1, 1, 1, 1, 2, 1, 1, 1, 0, 0]
    assert all(got[0].text in r.text and card not in r.text for r in got[:8])
    assert got[1].text.endswith(" 12/27") and got[3].text.startswith("123 ")
    assert got[6].n_phone == got[7].n_date == 1
    assert [r.text for r in got[9:]] == texts[9:]


def test_vector_search_is_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 6), (303, rows[3][1]), (320, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in rows[:300] + [rows[303]]}
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    found = ball_tree.top_inner_products(table, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert ball_tree.top_inner_products(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_vector_search_with_short_and_repeated_vectors(spark):
    rows = [(i, [float((i * 7 + j * 3) % 11 - 5) for j in range(i % 7)]) for i in range(60)]
    rows += [rows[5], rows[20], (41, [4.0, -2.0])]
    expected = []
    for q in (0, 20, 40):
        scores = [(-int(4096 * sum(a * b for a, b in zip(own, v))), i) for n, own in rows if n == q for i, v in rows if i != q]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:20])]
    found = ball_tree.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, found.collect())) == expected


def test_vector_search_scores_each_ball_at_most_once(monkeypatch):
    points, calls, scores = np.random.default_rng(4).integers(-50, 50, (2000, 32)).astype(float), [], ball_tree._scores
    monkeypatch.setattr(ball_tree, "_scores", lambda *a: calls.append(1) or scores(*a))
    ids, k = np.arange(2000), 5
    query_ids, _, score = ball_tree._search(ids[:100], points[:100], ids, points, k, np.full(100, np.iinfo(np.int64).min), False)
    products = points[:100] @ points.T
    np.fill_diagonal(products, -np.inf)
    assert (query_ids == np.repeat(ids[:100], k)).all()
    assert (score.reshape(100, k) == -np.sort(-products, axis=1)[:, :k]).all()
    assert len(calls) <= len(ball_tree.balls(points))


def test_common_vector_makes_no_large_ball():
    leaves = [rows for rows, _, _ in ball_tree.balls(np.ones((5000, 8)))]
    assert max(map(len, leaves)) <= ball_tree.LEAF_ROWS
    assert sorted(np.concatenate(leaves)) == list(range(5000))
