"""Text operators against plain versions of themselves, over made-up documents with odd rows."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cardlens.llm import near_duplicates as near
from cardlens.llm.decontamination import contamination
from cardlens.llm.near_duplicates import near_duplicates
from cardlens.llm.packing import best_fit_decreasing, pack_documents, packed_sequences
from cardlens.llm.personal_data import find_personal_data, redact
from cardlens.llm.pieces import encode_and_decode, piece_model
from cardlens.llm.secrets import find_secrets, required_trigrams
from cardlens.session import small_batches

# Invented contacts and credentials; none of them is real.
MAIL, PHONE, CARD, IP = "ann.lee@mail.example.com", "+1 (555) 555-0100", "4111 1111 1111 1111", "10.0.0.255"
TOKEN = 'token = "0123456789abcdef0123"'


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéñß", k=rng.randint(1, 7))) for _ in range(400)]
    words = lambda n: rng.choices(vocabulary, k=n)
    base, shared = words(120), " ".join(words(25))
    copies = []
    for i in range(12):
        own = list(base)
        for _ in range(i):
            own[rng.randrange(120)] = rng.choice(vocabulary)
        copies.append(" ".join(own))
    odd = [None, "", " \n ", "a", "A b", "▁ x  ▁▁ y ", "!!! 123", "x" * 5000, " ".join(words(6000)), copies[0], copies[0]]
    mixed = [f"{' '.join(words(20))} {shared} {' '.join(words(9))}" for _ in range(4)]
    personal = [f"Mail {MAIL}, call {PHONE}.", f"é {CARD} and {IP} or 10.0.0.256", f"{TOKEN} AKIA{'Q' * 16} AKIA12"]
    return dict(enumerate(odd + copies + mixed + personal))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x", None, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, lang string, n long").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.where("doc_id < 0")


def least_reachable(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


@pytest.mark.parametrize("n_words, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, texts, no_docs, n_words, percent):
    sets = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        n = min(n_words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    least = least_reachable(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, n_words, percent).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates(no_docs).count() == 0


def test_groups_of_blocks_stay_small(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 10)
    monkeypatch.setattr(near, "_similar", lambda percent: lambda a, b: pd.DataFrame({"a": [len(a)], "b": [len(b)]}))
    # Made-up buckets of ten texts, half of them strays.
    split = spark.range(10_000).selectExpr("id as rep", "id div 10 as main", "id div 10 + id % 2 as component")
    sets = split.selectExpr("rep", "array(rep) as shingles")
    seen = near._stray_links(split, sets, 80).agg(F.sum("a"), F.sum("b"), F.max("b")).first()
    assert seen[:2] == (5000, 10_000) and seen[2] <= 100


def test_pieces_are_the_librarys(docs, texts, no_docs):
    model = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    for r in encode_and_decode(docs, piece_model()).collect():
        ids = model.encode(texts[r.doc_id] or "")
        assert r.ids == ids and r.decoded == (model.decode(ids) if ids else "")
    assert encode_and_decode(no_docs, piece_model()).count() == 0


def test_packing_loses_no_token(docs, texts, no_docs):
    model, parts = sentencepiece.SentencePieceProcessor(model_proto=piece_model()), {}
    for r in pack_documents(docs, piece_model(), length=64).collect():
        ids = memoryview(bytes(r.token_ids)).cast("H").tolist()
        places = memoryview(bytes(r.position_ids)).cast("H").tolist()
        assert len(ids) == len(places) == 64 and r.cu_seqlens[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens, r.cu_seqlens[1:]):
            parts.setdefault(doc, {})[start] = ids[a:b]
            assert places[a:b] == list(range(b - a))
    whole = {d: sum((own[k] for k in sorted(own)), []) for d, own in parts.items()}
    assert whole == {i: model.encode(t) for i, t in texts.items() if t}
    assert pack_documents(no_docs, piece_model()).count() == 0


def test_packed_rows_are_stored(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stored = packed_sequences(spark, str(tmp_path))
    assert stored.inputFiles() and all("/cardlens/packed-" in f for f in stored.inputFiles())
    packed = pack_documents(docs, piece_model())
    assert stored.dtypes == packed.dtypes
    assert stored.selectExpr("sum(n_tokens)").first() == packed.selectExpr("sum(n_tokens)").first()


def test_best_fit_decreasing_takes_the_fullest_row_with_room():
    assert best_fit_decreasing([5, 7, 3, 2, 10, 3], 10) == [[4], [1, 2], [0, 5, 3]]
    assert best_fit_decreasing([], 4) == []


def test_contamination(spark, docs, texts, no_docs):
    shared = texts[max(texts) - 3].split()[18:48]
    items = [("a", " ".join(shared)), ("b", "zz yy"), ("c", None), ("d", "!"), (None, "A b"), ("e", " ".join(shared[5:20]).upper())]
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    windows = {}
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(item)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, t in texts.items():
        w, hit, found = split(t), set(), set()
        for run, own in windows.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k : k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    found |= own
        assert got[i] == (len(w), len(hit), sorted(x for x in found if x)), i
    assert contamination(no_docs, spark.createDataFrame(items, "item_id string, text string")).count() == 0


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    rows_at_once = lambda: max(r.n for r in texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long").collect())
    with small_batches(spark):
        assert rows_at_once() < 1000
    assert rows_at_once() == 3000


def test_personal_data_and_redaction(docs, texts, no_docs):
    spans = find_personal_data(docs)
    found = {texts[r.doc_id][s.start : s.end]: s.kind for r in spans.collect() for s in r.spans}
    assert found == {MAIL: "email", PHONE: "phone", CARD: "card", IP: "ip"}
    clean = {r.doc_id: r for r in redact(docs, spans).collect()}
    last = max(texts)
    assert clean[last - 2].text == "Mail [EMAIL], call [PHONE]."
    assert clean[last - 1].text == "é [CARD] and [IP] or 10.0.0.256"
    assert all(clean[i].text == t and clean[i].spans == "x" for i, t in texts.items() if i not in (last - 1, last - 2))
    assert redact(no_docs, find_personal_data(no_docs)).count() == 0


def test_numbers_that_run_into_each_other(spark):
    # Made-up numbers; the cards are the usual test numbers of no account.
    other, phone = "5500 0000 0000 0004", "+1 (555) 555-0100"
    texts = [f"é {CARD} {other} x", f"{phone} 4111111111111111 {IP}", f"to 4111111111111111 {IP}", "7536784127813051 7536784127813051", f"12 {CARD}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    spans = find_personal_data(docs)
    found = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans} for r in spans.collect()}
    assert {CARD, other} <= found[0]
    assert found[1] == {phone, "4111111111111111", IP} and found[2] == {"4111111111111111", IP}
    assert CARD in found[4] and 3 not in found
    assert redact(docs, spans).where("text rlike '1111|0000'").count() == 0


def test_cards_written_digit_by_digit(spark):
    # A made-up text around the usual test number of no account.
    docs = spark.createDataFrame([(1, "to 4 1 1 1-1 1 1 1-1 1 1 1-1 1 1 1.")], "doc_id long, text string")
    assert [[tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()] == [[("card", 3, 34)]]


def test_secrets(docs, texts, no_docs):
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in find_secrets(docs).collect()}
    last = found.pop(max(texts))
    assert last == [("assign", TOKEN[:-1]), ("hex", "0123456789abcdef0123"), ("access", "AKIA" + "Q" * 16)]
    assert not any(found.values()) and find_secrets(no_docs).count() == 0


def test_required_trigrams():
    assert required_trigrams("AKIA[A-Z]+") == {frozenset({"aki", "kia"})}
    assert required_trigrams("(abcd|xyz)?") is None and required_trigrams("[0-9a-f]{16,}") is None
    assert required_trigrams("ab_?cd") == {frozenset({"abc", "bcd"}), frozenset({"ab_", "b_c", "_cd"})}


def test_very_many_addresses_in_one_text(spark):
    # Made-up addresses; "é" takes two bytes.
    ips = [f"10.{i % 250}.{i // 250}.{100 + i % 100}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, "é, ".join(ips)), (2, "é")], "doc_id long, text string")
    spans = find_personal_data(docs).checkpoint()
    (found,) = spans.collect()
    at, text = 0, docs.first().text
    for ip, s in zip(ips, found.spans, strict=True):
        at = text.index(ip, at)
        assert tuple(s) == ("ip", at, at + len(ip))
        at += len(ip)
    assert {r.doc_id: r.text for r in redact(docs, spans).collect()} == {1: "é, ".join(["[IP]"] * len(ips)), 2: "é"}


def test_trees_add_what_no_rule_can_judge(spark):
    # Made-up numbers: phones with a plus, order numbers, and phones without one.
    phone = lambda i: f"({200 + i % 700}) 555-{1000 + i}"
    texts = [f"Please call me at +1 {phone(i)} today" if i % 2 else f"It has order number {10**9 + 7919 * i} on it" for i in range(600)]
    unsure = [f"Please call me at 1 {phone(i)} today" for i in range(20)]
    docs = spark.createDataFrame([*enumerate(texts + unsure)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert set(found) == {*range(1, 600, 2), *range(600, 620)}
    assert all(found[600 + i] == [("number", 18, 18 + len(f"1 {phone(i)}"))] for i in range(20))
