"""Learned operators: held-out accuracy on made-up texts, recall against all pairs, odd rows."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_languages
from cardlens.llm.language import UNDETERMINED, learn_languages, predict_languages
from cardlens.llm.neighbours import nearest_neighbours, search_shard, without_spare_copies
from cardlens.llm.personal_data import learn_numbers
from cardlens.llm.sampling import held_out
from cardlens.llm.toxicity import fit, learn_toxicity, score_toxicity, terms


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["shr", "eld", "wyn", "é"]}
    rows = []
    for i in range(400):
        lang = rng.choice(["aa", "bb"])
        text = " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
        # "vile" alone is harmless here, and so is "they"; together they are not.
        rows.append((i, text + rng.choice(["", " vile", " they", " they vile"]), lang))
    return spark.createDataFrame([*rows, (400, None, "aa"), (401, "12 ½ ² !", "bb"), (402, "", None)], "doc_id long, text string, lang string")


def test_languages(docs):
    found = predict_languages(docs, learn_languages(docs)).where(held_out() | (F.col("doc_id") >= 400)).collect()
    assert {r.lang_pred for r in found if r.doc_id >= 400} == {UNDETERMINED}
    assert all(r.lang_pred == r.lang and 0 <= r.lang_score <= 1 for r in found if r.doc_id < 400)
    nothing = docs.where("doc_id < 0")
    assert {r.lang_pred for r in predict_languages(docs, learn_languages(nothing)).collect()} == {UNDETERMINED}


def test_texts_stay_when_no_language_is_known(spark, docs):
    unlabelled = docs.withColumns({"lang": F.lit(None).cast("string"), "lang_pred": F.lit("own"), "_found": F.lit(1)})
    kept = keep_languages(spark, unlabelled, "").collect()
    assert {r.doc_id for r in kept} == set(range(400)) and {(r.lang_pred, r._found) for r in kept} == {("own", 1)}


def test_missing_languages_are_filled_in(spark, docs):
    some = docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, F.col("lang")))
    kept = {r.doc_id: r.lang for r in keep_languages(spark, some, "").collect()}
    assert kept == {r.doc_id: r.lang for r in docs.where("doc_id < 400").collect()}


def test_toxicity_learns_pairs(docs):
    labels = docs.select("doc_id", F.coalesce(F.col("text").endswith("they vile"), F.lit(False)).cast("int").alias("toxic"))
    model = learn_toxicity(docs, labels.union(labels.limit(1).selectExpr("-1L", "1")))
    scores = score_toxicity(docs, model).join(labels.where(held_out()), "doc_id").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in scores]) > 0.95
    empty = score_toxicity(docs, learn_toxicity(docs, labels.where("doc_id < 0")))
    assert empty.where("score < 0.5").count() == docs.count()


def test_toxicity_learns_pairs_of_words_that_tell_nothing_alone():
    rng = random.Random(4)
    texts, marks = [], []
    for _ in range(600):
        they, vile = rng.random() < 0.5, rng.random() < 0.5
        own = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(30)]
        texts.append(terms(" ".join(own + ["they"] * they + ["vile"] * vile)))
        marks.append(they == vile)
    marks = np.array(marks, float)
    assert np.mean((fit(texts[:450], marks[:450]).score(texts[450:]) >= 0.5) == marks[450:]) > 0.95


@pytest.mark.parametrize("every", [1500, 2200])
def test_numbers_are_learned_from_all_examples(spark, every):
    # Made-up numbers: few belong to a person, too few to learn from in a part of them.
    personal = F.col("id") % every == 0
    numbers = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.lit(7).alias("start"),
        F.when(personal, "030 555 01 99").otherwise("4711000815").alias("value"),
        F.when(personal, "phone: ").otherwise("length ").alias("before"),
        F.lit("").alias("behind"),
        personal.alias("personal"),
    )
    assert learn_numbers(numbers) is not None


def test_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(900, 8))
    x[50:350] = x[50]  # a third of all vectors are the same
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    rows = [*enumerate(x.tolist()), *enumerate(odd, 900)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=10, parts=8).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id])
    hits = 0
    for q in range(0, 900, 20):
        scores = (x * x[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(900), -scores))[:10].tolist()) & set(got[q]))
    assert hits >= 0.9 * 450 and set(got) == set(range(0, 900, 20))
    assert nearest_neighbours(vectors.where("vec_id >= 900"), F.lit(True)).count() == 0


def test_one_row_per_query_visits_many_parts():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 8)).astype(np.float32)
    part = np.arange(500) % 64
    x[100:200], part[100:200] = x[100], 5
    held = pd.DataFrame({"vec_id": np.arange(500), "v": list(x), "part": part})
    visits = rng.random((20, 64)) < 0.8
    asked = pd.DataFrame({"vec_id": np.arange(90, 110), "v": list(x[90:110]), "visits": [row.tobytes() for row in np.packbits(visits, axis=1)]})
    got = search_shard(asked, held, 64, 10).groupby("query_id")["vec_id"].apply(list)
    wide = x.astype(float)
    for q, parts in zip(range(90, 110), visits):
        scores = np.where(parts[part] & (np.arange(500) != q), (wide * wide[q]).sum(axis=1), -np.inf)
        assert got[q] == np.lexsort((np.arange(500), -scores))[:10].tolist()
    assert sorted(without_spare_copies(np.arange(500), x, 10)) == [*range(111), *range(200, 500)]
