"""Text classifiers on small made-up corpora: held-out accuracy and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from martkit.llm import language_id, quality, subwords, text_arrays, toxicity
from pyspark.sql import functions as F

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sche", "ung", "gel", "ost"]}
ODD = [None, "", "  ", "123 !!", "ka" * 20_000]


def _text(random_, language, words=30):
    return " ".join("".join(random_.choices(SYLLABLES[language], k=3)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    r = random.Random(1)
    rows = [(_text(r, lang), lang, "clash") for lang in SYLLABLES for _ in range(60)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string, score string"))
    new = spark.createDataFrame([(_text(r, lang), lang, "clash") for lang in SYLLABLES for _ in range(20)], "text string, lang string, score string")
    found = new.select("lang", language_id.language_of(F.col("text"), model).alias("f")).select("lang", "f.*").toDF("truth", "lang", "score", "accepted").collect()
    assert all(x.truth == x.lang and x.accepted and 0 <= x.score <= 1 for x in found)
    odd = spark.createDataFrame([(x,) for x in ODD], "text string").select(language_id.language_of(F.col("text"), model).alias("f")).select("f.*").collect()
    assert [x.lang for x in odd] == ["und"] * 4 + ["xa"] and [x.accepted for x in odd] == [False] * 4 + [True]


def test_a_rare_language_has_ngrams_of_its_own(spark):
    r = random.Random(5)
    rows = [(_text(r, "xa", 10), "xa") for _ in range(4000)] + [(_text(r, "xb"), "xb") for _ in range(9)]
    model = subwords.train(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", (3,), per_label=5000)
    data, offsets = next(text_arrays.blocks(pa.array(["schegelost"])))
    (_, found), = subwords.ngrams(data, offsets, (3,))
    assert model.scores[found].any()


@pytest.mark.parametrize("languages", [["xa"], ["xa", "xb"]])
def test_few_languages_reject_unknown_text(spark, languages):
    r = random.Random(6)
    rows = [(_text(r, lang), lang) for lang in languages for _ in range(60)]
    model = language_id.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(0, _text(r, "xa")), (1, "日本語 文字 列"), (2, "777 a")], "i int, text string")
    found = new.select("i", language_id.language_of(F.col("text"), model).alias("f")).orderBy("i").select("f.*").collect()
    assert [x.accepted for x in found] == [True, False, False] and found[0].lang == "xa" and all(0 <= x.score <= 1 for x in found)


def test_without_labels_every_language_is_unknown(spark):
    none = spark.createDataFrame([], "text string, lang string")
    model = language_id.train_language_model(none)
    found = spark.createDataFrame([("some words",)], "text string").select(language_id.language_of(F.col("text"), model).alias("f")).select("f.*").first()
    assert tuple(found) == ("und", 0.0, False)
    unlabelled = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert language_id.keep_identified(unlabelled).count() == 0


def test_misspelt_insults_are_found(spark):
    r = random.Random(2)
    insult = "grobian"  # made up for the test
    rows = [(_text(r, "xa") + (f" {insult}" * 2 if i % 2 else ""), i % 2) for i in range(300)]
    model = toxicity.train_toxicity_model(spark.createDataFrame(rows, "text string, toxic int"))
    texts = [_text(r, "xa"), _text(r, "xa") + " grobiann grobbian", *ODD]
    scores = [x[0] for x in spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string").orderBy("i")
              .select(toxicity.toxicity_of(F.col("text"), model)).collect()]
    assert scores[0] < 0.5 < scores[1] and all(0 <= s <= 1 for s in scores)


def test_few_insults_in_long_texts_are_learned_from_few_examples(spark):
    r = random.Random(4)
    insults = ["grobian", "schuft", "lump"]  # made up for the test
    rows = [(_text(r, "xa", 300) + "".join(f" {x} " for x in r.sample(insults, 2)) * (i % 8 == 0), int(i % 8 == 0)) for i in range(320)]
    frame = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.train_toxicity_model(frame.limit(240))
    scored = frame.subtract(frame.limit(240)).select("toxic", (toxicity.toxicity_of(F.col("text"), model) >= 0.5).cast("int").alias("found"))
    assert scored.where("toxic = 1").agg(F.avg("found")).first()[0] >= 0.8
    assert scored.where("toxic = 0").agg(F.avg("found")).first()[0] <= 0.05


def test_the_sample_is_drawn_from_labels_before_texts_are_read(spark):
    documents = spark.range(1000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    labels = spark.range(900).selectExpr("id AS doc_id", "cast(id % 9 = 0 AS int) AS toxic")
    known, counts = subwords.sampled_texts(documents, labels, "doc_id", "toxic", 50)
    rows = known.collect()
    assert counts == {0: 800, 1: 100} and 50 < len(rows) <= 200
    assert all(x.text == f"text {x.doc_id}" and x.toxic == int(x.doc_id % 9 == 0) for x in rows)
    assert "SortMergeJoin" not in known._jdf.queryExecution().executedPlan().toString()


def test_the_pair_term_equals_the_sum_over_all_pairs():
    random_ = np.random.default_rng(1)
    model = quality.QualityModel(0.3, random_.normal(size=9), random_.normal(size=(9, 3)))
    rows, ids, x = np.array([0, 0, 0, 2, 2]), np.array([1, 4, 7, 0, 8]), random_.normal(size=5)
    expected = []
    for row in range(3):
        own = [(ids[i], x[i]) for i in range(5) if rows[i] == row]
        pairs = sum(model.factors[a] @ model.factors[b] * u * v for k, (a, u) in enumerate(own) for b, v in own[k + 1:])
        expected.append(0.3 + sum(model.weights[a] * u for a, u in own) + pairs)
    assert np.allclose(model.scores(rows, ids, x, 3), expected)


def test_quality_by_structure(spark):
    r = random.Random(3)
    rows = [(" ".join([_text(r, "xa", 1)] * 30) if i % 2 else _text(r, "xa"), 1 - i % 2, None if i % 5 else 7) for i in range(300)]
    model = quality.train_quality_model(spark.createDataFrame(rows, "text string, quality int, n_chars long"))
    texts = [_text(r, "xa"), "tomika " * 30, *ODD]
    scores = [x[0] for x in spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string").orderBy("i")
              .select(quality.quality_of(F.col("text"), F.lit(None), model)).collect()]
    assert scores[0] > 0.5 > scores[1] and all(0 <= s <= 1 for s in scores)
