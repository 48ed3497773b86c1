"""Licence notices against a plain search of the word lists."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from martkit.llm import licenses

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ALL = licenses.FAMILIES + licenses.VARIANTS


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text):
    own = _words(text)
    at = lambda p: [i for i in range(len(own)) if own[i:i + len(p.split())] == p.split()]
    return len(own), sorted((n, i) for n, t in enumerate(ALL) for i in at(t.key) if all(at(r) for r in t.required))


def test_places_equal_a_plain_search(spark):
    r = random.Random(3)
    parts = [p for t in ALL for p in (t.key, *t.required)] + ["gnu", "License", "CC", "by", "mit", "ödland", "2", "public general"]
    texts = [" ".join(r.choices(parts, k=r.randint(1, 12))) for _ in range(300)]
    texts += [None, "", " \n", "license", "gnu general public", "CC-BY_NC 4.0", "MIT\x00License " * 3000, "the " * 50_000 + "Apache License", texts[0]]
    frame = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "i int, text string, places string")
    counts = licenses.word_documents(frame, "text", ALL)
    assert counts["license"] == sum("license" in _words(x) for x in texts)
    found = frame.select("i", licenses.license_places(F.col("text"), counts).alias("f")).orderBy("i").collect()
    for text, row in zip(texts, found, strict=True):
        assert (row.f.n_words, sorted((p.template, p.start) for p in row.f.places)) == _plain(text)
        assert all(0 < p.likeness <= 1 for p in row.f.places)


def test_the_index_words_do_not_change_what_is_found(spark):
    frame = spark.createDataFrame([("Licensed under the Apache License, Version 2.0.",)], "text string")
    for counts in ({}, {"apache": 9, "license": 1}, {"apache": 1, "license": 9, "version": 5}):
        found = frame.select(licenses.license_places(F.col("text"), counts).alias("f")).first().f
        assert [(p.label, p.start, p.likeness) for p in found.places] == [("apache", 3, 1.0), ("apache-2.0", 3, 1.0)]


def test_no_texts(spark):
    empty = spark.createDataFrame([], "text string")
    counts = licenses.word_documents(empty, "text", ALL)
    assert counts == {} and empty.select(licenses.license_places(F.col("text"), counts)).count() == 0


def test_document_columns(spark, tmp_path):
    rows = [(1, "x MIT License and the GNU General Public License, version 3"), (2, None), (3, "permission")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert tuple(found[1])[:7] == (1, 11, 2, 1, 5, "gpl,mit", "gpl,gpl-3.0,mit") and 0 < found[1].score <= 1
    assert tuple(found[2]) == (2, 0, 0, None, None, "", "", 0.0) and found[3].n_words == 1


def test_only_column_expressions(spark):
    frame = spark.createDataFrame([("a",)], "text string").select(licenses.license_places(F.col("text"), {}))
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
