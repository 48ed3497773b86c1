"""Importance resampling against a plain version of its arithmetic."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from martkit.llm import resampling, text_arrays

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _features(text):
    own = _words(text)
    return len(own), own + [f"{a} {b}" for a, b in zip(own, own[1:])]


def _plain(documents, target, percent, least, buckets, seed=7):
    place = lambda f: zlib.crc32(f.encode()) % buckets
    known = [(key, *_features(text)) for key, text in documents]
    ours, theirs = Counter(place(f) for *_, fs in known for f in fs), Counter(place(f) for x in target for f in _features(x)[1])
    all_ours, all_theirs = ours.total(), theirs.total()
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * (all_ours + buckets) / ((ours[b] + 1) * (all_theirs + buckets))))
    rows = []
    for key, words, features in known:
        weight = sum(gain(place(f)) for f in features) // len(features) if features else 0
        noise = (int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([key, len(features), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None, words])
    fit = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[:percent * len(fit) // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


def test_equal_to_the_plain_version(spark):
    r = random.Random(8)
    vocabulary = ["Haus", "haus", "Über", "a", "b7", "long" * 40, "wort" * 700, "日本語", "x"]
    text = lambda: r.choice([" ", "\n", ". "]).join(r.choices(vocabulary, k=r.randint(0, 60)))
    documents = [(i, text()) for i in range(300)] + [(300, None), (301, ""), (302, "a " * 40_000), (302, "a " * 40_000), (303, "z" * 100_000), (None, "b7 " * 30)]
    target = [text() for _ in range(20)] + [None, ""]
    frame = spark.createDataFrame([(*x, 1) for x in documents], "doc_id long, text string, weight int")
    for percent, least in ((25, 20), (100, 1), (0, 0), (1, 5)):
        found = resampling.resample(frame, spark.createDataFrame([(x,) for x in target], "text string"), percent=percent, least_words=least, buckets=500)
        assert Counter(map(tuple, found.collect())) == _plain(documents, target, percent, least, 500)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resampling.resample(none, one).count() == 0
    assert tuple(resampling.resample(one, none, percent=100, least_words=0).first())[4] == 1


def test_ties_and_repeated_keys_at_the_end_of_the_draw(spark):
    rows = spark.createDataFrame([(k, 5) for k in (4, 4, 4, 1, 9)] + [(7, 8), (2, -3)], "key long, score long")
    for wanted in range(1, 8):
        found = resampling.with_ranks(rows, "key", F.lit(True), wanted).collect()
        assert len(found) == 7
        assert [(r.key, r["rank"]) for r in sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])] == \
            list(zip([7, 1, 4, 4, 4, 9, 2], range(1, wanted + 1)))


def test_buckets_are_checksums_of_the_features():
    text = "Ab cd! " + "e" * 200 + " é"
    data, offsets = next(text_arrays.blocks(pa.array([text, ""])))
    rows, buckets, words = resampling.feature_buckets(data, offsets, 1 << 31)
    assert Counter(buckets.tolist()) == Counter(zlib.crc32(f.encode()) % (1 << 31) for f in _features(text)[1])
    assert words.tolist() == [4, 0] and np.all(rows == 0)
