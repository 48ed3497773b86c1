"""Near-duplicates, repeated passages, benchmark passages and vector links against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from martkit.llm import decontaminate, metric_join, minhash, repeats
from martkit.operators.components import connected_components

R = random.Random(4)
WORDS = ["".join(R.choices("abcdeéz", k=5)) for _ in range(400)]


def _words(n):
    return R.choices(WORDS, k=n)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, x) for x in range(101, 120)] + [(7, 7), (200, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 120), 100), 200: 200}


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 7)  # so that groups span blocks
    base = _words(120)
    texts = [None, "", "!!", "one two", "One  two!"] + [" ".join(_words(60)) for _ in range(10)]
    for _ in range(40):  # near copies, some just under the threshold to each other
        copy = list(base)
        for i in R.sample(range(120), R.choice([0, 1, 2, 3])):
            copy[i] = "edited" + str(R.random())
        texts.append(" ".join(copy))
    df = spark.createDataFrame([(i, x, "clash") for i, x in enumerate(texts)], "doc_id long, text string, node string")
    sets = []
    for x in texts:
        w = "".join(c if c.isalnum() else " " for c in (x or "").lower()).split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and len(a & b) >= 0.8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = {x.doc_id: x.group_id for x in minhash.near_duplicates(df).collect()}
    assert found == dict(enumerate(group))
    assert minhash.keep_one_of_each(df.union(df)).count() == len(set(group))


def test_a_long_chain_of_revisions_is_one_group(spark, monkeypatch):
    words = _words(440)
    texts = [" ".join(words[11 * i:11 * i + 120]) for i in range(30)]  # only neighbours are similar: they share 105 of 127 shingles
    R.shuffle(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block in (minhash.BLOCK, 7):
        monkeypatch.setattr(minhash, "BLOCK", block)
        assert {x.group_id for x in minhash.near_duplicates(df).collect()} == {0}, block


def test_similar_texts_are_proposed_however_often_they_repeat_passages(spark):
    rows = []
    for pair in range(400):  # 81 % of shingles are shared; the copy repeats its first half 20 times
        words = [f"w{pair}x{i}" for i in range(60)]
        rows += [(pair, 0, " ".join(words)), (pair, 1, " ".join(words[:30] * 20 + words[30:56] + ["end"] * 4))]
    found = (spark.createDataFrame(rows, "pair int, side int, text string").select("pair", "side", F.explode(minhash.bands(F.col("text"))).alias("bucket"))
             .groupBy("pair", "bucket").agg(F.count("*").alias("rows"), F.count_distinct("side").alias("sides")))
    assert found.where("rows > sides").count() == 0  # no text is twice in a bucket
    assert found.where("sides = 2").select("pair").distinct().count() == 400


def test_small_groups_are_compared_in_more_parts_as_shingles_grow(spark):
    joint = spark.range(8000).select(F.col("id").alias("node"), F.expr("id DIV 2").alias("joint"))
    packed = joint.select("node", F.expr("cast(repeat('x', 80000) AS binary)").alias("own"))  # 640 MB in all
    parts = minhash._dealt(joint, packed).groupBy("part").count()
    assert parts.agg(F.max("count")).first()[0] * 80000 < 8 * minhash.PART_BYTES


def test_repeats_match_brute_force_by_tree_and_by_counts(spark, monkeypatch):
    passage, other = (" ".join(_words(60)) for _ in range(2))
    texts = [None, "", "short", passage[:199], passage + " x", "y " + passage, passage[20:260] + other, other, other, "a" * 900,
             *(" ".join(_words(20)) + passage[i:i + 215] + " ".join(_words(20)) for i in range(12)), "é" * 150 + "q", "p" + "é" * 150]
    raw = [(x or "").encode() for x in texts]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    wanted = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                gone[i:i + 200] = True
        wanted.append((int(gone.sum()), bytes(x for x, g in zip(b, gone) if not g)))
    df = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, kept int")
    for hot, common in ((repeats.HOT_ROWS, 1), (2, 1), (repeats.HOT_ROWS, 30), (2, 1000)):  # no, some and all anchors are common
        monkeypatch.setattr(repeats, "COMMON", common)
        found = {x.doc_id: (x.n_removed, bytes(x.kept)) for x in repeats.without_repeats(df, hot_rows=hot).collect()}
        assert found == dict(enumerate(wanted)), (hot, common)
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_benchmark_passages(spark):
    item = _words(14)
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "tiny item"), (3, None), (4, " ".join(item))], "item_id long, text string")
    texts = [None, "", "A tiny, ITEM here", " ".join(_words(5) + item[2:12] + _words(5)), " ".join(item[:9])]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    found = {x.doc_id: (x.n_words, x.n_hit, x["items"]) for x in decontaminate.contamination(df, bench).collect()}
    assert found == {0: (0, 0, []), 1: (0, 0, []), 2: (4, 2, ["2"]), 3: (20, 10, ["1", "4"]), 4: (9, 0, [])}
    assert decontaminate.keep_uncontaminated(df, bench).count() == 3


def test_benchmark_hits_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 5)  # so that the texts are read several times
    own = random.Random(8)
    items = [own.choices("ab", k=own.choice([1, 3, 4, 5, 7, 9, 10, 11, 14])) for _ in range(12)] + [["a"] * 12, _words(30), []]
    texts = [own.choices("abc", k=own.randrange(60)) for _ in range(60)] + [["a"] * 40, items[-2][5:17], _words(9) + items[-2] + _words(9)]
    wanted = {}
    for i, text in enumerate(texts):
        hit, found = set(), set()
        for k, item in enumerate(items):
            for window in {tuple(item[a:a + 10]) for a in range(max(1, len(item) - 9))} - {()}:
                for at in range(len(text) - len(window) + 1):
                    if tuple(text[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(k))
        wanted[i] = (len(text), len(hit), sorted(found))
    df = spark.createDataFrame([(i, ", ".join(x)) for i, x in enumerate(texts)] * 2, "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    rows = decontaminate.contamination(df, bench).collect()
    assert len(rows) == 2 * len(texts)
    assert {x.doc_id: (x.n_words, x.n_hit, x["items"]) for x in rows} == wanted
    assert decontaminate.contamination(df, bench.limit(0)).where("n_hit > 0").count() == 0


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_join, "BLOCK", 9)  # so that cells span blocks
    random_ = np.random.default_rng(5)
    centres = random_.normal(size=(6, 8))
    vectors = [(centres[i % 6] + random_.normal(scale=0.25, size=8)).tolist() for i in range(80)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(100, vectors[0], 0), (101, vectors[0], None), (102, None, 0), (103, [0.0] * 8, 0),
                                                            (104, [float("nan")] * 8, 0), (105, [None] * 8, 0), (106, [], 0), (107, [1.0], 0)]
    found = {x.vec_id: (x.n_links, x.component_id) for x in metric_join.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [(i, np.array(v) / np.linalg.norm(v), k) for i, v, k in rows if i <= 100]
    links = {i: {j for j, w, m in good if j != i and m == k and v @ w >= 0.93} for i, v, k in good}
    low = {i: i for i in found}
    for _ in good:
        low |= {i: min([low[i], *(low[j] for j in near)]) for i, near in links.items()}
    assert found == {i: (len(links.get(i, ())), low[i]) for i in found}


def test_a_long_chain_of_vectors_is_one_component(spark, monkeypatch):
    turn = 0.2 * np.arange(30)[:, None] * np.array([1, 2, 3])
    vectors = np.hstack([np.full((30, 1), 3.0), np.cos(turn), np.sin(turn)]) / np.sqrt(12)
    near = vectors @ vectors.T >= 0.93
    assert near.sum() == 30 + 2 * 29 and near.diagonal(1).all()  # only neighbours link
    df = spark.createDataFrame([(key, v.tolist(), 1) for key, v in zip(R.sample(range(30), 30), vectors, strict=True)],
                               "vec_id long, embedding array<double>, label int")
    for block in (metric_join.BLOCK, 9):
        monkeypatch.setattr(metric_join, "BLOCK", block)
        found = metric_join.linked_vectors(df).collect()
        assert {x.component_id for x in found} == {0} and sum(x.n_links for x in found) == 58, block


def test_a_key_with_two_texts_loses_only_the_near_copy(spark):
    copied, other = _words(60), " ".join(_words(60))
    rows = [(2, " ".join(copied)), (5, " ".join([*copied[:59], "end"])), (5, other), (None, other), (7, None), (7, None)]
    df = spark.createDataFrame([(*x, "clash", "clash") for x in rows], "doc_id long, text string, node string, _kept_key string")
    left = minhash.keep_one_of_each(df)
    assert left.columns == df.columns
    assert Counter((x.doc_id, x.text) for x in left.collect()) == Counter([(2, rows[0][1]), (5, other), (7, None)])


def test_clashing_columns_stay_when_repeats_are_cut(spark):
    passage = " ".join(_words(60))
    df = spark.createDataFrame([(i, f"{i} {passage} {i}", 9, "mine", "own", 1.5) for i in range(3)],
                               "doc_id long, text string, n_chars long, kept string, _node string, `a.b` double")
    left = repeats.drop_repeats(df)
    assert left.columns == df.columns and [tuple(x)[3:] for x in left.collect()] == [("mine", "own", 1.5)] * 3
    assert all(x.n_chars == len(x.text) < 20 for x in left.collect())
