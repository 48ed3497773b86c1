"""Hard negatives and packed products against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from martkit.llm import negatives


@pytest.mark.parametrize("most", [1, 40, 300, 2**20, 2**28])
def test_packed_products_are_exact(most):
    r = np.random.default_rng(most)
    for rows, others in ((1, 1), (3, 7), (5, 64)):
        a, c = r.integers(-most, most + 1, (rows, 9)), r.integers(-most, most + 1, (others, 9))
        assert (negatives.packed_products(a, c) == a @ c.T).all()
        assert (negatives.packed_products(np.abs(a), -np.abs(c)) == np.abs(a) @ -np.abs(c).T).all()


def _plain(rows, every, scale=256):
    own = [(i, k, [math.floor(scale * float(x)) for x in v]) for i, k, v in rows
           if None not in (i, k, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = Counter()
    for place, (anchor, label, vector) in enumerate(own):
        if anchor % every:
            continue
        near = sorted((-sum(a * b for a, b in zip(vector, v)), i, k) for j, (i, k, v) in enumerate(own) if j != place)
        for low, positive, _ in [x for x in near if x[2] == label][:5]:
            hard = [x for x in near if x[2] != label and 80 * -low <= 100 * -x[0] <= 100 * -low][:5]
            found.update((anchor, positive, rank, i, -low, -score) for rank, (score, i, _) in enumerate(hard, 1))
    return found


@pytest.mark.parametrize("block", [7, negatives.BLOCK])
def test_equal_to_the_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)
    r = random.Random(6)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(3)]
    rows = [(i, r.randrange(3), [x + r.gauss(0, 0.2) for x in r.choice(centres)]) for i in range(120)]
    rows += [(200, 1, centres[0]), (200, 1, centres[0]), (201, 2, centres[0]), (202, None, centres[0]), (None, 1, centres[0]), (210, 1, None),
             (220, 1, [float("nan")] * 6), (230, 2, [None, 1.0]), (240, 2, [float("-inf")]), (250, 0, [0.5, 2.0]), (260, 0, []), (270, 1, [0.0] * 6)]
    frame = spark.createDataFrame([(*x, "clash") for x in rows], "vec_id long, label int, embedding array<double>, row string")
    found = negatives.hard_negatives(frame, anchor_every=10).collect()
    expected = _plain(rows, 10)
    assert Counter(map(tuple, found)) == expected and expected.total() > 50


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(empty).count() == 0
    lonely = spark.createDataFrame([(100, 1, [1.0])], "vec_id long, label int, embedding array<float>")
    assert negatives.hard_negatives(lonely).count() == 0
