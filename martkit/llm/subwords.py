"""A linear softmax over averaged subword vectors, trained by stochastic gradient descent in numpy.

A text is the bag of the byte n-grams of its lower-cased words, word ends included, each hashed to
a bucket that owns a vector; the text's vector is their average. Misspelt or unseen words share
most n-grams with known ones, so they land near them. After training, each bucket's vector times
the softmax weights is stored as one score per class, which makes scoring one lookup per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm import text_arrays

BUCKETS = 1 << 18


@dataclass
class SubwordModel:
    """Class names, scores by bucket and class, n-gram sizes and the calibrated temperature.

    ``blank`` is the number of neutral n-grams added to every average, so that one odd n-gram of a
    very short text isn't taken for strong evidence.
    """

    labels: list
    scores: np.ndarray
    bias: np.ndarray
    sizes: tuple[int, ...]
    temperature: float = 1.0
    blank: int = 0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """One row of class probabilities per text; texts without words get those of no evidence."""
        parts = [np.zeros((0, len(self.labels)))]
        for data, offsets in text_arrays.blocks(texts):
            total, count = np.zeros((len(offsets) - 1, len(self.labels))), np.zeros(len(offsets) - 1)
            for positions, buckets in ngrams(data, offsets, self.sizes):
                bounds = np.searchsorted(positions, offsets)
                total += text_arrays.row_sums(self.scores[buckets], bounds)
                count += np.diff(bounds)
            parts.append(softmax((total / np.maximum(count + self.blank, 1)[:, None] + self.bias) / self.temperature))
        return np.concatenate(parts)

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """The share of each text's n-grams that were common in training; 0 for texts without words."""
        parts, seen = [np.zeros(0)], self.scores.any(axis=1)
        for data, offsets in text_arrays.blocks(texts):
            known, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for positions, buckets in ngrams(data, offsets, self.sizes):
                bounds = np.searchsorted(positions, offsets)
                known += text_arrays.row_sums(seen[buckets].astype(float), bounds)
                count += np.diff(bounds)
            parts.append(known / np.maximum(count, 1))
        return np.concatenate(parts)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def ngrams(data: np.ndarray, offsets: np.ndarray, sizes: tuple[int, ...]):
    """For each size, the positions and buckets of the block's n-grams that lie in one word.

    A word's n-grams may include the blank before or after it; no n-gram spans two rows or words.
    """
    plain = np.full(len(data) + len(offsets) + 8, 32, np.uint8)  # a blank between rows
    moved = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) + 1
    plain[moved] = np.where(text_arrays.WORD_BYTE[data], text_arrays.LOWER[data], 32)
    blank = plain == 32
    before = offsets + np.arange(len(offsets))
    packed, inner, length = plain.astype(np.uint64), np.zeros(len(plain), bool), len(plain)
    for size in range(2, max(sizes) + 1):
        length -= 1
        packed = packed[:length] | (plain[size - 1:size - 1 + length].astype(np.uint64) << np.uint64(8 * (size - 1)))
        if size > 2:
            inner = inner[:length] | blank[size - 2:size - 2 + length]
        if size in sizes:
            keep = np.flatnonzero(~inner[:length] & ~(blank[:length] & blank[size - 1:size - 1 + length]))
            hashed = (packed[keep] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            rows = np.searchsorted(before, keep, side="right") - 1
            yield keep - rows, (hashed >> np.uint64(64 - 18)).astype(np.int32)


def bag_column(texts: Column, sizes: tuple[int, ...], blank: int) -> Column:
    """Per text, its distinct buckets and their shares of its n-grams, as two packed arrays."""
    @F.arrow_udf("struct<buckets: binary, shares: binary>")
    def bags(values: pa.Array) -> pa.Array:
        buckets, shares = [], []
        for data, offsets in text_arrays.blocks(values):
            found = list(ngrams(data, offsets, sizes))
            bounds = [np.searchsorted(positions, offsets) for positions, _ in found]
            for row in range(len(offsets) - 1):
                own = np.concatenate([x[b[row]:b[row + 1]] for (_, x), b in zip(found, bounds, strict=True)])
                names, counts = np.unique(own, return_counts=True)
                buckets.append(names.astype(np.int32).tobytes())
                shares.append((counts / max(1, len(own) + blank)).astype(np.float32).tobytes())
        return pa.StructArray.from_arrays([pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
                                          names=["buckets", "shares"])
    return bags(texts)


def balanced_sample(rows: DataFrame, label: str, per_label: int, seed: int = 7) -> tuple[DataFrame, dict]:
    """About ``per_label`` random rows of each non-null label (all rows of a rarer one), and all labels' counts."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0.0)
    for name, count in counts.items():
        share = F.when(F.col(label) == F.lit(name), F.lit(min(1.0, per_label / count))).otherwise(share)
    chosen = rows.where(F.col(label).isNotNull()).where(F.rand(seed) < share)
    return chosen.limit(2 * per_label * max(1, len(counts))), counts


def sampled_texts(documents: DataFrame, labels: DataFrame, key: str, label: str, per_label: int) -> tuple[DataFrame, dict]:
    """The documents of a balanced sample of the labels, with their label, and all labels' counts.

    The sample is drawn from the labels alone and is bounded, so it is broadcast and no text is shuffled.
    """
    sample, counts = balanced_sample(labels.select(key, label), label, per_label)
    return documents.join(F.broadcast(sample), key), counts


def train(rows: DataFrame, text: str, label: str, sizes: tuple[int, ...], per_label: int,
          dimensions: int = 8, epochs: int = 12, rate: float = 0.1, use_bias: bool = False,
          blank: int = 0, decay: float = 0.0, calibration_share: float = 0.2,
          counts: dict | None = None, contrast: bool = False) -> SubwordModel:
    """Fits the model on a bounded sample of labelled rows.

    The sample holds about ``per_label`` rows of each label; their n-grams are counted on the
    executors, and only these bags reach the Spark driver. A fifth of the sample is kept back to
    fit the temperature that makes the probabilities honest. With a bias term, they also follow the
    labels' shares of all rows. Given the labels' ``counts``, the rows are taken as the sample itself
    (see :func:`sampled_texts`). With ``contrast``, n-grams count by how unevenly the labels use them, so
    that a few telling words in a long text are learned from few examples. Without labelled rows the model has one class, None.
    """
    sample = rows.select(F.col(text).alias("text"), F.col(label).alias("label"))
    if counts is None:
        sample, counts = balanced_sample(sample, "label", per_label)
    found = sample.select("label", bag_column(F.col("text"), sizes, blank).alias("bag")).select("label", "bag.*").toPandas()
    found = found[found["buckets"].map(len) > 0]
    labels = sorted(found["label"].unique().tolist())
    if not labels:
        return SubwordModel([None], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), sizes)
    sampled = found["label"].value_counts()
    model = _fit(found, labels, sizes, dimensions, epochs, rate, use_bias, decay, calibration_share, contrast)
    del found
    text_arrays.release_memory()  # the Spark driver goes on with other work
    model.blank = blank
    if use_bias:  # the sample is balanced, the table is not: move the log odds by the difference
        shift = [np.log(counts[x] / sum(counts.values()) * sampled.sum() / sampled[x]) for x in labels]
        model.bias = model.bias + model.temperature * np.array(shift)
    return model


def _contrasts(buckets: list, target: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """How unevenly each bucket is spread over the labels: the log ratio of its largest to its smallest share of texts."""
    rates = []
    for label in np.unique(target[rows]):
        own = rows[target[rows] == label]
        held = np.bincount(np.concatenate([buckets[i] for i in own]), minlength=size + 1)[:size]
        rates.append((held + 1) / (len(own) + 2))
    return np.log(np.max(rates, axis=0) / np.min(rates, axis=0))


def _fit(found: pd.DataFrame, labels: list, sizes, dimensions, epochs, rate, use_bias, decay,
         calibration_share, contrast=False) -> SubwordModel:
    random = np.random.default_rng(11)
    order = random.permutation(len(found))
    buckets = [np.frombuffer(x, np.int32) for x in found["buckets"]]
    shares = [np.frombuffer(x, np.float32) for x in found["shares"]]
    target = np.searchsorted(labels, found["label"].to_numpy())
    kept_back = int(len(order) * calibration_share) if len(order) >= 50 else 0
    held, order = order[:kept_back], order[kept_back:]

    # only buckets seen in several texts of one label get a vector; the last place stands for all others
    several = np.zeros(BUCKETS, bool)
    for label in np.unique(target[order]):
        own = order[target[order] == label]
        seen = np.bincount(np.concatenate([buckets[i] for i in own]), minlength=BUCKETS)
        several |= seen >= max(min(3, len(own)), len(own) / 250)
    common = np.flatnonzero(several)
    place = np.full(BUCKETS, len(common), np.int32)
    place[common] = np.arange(len(common))
    for i, own in enumerate(buckets):
        known = place[own] < len(common)
        buckets[i] = np.append(place[own[known]], len(common)).astype(np.int32)
        shares[i] = np.append(shares[i][known], 0).astype(np.float32)
    gains = np.append(_contrasts(buckets, target, order, len(common)) if contrast else np.ones(len(common)), 0).astype(np.float32)
    shares = [part * gains[own] for own, part in zip(buckets, shares, strict=True)]
    vectors = random.normal(0, 0.1, (len(common) + 1, dimensions)).astype(np.float32)
    weights = random.normal(0, 0.5, (dimensions, len(labels))).astype(np.float32)
    bias = np.zeros(len(labels), np.float32)
    squares = [np.full(x.shape, 1e-6, np.float32) for x in (vectors, weights, bias)]

    def averaged(rows):
        ids, part = np.concatenate([buckets[i] for i in rows]), np.concatenate([shares[i] for i in rows])
        sizes = np.array([len(buckets[i]) for i in rows])
        return ids, part, sizes, np.add.reduceat(vectors[ids] * part[:, None], np.cumsum(sizes) - sizes)

    def step(values, index, slope, speed):
        squares[index][:] += slope ** 2
        values -= speed * slope / np.sqrt(squares[index])

    for epoch in range(epochs):
        speed = rate * (1 - epoch / epochs)
        random.shuffle(order)
        for at in range(0, len(order), 32):
            rows = order[at:at + 32]
            ids, part, sizes_, mean = averaged(rows)
            error = softmax(mean @ weights + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            back = error @ weights.T
            slopes = [np.bincount(ids, np.repeat(back[:, d], sizes_) * part, len(vectors)) for d in range(dimensions)]
            step(vectors, 0, np.stack(slopes, axis=1).astype(np.float32) + decay * vectors, speed)
            step(weights, 1, mean.T @ error, speed)
            if use_bias:
                step(bias, 2, error.sum(axis=0), speed)
    temperature = 1.0
    if len(held):
        scores = averaged(held)[3] @ weights + bias
        loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(held)), target[held]] + 1e-12).mean()
        temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    table = np.zeros((BUCKETS, len(labels)), np.float32)
    table[common] = gains[:-1, None] * (vectors[:-1] @ weights)
    return SubwordModel(labels, table, bias.astype(np.float64), sizes, temperature)
