"""Quality scores of texts by a factorisation machine over hashed words, structure and metadata.

The machine scores a sparse vector x as w0 + sum(w_i x_i) + sum over pairs (v_i . v_j) x_i x_j. The
pair term is computed in linear time as half the difference between the square of a sum and the
sum of squares, for each factor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import subwords, text_arrays
from martkit.sources.tables import read_table

WORDS = 1 << 17
STATISTICS, BINS = 9, 12
#: Labelled texts of each label to learn from.
PER_LABEL = 2500
SIZE = WORDS + 128 + (STATISTICS + 1) * BINS

_KIND = np.zeros(256, np.int64)  # 0 other ASCII, 1 upper case, 2 lower case, 3 digit, 4 blank, 5 non-ASCII
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 5
_KIND[[9, 10, 13, 32]] = 4


@dataclass
class QualityModel:
    """Constant, weight and factors of each feature."""

    constant: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """Log odds of label 1 for ``count`` sparse rows, given sorted by row."""
        bounds = np.searchsorted(rows, np.arange(count + 1))
        own = self.factors[features] * values[:, None]
        sums = text_arrays.row_sums(own, bounds)
        squares = text_arrays.row_sums(own ** 2, bounds)
        return (self.constant + text_arrays.row_sums(self.weights[features] * values, bounds)
                + 0.5 * (sums ** 2 - squares).sum(axis=1))


def features(data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, feature and value of every non-zero entry of a block's texts, sorted by row.

    Words count by the share of their occurrences, ASCII symbols by their density, and each
    structure statistic, like the stated length, by the bin it falls in. ``lengths`` are the
    stated lengths (NaN if unknown).
    """
    count, size = len(offsets) - 1, np.diff(offsets)
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    lower = text_arrays.LOWER[data]
    words = text_arrays.span_hashes(lower, starts, ends)
    per_row = np.maximum(1, np.bincount(rows, minlength=count))
    pairs, times = np.unique(rows * WORDS + (words >> np.uint64(47)).astype(np.int64), return_counts=True)
    word_rows = pairs // WORDS
    word_values = np.sqrt(times / per_row[word_rows])

    row_of_byte = np.repeat(np.arange(count), size)
    kinds = np.bincount(row_of_byte * 6 + _KIND[data], minlength=count * 6).reshape(count, 6) / np.maximum(1, size)[:, None]
    symbols = np.flatnonzero((data < 128) & ((_KIND[data] == 0) | (data == 10)))
    marks, mark_times = np.unique(row_of_byte[symbols] * 128 + data[symbols], return_counts=True)
    repeated = (words[1:] == words[:-1]) & (rows[1:] == rows[:-1])
    doubled = symbols[1:][(np.diff(symbols) == 1) & (data[symbols[1:]] == data[symbols[:-1]])]
    by_row = lambda x: np.bincount(x, minlength=count)
    statistics = np.stack([
        kinds[:, 1] / np.maximum(1e-9, kinds[:, 1] + kinds[:, 2]), 4 * kinds[:, 0], 4 * kinds[:, 3], 2 * kinds[:, 4],
        by_row(rows[1:][repeated]) / per_row, by_row(word_rows) / per_row, 10 * by_row(row_of_byte[doubled]) / np.maximum(1, size),
        np.bincount(rows, ends - starts, count) / per_row / 12, np.log2(size + 1) / 20], axis=1)
    bins = np.clip((statistics * (BINS - 1)).astype(np.int64), 0, BINS - 1)
    stated = np.where(np.isfinite(lengths) & (lengths >= 0), 1 + np.log2(np.maximum(lengths, 0) + 1) / 2, 0)
    bins = np.column_stack([bins, np.clip(stated, 0, BINS - 1).astype(np.int64)]) + np.arange(STATISTICS + 1) * BINS

    all_rows = np.concatenate([word_rows, marks // 128, np.repeat(np.arange(count), STATISTICS + 1)])
    all_features = np.concatenate([pairs % WORDS, WORDS + marks % 128, WORDS + 128 + bins.ravel()])
    values = np.concatenate([word_values, np.minimum(1, 10 * mark_times / np.maximum(1, size[marks // 128])),
                             np.full(bins.size, 0.5)])
    order = np.argsort(all_rows, kind="stable")
    return all_rows[order], all_features[order], values[order]


def _blocks(texts: pa.Array, lengths: pa.Array):
    stated, at = lengths.cast(pa.float64()).to_numpy(zero_copy_only=False), 0
    for data, offsets in text_arrays.blocks(texts):
        yield len(offsets) - 1, features(data, offsets, stated[at:at + len(offsets) - 1])
        at += len(offsets) - 1


def _bags(text: Column, length: Column) -> Column:
    @F.arrow_udf("struct<features: binary, shares: binary>")
    def bags(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        names, shares = [], []
        for count, (rows, own, values) in _blocks(texts, lengths):
            for cut in np.split(np.arange(len(rows)), np.searchsorted(rows, np.arange(1, count))):
                names.append(own[cut].astype(np.int32).tobytes())
                shares.append(values[cut].astype(np.float32).tobytes())
        return pa.StructArray.from_arrays([pa.array(names, pa.binary()), pa.array(shares, pa.binary())],
                                          names=["features", "shares"])
    return bags(text, length.cast("double"))


def train_quality_model(rows: DataFrame, text: str = "text", label: str = "quality", length: str = "n_chars",
                        per_label: int = PER_LABEL, factors: int = 4, epochs: int = 12, rate: float = 0.1,
                        counts: dict | None = None) -> QualityModel:
    """Learns from rows labelled 0 or 1, about ``per_label`` of each; rows with another or no label are left out.

    With the labels' ``counts``, the rows are the sample to learn from.

    The features are built on the executors; only those of the bounded sample reach the Spark
    driver, where minibatch gradient descent fits the machine. Without labelled rows every score is 0.5.
    """
    sample = rows.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).alias("label"), F.col(length).alias("length"))
    if counts is None:
        sample, counts = subwords.balanced_sample(sample, "label", per_label)
    found = sample.select("label", _bags(F.col("text"), F.col("length")).alias("bag")).select("label", "bag.*").toPandas()
    model = QualityModel(0.0, np.zeros(SIZE), np.zeros((SIZE, factors)))
    if found.empty:
        return model
    random = np.random.default_rng(5)
    owned = [np.frombuffer(x, np.int32) for x in found["features"]]
    values = [np.frombuffer(x, np.float32).astype(np.float64) for x in found["shares"]]
    target = (found["label"].to_numpy() == 1).astype(float)
    common = np.bincount(np.concatenate(owned), minlength=SIZE) >= 3
    place = np.cumsum(common) - 1
    values = [v[common[x]] for x, v in zip(owned, values, strict=True)]
    owned = [place[x[common[x]]] for x in owned]
    total = int(common.sum())
    small = QualityModel(0.0, np.zeros(total), random.normal(0, 0.05, (total, factors)))
    squares = [np.full(x.shape, 1e-3) for x in (small.weights, small.factors)]
    order = np.arange(len(found))
    for epoch in range(epochs):
        speed = rate * (1 - epoch / epochs)
        random.shuffle(order)
        for at in range(0, len(order), 32):
            chosen = order[at:at + 32]
            sizes = [len(owned[i]) for i in chosen]
            rows_, ids = np.repeat(np.arange(len(chosen)), sizes), np.concatenate([owned[i] for i in chosen])
            x = np.concatenate([values[i] for i in chosen])
            odds = small.scores(rows_, ids, x, len(chosen))
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target[chosen]
            sums = text_arrays.row_sums(small.factors[ids] * x[:, None], np.searchsorted(rows_, np.arange(len(chosen) + 1)))
            pull = error[rows_] * x
            small.constant -= 0.1 * speed * error.mean()
            slope = np.bincount(ids, pull, total) + 1e-4 * small.weights
            squares[0] += slope ** 2
            small.weights -= speed * slope / np.sqrt(squares[0])
            slope = np.stack([np.bincount(ids, pull * (sums[rows_, f] - small.factors[ids, f] * x), total)
                              for f in range(factors)], axis=1) + 1e-4 * small.factors
            squares[1] += slope ** 2
            small.factors -= speed * slope / np.sqrt(squares[1])
    everywhere = {k: v / sum(counts.values()) for k, v in counts.items()}
    sampled = target.mean()
    if 0 < sampled < 1:  # the sample is balanced, the table is not: move the log odds by the difference
        small.constant += np.log(everywhere[1] / everywhere[0]) - np.log(sampled / (1 - sampled))
    model.constant, model.weights[common], model.factors[common] = small.constant, small.weights, small.factors
    return model


def quality_of(text: Column, length: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text would be labelled 1, for null and empty texts too.

    ``length`` is the stated length of the text, used as metadata; it may be null or wrong.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # fixed size: features x factors

    @F.arrow_udf("double")
    def scored(texts: pa.Array, lengths: pa.Array) -> pa.Array:
        parts = [np.zeros(0)]
        for count, entries in _blocks(texts, lengths):
            parts.append(1 / (1 + np.exp(-np.clip(shared.value.scores(*entries, count), -500, 500))))
        return pa.array(np.concatenate(parts), pa.float64())

    return scored(text, length.cast("double"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them.

    Columns: doc_id, held_out (not used for learning), score, predicted (1 from a score of 0.3).
    """
    documents = read_table(spark, folder, "documents")
    held_out = lambda key: F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1))
    known, counts = subwords.sampled_texts(documents.select("doc_id", "text", "n_chars"), labels, "doc_id", "quality", PER_LABEL)
    model = train_quality_model(known, counts=counts)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             quality_of(F.col("text"), F.col("n_chars"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
