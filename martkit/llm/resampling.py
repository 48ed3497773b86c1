"""Importance resampling of documents towards the word use of a target set.

Every word and pair of neighbouring words is hashed to a bucket. How much likelier a bucket is in the
target than in the documents is its gain, a document's weight is the mean gain of its features, and
adding Gumbel noise that depends only on the seed and the key turns "take the highest scores" into a
draw without replacement in proportion to the exponential of the weights.

The share to draw is found by bisection: count jobs over the saved scores narrow the score at which the
draw ends, then the key among rows of that score. Only the drawn rows are sorted, by ranges.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import text_arrays
from martkit.operators.components import saved
from martkit.sources.tables import read_table

BUCKETS = 10_000
#: Words of more bytes are hashed one by one.
LONG_WORD = 64
#: Bounds counted in one bisection job; each job leaves a 16th of the interval.
PROBES = 15
#: Drawn rows sorted in one task.
PART_ROWS = 2_000_000

#: What each byte does to an empty CRC-32 register.
_CRC = np.array([~zlib.crc32(bytes([b]), 0xFFFFFFFF) & 0xFFFFFFFF for b in range(256)], np.uint32)


def _extended(state: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 register values after feeding each its own span of bytes, a byte of all spans at a time."""
    state, sizes = state.copy(), ends - starts
    order = np.argsort(-sizes, kind="stable")
    ordered = sizes[order]
    for step in range(min(LONG_WORD, int(ordered[0]) if len(ordered) else 0)):
        live = order[:np.searchsorted(-ordered, -step, side="left")]  # spans of more than step bytes
        now = state[live]
        state[live] = _CRC[(now ^ data[starts[live] + step]) & 0xFF] ^ (now >> np.uint32(8))
    for i in order[:np.searchsorted(-ordered, -LONG_WORD, side="left")]:
        rest = data[starts[i] + LONG_WORD:ends[i]].tobytes()
        state[i] = ~zlib.crc32(rest, int(~state[i])) & 0xFFFFFFFF
    return state


def feature_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every feature of a block's texts, and the rows' numbers of words."""
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    lower = text_arrays.LOWER[data]
    single = _extended(np.full(len(starts), 0xFFFFFFFF, np.uint32), lower, starts, ends)
    first = np.flatnonzero(rows[1:] == rows[:-1])
    blank = _CRC[(single[first] ^ 32) & 0xFF] ^ (single[first] >> np.uint32(8))
    pairs = _extended(blank, lower, starts[first + 1], ends[first + 1])
    found = np.concatenate([~single, ~pairs]).astype(np.uint32) % np.uint32(buckets)
    return np.concatenate([rows, rows[first]]), found.astype(np.int64), np.bincount(rows, minlength=len(offsets) - 1)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Tasks send one number a bucket, never features."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data, offsets in text_arrays.blocks(batch.column(0)):
                total += np.bincount(feature_buckets(data, offsets, buckets)[1], minlength=buckets)
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, smoothed by one and rounded down."""
    buckets, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_documents + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def text_weights(text: Column, gains: np.ndarray) -> Column:
    """Struct (n_words, n_features, weight): the mean gain of a text's features, rounded down; 0 without any."""
    shared = SparkSession.active().sparkContext.broadcast(gains)  # fixed size: one number a bucket

    @F.arrow_udf("struct<n_words: bigint, n_features: bigint, weight: bigint>")
    def weighed(texts: pa.Array) -> pa.Array:
        parts = [np.zeros((3, 0), np.int64)]
        for data, offsets in text_arrays.blocks(texts):
            rows, found, words = feature_buckets(data, offsets, len(shared.value))
            size, total = np.bincount(rows, minlength=len(words)), np.zeros(len(words), np.int64)
            np.add.at(total, rows, shared.value[found])
            parts.append(np.stack([words, size, total // np.maximum(size, 1)]))
        return pa.StructArray.from_arrays(list(map(pa.array, np.concatenate(parts, axis=1))), names=["n_words", "n_features", "weight"])

    return weighed(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel variable, rounded down, the same for a key at every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def _cut(rows: DataFrame, value: str, wanted: int) -> tuple[int, int] | None:
    """The smallest bound that ``wanted`` rows or more don't exceed, and how many rows lie below that bound.

    Every job counts the rows up to evenly spaced bounds and keeps the interval in which the count
    reaches ``wanted``.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        bounds = sorted({low + (high - low) * i // (PROBES + 1) for i in range(1, PROBES + 1)} | {low})
        counts = rows.agg(*[F.count_if(F.col(value) <= b) for b in bounds]).first()
        reached = next((i for i, n in enumerate(counts) if n >= wanted), len(bounds))
        if reached:
            below, low = counts[reached - 1], bounds[reached - 1] + 1
        high = bounds[reached] if reached < len(bounds) else high
    return low, below


def with_ranks(rows: DataFrame, key: str, fit: Column, wanted: int) -> DataFrame:
    """All rows, with a ``rank`` from 1 for the ``wanted`` fit ones of highest ``score``, ties to smaller keys.

    ``rows`` is saved and holds integers in ``score`` and ``key``; null keys come last, and equal rows of
    equal keys are interchangeable. No more rows than these may be wanted.
    """
    if wanted <= 0:
        return rows.withColumn("rank", F.lit(None).cast("bigint"))
    ordered = rows.withColumn("_low", -F.col("score")).withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(2**63 - 1)))
    score, above = _cut(ordered.where(fit), "_low", wanted)
    last, _ = _cut(ordered.where(fit & (F.col("_low") == score)), "_key", wanted - above)
    drawn = fit & ((F.col("_low") < score) | ((F.col("_low") == score) & (F.col("_key") <= last)))
    # a row's number holds its range and its place there, as they were when this was saved
    placed = saved(ordered.where(drawn).repartitionByRange(math.ceil(wanted / PART_ROWS), "_low", "_key")
                   .sortWithinPartitions("_low", "_key").withColumn("_number", F.monotonically_increasing_id()))
    part = F.shiftright("_number", 33)
    sizes = {r["part"]: r["count"] for r in placed.groupBy(part.alias("part")).count().collect()}  # one row a range
    before = [sum(sizes.get(j, 0) for j in range(i)) for i in range(max(sizes) + 1)]
    rank = F.array(*[F.lit(n).cast("bigint") for n in before])[part.cast("int")] + F.col("_number").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = placed.withColumn("rank", F.when(rank <= wanted, rank))  # equal keys at the end of the draw
    return ordered.where(~drawn).withColumn("rank", F.lit(None).cast("bigint")).unionByName(ranked.drop("_number")).drop("_low", "_key")


def resample(documents: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 25,
             least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """Draws ``percent`` of the documents of ``least_words`` words or more, likelier the more they resemble the target.

    One row per document: the key (an integer), n_features, weight, score and rank. Documents that
    aren't drawn, among them all shorter ones and null texts, have a null rank. Other columns of the
    inputs are ignored, whatever their names. Either table may be empty.
    """
    gains = bucket_gains(bucket_counts(documents, text, buckets), bucket_counts(target, text, buckets))
    found = documents.select(F.col(key).alias("key"), text_weights(F.col(text), gains).alias("found")).select("key", "found.*")
    scored = saved(found.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)))
    fit = F.col("n_words") >= least_words
    ranked = with_ranks(scored, "key", fit, percent * scored.where(fit).count() // 100)
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn towards the word use of the benchmark texts.

    Columns: doc_id, n_features, weight, score, rank (1 for the highest score; null if not drawn).
    """
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
