"""Shards of near-equal bytes by histogram sort.

Rows are ordered by a hash of their text, then of their key, so equal texts lie side by side and a
group of copies of any size can still be cut. Splitters of that order are found by counting the
exact bytes below candidate keys, with closer candidates each time, until every splitter is near
enough to its target. Rows then move once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import saved
from martkit.sources.tables import read_table

PROBES = 15
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def order_key(text: Column, key: Column) -> Column:
    """64 bits: the upper half from the text, the lower half from the row's key."""
    low = F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.xxhash64(text).bitwiseAND(F.lit(-(1 << 32))).bitwiseOR(low)


def _below(rows: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a place below each probe."""
    shared = rows.sparkSession.sparkContext.broadcast(probes)  # a few thousand numbers

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, number = np.zeros(len(shared.value) + 1, np.int64), np.zeros(len(shared.value) + 1, np.int64)
        for batch in batches:
            bins = np.searchsorted(shared.value, batch["place"].to_numpy(), side="right")
            np.add.at(size, bins, batch["size"].to_numpy())
            number += np.bincount(bins, minlength=len(number))
        used = np.flatnonzero(number)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(number[used])],
                                         names=["bin", "size", "number"])

    found = rows.mapInArrow(counted, "bin bigint, size bigint, number bigint").groupBy("bin").agg(F.sum("size"), F.sum("number")).collect()
    size, number = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for bin_, a, b in found:
        size[bin_], number[bin_] = a, b
    return np.cumsum(size)[:-1], np.cumsum(number)[:-1]


def splitters(rows: DataFrame, parts: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that cut rows (place, size) into parts of near-equal size, and the rows below each.

    A splitter is done when its bytes are within ``tolerance`` of a part's from the target, or when
    no key lies between its two nearest candidates.
    """
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = [total * i / parts for i in range(1, parts)]
    low, high = [LOWEST] * len(targets), [HIGHEST] * len(targets)
    best: list[tuple[float, int, int]] = [(float("inf"), LOWEST, 0)] * len(targets)
    open_ = list(range(len(targets))) if total else []
    while open_:
        probes = np.array(sorted({low[i] + (high[i] - low[i]) * k // (PROBES + 1) for i in open_ for k in range(1, PROBES + 1)} | {high[i] for i in open_}), np.int64)
        size, number = _below(rows, probes)
        for i in open_:
            at = int(np.searchsorted(size, targets[i]))  # the first probe with the target below it
            for k in (at - 1, at):
                if 0 <= k < len(probes):
                    best[i] = min(best[i], (abs(float(size[k]) - targets[i]), int(probes[k]), int(number[k])))
            low[i] = max(low[i], int(probes[at - 1])) if at else low[i]
            high[i] = min(high[i], int(probes[at])) if at < len(probes) else high[i]
        open_ = [i for i in open_ if best[i][0] > tolerance * total / parts and high[i] - low[i] > 1]
    order = sorted((key, number) for _, key, number in best)
    return np.array([x[0] for x in order], np.int64), np.array([x[1] for x in order], np.int64)


def sharded(rows: DataFrame, place: Column, size: Column, shards: int = 24, parts: int = 8, tolerance: float = 0.01) -> DataFrame:
    """The rows with a shard (0 to shards - 1) and a slot, gapless from 0 within the shard.

    Shards get near-equal sums of ``size`` in the order of ``place``; rows with the same place stay
    together. Each shard is cut into ``parts`` pieces that are sorted apart, so no task sorts a
    whole shard; raise ``parts`` for large tables. An empty table gives no rows.
    """
    placed = rows.withColumns({"_place": place, "_size": size})
    cuts, below = splitters(saved(placed.select(F.col("_place").alias("place"), F.col("_size").cast("bigint").alias("size"))), shards * parts, tolerance)
    first = [0, *below.tolist()]
    offsets = F.array(*[F.lit(first[i] - first[i - i % parts]).cast("bigint") for i in range(shards * parts)])
    shared = SparkSession.active().sparkContext.broadcast(cuts)  # shards x parts numbers

    @F.arrow_udf("int")
    def piece(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(shared.value, places.to_numpy(), side="right"), pa.int32())

    ranked = placed.withColumn("_piece", piece("_place"))
    return (ranked.withColumn("shard", F.floor(F.col("_piece") / parts).cast("int"))
            .withColumn("slot", F.expr("row_number() OVER (PARTITION BY _piece ORDER BY _place)") - 1 + F.get(offsets, F.col("_piece")))
            .drop("_place", "_size", "_piece"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes; a document's size is its text's bytes plus 8.

    Columns: doc_id, size, text_crc32, law, shard, slot, grown_shard (null: another number of
    shards moves rows between all of them).
    """
    documents = read_table(spark, folder, "documents")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint")
    known = documents.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                             order_key(F.col("text"), F.col("doc_id")).alias("place"))
    return sharded(known, F.col("place"), F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
