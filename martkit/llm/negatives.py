"""Hard negatives for training vectors: of another label, but nearly as close to the anchor as a positive.

Components are rounded to integers, so scores are exact. Several candidates' components, each shifted
to be non-negative, are packed into separate fields of one wide integer; multiplying it by an anchor's
component multiplies every candidate's at once, and after adding up the products each field holds one
candidate's inner product. The packed integers fit the 53 exact bits of a double, so that a matrix
product does this for whole blocks.

Anchors and candidates meet in pairs of blocks, spread over all tasks; a pair of blocks returns no more
than the few best candidates of each of its anchors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.components import saved

#: Vectors in a block of anchors or candidates, and anchors multiplied at once.
BLOCK, SLICE = 32_768, 64
#: Most tasks that pairs of blocks are dealt to.
MOST_PARTS = 10_000
#: Integers up to here are exact in a double.
EXACT_BITS = 53


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices, as int64."""
    low_a, low_c = min(0, int(anchors.min())), min(0, int(candidates.min()))
    moved_a, moved_c = anchors - low_a, candidates - low_c
    width = max(1, int(moved_a.max()) * int(moved_c.max()) * anchors.shape[1]).bit_length()
    if width > EXACT_BITS:  # components far beyond those of unit vectors: integers of any size
        return (anchors.astype(object) @ candidates.astype(object).T).astype(np.int64)
    fields = EXACT_BITS // width
    lanes = math.ceil(len(candidates) / fields)
    wide = np.zeros((lanes, anchors.shape[1]))
    for field in range(fields):
        own = moved_c[field * lanes:(field + 1) * lanes]
        wide[:len(own)] += own * float(1 << field * width)
    sums = (moved_a.astype(float) @ wide.T).astype(np.int64)
    unpacked = np.concatenate([(sums >> field * width) & ((1 << width) - 1) for field in range(fields)], axis=1)[:, :len(candidates)]
    # (a - la)(c - lc) summed up is ac - lc a - la c + la lc for every component
    return unpacked + low_c * anchors.sum(axis=1)[:, None] + low_a * candidates.sum(axis=1)[None] - low_a * low_c * anchors.shape[1]


def _integers(vectors: pa.Array, scale: int, size: int) -> np.ndarray:
    """Vectors as rows of integers; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.zeros((len(vectors), size), np.int64)
    found[np.arange(size) < lengths[:, None]] = np.floor(scale * values).astype(np.int64)
    return found


def _best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest allowed scores, ties to smaller ids."""
    own = np.flatnonzero(allowed)
    if len(own) > most:
        own = own[scores[own] >= np.partition(scores[own], len(own) - most)[len(own) - most]]
    return own[np.lexsort((ids[own], -scores[own]))[:most]]


def _blockwise(vectors: DataFrame, anchors: DataFrame, scale: int, size: int, chosen: Callable, fields: str) -> DataFrame:
    """Rows (anchor, fields...) that ``chosen`` gives for each anchor and block of candidates.

    ``chosen(anchor, scores, ids, labels, rows)`` yields one array a field, as often as it likes;
    ``anchor`` is a dict of the anchor's columns.
    """
    theirs, ours = max(1, math.ceil(vectors.count() / BLOCK)), max(1, math.ceil(anchors.count() / BLOCK))
    dealt = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    columns = anchors.columns
    left = anchors.select("*", dealt(ours).alias("a"), every(theirs).alias("c"))
    right = vectors.select("row", "id", "label", "vector", every(ours).alias("a"), dealt(theirs).alias("c"))

    def joined(_, own: pa.Table, other: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * len(schema)]
        if len(own) and len(other):
            a, c = _integers(own["vector"], scale, size), _integers(other["vector"], scale, size)
            ids, labels, rows = (other[x].to_numpy() for x in ("id", "label", "row"))
            plain = own.select([x for x in columns if x != "vector"]).to_pylist()
            for at in range(0, len(a), SLICE):
                for anchor, scores in zip(plain[at:at + SLICE], packed_products(a[at:at + SLICE], c), strict=True):
                    found += [(np.full(len(x[0]), anchor["row"]), *x) for x in chosen(anchor, scores, ids, labels, rows)]
        return pa.Table.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)], schema=schema)

    out = T.StructType.fromDDL(f"anchor bigint, {fields}")
    schema = pa.schema([(name, pa.int64()) for name in out.names])
    parts = min(theirs * ours, MOST_PARTS)
    return left.repartition(parts, "a", "c").groupBy("a", "c").cogroup(right.repartition(parts, "a", "c").groupBy("a", "c")).applyInArrow(joined, out)


def _first(found: DataFrame, keys: list[str], score: str, ids: str, most: int) -> DataFrame:
    """Per key the ``most`` rows of highest score, ties to smaller ids, as a sorted array ``best``.

    A block sends at most ``most`` rows a key, so a key's rows grow with the number of blocks only.
    """
    entry = F.struct((-F.col(score)).alias("low"), F.col(ids).alias("id"), *[c for c in found.columns if c not in keys])
    return found.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(entry)), 1, most).alias("best"))


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, id: str = "vec_id", label: str = "label", vector: str = "embedding",
                   positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the vectors of other labels whose score comes closest below the positive's.

    A score is the inner product with the anchor after each component x became floor(scale * x). Anchors
    are the vectors whose id is divisible by ``anchor_every``; their positives are the ``positives``
    highest-scoring other vectors of their label. Negatives score from ``least_percent`` percent of the
    positive's score up to that score; the ``negatives`` highest are returned. Ties go to smaller ids.

    Vectors with a null id or label, and null vectors or ones with a null or non-finite component, take
    no part. Shorter vectors count as ending in zeros. Every row of a repeated id is a vector of its own,
    and each row of a repeated anchor id gives its rows. Other columns are ignored, whatever their names.

    Columns: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    own = saved(vectors.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
                .select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("bigint").alias("id"),
                        F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector")))
    size = max(1, own.agg(F.max(F.size("vector"))).first()[0] or 1)
    anchors = own.where(F.col("id") % anchor_every == 0)

    def closest(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        best = _best(scores, ids, (labels == anchor["label"]) & (rows != anchor["row"]), positives)
        yield ids[best], scores[best]

    found = _blockwise(own, anchors, scale, size, closest, "positive bigint, score bigint")
    known = _first(found, ["anchor"], "score", "positive", positives).select("anchor", F.col("best.positive").alias("positives"), F.col("best.score").alias("bounds"))
    rated = saved(anchors.join(known.withColumnRenamed("anchor", "row"), "row"))

    def below(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        other = labels != anchor["label"]
        for place, bound in enumerate(anchor["bounds"]):
            best = _best(scores, ids, other & (scores <= bound) & (100 * scores >= least_percent * bound), negatives)
            yield np.full(len(best), place), ids[best], scores[best]

    found = _blockwise(own, rated, scale, size, below, "place bigint, negative bigint, score bigint")
    best = _first(found, ["anchor", "place"], "score", "negative", negatives)
    return (best.join(rated.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"), "positives", "bounds"), "anchor")
            .select("anchor_id", F.get("positives", F.col("place").cast("int")).alias("positive_id"), F.get("bounds", F.col("place").cast("int")).alias("positive_score"), F.posexplode("best"))
            .select("anchor_id", "positive_id", (F.col("pos") + 1).alias("rank"), F.col("col.negative").alias("negative_id"),
                    "positive_score", F.col("col.score").alias("negative_score")))
