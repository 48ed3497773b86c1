"""Exact range join of vectors by cosine, with pivots and the triangle inequality.

Cosine at least c between unit vectors means a distance of at most r = sqrt(2 - 2c). Pivots are
chosen so that each vector of a sample lies within ``reach`` of one. A vector within reach of a
pivot is at home in the nearest pivot's cell, and every vector within reach + r of that pivot is
copied there: by the triangle inequality no partner can be farther. Cells are joined on their own.
Vectors that no pivot reaches go on to the next round with new pivots.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import connected_components, lowest_reached, saved
from martkit.sources.tables import read_table

BLOCK = 1500
_MEMBER = "node string, kind string, copies bigint, vector array<double>"


def _matrix(vectors: pa.Array) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pivots(sample: list, reach: float) -> dict[str, np.ndarray]:
    """By kind, sampled vectors of which each other sampled vector has one within reach."""
    kinds: dict[str, list] = {}
    for row in sample:
        kinds.setdefault(row.kind, []).append(row.vector)
    chosen = {}
    for kind, vectors in kinds.items():
        left, found = np.array(vectors), []
        while len(left):
            found.append(left[0])
            left = left[2 - 2 * (left @ left[0]) > reach ** 2]
        chosen[kind] = np.array(found)
    return chosen


def _cells(members: DataFrame, pivots: dict[str, np.ndarray], reach: float, radius: float) -> DataFrame:
    """Each member's cells: one row a cell, with whether it is at home there and whether it has a home at all."""
    shared = members.sparkSession.sparkContext.broadcast(pivots)  # bounded by the sample
    schema = members.sparkSession.createDataFrame([], f"{_MEMBER}, cell string, home boolean, homeless boolean").schema

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch["kind"].to_pylist(), object)
            rows, cells, home, homeless = [], [], [], []
            for kind in set(kinds):
                own = np.flatnonzero(kinds == kind)
                if kind not in shared.value:
                    rows.append(own), cells.append([None] * len(own))
                    home.append(np.zeros(len(own), bool)), homeless.append(np.ones(len(own), bool))
                    continue
                away = np.sqrt(np.maximum(0, 2 - 2 * (_matrix(batch["vector"].take(pa.array(own))) @ shared.value[kind].T)))
                nearest = away.argmin(axis=1)
                housed = away[np.arange(len(own)), nearest] <= reach
                near = away <= reach + radius + 1e-9
                near[np.arange(len(own)), nearest] |= housed
                near[~near.any(axis=1), 0] = True  # so that a vector far from all pivots isn't lost
                row, pivot = np.nonzero(near)
                rows.append(own[row]), cells.append([f"{kind}/{p}" for p in pivot])
                home.append((nearest[row] == pivot) & housed[row]), homeless.append(~housed[row])
            if rows:
                out = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array([c for own in cells for c in own], pa.string()),
                     pa.array(np.concatenate(home)), pa.array(np.concatenate(homeless))],
                    names=[*batch.schema.names, "cell", "home", "homeless"])

    return members.mapInArrow(assigned, schema)


def _joined(cells: DataFrame, least: float) -> DataFrame:
    """Links within cells: partial link counts of nodes, and for each node the smallest node it reaches within its group.

    A cell of many vectors is cut into blocks, and each pair of blocks is one group of bounded size.
    Nodes at home count all their links; homeless ones count those to nodes at home, as the rest of
    their links are found in a later round.
    """
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = (cells.join(blocks, "cell")
             .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cell", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
                     "block", "node", "copies", "vector", "home", "homeless"))

    def linked(group: pa.Table) -> pa.Table:
        group = group.sort_by("node").combine_chunks()  # so that ties lead to the smallest node
        node = np.array(group["node"].to_pylist(), object)
        vectors, block = _matrix(group["vector"]), group["block"].to_numpy()
        home, homeless = (group[x].to_numpy(zero_copy_only=False).astype(bool) for x in ("home", "homeless"))
        links = vectors @ vectors.T >= least
        np.fill_diagonal(links, False)
        if block.min() != block.max():
            links &= block[:, None] != block[None, :]
        copies = group["copies"].to_numpy()
        counts = np.where(home, links @ copies, np.where(homeless, links @ (copies * home), 0))
        return pa.table({"node": pa.array(node, pa.string()), "links": pa.array(counts, pa.int64()),
                         "tied": pa.array(node[lowest_reached(links)], pa.string())})

    return dealt.groupBy("cell", "first", "second").applyInArrow(linked, "node string, links bigint, tied string")


def range_links(members: DataFrame, least: float, reach: float = 0.6, sample: int = 4096) -> DataFrame:
    """All links of cosine ``least`` or more between unit vectors of one kind.

    Takes distinct nodes (node, kind, copies, vector) and returns rows (node, links, tied): the sum
    of links over a node's rows is its number of links, counting copies; the pairs (node, tied)
    connect exactly the linked nodes. A round reads ``sample`` vectors on the Spark driver to
    choose pivots. When a round houses less than a tenth of the vectors, space has no cells worth
    keeping, and the rest is joined kind by kind in blocks.
    """
    radius, left, results = float(np.sqrt(2 - 2 * least)), saved(members), []
    count = left.count()
    while count:
        chosen = left.orderBy(F.xxhash64("node")).limit(sample).collect()
        cells = saved(_cells(left, _pivots(chosen, reach), reach, radius))
        rest = saved(cells.where("homeless").select("node", "kind", "copies", "vector").dropDuplicates(["node"]))
        remaining = rest.count()
        results.append(saved(_joined(cells, least)))
        if 0.9 * count < remaining:
            whole = rest.select("*", F.col("kind").alias("cell"), F.lit(True).alias("home"), F.lit(False).alias("homeless"))
            results.append(_joined(whole, least))
            break
        left, count = rest, remaining
    found = members.select("node", F.lit(0).cast("bigint").alias("links"), F.col("node").alias("tied")).limit(0)
    for part in results:
        found = found.union(part)
    return found


def linked_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   least: float = 0.93) -> DataFrame:
    """One row per vector with its links, component and whether it stays.

    Vectors link if their labels are equal and not null, they have the same length, and their
    cosine in double precision is ``least`` or more. Vectors that are null, empty, zero, or hold
    nulls or non-finite numbers link with nothing. Equal vectors are joined as one, so a vector
    with very many copies costs no more than one; repeated rows count as copies.

    Columns: the key, n_links, component_id (the smallest key reachable), kept (key = component_id).
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.coalesce(F.col(label).isNotNull() & (F.size(vector) > 0)
                        & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists(values, lambda x: x != 0), F.lit(False))
    node = F.concat_ws("-", F.hex(F.xxhash64(label, vector)), F.hex(F.hash(vector, label).cast("bigint")))
    keyed = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                           F.when(usable, node).alias("node"))
    scale = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    largest = F.array_max(F.transform("values", lambda x: F.abs(x)))
    distinct = (keyed.where("node IS NOT NULL").groupBy("node")
                .agg(F.min("key").alias("low"), F.count("*").alias("copies"), F.first("label").alias("label"),
                     F.first("vector").alias("vector"))
                .withColumn("values", F.transform("vector", lambda x: x.cast("double")))
                .withColumn("values", F.transform("values", lambda x: x / largest))
                .select("node", "low", "copies", F.concat_ws(":", "label", F.size("values")).alias("kind"),
                        F.transform("values", lambda x: x / scale).alias("vector")))
    distinct = saved(distinct)
    links = saved(range_links(distinct.select("node", "kind", "copies", "vector"), least))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(links.select(F.col("node").alias("a"), F.col("tied").alias("b")).distinct())
    known = distinct.select("node", "low", "copies").join(component, "node").join(counts, "node")
    lowest = known.groupBy("component").agg(F.min("low").alias("component_id"))
    known = known.join(lowest, "component").select("node", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return (keyed.select("key", "node").join(known, "node", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "key").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of cosine 0.93 or more among all vectors of ``embeddings`` with equal labels."""
    return linked_vectors(read_table(spark, folder, "embeddings"))
