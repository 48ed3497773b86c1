"""Near-duplicate texts by ProbMinHash over weighted word shingles, with banding and verification.

A text is the set of its runs of five words, each weighted by 1 + ln(occurrences). Each shingle
sends a Poisson process of arrivals, at a rate of its weight, to random registers; a register keeps
the shingle that arrives first. Two texts agree in a register with the probability Jaccard
similarity of their weights, so equal bands of registers propose pairs, which are then verified
exactly by the Jaccard similarity of their distinct shingles. Texts that repeat shingles also get
bands with all weights 1, so that similar texts are proposed however often each repeats its
shingles; for other texts both kinds of bands are the same. A shingle's process ends as soon as it
is later than every register of its text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import text_arrays
from martkit.operators.components import connected_components, lowest_reached, saved
from martkit.llm.joins import small
from martkit.sources.tables import read_table

WORDS = 5
#: 24 unweighted bands of 5 registers propose a pair of similarity 0.8 with probability 0.9999.
BANDS, ROWS = 24, 5
BROADCAST_ROWS = 200_000
#: Texts of a block when large groups are compared.
BLOCK = 800
#: Bytes of shingles that small groups of texts bring into one task's group on average.
PART_BYTES = 1 << 18


@dataclass
class Shingles:
    """Distinct shingles of a block's texts, sorted by text: hash, weight, and each text's bounds."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def shingles(data: np.ndarray, offsets: np.ndarray) -> Shingles:
    """Word case is ignored. A text of one to four words has one shingle of all its words."""
    starts, ends, rows = text_arrays.word_spans(data, offsets)
    words = text_arrays.span_hashes(text_arrays.LOWER[data], starts, ends)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(count) - count
    runs = np.maximum(count - WORDS + 1, np.minimum(count, 1))
    at = text_arrays.ragged(first, runs)
    row = np.repeat(np.arange(len(count)), runs)
    joined = np.zeros(len(at), np.uint64)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    for k in range(WORDS):
        joined = joined * np.uint64(0x100000001B3) + np.where(k < count[row], padded[at + k], np.uint64(7))
    joined = text_arrays.mixed(joined)
    order = np.lexsort((joined, row))
    joined, row = joined[order], row[order]
    new = np.flatnonzero(np.append(True, (joined[1:] != joined[:-1]) | (row[1:] != row[:-1]))[:len(row)])
    times = np.diff(np.append(new, len(row)))
    return Shingles(joined[new], 1 + np.log(times), np.searchsorted(row[new], np.arange(len(count) + 1)))


def signatures(own: Shingles, registers: int = BANDS * ROWS) -> np.ndarray:
    """The first shingle to arrive at each register, texts x registers; texts without words have zeros."""
    texts = len(own.bounds) - 1
    row = np.repeat(np.arange(texts), np.diff(own.bounds))
    first = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    hashes, weights, time, turn = own.hashes, own.weights, np.zeros(len(row)), 0
    while len(row):
        turn += 1
        draw = text_arrays.mixed(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2.0 ** 53) / weights
        place = row * registers + (text_arrays.mixed(draw) % np.uint64(registers)).astype(np.int64)
        sooner = np.flatnonzero(time < first[place])
        sooner = sooner[np.argsort(-time[sooner], kind="stable")]  # of several in one place, the last one written is the first to arrive
        first[place[sooner]], winner[place[sooner]] = time[sooner], hashes[sooner]
        active = time < first.reshape(texts, registers).max(axis=1)[row]
        row, hashes, weights, time = row[active], hashes[active], weights[active], time[active]
    return winner.reshape(texts, registers)


def band_keys(own: Shingles) -> np.ndarray:
    """The hashes of each text's bands, texts x BANDS."""
    parts = signatures(own).reshape(-1, BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)
    for k in range(ROWS):
        key = text_arrays.mixed(key * np.uint64(31) + parts[:, :, k])
    return key.view(np.int64)


def unweighted(own: Shingles) -> tuple[np.ndarray, Shingles]:
    """Which texts repeat shingles, and the shingles of these texts with all weights 1."""
    size = np.diff(own.bounds)
    row = np.repeat(np.arange(len(size)), size)
    repeating = np.bincount(row[own.weights > 1], minlength=len(size)) > 0
    hashes = own.hashes[repeating[row]]
    return repeating, Shingles(hashes, np.ones(len(hashes)), np.append(0, np.cumsum(size[repeating])))


def bands(text: Column) -> Column:
    """The distinct hashes of a text's bands, weighted and unweighted, as array<bigint>; null for a text without words."""
    @F.arrow_udf("array<bigint>")
    def hashed(values: pa.Array) -> pa.Array:
        keys, counts, empty = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)], [np.zeros(0, bool)]
        for data, offsets in text_arrays.blocks(values, 4 * text_arrays.BLOCK_BYTES):
            own = shingles(data, offsets)
            weighted = band_keys(own)
            repeating, plain = unweighted(own)
            both = np.hstack([weighted, weighted])
            both[repeating, BANDS:] = band_keys(plain)
            new = np.hstack([np.ones(weighted.shape, bool), both[:, BANDS:] != weighted])
            keys.append(both[new])
            counts.append(new.sum(axis=1))
            empty.append(np.diff(own.bounds) == 0)
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(keys)),
                                        mask=pa.array(np.concatenate(empty)))
    return hashed(text)


def packed_shingles(text: Column) -> Column:
    """A text's distinct shingle hashes, ascending, as the bytes of a 64-bit array."""
    @F.arrow_udf("binary")
    def packed(values: pa.Array) -> pa.Array:
        hashes = []
        for data, offsets in text_arrays.blocks(values):
            own = shingles(data, offsets)
            hashes += [own.hashes[a:b].tobytes() for a, b in zip(own.bounds[:-1], own.bounds[1:], strict=True)]
        return pa.array(hashes, pa.binary())
    return packed(text)


def similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two packed sets of shingles."""
    @F.arrow_udf("double")
    def compared(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b, strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(both / max(1, len(x) + len(y) - both))
        return pa.array(found, pa.float64())
    return compared(left, right)


def similar(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which of the sets, pair by pair, have a Jaccard similarity of ``least`` or more, as a matrix."""
    size = np.array([len(x) for x in sets])
    row, (_, column, times) = np.repeat(np.arange(len(sets)), size), np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1  # a hash in one set only adds to no intersection
    place = np.cumsum(times > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        both += part @ part.T
    return both >= least * (size[:, None] + size[None, :] - both) - 1e-3


def _packed(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The shingles of each text whose digest is in ``nodes``, one row a digest."""
    few = small(nodes, nodes.count(), BROADCAST_ROWS)  # 16 bytes each
    used = texts.join(few, "node", "left_semi").dropDuplicates(["node"])
    return saved(used.select("node", packed_shingles(F.col("text")).alias("own")))


def _verified(pairs: DataFrame, packed: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) of text digests whose similarity is ``least`` or more."""
    both = (pairs.join(packed.select(F.col("node").alias("a"), F.col("own").alias("left")), "a")
            .join(packed.select(F.col("node").alias("b"), F.col("own").alias("right")), "b"))
    return saved(both.where(similarity(F.col("left"), F.col("right")) >= least).select("a", "b"))


def _dealt(joint: DataFrame, packed: DataFrame) -> DataFrame:
    """The texts (node, joint) with their shingles, once for each pair of blocks they are compared in, and the part that compares them.

    Groups of one block share parts, whose number grows with the shingles, so that a part stays small.
    """
    parts = 1 + (packed.agg(F.sum(F.octet_length("own"))).first()[0] or 0) // PART_BYTES
    sizes = joint.groupBy("joint").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    return (joint.join(sizes, "joint").join(packed, "node")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .withColumn("part", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("joint"), F.lit(parts))).otherwise(F.xxhash64("joint", "low", "high"))))


def _across_groups(placed: DataFrame, packed: DataFrame, least: float) -> DataFrame:
    """Ties (a, b) that connect all similar texts among those whose buckets (bucket, node, component) hang together.

    Such texts are compared as blocks: each pair of blocks is one task of bounded size, which
    returns for each text one tie, to the first text of its group there, rather than all similar pairs.
    """
    first = placed.groupBy("bucket").agg(F.min("node").alias("a"))
    joint = saved(connected_components(placed.join(first, "bucket").select("a", F.col("node").alias("b")).distinct())
                  .withColumnRenamed("component", "joint"))
    dealt = _dealt(joint, packed)

    def compared(group: pa.Table) -> pa.Table:
        joints, low, high, nodes, own = (group[x].to_pylist() for x in ("joint", "low", "high", "node", "own"))
        left, right, together = [], [], {}
        for i in range(len(nodes)):
            together.setdefault((joints[i], low[i], high[i]), []).append(i)
        for members in together.values():
            lowest = lowest_reached(similar([np.frombuffer(own[i], np.uint64) for i in members], least))
            left += [nodes[i] for i in members]
            right += [nodes[members[k]] for k in lowest]
        return pa.table({"a": pa.array(left, pa.binary()), "b": pa.array(right, pa.binary())})

    return saved(dealt.select("part", "joint", "low", "high", "node", "own").groupBy("part")
                 .applyInArrow(compared, "a binary, b binary").where("a <> b").distinct())


def _linked(buckets: DataFrame, packed: DataFrame, least: float) -> DataFrame:
    """Pairs of similar texts that connect all texts (bucket, node) which similar texts of one bucket connect.

    In each round the texts of a bucket are compared with one of them, unless they are in its group
    already, so a large group of near copies takes a few comparisons a text. Once a text has few others
    (a block at most) left to be compared with, or rounds no longer settle much, the buckets that still hold several
    groups are compared in full.
    """
    links = buckets.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    placed, turn, before = buckets.withColumn("component", F.col("node")), 0, float("inf")
    while True:
        sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("own"))
        open_ = (sizes.groupBy("bucket").agg(F.sum("own").alias("all"), F.sum(F.col("own") * F.col("own")).alias("within"))
                 .where("all * all > within"))
        open_ = saved(open_.withColumn("pairs", (F.col("all") * F.col("all") - F.col("within")) / 2))
        rows, pairs = open_.agg(F.coalesce(F.sum("all"), F.lit(0)), F.coalesce(F.sum("pairs"), F.lit(0))).first()
        if not pairs:
            return links
        placed = saved(placed.join(open_.select("bucket"), "bucket", "left_semi"))
        if pairs <= BLOCK * rows or pairs > before / 2:
            return links.union(_across_groups(placed, packed, least))
        first = F.min(F.struct(F.xxhash64("node", F.lit(turn)), F.col("node").alias("b"), F.col("component").alias("other")))
        asked = placed.join(placed.groupBy("bucket").agg(first.alias("lead")).select("bucket", "lead.b", "lead.other"), "bucket").where("component <> other")
        asked = saved(asked.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())
        links, turn, before = links.union(_verified(asked, packed, least)), turn + 1, pairs
        placed = (placed.select("bucket", "node").join(saved(connected_components(links)), "node", "left")
                  .select("bucket", "node", F.coalesce("component", "node").alias("component")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """One row per document with its class of equal texts and its group of near-duplicates.

    Equal texts form one class, whose links are computed once. Every two texts of a bucket of equal
    bands end in one group if they are similar, though few of them are compared. Texts without words (null, empty, only
    signs) are never duplicates. Repeated rows are copies of each other.

    Columns: the key, class_id (smallest key of the equal texts), group_id (smallest key of the
    group), kept (key = group_id).
    """
    return _grouped(documents, key, text, least).drop("node")


def _grouped(documents: DataFrame, key: str, text: str, least: float) -> DataFrame:
    """The near-duplicates with ``node``, the digest of each row's text."""
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).withColumn("node", F.unhex(F.md5(F.col("text").cast("binary"))))
    marked = saved(texts.select("key", "node", bands(F.col("text")).alias("bands")))
    worded = marked.where("bands IS NOT NULL")
    classes = saved(worded.groupBy("node").agg(F.min("key").alias("class_id"), F.first("bands").alias("bands")))
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead <> last")
    buckets = saved(buckets.join(shared.select("bucket"), "bucket", "left_semi"))
    packed = _packed(saved(buckets.select("node").distinct()), texts.select("node", "text"))
    links = _linked(buckets, packed, least)

    groups = connected_components(links)
    known = saved(classes.join(groups, "node", "left").select("node", "class_id", F.coalesce("component", "node").alias("component")))
    known = known.join(known.groupBy("component").agg(F.min("class_id").alias("group_id")), "component").drop("component")
    return (marked.select("key", "node", F.col("bands").isNotNull().alias("worded")).join(known, "node", "left")
            .select("node", F.col("key").alias(key), F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("key")).alias("class_id"),
                    F.when(F.col("worded"), F.col("group_id")).otherwise(F.col("key")).alias("group_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("group_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8) -> DataFrame:
    """The documents with one of each group of near-duplicates: that with the smallest key.

    Of rows that share a key and a text, one stays. All columns are kept, whatever their names.
    """
    found = saved(_grouped(documents.select(key, text), key, text, least).where("kept").select(F.col(key).alias("_kept_key"), F.col("node").alias("_kept_node")))
    kept = found.distinct()
    own = documents.select(F.struct("*").alias("document"))  # so that no column's name can clash
    same = own["document"][key].eqNullSafe(kept["_kept_key"]) & F.unhex(F.md5(own["document"][text].cast("binary"))).eqNullSafe(kept["_kept_node"])
    chosen = own.join(kept, same, "left_semi").select(*[F.col("document")[c].alias(c) for c in documents.columns])
    return chosen.dropDuplicates([key, text]) if found.count() > kept.count() else chosen
