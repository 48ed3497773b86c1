"""Removal of long passages that occur more than once, exact to the byte.

A byte goes if it lies in a string of ``SPAN`` bytes that also starts elsewhere. Every such string
holds an anchor: its run of ``GRAM`` bytes with the lowest hash. Equal strings have equal anchors
at equal places, so all repeats are found among the occurrences of one anchor:

1. Anchors are listed with a hash of their surroundings. Occurrences whose whole surroundings recur
   are settled by counting. Anchors of passages that much of the corpus shares are spread over many
   tasks and counted in parts first.
2. For the others, the surroundings of each anchor's occurrences are sorted into a suffix array
   with common-prefix lengths, whose intervals a stack scan lists as a tree. An interval is a group
   of occurrences that agree to the right; how far they agree to the left as well gives the repeat.
3. Anchors with very many different surroundings are settled by counting every string instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import text_arrays
from martkit.operators.components import saved
from martkit.llm.joins import small
from martkit.sources.tables import read_table

SPAN, GRAM = 200, 32
LEFT = SPAN - GRAM
GROUP_ROWS, HOT_ROWS = 20_000, 30_000
#: An anchor is common if it makes up more than one in COMMON of all occurrences.
COMMON = 1_000
#: The most that lists of places or spans may take to be broadcast.
BROADCAST_BYTES = 128 << 20

_SPANS = "array<struct<start: int, end: int>>"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    cells = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(cells, axis=1).ravel()
    behind = np.minimum.accumulate(cells[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all runs of GRAM bytes, a power of two, by doubling."""
    hashed, length = text_arrays.mixed(data.astype(np.uint64) + np.uint64(1)), 1
    while length < GRAM:
        hashed = hashed[:-length] * np.uint64(0x9E3779B97F4A7C15 + 2 * length) + (hashed[length:] ^ (hashed[length:] >> np.uint64(29)))
        length *= 2
    return hashed


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in the row, hash and surroundings' hash of the anchors of a block of texts."""
    if len(data) < SPAN:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.int64))
    hashed = text_arrays.mixed(_gram_hashes(data))
    place_bits = np.uint64(max(1, int(len(hashed)).bit_length()))
    ranked = (hashed >> place_bits << place_bits) | np.arange(len(hashed), dtype=np.uint64)
    lowest = _lowest(ranked, LEFT + 1)  # for each string of SPAN bytes; of equals, the first
    row = np.searchsorted(offsets, np.arange(len(lowest)), side="right") - 1
    lowest = lowest[np.arange(len(lowest)) + SPAN <= offsets[row + 1]]
    at = (lowest & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    at = at[np.append(True, at[1:] != at[:-1])[:len(at)]]
    row = np.searchsorted(offsets, at, side="right") - 1
    start, end = np.maximum(at - LEFT, offsets[row]), np.minimum(at + SPAN, offsets[row + 1])
    around = text_arrays.span_hashes(data, start, end) + (at - start).astype(np.uint64)
    return row, at - offsets[row], hashed[at].view(np.int64), around.view(np.int64)


def _anchor_column(text: Column) -> Column:
    @F.arrow_udf("array<struct<at: int, anchor: bigint, around: bigint>>")
    def found(values: pa.Array) -> pa.Array:
        parts, counts = [], [np.zeros(1, np.int64)]
        for data, offsets in text_arrays.blocks(values):
            row, *rest = anchors(data, offsets)
            parts.append(rest)
            counts.append(np.bincount(row, minlength=len(offsets) - 1))
        columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64) for k in range(3)]
        inner = pa.StructArray.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1]), pa.array(columns[2])], names=["at", "anchor", "around"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), inner)
    return found(text)


def _surroundings(text: Column, places: Column) -> Column:
    """The bytes around each place, and how many of them lie before it."""
    @F.arrow_udf("array<struct<before: int, bytes: binary>>")
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        text_arrays.release_memory()
        data, offsets = text_arrays.utf8(texts)
        rows = wanted.offsets.to_numpy().astype(np.int64)
        at = wanted.flatten().to_numpy()
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        at = at + offsets[row]
        start, end = np.maximum(at - LEFT, offsets[row]), np.minimum(at + SPAN, offsets[row + 1])
        sizes = np.concatenate([[0], np.cumsum(end - start)])
        parts = [data[text_arrays.ragged(start[a:a + 10_000], (end - start)[a:a + 10_000])].tobytes() for a in range(0, len(at), 10_000)]
        joined = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(b"".join(parts))])
        inner = pa.StructArray.from_arrays([pa.array((at - start).astype(np.int32)), joined], names=["before", "bytes"])
        return pa.ListArray.from_arrays(pa.array(rows - rows[0], pa.int32()), inner)
    return cut(text, places)


def _sorted_prefixes(anchor: np.ndarray, side: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by anchor, then bytes; and the common length of each row with the one before (-1: other anchor)."""
    keys = np.concatenate([anchor.astype(">u8").view(np.uint8).reshape(-1, 8), side], axis=1)
    order = np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel(), kind="stable")
    side, length, anchor = side[order], length[order], anchor[order]
    common = np.full(len(order), -1, np.int64)
    for a in range(1, len(order), 50_000):
        b = min(len(order), a + 50_000)
        differs = side[a:b] != side[a - 1:b - 1]
        same = np.where(differs.any(axis=1), differs.argmax(axis=1), side.shape[1])
        same = np.minimum(same, np.minimum(length[a:b], length[a - 1:b - 1]))
        common[a:b] = np.where(anchor[a:b] == anchor[a - 1:b - 1], same, -1)
    return order, common


def _intervals(common: np.ndarray) -> list[tuple[int, int, int]]:
    """All intervals (first, last, common length) of the suffix array with two suffixes or more, by a stack scan."""
    found, stack = [], [(-1, 0)]
    for i, length in enumerate([*common[1:].tolist(), -1], 1):
        first = i - 1
        while stack[-1][0] > length:
            depth, first = stack.pop()
            found.append((first, i - 1, depth))
        if stack[-1][0] < length:
            stack.append((length, first))
    return found


def _range_minima(values: np.ndarray) -> list[np.ndarray]:
    levels = [values]
    while len(levels[-1]) > 1 << (len(levels) - 1):
        half = 1 << (len(levels) - 1)
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def covered(anchor: np.ndarray, before: np.ndarray, around: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes to the left and right of each occurrence are in a repeated string that holds its anchor.

    Zero and zero mean that no string of SPAN bytes around the anchor recurs.
    """
    count = len(anchor)
    sizes = np.array([len(x) for x in around])
    right_size = sizes - before
    data, starts = np.frombuffer(b"".join(around), np.uint8), np.cumsum(sizes) - sizes
    right, left = np.zeros((count, SPAN), np.uint8), np.zeros((count, LEFT), np.uint8)
    row = np.repeat(np.arange(count), right_size)
    right[row, text_arrays.ragged(np.zeros(count, np.int64), right_size)] = data[text_arrays.ragged(starts + before, right_size)]
    row, back = np.repeat(np.arange(count), before), text_arrays.ragged(np.zeros(count, np.int64), before)
    left[row, back] = data[(starts + before - 1)[row] - back]
    order, common = _sorted_prefixes(anchor, right, right_size)
    left_order, left_common = _sorted_prefixes(anchor, left, before)
    left_rank = np.empty(count, np.int64)
    left_rank[left_order] = np.arange(count)
    minima = _range_minima(left_common)

    reach_left, reach_right = np.zeros(count, np.int64), np.zeros(count, np.int64)
    groups = np.array(_intervals(common), np.int64).reshape(-1, 3)
    groups = groups[groups[:, 2] >= GRAM]
    size = groups[:, 1] - groups[:, 0] + 1
    ends = np.cumsum(size)
    at = 0
    while at < len(groups):
        until = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 1_000_000)))
        own = np.repeat(np.arange(at, until), size[at:until])
        member = order[text_arrays.ragged(groups[at:until, 0], size[at:until])]
        by_left = np.lexsort((left_rank[member], own))
        own, member = own[by_left], member[by_left]
        low, high = left_rank[member[:-1]] + 1, left_rank[member[1:]]
        together = own[1:] == own[:-1]
        low, high = np.where(together, low, 0), np.where(together, high, 0)
        level = np.int64(np.log2(high - low + 1))
        agree = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            chosen = level == k
            agree[chosen] = np.minimum(minima[k][low[chosen]], minima[k][high[chosen] - (1 << k) + 1])
        agree[~together] = -1
        most = np.maximum(np.append(agree, -1), np.append(-1, agree))
        depth = groups[own, 2]
        repeated = (most >= 0) & (most + depth >= SPAN)
        np.maximum.at(reach_left, member[repeated], most[repeated])
        np.maximum.at(reach_right, member[repeated], depth[repeated])
        at = until
    return reach_left, reach_right


def _from_tree(around: DataFrame, count: int) -> DataFrame:
    """Repeated spans (node, start, end) among occurrences (node, at, anchor, before, bytes)."""
    def scanned(group: pa.Table) -> pa.Table:
        text_arrays.release_memory()
        at, before = group["at"].to_numpy(), group["before"].to_numpy().astype(np.int64)
        left, right = covered(group["anchor"].to_numpy(), before, group["bytes"].to_pylist())
        hit = np.flatnonzero(right)
        return pa.table({"node": group["node"].take(pa.array(hit)), "start": pa.array((at - left)[hit], pa.int32()),
                         "end": pa.array((at + right)[hit], pa.int32())})
    groups = F.pmod(F.xxhash64("anchor"), F.lit(1 + count // GROUP_ROWS))
    return around.withColumn("part", groups).groupBy("part").applyInArrow(scanned, "node binary, start int, end int")


def _from_counts(around: DataFrame) -> DataFrame:
    """The same by counting every string around the anchors; needs no group to be held together."""
    @F.arrow_udf("array<bigint>")
    def strings(values: pa.Array) -> pa.Array:
        data, offsets = text_arrays.utf8(values)
        number = np.maximum(0, np.diff(offsets) - SPAN + 1)
        starts = text_arrays.ragged(offsets[:-1], number)
        hashed = text_arrays.span_hashes(data, starts, starts + SPAN).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(number)]), pa.int32()), pa.array(hashed))
    listed = around.select("node", (F.col("at") - F.col("before")).alias("first"), F.posexplode(strings("bytes")).alias("place", "string"))
    listed = listed.select("node", (F.col("first") + F.col("place")).alias("start"), "string")
    repeated = listed.groupBy("string").agg(F.min(F.struct("node", "start")).alias("a"), F.max(F.struct("node", "start")).alias("b")).where("a <> b")
    return listed.join(repeated.select("string"), "string", "left_semi").select("node", "start", (F.col("start") + SPAN).alias("end"))


def _merged(spans: Column) -> Column:
    """Overlapping and touching spans as one, in order."""
    ordered = F.array_sort(spans)
    return F.aggregate(ordered, F.array().cast(_SPANS), lambda done, x: F.when(
        (F.size(done) > 0) & (x["start"] <= F.element_at(done, -1)["end"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(x))))


def _list_bytes(frame: DataFrame, column: str) -> int:
    """About how many bytes the rows (node, row, a list of pairs of numbers) take."""
    return frame.agg(F.sum(F.size(column) * 16 + 60)).first()[0] or 0


def _common_anchors(listed: DataFrame) -> DataFrame:
    """The anchors, fewer than COMMON, that make up more than one in COMMON of all occurrences.

    They are found by a sketch in one pass. One that it misses or adds is only counted in the other way.
    """
    top = listed.agg(F.expr(f"approx_top_k(anchor, {COMMON}, {20 * COMMON})").alias("top"), F.count("*").alias("all"))
    return saved(top.select("all", F.inline("top")).where(F.col("count") * COMMON > F.col("all")).select(F.col("item").alias("anchor"), F.lit(True).alias("common")))


def _counted(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans (node, start, end) of surroundings that recur whole, and one occurrence (node, row, at, anchor) of each of an anchor's different ones.

    Anchors with one occurrence or with equal surroundings everywhere are settled and have none of the latter.
    """
    common = _common_anchors(listed)
    dealt = listed.join(F.broadcast(common), "anchor", "left").withColumn("deal", F.when(F.col("common"), F.pmod(F.xxhash64("node", "at"), F.lit(COMMON))).otherwise(0))
    dealt = dealt.selectExpr("*", "count(*) OVER (PARTITION BY anchor, deal) AS times", "min(around) OVER (PARTITION BY anchor, deal) AS low",
                             "max(around) OVER (PARTITION BY anchor, deal) AS high").where("times > 1 OR common")
    dealt = saved(dealt.selectExpr("node", "row", "at", "anchor", "around", "common", "low <> high AS mixed", "count(*) OVER (PARTITION BY anchor, deal, around) AS equal",
                                   "row_number() OVER (PARTITION BY anchor, deal, around ORDER BY node, at, row) AS turn"))
    # of a common anchor's equal surroundings, each deal passes on one occurrence, so COMMON at most meet here
    firsts = saved(dealt.where("common AND turn = 1").selectExpr(
        "node", "row", "at", "anchor", "sum(equal) OVER (PARTITION BY anchor, around) AS equal",
        "row_number() OVER (PARTITION BY anchor, around ORDER BY node, at, row) AS turn"))
    # spans of whole surroundings may pass the text's end; they are cut there when they are applied
    settled = (dealt.where("equal > 1").select("node", "at").union(firsts.where("equal > 1").select("node", "at"))
               .selectExpr("node", f"greatest(at - {LEFT}, 0) AS start", f"at + {SPAN} AS end").distinct())
    places = ["node", "row", "at", "anchor"]
    return settled, dealt.where("common IS NULL AND mixed AND turn = 1").select(places).union(firsts.where("turn = 1").select(places))


def repeated_spans(texts: DataFrame, hot_rows: int = HOT_ROWS) -> DataFrame:
    """For each distinct text (node: its digest) with repeats, the byte spans to remove, merged and in order.

    Takes rows (node, row, text), where ``row`` tells rows with equal texts apart.
    """
    settled, open_ = _counted(texts.select("node", "row", F.inline(_anchor_column(F.col("text")))))
    asked = saved(open_.groupBy("node", "row").agg(F.sort_array(F.collect_list(F.struct("at", "anchor"))).alias("asked")))
    wanted = small(asked.select(F.col("node").alias("_node"), F.col("row").alias("_row"), "asked"), _list_bytes(asked, "asked"), BROADCAST_BYTES)
    cut = (texts.join(wanted, (F.col("node") == F.col("_node")) & F.col("row").eqNullSafe(F.col("_row")))
           .select("node", "asked", _surroundings(F.col("text"), F.col("asked.at")).alias("around"))
           .select("node", F.inline(F.arrays_zip("asked", "around"))).select("node", "asked.*", "around.*"))
    cut = saved(cut)
    sizes = cut.groupBy("anchor").agg(F.count("*").alias("texts"))
    hot = saved(sizes.where(F.col("texts") > hot_rows).select("anchor"))
    found = settled
    if hot.count():
        found = found.union(_from_counts(cut.join(hot, "anchor", "left_semi")))
        cut = cut.join(hot, "anchor", "left_anti")
    found = found.union(_from_tree(cut, cut.count()))
    return saved(found.distinct().groupBy("node").agg(_merged(F.collect_list(F.struct("start", "end"))).alias("spans")))


def without_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", hot_rows: int = HOT_ROWS) -> DataFrame:
    """The documents with ``kept`` (the remaining bytes, joined), ``n_removed`` and ``n_spans``.

    These replace input columns of the same names. Null and empty texts and texts under 200 bytes have no repeats. All occurrences of a repeat go,
    the first too; strings are judged on the input. Matches never cross documents.
    """
    whole = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    found = _with_spans(documents, text, key, hot_rows).withColumn("kept", F.coalesce(_remaining(F.col("text"), F.col("spans")), whole))
    added = {"kept": F.col("kept"), "n_removed": (F.octet_length(whole) - F.octet_length("kept")).cast("bigint"),
             "n_spans": F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("bigint")}
    return found.select(*[F.col("document")[c].alias(c) for c in documents.columns if c not in added], *[x.alias(c) for c, x in added.items()])


def _with_spans(documents: DataFrame, text: str, key: str, hot_rows: int) -> DataFrame:
    """Each document as a struct, so that no column's name can clash, with its text and the spans to remove (null: none)."""
    node = F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))
    texts = documents.select(node.alias("node"), F.xxhash64(key).alias("row"), F.col(text).alias("text"))
    spans = repeated_spans(texts, hot_rows)
    own = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"), node.alias("node"))
    return own.join(small(spans, _list_bytes(spans, "spans"), BROADCAST_BYTES), "node", "left").drop("node")


def _remaining(text: Column, spans: Column, kind: str = "binary") -> Column:
    """The bytes outside the spans, joined; null without spans. As a string, characters that lost a byte go whole.

    Only texts with spans go through Python.
    """
    @F.arrow_udf(kind)
    def cut(values: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        text_arrays.release_memory()
        kept = []
        for value, start, end in zip(values, starts, ends, strict=True):
            if not value.is_valid:
                kept.append(None)
                continue
            whole, rest, at = value.as_py().encode(), [], 0
            for a, b in zip(start.as_py(), end.as_py(), strict=True):
                rest.append(whole[at:a])
                at = b
            left = b"".join([*rest, whole[at:]])
            kept.append(left if kind == "binary" else left.decode(errors="ignore"))
        return pa.array(kept, pa.binary() if kind == "binary" else pa.string())

    return cut(F.when(spans.isNotNull(), text), spans["start"], spans["end"])


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated passages of 200 bytes or more.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining bytes).
    """
    found = without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeats(documents: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with repeated passages cut out of their texts; those that nothing is left of go.

    A character that loses a part of its bytes goes whole. ``length`` is set anew where a text was cut.
    """
    found = _with_spans(documents, text, "doc_id", HOT_ROWS)
    first = F.col("spans")[0]  # touching spans are one, so nothing is left if the first covers the text
    found = found.where(F.col("spans").isNull() | (first["start"] > 0) | (first["end"] < F.octet_length("text")))
    found = found.withColumn("rest", _remaining(F.col("text"), F.col("spans"), "string"))
    own, cut = {c: F.col("document")[c] for c in documents.columns}, F.col("spans").isNotNull()
    own |= {text: F.when(cut, F.col("rest")).otherwise(own[text]), length: F.when(cut, F.length("rest").cast("bigint")).otherwise(own[length])}
    return found.select(*[own[c].alias(c) for c in documents.columns])
