"""Benchmark passages inside documents, by a prefix-filtered join of word shingles.

An item's windows are its runs of ten words (an item of fewer words is one window). A window can
only occur where its rarest shingle occurs, so windows are joined to documents on that shingle
alone; the shingle's place in the window gives the start, the document's length bounds it, and the
words there are then compared with the window's.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.operators.components import saved
from martkit.llm.joins import small
from martkit.sources.tables import read_table

WINDOW, SHINGLE = 10, 5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows broadcast at a time: about 300 bytes each.
BROADCAST_WINDOWS = 200_000
#: Digests of texts broadcast at most: about 50 bytes each.
BROADCAST_TEXTS = 500_000


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A to Z in lower case; null has none."""
    lower = F.translate(text, UPPER, UPPER.lower())
    return F.coalesce(F.array_remove(F.split(lower, BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def _shingles(own: Column, size: int) -> Column:
    """Every run of ``size`` words as a struct w0, w1, ...; runs cut off by the end hold nulls."""
    return F.arrays_zip(*[F.slice(own, k + 1, F.greatest(F.size(own) - k, F.lit(0))).alias(f"w{k}") for k in range(size)])


def benchmark_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows (window, words, size) of all items, with the items' keys as strings (items)."""
    own = benchmark.select(F.col(key).cast("string").alias("item"), words(F.col(text)).alias("own")).where(F.size("own") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("own") - WINDOW + 1, F.lit(1)))
    return (own.select("item", F.explode(F.transform(starts, lambda i: F.slice("own", i, WINDOW))).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items"))
            .select(F.md5(F.array_join("words", " ").cast("binary")).alias("window"), "words", F.size("words").alias("size"), "items"))


def _lookups(windows: DataFrame) -> DataFrame:
    """Each window with the one shingle (run, run_size) that it is looked up by, and the shingle's place in it.

    That is its rarest one: the one that the fewest items hold, of equals the longest. As the order is
    the same for all windows, neighbouring ones mostly share theirs.
    """
    run_size = F.least("size", F.lit(SHINGLE))
    runs = F.transform(F.sequence(F.lit(1), F.col("size") - run_size + 1), lambda i: F.slice("words", i, run_size))
    parts = windows.select("window", "items", F.posexplode(runs).alias("place", "run"))
    held = parts.select("run", F.explode("items").alias("item")).distinct().groupBy("run").agg(F.count("*").alias("held"))
    order = F.struct(F.coalesce("held", F.lit(0)).alias("held"), (-F.length(F.array_join("run", ""))).alias("short"), "run", "place")
    rarest = parts.join(held, "run", "left").groupBy("window").agg(F.min(order).alias("low"))
    return windows.join(rarest, "window").select("window", "words", "size", run_size.alias("run_size"), "low.place", "low.run")


def _occurrences(texts: DataFrame, lookups: DataFrame, size: int) -> DataFrame:
    """Where windows occur in the texts (node, own), looked up by shingles of ``size`` words.

    The words at the place are compared inside the join, so nothing but true occurrences leaves it.
    """
    there = texts.select("node", "own", F.posexplode(_shingles(F.col("own"), size)).alias("at", "found"))
    there = there.select("node", "own", "at", F.xxhash64(*[f"found.w{k}" for k in range(size)]).alias("code"))
    wanted = lookups.select("window", "words", "size", "place", F.xxhash64(*[F.col("run")[k] for k in range(size)]).alias("code"))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("size") <= F.size("own"))
    same = F.slice("own", F.greatest(start, F.lit(0)) + 1, F.col("size")) == F.col("words")
    return there.join(F.broadcast(wanted), "code").where(fits & same).select("node", start.alias("start"), "size", "window")


def window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence (node, start, size, window) of a benchmark window in the texts (node, text).

    The windows are broadcast in blocks of about ``BROADCAST_WINDOWS``; more of them take more passes over the texts.
    """
    lookups = saved(_lookups(windows))
    own = texts.select("node", words(F.col("text")).alias("own"))
    found = lookups.select(F.lit(b"").alias("node"), F.lit(0).alias("start"), "size", "window").limit(0)
    for size, count in sorted(lookups.groupBy("run_size").count().collect()):  # five sizes at most
        blocks = -(-count // BROADCAST_WINDOWS)
        for block in range(blocks):
            chosen = (F.col("run_size") == size) & (F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
            found = found.union(_occurrences(own, lookups.where(chosen), size))
    return found.distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its words inside occurrences of benchmark windows.

    Equal texts are matched together. Null and empty texts have no words; items without words are
    never found; items with a null key count as hits but not as items.

    Columns: the key, n_words, n_hit, items (sorted keys of the items found, as strings).
    """
    texts = documents.select(F.unhex(F.md5(F.col(text).cast("binary"))).alias("node"), F.col(text).alias("text"))
    windows = saved(benchmark_windows(benchmark))
    matches = saved(window_matches(texts, windows))
    hit = (matches.select("node", F.explode(F.expr("sequence(start, start + size - 1)")).alias("at")).distinct()
           .groupBy("node").agg(F.count("*").alias("n_hit")))
    items = (matches.select("node", "window").distinct().join(windows.select("window", F.explode("items").alias("item")), "window")
             .groupBy("node").agg(F.array_sort(F.collect_set("item")).alias("items")))
    found = hit.join(items, "node", "left")
    counted = documents.select(F.col(key), F.unhex(F.md5(F.col(text).cast("binary"))).alias("node"),
                               F.size(F.array_remove(F.split(text, BETWEEN_WORDS.replace(r"\x60", r"\x40\x5B-\x60")), "")).alias("n_words"))
    return counted.join(found, "node", "left").select(
        key, F.greatest(F.coalesce("n_words", F.lit(0)), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document.

    Columns: doc_id, n_words, n_hit, n_items, items_sha256 (of the sorted item ids, joined by
    commas), contaminated (a word is hit).
    """
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def keep_uncontaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents in which no benchmark window occurs."""
    node = F.unhex(F.md5(F.col(text).cast("binary")))
    texts = documents.select(node.alias("node"), F.col(text).alias("text"))
    hit = saved(window_matches(texts, benchmark_windows(benchmark)).select("node").distinct())
    return documents.join(small(hit.withColumnRenamed("node", "_hit"), hit.count(), BROADCAST_TEXTS), node == F.col("_hit"), "left_anti")
