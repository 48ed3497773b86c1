"""Token ids and counts against the tokenizer libraries, and shards against their law."""

from __future__ import annotations

import base64
import os
import random

import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import byte_bpe, sharding, token_counts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_ids_and_counts_equal_the_libraries(spark):
    folder = os.environ["TOKENIZER_DIR"]
    r = random.Random(6)
    texts = [None, "", "   ", "a" * 5000, "\n" * 700 + "x", "x  <|endoftext|>  y<|endoftext|>", "it's we'll 123 ½"]
    texts += ["".join(r.choices("ab c \n\t\x1c\x85 　é中字🙂٣'sd$#", k=r.randint(1, 60))) for _ in range(300)]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string")
    merges = byte_bpe.load_ranks(folder)
    found = df.select("i", byte_bpe.encoded(F.col("text"), merges).alias("ids"), token_counts.token_count(F.col("text")).alias("n"))
    with open(os.path.join(folder, byte_bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    ids = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    count = Tokenizer.from_file(os.path.join(folder, token_counts.VOCABULARY_FILE))
    for i, own, back, n in found.select("i", "ids", byte_bpe.decoded(F.col("ids"), merges), "n").collect():
        text = texts[i] or ""
        assert own == ids.encode_ordinary(text) and bytes(back).decode() == text
        assert n == len(count.encode(text, add_special_tokens=False).ids)


def test_shards_are_even_and_gapless(spark):
    rows = [(i, "copy" if i % 3 == 0 else f"text {i}" * (i % 7), "clash") for i in range(3000)] + [(None, None, None), (5, "text 5", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string").withColumn("size", F.coalesce(F.length("text"), F.lit(0)) + 8)
    place = sharding.order_key(F.col("text"), F.col("doc_id"))
    found = sharding.sharded(df, place, F.col("size"), shards=6, parts=3).toPandas()
    assert len(found) == len(rows) and set(found["shard"]) == set(range(6))
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    sizes = found.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.05 * sizes.mean()
    assert sharding.sharded(df.limit(0), place, F.col("size"), shards=6).count() == 0
