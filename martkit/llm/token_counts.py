"""Token counts of texts by rank-synchronous merging of all their pieces at once."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import byte_pairs
from martkit.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"

def token_count(text: Column, path: str | None = None) -> Column:
    """Number of tokens of a text under a byte-level vocabulary file; null and empty texts have none.

    The strings of special tokens inside a text count as one token each. ``path`` defaults to the
    50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    merges, special = byte_pairs.read_merge_list(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    shared = SparkSession.active().sparkContext.broadcast(merges)  # fixed size: the vocabulary

    @F.arrow_udf("bigint")
    def counted(values: pa.Array) -> pa.Array:
        rows, words, used = byte_pairs.distinct_pieces(values)
        _, counts = byte_pairs.merge(words, shared.value)
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(counts[used])])[rows]), pa.int64())

    pieces, cuts = byte_pairs.piece_column(text), F.lit(0)
    if special:
        parts = F.split(text, "|".join(rf"\Q{x}\E" for x in sorted(special, key=len, reverse=True)), -1)
        holds = F.coalesce(F.greatest(*[text.contains(x) for x in special], F.lit(False)), F.lit(False))
        pieces = F.when(holds, F.flatten(F.transform(parts, byte_pairs.piece_column))).otherwise(pieces)
        cuts = F.when(holds, F.size(parts) - 1).otherwise(0)
    return counted(pieces) + cuts


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Token count of every document. Columns: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``)."""
    documents = read_table(spark, folder, "documents")
    return (documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                             token_count(F.col("text")).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
