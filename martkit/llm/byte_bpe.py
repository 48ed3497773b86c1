"""Byte-level BPE encoding of texts to token ids, and decoding back to bytes.

Each distinct piece of a batch of texts is merged once; a text's ids are those of its pieces in
order. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import byte_pairs, text_arrays
from martkit.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
#: Pieces whose ids are laid out together, which bounds the memory of a batch beyond its result.
PIECES_AT_ONCE = 1 << 17


def load_ranks(folder: str | None = None) -> byte_pairs.Merges:
    """The merges of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_pairs.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def _token_ids(pieces: pa.Array, merges: byte_pairs.Merges) -> pa.Array:
    """The token ids of each row's pieces."""
    text_arrays.release_memory()
    rows, words, used = byte_pairs.distinct_pieces(pieces)
    tokens, counts = byte_pairs.merge(words, merges)
    starts, ends, parts, total = np.cumsum(counts) - counts, np.zeros(len(rows), np.int64), [tokens[:0]], 0
    for at in range(0, len(used), PIECES_AT_ONCE):
        own = used[at:at + PIECES_AT_ONCE]
        parts.append(tokens[text_arrays.ragged(starts[own], counts[own])])
        ended = slice(*np.searchsorted(rows, [at, at + PIECES_AT_ONCE], side="right"))
        ends[ended] = total + np.cumsum(counts[own])[rows[ended] - at - 1]
        total += len(parts[-1])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))


def _token_bytes(ids: pa.Array, joined: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The joined bytes of each row's tokens."""
    texts = []
    for row in ids:
        own = row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32)
        texts.append(joined[text_arrays.ragged(starts[own], sizes[own])].tobytes())
    return pa.array(texts, pa.binary())


def _byte_table(merges: byte_pairs.Merges) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes, joined, with each token's start and size."""
    sizes = np.array([len(x) for x in merges.tokens])
    return np.frombuffer(b"".join(merges.tokens), np.uint8), np.cumsum(sizes) - sizes, sizes


def encoded(text: Column, merges: byte_pairs.Merges) -> Column:
    """The token ids of a text as array<int>; null and empty texts have none. No special tokens."""
    shared = SparkSession.active().sparkContext.broadcast(merges)  # fixed size: the vocabulary
    return F.arrow_udf("array<int>")(lambda pieces: _token_ids(pieces, shared.value))(byte_pairs.piece_column(text))


def decoded(ids: Column, merges: byte_pairs.Merges) -> Column:
    """The joined bytes of the tokens of an array<int>; null gives no bytes."""
    shared = SparkSession.active().sparkContext.broadcast(_byte_table(merges))  # the vocabulary
    return F.arrow_udf("binary")(lambda values: _token_bytes(values, *shared.value))(ids)


def round_trip(text: Column, merges: byte_pairs.Merges) -> Column:
    """Struct (ids, decoded): a text's token ids and what they decode to, by one Python worker a task."""
    shared = SparkSession.active().sparkContext.broadcast((merges, _byte_table(merges)))  # the vocabulary

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def both(pieces: pa.Array) -> pa.Array:
        ids = _token_ids(pieces, shared.value[0])
        return pa.StructArray.from_arrays([ids, _token_bytes(ids, *shared.value[1])], names=["ids", "decoded"])

    return both(byte_pairs.piece_column(text))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids, joined by a blank), decoded_sha256.
    """
    merges = load_ranks()
    documents = read_table(spark, folder, "documents")
    tokens = documents.select("doc_id", round_trip(F.col("text"), merges).alias("found"))
    return (tokens.select("doc_id", "found.*")
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def with_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with token_ids, n_tokens, and whether the ids decode to exactly the text (decodes)."""
    merges = load_ranks()
    found = documents.select(F.struct("*").alias("document"), round_trip(F.col(text), merges).alias("found"))
    added = {"token_ids": F.col("found.ids"), "n_tokens": F.size("found.ids").cast("bigint"),
             "decodes": F.col("found.decoded") == F.coalesce(F.col("document")[text], F.lit("")).cast("binary")}
    return found.select(*[F.col("document")[c].alias(c) for c in documents.columns if c not in added], *[x.alias(c) for c, x in added.items()])
