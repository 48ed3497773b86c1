"""Language identification of texts by averaged subword vectors, with calibrated rejection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import subwords
from martkit.sources.tables import read_table

NO_LANGUAGE = "und"
SIZES = (2, 3, 4)


def train_language_model(rows: DataFrame, text: str = "text", label: str = "lang",
                         per_label: int = 800) -> subwords.SubwordModel:
    """Learns languages from rows with a text and a non-null label, about ``per_label`` of each.

    There is no bias term: a text whose n-grams were never seen gets equal probabilities, which no
    language exceeds, and is rejected.
    """
    return subwords.train(rows, text, label, SIZES, per_label)


def language_of(text: Column, model: subwords.SubwordModel, least: float = 0.5) -> Column:
    """Struct (lang, score, accepted) of a text column.

    ``lang`` is the likeliest learned language and ``score`` its calibrated probability. A text is
    accepted if that probability is ``least`` or more, that is, if the answer is likelier right
    than wrong, and over what a text without any known n-gram gets. A model of one language can't weigh
    it against others; its score is the share of the text's n-grams that it knows. A model without
    languages accepts nothing. Texts that are null or hold no letter get ``und``, score 0, and are rejected.
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)  # fixed size: buckets x languages

    @F.arrow_udf("struct<lang: string, score: double>")
    def predicted(values: pa.Array) -> pa.Array:
        one = len(shared.value.labels) == 1
        chances = shared.value.familiarity(values)[:, None] if one else shared.value.probabilities(values)
        names = np.array([NO_LANGUAGE if x is None else str(x) for x in shared.value.labels], object)
        return pa.StructArray.from_arrays([pa.array(names[chances.argmax(axis=1)], pa.string()),
                                           pa.array(chances.max(axis=1), pa.float64())], names=["lang", "score"])

    no_evidence = 1 / len(model.labels) if len(model.labels) > 1 else 0.0
    found, lettered = predicted(text), F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.struct(F.when(lettered, found["lang"]).otherwise(NO_LANGUAGE).alias("lang"),
                    F.when(lettered, found["score"]).otherwise(0.0).alias("score"),
                    (lettered & (found["score"] >= least) & (found["score"] > no_evidence)).alias("accepted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Columns: doc_id, held_out (not used for learning), lang_pred, score, accepted.
    """
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 3 == 1
    model = train_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def keep_identified(documents: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """The documents whose language is identified with confidence; the model learns from their labels."""
    model = train_language_model(documents, text, label)
    return documents.where(language_of(F.col(text), model)["accepted"])
