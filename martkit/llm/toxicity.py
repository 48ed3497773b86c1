"""Toxicity scores of texts by averaged subword vectors: misspelt insults share n-grams with known ones."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import subwords
from martkit.sources.tables import read_table

SIZES = (3, 4, 5, 6)
#: Labelled texts of each label to learn from.
PER_LABEL = 2000


def train_toxicity_model(rows: DataFrame, text: str = "text", label: str = "toxic",
                         per_label: int = PER_LABEL, counts: dict | None = None) -> subwords.SubwordModel:
    """Learns from rows labelled 0 or 1, about ``per_label`` of each; null labels are left out.

    With the labels' ``counts``, the rows are the sample to learn from.
    """
    return subwords.train(rows, text, label, SIZES, per_label, use_bias=True, rate=0.3, epochs=10,
                          blank=100, decay=1e-5, counts=counts, contrast=True)


def toxicity_of(text: Column, model: subwords.SubwordModel) -> Column:
    """Probability (0 to 1) that a text would be labelled 1; null and empty texts are scored as no evidence.

    A model that never saw label 1 gives 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # fixed size: buckets x two classes

    @F.arrow_udf("double")
    def scored(values: pa.Array) -> pa.Array:
        names = shared.value.labels
        chances = shared.value.probabilities(values)
        return pa.array(chances[:, names.index(1)] if 1 in names else chances[:, 0] * 0, pa.float64())

    return scored(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them.

    Columns: doc_id, held_out (not used for learning), score, predicted (1 from a score of 0.5).
    """
    documents = read_table(spark, folder, "documents")
    held_out = lambda key: F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    known, counts = subwords.sampled_texts(documents.select("doc_id", "text"), labels, "doc_id", "toxic", PER_LABEL)
    model = train_toxicity_model(known, counts=counts)
    return (documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             toxicity_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
