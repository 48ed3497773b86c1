"""Licence notices inside texts, by a positional index of the rarest words of licence phrases.

Every phrase is indexed by its two words that fewest documents hold, with their places in the phrase.
A text is searched for indexed words only: each place of such a word gives the start that the phrase
would have, the starts that both words agree on are candidates, and the whole phrase is then compared
word by word. A template counts if its key phrase and all its further mandatory phrases are there.
Only column expressions are used, and every row is decided on its own, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.decontaminate import words
from martkit.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its usual wording, the phrase it can't do without, and others required anywhere."""

    label: str
    wording: str
    key: str
    required: tuple[str, ...] = ()


#: Notices that name a licence family.
FAMILIES = (
    Template("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Template("apache", "licensed under the apache license", "apache license"),
    Template("cc-by", "licensed under cc by", "cc by"),
    Template("mit", "released under the mit license", "mit license"),
)
#: Versions and variants of these families, further families, and licence texts that don't name themselves.
VARIANTS = (
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("agpl", "licensed under the gnu affero general public license", "gnu affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms", ("provided that the following conditions are met",)),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge", ("the software is provided as is",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def phrases(templates: tuple[Template, ...]) -> list[str]:
    """All distinct phrases that the templates can't do without."""
    return sorted({p for t in templates for p in (t.key, *t.required)})


def word_documents(texts: DataFrame, text: str, templates: tuple[Template, ...]) -> dict[str, int]:
    """How many texts hold each word of the templates' phrases; one number a phrase word reaches the Spark driver."""
    vocabulary = sorted({w for p in phrases(templates) for w in p.split()})
    held = texts.select(F.explode(F.array_intersect(words(F.col(text)), F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def index_words(phrase: str, documents: dict[str, int]) -> list[tuple[str, int]]:
    """The phrase's two rarest words (its only one, if so), each with its first place in the phrase."""
    own = phrase.split()
    rarest = sorted(set(own), key=lambda w: (documents.get(w, 0), w))[:2]
    return [(w, own.index(w)) for w in rarest]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _starts_by(hits: Column, word: str, place: int) -> Column:
    return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - place)


def _phrase_starts(own: Column, hits: Column, phrase: str, documents: dict[str, int]) -> Column:
    """Where the phrase's words stand one after the other, from 0."""
    sought = F.array(*map(F.lit, phrase.split()))
    agreed = None
    for word, place in index_words(phrase, documents):
        starts = _starts_by(hits, word, place)
        agreed = starts if agreed is None else F.array_intersect(agreed, starts)
    return F.filter(agreed, lambda s: F.when(s >= 0, F.slice(own, s + 1, len(phrase.split())) == sought).otherwise(False))


def _described(own: Column, starts: Column, number: int, template: Template) -> Column:
    """The places of a template whose key phrase begins at the given starts."""
    wording, key = template.wording.split(), template.key.split()
    offset = next(i for i in range(len(wording)) if wording[i:i + len(key)] == key)
    stands = lambda s, i: F.coalesce(F.get(own, s + i - offset) == wording[i], F.lit(False)).cast("int")
    return F.transform(starts, lambda s: F.struct(
        F.lit(number).alias("template"), F.lit(template.label).alias("label"), s.alias("start"),
        (sum((stands(s, i) for i in range(len(wording))), F.lit(0)) / len(wording)).alias("likeness")))


def license_places(text: Column, documents: dict[str, int], templates: tuple[Template, ...] = FAMILIES + VARIANTS) -> Column:
    """Struct (n_words, places) of a text column: every place where a template applies.

    ``places`` holds, per template in order and place, (template, label, start, likeness): the
    template's number, the first word of its key phrase, counted from 0, and the share of the usual
    wording that stands around it, 0 to 1. ``documents`` are the counts of :func:`word_documents`; they
    decide which words are looked up, not what is found. A null or empty text has no words.
    """
    indexed = sorted({w for p in phrases(templates) for w, _ in index_words(p, documents)})

    def found(own: Column, starts: Column) -> Column:
        numbers, parts = {p: i for i, p in enumerate(phrases(templates))}, []
        for number, template in enumerate(templates):
            places = _described(own, starts[numbers[template.key]], number, template)
            for phrase in template.required:
                places = F.when(F.size(starts[numbers[phrase]]) > 0, places).otherwise(F.slice(places, 1, 0))
            parts.append(places)
        return F.concat(*parts)

    def scanned(own: Column) -> Column:
        marked = F.transform(own, lambda w, i: F.when(w.isin(indexed), F.struct(w.alias("word"), i.alias("at"))))
        starts = lambda hits: F.array(*[_phrase_starts(own, hits, p, documents) for p in phrases(templates)])
        places = _let(F.filter(marked, lambda h: h.isNotNull()), lambda hits: _let(starts(hits), lambda s: found(own, s)))
        return F.struct(F.size(own).alias("n_words"), places.alias("places"))

    return _let(words(text), scanned)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document.

    Columns: doc_id, n_words, n_base (places that name a licence family), first_word and last_word
    (their smallest and largest start; null without any), base_labels and labels (families alone, and
    variants too; distinct, sorted, joined by commas), score (the largest likeness to a usual wording;
    0 without any).
    """
    texts = read_table(spark, folder, "documents")
    documents = word_documents(texts, "text", FAMILIES + VARIANTS)
    found = texts.select("doc_id", license_places(F.col("text"), documents).alias("found")).select("doc_id", "found.*")
    base = F.filter("places", lambda p: p["template"] < len(FAMILIES))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select("doc_id", "n_words", "places", base.alias("base")).select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").cast("bigint").alias("first_word"), F.array_max("base.start").cast("bigint").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.likeness"), F.lit(0.0)).alias("score"))
