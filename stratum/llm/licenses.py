"""Licence scan with a positional index of rare words.

Every licence phrase or notice is a template.  The document frequency of each template word
is counted over all documents; the index keeps only the rarest words of each template with
their offsets.  A document word found in the index proposes where its template would begin;
proposals on which all indexed words of a template agree are candidates, and a candidate
counts only if the template's key phrase stands there word for word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.words import words
from stratum.session import read_table


@dataclass(frozen=True)
class Template:
    """``key`` is the part of ``text`` that must be present; ``phrase`` marks phrases that are counted by place."""

    label: str
    text: str
    key: str
    phrase: bool = False


def _phrase(label: str, text: str) -> Template:
    return Template(label, text, text, True)


TEMPLATES = (
    _phrase("mit", "under the mit license"),
    _phrase("apache-2", "apache license version 2"),
    _phrase("cc-by-nc", "cc by nc"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("apache-2", "you may not use this file except in compliance with the license",
             "use this file except in compliance with the license"),
    Template("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Template("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Template("agpl-3", "licensed under the gnu affero general public license version 3",
             "gnu affero general public license version 3"),
    Template("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def word_frequencies(documents: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word of a small vocabulary occurs."""
    known = F.array(*[F.lit(w) for w in vocabulary])
    found = documents.select(F.explode_outer(F.array_intersect(words(F.col("text")), known)).alias("word"))
    return {row["word"]: row["count"] for row in found.groupBy("word").count().collect() if row["word"] is not None}


def rare_word_index(templates: tuple[Template, ...], frequencies: dict[str, int], rare: int) -> list[tuple]:
    """(word, template, offset, indexed words of the template, template words, offset and words of the key)."""
    rows = []
    for number, template in enumerate(templates):
        text, key = template.text.split(), template.key.split()
        place = next(i for i in range(len(text)) if text[i:i + len(key)] == key)
        inside = sorted(range(place, place + len(key)), key=lambda i: (frequencies.get(text[i], 0), i))
        posted = inside[:rare]
        rows += [(text[i], number, i, len(posted), text, place, " ".join(key), len(key)) for i in posted]
    return rows


def scan_licenses(spark: SparkSession, documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES,
                  rare: int = 2, least_cover: float = 0.5) -> DataFrame:
    """Per document: ``n_words``, and ``matches`` (label, phrase, first word, share of the template's words in place).

    A template without ``phrase`` matches if its key phrase is complete and at least
    ``least_cover`` of its words stand in place.  A null or empty text has no words and no
    matches; rows that repeat both id and text count once; other columns are not read.
    """
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    index = rare_word_index(templates, word_frequencies(documents, vocabulary), rare)
    postings = spark.createDataFrame(index, "_word string, _template int, _offset int, _posted int, _pattern array<string>, "
                                            "_key_at int, _key string, _key_size int")
    labels = spark.createDataFrame([(i, t.label, t.phrase) for i, t in enumerate(templates)],
                                   "_template int, label string, phrase boolean")

    docs = documents.select("doc_id", F.xxhash64("text").alias("_text"), words(F.col("text")).alias("_words"))
    docs = docs.select("doc_id", "_text", "_words", F.size("_words").alias("_n"),
                       F.posexplode_outer(F.concat(F.array(F.lit(None).cast("string")), "_words")).alias("_at", "_word"))
    # The null word in front of each document keeps one row of every document.
    proposed = docs.join(F.broadcast(postings), "_word", "left").where("_at = 0 or _template is not null")
    start = F.col("_at") - 1 - F.col("_offset")
    key_start = start + F.col("_key_at")
    verified = (key_start >= 0) & (
        F.array_join(F.slice("_words", F.greatest(key_start, F.lit(0)) + 1, F.col("_key_size")), " ") == F.col("_key"))
    kept = proposed.withColumns({"_start": start, "_key_start": key_start}).where((F.col("_at") == 0) | verified)
    in_place = F.filter(F.sequence(F.lit(0), F.size("_pattern") - 1),
                        lambda i: F.get(F.col("_words"), F.col("_start") + i) == F.get(F.col("_pattern"), i))
    cover = F.when(F.col("_template").isNotNull(), F.size(in_place) / F.size("_pattern"))
    agreed = (kept.select("doc_id", "_text", "_n", "_template", "_key_start", "_offset", "_posted", cover.alias("_cover"))
              .groupBy("doc_id", "_text", "_n", "_template", "_key_start", "_posted", "_cover")
              .agg(F.collect_set("_offset").alias("_seen"))
              .join(F.broadcast(labels), "_template", "left"))
    whole = (F.size("_seen") == F.col("_posted")) & (F.col("phrase") | (F.col("_cover") >= least_cover))
    match = F.when(whole, F.struct("label", "phrase", F.col("_key_start").cast("long").alias("first"), F.col("_cover").alias("cover")))
    return agreed.groupBy("doc_id", "_text").agg(
        F.max("_n").cast("long").alias("n_words"), F.sort_array(F.collect_set(match)).alias("matches")).drop("_text")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its licence phrases, counted and placed, and the labels of all licence notices in it."""
    found = scan_licenses(spark, read_table(spark, tables_dir, "documents"))
    base = F.filter("matches", lambda m: m["phrase"])
    firsts = F.transform(base, lambda m: m["first"])
    joined = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda m: m["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
                        F.array_min(firsts).alias("first_word"), F.array_max(firsts).alias("last_word"),
                        joined(base).alias("base_labels"), joined(F.col("matches")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["cover"])), F.lit(0.0)).alias("score"))
