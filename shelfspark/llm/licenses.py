"""Find license statements in documents, in DataFrame functions only.

Two ways find a license. Phrases must stand in the text word for word. Templates
are longer statements, of which a text block must hold nearly all words, in any order.

The second way is an exact set-similarity join of text blocks with templates. All
template words are ordered by their frequency in the corpus, the rarest first. A
block that holds enough of a template must hold one of its first few words, so
only blocks round such words are looked at (prefix filter). A pair is given up if
the block has too few template words (length filter), or if too few are left after
the first one found (positional filter). What remains is counted in full.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What lies between words: ASCII characters other than digits and small letters.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
# Names and opening statements of common licenses, with their labels.
TEMPLATES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
}


def license_words(text: Column) -> Column:
    """The words of a text in small letters; none for null."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATOR, -1)
    return F.array_remove(words, "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand one after the other: numbers of the first ones, from 0."""
    parts = phrase.split()
    near = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")).contains(f" {phrase} ")
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))
    found = F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*[F.lit(p) for p in parts]))
    return F.when(near, found).otherwise(F.array().cast("array<int>"))


def _by_frequency(docs: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """The template words, the rarest in the corpus first."""
    used = docs.select(F.explode(F.filter(license_words(F.col("text")), lambda w: w.isin(*vocabulary))).alias("word"))
    counts = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _index(spark, templates: Mapping[str, str], order: Sequence[str], share: float) -> DataFrame:
    """A row for each word in a template's prefix: word, its place there, and the template."""
    rows = []
    for text, label in templates.items():
        words = sorted({order.index(w) for w in text.split()})
        needed = ceil(share * len(words) - 1e-9)
        rows += [(w, i, words, needed, label) for i, w in enumerate(words[: len(words) - needed + 1])]
    return spark.createDataFrame(rows, "word int, place int, template array<int>, needed int, label string")


def _blocks(words: Column, order: Sequence[str], rare: Sequence[str], stride: int) -> Column:
    """The blocks of 2 * stride words that hold one of the `rare` words, each as the
    sorted numbers of its template words. Blocks overlap by half."""
    hits = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*rare), F.floor(i / stride).cast("int"))))
    numbers = F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), lambda b: F.array(F.greatest(b - 1, F.lit(0)), b))))
    known = F.lit(list(order))
    inside = lambda b: F.filter(F.slice(words, b * stride + 1, 2 * stride), lambda w: w.isin(*order))
    return F.transform(numbers, lambda b: F.array_sort(F.array_distinct(
        F.transform(inside(b), lambda w: (F.array_position(known, w) - 1).cast("int")))))


def _matches(profile: DataFrame, index: DataFrame) -> DataFrame:
    """Every (row, label, containment) of a block that holds enough of a template."""
    blocks = profile.select("_row", F.explode("_blocks").alias("block")).distinct()
    probes = blocks.select("_row", "block", F.posexplode("block").alias("at", "word"))
    # The index has one row for each prefix word of the given templates, whatever the size of the corpus.
    pairs = probes.join(F.broadcast(index), "word").where(
        (F.size("block") >= F.col("needed"))
        & (F.least(F.size("template") - F.col("place"), F.size("block") - F.col("at")) >= F.col("needed")))
    shared = F.size(F.array_intersect("block", "template"))
    return pairs.where(shared >= F.col("needed")).select("_row", "label", (shared / F.size("template")).alias("share"))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  share: float = 0.9) -> DataFrame:
    """License statements in documents (doc_id, text).

    Returns for each row: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the smallest and largest of these places; null without any),
    base_labels, labels (also those of templates; both sorted and joined by commas) and
    score: 1 if a phrase was found, else the largest share of a template's words
    that a block holds, else 0. Shares under `share` don't count. Null and empty texts
    have no words and no labels. Repeated rows are scanned as often as they occur.
    `phrases` and `templates` map small-letter words, separated by single spaces, to
    labels. A block is twice as long as the longest template, so that any stretch of
    that length lies in one.
    """
    vocabulary = sorted({w for t in templates for w in t.split()})
    order = _by_frequency(docs, vocabulary)
    index = _index(docs.sparkSession, templates, order, share)
    rare = [order[r["word"]] for r in index.select("word").distinct().collect()]
    stride = max(len(t.split()) for t in templates)

    words = docs.select("doc_id", license_words(F.col("text")).alias("_words"))
    places = {f"_p{i}": phrase_places(F.col("_words"), p) for i, p in enumerate(phrases)}
    found = words.withColumns({**places, "_blocks": _blocks(F.col("_words"), order, rare, stride)})
    labels = F.array_compact(F.array(*[F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(places, phrases.values())]))
    profile = stored(found.select(
        F.monotonically_increasing_id().alias("_row"), "doc_id", F.size("_words").cast("long").alias("n_words"),
        F.concat(*places).alias("_places"), labels.alias("_labels"), "_blocks"))

    by_row = _matches(profile, index).groupBy("_row").agg(F.collect_set("label").alias("_more"), F.max("share").alias("_share"))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    none = F.array().cast("array<string>")
    return profile.join(by_row, "_row", "left").select(
        "doc_id", "n_words", F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places").cast("long").alias("first_word"), F.array_max("_places").cast("long").alias("last_word"),
        joined(F.col("_labels")).alias("base_labels"), joined(F.concat("_labels", F.coalesce("_more", none))).alias("labels"),
        F.when(F.size("_places") > 0, 1.0).otherwise(F.coalesce("_share", F.lit(0.0))).alias("score"))
