"""Quality rules by distribution divergence, in DataFrame functions only.

A document's shares of character classes and of its language's common words are
compared with those of the language by the Jensen-Shannon distance. Text that is far
from its language is junk. What a language looks like is learned from the documents
themselves. Short texts have noisy shares, so each comparison asks for a minimum
length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.common import stored

SPACE = r"[\x20\x09-\x0D]"
# Java character classes; what none of them matches is counted as "other".
CHARACTER_CLASSES = (r"\p{javaLowerCase}", r"\p{javaUpperCase}", r"\p{Nd}", SPACE, r"[.,;:!?'\"()-]")
# A language is described by so many of its most frequent words.
COMMON_WORDS = 12
MIN_WORDS = 50


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE + "+", -1), "")


def common_words(docs: DataFrame, min_documents: int = 5) -> dict[str, list[str]]:
    """The most frequent words of each `lang` with enough documents of fifty words or
    more, in small letters; ties in order of the words."""
    long = docs.where("lang is not null").select("lang", _words(F.lower("text")).alias("_words")).where(F.size("_words") >= MIN_WORDS)
    counted = long.select("lang", F.explode(F.concat("_words", F.array(F.lit("")))).alias("word")).groupBy("lang", "word").count()
    # The empty word, once a document, counts the documents. It comes first below.
    order = Window.partitionBy("lang").orderBy((F.col("word") != ""), F.desc("count"), "word")
    top = counted.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= COMMON_WORDS + 1).orderBy("lang", "_rank")
    found: dict[str, list[str]] = {}
    enough: set[str] = set()
    for r in top.collect():
        if r["word"]:
            found.setdefault(r["lang"], []).append(r["word"])
        elif r["count"] >= min_documents:
            enough.add(r["lang"])
    return {lang: words for lang, words in found.items() if lang in enough}


def _repeated_windows(words: Column, hashes: Column) -> Column:
    """Sorted (hash, place) of the three-word windows, if any repeats, else null."""
    count = F.greatest(F.size(words) - 2, F.lit(0))
    places = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    pairs = F.zip_with(hashes, places, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), F.sort_array(pairs))


def _language(words: Column, common: dict[str, list[str]]) -> Column:
    """The language a text is judged by: its `lang`, or without one that whose common
    words cover most of it; null if that language isn't known."""
    known = lambda own: F.size(F.filter(words, lambda x: F.lower(x).isin(own)))
    covered = [F.struct(known(own).alias("n"), F.lit(lang).alias("lang")) for lang, own in common.items()]
    guess = F.array_max(F.array(*covered))["lang"] if covered else F.lit(None).cast("string")
    return F.when(F.col("lang").isNull(), guess).when(F.col("lang").isin(list(common)), F.col("lang"))


def text_profile(docs: DataFrame, common: dict[str, list[str]] | None = None) -> DataFrame:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the
    language it is judged by, and counts of the character classes and of that
    language's common words.

    `common` comes from `common_words`. A null text counts as empty. Texts of any
    length are read whole.
    """
    common = common or {}
    text, words, hashes = F.coalesce("text", F.lit("")), F.col("_words"), F.col("_hashes")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    after = lambda column, k: F.slice(column, k, F.greatest(F.size(column), F.lit(1)))
    rows = docs.select(
        "doc_id", "lang", F.char_length(text).alias("_chars"), _words(text).alias("_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"), lines.alias("_lines"),
        # Taking out whole runs needs fewer matches than counting characters.
        F.array(*[F.char_length(text) - F.char_length(F.regexp_replace(text, f"{c}+", "")) for c in CHARACTER_CLASSES]).alias("_classes"))
    triples = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    rows = rows.withColumn("_language", _language(words, common))
    table = F.create_map(*[x for lang, own in common.items() for x in (F.lit(lang), F.lit(own))]) if common else None
    own = F.coalesce(table[F.col("_language")], F.array().cast("array<string>")) if common else F.array().cast("array<string>")
    every = sorted({w for words_of in common.values() for w in words_of})
    known = F.transform(F.filter(words, lambda x: F.lower(x).isin(every)), lambda x: F.lower(x))
    rows = rows.withColumns({"_own": own, "_common": known})
    rows = rows.withColumn("_hashes", F.slice(triples, 1, F.greatest(F.size(words) - 2, F.lit(0))))
    rows = rows.withColumn("_sorted", _repeated_windows(words, hashes))
    equal = F.zip_with("_sorted", after(F.col("_sorted"), 2), lambda x, y: F.when(
        x["h"] == y["h"], F.array(x["i"], y["i"])).otherwise(F.array().cast("array<int>")))
    rows = rows.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(equal))))
    # A window covers three words, or as many as lie before the next repeated one.
    covered = F.aggregate(
        F.zip_with("_starts", after(F.col("_starts"), 2), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))),
        F.lit(0), lambda total, x: total + x)
    return rows.select(
        "doc_id", F.col("_language").alias("language"), F.size("_words").cast("long").alias("n_words"),
        (F.col("_chars") - F.element_at("_classes", 4)).cast("long").alias("word_chars"), "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _with_rest(F.col("_classes"), F.col("_chars")).alias("characters"),
        _with_rest(F.transform("_own", lambda w: F.size("_common") - F.size(F.array_remove("_common", w))), F.size("_words")).alias("common_words"))


def _with_rest(counts: Column, total: Column) -> Column:
    """Counts and what is left of their total."""
    return F.concat(counts, F.array(total - F.aggregate(counts, F.lit(0), lambda a, b: a + b)))


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance to a reference, from 0 (equal) to 1 (nothing shared)."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    parts = F.zip_with(shares, reference, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge_divergence(docs: DataFrame, max_char_distance: float = 0.25, max_word_distance: float = 0.3,
                     min_chars: int = 200, min_words: int = 50, min_documents: int = 5) -> DataFrame:
    """The profile of each document (doc_id, lang, text) with its verdict.

    `base_failed`: under 50 words, or over half of them in repeated three-word
    windows. `kept`: neither that nor further than a limit from its language. A
    language is the mean share over all documents that name it in `lang` and pass the
    base rules. Languages with fewer than `min_documents` documents aren't learned, and
    their documents are judged by the base rules only. A document without `lang` is
    compared with the language whose common words cover most of it. Shares of texts
    shorter than the minimum are not judged. Repeated rows are judged alike, and each
    counts towards its language.
    """
    common = common_words(docs, min_documents)
    profile = stored(text_profile(docs, common).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))))
    shares = profile.withColumns({"_characters": _shares(F.col("characters")), "_common": _shares(F.col("common_words"))})
    mean = lambda column, n: F.array(*[F.avg(F.get(F.col(column), F.lit(i))) for i in range(n)])
    # One row a language, of those counted above.
    learned = shares.where("language is not null and not base_failed").groupBy("language").agg(
        mean("_characters", len(CHARACTER_CLASSES) + 1).alias("c"), mean("_common", COMMON_WORDS + 1).alias("w")).collect()
    far_from = {"char_distance": ("_characters", "c"), "word_distance": ("_common", "w")}
    distances = {}
    for name, (column, field) in far_from.items():
        means = [x for r in learned for x in (F.lit(r["language"]), F.lit([v for v in r[field] if v is not None]))]
        distances[name] = _distance(F.col(column), F.create_map(*means)[F.col("language")]) if means else F.lit(None).cast("double")
    judged = shares.withColumns(distances)
    far = ((F.col("char_distance") > max_char_distance) & (F.col("word_chars") >= min_chars)) | (
        (F.col("word_distance") > max_word_distance) & (F.col("n_words") >= min_words))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("_characters", "_common")
