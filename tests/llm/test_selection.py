import random

import pytest
from pyspark.sql import functions as F
from samples import documents, odd_texts, prose, with_null_row

from shelfspark.llm import divergence, mixing, quality, sharding
from shelfspark.llm.common import word_count


def test_quality_on_unseen_documents(spark):
    good = [prose(i, 20 + i) for i in range(150)]
    bad = [" ".join([prose(i, 1)] * (10 + i)) if i % 2 else prose(i, 20 + i).upper() + "!!" for i in range(150)]
    docs = documents(spark, good + bad)
    labels = docs.where("doc_id % 3 > 0").select("doc_id", (F.col("doc_id") <= 150).alias("good"))
    scored = docs.select("doc_id", quality.quality_score(docs, quality.fit_quality(docs, labels)).alias("score")).where("doc_id % 3 = 0").collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == (r.doc_id <= 150) for r in scored) >= 0.95 * len(scored)


def test_quality_of_odd_tables(spark):
    docs = with_null_row(documents(spark, odd_texts()))
    labels = docs.select("doc_id", F.lit(None).cast("boolean").alias("good"))
    model = quality.fit_quality(docs, labels)
    assert {r[0] for r in docs.select(quality.quality_score(docs, model)).collect()} == {0.5}
    assert docs.where("false").select(quality.quality_score(docs.where("false"), model)).count() == 0


def test_profile_counts(spark):
    text = "the cat sat\n\nthe cat sat\n # the cat sat on | it\n\n"
    row = divergence.text_profile(documents(spark, [text, None])).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].word_chars, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words) == (13, 33, 2, 1, 9)
    assert (row[1].n_words, row[1].word_chars, row[1].n_dup_lines, row[1].n_repeat_words) == (0, 0, 0, 0)


def test_divergence_keeps_language_and_drops_symbols(spark):
    words = ["the", "of", "house", "and", "river", "to", "in", "stone", "a", "walks", "is", "green"] * 10
    # Long words get endings, so that no three words repeat.
    clean = [" ".join(w + chr(97 + i % 26) + chr(97 + i // 26) if len(w) > 4 else w for i, w in enumerate(words))] * 8
    junk = " ".join(f"{i}|{i * 7}=#{i}" for i in range(200))
    rows = divergence.judge_divergence(documents(spark, [*clean, junk, "short", None])).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 8 + [False] * 3
    assert [r.base_failed for r in rows] == [False] * 9 + [True] * 2
    assert divergence.judge_divergence(documents(spark, odd_texts()).where("false")).count() == 0


def test_languages_without_reference_pass_on_the_base_rules(spark):
    english = " ".join(w + chr(97 + i % 26) + chr(97 + i // 26) if i % 2 else "the" for i, w in enumerate(["house"] * 120))
    # Invented words in Arabic letters.
    arabic = " ".join(chr(0x628 + i % 20) + chr(0x628 + i // 20) + "\u0627\u0644" for i in range(200))
    docs = documents(spark, [english, arabic, english, arabic, english, "\u0628 " * 200], langs=("ar", "en"))
    rows = divergence.judge_divergence(docs).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True, True, True, True, True, False]


def test_languages_are_learned_from_the_documents(spark):
    """Invented words in Arabic letters: half are common ones, except in the junk."""
    pick, letters = random.Random(9), [chr(0x628 + i) for i in range(20)]
    word = lambda: "".join(pick.choice(letters) for _ in range(5))
    common = [word()[:2] for _ in range(12)]
    clean = [" ".join(pick.choice(common) if pick.random() < 0.5 else word() for _ in range(150 + i)) for i in range(40)]
    junk = [" ".join(word() for _ in range(200)) for _ in range(2)]
    mixed = documents(spark, clean + junk, langs=("ar",)).unionByName(documents(spark, clean[:3] + junk, langs=(None,)).withColumn("doc_id", F.col("doc_id") + 100))
    assert set(common) <= set(divergence.common_words(mixed)["ar"])
    rows = divergence.judge_divergence(mixed).orderBy("doc_id").collect()
    assert [r.kept for r in rows] == [True] * 40 + [False] * 2 + [True] * 3 + [False] * 2
    # With fewer documents than a language needs, only the base rules apply.
    assert all(r.kept for r in divergence.judge_divergence(mixed, min_documents=50).collect())


def test_rules_of_odd_texts(spark):
    docs = with_null_row(documents(spark, odd_texts()))
    rows = divergence.judge_divergence(docs).collect()
    assert len(rows) == docs.count() and {r.n_words for r in rows if r.kept} <= {200, 30_000}


def test_rules_use_no_python(spark):
    plan = divergence.text_profile(documents(spark, ["a"]), {"en": ["a"]})._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.fixture()
def sources(spark):
    return documents(spark, [prose(i, 5 + i % 40) for i in range(900)] + odd_texts(), sources=("b", "a", None, "a", "c"))


def test_mix_meets_its_targets(spark, sources):
    taken = mixing.with_copies(sources, word_count(F.col("text"))).withColumn("size", word_count(F.col("text")))
    rows = taken.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
                                       F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    total = sum(r["size"] for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(1.5 * total)
    for r in rows:
        assert r["size"] == r.source_size and r.target <= 2 * r["size"] + 1e-6 and r.most <= 2
        assert abs(r.taken - r.target) <= 30_000
    assert mixing.mix_sources(sources).count() == taken.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(sources).columns == sources.columns


def test_documents_without_words_are_not_taken_more_often(spark):
    docs = documents(spark, ["", None, "a b c"] * 40 + ["d " * 4000], sources=("a",)).withColumn("source", F.when(F.col("doc_id") <= 120, "a").otherwise("b"))
    rows = mixing.with_copies(docs, word_count(F.col("text"))).where("source = 'a'").collect()
    assert {r.copies for r in rows} == {2}


def test_smaller_mix_lies_in_a_larger_one(spark, sources):
    small, large = ({r.doc_id: r.copies for r in mixing.with_copies(sources, word_count(F.col("text")), budget=b).collect()} for b in (0.5, 0.8))
    assert all(small[i] <= large[i] for i in small)


def test_capped_sources_share_their_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 1000), (None, 100)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.0, 2).collect()}
    assert found == pytest.approx({"a": 20, "b": 200, None: 200, "c": 790})


def test_shards_match_the_mixture(spark, sources):
    rows = sharding.interleaved_shards(with_null_row(sources), 7).collect()
    places = {}
    for r in rows:
        places.setdefault(r.shard, []).append(r)
    sizes = [len(p) for p in places.values()]
    assert len(rows) == sources.count() + 1 and max(sizes) - min(sizes) <= 1 and sorted(places) == list(range(7))
    for own in places.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.source == "a" for r in own) - 2 * len(own) / 5) <= 2
    assert sharding.interleaved_shards(sources.where("false"), 7).count() == 0
    assert mixing.mix_sources(sources.where("false")).count() == 0
