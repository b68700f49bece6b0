"""The operators applied to a folder of tables, one function a query.

Each function takes (spark, folder), reads `<folder>/<table>.parquet` whole and
returns the operator's decisions in a compact form.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import (
    divergence, fill_in_middle, language_model, licenses, line_dedup, merkle, mixing, neighbours, ngram_join, packing, quality, sharding,
    substring_dedup)
from shelfspark.llm.common import as_bytes, stratum_key, word_count


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(divisor: int) -> Column:
    """crc32 of the doc_id written as text, modulo `divisor`: a fixed split of the documents."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from the
    labelled documents outside the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(id_remainder(4) != 2)
    model = quality.fit_quality(docs, labels.select("doc_id", (F.col("quality") == 1).alias("good")))
    score = quality.quality_score(docs, model)
    scored = docs.select("doc_id", (id_remainder(4) == 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes
    the length and repetition rules and looks like text of a known language."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    return divergence.judge_divergence(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under word counts and under the
    bigram model, both learned outside the held-out tenth."""
    docs = _table(spark, folder, "documents").withColumn("training", id_remainder(10) != 0)
    scored = language_model.score_texts(docs)
    return scored.select("doc_id", (id_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the line chunks that an earlier one holds."""
    return line_dedup.drop_repeated_chunks(_table(spark, folder, "documents").select("doc_id", "text"))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of fifty words or more that
    an earlier document holds, and a digest of the words left."""
    rest = substring_dedup.drop_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents in sequences of 1024 tokens, with a digest of each
    piece's ids. The tokenizer comes from the folder TOKENIZER_DIR names."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of each document under links of Jaccard similarity 0.75 or
    more between sets of five-word shingles."""
    return ngram_join.similar_components(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return neighbours.build_index(vectors, 5).search(vectors.where("vec_id % 50 = 0"), 5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1
    in turn and is half as large again as the corpus."""
    docs = _table(spark, folder, "documents")
    taken = mixing.with_copies(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), F.col("size"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document in 40 shards that hold equally many rows and
    the same mixture of sources."""
    text = as_bytes(F.col("text"))
    docs = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleaved_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The proof of each document in a Merkle manifest of the corpus, one tree a
    language. A third of the documents is presented in small letters, as if someone
    had changed them: those that had capitals don't lead to the root."""
    docs = _table(spark, folder, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    small = F.translate("text", licenses.UPPER, licenses.LOWER)
    digest = merkle.record_digest(columns)
    records = merkle.with_positions(docs.select(
        "doc_id", stratum_key(F.col("lang")).alias("tree"), digest.alias("digest"),
        F.when(id_remainder(3) == 0, merkle.record_digest([*columns[:-1], small])).otherwise(digest).alias("presented")), ["doc_id", "digest"])
    manifest = merkle.build_manifest(records)
    root = F.lit(merkle.root_digest(manifest)).cast("string")
    return merkle.prove(records, manifest).select(
        "doc_id", F.col("digest").alias("leaf"), F.col("tree_digest").alias("subroot"), root.alias("root"), "proof_sha256",
        "folded_root", (F.col("folded_root") == root).alias("verified"))


def filled_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document in fill-in-the-middle form and of the text rebuilt from it."""
    out = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    rebuilt = fill_in_middle.restored(F.col("output"), F.col("form"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(rebuilt, 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses each document names, by phrases and by templates."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))
