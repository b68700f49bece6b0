"""Turn a table of documents into packed training sequences.

Each stage reads what the one before it wrote, so a lost executor or a failed
stage never repeats finished ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm import line_dedup, mixing, ngram_join, packing, quality
from shelfspark.session import checkpoint_root

# Documents at least this likely to be of good quality go on.
MIN_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a classifier trained on the folder's labels rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    model = quality.fit_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return docs.where(quality.quality_score(docs, model) >= MIN_QUALITY)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut line chunks that an earlier document holds, and texts of nothing else."""
    rest = line_dedup.drop_repeated_chunks(docs)
    rest = rest.where((F.col("n_chunks_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = ngram_join.similar_components(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents once, twice or not at all, so that sources reach their weights."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024 that hold related documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences.

    The output of each stage stays in a new folder below the checkpoint folder.
    """
    out = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
