"""Small invented documents for the tests, with the odd rows that real tables hold."""

import random

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, hash string, size double, row int, shard string"


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Invented words with a line break about every tenth word."""
    pick = random.Random(seed)
    return "".join(f"w{pick.randrange(vocabulary)}" + ("\n" if pick.random() < 0.1 else " ") for _ in range(words)).strip()


def documents(spark, texts, sources=("a",), langs=("en",)):
    """One document a text, ids from 1, with extra columns whose names could clash."""
    rows = [(i, t, langs[i % len(langs)], sources[i % len(sources)], len(t or ""), i, "h", 0.5, 1, "s") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts():
    """Null, empty, blank, very long and repeated texts, and other scripts."""
    long = prose(1, 30_000)
    return [None, "", " \n\t ", "one", long, long, "Ünï çødé 漢字 😀 <|endoftext|>", "a " * 500, prose(2, 200), prose(2, 200), None]


def with_null_row(docs):
    """The documents and a row in which every column is null."""
    return docs.unionByName(docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes]))
