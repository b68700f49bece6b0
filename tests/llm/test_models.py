import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from samples import documents, odd_texts, prose, with_null_row
from tokenizers import Tokenizer

import corpus_pipeline
from shelfspark.llm import language_model, neighbours
from shelfspark.llm.language_model import score_texts
from shelfspark.llm.neighbours import build_index
from shelfspark.llm.packing import NeighbourIndex, Packer, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_word_scores_are_exact_and_bigrams_help(spark):
    phrases = [prose(1000 + i, 4, 10**6) for i in range(30)]
    texts = [" ".join(phrases[(i * k) % 30] for k in range(1, 40)) for i in range(1, 200)] + odd_texts()
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") % 10 > 0)
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(texts, 1)}
    counts = Counter(w for i, own in tokens.items() if i % 10 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for max_broadcast in (64_000_000, 1):
        rows = score_texts(docs, max_broadcast=max_broadcast).collect()
        assert len(rows) == len(texts)
        for r in rows:
            own = tokens[r.doc_id]
            expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert r.base_score == pytest.approx(expected) and r.score <= 0
        held = [r for r in rows if r.doc_id % 10 == 0 and r.doc_id < 200]
        assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(docs.where("false")).count() == 0


def test_word_pairs_seen_once_are_known(spark):
    seen = prose(7, 400, 10**6).split()
    texts = [" ".join(seen), " ".join(seen), " ".join(seen[::-1])]
    docs = documents(spark, texts).withColumn("training", F.col("doc_id") == 1)
    scores = {r.doc_id: r.score for r in score_texts(docs).collect()}
    assert scores[2] > scores[3] + 400


def test_filters_of_any_size_give_equal_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_BYTES", 50_000)
    docs = documents(spark, [prose(i, 100) for i in range(50)] + odd_texts())
    docs = docs.unionByName(docs.where("doc_id % 3 = 0")).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.unionByName(docs.where("doc_id < 10").withColumn("doc_id", F.lit(1).cast("long"))).withColumn("training", F.col("key") % 10 > 0)
    shared, kept = (sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.score, 6)) for r in score_texts(docs, max_broadcast=size).collect())
                    for size in (64_000_000, 1))
    assert len(shared) == len(kept) == docs.count()
    assert all(a[:3] == b[:3] and a[3] == pytest.approx(b[3], abs=1e-5) for a, b in zip(shared, kept))


def test_neighbours_agree_with_all_pairs(spark):
    pick = np.random.default_rng(0)
    centres = pick.standard_normal((30, 24))
    vectors = [(centres[i % 30] + 0.4 * pick.standard_normal(24)).tolist() for i in range(3000)]
    vectors += [vectors[0]] * 20
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, vector array<double>")
    queries = table.where("vec_id % 50 = 0 or vec_id >= 3000")
    found = {}
    for r in build_index(table, 5).search(queries, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for i, own in found.items():
        cosine = unit @ unit[i]
        cosine[i] = -2
        nearest = np.lexsort((np.arange(len(unit)), -np.round(cosine, 12)))[:5]
        assert len(own) == 5 and all(s == pytest.approx(cosine[v]) for v, s in own)
        hits += len({v for v, _ in own} & set(nearest.tolist()))
    assert len(found) == 80 and hits >= 0.9 * 5 * len(found)
    assert [v for v, _ in found[3005]] == [0, 3000, 3001, 3002, 3003]
    few = table.where("vec_id < 3")
    assert build_index(few, 5).search(few, 5).count() == 6
    assert build_index(few.where("false"), 5).search(few.where("false"), 5).count() == 0


def test_neighbours_in_many_cells_parts_and_blocks(spark, monkeypatch):
    """Each cell is copied only for its own visits; the answers are those of one large cell."""
    pick = np.random.default_rng(3)
    rows = [(i, pick.standard_normal(8).tolist()) for i in range(900)]
    table = spark.createDataFrame(rows + rows[:50], "vec_id long, vector array<double>")
    whole = build_index(table, 5).search(table.where("vec_id % 3 = 0"), 5).collect()
    for name, value in {"CELL": 20, "QUERY_BLOCK": 16, "SAMPLE": 10}.items():
        monkeypatch.setattr(neighbours, name, value)
    index = build_index(table, 5, z=6)
    assert index.parts.count() > 3 and index.parts.agg(F.max("parts")).first()[0] > 1
    split = index.search(table.where("vec_id % 3 = 0"), 5).collect()
    assert len(whole) == 1500 and {(r.query_id, r.rank, r.vec_id) for r in split} == {(r.query_id, r.rank, r.vec_id) for r in whole}


def test_tokens_that_many_documents_hold_relate_them():
    docs = [np.array([7, 100 + i] if i % 2 else [8, 100 + i]) for i in range(40)]
    assert sorted(NeighbourIndex(docs).ranked(np.array([7])).tolist()) == list(range(1, 40, 2))


def test_neighbours_are_found_by_what_stands_late_in_a_long_text():
    seed, other = np.array([5, 6, 7]), np.arange(100, 110)
    late = np.concatenate([np.arange(200, 230), seed])
    packer = Packer(16, 0)
    packer.place_group([1, 2, 3], [seed, other, late])
    assert list(dict.fromkeys(p[0] for p in packer.pieces)) == [1, 3, 2]


def test_packed_pieces_hold_every_token_once(spark):
    texts = [prose(i, 10 + 3 * i) for i in range(200)] + odd_texts() + ["a  b   c \n\n d's  ", "x  y  z", "a  <|endoftext|> b<|endoftext|>\n c"]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = documents(spark, texts)
    pieces = pack_documents(docs, TOKENIZER, length=256).collect()
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.start == len(found.setdefault(p.doc_id, [])) and len(ids) == p.length
        found[p.doc_id] += ids
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts, 1)}
    for own in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(own))])
        assert [o for o, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 256
    assert sum(sum(n for _, n in own) < 256 for own in sequences.values()) <= 8
    assert pack_documents(docs.where("false"), TOKENIZER).count() == 0
    assert pack_documents(with_null_row(docs.limit(1)), TOKENIZER).count() >= 2


def test_pipeline_stages_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and 0 < after.count()
    assert zlib.crc32(b"") == 0 and corpus_pipeline.run(spark, folder).count() > 0


def test_neighbour_scores_are_bm25():
    """Against the formula, term by term, with tokens that few and that most documents hold."""
    pick = random.Random(8)
    docs = [np.array([min(int(pick.expovariate(0.05)), 300) for _ in range(pick.randrange(1, 90))]) for _ in range(150)]
    index, mean = NeighbourIndex(docs), sum(map(len, docs)) / len(docs)
    holders = Counter(t for d in docs for t in set(d.tolist()))
    for query in docs[::10]:
        expected = []
        for d in docs:
            times, length = Counter(d.tolist()), 1.2 * (0.25 + 0.75 * len(d) / mean)
            expected.append(sum(math.log(1 + (150 - holders[t] + 0.5) / (holders[t] + 0.5)) * times[t] * 2.2 / (times[t] + length)
                                for t in set(query.tolist()) if times[t] and holders[t] > 1))
        assert index.scores(query) == pytest.approx(expected)
