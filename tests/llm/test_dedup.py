import random

import numpy as np
import pytest
from samples import documents, odd_texts, prose, with_null_row

from shelfspark.llm import ngram_join
from shelfspark.llm.graph import components
from shelfspark.llm.line_dedup import drop_repeated_chunks, line_chunks
from shelfspark.llm.ngram_join import similar_components
from shelfspark.llm.substring_dedup import drop_repeated_passages


def edited(text, seed, changes):
    """The text with some of its words replaced."""
    words, pick = text.split(" "), random.Random(seed)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base = [prose(s, 150 + 20 * s) for s in range(10, 20)]
    passage = prose(99, 70)
    copies = [edited(base[i % 10], i, i % 25) for i in range(60)]
    shared = [f"{prose(200 + i, 60)} {passage}\n{prose(300 + i, 40)}" for i in range(20)]
    return base + copies + shared + odd_texts()


def similar_groups(texts, percent=75):
    """Plain all-pairs version: {id: (set size, smallest id of the component)}."""
    sets, parent = {}, {}
    for i, text in enumerate(texts, 1):
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(1, i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_similar_components_equal_all_pairs(spark, texts):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(documents(spark, texts)).collect()}
    assert found == similar_groups(texts)
    assert len({c for _, c in found.values()}) < len(texts) - 30


def test_many_near_copies_form_one_component(spark):
    base = prose(5, 300)
    texts = [edited(base, i, 3) for i in range(1500)]
    rows = similar_components(documents(spark, texts)).collect()
    assert {r.component_id for r in rows} == {1} and len(rows) == 1500


def test_groups_stay_small_when_one_pair_holds_most_documents(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "SIDE", 20)
    rows = [("hot", i % 2, i) for i in range(800)] + [(f"p{i}", k, 1000 + 2 * i + k) for i in range(100) for k in (0, 1)]
    groups = {}
    for r in ngram_join._gather(spark.createDataFrame(rows, "pair string, side int, doc_id long")).collect():
        groups.setdefault(r.group, set()).add(r.doc_id)
    assert max(map(len, groups.values())) <= 5 * 20
    met = {(a, b) for own in groups.values() for a in own if a % 2 == 0 for b in own if b % 2}
    assert met >= {(a, b) for a in range(0, 800, 2) for b in range(1, 800, 2)} | {(1000 + 2 * i, 1001 + 2 * i) for i in range(100)}


def test_overlaps_with_skipped_blocks_and_known_answers(monkeypatch):
    """Against counting each pair of sets, for ranges of blocks and any set answered before.

    A set's overlap with itself leaves out what no other set holds, so it is not compared."""
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    pick = np.random.default_rng(2)
    base = [np.unique(pick.integers(0, 400, 40 + 20 * k)) for k in range(4)]
    sets = sorted((np.union1d(pick.choice(b, len(b) - 9, False), pick.integers(0, 900, 6)).astype(np.uint64) for b in base for _ in range(11)), key=len)
    index = ngram_join.SetIndex(sets)
    for i, own in enumerate(sets):
        exact = [len(np.intersect1d(own, other)) for other in sets]
        for other, low, high, start in ((i - 1, 0, 44, 8), (i - 7, 8, 32, 16), ((i + 1) % 44, 16, 44, 0), (0, 24, 44, 40)):
            for known in (None, (other % 44, start, index.answers(other % 44, start, 40 if start < 40 else 44, None))):
                found = index.answers(i, low, high, known)
                assert [n for k, n in enumerate(found.tolist(), low) if k != i] == [n for k, n in enumerate(exact[low:high], low) if k != i]


def test_similar_components_of_odd_tables(spark):
    docs = documents(spark, odd_texts())
    rows = similar_components(with_null_row(docs)).collect()
    assert [tuple(r) for r in rows if r.doc_id is None] == [(None, None, None)] and len(rows) == 12
    assert similar_components(docs.where("false")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 130)}


def test_line_chunks_hold_the_text_and_find_shifted_passages():
    passage = "\n".join(f"line {i}" for i in range(40))
    one, two = (line_chunks(f"{start}\n{passage}".encode()) for start in ("first", "another\nstart\nhere"))
    assert b"\n".join(b"\n".join(c) for c in two).decode() == f"another\nstart\nhere\n{passage}"
    assert sum(len(c) for c in one if c in two) > 30


def test_repeated_chunks_go_but_for_the_first(spark, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts, 1):
        kept, removed = [], 0
        before = []
        for chunk in line_chunks((text or "").encode()):
            # Only a last chunk can have fewer than two lines with words.
            compared = chunk if sum(bool(line.strip()) for line in chunk) > 1 else before + chunk
            several = sum(bool(line.strip()) for line in compared) > 1
            if several and tuple(compared) in seen:
                removed += 1
            else:
                kept += chunk
                seen |= {tuple(compared)} if several else set()
            before = chunk
        expected[i] = (None if text is None else b"\n".join(kept).decode(), removed)
    docs = documents(spark, texts)
    result = drop_repeated_chunks(docs)
    assert result.columns == [*docs.columns, "n_chunks_removed"]
    assert {r.doc_id: (r.text, r.n_chunks_removed) for r in result.collect()} == expected
    assert sum(n for _, n in expected.values()) > 50


def test_copies_with_blank_lines_go_whole(spark):
    texts = ["\n\n".join(f"paragraph {k} of {i}" for k in range(5 + i)) for i in range(20)]
    rows = drop_repeated_chunks(documents(spark, texts + texts + [f"{t}\n\nnew end" for t in texts])).collect()
    left = {r.doc_id: r.text for r in rows}
    assert [left[i] for i in range(1, 41)] == texts + [""] * 20
    assert all(left[i].endswith("new end") and left[i].count("paragraph") <= 4 for i in range(41, 61))


def test_repeated_passages_equal_a_window_by_window_search(spark, texts):
    first, expected = {}, {}
    for i, text in enumerate(texts, 1):
        words, gone = (text or "").encode().split(), set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone))
    rows = drop_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in rows} == expected
    assert sum(n for _, n, _ in expected.values()) > 1000


@pytest.mark.parametrize("operator", [drop_repeated_chunks, drop_repeated_passages])
def test_dedup_of_odd_tables(spark, operator):
    docs = documents(spark, odd_texts())
    rows = operator(with_null_row(docs).unionByName(docs)).collect()
    assert len(rows) == 2 * len(odd_texts()) + 1
    assert len({(r.doc_id, str(r)) for r in rows}) == len(odd_texts()) + 1
    assert operator(docs.where("false")).count() == 0
