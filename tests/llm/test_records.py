"""Manifest proofs, fill-in-the-middle and license scans against plain Python."""

import hashlib
import re
import zlib

import numpy as np
import pytest
from samples import documents, odd_texts, prose, with_null_row

from shelfspark.llm import fill_in_middle, licenses, merkle, queries

# Made-up license statements, as they stand in web texts.
NOTICES = [
    "Released under the MIT License. " + prose(3, 80), prose(4, 50) + " Licensed under the Apache License, Version 2.0.",
    "cc-by-nc CC BY NC under the mit\n\nlicense x under the MIT license", prose(5, 70) + " GNU General Public License, version 3. " + prose(6, 70),
    "Permission is hereby granted, free of charge, to any individual obtaining a copy of this software and associated documentation files",
    "Commons w1 Creative w2 attribution w3 ShareAlike", "General Public License of GNU" + " w9" * 500 + " MIT under license", "under the mit licenses",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in three languages, one of them with over 512 rows, and odd rows."""
    texts = odd_texts() + NOTICES + ["<P> marked", "a<", "Ab" * 40] + [f"Text {i}" for i in range(1300)]
    docs = documents(spark, texts, sources=("a", None), langs=("en", "en", None, "fr", "en", "en"))
    out = str(tmp_path_factory.mktemp("records"))
    with_null_row(docs).unionByName(docs.where("doc_id % 90 = 1")).write.parquet(f"{out}/documents.parquet")
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over some digests, and for each of them the siblings on its path."""
    paths, of = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for p, path in enumerate(paths):
            first = of[p] // 8 * 8
            path.append((nodes[first : of[p]], nodes[of[p] + 1 : first + 8]))
            of[p] //= 8
        nodes = [sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_manifest_proofs(spark, folder):
    by_lang = {}
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        by_lang.setdefault(r.lang, []).append((r.doc_id, leaf((r.doc_id, r.source, r.lang, r.n_chars, r.text)), r))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    for rows in by_lang.values():
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = {lang: tree([r[1] for r in by_lang[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    expected = []
    for lang, top in zip(langs, above):
        for (doc_id, digest, r), path in zip(by_lang[lang], trees[lang][1]):
            now, path = digest, path + top
            if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 0 and r.text is not None:
                small = re.sub("[A-Z]+", lambda m: m[0].lower(), r.text)
                now = leaf((doc_id, r.source, r.lang, r.n_chars, small))
            for before, after in path:
                now = sha("".join([*before, now, *after]))
            proof = sha("".join("".join(b + a) for b, a in path))
            expected.append((str(doc_id), digest, trees[lang][0], root, proof, now, now == root))
    found = [(str(r[0]), *r[1:]) for r in queries.dataset_manifest(spark, folder).collect()]
    # Rows that are equal in all columns take each other's places.
    assert sorted(found) == sorted(expected) and {r[-1] for r in found} == {True, False}


def test_manifest_of_other_sizes(spark):
    for sizes in ([], [1], [8, 512, 513], [4097] + [1] * 9):
        rows = [(f"t{t}", i, leaf((t, i))) for t, n in enumerate(sizes) for i in range(n)]
        records = spark.createDataFrame(rows, "tree string, position long, digest string")
        manifest = merkle.build_manifest(records)
        trees = [tree([r[2] for r in rows if r[0] == f"t{t}"])[0] for t in range(len(sizes))]
        names = sorted(range(len(sizes)), key=lambda t: f"t{t}")
        root = merkle.root_digest(manifest)
        assert root == (tree([trees[t] for t in names])[0] if sizes else None)
        proven = merkle.prove(records.withColumnRenamed("digest", "presented"), manifest).collect()
        assert len(proven) == len(rows) and all(r.folded_root == root for r in proven)


def test_subtrees_lie_together():
    """Each node has its own place, and the places of any lower subtree are consecutive."""
    places = [merkle.addresses(4, depth) for depth in range(4)]
    assert sorted(np.concatenate(places)) == list(range(585))
    for i in range(64):
        subtree = [places[2][i], *places[3][8 * i : 8 * i + 8]]
        assert subtree == list(range(subtree[0], subtree[0] + 9))


def test_filled_middles(spark, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = queries.filled_middles(spark, folder).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) > len(texts)
    for r in rows:
        text, digest = texts[r.doc_id], sha(f"1:{'' if r.doc_id is None else r.doc_id}")
        n, h = len(text), [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = ("plain", None, None, sha(text))
        elif h[3] % 100 < 20:
            expected = ("spm", a, b - a, sha(f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"))
        else:
            expected = ("psm", a, b - a, sha(f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"))
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output_sha256, r.restored_sha256) == (n, *expected, sha(text))
    assert fill_in_middle.fill_in_middle(documents(spark, ["a"]).where("false")).count() == 0


def test_licenses(spark, folder):
    """Phrases by search in the words, templates by counting every block's words."""
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    stride = max(len(t.split()) for t in licenses.TEMPLATES)
    rows = queries.document_licenses(spark, folder).collect()
    assert len(rows) > len(texts)
    for r in rows:
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
        places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        shares = {}
        for start in range(0, len(words), stride):
            block = set(words[start : start + 2 * stride])
            for template, label in licenses.TEMPLATES.items():
                parts = set(template.split())
                shares[label] = max(shares.get(label, 0), len(parts & block) / len(parts))
        near = {label for label, s in shares.items() if s >= 0.9}
        base = {label for _, label in places}
        score = 1.0 if places else max([s for s in shares.values() if s >= 0.9], default=0.0)
        assert (r.n_words, r.n_base, r.base_labels, r.labels) == (len(words), len(places), ",".join(sorted(base)), ",".join(sorted(base | near)))
        assert (r.first_word, r.last_word) == (min(places)[0] if places else None, max(places)[0] if places else None) and r.score == pytest.approx(score)
    assert {"gpl", "cc-by-sa", "mit"} <= {r.labels for r in rows}
    assert licenses.scan_licenses(documents(spark, ["a"]).where("false")).count() == 0


def test_license_scan_uses_no_python(spark):
    plan = licenses.scan_licenses(documents(spark, NOTICES))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
