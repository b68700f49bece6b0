"""Pack documents into training sequences of related texts.

Each document is tokenized. Documents with the same rare tokens are brought
together and read in groups; a group gets an inverted index with BM25 weights,
so the index of the corpus is sharded over the tasks. A sequence starts from a
seed document and is filled with its best unused neighbours in the index. The
one that no longer fits is cut, and its rest is the seed of the next sequence.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

GROUP = 2048
# The vocabulary's one added token; its id follows the ranks.
END_OF_TEXT = "<|endoftext|>"
# How byte-level BPE vocabularies of this family cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
K1, B = 1.2, 0.75
# Tokens that more than this share of a group holds have a weight stored for every document.
FREQUENT = 1 / 16


def bpe_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from a rank file, which holds a line "base64 token, rank" for each token."""
    tokens = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(t): int(r) for t, r in tokens}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={END_OF_TEXT: max(known.values()) + 1})


def _token_rows(ranks, end: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, close = bpe_encoding(ranks.value), np.array([end], "<u4").tobytes()
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
                ids = [bpe.encode_to_numpy(t or "", allowed_special="all").astype("<u4").tobytes() + close for t in part.column("text").to_pylist()]
                routes = [_routes(np.frombuffer(x, "<u4")) for x in ids]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary()),
                                       "route": pa.array([r[0] for r in routes], pa.int64()),
                                       "next_route": pa.array([r[1] for r in routes], pa.int64())})
    return tokenize


def _routes(ids: np.ndarray) -> tuple[int, int]:
    """Two min-hashes of the less frequent tokens, which have the higher ids."""
    rare = ids[ids >= 2000]
    mixed = (rare if len(rare) else ids).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int((mixed >> np.uint64(33)).min()), int(((mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(33)).min())


class NeighbourIndex:
    """Inverted index of a group of token lists, with BM25 weights.

    Tokens that only one document holds relate nothing and are left out. Those that
    many hold have a row over all documents in place of a list."""

    def __init__(self, docs: list[np.ndarray]):
        self.size, lengths = len(docs), np.array([len(d) for d in docs])
        # Counted text by text, so that long ones take no more memory than their distinct tokens.
        tokens, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        doc = np.repeat(np.arange(self.size), [len(t) for t in tokens])
        token, times = np.concatenate(tokens).astype(np.int64), np.concatenate(counts)
        held = np.bincount(token)
        frequent = held > max(FREQUENT * self.size, 1)
        order = np.argsort(token, kind="stable")
        order = order[held[token[order]] > 1]
        token, doc, times = token[order], doc[order], times[order]
        idf = np.log1p((self.size - held + 0.5) / (held + 0.5))
        longer = K1 * (1 - B + B * lengths / max(lengths.mean(), 1))
        weight = idf[token] * times * (K1 + 1) / (times + longer[doc])
        self.row = np.where(frequent, np.cumsum(frequent) - 1, -1)
        self.rows = np.zeros((np.count_nonzero(frequent), self.size), np.float32)
        dense = frequent[token]
        self.rows[self.row[token[dense]], doc[dense]] = weight[dense]
        self.doc, self.weight = doc[~dense], weight[~dense]
        self.count = np.where(frequent | (held < 2), 0, held)
        self.first = np.cumsum(self.count) - self.count

    def scores(self, query: np.ndarray) -> np.ndarray:
        """The BM25 score of each document for the distinct tokens of a query."""
        tokens = np.unique(query)
        tokens = tokens[tokens < len(self.count)]
        count, rows = self.count[tokens], self.row[tokens]
        at = np.arange(count.sum()) + np.repeat(self.first[tokens] - np.cumsum(count) + count, count)
        return np.bincount(self.doc[at], self.weight[at], self.size) + self.rows[rows[rows >= 0]].sum(0)

    def ranked(self, query: np.ndarray) -> np.ndarray:
        """Documents that share a token with the query, best first."""
        score = self.scores(query)
        order = np.argsort(-score, kind="stable")
        return order[score[order] > 0]


class Packer:
    """Fills one sequence after another; `pieces` holds what was placed."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.used = length, first_id, 0
        self.seed: np.ndarray | None = None
        self.pieces: list[tuple] = []

    def place(self, doc_id: int | None, ids: np.ndarray, start: int = 0) -> None:
        """Put a document's tokens from `start` on into this and the next sequences."""
        total = len(ids)
        while start < total:
            if not self.used:
                self.seed = ids[start:]
            part = ids[start : start + self.length - self.used]
            self.pieces.append((doc_id, start, len(part), part.tobytes(), total, self.sequence, self.used))
            start += len(part)
            self.used += len(part)
            if self.used == self.length:
                self.sequence, self.used = self.sequence + 1, 0

    def place_group(self, doc_ids: list, docs: list[np.ndarray]) -> None:
        """Place all documents of a group, each sequence's neighbours first.

        Whole texts are compared, wherever in them the shared tokens stand."""
        index = NeighbourIndex(docs)
        unused, following = np.ones(len(docs), bool), 0
        score, sequence = np.zeros(len(docs)), None
        for _ in docs:
            if self.used and sequence != self.sequence:
                score, sequence = index.scores(self.seed) * unused, self.sequence
            best = int(score.argmax())
            if not self.used or score[best] <= 0:
                while not unused[following]:
                    following += 1
                best = following
            unused[best], score[best] = False, 0
            self.place(doc_ids[best], docs[best])


def _pack(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            for group in (batch.slice(i, GROUP) for i in range(0, batch.num_rows, GROUP)):
                packer.place_group(group.column("doc_id").to_pylist(), [np.frombuffer(x.as_buffer(), "<u4") for x in group.column("ids")])
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*packer.pieces), kinds)], names)
                packer.pieces = []
    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, end: int = 0) -> DataFrame:
    """Sequences of at most `length` tokens from documents (doc_id, text).

    A document is its token ids and then `end`; a null text counts as empty.
    Returns a row for each piece of a document: doc_id, start (its tokens before
    the piece), length, ids (little-endian, 32 bits each), doc_tokens,
    sequence_id and offset (the place in the sequence). All sequences are full,
    except the last of each task. Repeated rows are packed as often as they
    occur. `tokenizer_file`, a rank file of a byte-level BPE, is read on the driver
    and sent to the workers.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select("doc_id", "text").mapInArrow(
        _token_rows(ranks, end), "doc_id long, ids binary, route long, next_route long")
    near = rows.hint("rebalance", "route").sortWithinPartitions("route", "next_route", "doc_id")
    return near.mapInArrow(_pack(length), "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
