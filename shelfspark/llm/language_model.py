"""Score texts with a bigram model whose counts sit in a log-frequency Bloom filter.

Counting runs over blocks of documents. Each block sends its distinct words and
bigrams, with their counts, to shards by hash, so a frequent word costs one
entry a block. A shard adds up exact word counts, which go back to the blocks
that asked, and writes its bigrams into its segment of the filter: a bigram with
count c is stored as levels 1 to 1 + log2(c). Probing the levels of a bigram until
one is missing gives its quantised count. Where the filter is sure to be small, it is
broadcast and the scoring pass probes it. Otherwise each shard probes its own segment
for the blocks and the levels go back with the word counts, so the texts are read
twice however large the filter is. Both ways give the same scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.common import as_bytes, by_shard, hash_words, stored, word_count

BLOCK_BYTES = 4_000_000
SHARD_BYTES = 8_000_000
# Bits and probes an entry: an absent bigram is taken for present once in 250.
BITS, PROBES = 12, 8
MAX_LEVEL = 32
END = np.uint64(0x9FB21C651E98DF25)
FACTORS = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * FACTORS[0]
    return x ^ (x >> np.uint64(29))


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed tokens of all texts, each closed by END, and the number in each."""
    words = [t.as_py().lower().split() for t in texts]
    counts = np.array([len(w) + 1 for w in words], np.int64)
    flat = np.full(counts.sum(), END, np.uint64)
    inside = np.ones(len(flat), bool)
    inside[np.cumsum(counts) - 1] = False
    flat[inside] = hash_words([w for doc in words for w in doc])
    return flat, counts


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    """A hash for each token with the one before it; END comes before a text."""
    return _mix(np.concatenate([[END], tokens[:-1]]) * FACTORS[1] + tokens * FACTORS[2])


def _within(bigrams: np.ndarray) -> np.ndarray:
    """The 32 bits that tell a bigram from the some million others in its shard: two
    are mixed up far less often than the filter errs."""
    return bigrams >> np.uint64(32)


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes as compressed steps from one to the next, first bytes first."""
    steps = np.diff(hashes, prepend=hashes.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, hashes.itemsize).T.tobytes())


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    steps = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(kind).ravel(), dtype=kind)


def _positions(bigrams: np.ndarray, level: int, bits: int | np.ndarray) -> Iterator[np.ndarray]:
    """The filter bits that stand for a bigram having reached a level."""
    first = _mix(bigrams + np.uint64(level * int(FACTORS[1]) % 2**64))
    second = _mix(first + FACTORS[2]) | np.uint64(1)
    for k in range(PROBES):
        yield (first + np.uint64(k) * second) % np.asarray(bits, np.uint64)


def _count_block(shards: int, small: bool):
    """Distinct words and bigrams of one block, by shard, with their counts in
    training texts. With a small filter, bigrams outside those texts stay here."""
    def count(key: tuple, block: pa.Table) -> pa.Table:
        tokens, counts = _tokens(block["text"])
        training = np.repeat(block["training"].to_numpy(zero_copy_only=False), counts)
        words, place = np.unique(tokens, return_inverse=True)
        times = np.bincount(place, training, len(words)).astype(np.uint32)
        sent = training | (not small)
        bigrams, place = np.unique(_bigrams(tokens)[sent], return_inverse=True)
        repeats = np.bincount(place, training[sent], len(bigrams)).astype(np.uint32)
        of_word, of_bigram, none = by_shard(words, shards), by_shard(bigrams, shards), np.zeros(0, np.int64)
        bigrams = _within(bigrams).astype(np.uint32)
        parts = [(key[0].as_py(), s, _packed(words[m := of_word.get(s, none)]), zstandard.compress(times[m].tobytes()),
                  _packed(bigrams[n := of_bigram.get(s, none)]), zstandard.compress(repeats[n].tobytes())) for s in of_word.keys() | of_bigram.keys()]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*parts), [pa.int64(), pa.int64()] + 4 * [pa.binary()])],
                                    ["block", "shard", "words", "times", "bigrams", "repeats"])
    return count


def _summed(keys: list[np.ndarray], values: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys of all lists, the place of each key among them, and their sums."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    weights = np.frombuffer(b"".join(map(zstandard.decompress, values)), np.uint32)
    return distinct.astype(np.uint64), place, np.bincount(place, weights, len(distinct)).astype(np.int64)


def _count_shard(small: bool):
    """Answers to the blocks (count of each word and, unless the filter is small,
    level of each bigram asked for), and with block -1 the shard's number of tokens
    and of distinct words and its segment of a small filter."""
    def count(key: tuple, parts: pa.Table) -> pa.Table:
        asked = [_unpacked(w, np.uint64) for w in parts["words"].to_pylist()]
        pairs = [_unpacked(b, np.uint32) for b in parts["bigrams"].to_pylist()]
        words, place, counts = _summed(asked, parts["times"].to_pylist())
        answers = _split(counts[place], asked)
        bigrams, place, repeats = _summed(pairs, parts["repeats"].to_pylist())
        levels = np.where(repeats > 0, np.minimum(1 + np.log2(np.maximum(repeats, 1)).astype(np.int64), MAX_LEVEL), 0)
        bits = (int(levels.sum()) * BITS + 1024) // 8 * 8
        segment = np.zeros(bits, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            for at in _positions(bigrams[levels >= level], level, bits):
                segment[at] = True
        segment = np.packbits(segment)
        probed = [None] * len(asked)
        if not small:
            found = _levels(bigrams, np.zeros(len(bigrams), np.int64), np.array([bits]), np.zeros(1, np.int64), segment)
            probed = _split(found.astype(np.uint8)[place], pairs)
        return pa.table({
            "block": pa.array([*parts["block"].to_pylist(), -1], pa.int64()), "shard": pa.array([key[0].as_py()] * (len(asked) + 1), pa.int64()),
            "data": pa.array([*answers, segment.tobytes() if small else None], pa.binary()), "levels": pa.array([*probed, None], pa.binary()),
            "tokens": pa.array([*(None for _ in asked), int(counts.sum())], pa.int64()),
            "distinct": pa.array([*(None for _ in asked), int((counts > 0).sum())], pa.int64())})
    return count


def _split(values: np.ndarray, asked: list[np.ndarray]) -> list[bytes]:
    """The values cut into one compressed piece for each list of hashes."""
    return [zstandard.compress(v.tobytes()) for v in np.split(values, np.cumsum([len(a) for a in asked])[:-1])]


def _levels(bigrams: np.ndarray, shard: np.ndarray, bits: np.ndarray, start: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The highest level up to which each bigram is in the filter, 0 for none."""
    reached, open_ = np.zeros(len(bigrams), np.int64), np.arange(len(bigrams))
    for level in range(1, MAX_LEVEL + 1):
        size, offset = bits[shard[open_]], start[shard[open_]]
        found = np.arange(len(open_))
        for k, at in enumerate(_positions(bigrams[open_], level, size)):
            at = at[found].astype(np.int64)
            found = found[(data[offset[found] + (at >> 3)] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1]
        open_ = open_[found]
        reached[open_] = level
        if not len(open_):
            break
    return reached


def score_texts(docs: DataFrame, context_share: float = 0.3, max_broadcast: int = 64_000_000) -> DataFrame:
    """Score documents (doc_id, text, training) with a model of those in training.

    Text is lower-cased in A-Z and cut at ASCII white space; an end token closes
    each text, so a null or empty text has one token. Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability under additively smoothed word counts, exact) and score (bigram
    probability from the filter, mixed with the former; `context_share` is the
    bigram's weight). The filter is broadcast if the number of tokens shows that it
    takes at most `max_broadcast` bytes; a larger one stays in its segments. Every
    row of `docs` gives one row, also if ids repeat or are null.
    """
    rows = docs.select("doc_id", as_bytes(F.col("text")).alias("text"), F.coalesce("training", F.lit(False)).alias("training"))
    size, tokens = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64), F.sum(word_count(F.col("text")) + 1)).first()
    blocks, shards = (size or 0) // BLOCK_BYTES + 1, (size or 0) // SHARD_BYTES + 1
    # A bigram seen c times takes at most c entries. Each segment is up to 128 bytes longer.
    small = (tokens or 0) * BITS // 8 + 128 * shards <= max_broadcast
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(blocks)))
    parts = rows.groupBy("block").applyInArrow(
        _count_block(shards, small), "block long, shard long, words binary, times binary, bigrams binary, repeats binary")
    counted = stored(parts.groupBy("shard").applyInArrow(
        _count_shard(small), "block long, shard long, data binary, levels binary, tokens long, distinct long"))
    total, distinct = (n or 0 for n in counted.agg(F.sum("tokens"), F.sum("distinct")).first())
    segments = counted.where("block = -1").select("shard", "data")
    shared = docs.sparkSession.sparkContext.broadcast(_joined(segments, shards)) if small else None
    answers = counted.where("block >= 0").select("block", "shard", "data", "levels")
    scored = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block(shared, shards, total, distinct, context_share),
        "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def _joined(segments: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The length and start of each shard's segment, and all segments in one array."""
    length, start, data = np.zeros(shards, np.int64), np.zeros(shards, np.int64), bytearray()
    for shard, segment in segments.toLocalIterator():
        length[shard], start[shard] = len(segment), len(data)
        data += segment
    return length, start, np.frombuffer(data, np.uint8)


def _shared_levels(bigrams: np.ndarray, shards: int, length: np.ndarray, start: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _levels(_within(bigrams), (bigrams % np.uint64(shards)).astype(np.int64), length * 8, start, data)


def _answered_levels(bigrams: np.ndarray, shards: int, answers: pa.Table) -> np.ndarray:
    distinct, place = np.unique(bigrams, return_inverse=True)
    found, of_bigram, none = np.zeros(len(distinct), np.int64), by_shard(distinct, shards), np.zeros(0, np.int64)
    for shard, levels in zip(answers["shard"].to_pylist(), answers["levels"].to_pylist()):
        found[of_bigram.get(shard, none)] = np.frombuffer(zstandard.decompress(levels), np.uint8)
    return found[place]


def _score_block(shared, shards: int, total: int, distinct: int, context_share: float):
    """Score one block with the shared filter, or without one by the levels in the answers."""
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, counts = _tokens(block["text"])
        words, place = np.unique(tokens, return_inverse=True)
        times, of_word, none = np.zeros(len(words), np.int64), by_shard(words, shards), np.zeros(0, np.int64)
        for shard, data in zip(answers["shard"].to_pylist(), answers["data"].to_pylist()):
            times[of_word.get(shard, none)] = np.frombuffer(zstandard.decompress(data), np.int64)
        times = times[place]
        level = _shared_levels(_bigrams(tokens), shards, *shared.value) if shared else _answered_levels(_bigrams(tokens), shards, answers)
        base = (times + 0.1) / (total + 0.1 * (distinct + 1))
        starts = np.cumsum(counts) - counts
        before = np.concatenate([[0], times[:-1]])
        before[starts] = times[np.cumsum(counts) - 1]  # the end token also stands before a text

        given = np.where(level > 0, np.minimum(2.0 ** (level - 1) / np.maximum(before, 1), 1.0), 0.0)
        chance = np.log10((1 - context_share) * base + context_share * given)
        return pa.table({
            "doc_id": block["doc_id"], "n_tokens": counts, "n_known": np.add.reduceat((times > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(base), starts), "score": np.add.reduceat(chance, starts)})
    return score
