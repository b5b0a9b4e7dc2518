"""Scores texts with an n-gram model counted over a whole corpus.

The model is a trie of words and the words that follow them. It is spread over shards,
none of which needs another: a shard holds a share of the followers of every word. The texts are
dealt into blocks of bounded size. Each block sends every shard its distinct n-grams
once, as Elias-Fano coded monotone sequences with their counts, and gets back one
quantised count for each, in the same order. So what moves grows with the distinct
n-grams of the blocks, and no table of the whole vocabulary is ever in one place.

Tokens are words and one end per text. A follower's probability mixes its count after the
word before with its probability by itself, as a Dirichlet prior.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.monotone import decode_monotone, encode_monotone
from riskspark.llm.textblocks import find_words, mix, range_hashes, text_blocks

#: Bytes of text in a block.
BLOCK_BYTES = 16 << 20
#: Weight of a token's own probability against its counts after a word.
PRIOR = 50.0
#: Bits that name a context, and a follower within it. Rarely, two share a name.
CONTEXT_BITS, FOLLOWER_BITS = 29, 24
#: Counts are kept exactly up to this, then by steps of about a twentieth.
EXACT_COUNTS = 64

_END = np.uint64(0x5851F42D4C957F2D)
_START = np.uint64(0x14057B7EF767814F)
_FOLLOWER = np.uint64((1 << FOLLOWER_BITS) - 1)
_PAIR = np.uint64((1 << (CONTEXT_BITS + FOLLOWER_BITS)) - 1)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Codes of counts: exact when small, else on a logarithmic scale. Up to about four million
    they fit a single byte."""
    large = EXACT_COUNTS + np.rint(12 * np.log2(np.maximum(counts, 1) / EXACT_COUNTS))
    return np.where(counts <= EXACT_COUNTS, counts, large).astype(np.uint16)


def restore(codes: np.ndarray) -> np.ndarray:
    """The counts that :func:`quantise` stands for."""
    codes = codes.astype(np.float64)
    return np.where(codes <= EXACT_COUNTS, codes, EXACT_COUNTS * 2 ** ((codes - EXACT_COUNTS) / 12))


@dataclass
class _Grams:
    """Tokens of a block: each token's text, hash and n-gram after the token before it."""

    doc: np.ndarray
    words: np.ndarray
    pairs: np.ndarray


def _read(texts: pa.ChunkedArray) -> _Grams:
    docs, words, pairs, row = [], [], [], 0
    for chunk in texts.chunks:
        for block in text_blocks(chunk):
            block = block.lowered()
            found = find_words(block)
            token = np.full(len(found.starts) + block.size, _END)
            token[np.arange(len(found.starts)) + found.doc] = range_hashes(block.data, found.starts, found.ends)
            before = np.append(_START, token[:-1])
            before[before == _END] = _START
            words.append(token)
            pairs.append(mix(before) & _PAIR & ~_FOLLOWER | mix(before + token) & _FOLLOWER)
            docs.append(np.repeat(np.arange(row, row + block.size), found.counts + 1))
            row += block.size
    if not words:
        return _Grams(*(np.zeros(0, dtype=t) for t in (np.int64, np.uint64, np.uint64)))
    return _Grams(np.concatenate(docs), np.concatenate(words), np.concatenate(pairs))


def _width(level: int, shards: int) -> int:
    """How many followers a shard can name under one context."""
    return -(-(1 << FOLLOWER_BITS) // shards) if level else 1 << FOLLOWER_BITS


def _deal(level: int, keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal sorted keys to shards: their order, where each shard begins, and their names there.

    Pairs are dealt by the follower alone, so that names keep the whole context. Names
    ascend within a shard.
    """
    n = np.uint64(shards)
    if level:
        follower = keys & _FOLLOWER
        shard = follower % n
        names = (keys >> np.uint64(FOLLOWER_BITS)) * np.uint64(_width(level, shards)) + follower // n
    else:
        shard, names = keys % n, keys // n
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64)), names


_REQUEST = "level int, shard int, block long, grams binary, counts binary"
_REPLY = "level int, shard int, block long, counts binary"


def _requests(shards: int) -> Callable:
    def run(key: tuple, table: pa.Table) -> pa.Table:
        grams = _read(table.column("text"))
        trains = table.column("trains").to_numpy().astype(bool)[grams.doc]
        rows = []
        for level, values in enumerate((grams.words, grams.pairs)):
            keys, inverse = np.unique(values, return_inverse=True)
            counts = np.bincount(inverse, weights=trains, minlength=len(keys)).astype(np.uint64)
            order, cuts, names = _deal(level, keys, shards)
            for shard in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[shard] : cuts[shard + 1]]
                rows.append((level, shard, key[0].as_py(), encode_monotone(names[own]), _pack(counts[own])))
        return pa.Table.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _TYPES, strict=True)],
            ["level", "shard", "block", "grams", "counts"],
        )

    return run


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers in as many bytes each as the largest one needs."""
    width = next(w for w in (1, 2, 4, 8) if int(values.max()) >> 8 * w == 0)
    return values.astype(f"<u{width}").tobytes()


def _unpack(code: bytes, n: int) -> np.ndarray:
    return np.frombuffer(code, f"<u{len(code) // n}")


_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]


class TrieShard:
    """Contexts with monotone pointers to their followers, kept in memory-mapped files."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, width: int):
        """A key is its context times ``width`` plus its follower."""
        self.width = np.uint64(width)
        contexts, begins = np.unique(keys // self.width, return_index=True)
        self.contexts = _mapped(contexts)
        self.pointers = _mapped(np.append(begins, len(keys)))
        context = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(self.pointers))
        self.followers = _mapped(context * self.width + keys % self.width)
        self.counts = _mapped(counts)

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's context, then its successor among the followers of that context."""
        if not len(self.contexts):
            return np.zeros(len(keys), dtype=np.int64)
        context = keys // self.width
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        wanted = at.astype(np.uint64) * self.width + keys % self.width
        place = np.minimum(np.searchsorted(self.followers, wanted), len(self.followers) - 1)
        known = (self.contexts[at] == context) & (self.followers[place] == wanted)
        return np.where(known, self.counts[place], 0)


def _mapped(values: np.ndarray) -> np.ndarray:
    """The values in an unnamed temporary file that vanishes with its last user."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


def _answers(shards: int) -> Callable:
    """Add up the counts of all blocks and tell each block the sums for its n-grams."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        level = key[0].as_py()
        asked = [decode_monotone(code.as_py()) for code in table.column("grams")]
        counts = [_unpack(part.as_py(), len(own)) for part, own in zip(table.column("counts"), asked, strict=True)]
        keys, inverse = np.unique(np.concatenate(asked), return_inverse=True)
        total = np.bincount(inverse, weights=np.concatenate(counts), minlength=len(keys)).astype(np.int64)
        trained = total > 0
        trie = TrieShard(keys[trained], total[trained], _width(level, shards))
        found = [trie.count(grams) for grams in asked]
        replies = [_pack(quantise(n) if level else n) for n in found]
        columns = [table.column(c) for c in ("level", "shard", "block")]
        return pa.Table.from_arrays([*columns, pa.array(replies, pa.binary())], ["level", "shard", "block", "counts"])

    return run


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of each batch of texts with their numbers."""
    for batch in batches:
        keys, counts = np.unique(_read(pa.chunked_array([batch.column("text")])).words, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["token", "n"])


def _scores(shards: int, tokens: int, types: int, prior: float) -> Callable:
    def run(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        grams = _read(table.column("text"))
        answers = {
            (level, shard): counts
            for level, shard, counts in zip(*(replies.column(c).to_pylist() for c in ("level", "shard", "counts")), strict=True)
        }
        found = []
        for level, values in enumerate((grams.words, grams.pairs)):
            keys, inverse = np.unique(values, return_inverse=True)
            order, cuts, _ = _deal(level, keys, shards)
            counts = np.zeros(len(keys))
            for shard in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[shard] : cuts[shard + 1]]
                reply = _unpack(answers[level, shard], len(own))
                counts[own] = restore(reply) if level else reply
            found.append(counts[inverse])
        alone, after = found
        chance = (alone + 1) / (tokens + types + 1)
        # Every word is followed by one token, so its own count is its number of followers.
        opens = np.ones(len(alone), dtype=bool)
        opens[1:] = grams.doc[1:] != grams.doc[:-1]
        before = np.where(opens, alone[grams.words == _END][:1].sum(), np.append(0, alone[:-1]))
        mixed = (np.minimum(after, before) + prior * chance) / (before + prior)
        n = table.num_rows

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(grams.doc, weights=values, minlength=n)

        return pa.Table.from_arrays(
            [
                table.column("doc_id"),
                pa.array(np.bincount(grams.doc, minlength=n)),
                pa.array(total(alone > 0).astype(np.int64)),
                pa.array(np.full(n, tokens)),
                pa.array(total(np.log10(chance))),
                pa.array(total(np.log10(mixed))),
            ],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return run


def score_texts(docs: DataFrame, trains: Column, prior: float = PRIOR) -> DataFrame:
    """Log10 probabilities of every text, with counts from the rows for which ``trains`` holds.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (single tokens with add-one smoothing) and ``score``. A null or empty
    text has one token, its end.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    texts = docs.select("doc_id", F.coalesce(trains, F.lit(False)).alias("trains"), "text", block)
    texts = texts.withColumn("text", F.coalesce("text", F.lit(""))).groupBy("block")
    requests = texts.applyInArrow(_requests(blocks), _REQUEST)
    replies = requests.groupBy("level", "shard").applyInArrow(_answers(blocks), _REPLY)
    vocabulary = docs.where(trains).select("text").mapInArrow(_vocabulary, "token long, n long")
    sums = vocabulary.groupBy("token").agg(F.sum("n").alias("n")).agg(F.sum("n"), F.count("*")).first()
    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    score = _scores(blocks, sums[0] or 0, sums[1], prior)
    return texts.cogroup(replies.groupBy("block")).applyInArrow(score, schema)
