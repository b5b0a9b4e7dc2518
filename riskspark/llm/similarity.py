"""Exact n-gram Jaccard self-join of documents, as connected groups of similar texts.

A text is the set of its distinct word n-grams (shingles). Two texts link when their
sets have a Jaccard similarity of at least ``threshold``. The steps:

1. Shingles found in many documents form the frequent class. All sets are ordered with
   rare shingles first, by hash, and frequent ones last.
2. The index keys are combinations of two neighbouring shingles in that order. Of two
   similar sets, each shingle that only one has separates at most one pair of common
   neighbours, so a prefix extended to ``2 * (1 - threshold) * n + 2`` shingles holds a
   pair that both sets have. Unlike single shingles, pairs hardly ever meet by chance.
   Where that prefix reaches the frequent class, two sets may share nothing but a common
   passage, so there the keys differ by class: single rare shingles find sets that share
   any rare one, and combinations of frequent ones only index sets that are mostly frequent.
3. Sets that meet only under frequent combinations are similar by their frequent shingles
   or not at all. That bounds the sizes of both, and leaves out most documents that hold a
   common passage before any of them are paired.
4. Under a share of the keys every document is compared with a few leaders only, so large
   groups of near copies cost a few comparisons per member. This repeats between the groups
   found so far, with other leaders each time: two large groups can have very many links
   though their first leaders have none. At last all pairs under any key that are still in
   different groups are compared, so that no link between groups is missed.
5. Comparisons intersect the whole sets. Parity bitmaps of the sets, whose distance never
   exceeds the number of shingles in which two sets differ, rule out most other pairs
   before any set is fetched: short bitmaps while keys are joined, then ones that grow with
   the sets.

Documents with equal sets form a group at once, are indexed once per task and then stand
under the name of the first of them. Of the keys that the same documents have, one is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskspark.llm.monotone import decode_monotone, encode_monotone
from riskspark.llm.shared import components, cut, is_member, membership
from riskspark.llm.textblocks import TextBlock, find_words, mix, range_hashes, run_hashes, text_blocks

SHINGLE_WORDS = 5
THRESHOLD = 0.75
#: At most this many shingles can be frequent: those in over a 2**-22 of all places.
FREQUENT_SHARE = 1 << 22
#: A shingle in fewer documents is never frequent.
FREQUENT_LEAST = 64

#: Partitions of fewer shingles are read together.
PARTITION_SHINGLES = 1 << 20
#: A task packs so many index keys at once.
_PACK_KEYS = 1 << 19

#: Leaders are compared under one key in so many.
LEADER_KEYS = 16
#: So many leaders are compared with each document at once, those that share the most keys.
LEADERS = 4
#: Leaders are drawn anew until they bring fewer links.
FEW_LINKS = 100

_HASH_BITS = 52
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_BLOCK_DOCS = 1 << (64 - _HASH_BITS)
#: Sets are compared by so many bits of each hash.
_SENT_BITS = 40
_BITMAPS = 4
_BITS = [f"b{i}" for i in range(_BITMAPS)]


def _sets(block: TextBlock, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For parts of a block: first text, sorted shingle hashes, and each text's bounds."""
    block = block.lowered()
    words = find_words(block)
    hashes = range_hashes(block.data, words.starts, words.ends)
    for low in range(0, block.size, _BLOCK_DOCS):
        high = min(low + _BLOCK_DOCS, block.size)
        begin, end = words.bounds[low], words.bounds[high]
        own, doc = hashes[begin:end], (words.doc[begin:end] - low).astype(np.uint64)
        runs = run_hashes(own, size)
        whole = doc[: len(runs)] == doc[size - 1 :]
        keys = doc[: len(runs)][whole] << np.uint64(_HASH_BITS) | runs[whole] & _HASH_MASK
        counts = np.diff(words.bounds[low : high + 1])
        short = np.flatnonzero((counts > 0) & (counts < size))
        if len(short):
            at = words.bounds[low + short] - begin
            single = [run_hashes(own[a : a + c], int(c))[0] for a, c in zip(at, counts[short], strict=True)]
            single = np.array(single, dtype=np.uint64) & _HASH_MASK
            keys = np.concatenate([keys, short.astype(np.uint64) << np.uint64(_HASH_BITS) | single])
        keys.sort()
        first = np.ones(len(keys), dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        keys = keys[first]
        bounds = np.searchsorted(keys, np.arange(high - low, dtype=np.uint64) << np.uint64(_HASH_BITS))
        yield block.first + low, keys & _HASH_MASK, np.append(bounds, len(keys))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def _parities(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A parity bitmap of every set, of 256 bits or the next power of two to its size."""
    sizes = np.diff(bounds)
    bits = 1 << np.ceil(np.log2(np.maximum(sizes, 256))).astype(np.int64)
    begins = np.append(0, np.cumsum(bits))
    cell = np.repeat(begins[:-1], sizes) + (values & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    parity = (np.bincount(cell, minlength=begins[-1]) & 1).astype(np.uint8)
    offsets, data = (begins // 8).astype(np.int32), np.packbits(parity, bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _near(threshold: float) -> Callable:
    """Whether two parity bitmaps allow the threshold for sets of ``total`` shingles together."""

    def run(left: pa.Array, right: pa.Array, total: pa.Array) -> pa.Array:
        most = (1 - threshold) / (1 + threshold) * total.to_numpy() + 1e-9
        differ = np.zeros(len(left), dtype=np.int64)
        for i, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist(), strict=True)):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            size = min(len(a), len(b))
            folded = np.bitwise_xor.reduce(a.reshape(-1, size)) ^ np.bitwise_xor.reduce(b.reshape(-1, size))
            differ[i] = np.bitwise_count(folded).sum()
        return pa.array(differ <= most)

    return run


_PROFILE = (
    "doc_id long, n long, s0 long, s1 long, b0 long, b1 long, b2 long, b3 long, parity binary, shingle long, docs long"
)


def _profile(size: int) -> Callable:
    """Set size, a 128-bit digest and parity bitmaps of every text, and shingles that
    at least eight texts of the task have, with their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated: list[np.ndarray] = []
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                for first, keys, bounds in _sets(block, size):
                    mixed = mix(keys)
                    docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
                    cell = (mixed >> np.uint64(56)).astype(np.int64)
                    parity = np.bincount(docs * 256 + cell, minlength=(len(bounds) - 1) * 256) & 1
                    packed = np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(-1, _BITMAPS)
                    columns = [
                        ids.slice(first, len(bounds) - 1),
                        pa.array(np.diff(bounds)),
                        pa.array(_sums(mixed, bounds).view(np.int64)),
                        pa.array(_sums(mix(mixed), bounds).view(np.int64)),
                        *(pa.array(packed[:, i]) for i in range(_BITMAPS)),
                        _parities(mixed, bounds),
                        *(pa.nulls(len(bounds) - 1, pa.int64()) for _ in range(2)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, _NAMES)
                    repeated.append(keys)
        if repeated:
            keys = np.concatenate(repeated)
            del repeated
            keys.sort()
            heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.diff(np.append(heads, len(keys)))
            often = counts >= 8
            found = pa.array(keys[heads[often]].astype(np.int64)), pa.array(counts[often])
            empty = [pa.nulls(int(often.sum()), pa.int64()) for _ in range(8)]
            empty.append(pa.nulls(int(often.sum()), pa.binary()))
            yield pa.RecordBatch.from_arrays([*empty, *found], _NAMES)

    return run


_NAMES = [part.split()[0] for part in _PROFILE.split(", ")]


class _Ranks:
    """The rank of each shingle: 0 for rare ones, the most frequent last."""

    def __init__(self, frequent: np.ndarray):
        order = np.argsort(frequent)
        self.known = np.append(frequent[order], np.uint64(1 << 63))
        self.rank = np.append(order + 1, 0).astype(np.int32)

    def of(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, keys)
        return np.where(self.known[at] == keys, self.rank[at], 0)


def _common(size: int, threshold: float, ranks: _Ranks) -> Callable:
    """The size and the number of frequent shingles of every text that could be similar by those alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                for first, keys, bounds in _sets(block, size):
                    frequent = _sums((ranks.of(keys) > 0).astype(np.uint64), bounds).astype(np.int64)
                    sizes = np.diff(bounds)
                    mostly = np.flatnonzero((frequent > 0) & (frequent >= threshold * sizes - 1e-9))
                    columns = [ids[first + mostly], sizes[mostly], frequent[mostly]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["common_id", "size", "frequent"])

    return run


def _index(size: int, threshold: float, ranks: _Ranks, bits: int, every: int = 1) -> Callable:
    """Index keys of every text, each of ``bits`` bits; take one key in so many as ``every`` says.

    Keys of two frequent shingles are odd, all others even.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for block in text_blocks(batch.column("text")):
                for first, keys, bounds in _sets(block, size):
                    sums = zip(_sums(mix(keys), bounds).tolist(), np.diff(bounds).tolist(), strict=True)
                    new = np.zeros(len(bounds) - 1, dtype=bool)
                    for i, digest in enumerate(sums):
                        if digest[1] and digest not in seen:
                            seen.add(digest)
                            new[i] = True
                    found, of = _keys(keys, bounds, new)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(ids[first + of])], ["key", "doc_id"]
                    )

    def _keys(keys: np.ndarray, bounds: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(bounds)
        docs = np.repeat(np.arange(len(sizes)), sizes)
        rank = ranks.of(keys)
        if rank.any():
            order = np.argsort(docs * len(ranks.rank) + rank, kind="stable")
            keys, rank = keys[order], rank[order]
        place = np.arange(len(keys)) - bounds[docs]
        reach = 2 * (1 - threshold) * sizes + 2
        second = np.flatnonzero((place >= 1) & (place < reach[docs]) & new[docs])
        frequent = _sums((rank > 0).astype(np.uint64), bounds).astype(np.int64)
        both = rank[second - 1] > 0  # rare shingles come first
        kept = ~both | (frequent >= threshold * sizes - 1e-9)[docs[second]]
        second, both = second[kept], both[kept]
        pairs = mix(keys[second - 1] * np.uint64(3) + mix(keys[second]))
        # prefixes that hold two frequent shingles get single rare ones as well
        mixed = (frequent > 1) & (sizes - frequent + 1 < reach)
        single = np.flatnonzero((rank == 0) & (place < (1 - threshold) * sizes[docs] + 1) & (mixed & new)[docs])
        found = np.concatenate([pairs, mix(~keys[single])]) >> np.uint64(64 - bits)
        found = found >> np.uint64(1) << np.uint64(1) | np.append(both, np.zeros(len(single), dtype=bool))
        taken = (found >> np.uint64(1)) % np.uint64(every) == 0
        return found[taken], docs[np.append(second, single)][taken]

    return run


_PACKED = "slice long, kind long, keys binary, least long, docs binary"
#: Keys that one document of a task has; the first documents of other keys; further documents.
_SINGLE, _FIRST, _FURTHER = range(3)


def _pack(index: Callable, low_bits: int) -> Callable:
    """The index keys in compact blocks: one for each slice of keys and kind of row.

    Keys of a slice agree in all but their ``low_bits``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in index(batches):
            held.append((batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()))
            rows += batch.num_rows
            if rows >= _PACK_KEYS:
                yield _blocks(held)
                held, rows = [], 0
        if rows:
            yield _blocks(held)

    def _blocks(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, docs = (np.concatenate(part) for part in zip(*held, strict=True))
        order = np.argsort(keys, kind="stable")
        keys, docs = keys[order], docs[order]
        again = np.append(False, keys[1:] == keys[:-1])
        kinds = np.where(again, _FURTHER, np.where(np.append(again[1:], False), _FIRST, _SINGLE))
        out = []
        for kind in (_SINGLE, _FIRST, _FURTHER):
            own, ids = keys[kinds == kind], docs[kinds == kind]
            if not len(own):
                continue
            slices = own >> low_bits
            cuts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1]))
            for a, b in zip(cuts, [*cuts[1:], len(own)], strict=True):
                code = encode_monotone((own[a:b] & ((1 << low_bits) - 1)).astype(np.uint64))
                least = ids[a:b].min()
                above = (ids[a:b] - least).astype("<u8")
                width = max(1, (int(above.max()).bit_length() + 7) // 8)
                above = above.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
                out.append((int(slices[a]), kind, code, int(least), above))
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*out, strict=True)], ["slice", "kind", "keys", "least", "docs"]
        )

    return run


def _meet(low_bits: int) -> Callable:
    """The rows of a slice whose key more than one document has.

    Only one row per key and block of a task is held; further ones pass at once.
    """

    def rows(keys: np.ndarray, docs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["key", "doc_id"])

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin, held = key[0].as_py() << low_bits, []
        for batch in batches:
            for row in batch.to_pylist():
                keys = decode_monotone(row["keys"]).astype(np.int64) + begin
                packed = np.frombuffer(row["docs"], np.uint8).reshape(len(keys), -1)
                docs = np.zeros((len(keys), 8), dtype=np.uint8)
                docs[:, : packed.shape[1]] = packed
                docs = docs.view("<i8").ravel() + row["least"]
                if row["kind"] == _FURTHER:
                    yield rows(keys, docs)
                else:
                    held.append((keys, docs, np.full(len(keys), row["kind"] == _FIRST)))
        if held:
            keys, docs, shared = (np.concatenate(part) for part in zip(*held, strict=True))
            order = np.argsort(keys, kind="stable")
            keys, docs, shared = keys[order], docs[order], shared[order]
            same = keys[1:] == keys[:-1]
            shared[1:] |= same
            shared[:-1] |= same
            yield rows(keys[shared], docs[shared])

    return run


def _fetch(size: int, wanted: np.ndarray) -> Callable:
    """The shingle sets of the texts that the filter ``wanted`` may hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(is_member(wanted, batch.column("hash").to_numpy())))
            for block in text_blocks(batch.column("text")):
                for first, keys, bounds in _sets(block, size):
                    keys >>= np.uint64(_HASH_BITS - _SENT_BITS)
                    sets = [encode_monotone(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    ids = batch.column("doc_id").slice(first, len(sets))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def _similar(threshold: float) -> Callable:
    """Whether two coded sets are similar enough."""

    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out, previous = np.zeros(len(left), dtype=bool), (b"", np.zeros(0, np.uint64))
        for i, (a, b) in enumerate(zip(left.to_pylist(), right.to_pylist(), strict=True)):
            if previous[0] != b:
                previous = (b, decode_monotone(b))
            a, b = decode_monotone(a), previous[1]
            if len(a) and len(b):
                at = np.minimum(np.searchsorted(a, b), len(a) - 1)
                shared = np.count_nonzero(a[at] == b)
                out[i] = shared >= threshold * (len(a) + len(b) - shared) - 1e-9
        return pa.array(out)

    return run


class SimilarityJoin:
    """Groups the documents of one DataFrame (``doc_id`` integer, ``text``) by similarity."""

    def __init__(self, spark: SparkSession, size: int = SHINGLE_WORDS, threshold: float = THRESHOLD):
        """The index is complete for thresholds above two thirds."""
        if not 2 / 3 < threshold <= 1:
            raise ValueError("the threshold must lie above 2/3 and not above 1")
        self.spark, self.size, self.threshold = spark, size, threshold

    def groups(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_shingles`` and ``component_id``, the smallest document reachable by links.

        Texts of fewer words than a shingle count as one shingle; null texts and texts
        without words are empty and link with nothing. Rows without an id are left out.
        Rows that share an id are compared one by one but group together.
        """
        docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
        profile = cut(docs.mapInArrow(_profile(self.size), _PROFILE))
        ranks, places = self._frequent(profile)
        # many small partitions would each be a task, with files of its own, in all the rounds below
        self.tasks = max(self.spark.sparkContext.defaultParallelism, places // PARTITION_SHINGLES)
        docs = docs.coalesce(self.tasks)
        sets = profile.where("doc_id is not null").drop("shingle", "docs").coalesce(self.tasks)
        copies = sets.where("n > 0").groupBy("n", "s0", "s1").agg(F.min("doc_id").alias("b"))
        same = sets.join(copies, ["n", "s0", "s1"]).where("doc_id != b").select(F.col("doc_id").alias("a"), "b")
        same = self._stored(same)
        # a copy stands for its text only if no other row has its id
        alone = sets.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows = 1")
        first = self._stored(same.join(alone, F.col("a") == F.col("doc_id"), "left_semi"))
        common = docs.mapInArrow(_common(self.size, self.threshold, ranks), "common_id long, size long, frequent long")
        common = common.groupBy("common_id").agg(F.min("size").alias("size"), F.max("frequent").alias("frequent"))
        self.common = self._stored(common)
        roots = self._link(docs, sets, self._indexer(docs, ranks, places), same, first)
        return sets.join(roots, sets.doc_id == roots.v, "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id")
        )

    def _stored(self, df: DataFrame) -> DataFrame:
        """The stored rows, to be read by few tasks."""
        return cut(df).coalesce(self.tasks)

    def _frequent(self, profile: DataFrame) -> tuple[_Ranks, int]:
        """The frequent class, and the number of shingles of all sets.

        At most ``FREQUENT_SHARE`` shingles are frequent, since all together fill their share
        of places.
        """
        places = profile.agg(F.sum("n")).first()[0] or 1
        least = max(FREQUENT_LEAST, places / FREQUENT_SHARE)
        often = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("docs").alias("docs"))
        often = often.where(F.col("docs") >= least).toPandas().sort_values(["docs", "shingle"])
        return _Ranks(often["shingle"].to_numpy(dtype=np.uint64)), int(places)

    def _indexer(self, docs: DataFrame, ranks: _Ranks, places: int) -> Callable[[int], DataFrame]:
        """Gives ``key`` and ``doc_id`` of one index key in so many, if several documents have it.

        Keys have bits enough to seldom meet by chance.
        """
        bits = min(63, places.bit_length() + 14)

        def shared_keys(every: int) -> DataFrame:
            index = _index(self.size, self.threshold, ranks, bits, every)
            # slices of about a million keys, and enough of them for all tasks
            low_bits = bits - min(bits, max(8, (places // every >> 21).bit_length()))
            packed = docs.mapInArrow(_pack(index, low_bits), _PACKED)
            return packed.groupBy("slice").applyInArrow(_meet(low_bits), "key long, doc_id long")

        return shared_keys

    def _link(self, docs: DataFrame, sets: DataFrame, indexer: Callable, same: DataFrame, first: DataFrame) -> DataFrame:
        """The groups, as ``v`` and ``root``, by links with leaders under some keys and then by all keys.

        ``same`` has all copies ``a`` and the first document ``b`` with the same set, ``first``
        those copies that this document stands for.
        """
        roots = components(self.spark, same)
        shared = self._stored(indexer(LEADER_KEYS))
        turn, found = 0, FEW_LINKS
        while turn < 2 or found >= FEW_LINKS:
            shared = self._stored(self._mixed_keys(shared, roots, first))
            # by frequent shingles alone, the smallest set is the most similar to all others
            least = "size" if turn == 0 else F.xxhash64("doc_id", F.lit(turn))
            lead = F.min(F.struct(least, "part", "doc_id")).over(Window.partitionBy("key"))
            led = shared.withColumn("lead", lead).where("part != lead.part").coalesce(self.tasks)
            led = led.groupBy(F.col("doc_id").alias("a"), F.col("lead.doc_id").alias("b")).agg(F.count("*").alias("keys"))
            led = self._plausible(led.coalesce(self.tasks), sets)
            place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("keys"), "b"))
            new = self._verified(docs, led.withColumn("place", place).where(F.col("place") <= LEADERS).coalesce(self.tasks))
            turn, found = turn + 1, new.count()
            if found:
                roots = self._joined(roots, new)
        shared = self._mixed_keys(indexer(1), roots, first)
        pairs = self._stored(self._across(self._stored(self._distinct_keys(shared)), sets))
        return self._joined(roots, self._verified(docs, self._plausible(pairs, sets)))

    def _joined(self, roots: DataFrame, links: DataFrame) -> DataFrame:
        """The groups after further links."""
        return components(self.spark, roots.select(F.col("v").alias("a"), F.col("root").alias("b")).union(links))

    def _mixed_keys(self, shared: DataFrame, roots: DataFrame, first: DataFrame) -> DataFrame:
        """Keys of documents from more than one group, with the group as ``part``.

        Copies count as the first document with their set. ``members`` is a digest of the
        documents under the key. ``size`` and ``frequent`` are those of sets under keys of
        frequent shingles; there, sets go that even the smallest one is too large for.
        """
        known = roots.join(first, F.col("v") == F.col("a"), "left").select("v", "root", "b")
        shared = shared.select("key", "doc_id").join(known, F.col("doc_id") == F.col("v"), "left")
        part = F.coalesce("root", "doc_id").alias("part")
        odd = F.col("key") % 2 == 1
        shared = shared.join(self.common, F.col("doc_id") == F.col("common_id"), "left").select(
            "key", F.coalesce("b", "doc_id").alias("doc_id"), part,
            *[F.when(odd, F.col(c)).alias(c) for c in ("size", "frequent")])
        whole = Window.partitionBy("key")
        shared = shared.withColumn("smallest", F.min("size").over(whole))
        shared = shared.where(F.col("size").isNull() | self._by_frequent(F.col("frequent"), F.col("size") + F.col("smallest")))
        hashed = F.xxhash64("doc_id")
        members = F.xxhash64(
            F.bit_xor(hashed).over(whole), F.sum(hashed.bitwiseAND(0x7FFFFFFF)).over(whole), F.count("*").over(whole)
        )
        ends = {"low": F.min("part").over(whole), "high": F.max("part").over(whole), "members": members}
        return shared.withColumns(ends).where("low != high").select(
            "key", "doc_id", "part", "members", "size", "frequent").coalesce(self.tasks)

    def _by_frequent(self, shared: Column, total: Column) -> Column:
        """Whether sets of ``total`` shingles together can be similar by at most ``shared`` common ones."""
        return shared * (1 + self.threshold) >= total * self.threshold - 1e-9

    def _distinct_keys(self, mixed: DataFrame) -> DataFrame:
        """The keys without those whose documents all stand under a smaller key."""
        before = F.lag("members").over(Window.partitionBy("doc_id", F.col("key") % 2).orderBy("members", "key"))
        mixed = mixed.withColumn("before", before).where("before is null or before != members")
        return mixed.select("key", "doc_id", "part", "size", "frequent").coalesce(self.tasks)

    def _across(self, shared: DataFrame, sets: DataFrame) -> DataFrame:
        """Plausible pairs of different groups under the same key.

        Under a key, two documents that also have the same key before it have met there.
        """
        before = F.lag("key").over(Window.partitionBy("doc_id", F.col("key") % 2).orderBy("key"))
        rows = shared.select("key", "doc_id", "part", "size", "frequent", before.alias("before")).join(sets, "doc_id")
        rows = rows.select("key", "doc_id", "part", "size", "frequent", "before", "n", *_BITS)
        left, right = rows.alias("l"), rows.alias("r")
        met = F.expr("l.before <=> r.before and l.before is not null")
        enough = F.col("l.size").isNull() | self._by_frequent(F.least("l.frequent", "r.frequent"), F.expr("l.size + r.size"))
        joined = left.join(right, F.expr("l.key = r.key and l.part < r.part") & ~met & enough & self._allowed("l", "r"))
        return joined.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct().coalesce(self.tasks)

    def _allowed(self, left: str, right: str) -> Column:
        """Whether set sizes and parity bitmaps of two sides allow the threshold."""
        t, n, m = self.threshold, F.col(f"{left}.n"), F.col(f"{right}.n")
        differ = F.lit(0)
        for name in _BITS:
            differ = differ + F.bit_count(F.col(f"{left}.{name}").bitwiseXOR(F.col(f"{right}.{name}")))
        return (F.least(n, m) >= t * F.greatest(n, m) - 1e-9) & (differ * (1 + t) <= (1 - t) * (n + m) + 1e-9)

    def _plausible(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` that are not ruled out."""
        sides = pairs.join(sets.alias("l"), F.expr("a = l.doc_id")).join(sets.alias("r"), F.expr("b = r.doc_id"))
        near = F.arrow_udf(_near(self.threshold), "boolean")("l.parity", "r.parity", F.expr("l.n + r.n"))
        return sides.where(self._allowed("l", "r")).where(near).select(*pairs.columns).distinct().coalesce(self.tasks)

    def _verified(self, docs: DataFrame, pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough."""
        pairs = self._stored(pairs.select("a", "b"))
        wanted = membership(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), F.xxhash64("doc_id"))
        texts = docs.select("doc_id", "text", F.xxhash64("doc_id").alias("hash"))
        found = texts.mapInArrow(_fetch(self.size, wanted), "doc_id long, shingles binary")
        left = found.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
        right = found.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
        both = pairs.join(left, "a").join(right, "b")
        similar = F.arrow_udf(_similar(self.threshold), "boolean")("left", "right")
        return self._stored(both.where(similar).select("a", "b"))
