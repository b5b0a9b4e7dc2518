"""Removes long passages that already stand earlier in a corpus.

A byte is removed if some string of ``LENGTH`` bytes that covers it also starts earlier,
in a document with a smaller id or earlier in the same one. The result is exact up to
collisions of 64-bit hashes.

Every string of that length holds an anchor: its n-gram of ``GRAM`` bytes with the
smallest hash. Equal strings have equal anchors, so strings need only be compared with
others around the same anchor. A first pass counts anchors and keeps those that occur
twice. A second one sends the bytes around each of them to the anchor's bucket, where all
strings through it are compared by hash. Contexts that repeat within a task are settled
there, so a passage in very many documents sends one context per task.

An anchor with very many different contexts, such as a common line with other text around
it, would fill one bucket. Its strings are dealt out one by one, by their own hashes.

Documents that share both id and text are one document. Null texts are empty.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.shared import cut, is_member, membership
from riskspark.llm.textblocks import TextBlock, give_back, mix, text_blocks

LENGTH = 100
GRAM = 32
#: Bytes before an anchor that a string through it can hold.
_REACH = LENGTH - GRAM
_CONTEXT = _REACH + LENGTH
#: Bits of the filter for repeated anchors.
_FILTER_BITS = 1 << 27
#: The most contexts that one anchor may send to its bucket. Buckets hold a quarter of it on average.
BUCKET_CONTEXTS = 40_000
#: Contexts whose strings are hashed at once.
_HASHED_CONTEXTS = 4_000

_STRETCH = 1 << 14

_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on.

    Short stretches are hashed in turn, so that their values stay in the processor's cache.
    """
    out = np.empty(max(len(data) - length + 1, 0), dtype=np.uint64)
    for i in range(0, len(out), _STRETCH):
        out[i : i + _STRETCH] = _stretch_hashes(data[i : i + _STRETCH + length - 1], length)
    return out


def _stretch_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hashes of one stretch, by doubling the hashed length."""
    hashes, size, out, done = _VALUES[data], 1, None, 0
    n = max(len(data) - length + 1, 0)
    while True:
        if length & size:
            part = hashes[done : done + n]
            out = part.copy() if out is None else (out * _FACTOR + part) ^ (out >> np.uint64(31))
            done += size
        if done == length or not n:
            return mix(out) if out is not None and n else np.zeros(0, dtype=np.uint64)
        low, high = hashes[:-size], hashes[size:]
        hashes = low * _FACTOR + high
        hashes ^= hashes >> np.uint64(29)
        size *= 2


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The best of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = best(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return best(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class _Anchors:
    """Places, hashes and documents of the anchors of all strings in a block of texts, the
    hashes of its n-grams, and the anchor of the string at each place, 0 if it crosses texts."""

    at: np.ndarray
    hashes: np.ndarray
    doc: np.ndarray
    grams: np.ndarray
    chosen: np.ndarray


def _anchors(block: TextBlock) -> _Anchors:
    data = block.data
    if len(data) < LENGTH:
        none = np.zeros(0, np.uint64)
        return _Anchors(np.zeros(0, np.int64), none, np.zeros(0, np.int64), none, none)
    grams = string_hashes(data, GRAM)
    lowest = _sliding(grams, _REACH + 1, np.minimum)
    # Strings that cross two texts choose nothing.
    doc = np.repeat(np.arange(block.size), np.diff(block.offsets))
    inside = doc[: len(lowest)] == doc[LENGTH - 1 :]
    chosen = np.zeros(len(grams) + _REACH, dtype=np.uint64)
    strings = chosen[_REACH : _REACH + len(lowest)]
    strings[:] = np.where(inside, lowest, np.uint64(0))
    at = np.flatnonzero(_sliding(chosen, _REACH + 1, np.maximum)[: len(grams)] == grams)
    return _Anchors(at, grams[at], doc[at], grams, strings)


def _spanning(grams: np.ndarray, at: np.ndarray, first: int) -> np.ndarray:
    """A hash of the bytes from ``first`` bytes after each place to ``LENGTH`` bytes after it."""
    out = np.zeros(len(at), dtype=np.uint64)
    for shift in (*range(first, _REACH, GRAM), _REACH):
        out = mix((out ^ grams[np.clip(at + shift, 0, len(grams) - 1)]) * _FACTOR)
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different contexts each anchor has, and one more if any of them repeats."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            found = _anchors(block)
            _, first, times = np.unique(_spanning(found.grams, found.at, -_REACH), return_index=True, return_counts=True)
            keys, key = np.unique(found.hashes[first], return_inverse=True)
            counts = np.bincount(key, minlength=len(keys))
            counts += np.bincount(key, times, len(keys)) > counts
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["anchor", "n"])


#: A row is a context with its bytes, a single string with its hash, or a known repeat with neither.
_CONTEXTS = "bucket long, id long, version long, begin long, end long, at long, string long, context binary"
_NAMES = [part.split()[0] for part in _CONTEXTS.split(", ")]


def _ranks(ids: np.ndarray, versions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each row's document, and whether the row is the first of its document."""
    order = np.lexsort((versions, ids))
    ids, versions = ids[order], versions[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])
    rank, first = np.empty(len(order), dtype=np.int64), np.empty(len(order), dtype=bool)
    rank[order], first[order] = np.cumsum(new), new
    return rank, first


def _merged(doc: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join ranges of the same text that touch."""
    order = np.argsort(begin, kind="stable")
    doc, begin, end = doc[order], begin[order], np.maximum.accumulate(end[order])
    new = np.ones(len(doc), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (begin[1:] > end[:-1])
    return doc[new], begin[new], end[np.append(new[1:], True)[: len(new)]]


def _contexts(repeated: np.ndarray, common: np.ndarray | None, buckets: int) -> Callable:
    """What surrounds repeated anchors, and the strings of common ones. What was met before
    in the same block of texts is a known repeat and goes to any bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(c).to_numpy() for c in ("id", "version"))
            for block in text_blocks(batch.column("text")):
                found = _anchors(block)
                rows = slice(block.first, block.first + block.size)
                rank, first_row = _ranks(ids[rows], versions[rows])

                def send(bucket, doc, begin, end, at=None, string=None, context=None) -> pa.RecordBatch:
                    row, start, none = block.first + doc, block.offsets[doc], pa.nulls(len(doc), pa.int64())
                    columns = [(bucket % np.uint64(buckets)).astype(np.int64), ids[row], versions[row], begin - start, end - start]
                    columns += [none if at is None else at - start, none if string is None else string.view(np.int64)]
                    context = pa.array(context or [None] * len(doc), pa.binary())
                    return pa.RecordBatch.from_arrays([*map(pa.array, columns), context], _NAMES)

                hit = is_member(repeated, found.hashes.view(np.int64)) & first_row[found.doc]
                if common is not None:
                    hit &= ~is_member(common, found.hashes.view(np.int64))
                at, anchors, doc = found.at[hit], found.hashes[hit], found.doc[hit]
                order = np.lexsort((at, rank[doc]))
                at, anchors, doc = at[order], anchors[order], doc[order]
                begin = np.maximum(at - _REACH, block.offsets[doc])
                end = np.minimum(at + LENGTH, block.offsets[doc + 1])
                raw = block.data.tobytes()
                seen: set[bytes] = set()
                new, bodies = np.zeros(len(at), dtype=bool), []
                for i, (a, b, p) in enumerate(zip(begin.tolist(), end.tolist(), at.tolist(), strict=True)):
                    key = raw[a:b] + bytes([p - a])
                    if key not in seen:
                        seen.add(key)
                        new[i] = True
                        bodies.append(key[:-1])
                yield send(anchors[new], doc[new], begin[new], end[new], at=at[new], context=bodies)
                known = [(doc[~new], begin[~new], end[~new])]

                if common is not None and len(found.chosen):
                    chosen = found.chosen.view(np.int64)
                    start = np.flatnonzero((chosen != 0) & is_member(common, chosen))
                    start = start[is_member(repeated, chosen[start])]
                    doc = np.searchsorted(block.offsets, start, side="right") - 1
                    start, doc = start[first_row[doc]], doc[first_row[doc]]
                    strings = _spanning(found.grams, start, 0)
                    order = np.lexsort((start, rank[doc], strings))
                    start, doc, strings = start[order], doc[order], strings[order]
                    new = np.ones(len(start), dtype=bool)
                    new[1:] = strings[1:] != strings[:-1]
                    yield send(strings[new], doc[new], start[new], start[new] + LENGTH, string=strings[new])
                    known.append((doc[~new], start[~new], start[~new] + LENGTH))
                doc, begin, end = _merged(*map(np.concatenate, zip(*known, strict=True)))
                yield send(mix(versions[block.first + doc].view(np.uint64) + begin.astype(np.uint64)), doc, begin, end)

    return run


_SPANS = "id long, version long, begin long, end long"


def _later(table: pa.Table) -> pa.Table:
    """The single strings that also stand at an earlier place."""
    place = [table.column(c).to_numpy() for c in ("begin", "version", "id")]
    strings = table.column("string").to_numpy()
    order = np.lexsort((*place, strings))
    strings = strings[order]
    head = np.searchsorted(strings, strings)
    later = np.zeros(len(order), dtype=bool)
    for part in place:
        later |= part[order] != part[order][head]
    return table.take(pa.array(order[later]))


def _through(contexts: list[bytes], lengths: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The hashes of all strings through the anchor of each context, which lacks ``left`` bytes before it."""
    matrix = np.zeros((len(contexts) + 1, _CONTEXT), dtype=np.uint8)  # the last strings reach into one more row
    flat = np.frombuffer(b"".join(contexts), dtype=np.uint8)
    within = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix.ravel()[np.repeat(np.arange(len(contexts)) * _CONTEXT + left, lengths) + within] = flat
    hashes = string_hashes(matrix.ravel(), LENGTH)[: len(contexts) * _CONTEXT]
    return hashes.reshape(len(contexts), _CONTEXT)[:, : _REACH + 1]


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """The bytes around each anchor that strings with an earlier occurrence cover."""
    give_back()
    order = ("id", "version", "begin", "end")
    single = table.column("string").is_valid()
    known = table.filter(pc.and_(table.column("context").is_null(), pc.invert(single)))
    strings = _later(table.filter(single))
    table = table.filter(table.column("context").is_valid())
    ids, versions, begin, end = (table.column(c).to_numpy() for c in order)
    at = table.column("at").to_numpy()
    lengths, left, contexts = end - begin, _REACH - (at - begin), table.column("context")
    hashes = np.empty((len(at), _REACH + 1), dtype=np.uint64)
    for i in range(0, len(at), _HASHED_CONTEXTS):
        rows = slice(i, i + _HASHED_CONTEXTS)
        hashes[rows] = _through(contexts[rows].to_pylist(), lengths[rows], left[rows])

    # String number s of a context starts s - _REACH bytes from its anchor.
    shift = np.arange(_REACH + 1)
    start = at[:, None] - _REACH + shift
    valid = (start >= begin[:, None]) & (start + LENGTH <= end[:, None])
    place = (_ranks(ids, versions)[0][:, None] << 40) + start
    hashes, place = hashes[valid], place[valid]
    by_hash = np.argsort(hashes)
    heads = np.flatnonzero(np.append(True, hashes[by_hash][1:] != hashes[by_hash][:-1])) if len(by_hash) else by_hash
    earliest = np.minimum.reduceat(place[by_hash], heads) if len(heads) else place
    again = np.zeros(valid.shape, dtype=bool)
    later = np.zeros(len(hashes), dtype=bool)
    later[by_hash] = place[by_hash] > np.repeat(earliest, np.diff(np.append(heads, len(hashes))))
    again[valid] = later
    # Strings through one anchor overlap, so those that repeat cover one stretch.
    hit = again.any(axis=1)
    low, high = again.argmax(axis=1), _REACH - again[:, ::-1].argmax(axis=1)
    found = pa.table([ids[hit], versions[hit], (at - _REACH + low)[hit], (at - _REACH + high + LENGTH)[hit]], order)
    return pa.concat_tables([*(x.select(order).cast(found.schema) for x in (known, strings)), found])


_RANGES = "array<struct<begin:long,end:long>>"


def _joined(spans: pa.Array) -> pa.Array:
    """The ranges of bytes that each list of spans covers, in order."""
    rows = []
    for own in spans.to_pylist():
        merged: list[dict] = []
        for begin, end in sorted((s["begin"], s["end"]) for s in own or []):
            if merged and begin <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], end)
            else:
                merged.append({"begin": begin, "end": end})
        rows.append(merged)
    return pa.array(rows, pa.list_(pa.struct({"begin": pa.int64(), "end": pa.int64()})))


def cut_out(text: Column, ranges: Column, characters: bool = False) -> Column:
    """The UTF-8 bytes of a text outside of some ranges, which ascend and do not touch.

    With ``characters``, a character of which only some bytes are in a range goes as a whole.
    """

    def kept(data: Column) -> Column:
        def piece(begin: Column, end: Column) -> Column:
            if characters:
                begin, end = edge(begin, 1), edge(end, -1)
            return F.substring(data, (begin + 1).cast("int"), (end - begin).cast("int")).cast("string")

        def edge(at: Column, step: int) -> Column:
            """The next place, in steps of one byte, at which no character is cut in two."""
            inside = [F.hex(F.substring(data, (at + i * step + 1).cast("int"), F.lit(1))).between("80", "BF") for i in range(3)]
            return F.when(~inside[0], at).when(~inside[1], at + step).when(~inside[2], at + 2 * step).otherwise(at + 3 * step)

        begins = F.concat(F.array(F.lit(0).cast("long")), ranges["end"])
        ends = F.concat(ranges["begin"], F.array(F.octet_length(data).cast("long")))
        return F.array_join(F.zip_with(begins, ends, piece), "").cast("binary")

    return F.transform(F.array(text.cast("binary")), kept)[0]  # an array, so that the text is copied once


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, and ``repeats``: a struct of the bytes ``kept`` of the
    text and the ranges ``removed`` from it.

    ``doc_id`` is an integer; a null one comes before all others. Null texts count as empty.
    Rows with the same id and text are one document. A column of ``docs`` that is named
    ``repeats`` is replaced.
    """
    keyed = docs.drop("repeats").select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    texts = keyed.select("id", "version", "row.text")
    counts = texts.select("text").mapInArrow(_count, "anchor long, n long").groupBy("anchor")
    repeated = cut(counts.agg(F.sum("n").alias("n")).where("n > 1"))
    total, most = repeated.agg(F.sum("n"), F.max("n")).first()
    buckets = max(1, math.ceil(4 * (total or 0) / BUCKET_CONTEXTS))
    anchors, common = membership(repeated, F.col("anchor"), _FILTER_BITS), None
    if (most or 0) > BUCKET_CONTEXTS:
        common = membership(repeated.where(F.col("n") > BUCKET_CONTEXTS), F.col("anchor"))
    around = texts.mapInArrow(_contexts(anchors, common, buckets), _CONTEXTS)
    spans = around.groupBy("bucket").applyInArrow(_compare, _SPANS)
    spans = cut(spans.groupBy("id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans")))

    touched = membership(spans, F.xxhash64("id", "version"))
    hit = F.arrow_udf(lambda hashes: pa.array(is_member(touched, hashes.to_numpy())), "boolean")(F.xxhash64("id", "version"))
    joined = keyed.where(hit).join(spans, ["id", "version"], "left")
    # whole texts stay out of the Python workers, whose batches of them would take much memory
    joined = joined.select("row", F.arrow_udf(_joined, _RANGES)("spans").alias("removed"))
    text = F.coalesce(F.col("row.text"), F.lit(""))
    part = F.struct(cut_out(text, F.col("removed")).alias("kept"), "removed")
    whole = F.struct(text.cast("binary").alias("kept"), F.array().alias("removed"))
    result = f"struct<kept:binary,removed:{_RANGES}>"
    return joined.select("row.*", part.cast(result).alias("repeats")).union(
        keyed.where(~hit).select("row.*", whole.cast(result).alias("repeats"))
    )
