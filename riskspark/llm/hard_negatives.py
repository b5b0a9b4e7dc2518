"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Scores are exact integer inner products. Anchors are the queries; they go to the tasks in
blocks of bounded size, and every task searches its own part of the rows:

* Rows are sorted into buckets by the length of their vectors, longest first. Once an anchor
  has its best rows, a bucket whose length cannot reach the worst of them is left out.
* Within a bucket each coordinate of the unit vectors has a sorted list. From the cosine
  that a row must reach follows a range of values for each of the anchor's largest
  coordinates. Only rows inside all these ranges are scored.
* Where the ranges of an anchor span the whole bucket, as with low scores in many
  dimensions, they exclude nothing, and the bucket is scored by a matrix product.

A task returns only its best rows for each anchor; Spark merges those. One vector that a
third of all rows share thus sends no more rows than others.

Rows take no part if the label or the vector is null, a component is null or not finite, or
a component is so large (4,096 or more) that inner products would not stay exact. Missing
components of shorter vectors count as zero. Whole rows that repeat count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.shared import cut

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Anchors that travel to the tasks at once: 64 dimensions take 50 MB at most.
BLOCK_ANCHORS = 100_000
#: Rows indexed at once, rows of a bucket, and scores held at once.
CHUNK_ROWS = 1 << 15
BUCKET_ROWS = 1 << 11
HELD_SCORES = 1 << 20
#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4
#: A range must exclude this share of a bucket to be cheaper than a matrix product.
MIN_EXCLUDED = 0.75
_LARGEST = 1 << 20
_TOP = 1 << 51
_NONE = np.iinfo(np.int64).min
_ROWS = "vec_id long, label long, embedding array<double>"
_FOUND = "anchor_id long, positive_id long, positive_score long, score long, vec_id long"


@dataclass
class Vectors:
    """Rows with whole-number vectors, ascending by id."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])

    @property
    def lengths(self) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", self.values, self.values))


def read_vectors(table: pa.Table, width: int | None = None) -> Vectors:
    """The usable rows of ``vec_id``, ``label`` and ``embedding``; by default as wide as the widest."""
    table = table.combine_chunks()
    vectors = table.column("embedding").combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.float64()))
    sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    with np.errstate(invalid="ignore"):
        whole = np.floor(SCALE * flat)
        odd = ~(np.abs(whole) < _LARGEST)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & table.column("label").is_valid().to_numpy()
    usable[row[odd]] = False
    width = int(sizes.max(initial=1)) if width is None else width
    inside = (place < width) & ~odd
    values = np.zeros((len(sizes), width))
    values[row[inside], place[inside]] = whole[inside]
    rows = np.flatnonzero(usable)
    ids = table.column("vec_id").to_numpy()[rows]
    ids, first = np.unique(ids, return_index=True)
    labels = table.column("label").fill_null(0).to_numpy()
    return Vectors(ids, labels[rows[first]], values[rows[first]])


class Best:
    """The best rows so far of each anchor's windows of scores, ties by smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high = low, high
        self.scores = np.full((*low.shape, keep), _NONE)
        self.ids = np.full((*low.shape, keep), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The lowest score that could still enter one of an anchor's windows."""
        return np.maximum(self.low, self.scores[..., -1]).min(axis=1)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer scored rows; ``anchors`` ascends, and the ids of one anchor do too."""
        who, begins, counts = np.unique(anchors, return_index=True, return_counts=True)
        if not len(who):
            return
        # one row per anchor: scores with their place as the last digits, so that sorting keeps ties in order
        width = int(counts.max())
        column = np.arange(len(anchors)) - np.repeat(begins, counts)
        keys = np.full((len(who), width), _NONE)
        keys[np.repeat(np.arange(len(who)), counts), column] = scores * width + (width - 1 - column)
        keys.sort(axis=1)
        keep = self.scores.shape[2]
        for window in range(self.low.shape[1]):
            high = self.high[who, window]
            end = np.count_nonzero(keys <= (high * width + width - 1)[:, None], axis=1)
            at = end[:, None] - 1 - np.arange(keep)
            key = np.where(at >= 0, np.take_along_axis(keys, np.maximum(at, 0), axis=1), _NONE)
            score = key // width
            found = (key != _NONE) & (score >= self.low[who, window][:, None])
            new = ids[np.where(found, begins[:, None] + width - 1 - key % width, 0)]
            held = self.ids[who, window]
            found &= (new[:, :, None] != held[:, None, :]).all(axis=2)
            score = np.concatenate([self.scores[who, window], np.where(found, score, _NONE)], axis=1)
            vec_id = np.concatenate([held, np.where(found, new, np.iinfo(np.int64).max)], axis=1)
            order = np.lexsort((vec_id, -(score + 1)), axis=1)[:, :keep]
            self.scores[who, window] = np.take_along_axis(score, order, axis=1)
            self.ids[who, window] = np.take_along_axis(vec_id, order, axis=1)


class Bucket:
    """Rows of similar length, with sorted lists of the coordinates of their unit vectors."""

    def __init__(self, rows: Vectors, lengths: np.ndarray):
        self.rows, self.length = rows, lengths.max()
        self.unit = rows.values / np.maximum(lengths, 1)[:, None]
        self.lowest, self.highest = self.unit.min(axis=0), self.unit.max(axis=0)
        self.order = None

    def _sort(self) -> None:
        self.order = self.unit.argsort(axis=0)
        self.sorted = np.take_along_axis(self.unit, self.order, axis=0)
        self.place = np.empty_like(self.order)
        np.put_along_axis(self.place, self.order, np.arange(len(self.order))[:, None], axis=0)

    def search(self, anchors: Vectors, lengths: np.ndarray, least: np.ndarray) -> Iterator[tuple]:
        """Parts of (anchor, row, score) that hold every score of at least ``least``."""
        reach = np.maximum(lengths, 1) * self.length
        cosine = np.where(least > 0, least / np.maximum(reach, 1e-9), -1.0) - 1e-9
        near = np.flatnonzero(cosine <= 1)
        if not len(near):
            return
        cosine = np.clip(cosine[near], -1, 1)
        unit = anchors.values[near] / np.maximum(lengths[near], 1)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        value = np.take_along_axis(unit, focus, axis=1)
        spread = np.sqrt(np.maximum(1 - value**2, 0) * (1 - cosine**2)[:, None]) + 1e-9
        middle = value * cosine[:, None]
        from_value = np.where(value >= -cosine[:, None], middle - spread, -1.0 - 1e-9)
        to_value = np.where(value <= cosine[:, None], middle + spread, 1.0 + 1e-9)
        telling = ((from_value > self.lowest[focus]) | (to_value < self.highest[focus])).any(axis=1)
        telling &= cosine > 0
        narrow = np.zeros(len(near), dtype=bool)
        if telling.any():
            if self.order is None:
                self._sort()
            begin = np.zeros(focus.shape, dtype=np.int64)
            end = np.full(focus.shape, len(self.order), dtype=np.int64)
            for coordinate in np.unique(focus[telling]):
                at = (focus == coordinate) & telling[:, None]
                begin[at] = np.searchsorted(self.sorted[:, coordinate], from_value[at])
                end[at] = np.searchsorted(self.sorted[:, coordinate], to_value[at], side="right")
            narrow = (end - begin).min(axis=1) <= (1 - MIN_EXCLUDED) * len(self.order)
            rows = np.flatnonzero(narrow)
            for part in np.array_split(rows, 1 + len(rows) * len(self.order) // (8 * HELD_SCORES)) if len(rows) else []:
                yield self._intersect(anchors, near[part], focus[part], begin[part], end[part], least)
        step = max(1, HELD_SCORES // len(self.unit))
        dense = near[~narrow]
        exact = np.float32 if reach.max() < 1 << 24 else np.float64
        values = self.rows.values.T.astype(exact)
        for i in range(0, len(dense), step):
            part = dense[i : i + step]
            scores = anchors.values[part].astype(exact) @ values
            anchor, row = np.nonzero(scores >= least[part][:, None])
            yield part[anchor], row, scores[anchor, row].astype(np.int64)

    def _intersect(self, anchors, who, focus, begin, end, least) -> tuple:
        """Rows inside all ranges of their anchors, read from the shortest list and scored exactly."""
        shortest = (end - begin).argmin(axis=1)[:, None]
        first = np.take_along_axis(begin, shortest, axis=1)[:, 0]
        counts = np.maximum(np.take_along_axis(end, shortest, axis=1)[:, 0] - first, 0)
        anchor = np.repeat(np.arange(len(who)), counts)
        at = np.arange(len(anchor)) + np.repeat(first - np.cumsum(counts) + counts, counts)
        row = self.order[at, np.take_along_axis(focus, shortest, axis=1)[anchor, 0]]
        for k in range(focus.shape[1]):
            place = self.place[row, focus[anchor, k]]
            inside = (place >= begin[anchor, k]) & (place < end[anchor, k])
            anchor, row = anchor[inside], row[inside]
        scores = np.einsum("ij,ij->i", anchors.values[who[anchor]], self.rows.values[row]).astype(np.int64)
        enough = scores >= least[who[anchor]]
        anchor, row, scores = anchor[enough], row[enough], scores[enough]
        order = np.lexsort((row, anchor))
        return who[anchor[order]], row[order], scores[order]


def search_rows(rows: Vectors, anchors: Vectors, best: Best, same_label: bool) -> None:
    """Offer every row of the same label, or of other labels, to the anchors that it could serve."""
    lengths = anchors.lengths
    groups = [(np.arange(len(rows.ids)), np.arange(len(anchors.ids)))]
    if same_label:
        by_label = np.argsort(rows.labels, kind="stable")
        asked = np.argsort(anchors.labels, kind="stable")
        labels = np.intersect1d(rows.labels, anchors.labels)
        row_ends = [np.searchsorted(rows.labels[by_label], labels, side) for side in ("left", "right")]
        asked_ends = [np.searchsorted(anchors.labels[asked], labels, side) for side in ("left", "right")]
        groups = [(by_label[a:b], asked[c:d]) for a, b, c, d in zip(*row_ends, *asked_ends, strict=True)]
    row_lengths = rows.lengths
    for members, who in groups:
        longest = members[np.argsort(-row_lengths[members], kind="stable")]
        queries = anchors.take(who)
        for i in range(0, len(longest), BUCKET_ROWS):
            at = np.sort(longest[i : i + BUCKET_ROWS])
            bucket = Bucket(rows.take(at), row_lengths[at])
            for anchor, row, scores in bucket.search(queries, lengths[who], best.least()[who]):
                labels = queries.labels[anchor] == bucket.rows.labels[row]
                wanted = labels & (queries.ids[anchor] != bucket.rows.ids[row]) if same_label else ~labels
                best.add(who[anchor[wanted]], scores[wanted], bucket.rows.ids[row[wanted]])


def _search(rows: DataFrame, anchors: Vectors, low: np.ndarray, high: np.ndarray, keep: int, positives: tuple | None):
    """The best ``keep`` rows of each window over all rows, with their rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = Best(low, high, keep), []
        width = anchors.values.shape[1]
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                search_rows(read_vectors(pa.Table.from_batches(held), width), anchors, best, positives is None)
                held = []
        if held:
            search_rows(read_vectors(pa.Table.from_batches(held), width), anchors, best, positives is None)
        anchor, window, k = np.nonzero(best.scores != _NONE)
        wanted = positives or (np.zeros_like(low), np.zeros_like(low))
        columns = [anchors.ids[anchor], wanted[0][anchor, window], wanted[1][anchor, window],
                   best.scores[anchor, window, k], best.ids[anchor, window, k]]
        names = ["anchor_id", "positive_id", "positive_score", "score", "vec_id"]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = rows.mapInArrow(run, _FOUND).withColumn("rank", F.dense_rank().over(order))
    return ranked.where(F.col("rank") <= keep).dropDuplicates(["anchor_id", "positive_id", "rank"])


def mine_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels within limits.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``. An anchor's positives are its
    highest-scoring other rows of the same label. A negative's score lies between ``low`` and
    ``high`` per cent of the positive's. Ties go to the smaller ``vec_id``.
    """
    wide = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                       F.col("embedding").cast("array<double>"))
    anchors = wide.where(is_anchor)
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    found = []
    for number in range(blocks):
        block = read_vectors(anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow())
        shape = (len(block.ids), 1)
        top = _search(wide, block, np.full(shape, _NONE // 2), np.full(shape, _TOP), positives, None).toArrow()
        who = np.searchsorted(block.ids, top.column("anchor_id").to_numpy())
        place = top.column("rank").to_numpy() - 1
        ids, scores = np.zeros((2, len(block.ids), positives), dtype=np.int64)
        ids[who, place] = top.column("vec_id").to_numpy()
        scores[who, place] = top.column("score").to_numpy()
        least = np.full(scores.shape, _TOP)  # windows without a positive stay empty
        least[who, place] = -(-low * scores[who, place] // 100)
        hard = _search(wide, block, least, high * scores // 100, negatives, (ids, scores))
        found.append(cut(hard) if blocks > 1 else hard)
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                      F.col("score").alias("negative_score"))
