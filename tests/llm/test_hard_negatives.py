"""Mined negatives against a search of all pairs, on made-up vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from riskspark.llm import hard_negatives


def plain_negatives(rows: list[tuple], is_anchor) -> set[tuple]:
    usable = {}
    for vec_id, label, vector in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for anchor, (label, a) in usable.items():
        if not is_anchor(anchor):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(a, b)), other, same == label)
                        for other, (same, b) in usable.items() if other != anchor)
        for score, positive, _ in [r for r in ranked if r[2]][:5]:
            near = [r for r in ranked if not r[2] and -50 * score <= -100 * r[0] <= -95 * score][:3]
            out |= {(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(near, 1)}
    return out


def made_up_vectors(spread: float, n: int = 900) -> list[tuple]:
    """Clusters of vectors with a given spread, many equal ones, and unusable rows."""
    rng = random.Random(11)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = []
    for i in range(n):
        size = rng.choice([0.1, 0.5, 1, 3])
        vector = [size * (c + rng.gauss(0, spread)) for c in rng.choice(centres)]
        rows.append((i, rng.randrange(4), vector if i % 3 else centres[0]))
    rows += [(n, None, centres[1]), (n + 1, 1, None), (n + 2, 1, [math.nan] * 8), (n + 3, 1, [None, *centres[1][1:]]),
             (n + 5, 2, centres[2][:5]), (n + 6, 2, []), (n + 7, 1, [math.inf] * 8), (n + 8, 77, centres[3])]
    return rows + rows[5:25]


@pytest.mark.parametrize("spread", [0.05, 1.5])
@pytest.mark.parametrize("blocks", [1000, 10])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, spread, blocks):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", blocks)
    rows = made_up_vectors(spread)
    table = spark.createDataFrame([(*r, 0, 1) for r in rows], "vec_id long, label int, embedding array<float>, rank int, score int")
    stored = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = hard_negatives.mine_negatives(table.repartition(3), F.col("vec_id") % 20 == 0)
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == plain_negatives(stored, lambda i: i % 20 == 0)
    assert hard_negatives.mine_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_small_buckets_and_chunks(monkeypatch):
    """Ranges of coordinates exclude rows of tight clusters, and no row that is wanted."""
    import numpy as np
    import pyarrow as pa

    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 8))
    values = np.repeat(centres, 40, axis=0) + rng.normal(scale=0.01, size=(2400, 8))
    values /= np.linalg.norm(values, axis=1)[:, None]
    ids = rng.permutation(2400)
    vectors = hard_negatives.read_vectors(pa.table({"vec_id": ids, "label": ids % 3, "embedding": list(values)}))
    anchors = vectors.take(np.arange(0, 2400, 50))
    narrowed = []
    intersect = hard_negatives.Bucket._intersect
    monkeypatch.setattr(hard_negatives.Bucket, "_intersect", lambda *a: narrowed.append(len(a[2])) or intersect(*a))
    shape = (len(anchors.ids), 1)
    best = hard_negatives.Best(np.full(shape, -(1 << 60)), np.full(shape, 1 << 51), 5)
    hard_negatives.search_rows(vectors, anchors, best, same_label=True)
    scores = (anchors.values @ vectors.values.T).astype(int)
    for i, anchor in enumerate(anchors.ids):
        same = [(-s, r) for s, r, label in zip(scores[i], vectors.ids, vectors.labels) if label == anchors.labels[i] and r != anchor]
        assert list(zip(-best.scores[i, 0], best.ids[i, 0])) == sorted(same)[:5]
    assert sum(narrowed) > 0
