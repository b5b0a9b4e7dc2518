"""The compact shuffle of index keys, against a plain count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa

from riskspark.llm import similarity

LOW_BITS = 8


def test_shared_keys_survive_packing():
    random = np.random.default_rng(1)
    tasks = []
    for task in range(3):
        docs = np.arange(400) + task * 100_000 - 50
        keys = random.integers(0, 1 << 11, 400)
        keys[:150] = 7  # one key that many documents of every task have
        tasks.append(pa.RecordBatch.from_arrays([pa.array(keys), pa.array(docs)], ["key", "doc_id"]))
    rows = [(r["key"], r["doc_id"]) for task in tasks for r in task.to_pylist()]
    counts = Counter(key for key, _ in rows)

    packed = [row for t in tasks for batch in similarity._pack(iter, LOW_BITS)([t]) for row in batch.to_pylist()]
    found = []
    for part in {row["slice"] for row in packed}:
        own = pa.RecordBatch.from_pylist([row for row in packed if row["slice"] == part])
        for batch in similarity._meet(LOW_BITS)((pa.scalar(part),), iter([own])):
            found += [(r["key"], r["doc_id"]) for r in batch.to_pylist()]
    assert sorted(found) == sorted(row for row in rows if counts[row[0]] > 1)


def test_many_keys_are_packed_in_parts():
    keys = np.arange(1 << 18)
    batch = pa.RecordBatch.from_arrays([pa.array(keys), pa.array(keys)], ["key", "doc_id"])
    packed = list(similarity._pack(iter, 18)([batch] * 4))
    assert len(packed) == 2  # so that a task never holds all its keys at once


def test_parity_bitmaps_never_rule_out_similar_sets():
    random = np.random.default_rng(2)
    pool = random.integers(0, 1 << 63, 1200).astype(np.uint64)
    sets = [pool[:700], pool[:520], pool[100:700], pool[500:1200], pool[:0]]
    bounds = np.append(0, np.cumsum([len(s) for s in sets]))
    parity = similarity._parities(np.concatenate(sets), bounds)
    pairs = [(0, 2), (0, 3), (1, 2), (0, 0), (0, 4)]
    left, right = (parity.take(pa.array(side)) for side in zip(*pairs, strict=True))
    total = pa.array([len(sets[a]) + len(sets[b]) for a, b in pairs])
    assert similarity._near(0.75)(left, right, total).to_pylist() == [True, False, False, True, False]
