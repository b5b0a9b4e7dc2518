"""Similar groups among made-up texts that share common passages, against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from riskspark.llm import similarity


def made_up_texts(seed: int) -> list[str]:
    """Texts that are mostly one of two passages, with ends of all lengths, some nearly equal."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    passages = [[word() for _ in range(length)] for length in (60, 45)]
    texts = []
    for _ in range(130):
        passage = list(rng.choice(passages))
        if rng.random() < 0.4:
            passage[rng.randrange(len(passage))] = word()
        words = passage + [word() for _ in range(rng.choice([0, 3, 8, 12, 15, 18, 22, 30, 60]))]
        texts.append(words)
        if rng.random() < 0.3:
            copy = list(words)
            copy[rng.randrange(len(copy))] = word()
            texts.append(copy[: len(copy) - rng.randrange(4)])
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("every", [1, 16])
def test_groups_of_texts_with_common_passages(spark, monkeypatch, seed, every):
    monkeypatch.setattr(similarity, "FREQUENT_LEAST", 12)
    monkeypatch.setattr(similarity, "LEADER_KEYS", every)
    texts = made_up_texts(seed)
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in map(str.split, texts)]
    root, changed = list(range(len(sets))), True
    links = [(i, j) for i, a in enumerate(sets) for j in range(i) if 100 * len(a & sets[j]) >= 75 * len(a | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in similarity.SimilarityJoin(spark).groups(docs).collect()}
    assert found == dict(enumerate(root))
    assert 5 < len(set(root)) < len(root) - 20
