"""Large groups of similar texts are joined without comparing all their pairs."""

from __future__ import annotations

import random

from riskspark.llm import similarity


def test_groups_with_many_links_need_few_comparisons(spark, monkeypatch):
    """The first text leads, but is similar only to those texts that have one other word."""
    drawn = random.Random(3)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for i, changes in enumerate([4] + [1] * 80 + [2] * 80):
        words = list(base)
        for at in drawn.sample(range(10, 190, 6), changes):
            words[at] = f"other{i}x{at}"
        texts.append((i, " ".join(words)))
    compared = []
    verified = similarity.SimilarityJoin._verified

    def counted(self, docs, pairs):
        compared.append(pairs.count())
        return verified(self, docs, pairs)

    monkeypatch.setattr(similarity.SimilarityJoin, "_verified", counted)
    groups = similarity.SimilarityJoin(spark).groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(compared) < 10 * len(texts)
