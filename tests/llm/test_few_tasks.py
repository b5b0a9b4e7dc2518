"""Groups of similar texts need few tasks while there is little data, whatever the number of shuffle partitions."""

from __future__ import annotations

import random
from collections.abc import Iterator
from contextlib import contextmanager

from riskspark.llm import similarity
from riskspark.llm.shared import components


@contextmanager
def _many_partitions(spark, group: str) -> Iterator[None]:
    """Shuffles have 50 partitions, and Spark does not join small ones."""
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup(group, group)
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)


def _tasks(spark, group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds}
    return sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)


def test_components_of_a_small_graph_take_few_tasks(spark):
    """A long path, a star, copies of edges, loops and nulls."""
    path = list(range(1000, 1064))
    random.Random(5).shuffle(path)
    edges = list(zip(path, path[1:], strict=False)) + [(5, i) for i in range(6, 40)] + [(9, 5), (5, 9), (3, 3), (None, 8)]
    frame = spark.createDataFrame(edges, "a long, b long")
    with _many_partitions(spark, "small graph"):
        found = components(spark, frame).select("v", "root").collect()
        tasks = _tasks(spark, "small graph")
    assert sorted(map(tuple, found)) == [(i, 5) for i in range(5, 40)] + [(i, 1000) for i in sorted(path)]
    assert tasks < 300


def test_similar_documents_take_few_tasks(spark):
    texts = [(i, " ".join(f"word{j if j != i else -i}" for j in range(60))) for i in range(40)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    with _many_partitions(spark, "small corpus"):
        groups = similarity.SimilarityJoin(spark).groups(frame).collect()
        tasks = _tasks(spark, "small corpus")
    assert {row.component_id for row in groups} == {0}
    assert tasks < 4000
