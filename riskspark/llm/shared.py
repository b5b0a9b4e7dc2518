"""Small helpers for multi-step corpus jobs: cutting lineage, components, membership bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bits of a membership filter; its size never depends on the data.
FILTER_BITS = 1 << 24
PAGE_BITS = 1 << 16
#: A task takes so many edges of a graph at least, unless cores would be idle.
TASK_EDGES = 1 << 20

_WHILE_CUTTING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Python workers and executors hold several copies of a batch of whole texts
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def cut(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the cluster's checkpoint folder and forget how it was made.

    The folder is ``spark.checkpoint.dir``. A session without that setting must have
    called ``setCheckpointDir`` itself.

    Shuffle files go as soon as the rows are stored. Jobs of many rounds would otherwise pile
    them up until the driver collects its garbage.
    """
    conf = df.sparkSession.conf
    before = {name: conf.get(name) for name in _WHILE_CUTTING}
    try:
        for name, value in _WHILE_CUTTING.items():
            conf.set(name, value)
        return df.select("*").checkpoint()  # only a new DataFrame heeds the settings
    finally:
        for name, value in before.items():
            conf.set(name, value)


def _page(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flags = np.zeros(PAGE_BITS, dtype=np.uint8)
    for batch in batches:
        flags[batch.column("bit").to_numpy() % PAGE_BITS] = 1
    packed = np.packbits(flags, bitorder="little").tobytes()
    yield pa.RecordBatch.from_pydict({"page": [key[0].as_py()], "bits": [packed]})


def membership(keys: DataFrame, hashed: Column, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit array that holds every value of a 64-bit hash column, with few false members.

    Tasks pack the bits into pages, so ``bits / 8`` bytes come back at most. A fuller array
    only lets more rows through.
    """
    bit = keys.select(F.pmod(hashed, F.lit(bits)).alias("bit"))
    pages = bit.groupBy(F.floor(F.col("bit") / PAGE_BITS).alias("page"))
    found = np.zeros((bits // PAGE_BITS, PAGE_BITS // 64), dtype=np.int64)
    packed_pages = pages.applyInArrow(_page, "page long, bits binary")
    for page, packed in packed_pages.coalesce(keys.sparkSession.sparkContext.defaultParallelism).collect():
        found[page] = np.frombuffer(packed, dtype=np.int64)
    return found.ravel()


def is_member(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold these signed 64-bit hashes."""
    bit = np.mod(hashes, np.int64(len(filter_words) * 64))
    return (filter_words[bit >> 6] >> (bit & 63)) & 1 == 1


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex of an undirected graph can reach.

    ``edges`` has integer columns ``a`` and ``b``; the result has ``v`` and ``root``, one
    row per vertex with an edge. Each round links the larger neighbours of every vertex to the
    smallest one, then the smaller neighbours, until every vertex has its root as its only
    neighbour; the number of rounds grows with the logarithm of the longest path.

    All steps of a round are windows over the neighbours of a vertex, two shuffles in all. Small
    graphs run in few tasks.
    """
    tasks = max(spark.sparkContext.defaultParallelism, edges.count() // TASK_EDGES)
    pairs = edges.where("a != b").select(F.col("a").alias("v"), F.col("b").alias("w")).coalesce(tasks)
    near = Window.partitionBy("v")
    least = F.min("w").over(near).alias("least")
    while True:
        both = pairs.select(F.inline(F.array(F.struct("v", "w"), F.struct(F.col("w").alias("v"), F.col("v").alias("w")))))
        both = both.repartition("v").distinct().select("v", "w", least, F.max("w").over(near).alias("most"))
        both = cut(both.coalesce(tasks))
        if both.where("least < v and least < most").isEmpty():
            return both.where("w = least").select("v", F.least("v", "least").alias("root"))
        larger = both.where("w > v").select(F.col("w").alias("v"), F.least("v", "least").alias("w"))
        larger = larger.repartition("v").distinct().select("v", "w", least)
        pairs = larger.select(F.expr("if(w = least, v, w)").alias("v"), F.col("least").alias("w")).coalesce(tasks)


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``gone``; rows without an id stay.

    Only rows that a filter of the ids may hold are shuffled for the exact test.
    """
    gone = cut(gone.select("doc_id").distinct())
    held = membership(gone, F.xxhash64("doc_id"))
    test = F.arrow_udf(lambda hashes: pa.array(is_member(held, hashes.to_numpy())), "boolean")
    maybe = test(F.xxhash64("doc_id"))
    left = docs.where(maybe).join(gone, "doc_id", "left_anti").select(*docs.columns)
    return docs.where(~maybe).union(left)
