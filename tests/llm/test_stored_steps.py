"""Steps of multi-step jobs that are stored before the next one begins."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from riskspark.llm.shared import cut


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {name for top in folders for _, _, names in os.walk(top) for name in names if name.startswith("shuffle_")}


def test_stored_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    stored = cut(counts.join(counts.select(F.col("k").alias("other")), F.col("k") == F.col("other")))
    for _ in range(50):
        if not _shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert stored.where(counts["k"] == 3).first()["count"] == 100 and stored.count() == 10
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == batch
