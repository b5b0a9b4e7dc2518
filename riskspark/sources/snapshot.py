"""Versioned table snapshots and the append-only audit log.

Parquet tables cannot be updated in place, so every change publishes a new
version folder: ``<root>/<dataset>/<version>/<table>/``.  The manifest
(``_manifest``, one row per table with its row count) is written last, so
a version without a manifest is incomplete and readers skip it: they see
the previous version or the new one, never a mix.  Nothing is overwritten.

Audit events are appended to ``<root>/audit_log/`` partitioned by
``log_date``; earlier files are never rewritten. Such a log continues the
one that the events' ids follow on from, so ``read_audit`` returns both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskspark.session import new_version
from riskspark.sources.tables import SCHEMAS

MANIFEST = "_manifest"
AUDIT_LOG = "audit_log"
EARLIER = "_earlier"  # names with an underscore are no part of the log's own rows


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


class Version:
    """A version folder being written: tables first, the manifest last (``commit``)."""

    def __init__(self, spark: SparkSession, root: str, dataset: str, version: str | None = None):
        self.spark = spark
        self.path = os.path.join(root, dataset, version or new_version())
        self.counts: list[tuple] = []

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write one table; row count and highest first-column id are observed during the write
        (the id is the table's high-water mark for allocating new ids without a scan).
        Returns the written table read back."""
        seen = Observation(f"rows_{name}")
        first = df.schema.fields[0] if df.schema.fields else None
        is_id = first is not None and first.dataType.typeName() in ("long", "integer")
        high = F.max(first.name).cast("long") if is_id else F.lit(None).cast("long")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), high.alias("high")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = os.path.join(self.path, name)
        writer.parquet(path)
        metrics = seen.get
        self.counts.append((name, int(metrics["rows"]), metrics.get("high")))
        return self.spark.read.parquet(path)

    def commit(self) -> str:
        self.spark.createDataFrame(self.counts, "table_name string, row_count long, high_water_mark long") \
            .coalesce(1).write.parquet(os.path.join(self.path, MANIFEST))
        return self.path


def publish(spark: SparkSession, root: str, dataset: str, tables: dict[str, DataFrame],
            partition_by: dict[str, list[str]] | None = None, version: str | None = None) -> str:
    """Write every table to a new version folder, then the manifest; return the version path."""
    v = Version(spark, root, dataset, version)
    for name, df in tables.items():
        v.write(name, df, (partition_by or {}).get(name))
    return v.commit()


def latest_version(spark: SparkSession, root: str, dataset: str) -> str | None:
    """Newest complete version folder of a dataset, or None."""
    base = os.path.join(root, dataset)
    for name in reversed(list_dirs(spark, base)):
        if exists(spark, os.path.join(base, name, MANIFEST)):
            return os.path.join(base, name)
    return None


def read_published(spark: SparkSession, version_path: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(version_path, table))


def manifest(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.parquet(os.path.join(version_path, MANIFEST))


def high_water_mark(spark: SparkSession, version_path: str, table: str) -> int | None:
    """Highest id written for a table of a published version (from the manifest, no data scan)."""
    row = manifest(spark, version_path).where(F.col("table_name") == table).select("high_water_mark").first()
    return None if row is None else row[0]


def append_audit(spark: SparkSession, root: str, events: DataFrame, earlier: str | None = None) -> str:
    """Append audit events to the log under ``root``; returns the log's path.

    A log may continue an ``earlier`` one that is stored elsewhere: the first append notes
    where, and readers see both. Neither that log nor files of earlier appends are rewritten.
    """
    path = os.path.join(root, AUDIT_LOG)
    if earlier and not exists(spark, os.path.join(path, EARLIER)):
        spark.createDataFrame([(earlier,)], "path string").coalesce(1).write.parquet(os.path.join(path, EARLIER))
    (events.withColumn("log_date", F.to_date("created_at"))
     .write.mode("append").partitionBy("log_date").parquet(path))
    return path


def appended_audit(spark: SparkSession, root: str) -> DataFrame | None:
    """Only the events appended under ``root``, or None before the first append."""
    path = os.path.join(root, AUDIT_LOG)
    return spark.read.parquet(path) if exists(spark, path) else None


def read_audit(spark: SparkSession, root: str) -> DataFrame:
    """The whole log under ``root``: the rows it continues and all that was appended."""
    path = os.path.join(root, AUDIT_LOG)
    schema = SCHEMAS["audit_logs"]
    rows = spark.read.schema(schema).parquet(path).select(*schema.names)
    if exists(spark, os.path.join(path, EARLIER)):
        source = spark.read.parquet(os.path.join(path, EARLIER)).first()["path"]
        rows = spark.read.schema(schema).parquet(source).unionByName(rows)
    return rows
