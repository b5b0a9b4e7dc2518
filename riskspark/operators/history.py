"""What the audit log tells about risks: their status over time, and where log and register disagree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.details import detail_text
from riskspark.functions.text import fold_eq
from riskspark.functions.timefmt import from_micros, micros
from riskspark.operators.sequence import lag_in_groups

CREATED, UPDATED, DELETED = "RISK_CREATED", "RISK_STATUS_UPDATED", "RISK_DELETED"


def _risk_events(logs: DataFrame) -> DataFrame:
    """Creations, deletions and status changes of risks, as ``kind``; changes without a new status have none."""
    kind = F.coalesce(*[F.when(fold_eq("action", name), F.lit(name)) for name in (CREATED, UPDATED, DELETED)])
    events = logs.where("entity_id is not null").select(
        F.col("entity_id").alias("risk_id"), "log_id", "created_at", kind.alias("kind"), "details")
    return events.where("kind is not null").select(
        "risk_id", "log_id", "created_at", "kind",
        F.when(F.col("kind") == UPDATED, detail_text("details", "new_status")).alias("status"))


def risk_status_history(logs: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Each risk's status over time: one row per period, ``valid_to`` NULL for the current one.

    Of events at the same time the one with the highest ``log_id`` counts, which also removes
    redelivered copies. An event matters only if it changes the status, so periods that meet
    and have the same status are one. A risk with most of the events is compared within time
    buckets of ``bucket_seconds``.
    """
    events = _risk_events(logs).where((F.col("kind") != UPDATED) | F.col("status").isNotNull())
    status = F.when(F.col("kind") == CREATED, F.lit("Identified")).otherwise(F.col("status"))  # NULL: deleted
    latest = events.groupBy("risk_id", micros("created_at").alias("at")).agg(
        F.max_by(F.struct(status.alias("status")), "log_id").alias("s")).select("risk_id", "at", "s.status")
    width = bucket_seconds * 1_000_000
    before = lag_in_groups(latest, ["risk_id"], "at", "status", "before", bucket_width=width)
    turns = before.where(~F.col("status").eqNullSafe(F.col("before"))).select(
        "risk_id", "at", "status", (-F.col("at")).alias("back"))
    periods = lag_in_groups(turns, ["risk_id"], "back", "at", "until", bucket_width=width)
    return periods.where("status is not null").select(
        "risk_id", "status", from_micros(F.col("at")).alias("valid_from"), from_micros(F.col("until")).alias("valid_to"))


def _latest(condition: Column, *more: str) -> Column:
    """The newest event that meets a condition, by time and then ``log_id``."""
    return F.max(F.when(condition, F.struct("created_at", "log_id", *more)))


def reconcile_audit(risks: DataFrame, logs: DataFrame) -> DataFrame:
    """Creations, deletions and status changes that the register shows and the log lacks, or the reverse.

    A risk older than the log is not expected to have its creation there.
    """
    logged = _risk_events(logs).groupBy("risk_id").agg(
        _latest(F.col("kind") == CREATED).alias("created"), _latest(F.col("kind") == DELETED).alias("deleted"),
        _latest(F.col("status").isNotNull(), "status").alias("changed"))
    first = logs.agg(F.min("created_at").alias("log_start"))
    stored = risks.select("risk_id", F.col("status").alias("stored_status"), F.col("created_at").alias("born"),
                          F.lit(True).alias("present"))
    both = stored.join(logged, "risk_id", "full_outer").crossJoin(first)  # one row
    present = F.col("present").isNotNull()
    rules = (
        ("creation_not_logged", present & (F.col("born") >= F.col("log_start")) & F.col("created").isNull(),
         F.lit(None).cast("long")),
        ("risk_missing", ~present & F.col("created").isNotNull() & F.col("deleted").isNull(), F.col("created.log_id")),
        ("deletion_not_applied", present & F.col("deleted").isNotNull(), F.col("deleted.log_id")),
        ("status_differs", present & F.col("changed").isNotNull() & ~F.col("stored_status").eqNullSafe(F.col("changed.status")),
         F.col("changed.log_id")),
    )
    found = F.array_compact(F.array(*[F.when(broken, F.struct(F.lit(name).alias("finding"), log_id.alias("log_id")))
                                      for name, broken, log_id in rules]))
    return both.select("risk_id", F.explode(found).alias("f")).select("risk_id", "f.finding", "f.log_id")
