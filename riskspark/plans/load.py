"""Loading a snapshot of the application tables and replaying queued requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.details import audit_details
from riskspark.operators import access, audit, changes, quality, risks, seals
from riskspark.operators.sequence import number_rows
from riskspark.sources import conform, snapshot
from riskspark.sources.tables import APP_TABLES, Tables, require_schema


def load_snapshot(tables: Tables, out_root: str) -> tuple[DataFrame, str]:
    """Read the eight tables with their declared schemas, check them and publish one complete version.

    A file without its declared columns and types fails the load before anything is written.

    Audit copies are reduced to one row per log_id; every other row is kept
    as read.  risks gains score and level.  The violation report is written
    beside the tables, the audit log is partitioned by event date and the
    manifest is written last.
    """
    for name in APP_TABLES:
        require_schema(tables.spark, tables.root, name)
    data = {name: tables.get(name) for name in APP_TABLES}
    data["audit_logs"] = audit.distinct_events(data["audit_logs"]).withColumn("log_date", F.to_date("created_at"))
    data["risks"] = risks.score_risks(data["risks"])
    report = quality.check_constraints({name: tables.get(name) for name in APP_TABLES})
    spark = tables.spark
    version = snapshot.publish(spark, out_root, "snapshot", {**data, "violations": report},
                               partition_by={"audit_logs": ["log_date"]})
    counts = (snapshot.manifest(spark, version).where(F.col("table_name").isin(*APP_TABLES))
              .select("table_name", "row_count"))
    return counts, version


def normalise_values(tables: Tables, out_root: str) -> tuple[DataFrame, str]:
    """Write the tables with canonical spellings of known values, and list every value changed."""
    names = sorted({name for name, _ in conform.CANONICAL_VALUES})
    version = snapshot.Version(tables.spark, out_root, "normalised")
    for name in names:
        version.write(name, conform.normalise(tables.get(name), name))
    changed = reduce(lambda a, b: a.unionByName(b), [conform.changed_values(tables.get(name), name) for name in names])
    shown = version.write("changed_values", changed)
    return shown, version.commit()


def seal_audit_log(tables: Tables, out_root: str) -> tuple[DataFrame, str]:
    """Write the audit log's seals to a table of their own."""
    version = snapshot.Version(tables.spark, out_root, "audit_seals")
    shown = version.write("seals", seals.seal_audit_log(tables.audit_logs))
    return shown, version.commit()


QUEUES = ("risk_submissions", "risk_changes", "mapping_requests", "login_attempts")


def replay_order(tables: Tables) -> DataFrame:
    """One history over the four request queues: (request_table, seq, position).

    Requests interleave by request time; at equal times the queue order above
    and then seq decide.  Within a queue this is seq order whenever request
    times rise with seq.
    """
    rows = reduce(lambda a, b: a.unionByName(b), [
        tables.get(q).select(F.lit(q).alias("request_table"), F.lit(i).alias("_rank"), "seq", "requested_at")
        for i, q in enumerate(QUEUES)])
    numbered = number_rows(rows, [F.col("requested_at").asc(), F.col("_rank").asc(), F.col("seq").asc()],
                           out="position")
    return numbered.select("request_table", "seq", "position")


def replay_changes(tables: Tables, out_root: str) -> tuple[DataFrame, str]:
    """Replay every queued request as one history in request-time order.

    A created risk exists for requests after its submission; a deleted risk
    stops existing for later requests (its mappings go with it); status
    changes chain through the history; new audit events are numbered in
    history order after the log's highest id.  Publishes one version with the
    final risks, mappings, users, the new audit events and every request's
    outcome, and returns the outcomes.
    """
    spark = tables.spark
    order = replay_order(tables).checkpoint()

    def positions(queue: str) -> DataFrame:
        return order.where(F.col("request_table") == queue).select("seq", F.col("position").alias("_pos"))

    created = changes.create_risks(tables.risk_submissions, tables.risks, tables.risk_categories,
                                   tables.app_users, tables.audit_logs)
    born = (created.results.where(F.col("risk_id").isNotNull()).join(positions("risk_submissions"), "seq")
            .select("risk_id", F.col("_pos").alias("_since")))
    risks_1 = created.tables["risks"].join(born, "risk_id", "left").checkpoint()

    changed = changes.apply_risk_changes(tables.risk_changes.join(positions("risk_changes"), "seq"), risks_1,
                                         tables.risk_compliance_mapping, tables.audit_logs)
    gone = (changed.results.where(F.col("applied") & (F.col("op") == "delete"))
            .join(positions("risk_changes"), "seq").select("risk_id", F.col("_pos").alias("_until")))
    risks_2 = risks_1.join(gone, "risk_id", "left").checkpoint()

    mapped = changes.apply_mapping_requests(tables.mapping_requests.join(positions("mapping_requests"), "seq"),
                                            risks_2, tables.risk_categories, tables.compliance_controls,
                                            tables.risk_compliance_mapping, tables.audit_logs)
    final_maps = mapped.tables["risk_compliance_mapping"].join(gone.select("risk_id"), "risk_id", "left_anti")

    attempts = tables.login_attempts
    outcomes = access.login_outcomes(attempts, tables.app_users, tables.user_roles, tables.app_roles)
    login_events = (outcomes.where(F.col("outcome") == "success")
                    .join(attempts.select("seq", "ip_address", "requested_at"), "seq")
                    .select("seq", "user_id", F.lit("USER_LOGIN").alias("action"),
                            F.lit(None).cast("string").alias("entity_type"),
                            F.lit(None).cast("long").alias("entity_id"),
                            audit_details("USER_LOGIN", event=F.lit("successful_login")).alias("details"),
                            "ip_address", F.col("requested_at").alias("created_at")))
    latest = (outcomes.where(F.col("outcome") == "success").join(attempts.select("seq", "requested_at"), "seq")
              .groupBy("user_id").agg(F.max("requested_at").alias("_latest")))
    users = tables.app_users
    new_users = (users.join(latest, "user_id", "left")
                 .withColumn("last_login", F.coalesce("_latest", "last_login")).select(*users.columns))

    def placed(events: DataFrame, queue: str) -> DataFrame:
        return events.join(positions(queue), "seq").withColumnRenamed("seq", "_request_seq") \
            .withColumnRenamed("_pos", "seq")

    history = reduce(lambda a, b: a.unionByName(b), [
        placed(created.pending_events, "risk_submissions"), placed(changed.pending_events, "risk_changes"),
        placed(mapped.pending_events, "mapping_requests"), placed(login_events, "login_attempts")])
    events = changes.number_events(history, tables.audit_logs)

    outcome = reduce(lambda a, b: a.unionByName(b), [
        created.results.select(F.lit("risk_submissions").alias("request_table"), "seq",
                               F.col("reject_reason").isNull().alias("applied"), "reject_reason"),
        changed.results.select(F.lit("risk_changes").alias("request_table"), "seq", "applied", "reject_reason"),
        mapped.results.select(F.lit("mapping_requests").alias("request_table"), "seq", "applied", "reject_reason"),
        outcomes.select(F.lit("login_attempts").alias("request_table"), "seq",
                        (F.col("outcome") == "success").alias("applied"),
                        F.when(F.col("outcome") != "success", F.col("outcome")).alias("reject_reason")),
    ]).join(order, ["request_table", "seq"])
    final_risks = changed.tables["risks"]
    version = snapshot.Version(spark, out_root, "replay")
    results = version.write("results", outcome)
    version.write("risks", final_risks)
    version.write("risk_compliance_mapping", final_maps)
    version.write("app_users", new_users)
    version.write("new_audit_events", events.withColumn("log_date", F.to_date("created_at")), ["log_date"])
    return results.select("request_table", "seq", "position", "applied", "reject_reason"), version.commit()
