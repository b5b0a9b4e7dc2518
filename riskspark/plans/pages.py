"""The portal's screens and actions as batch jobs over whole tables.

Each function takes the tables, its parameters and an output root; it
publishes what the screen or action changes (a new table version, audit
events, an export) under that root and returns the rows the screen shows.
Reads happen before the audit record of a view is written, so a view never
appears in its own result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.details import audit_details
from riskspark.functions.labels import framework_family, framework_short_name
from riskspark.functions.text import preview
from riskspark.functions.timefmt import DEFAULT_AS_OF, ISO_STYLE, PLAIN_STYLE, as_datetime, fmt, ntz, parse_days
from riskspark.operators import access, audit, changes, compliance, lockouts, risks
from riskspark.operators.sequence import next_id_after
from riskspark.sources import export, snapshot

EXPORT_HEADERS = ["Log ID", "Action", "Entity Type", "Entity ID", "Details", "IP Address", "Timestamp",
                  "User Name", "Username", "Job Title"]
EXPORT_COLUMNS = ["log_id", "action", "entity_type", "entity_id", "details", "ip_address", "timestamp",
                  "full_name", "username", "job_title"]


def record(tables, version: str, events: DataFrame) -> str:
    """Append events to the audit log that the tables are read with.

    Tables read from a plain folder are never written to; their log is continued beside
    the version that the events belong to.
    """
    return snapshot.append_audit(events.sparkSession, tables.log_root or version, events, tables.log_path)


def register_screen(tables, out_root: str) -> tuple[DataFrame, str]:
    """The register with the level counts over its own rows, the category list and the active users.

    The register is written first and the level counts are taken from the
    written rows; the manifest goes last, so the four appear together.
    """
    spark = tables.risks.sparkSession
    version = snapshot.Version(spark, out_root, "risk_register")
    shown = version.write("register", risks.risk_register(tables.risks, tables.risk_categories, tables.app_users))
    version.write("level_counts", risks.risk_level_counts(shown))
    version.write("categories", risks.list_categories(tables.risk_categories))
    version.write("active_users", access.list_users(tables.app_users, True))
    return shown, version.commit()


def risk_register_page(tables, out_root: str, as_of=DEFAULT_AS_OF, viewer: str | None = None) -> tuple[DataFrame, str]:
    """The register screen with each row's level count, and a record of the view."""
    shown, version = register_screen(tables, out_root)
    per_level = shown.groupBy("risk_level").agg(F.count(F.lit(1)).alias("level_count"))  # three rows at most
    who = viewer_frame(tables, viewer).crossJoin(shown.agg(F.count(F.lit(1)).alias("_shown")))
    record(tables, version, view_event(tables.audit_logs, who, "RISK_REGISTER_VIEWED", "risks", as_of,
                                       viewed_by=F.col("username"), risk_count=F.col("_shown")))
    return shown.join(F.broadcast(per_level), "risk_level").select(*shown.columns, "level_count"), version


def heatmap_screen(tables, out_root: str) -> tuple[DataFrame, str]:
    """The 25 cells with the full membership of every cell and the level counts over all risks."""
    r = tables.risks
    version = snapshot.publish(r.sparkSession, out_root, "risk_heatmap", {
        "cells": risks.risk_heatmap(r),
        "members": risks.heatmap_members(r),
        "level_counts": risks.risk_level_counts(r),
    })
    return snapshot.read_published(r.sparkSession, version, "cells"), version


def default_viewer(tables) -> DataFrame:
    """The acting user when none is given: the lowest user id holding the admin role (one row)."""
    admins = (tables.user_roles.join(tables.app_roles.where(F.col("role_name") == "admin"), "role_id")
              .select("user_id"))
    return (tables.app_users.join(admins, "user_id", "left_semi")
            .agg(F.min("user_id").alias("user_id"))
            .join(tables.app_users.select("user_id", "username"), "user_id"))


def viewer_frame(tables, username: str | None) -> DataFrame:
    if username is None:
        return default_viewer(tables)
    return tables.app_users.where(F.col("username") == F.lit(username)).select("user_id", "username").limit(1)


def view_event(logs: DataFrame, viewer: DataFrame, action: str, entity_type: str, as_of, **payload) -> DataFrame:
    """One audit event recording a view or export by ``viewer``; log id after the highest existing one."""
    start = next_id_after(logs, "log_id")
    cols = {k: (v if isinstance(v, F.Column) else F.lit(v)) for k, v in payload.items()}
    return viewer.crossJoin(start).select(
        F.col("_start").alias("log_id"), "user_id", F.lit(action).alias("action"),
        F.lit(entity_type).alias("entity_type"), F.lit(None).cast("long").alias("entity_id"),
        audit_details(action, **cols).alias("details"), F.lit(None).cast("string").alias("ip_address"),
        ntz(as_datetime(as_of)).alias("created_at"))


def audit_trail_page(tables, out_root: str, as_of=DEFAULT_AS_OF, days=7, user_id="all", action="all",
                     viewer: str | None = None, k: int = 500) -> tuple[DataFrame, str]:
    """Trail rows, the uncapped statistics and filter lists, and the recorded view."""
    logs, users = tables.audit_logs, tables.app_users
    rows = audit.audit_trail(logs, users, as_of, days, user_id, action, k)
    stats = audit.audit_stats(logs, as_of, days, user_id, action)
    who = viewer_frame(tables, viewer)
    event = view_event(logs, who, "AUDIT_TRAIL_VIEWED", "audit_logs", as_of,
                       viewed_by=F.col("username"), filter_days=str(parse_days(days, 7)),
                       filter_user=str(user_id), filter_action=str(action))
    version = snapshot.publish(logs.sparkSession, out_root, "audit_trail_page", {
        "rows": rows, "stats": stats, "actions": audit.audit_actions(logs),
        "users": access.list_users(users, True),
    })
    record(tables, version, event)
    return snapshot.read_published(logs.sparkSession, version, "rows"), version


def export_rows(tables, as_of=DEFAULT_AS_OF, days=30) -> DataFrame:
    """Every event of the window with its actor, in the export's ten columns (unordered)."""
    logs = audit.in_window(tables.audit_logs, as_of, days, 30).select(*audit.LOG_COLUMNS)
    joined = audit.join_actors(audit.distinct_events(logs), audit.actors(tables.app_users))
    return joined.select("log_id", "action", "entity_type", "entity_id", "details", "ip_address",
                         fmt("created_at", ISO_STYLE).alias("timestamp"), "full_name", "username", "job_title",
                         "created_at")


def audit_export(tables, out_root: str, as_of=DEFAULT_AS_OF, days=30, viewer: str | None = None
                 ) -> tuple[DataFrame, str]:
    """Write the window's events as a ten-column CSV (header first, newest first) and record the export."""
    spark = tables.audit_logs.sparkSession
    rows = export_rows(tables, as_of, days)
    version = os.path.join(out_root, "audit_export", snapshot.new_version())
    path = os.path.join(version, "csv")
    # the sort of the export runs its input more than once, so rows are counted apart from it
    count = rows.count()
    export.write_csv_with_header(rows, EXPORT_COLUMNS, EXPORT_HEADERS, ["created_at", "log_id"], path)
    who = viewer_frame(tables, viewer)
    event = view_event(tables.audit_logs, who, "AUDIT_LOG_EXPORTED", "audit_logs", as_of,
                       exported_by=F.col("username"), record_count=F.lit(count),
                       last_n_days=F.lit(parse_days(days, 30)))
    record(tables, version, event)
    return rows.orderBy(F.col("created_at").desc(), F.col("log_id").desc()).drop("created_at"), version


def controls_page(tables, out_root: str, as_of=DEFAULT_AS_OF, viewer: str | None = None) -> tuple[DataFrame, str]:
    """Active controls with mapped-risk counts and labels, the scorecard, and the recorded view."""
    controls, mappings = tables.compliance_controls, tables.risk_compliance_mapping
    counts = compliance.control_risk_counts(controls, mappings)
    rows = (compliance.active(controls).join(counts, "control_id")
            .select("control_id", "control_code", "control_name", "regulation", "implementation_status",
                    "risk_count", framework_family("regulation").alias("family"),
                    framework_short_name("regulation").alias("short_name"),
                    preview("control_description").alias("description_preview")))
    spark = controls.sparkSession
    who = viewer_frame(tables, viewer).crossJoin(compliance.total_active_controls(controls))
    event = view_event(tables.audit_logs, who, "COMPLIANCE_CONTROLS_VIEWED", "compliance_controls", as_of,
                       viewed_by=F.col("username"), control_count=F.col("total_active_controls"))
    version = snapshot.publish(spark, out_root, "controls_page", {
        "rows": rows, "scorecard": compliance.framework_scorecard(controls)})
    record(tables, version, event)
    return snapshot.read_published(spark, version, "rows"), version


def map_risk_page(tables, risk_ids, out_root: str) -> tuple[DataFrame, str]:
    """For chosen risks: header with mapping counts; mapped and available controls are published."""
    r, cats, controls, mappings = (tables.risks, tables.risk_categories, tables.compliance_controls,
                                   tables.risk_compliance_mapping)
    header = risks.risk_header(r, cats, risk_ids)
    chosen = header.select("risk_id")
    counts = compliance.risk_mapping_counts(r.join(chosen, "risk_id", "left_semi"), mappings, controls)
    rows = header.join(counts, "risk_id")
    spark = r.sparkSession
    version = snapshot.publish(spark, out_root, "map_risk_page", {
        "rows": rows,
        "mapped": compliance.mapped_controls(mappings, controls, chosen),
        "available": compliance.available_controls(r, controls, mappings, chosen),
    })
    return snapshot.read_published(spark, version, "rows"), version


def login_events(tables) -> DataFrame:
    """One USER_LOGIN event per successful attempt, in seq order, with log ids after the log's highest."""
    attempts = tables.login_attempts
    outcomes = access.login_outcomes(attempts, tables.app_users, tables.user_roles, tables.app_roles)
    ok = outcomes.where(F.col("outcome") == "success").join(attempts.select("seq", "ip_address", "requested_at"), "seq")
    events = ok.select("seq", "user_id", F.lit("USER_LOGIN").alias("action"),
                       F.lit(None).cast("string").alias("entity_type"), F.lit(None).cast("long").alias("entity_id"),
                       audit_details("USER_LOGIN", event=F.lit("successful_login")).alias("details"),
                       "ip_address", F.col("requested_at").alias("created_at"))
    return changes.number_events(events, tables.audit_logs)


def process_logins(tables, out_root: str) -> tuple[DataFrame, str]:
    """Classify attempts, set last_login to each user's latest success, and log each successful sign-in."""
    attempts, users = tables.login_attempts, tables.app_users
    outcomes = access.login_outcomes(attempts, users, tables.user_roles, tables.app_roles)
    names = access.user_role_names(tables.user_roles, tables.app_roles).select("user_id", "primary_role")
    rows = outcomes.join(names, "user_id", "left").select(
        "seq", "user_id", "outcome", "status",
        F.when(F.col("outcome") == "success", F.col("primary_role")).alias("primary_role"))
    latest = (outcomes.where(F.col("outcome") == "success").join(attempts.select("seq", "requested_at"), "seq")
              .groupBy("user_id").agg(F.max("requested_at").alias("_latest")))
    new_users = (users.join(latest, "user_id", "left")
                 .withColumn("last_login", F.coalesce("_latest", "last_login")).select(*users.columns))
    spark = users.sparkSession
    version = snapshot.publish(spark, out_root, "process_logins", {"results": rows, "app_users": new_users})
    record(tables, version, login_events(tables))
    return snapshot.read_published(spark, version, "results"), version


def login_lockouts(tables, out_root: str) -> tuple[DataFrame, str]:
    """Replay sign-in attempts with account lockout, store the accounts' final values and log each new lock.

    An account that is still locked after its last attempt is stored as locked, which only an
    administrator undoes; accounts without attempts keep their values.
    """
    attempts, users = tables.login_attempts, tables.app_users
    rows = lockouts.login_lockouts(attempts, users, tables.user_roles, tables.app_roles)
    version = snapshot.Version(users.sparkSession, out_root, "login_lockouts")
    shown = version.write("results", rows)
    last = (shown.where("user_id is not null").groupBy("user_id")
            .agg(F.max_by(F.struct("failed_count", "locked_until"), "seq").alias("_last")))
    locked = F.coalesce("account_locked", F.lit(False)) | F.col("_last.locked_until").isNotNull()
    version.write("app_users", users.join(last, "user_id", "left").withColumns({
        "failed_login_count": F.coalesce("_last.failed_count", "failed_login_count"),
        "account_locked": F.when(F.col("_last").isNull(), F.col("account_locked")).otherwise(locked),
    }).select(*users.columns))
    path = version.commit()
    locks = (shown.where((F.col("outcome") == "wrong_password") & F.col("locked_until").isNotNull())
             .join(attempts.select("seq", "ip_address", "requested_at"), "seq")
             .join(users.select("user_id", F.col("username").alias("_name")), "user_id"))
    events = locks.select("seq", "user_id", F.lit("USER_ACCOUNT_LOCKED").alias("action"),
                          F.lit("users").alias("entity_type"), F.col("user_id").alias("entity_id"),
                          audit_details("USER_ACCOUNT_LOCKED", username=F.col("_name"), failed_count=F.col("failed_count"),
                                        locked_until=fmt("locked_until", PLAIN_STYLE)).alias("details"),
                          "ip_address", F.col("requested_at").alias("created_at"))
    record(tables, path, changes.number_events(events, tables.audit_logs))
    return shown, path


def access_review(tables, out_root: str, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, str]:
    """The access matrix, also written as a review table dated by ``as_of``."""
    matrix = access.access_matrix(tables.app_users, tables.user_roles, tables.app_roles)
    dated = matrix.withColumn("review_date", F.to_date(ntz(as_datetime(as_of))))
    spark = matrix.sparkSession
    version = snapshot.publish(spark, out_root, "access_review", {"access_review": dated},
                               partition_by={"access_review": ["review_date"]})
    return snapshot.read_published(spark, version, "access_review").drop("review_date"), version


def update_last_login(tables, out_root: str) -> tuple[DataFrame, str]:
    users = tables.app_users
    values = access.update_last_login(users, tables.audit_logs)
    new_users = users.drop("last_login").join(values, "user_id").select(*users.columns)
    spark = users.sparkSession
    version = snapshot.publish(spark, out_root, "update_last_login", {"app_users": new_users})
    return snapshot.read_published(spark, version, "app_users").select("user_id", "last_login"), version


def publish_changes(tables, change_set: changes.ChangeSet, out_root: str, dataset: str) -> str:
    """Write a batch's new table versions, rejects and per-request results, then append its events."""
    spark = change_set.results.sparkSession
    changed = dict(change_set.tables)
    changed["rejected_requests"] = change_set.rejects
    changed["results"] = change_set.results
    version = snapshot.publish(spark, out_root, dataset, changed)
    record(tables, version, change_set.events)
    return version
