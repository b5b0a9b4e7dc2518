"""One function per named query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the application and request tables as
``<name>.parquet``.  Each job reads the whole tables it needs with their
declared schemas and returns a lazy DataFrame; jobs whose purpose includes
a side effect (a new table version, an audit record, an export) perform it
under the session's warehouse folder and return the result read back.

Defaults: ``as_of`` is 2025-01-01 00:00:00.  Screens that act on chosen
risks (header, lookup, available controls, the mapping screen) take the
risks named by the queued mapping and change requests as their choice, so
the work grows with the data.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.timefmt import DEFAULT_AS_OF
from riskspark.operators import access, audit, changes, compliance, history, quality, risks
from riskspark.plans import dashboard as dashboard_plan
from riskspark.plans import load, pages, sql
from riskspark.session import ensure_checkpoint_dir, warehouse_root
from riskspark.sources import conform
from riskspark.sources.snapshot import read_published
from riskspark.sources.tables import APP_TABLES, Tables
from riskspark.streaming import activity, sessions
from riskspark.streaming import ingest as stream_ingest


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """The tables under ``data_dir``, read lazily with their declared schemas."""
    return Tables(spark, data_dir)


_t = open_tables


def requested_risk_ids(t: Tables) -> DataFrame:
    """Risk ids named by queued mapping requests and risk changes (repeats and unknown ids included)."""
    return (t.mapping_requests.select("risk_id").unionByName(t.risk_changes.select("risk_id"))
            .where(F.col("risk_id").isNotNull()))


# the mapping screen shows a few chosen risks, each with all controls still open to it
SCREEN_RISKS = (1, 2, 3)


def mapping_request_risk_ids(t: Tables) -> DataFrame:
    """Risk ids named by queued mapping requests: the risks whose mapping screen is opened."""
    return t.mapping_requests.select("risk_id").where(F.col("risk_id").isNotNull())


# ---- risks -----------------------------------------------------------------

def score_risks(spark, data_dir):
    return risks.score_risks(_t(spark, data_dir).risks).select("risk_id", "risk_score", "risk_level")


def lookup_risks(spark, data_dir):
    t = _t(spark, data_dir)
    return risks.lookup_risks(t.risks, requested_risk_ids(t))


def list_categories(spark, data_dir):
    return risks.list_categories(_t(spark, data_dir).risk_categories)


def risk_register(spark, data_dir):
    rows, _ = pages.register_screen(_t(spark, data_dir), _out(spark))
    return rows


def risk_header(spark, data_dir):
    t = _t(spark, data_dir)
    return risks.risk_header(t.risks, t.risk_categories, mapping_request_risk_ids(t))


def risk_summary(spark, data_dir):
    return risks.risk_summary(_t(spark, data_dir).risks)


def risk_level_counts(spark, data_dir):
    return risks.risk_level_counts(_t(spark, data_dir).risks)


def risk_by_category(spark, data_dir):
    t = _t(spark, data_dir)
    return risks.risk_by_category(t.risks, t.risk_categories)


def risk_heatmap(spark, data_dir):
    rows, _ = pages.heatmap_screen(_t(spark, data_dir), _out(spark))
    return rows


def heatmap_members(spark, data_dir):
    return risks.heatmap_members(_t(spark, data_dir).risks)


def top_high_risks(spark, data_dir):
    return risks.top_high_risks(_t(spark, data_dir).risks)


def open_findings(spark, data_dir):
    return risks.open_findings(_t(spark, data_dir).risks)


def overdue_reviews(spark, data_dir):
    t = _t(spark, data_dir)
    return risks.overdue_reviews(t.risks, t.app_users, DEFAULT_AS_OF)


# ---- compliance ------------------------------------------------------------

def control_catalog(spark, data_dir):
    return compliance.control_catalog(_t(spark, data_dir).compliance_controls)


def filter_framework(spark, data_dir):
    return compliance.filter_framework(_t(spark, data_dir).compliance_controls)


def search_controls(spark, data_dir):
    return compliance.search_controls(_t(spark, data_dir).compliance_controls, "")


def mapped_controls(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.mapped_controls(t.risk_compliance_mapping, t.compliance_controls)


def available_controls(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.available_controls(t.risks, t.compliance_controls, t.risk_compliance_mapping, SCREEN_RISKS)


def risk_control_pairs(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.risk_control_pairs(t.risks, t.risk_compliance_mapping, t.compliance_controls)


def control_risk_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.control_risk_counts(t.compliance_controls, t.risk_compliance_mapping)


def existing_mappings(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.existing_mappings(t.mapping_requests, t.risk_compliance_mapping)


def risk_mapping_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.risk_mapping_counts(t.risks, t.risk_compliance_mapping, t.compliance_controls)


def uncovered_high_risks(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.uncovered_high_risks(t.risks, t.risk_compliance_mapping, t.compliance_controls)


def compliance_by_framework(spark, data_dir):
    return compliance.compliance_by_framework(_t(spark, data_dir).compliance_controls)


def framework_scorecard(spark, data_dir):
    return compliance.framework_scorecard(_t(spark, data_dir).compliance_controls)


def total_active_controls(spark, data_dir):
    return compliance.total_active_controls(_t(spark, data_dir).compliance_controls)


def control_status_breakdown(spark, data_dir):
    return compliance.control_status_breakdown(_t(spark, data_dir).compliance_controls)


def framework_labels(spark, data_dir):
    return compliance.framework_labels(_t(spark, data_dir).compliance_controls)


# ---- audit -----------------------------------------------------------------

def filter_audit(spark, data_dir):
    return audit.filter_audit(_t(spark, data_dir).audit_logs)


def audit_with_actor(spark, data_dir):
    t = _t(spark, data_dir)
    return audit.audit_with_actor(t.audit_logs, t.app_users)


def audit_activity(spark, data_dir):
    return audit.audit_activity(_t(spark, data_dir).audit_logs)


def audit_stats(spark, data_dir):
    return audit.audit_stats(_t(spark, data_dir).audit_logs)


def audit_actions(spark, data_dir):
    return audit.audit_actions(_t(spark, data_dir).audit_logs)


def recent_events(spark, data_dir):
    t = _t(spark, data_dir)
    return audit.recent_events(t.audit_logs, t.app_users)


def audit_trail(spark, data_dir):
    t = _t(spark, data_dir)
    return audit.audit_trail(t.audit_logs, t.app_users)


def daily_activity(spark, data_dir):
    return audit.daily_activity(_t(spark, data_dir).audit_logs)


def action_classes(spark, data_dir):
    return audit.action_classes(_t(spark, data_dir).audit_logs)


def audit_trail_display(spark, data_dir):
    t = _t(spark, data_dir)
    return audit.audit_trail_display(t.audit_logs, t.app_users)


# ---- access ----------------------------------------------------------------

def list_users(spark, data_dir):
    return access.list_users(_t(spark, data_dir).app_users)


def user_role_names(spark, data_dir):
    t = _t(spark, data_dir)
    return access.user_role_names(t.user_roles, t.app_roles)


def access_matrix(spark, data_dir):
    t = _t(spark, data_dir)
    return access.access_matrix(t.app_users, t.user_roles, t.app_roles)


def login_outcomes(spark, data_dir):
    t = _t(spark, data_dir)
    return access.login_outcomes(t.login_attempts, t.app_users, t.user_roles, t.app_roles)


# ---- changes ---------------------------------------------------------------


def output_root(spark) -> str:
    """Where jobs publish what they write (and the checkpoint dir is set if missing)."""
    ensure_checkpoint_dir(spark)
    return warehouse_root(spark)


_out = output_root


def validate_risks(spark, data_dir):
    return changes.validate_risks_report(_t(spark, data_dir).risk_submissions)


def assign_risk_ids(spark, data_dir):
    t = _t(spark, data_dir)
    checked = changes.checked_submissions(t.risk_submissions, t.risk_categories, t.app_users)
    accepted = checked.where(F.col("reject_reason").isNull()).select("seq")
    return changes.assign_risk_ids(accepted, t.risks).select("seq", "risk_id", "risk_code")


def create_risks(spark, data_dir):
    t = _t(spark, data_dir)
    cs = changes.create_risks(t.risk_submissions, t.risks, t.risk_categories, t.app_users, t.audit_logs)
    version = pages.publish_changes(t, cs, _out(spark), "create_risks")
    return read_published(spark, version, "results")


def _risk_change_job(spark, data_dir, ops, dataset):
    t = _t(spark, data_dir)
    cs = changes.apply_risk_changes(t.risk_changes, t.risks, t.risk_compliance_mapping, t.audit_logs, ops=ops)
    version = pages.publish_changes(t, cs, _out(spark), dataset)
    return read_published(spark, version, "results"), t


def update_risk_status(spark, data_dir):
    results, _ = _risk_change_job(spark, data_dir, ("status",), "update_risk_status")
    return results.select("seq", "risk_id", "previous_status", "new_status", "applied", "reject_reason")


def delete_risks(spark, data_dir):
    results, t = _risk_change_job(spark, data_dir, ("delete",), "delete_risks")
    return changes.delete_risks_report(changes.ChangeSet(results, {}, None, None), t.risk_compliance_mapping)


def apply_risk_changes(spark, data_dir):
    results, _ = _risk_change_job(spark, data_dir, ("status", "delete"), "apply_risk_changes")
    return results.select("seq", "op", "risk_id", "previous_status", "new_status", "applied", "reject_reason")


def _mapping_job(spark, data_dir, ops, dataset):
    t = _t(spark, data_dir)
    _out(spark)
    cs = changes.apply_mapping_requests(t.mapping_requests, t.risks, t.risk_categories, t.compliance_controls,
                                        t.risk_compliance_mapping, t.audit_logs, ops=ops)
    version = pages.publish_changes(t, cs, _out(spark), dataset)
    return read_published(spark, version, "results")


def add_mappings(spark, data_dir):
    return _mapping_job(spark, data_dir, ("add",), "add_mappings").select(
        "seq", "risk_id", "control_id", "mapping_id", "mapping_type", "applied", "reject_reason")


def remove_mappings(spark, data_dir):
    return _mapping_job(spark, data_dir, ("remove",), "remove_mappings").select(
        "seq", "risk_id", "mapping_id", "applied", "reject_reason")


def apply_mapping_requests(spark, data_dir):
    return _mapping_job(spark, data_dir, ("add", "remove"), "apply_mapping_requests").select(
        "seq", "op", "risk_id", "control_id", "mapping_id", "applied", "reject_reason")


def replay_changes(spark, data_dir):
    rows, _ = load.replay_changes(_t(spark, data_dir), _out(spark))
    return rows


# ---- screens and reports -----------------------------------------------------

def dashboard(spark, data_dir):
    return dashboard_plan.dashboard(_t(spark, data_dir))


def audit_trail_page(spark, data_dir):
    rows, _ = pages.audit_trail_page(_t(spark, data_dir), _out(spark))
    return rows


def audit_export(spark, data_dir):
    rows, _ = pages.audit_export(_t(spark, data_dir), _out(spark))
    return rows


def controls_page(spark, data_dir):
    rows, _ = pages.controls_page(_t(spark, data_dir), _out(spark))
    return rows


def map_risk_page(spark, data_dir):
    t = _t(spark, data_dir)
    rows, _ = pages.map_risk_page(t, SCREEN_RISKS, _out(spark))
    return rows


def process_logins(spark, data_dir):
    rows, _ = pages.process_logins(_t(spark, data_dir), _out(spark))
    return rows


def unauthorised_events(spark, data_dir):
    t = _t(spark, data_dir)
    return access.unauthorised_events(t.audit_logs, t.app_users, t.user_roles, t.app_roles)


def control_gaps(spark, data_dir):
    t = _t(spark, data_dir)
    return compliance.control_gaps(t.compliance_controls, t.risk_compliance_mapping, t.risks)


def risk_register_page(spark, data_dir):
    rows, _ = pages.risk_register_page(_t(spark, data_dir), _out(spark))
    return rows


def login_lockouts(spark, data_dir):
    rows, _ = pages.login_lockouts(_t(spark, data_dir), _out(spark))
    return rows


def update_last_login(spark, data_dir):
    rows, _ = pages.update_last_login(_t(spark, data_dir), _out(spark))
    return rows


def access_review(spark, data_dir):
    rows, _ = pages.access_review(_t(spark, data_dir), _out(spark))
    return rows


def sql_access(spark, data_dir):
    return sql.sql_access(_t(spark, data_dir), sql.RISKS_BY_STATUS_QUERY, {"min_score": 6})


# ---- the audit log as evidence ------------------------------------------------

def risk_status_history(spark, data_dir):
    return history.risk_status_history(_t(spark, data_dir).audit_logs)


def reconcile_audit(spark, data_dir):
    t = _t(spark, data_dir)
    return history.reconcile_audit(t.risks, t.audit_logs)


def seal_audit_log(spark, data_dir):
    rows, _ = load.seal_audit_log(_t(spark, data_dir), _out(spark))
    return rows


# ---- loading and data quality ------------------------------------------------

def _app_tables(spark, data_dir) -> dict:
    t = _t(spark, data_dir)
    return {name: t.get(name) for name in APP_TABLES}


def table_counts(spark, data_dir):
    t = _t(spark, data_dir)
    return quality.table_counts(t.app_users, t.risks, t.compliance_controls, t.risk_compliance_mapping,
                                t.audit_logs)


def conform_schema(spark, data_dir):
    return conform.conform_report(_app_tables(spark, data_dir))


def check_constraints(spark, data_dir):
    return quality.check_constraints(_app_tables(spark, data_dir))


def duplicate_keys(spark, data_dir):
    return quality.duplicate_keys(_app_tables(spark, data_dir))


def orphan_references(spark, data_dir):
    return quality.orphan_references(_app_tables(spark, data_dir))


def domain_violations(spark, data_dir):
    return quality.domain_violations(_app_tables(spark, data_dir))


def normalise_values(spark, data_dir):
    rows, _ = load.normalise_values(_t(spark, data_dir), _out(spark))
    return rows


def load_snapshot(spark, data_dir):
    rows, _ = load.load_snapshot(_t(spark, data_dir), _out(spark))
    return rows


# ---- streaming ---------------------------------------------------------------


def _stream_dir(spark, name: str, data_dir: str) -> str:
    """Where a stream over one source keeps its progress and state, so that the next run goes on from there."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(_out(spark), name, source)


def ingest_audit_stream(spark, data_dir):
    t = _t(spark, data_dir)
    store = stream_ingest.ingest_audit(spark, data_dir, t.app_users, _stream_dir(spark, "ingest_audit_stream", data_dir),
                                       files_glob="audit_logs.parquet")
    return stream_ingest.ingested(spark, store)


def rolling_activity(spark, data_dir):
    return activity.rolling_activity(spark, data_dir, _stream_dir(spark, "rolling_activity", data_dir),
                                     files_glob="audit_logs.parquet")


def rolling_activity_approx(spark, data_dir):
    return activity.rolling_activity(spark, data_dir, _stream_dir(spark, "rolling_activity_approx", data_dir),
                                     approximate=True, files_glob="audit_logs.parquet")


def user_sessions(spark, data_dir):
    return sessions.user_sessions(_t(spark, data_dir).audit_logs)


def user_sessions_stream(spark, data_dir):
    return sessions.user_sessions_stream(spark, data_dir, _stream_dir(spark, "user_sessions_stream", data_dir),
                                         files_glob="audit_logs.parquet")
