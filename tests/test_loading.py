"""Loading, conforming, constraint checks, replay and SQL access."""

from __future__ import annotations

from datetime import datetime

import pytest

from riskspark import jobs
from riskspark.operators import quality
from riskspark.plans import sql
from riskspark.sources import conform
from riskspark.sources.tables import APP_TABLES, SCHEMAS, Tables


def test_conform_older_spelling(spark):
    # made-up rows in the older column spelling
    older = spark.createDataFrame(
        [(1, "ana", "a@x", "Ana", 3, "E-1", None)],
        "user_id long, username string, email string, full_name string, failed_login_attempts int, "
        "employee_id string, locked_until timestamp")
    out = conform.conform(older, "app_users")
    assert out.columns[:13] == [f.name for f in SCHEMAS["app_users"].fields]
    row = out.first()
    assert row["failed_login_count"] == 3 and row["is_active"] is True and row["account_locked"] is False
    assert row["employee_id"] == "E-1"
    roles = conform.conform(spark.createDataFrame([(1, "admin", "all")], "role_id long, role_name string, "
                                                  "role_description string"), "app_roles").first()
    assert roles["description"] == "all"


def test_planted_violations_are_found(spark):
    t0 = datetime(2024, 7, 1)
    # made-up tables with one planted problem of each kind
    tables = {
        "app_roles": spark.createDataFrame([dict(role_id=1, role_name="admin")], SCHEMAS["app_roles"]),
        "app_users": spark.createDataFrame([dict(user_id=1, username="Ana", email="a@x", full_name="A"),
                                            dict(user_id=2, username="ana ", email="b@x", full_name="B")],
                                           SCHEMAS["app_users"]),
        "user_roles": spark.createDataFrame([dict(id=1, user_id=1, role_id=9)], SCHEMAS["user_roles"]),
        "risk_categories": spark.createDataFrame([dict(category_id=1, category_name="c")], SCHEMAS["risk_categories"]),
        "risks": spark.createDataFrame([dict(risk_id=1, risk_code="R1", risk_title="t" * 300, category_id=1,
                                             risk_owner_id=1, probability=6, impact=2, status="Implemented")],
                                       SCHEMAS["risks"]),
        "compliance_controls": spark.createDataFrame([dict(control_id=1, control_code="C", control_name="n",
                                                           regulation="GDPR", implementation_status="done")],
                                                     SCHEMAS["compliance_controls"]),
        "risk_compliance_mapping": spark.createDataFrame([dict(mapping_id=1, risk_id=1, control_id=2)],
                                                         SCHEMAS["risk_compliance_mapping"]),
        "audit_logs": spark.createDataFrame([dict(log_id=1, action="A", created_at=t0),
                                             dict(log_id=1, action="A", created_at=t0),
                                             dict(log_id=2, action=None, created_at=t0)], SCHEMAS["audit_logs"]),
    }
    found = {(r["table_name"], r["rule"], r["column_name"]) for r in quality.check_constraints(tables).collect()}
    assert {("app_users", "unique", "username"), ("user_roles", "foreign_key", "role_id"),
            ("risks", "range", "probability"), ("risks", "value_list", "status"), ("risks", "length", "risk_title"),
            ("compliance_controls", "value_list", "implementation_status"),
            ("risk_compliance_mapping", "foreign_key", "control_id"),
            ("audit_logs", "not_null", "action")} <= found
    assert ("audit_logs", "unique", "log_id") not in found  # identical copies are no violation


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_replay_matches_one_at_a_time_history(spark, data_root, folder):
    import pyarrow.parquet as pq

    from tests import models
    d = f"{data_root}/{folder}"

    def rows(name):
        return pq.read_table(f"{d}/{name}.parquet").to_pylist()
    queues = {q: rows(q) for q in ("risk_submissions", "risk_changes", "mapping_requests", "login_attempts")}
    logins = {r["seq"]: r["outcome"] for r in jobs.login_outcomes(spark, d).collect()}
    want = models.replay(queues, rows("risks"), {c["category_id"] for c in rows("risk_categories")},
                         {u["user_id"] for u in rows("app_users")}, {c["control_id"] for c in rows("compliance_controls")},
                         [(m["mapping_id"], m["risk_id"], m["control_id"]) for m in rows("risk_compliance_mapping")],
                         logins)
    got = {(r["request_table"], r["seq"]): (r["applied"], r["reject_reason"])
           for r in jobs.replay_changes(spark, d).collect()}
    assert got == want


def test_load_snapshot_counts(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_snapshot(spark, small).collect()}
    t = Tables(spark, small)
    assert set(counts) == set(APP_TABLES)
    assert counts["audit_logs"] == t.audit_logs.select("log_id").distinct().count()
    assert counts["risks"] == t.risks.count()


def test_sql_access_is_read_only(spark, small):
    t = Tables(spark, small)
    out = sql.sql_access(t, "SELECT count(*) AS n FROM risks WHERE probability >= :p", {"p": 3}).first()
    assert out["n"] == t.risks.where("probability >= 3").count()
    with pytest.raises(ValueError):
        sql.sql_access(t, "DROP TABLE risks")
