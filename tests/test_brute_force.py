"""Read-side jobs against plain-Python computations over the same Parquet rows."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from riskspark import jobs
from tests.test_operators import _python_key as key

ROLE_ORDER = ("admin", "risk_manager", "compliance_officer", "auditor")
POLICY = {"view_dashboard": (), "view_register": (), "view_heatmap": (), "view_controls": (),
          "create_risk": ("admin", "risk_manager"), "update_risk_status": ("admin", "risk_manager"),
          "delete_risk": ("admin",), "map_risk": ("admin", "risk_manager", "compliance_officer"),
          "view_audit_trail": ("admin", "auditor"), "export_audit": ("admin",)}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def role_names(folder):
    roles = {r["role_id"]: r["role_name"] for r in rows(folder, "app_roles")}
    held = defaultdict(set)
    for ur in rows(folder, "user_roles"):
        if ur["role_id"] in roles:
            held[ur["user_id"]].add(roles[ur["role_id"]])
    return {u: sorted(v) for u, v in held.items()}


def primary(names):
    return next((r for r in ROLE_ORDER if r in names), None)


def test_user_role_names(spark, folder):
    got = {r["user_id"]: (list(r["role_names"]), r["primary_role"]) for r in jobs.user_role_names(spark, folder).collect()}
    assert got == {u: (v, primary(v)) for u, v in role_names(folder).items()}


def test_access_matrix(spark, folder):
    names = role_names(folder)
    want = {}
    for u in rows(folder, "app_users"):
        held = names.get(u["user_id"], [])
        for op, listed in POLICY.items():
            ok = u["is_active"] is True and bool(held) and (not listed or any(r in held for r in listed))
            want[(u["user_id"], op)] = (ok, primary(held) if held else None)
    got = {(r["user_id"], r["operation"]): (r["allowed"], r["primary_role"])
           for r in jobs.access_matrix(spark, folder).collect()}
    assert got == want


def test_login_outcomes(spark, folder):
    users = rows(folder, "app_users")
    by_key = {key(u["username"]): u for u in users}
    names = role_names(folder)
    want = {}
    for a in rows(folder, "login_attempts"):
        login = (a["username"] or "").strip()
        acct = by_key.get(key(login)) if login else None
        if not login or not a["password_given"]:
            out = ("missing_input", 400)
        elif acct is None:
            out = ("unknown_user", 401)
        elif acct["is_active"] is not True:
            out = ("inactive", 403)
        elif not a["password_ok"]:
            out = ("wrong_password", 401)
        elif not names.get(acct["user_id"]):
            out = ("no_role", 403)
        else:
            out = ("success", 200)
        want[a["seq"]] = (acct["user_id"] if acct else None, *out)
    got = {r["seq"]: (r["user_id"], r["outcome"], r["status"]) for r in jobs.login_outcomes(spark, folder).collect()}
    assert got == want


def test_control_catalog_order(spark, folder):
    controls = [c for c in rows(folder, "compliance_controls") if c["is_active"] is True]
    want = [c["control_id"] for c in sorted(controls, key=lambda c: (key(c["regulation"]), key(c["control_code"]),
                                                                   c["control_id"]))]
    got = [r["control_id"] for r in jobs.control_catalog(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_audit_actions(spark, folder):
    first = {}
    for e in rows(folder, "audit_logs"):
        k = key(e["action"])
        if k not in first or e["log_id"] < first[k][0]:
            first[k] = (e["log_id"], e["action"])
    want = [first[k][1] for k in sorted(first)]
    got = [r["action"] for r in jobs.audit_actions(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_risk_by_category(spark, folder):
    cats = {c["category_id"]: c["category_name"] for c in rows(folder, "risk_categories")}
    groups = {}
    for cid, name in sorted(cats.items()):
        groups.setdefault(key(name), [name, 0, None])
    for r in rows(folder, "risks"):
        if r["category_id"] in cats:
            g = groups[key(cats[r["category_id"]])]
            g[1] += 1
            s = r["probability"] * r["impact"]
            g[2] = s if g[2] is None else max(g[2], s)
    want = sorted(((n, c, m) for n, c, m in groups.values() if c), key=lambda x: (-x[1], x[0]))
    got = [(r["category_name"], r["risk_count"], r["max_score"])
           for r in jobs.risk_by_category(spark, folder).orderBy("rank").collect()]
    assert got == want


def test_control_status_breakdown(spark, folder):
    groups = {}
    for c in sorted(rows(folder, "compliance_controls"), key=lambda c: c["control_id"]):
        k = (key(c["regulation"]), None if c["implementation_status"] is None else key(c["implementation_status"]))
        g = groups.setdefault(k, [c["regulation"], c["implementation_status"], 0])
        g[2] += 1
    want = sorted((tuple(g) for g in groups.values()), key=repr)
    got = sorted((tuple(r) for r in jobs.control_status_breakdown(spark, folder).collect()), key=repr)
    assert got == want


def test_orphans_and_domain(spark, folder):
    users = {u["user_id"] for u in rows(folder, "app_users")}
    cats = {c["category_id"] for c in rows(folder, "risk_categories")}
    want = set()
    for r in rows(folder, "risks"):
        for col, ref in (("category_id", cats), ("risk_owner_id", users), ("created_by", users)):
            if r[col] is not None and r[col] not in ref:
                want.add(("risks", col, r["risk_id"], r[col]))
    got = {tuple(r) for r in jobs.orphan_references(spark, folder).collect() if r["table_name"] == "risks"}
    assert got == want
    bad = {(r["risk_id"], str(r["probability"])) for r in rows(folder, "risks") if not 1 <= r["probability"] <= 5}
    got = {(r["row_key"], r["value"]) for r in jobs.domain_violations(spark, folder).collect()
           if r["column_name"] == "probability"}
    assert got == bad


def test_duplicate_keys(spark, folder):
    want = set()
    for table, col in (("app_users", "username"), ("app_users", "email"), ("risks", "risk_code")):
        seen = defaultdict(set)
        for r in rows(folder, table):
            if r[col] is not None:
                seen[key(r[col])].add(tuple(sorted(r.items(), key=lambda kv: kv[0]), ))
        for k, group in seen.items():
            if len(group) > 1:
                spellings = sorted(dict(g)[col] for g in group)
                want.add((table, col, spellings[0], len(group)))
    logs = defaultdict(set)
    for r in rows(folder, "audit_logs"):
        logs[r["log_id"]].add(tuple(r.values()))
    want |= {("audit_logs", "log_id", str(k), len(v)) for k, v in logs.items() if len(v) > 1}
    got = {tuple(r) for r in jobs.duplicate_keys(spark, folder).collect()
           if (r["table_name"], r["key_name"]) in {("app_users", "username"), ("app_users", "email"),
                                                   ("risks", "risk_code"), ("audit_logs", "log_id")}}
    assert got == want


def test_overdue_reviews(spark, folder):
    from datetime import date
    users = {u["user_id"]: u["full_name"] for u in rows(folder, "app_users")}
    want = {}
    for r in rows(folder, "risks"):
        st = r["status"]
        if st is None or key(st) in ("accepted", "closed") or r["review_date"] is None:
            continue
        if r["review_date"] < date(2025, 1, 1):
            want[r["risk_id"]] = ((date(2025, 1, 1) - r["review_date"]).days, users.get(r["risk_owner_id"]))
    got = {r["risk_id"]: (r["days_overdue"], r["owner_name"]) for r in jobs.overdue_reviews(spark, folder).collect()}
    assert got == want


def test_daily_activity(spark, folder):
    def cls(a):
        for needles, label in ((("RISK",), "risk"), (("CONTROL", "COMPLIANCE"), "compliance"), (("AUDIT",), "audit")):
            if any(n in a for n in needles):
                return label
        return "other"
    seen, events, users = set(), defaultdict(int), defaultdict(set)
    for e in rows(folder, "audit_logs"):
        if e["log_id"] in seen:
            continue
        seen.add(e["log_id"])
        k = (e["created_at"].date(), cls(e["action"]))
        events[k] += 1
        if e["user_id"] is not None:
            users[k].add(e["user_id"])
    want = {k: (n, len(users[k])) for k, n in events.items()}
    got = {(r["log_date"], r["activity_class"]): (r["events"], r["active_users"])
           for r in jobs.daily_activity(spark, folder).collect()}
    assert got == want
