"""Status history, reconciliation, seals and value spelling against plain Python versions."""

from __future__ import annotations

import hashlib
import json
import random
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from riskspark.operators import history
from riskspark.plans import load, pages
from riskspark.sources import snapshot
from riskspark.sources.conform import CANONICAL_VALUES, changed_values, normalise
from riskspark.sources.tables import SCHEMAS, Tables

START = datetime(2024, 8, 1)


def key(text: str | None) -> str | None:
    """Text without accents, trailing spaces and case."""
    if text is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
    return plain.rstrip(" ").lower()


def new_status(details: str | None) -> str | None:
    try:
        value = json.loads(details or "")
    except ValueError:
        return None
    status = value.get("new_status") if isinstance(value, dict) else None
    return status if isinstance(status, str) else None


def made_up_log() -> list[dict]:
    """Events of a few risks, one of them busy, with ties, late rows, copies and odd details."""
    rng = random.Random(9)
    actions = ["RISK_CREATED", "risk_created ", *["RISK_STATUS_UPDATED"] * 8, "Risk_Deleted", "USER_LOGIN", "RISK"]
    details = [json.dumps({"new_status": s}) for s in ("Assessed", "Closed", "Assessed", "Identified", "é\n")]
    details += [None, "{", "[1]", '{"new_status": 5}', '{"new_status": null}', '{"old": "x"}', '"new_status"']
    rows = []
    for log_id in range(1, 601):
        rows.append(dict(log_id=log_id, user_id=rng.choice([None, 1]), action=rng.choice(actions), entity_type="risks",
                         entity_id=rng.choice([1, 1, 1, 1, 2, 3, 4, None]), details=rng.choice(details), ip_address=None,
                         created_at=START + timedelta(hours=rng.randrange(900), microseconds=rng.choice([0, 0, 1200]))))
    rows += rng.choices(rows, k=40)
    rng.shuffle(rows)
    return rows


def frame(spark, name: str, rows: list[dict]):
    return spark.createDataFrame([[row.get(f.name) for f in SCHEMAS[name].fields] for row in rows], SCHEMAS[name])


def plain_history(rows: list[dict]) -> set[tuple]:
    latest = {}
    for r in sorted(rows, key=lambda r: r["log_id"]):
        action, status = key(r["action"]), new_status(r["details"])
        if r["entity_id"] is None or action not in ("risk_created", "risk_status_updated", "risk_deleted"):
            continue
        if action == "risk_status_updated" and status is None:
            continue
        latest[r["entity_id"], r["created_at"]] = {"risk_created": "Identified", "risk_deleted": None}.get(action, status)
    by_risk = defaultdict(list)
    for (risk, at), status in sorted(latest.items()):
        by_risk[risk].append((at, status))
    out = set()
    for risk, turns in by_risk.items():
        turns = [t for i, t in enumerate(turns) if t[1] != (turns[i - 1][1] if i else None)]
        for i, (at, status) in enumerate(turns):
            if status is not None:
                out.add((risk, status, at, turns[i + 1][0] if i + 1 < len(turns) else None))
    return out


@pytest.mark.parametrize("bucket", [3600, 86400, 10**7])
def test_status_history(spark, bucket):
    rows = made_up_log()
    got = [tuple(r) for r in history.risk_status_history(frame(spark, "audit_logs", rows), bucket).collect()]
    assert len(got) == len(set(got)) > 50
    assert set(got) == plain_history(rows)


def plain_findings(risks: list[dict], rows: list[dict]) -> set[tuple]:
    first, latest = min(r["created_at"] for r in rows), {}
    for r in sorted(rows, key=lambda r: (r["created_at"], r["log_id"])):
        action, status = key(r["action"]), new_status(r.get("details"))
        if r["entity_id"] is not None and (action in ("risk_created", "risk_deleted") or action == "risk_status_updated" and status is not None):
            latest[action, r["entity_id"]] = (r["log_id"], status)
    stored, out = {r["risk_id"]: r for r in risks}, set()
    for (action, risk), (log_id, status) in latest.items():
        if action == "risk_created" and risk not in stored and ("risk_deleted", risk) not in latest:
            out.add((risk, "risk_missing", log_id))
        if action == "risk_deleted" and risk in stored:
            out.add((risk, "deletion_not_applied", log_id))
        if action == "risk_status_updated" and risk in stored and stored[risk].get("status") != status:
            out.add((risk, "status_differs", log_id))
    for risk, r in stored.items():
        if r["created_at"] and r["created_at"] >= first and ("risk_created", risk) not in latest:
            out.add((risk, "creation_not_logged", None))
    return out


def test_reconciliation_finds_what_was_planted(spark):
    created = lambda i, **more: dict(dict(log_id=i, action="RISK_CREATED", entity_id=i, created_at=START), **more)
    log = [created(1), created(2), created(3), created(4), dict(created(9), log_id=40, action="risk_deleted"),
           created(5), dict(created(5), log_id=50, action="RISK_DELETED"),
           dict(created(3), log_id=31, action="RISK_STATUS_UPDATED", details='{"new_status": "Closed"}'),
           dict(created(4), log_id=41, action="RISK_STATUS_UPDATED", details='{"new_status": "Assessed"}')]
    risks = [dict(risk_id=i, status="Assessed", created_at=START) for i in (2, 3, 4, 5, 6)]
    risks.append(dict(risk_id=7, created_at=START - timedelta(days=1)))
    got = {tuple(r) for r in history.reconcile_audit(frame(spark, "risks", risks), frame(spark, "audit_logs", log + log[:3])).collect()}
    assert got == {(1, "risk_missing", 1), (3, "status_differs", 31), (5, "deletion_not_applied", 50), (6, "creation_not_logged", None)}
    assert got == plain_findings(risks, log)


def plain_seals(rows: list[dict]) -> list[tuple]:
    days, seal, out = defaultdict(dict), "", []
    for r in rows:
        texts = [None if r[f.name] is None else r[f.name].strftime("%Y-%m-%d %H:%M:%S.%f") if f.name == "created_at" else str(r[f.name])
                 for f in SCHEMAS["audit_logs"].fields]
        whole = "".join("-" if t is None else f"{len(t)}:{t}" for t in texts)
        days[r["created_at"].date()][r["log_id"]] = hashlib.sha256(whole.encode()).hexdigest()
    for day, events in sorted(days.items()):
        seal = hashlib.sha256((seal + "".join(events[i] for i in sorted(events))).encode()).hexdigest()
        out.append((day, len(events), seal))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_values_take_their_canonical_spelling(spark, data_root, scratch, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    rows, version = load.normalise_values(t, f"{scratch}/normalised-{folder}")
    want = set()
    for name in {name for name, _ in CANONICAL_VALUES}:
        columns = [c for n, c in CANONICAL_VALUES if n == name]
        stored = t.get(name).select(SCHEMAS[name].fields[0].name, *columns).collect()
        for row in stored:
            for column in columns:
                for value in CANONICAL_VALUES[name, column]:
                    if key(row[column]) == key(value) and row[column] != value:
                        want.add((name, column, row[0], row[column], value))
        written = snapshot.read_published(spark, version, name)
        assert changed_values(written, name).count() == 0
        assert written.count() == len(stored)
        assert normalise(t.get(name), name).exceptAll(written).count() == 0
    got = [tuple(r) for r in rows.collect()]
    assert len(got) == len(set(got)) > 0
    assert set(got) == want


def test_register_page_counts_its_levels_and_records_the_view(spark, small, scratch):
    t = Tables(spark, small)
    rows, version = pages.risk_register_page(t, f"{scratch}/register", viewer=t.app_users.first().username)
    shown = rows.collect()
    assert len(shown) > 0 and [r.rank for r in sorted(shown, key=lambda r: r.rank)] == list(range(1, len(shown) + 1))
    assert all(r.level_count == sum(other.risk_level == r.risk_level for other in shown) for r in shown)
    event = snapshot.appended_audit(spark, version).first()
    assert (event.action, json.loads(event.details)["risk_count"]) == ("RISK_REGISTER_VIEWED", len(shown))
    assert snapshot.read_audit(spark, version).count() == t.audit_logs.count() + 1
