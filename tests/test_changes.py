"""Change batches against the one-at-a-time models, on the test tables and on made-up edge cases."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from riskspark.operators import changes
from riskspark.sources.tables import SCHEMAS
from tests import models


def _records(path):
    return pq.read_table(path).to_pylist()


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


@pytest.mark.parametrize("scale", ["small", "medium"])
@pytest.mark.parametrize("ops", [("status", "delete"), ("status",), ("delete",)])
def test_risk_changes_match_model(spark, request, scale, ops):
    d = request.getfixturevalue(scale)
    t = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{d}/{n}.parquet")
         for n in ("risk_changes", "risks", "risk_compliance_mapping", "audit_logs")}
    cs = changes.apply_risk_changes(t["risk_changes"], t["risks"], t["risk_compliance_mapping"], t["audit_logs"],
                                    ops=ops, bucket_width=4)
    got = {r["seq"]: (r["previous_status"], r["new_status"], r["applied"], r["reject_reason"])
           for r in cs.results.collect()}
    stored = {r["risk_id"]: r["status"] for r in _records(f"{d}/risks.parquet")}
    expected = models.risk_changes(_records(f"{d}/risk_changes.parquet"), stored, ops)
    assert got == expected


def test_hot_risk_chains_across_buckets(spark):
    # made-up requests: one risk receives most changes, spread over many seq buckets
    t0 = datetime(2024, 8, 1)
    risks = _frame(spark, "risks", [
        dict(risk_id=1, risk_code="RISK-2025-001", risk_title="Hot risk", probability=3, impact=3,
             status="Identified"),
        dict(risk_id=2, risk_code="RISK-2025-002", risk_title="Other", probability=1, impact=1, status=None)])
    statuses = ["Assessed", "Mitigating", "Closed", "bogus", "Accepted", "Identified"]
    rows = []
    for seq in range(1, 40):
        op = "delete" if seq == 35 else "status"
        rows.append(dict(seq=seq, user_id=7, requested_at=t0, op=op, risk_id=1 if seq % 5 else 2,
                         status=None if op == "delete" else statuses[seq % len(statuses)]))
    rows.append(dict(seq=50, user_id=7, requested_at=t0, op="rename", risk_id=1, status="Closed"))
    req = _frame(spark, "risk_changes", rows)
    empty_maps = spark.createDataFrame([], SCHEMAS["risk_compliance_mapping"])
    empty_logs = spark.createDataFrame([], SCHEMAS["audit_logs"])
    cs = changes.apply_risk_changes(req, risks, empty_maps, empty_logs, bucket_width=3)
    got = {r["seq"]: (r["previous_status"], r["new_status"], r["applied"], r["reject_reason"])
           for r in cs.results.collect()}
    assert got == models.risk_changes(rows, {1: "Identified", 2: None})
    events = cs.events.orderBy("log_id").collect()
    assert [e["log_id"] for e in events] == list(range(1, len(events) + 1))
    assert len(events) == sum(1 for v in got.values() if v[2])


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
@pytest.mark.parametrize("ops", [("add", "remove"), ("add",), ("remove",)])
def test_mapping_requests_match_model(spark, data_root, scale, ops):
    d = f"{data_root}/{scale}" if scale == "odd" else f"{data_root}/{ {'small': 'sf0.001', 'medium': 'sf0.01'}[scale] }"
    t = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{d}/{n}.parquet")
         for n in ("mapping_requests", "risks", "risk_categories", "compliance_controls",
                   "risk_compliance_mapping", "audit_logs")}
    cs = changes.apply_mapping_requests(t["mapping_requests"], t["risks"], t["risk_categories"],
                                        t["compliance_controls"], t["risk_compliance_mapping"], t["audit_logs"],
                                        ops=ops)
    got = {r["seq"]: (r["mapping_id"], r["applied"], r["reject_reason"]) for r in cs.results.collect()}
    cats = {r["category_id"] for r in _records(f"{d}/risk_categories.parquet")}
    valid = {r["risk_id"] for r in _records(f"{d}/risks.parquet") if r["category_id"] in cats}
    controls = {r["control_id"] for r in _records(f"{d}/compliance_controls.parquet")}
    maps = [(r["mapping_id"], r["risk_id"], r["control_id"]) for r in _records(f"{d}/risk_compliance_mapping.parquet")]
    expected = models.mapping_requests(_records(f"{d}/mapping_requests.parquet"), valid, controls, maps, ops)
    assert got == expected


def test_mapping_chain_remove_readd_remove(spark):
    # made-up batch: remove an original, re-add the pair, remove the re-added id, add again
    t0 = datetime(2024, 9, 1)
    risks = _frame(spark, "risks", [dict(risk_id=r, risk_code=f"R{r}", risk_title="t", probability=1, impact=1,
                                         category_id=1) for r in (1, 2, 3)])
    cats = _frame(spark, "risk_categories", [dict(category_id=1, category_name="c")])
    controls = _frame(spark, "compliance_controls", [dict(control_id=c, control_code=f"C{c}", control_name="n",
                                                          regulation="GDPR", is_active=c != 3) for c in (1, 2, 3)])
    maps = _frame(spark, "risk_compliance_mapping", [dict(mapping_id=10, risk_id=1, control_id=1),
                                                     dict(mapping_id=12, risk_id=2, control_id=2)])
    logs = spark.createDataFrame([], SCHEMAS["audit_logs"])
    reqs = [
        (1, "add", 1, 1, None), (2, "remove", 1, None, 10), (3, "add", 1, 1, None), (4, "add", 2, 3, None),
        (5, "remove", 1, None, 13), (6, "remove", 2, None, 14), (7, "remove", 1, None, 10), (8, "add", 1, 1, None),
        (9, "add", 3, 9, None), (10, "add", 3, None, None), (11, "remove", 3, None, None), (12, "remove", 2, None, 12),
        (13, "add", 2, 2, None), (14, "remove", 2, None, 17), (15, "remove", 1, None, 15), (16, "bogus", 1, 1, None),
        (17, "add", 4, 1, None), (18, "add", 1, 1, None),
    ]
    rows = [dict(seq=s, user_id=5, requested_at=t0, op=o, risk_id=r, control_id=c, mapping_id=m)
            for s, o, r, c, m in reqs]
    cs = changes.apply_mapping_requests(_frame(spark, "mapping_requests", rows), risks, cats, controls, maps, logs)
    got = {r["seq"]: (r["mapping_id"], r["applied"], r["reject_reason"]) for r in cs.results.collect()}
    final: dict = {}
    expected = models.mapping_requests(rows, {1, 2, 3}, {1, 2, 3}, [(10, 1, 1), (12, 2, 2)], final=final)
    assert got == expected
    table = sorted((r["mapping_id"], r["risk_id"], r["control_id"])
                   for r in cs.tables["risk_compliance_mapping"].collect())
    assert table == sorted((m, r, c) for m, (r, c) in final.items())
    applied = sum(1 for v in got.values() if v[1])
    assert cs.events.count() == applied


def _toggles(n: int) -> list[tuple]:
    """Made-up requests that map and unmap one pair ``n`` times, with repeats and another pair between them."""
    out, new_id = [], 12
    for i in range(n):
        out.append(("add", 1, 1, None))
        new_id += 1
        if i % 3 == 0:
            out.append(("add", 1, 1, None))
        if i % 5 == 0:
            out.append(("add", 2, 10 + i, None))
            new_id += 1
            out.append(("remove", 1, None, new_id - 1))
        else:
            out.append(("remove", 1, None, new_id))
    return out


def test_one_pair_toggles_many_times(spark):
    t0 = datetime(2024, 9, 1)
    risks = _frame(spark, "risks", [dict(risk_id=r, risk_code=f"R{r}", category_id=1) for r in (1, 2)])
    cats = _frame(spark, "risk_categories", [dict(category_id=1, category_name="c")])
    ids = [1, *range(10, 300)]
    controls = _frame(spark, "compliance_controls", [dict(control_id=c, control_code=f"C{c}") for c in ids])
    maps = _frame(spark, "risk_compliance_mapping", [dict(mapping_id=12, risk_id=2, control_id=1)])
    logs = spark.createDataFrame([], SCHEMAS["audit_logs"])
    tracker, jobs = spark.sparkContext.statusTracker(), {}
    for n in (20, 200):
        rows = [dict(seq=s, user_id=5, requested_at=t0, op=o, risk_id=r, control_id=c, mapping_id=m)
                for s, (o, r, c, m) in enumerate(_toggles(n), 1)]
        spark.sparkContext.setJobGroup(f"toggles-{n}", "")
        cs = changes.apply_mapping_requests(_frame(spark, "mapping_requests", rows), risks, cats, controls, maps, logs)
        got = {r["seq"]: (r["mapping_id"], r["applied"], r["reject_reason"]) for r in cs.results.collect()}
        jobs[n] = len(tracker.getJobIdsForGroup(f"toggles-{n}"))
        assert got == models.mapping_requests(rows, {1, 2}, set(ids), [(12, 2, 1)])
        assert sum(applied for _, applied, _ in got.values()) >= 2 * n
    spark.sparkContext.setJobGroup("tests", "")
    assert jobs[200] < 2 * jobs[20]


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_validation_matches_model(spark, data_root, scale):
    d = f"{data_root}/{ {'small': 'sf0.001', 'medium': 'sf0.01', 'odd': 'odd'}[scale] }"
    subs = spark.read.schema(SCHEMAS["risk_submissions"]).parquet(f"{d}/risk_submissions.parquet")
    got = {r["seq"]: (r["risk_title"], r["probability"], r["impact"], r["treatment_type"], r["review_date"],
                      r["reject_reason"]) for r in changes.validate_risks_report(subs).collect()}
    expected = {r["seq"]: models.validate(r) for r in _records(f"{d}/risk_submissions.parquet")}
    assert got == expected
