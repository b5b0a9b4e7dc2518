"""Plain-Python, one-request-at-a-time models of the change batches, used as test oracles."""

from __future__ import annotations

import re
from datetime import date

STATUSES = {"Identified", "Assessed", "Treatment Planned", "Mitigating", "Accepted", "Closed"}


def risk_changes(changes: list[dict], risks: dict[int, str], ops=("status", "delete")) -> dict[int, tuple]:
    """seq -> (previous_status, new_status, applied, reject_reason)."""
    current = dict(risks)
    out = {}
    batch = changes if len(ops) == 2 else [c for c in changes if c["op"] in ops]
    for r in sorted(batch, key=lambda c: c["seq"]):
        rid, op = r["risk_id"], r["op"]
        if op == "status":
            if r["status"] not in STATUSES:
                out[r["seq"]] = (None, None, False, "invalid_status")
            elif rid is None or rid not in current:
                out[r["seq"]] = (None, None, False, "unknown_risk")
            else:
                out[r["seq"]] = (current[rid], r["status"], True, None)
                current[rid] = r["status"]
        elif op == "delete":
            if rid is None or rid not in current:
                out[r["seq"]] = (None, None, False, "unknown_risk")
            else:
                del current[rid]
                out[r["seq"]] = (None, None, True, None)
        else:
            out[r["seq"]] = (None, None, False, "invalid_op")
    return out


def mapping_requests(requests: list[dict], valid_risks: set, controls: set, mappings: list[tuple],
                     ops=("add", "remove"), final: dict | None = None) -> dict[int, tuple]:
    """seq -> (mapping_id, applied, reject_reason); mappings are (mapping_id, risk_id, control_id).

    ``final``, when given, receives the mapping table after the batch (id -> (risk, control)).
    """
    by_id = {m: (r, c) for m, r, c in mappings}
    by_pair = {(r, c): m for m, r, c in mappings}
    next_id = max(by_id, default=0)
    out = {}
    batch = requests if len(ops) == 2 else [q for q in requests if q["op"] in ops]
    for q in sorted(batch, key=lambda q: q["seq"]):
        rid, cid, mid = q["risk_id"], q["control_id"], q["mapping_id"]
        if q["op"] not in ("add", "remove"):
            out[q["seq"]] = (mid if q["op"] == "remove" else None, False, "invalid_op")
        elif rid not in valid_risks:
            out[q["seq"]] = (mid if q["op"] == "remove" else None, False, "unknown_risk")
        elif q["op"] == "add":
            if cid is None:
                out[q["seq"]] = (None, False, "control_required")
            elif (rid, cid) in by_pair:
                out[q["seq"]] = (None, False, "exists")
            elif cid not in controls:
                out[q["seq"]] = (None, False, "unknown_control")
            else:
                next_id += 1
                by_id[next_id] = (rid, cid)
                by_pair[(rid, cid)] = next_id
                out[q["seq"]] = (next_id, True, None)
        else:
            if mid is None:
                out[q["seq"]] = (None, False, "mapping_required")
            elif mid in by_id and by_id[mid][0] == rid:
                del by_pair[by_id.pop(mid)]
                out[q["seq"]] = (mid, True, None)
            else:
                out[q["seq"]] = (mid, False, "no_match")
    if final is not None:
        final.update(by_id)
    return out


def _strip(v):
    return (v or "").strip()


def _score(v):
    s = _strip(v)
    if not re.fullmatch(r"[+-]?[0-9]+", s):
        return None
    n = int(s)
    return n if 1 <= n <= 5 else None


def validate(sub: dict) -> tuple:
    """(title, probability, impact, treatment, review_date, reason)."""
    title = _strip(sub["risk_title"])
    p, i = _score(sub["probability"]), _score(sub["impact"])
    rd = _strip(sub["review_date"])
    parsed = None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", rd):
        try:
            parsed = date.fromisoformat(rd)
        except ValueError:
            parsed = None
    if len(title) < 5:
        reason = "title"
    elif _strip(sub["category_id"]) == "" or _strip(sub["risk_owner_id"]) == "":
        reason = "required"
    elif p is None or i is None:
        reason = "score"
    elif rd != "" and parsed is None:
        reason = "review_date"
    else:
        reason = None
    treatment = "Mitigate" if sub["treatment_type"] is None else _strip(sub["treatment_type"])
    return title, p, i, treatment, parsed, reason


def replay(queues: dict[str, list[dict]], risks: list[dict], categories: set, users: set, controls: set,
           mappings: list[tuple], login_result: dict[int, str]) -> dict[tuple, tuple]:
    """(queue, seq) -> (applied, reject_reason) for all queues applied in (requested_at, queue, seq) order."""
    rank = {"risk_submissions": 0, "risk_changes": 1, "mapping_requests": 2, "login_attempts": 3}
    history = sorted(((q["requested_at"], rank[name], q["seq"], name, q) for name, rows in queues.items()
                      for q in rows), key=lambda x: x[:3])
    status = {r["risk_id"]: r["status"] for r in risks}
    category = {r["risk_id"]: r["category_id"] for r in risks}
    next_risk = max(status, default=0)
    by_id = {m: (r, c) for m, r, c in mappings}
    by_pair = {(r, c): m for m, r, c in mappings}
    next_map = max(by_id, default=0)
    out = {}
    for _, _, seq, name, q in history:
        if name == "risk_submissions":
            reason = validate(q)[5]
            if reason is None:
                cat, owner = _strip(q["category_id"]), _strip(q["risk_owner_id"])
                if not re.fullmatch(r"[+-]?[0-9]+", cat) or int(cat) not in categories:
                    reason = "unknown_category"
                elif not re.fullmatch(r"[+-]?[0-9]+", owner) or int(owner) not in users:
                    reason = "unknown_owner"
            if reason is None:
                next_risk += 1
                status[next_risk] = "Identified"
                category[next_risk] = int(_strip(q["category_id"]))
            out[(name, seq)] = (reason is None, reason)
        elif name == "risk_changes":
            rid = q["risk_id"]
            if q["op"] == "status":
                if q["status"] not in STATUSES:
                    out[(name, seq)] = (False, "invalid_status")
                elif rid is None or rid not in status:
                    out[(name, seq)] = (False, "unknown_risk")
                else:
                    status[rid] = q["status"]
                    out[(name, seq)] = (True, None)
            elif q["op"] == "delete":
                if rid is None or rid not in status:
                    out[(name, seq)] = (False, "unknown_risk")
                else:
                    del status[rid]
                    for m in [m for m, (r, _) in by_id.items() if r == rid]:
                        del by_pair[by_id.pop(m)]
                    out[(name, seq)] = (True, None)
            else:
                out[(name, seq)] = (False, "invalid_op")
        elif name == "mapping_requests":
            rid, cid, mid = q["risk_id"], q["control_id"], q["mapping_id"]
            valid = rid in status and category.get(rid) in categories
            if q["op"] not in ("add", "remove"):
                res = (False, "invalid_op")
            elif not valid:
                res = (False, "unknown_risk")
            elif q["op"] == "add":
                if cid is None:
                    res = (False, "control_required")
                elif (rid, cid) in by_pair:
                    res = (False, "exists")
                elif cid not in controls:
                    res = (False, "unknown_control")
                else:
                    next_map += 1
                    by_id[next_map] = (rid, cid)
                    by_pair[(rid, cid)] = next_map
                    res = (True, None)
            elif mid is None:
                res = (False, "mapping_required")
            elif mid in by_id and by_id[mid][0] == rid:
                del by_pair[by_id.pop(mid)]
                res = (True, None)
            else:
                res = (False, "no_match")
            out[(name, seq)] = res
        else:
            outcome = login_result[seq]
            out[(name, seq)] = (outcome == "success", None if outcome == "success" else outcome)
    return out
