"""Account lockout against a one-attempt-at-a-time model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from riskspark.operators import access, lockouts
from riskspark.plans import pages
from riskspark.sources import snapshot
from riskspark.sources.tables import SCHEMAS, Tables

START = datetime(2024, 8, 1)


def replay(attempts: list[tuple], accounts: dict) -> dict:
    """seq -> (user_id, outcome, failed_count, locked_until); attempts are (seq, user_id, outcome, time)."""
    state = {user: [count or 0, None] for user, (count, _) in accounts.items()}
    out = {}
    for seq, user, outcome, at in sorted(attempts):
        if user is None:
            out[seq] = (None, outcome, None, None)
            continue
        now, barred = state[user], accounts[user][1]
        if now[1] is not None and at >= now[1]:
            now[:] = [0, None]
        if barred or now[1] is not None:
            outcome = "locked" if outcome in ("wrong_password", "success", "no_role") else outcome
        elif outcome == "wrong_password":
            now[0] += 1
            now[1] = at + timedelta(minutes=30) if now[0] >= 5 else None
        elif outcome == "success":
            now[0] = 0
        out[seq] = (user, outcome, *now)
    return out


def of_tables(spark, t: Tables) -> dict:
    """The model over stored tables, from the outcomes without lockout."""
    outcomes = access.login_outcomes(t.login_attempts, t.app_users, t.user_roles, t.app_roles)
    times = {r.seq: r.requested_at for r in t.login_attempts.collect()}
    accounts = {r.user_id: (r.failed_login_count, r.account_locked) for r in t.app_users.collect()}
    return replay([(r.seq, r.user_id, r.outcome, times[r.seq]) for r in outcomes.collect()], accounts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_attempts(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    want = of_tables(spark, t)
    for width in (1 << 16, 7):
        got = lockouts.login_lockouts(t.login_attempts, t.app_users, t.user_roles, t.app_roles, stretch_attempts=width)
        assert {r.seq: tuple(r)[1:] for r in got.collect()} == want


@pytest.fixture(scope="module")
def attacked(spark, scratch):
    """Made-up tables: account 1 gets most attempts, mostly failures, some with a clock that jumps."""
    rng = random.Random(4)
    users = [dict(user_id=i, username=f"user{i}", email=f"{i}@x", full_name="A", is_active=i != 5,
                  failed_login_count=[None, 0, 4, 9, 2, 0, 7][i], account_locked=[None, False, None, False, True, False, False][i])
             for i in range(1, 7)]
    attempts, at = [], START
    for seq in range(1, 3001):
        at += timedelta(seconds=rng.choice([1, 5, 60, 600]))
        jump = timedelta(minutes=rng.choice([0] * 30 + [-90, 45, 100_000]))
        user = rng.choice([1] * 12 + [2, 3, 4, 5, 6, 99])
        attempts.append(dict(seq=3 * seq, requested_at=at + jump, username=f"User{user} ", password_given=rng.random() > 0.02,
                             password_ok=rng.random() < (0.1 if seq % 900 < 600 else 0.5)))
    rows = {"app_users": users, "login_attempts": attempts, "user_roles": [dict(id=i, user_id=i, role_id=1) for i in (1, 2, 3, 4, 5)],
            "app_roles": [dict(role_id=1, role_name="admin")],
            "audit_logs": [dict(log_id=70, action="USER_LOGIN", created_at=START)]}
    for name, table in rows.items():
        spark.createDataFrame([[row.get(f.name) for f in SCHEMAS[name].fields] for row in table], SCHEMAS[name]).write.parquet(
            f"{scratch}/attacked/{name}.parquet")
    return Tables(spark, f"{scratch}/attacked")


@pytest.mark.parametrize("width", [10, 100, 1000, 100_000])
def test_one_account_has_most_attempts(spark, attacked, width):
    got = lockouts.login_lockouts(attacked.login_attempts, attacked.app_users, attacked.user_roles, attacked.app_roles,
                                  stretch_attempts=width)
    want = of_tables(spark, attacked)
    assert {r.seq: tuple(r)[1:] for r in got.collect()} == want
    assert sum(outcome == "locked" for _, outcome, _, _ in want.values()) > 100


def test_final_values_and_logged_locks(spark, attacked, scratch):
    rows, version = pages.login_lockouts(attacked, f"{scratch}/lockouts")
    want = of_tables(spark, attacked)
    locks = [seq for seq, (_, outcome, _, until) in sorted(want.items()) if outcome == "wrong_password" and until]
    times = {r.seq: r.requested_at for r in attacked.login_attempts.collect()}
    log = snapshot.read_audit(spark, version).orderBy("log_id").collect()
    assert [r.log_id for r in log] == list(range(70, 71 + len(locks)))  # the earlier event, then the new ones
    assert [(r.entity_id, r.created_at) for r in log[1:]] == [(want[seq][0], times[seq]) for seq in locks]
    last = {user: values for _, (user, *values) in sorted(want.items())}
    stored = {r.user_id: (r.failed_login_count, r.account_locked) for r in snapshot.read_published(spark, version, "app_users").collect()}
    assert stored == {i: (last[i][1], i == 4 or last[i][2] is not None) for i in range(1, 7)}
    assert rows.count() == len(want)
