"""The audit export: one header row, newest first, and every value survives a CSV round trip."""

from __future__ import annotations

import csv
import glob
import io
import os
from datetime import datetime, timedelta

from riskspark.plans import pages
from riskspark.sources.tables import SCHEMAS


class _Tables:
    log_root = log_path = None

    def __init__(self, **frames):
        self.__dict__.update(frames)


def test_csv_round_trip(spark, scratch):
    t0 = datetime(2024, 12, 30, 8, 0, 0)
    # made-up audit rows with awkward details text
    texts = ['plain', 'comma, inside', 'quote " inside', 'line\nbreak', 'crlf\r\nbreak', 'ünïcødé — ✓', '', None,
             '{"a": "b, c"}', '  padded  ']
    logs = [dict(log_id=i + 1, user_id=(1 if i % 3 else None), action="RISK_CREATED", entity_type="risks",
                 entity_id=i, details=texts[i % len(texts)], ip_address="10.0.0.1", created_at=t0 + timedelta(hours=i))
            for i in range(40)]
    logs.append(dict(logs[39]))  # a redelivered copy
    tables = _Tables(
        audit_logs=spark.createDataFrame(logs, SCHEMAS["audit_logs"]).repartition(5),
        app_users=spark.createDataFrame([dict(user_id=1, username="ana", email="a@x", full_name="Ana, \"A\"",
                                              job_title="Lead")], SCHEMAS["app_users"]),
        user_roles=spark.createDataFrame([dict(id=1, user_id=1, role_id=1)], SCHEMAS["user_roles"]),
        app_roles=spark.createDataFrame([dict(role_id=1, role_name="admin")], SCHEMAS["app_roles"]),
    )
    rows, version = pages.audit_export(tables, os.path.join(scratch, "export-test"), as_of=datetime(2025, 1, 1),
                                       days=30)
    parts = sorted(glob.glob(os.path.join(version, "csv", "part-*")))
    raw = b"".join(open(p, "rb").read() for p in parts).decode("utf-8")
    parsed = list(csv.reader(io.StringIO(raw, newline="")))
    assert parsed[0] == pages.EXPORT_HEADERS
    body = parsed[1:]
    expected = rows.collect()
    assert len(body) == len(expected) == 40
    for line, row in zip(body, expected):
        want = ["" if v is None else str(v) for v in row]
        assert line == want
    assert [int(line[0]) for line in body] == sorted((int(line[0]) for line in body), reverse=True)
    assert raw.count("\r\n") >= len(body)
