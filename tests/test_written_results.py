"""What jobs write, on small tables made up for these tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from riskspark.functions.timefmt import ISO_STYLE, fmt, micros
from riskspark.operators import changes
from riskspark.plans.sql import sql_access
from riskspark.sources.tables import SCHEMAS, Tables, require_schema

AT = datetime(2024, 3, 10, 2, 30)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([[row.get(f.name) for f in schema.fields] for row in rows], schema)


def mapping_batch(spark, requests, mappings):
    risks = table(spark, "risks", [{"risk_id": 1, "category_id": 1, "risk_code": "RISK-2025-001"}])
    categories = table(spark, "risk_categories", [{"category_id": 1, "category_name": "a"}])
    controls = table(spark, "compliance_controls", [{"control_id": 5, "control_code": "c"}])
    logs = table(spark, "audit_logs", [{"log_id": 1, "action": "x", "created_at": AT}])
    rows = [{"requested_at": AT, "risk_id": 1, "seq": i, **r} for i, r in enumerate(requests, 1)]
    done = changes.apply_mapping_requests(table(spark, "mapping_requests", rows), risks, categories, controls,
                                          table(spark, "risk_compliance_mapping", mappings), logs)
    reasons = [r.reject_reason for r in done.results.orderBy("seq").collect()]
    return reasons, sorted(r.mapping_id for r in done.tables["risk_compliance_mapping"].collect())


def test_removal_deletes_only_the_named_mapping(spark):
    twice = [{"mapping_id": i, "risk_id": 1, "control_id": 5} for i in (10, 11)]
    remove = [{"op": "remove", "mapping_id": 10}]
    add = [{"op": "add", "control_id": 5}]
    assert mapping_batch(spark, remove + add, twice) == ([None, "exists"], [11])
    both = remove + [{"op": "remove", "mapping_id": 11}] + add
    assert mapping_batch(spark, both, twice) == ([None, None, None], [12])
    assert mapping_batch(spark, remove * 2, twice) == ([None, "no_match"], [11])


def test_mapped_pair_exists_even_if_its_control_is_unknown(spark):
    stored = [{"mapping_id": 10, "risk_id": 1, "control_id": 99}]
    asked = [{"op": "add", "control_id": 99}, {"op": "add", "control_id": 98}]
    assert mapping_batch(spark, asked, stored) == (["exists", "unknown_control"], [10])


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = spark.createDataFrame([[AT]], "at timestamp_ntz")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shown, style, number = row.select(fmt("at", ISO_STYLE), fmt("at", "dd MMM yyyy, HH:mm"), micros("at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (shown, style) == ("2024-03-10T02:30:00", "10 Mar 2024, 02:30")
    assert number == (AT - datetime(1970, 1, 1)).total_seconds() * 1e6


def test_sql_access_refuses_statements_that_write(spark, tmp_path, small):
    tables, out = Tables(spark, small), tmp_path / "out"
    for query in (f"WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT * FROM a",
                  f"FROM risks INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT risk_id"):
        with pytest.raises(ValueError):
            sql_access(tables, query)
    assert not out.exists()
    assert sql_access(tables, "WITH a AS (SELECT 1 AS x) SELECT x FROM a ORDER BY x;").first().x == 1
    assert sql_access(tables, "FROM risks SELECT count(*) AS n").first().n > 0


def test_a_renamed_column_fails_the_schema_check(spark, tmp_path):
    risks = table(spark, "risks", [{"risk_id": 1}])
    risks.write.parquet(f"{tmp_path}/good/risks.parquet")
    risks.withColumn("state", F.col("status")).drop("status").write.parquet(f"{tmp_path}/bad/risks.parquet")
    require_schema(spark, f"{tmp_path}/good", "risks")
    with pytest.raises(ValueError, match="status"):
        require_schema(spark, f"{tmp_path}/bad", "risks")
    assert Tables(spark, f"{tmp_path}/good").risks.count() == 1
    with pytest.raises(ValueError, match="status"):
        Tables(spark, f"{tmp_path}/bad").risks
