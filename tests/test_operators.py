"""Edge cases of the read-side operators, on small frames built here."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskspark.functions.labels import activity_class, trail_class
from riskspark.functions.scoring import risk_code
from riskspark.functions.text import preview
from riskspark.operators import compliance, risks
from riskspark.operators.sequence import lag_in_groups, number_rows, top_distinct
from riskspark.sources.tables import SCHEMAS

AS_OF = datetime(2025, 1, 1)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_all_score_pairs(spark):
    rows = [dict(risk_id=p * 10 + i, probability=p, impact=i) for p in range(1, 6) for i in range(1, 6)]
    counts = {r["risk_level"]: r["risk_count"] for r in risks.risk_level_counts(frame(spark, "risks", rows)).collect()}
    assert counts == {"High": 4, "Medium": 11, "Low": 10}


def test_open_statuses(spark):
    statuses = ["Accepted", "Closed", None, "closed ", " Closed", "Implemented", "assessed"]
    rows = [dict(risk_id=i, probability=5, impact=5, status=s) for i, s in enumerate(statuses)]
    r = frame(spark, "risks", rows)
    summary = risks.risk_summary(r).first()
    assert summary["total_risks"] == 7 and summary["open_risks"] == 3
    assert summary["avg_risk_score"] == 25.0
    assert [x["risk_id"] for x in risks.top_high_risks(r, 3).collect()] == [0, 1, 2]
    assert [x["risk_id"] for x in risks.open_findings(r).collect()] == [6]


def test_compliance_rounding_paths(spark):
    rows, cid = [], 0
    for reg, impl, total in (("A", 1, 16), ("B", 1, 8), ("C", 373, 500), ("D", 149, 200)):
        for k in range(total):
            cid += 1
            rows.append(dict(control_id=cid, control_code="c", control_name="n", regulation=reg,
                             implementation_status="Implemented" if k < impl else "In Progress", is_active=True))
    c = frame(spark, "compliance_controls", rows)
    pct = {r["regulation"]: r["compliance_pct"] for r in compliance.compliance_by_framework(c).collect()}
    whole = {r["regulation"]: (r["pct"], r["band"]) for r in compliance.framework_scorecard(c).collect()}
    assert pct == {"A": 6.3, "B": 12.5, "C": 74.6, "D": 74.5}
    assert whole == {"A": (6, "low"), "B": (12, "low"), "C": (75, "high"), "D": (74, "medium")}


def test_regulation_spellings_merge(spark):
    rows = [dict(control_id=1, control_code="a", control_name="n", regulation="GDPR", is_active=True,
                 implementation_status="implemented"),
            dict(control_id=2, control_code="b", control_name="n", regulation="GDPR ", is_active=True,
                 implementation_status="Implemented"),
            dict(control_id=3, control_code="c", control_name="n", regulation="gdpr", is_active=None),
            dict(control_id=4, control_code="d", control_name="n", regulation="pci-dss v4.0", is_active=True)]
    c = frame(spark, "compliance_controls", rows)
    got = {r["regulation"]: (r["total_controls"], r["implemented"])
           for r in compliance.compliance_by_framework(c).collect()}
    assert got == {"GDPR": (2, 2), "pci-dss v4.0": (1, 0)}
    fam = {r["regulation"]: r["family"] for r in compliance.framework_labels(c).collect()}
    assert fam["pci-dss v4.0"] == "rbi" and fam["GDPR "] == "gdpr"
    assert compliance.filter_framework(c, "GDPR").count() == 1


def test_inactive_mapped_control(spark):
    r = frame(spark, "risks", [dict(risk_id=1, probability=5, impact=5)])
    c = frame(spark, "compliance_controls", [
        dict(control_id=1, control_code="a", control_name="n", regulation="GDPR", is_active=False),
        dict(control_id=2, control_code="b", control_name="n", regulation="GDPR", is_active=True),
        dict(control_id=3, control_code="c", control_name="n", regulation="GDPR", is_active=True)])
    m = frame(spark, "risk_compliance_mapping", [dict(mapping_id=1, risk_id=1, control_id=1)])
    assert compliance.mapped_controls(m, c).count() == 1
    assert sorted(x["control_id"] for x in compliance.available_controls(r, c, m, [1, 1, 9]).collect()) == [2, 3]
    counts = compliance.risk_mapping_counts(r, m, c).first()
    assert (counts["mapped_controls"], counts["available_controls"], counts["available_badge"]) == (1, 2, 1)
    assert compliance.uncovered_high_risks(r, m, c).count() == 1


def test_code_padding_and_preview(spark):
    df = spark.createDataFrame([(7, "x" * 120), (999, "y" * 121), (1000, None)], "id long, t string")
    out = df.select(risk_code("id").alias("c"), preview("t").alias("p")).collect()
    assert [r["c"] for r in out] == ["RISK-2025-007", "RISK-2025-999", "RISK-2025-1000"]
    assert out[0]["p"] == "x" * 120 and out[1]["p"] == "y" * 120 + "…" and out[2]["p"] is None


def test_action_classes(spark):
    df = spark.createDataFrame([("AUDIT_LOG_EXPORTED",), ("AUDIT_TRAIL_VIEWED",), ("MERCHANT_KYC_COMPLETED",),
                                ("risk_created",)], "action string")
    got = {r[0]: (r[1], r[2]) for r in df.select("action", activity_class("action"), trail_class("action")).collect()}
    assert got == {"AUDIT_LOG_EXPORTED": ("audit", "export"), "AUDIT_TRAIL_VIEWED": ("audit", "other"),
                   "MERCHANT_KYC_COMPLETED": ("other", "compliance"), "risk_created": ("other", "other")}


def test_number_rows_matches_row_number(spark, medium):
    logs = spark.read.parquet(f"{medium}/audit_logs.parquet").select("log_id", "created_at").dropDuplicates(["log_id"])
    order = [F.col("created_at").desc(), F.col("log_id").asc()]
    ours = number_rows(logs, order, out="n", start=5, num_buckets=7)
    ref = logs.withColumn("m", F.row_number().over(Window.orderBy(*order)) + 4)
    assert ours.join(ref, "log_id").where(F.col("n") != F.col("m")).count() == 0
    assert ours.count() == ref.count()


def test_lag_in_groups_with_hot_key(spark):
    rows = [(1 if i % 4 else 2, i, f"s{i}") for i in range(1, 200)]
    df = spark.createDataFrame(rows, "k long, seq long, v string")
    ours = lag_in_groups(df, ["k"], "seq", "v", "prev", bucket_width=5)
    ref = df.withColumn("want", F.lag("v").over(Window.partitionBy("k").orderBy("seq")))
    joined = ours.join(ref.select("seq", "want"), "seq")
    assert joined.where(~F.col("prev").eqNullSafe(F.col("want"))).count() == 0


def test_top_distinct_collapses_copies(spark):
    rows = [(i, i // 2) for i in range(100)] * 3
    df = spark.createDataFrame(rows, "log_id long, t long")
    top = top_distinct(df, "log_id", [F.col("t").desc(), F.col("log_id").desc()], 10).collect()
    assert [r["log_id"] for r in top] == list(range(99, 89, -1))


def test_category_names_merge(spark):
    cats = frame(spark, "risk_categories", [dict(category_id=1, category_name="Fraud"),
                                            dict(category_id=2, category_name="fraud "),
                                            dict(category_id=3, category_name="Cyber")])
    r = frame(spark, "risks", [dict(risk_id=i, category_id=c, probability=2, impact=c)
                               for i, c in enumerate([1, 2, 2, 3, None, 99])])
    got = [(x["category_name"], x["risk_count"], x["max_score"], x["rank"])
           for x in risks.risk_by_category(r, cats).orderBy("rank").collect()]
    assert got == [("Fraud", 3, 4, 1), ("Cyber", 1, 6, 2)]
    ranked = [x["category_id"] for x in risks.list_categories(cats).orderBy("rank").collect()]
    assert ranked == [3, 1, 2]


def _python_key(s):
    import unicodedata
    return "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).rstrip(" ").lower()


def test_fold_key_matches_decomposition(spark, data_root):
    import pyarrow.parquet as pq
    from riskspark.functions.text import fold
    names = [r["full_name"] for r in pq.read_table(f"{data_root}/odd/app_users.parquet").to_pylist()]
    names += ["Łukasz", "Ø", "Ōta ", "straße", "ﬁne", "é", " x "]  # made-up spellings
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["k"] for r in df.select("n", fold("n").alias("k")).collect()}
    multi = {"ﬁne"}  # decomposes into two characters; left as is by the key
    assert all(got[n] == _python_key(n) for n in names if n not in multi)


def test_user_directory_order(spark, data_root):
    import pyarrow.parquet as pq
    from riskspark.operators.access import list_users
    path = f"{data_root}/sf0.01/app_users.parquet"
    users = spark.read.schema(SCHEMAS["app_users"]).parquet(path)
    got = [r["user_id"] for r in list_users(users).orderBy("rank").collect()]
    rows = [r for r in pq.read_table(path).to_pylist() if r["is_active"] is True]
    assert got == [r["user_id"] for r in sorted(rows, key=lambda r: (_python_key(r["full_name"]), r["user_id"]))]


def test_resolve_keys_strict_and_lenient(spark):
    from riskspark.operators.quality import UnresolvedKeys, resolve_keys
    dim = spark.createDataFrame([("a", 1), ("b", 2), ("b", 5)], "code string, id long")
    rows = spark.createDataFrame([("a", 10), ("b", 11), ("z", 12)], "code string, n long")
    lenient = {r["n"]: r["id"] for r in resolve_keys(rows, dim, "code", "id", strict=False).collect()}
    assert lenient == {10: 1, 11: 5}
    with pytest.raises(UnresolvedKeys):
        resolve_keys(rows, dim, "code", "id", strict=True)


def test_number_rows_with_coalesced_ranges(spark, medium):
    logs = spark.read.parquet(f"{medium}/audit_logs.parquet").select("log_id", "created_at").distinct()
    order = [F.col("created_at").asc(), F.col("log_id").desc()]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        ours = number_rows(logs, order, out="n")
        ref = logs.withColumn("m", F.row_number().over(Window.orderBy(*order)))
        assert ours.join(ref, ["log_id", "created_at"]).where(F.col("n") != F.col("m")).count() == 0
        assert ours.count() == ref.count() == ours.select("n").distinct().count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_label_styles(spark):
    from riskspark.functions.text import css_label, title_label, underscores_to_spaces
    df = spark.createDataFrame([("RISK_STATUS_UPDATED", "Treatment Planned")], "a string, s string")
    row = df.select(title_label("a").alias("t"), underscores_to_spaces("a").alias("u"), css_label("s").alias("c")).first()
    assert (row["t"], row["u"], row["c"]) == ("Risk Status Updated", "RISK STATUS UPDATED", "treatment-planned")


def test_versions_and_appended_log(spark, scratch):
    import os

    from riskspark.sources import snapshot
    root = os.path.join(scratch, "versions")
    assert snapshot.latest_version(spark, root, "things") is None
    first = snapshot.publish(spark, root, "things", {"t": spark.range(3).withColumnRenamed("id", "thing_id")})
    incomplete = snapshot.Version(spark, root, "things")
    incomplete.write("t", spark.range(5))  # never committed: readers must not see it
    assert snapshot.latest_version(spark, root, "things") == first
    assert snapshot.high_water_mark(spark, first, "t") == 2
    logs = spark.createDataFrame([dict(log_id=1, action="A", created_at=AS_OF)], SCHEMAS["audit_logs"])
    snapshot.append_audit(spark, root, logs)
    snapshot.append_audit(spark, root, logs.withColumn("log_id", F.lit(2).cast("long")))
    assert sorted(r["log_id"] for r in snapshot.appended_audit(spark, root).collect()) == [1, 2]


def test_top_distinct_widens_past_many_copies(spark):
    # made-up log: each of the five newest events is redelivered ten times
    rows = [(i, i) for i in range(100)] + [(i, i) for i in range(95, 100) for _ in range(9)]
    df = spark.createDataFrame(rows, "log_id long, t long")
    top = top_distinct(df, "log_id", [F.col("t").desc(), F.col("log_id").desc()], 7).collect()
    assert [r["log_id"] for r in top] == [99, 98, 97, 96, 95, 94, 93]
