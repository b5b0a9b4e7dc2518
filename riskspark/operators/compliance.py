"""Controls, regulations and risk-to-control coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.labels import compliance_band, framework_family, framework_short_name
from riskspark.functions.scoring import risk_level, risk_score
from riskspark.functions.text import fold, fold_eq, fold_in
from riskspark.operators.risks import ids_frame
from riskspark.operators.sequence import rank_column

CATALOG_COLUMNS = ["control_id", "control_code", "control_name", "control_description", "regulation",
                   "control_category", "implementation_status", "last_tested", "is_mandatory"]


def active(controls: DataFrame) -> DataFrame:
    """Controls whose is_active is true (NULL counts as inactive)."""
    return controls.where(F.col("is_active") == F.lit(True))


def control_catalog(controls: DataFrame) -> DataFrame:
    """Active controls ranked by regulation and code (case/accent/trailing-space blind), then id."""
    return rank_column(active(controls).select(*CATALOG_COLUMNS),
                       [fold("regulation").asc_nulls_last(), fold("control_code").asc_nulls_last(),
                        F.col("control_id").asc()])


def filter_framework(controls: DataFrame, regulation: str = "all") -> DataFrame:
    """Active controls of one regulation, matched exactly; 'all' keeps every active control."""
    kept = active(controls)
    if regulation != "all":
        kept = kept.where(F.col("regulation") == F.lit(regulation))
    return kept.select("control_id", "regulation")


def search_controls(controls: DataFrame, text: str = "") -> DataFrame:
    """Active controls whose 'code name regulation' text contains ``text`` case-insensitively."""
    kept = active(controls)
    if text:
        haystack = F.lower(F.concat_ws(" ", F.coalesce("control_code", F.lit("")),
                                       F.coalesce("control_name", F.lit("")), F.coalesce("regulation", F.lit(""))))
        kept = kept.where(F.instr(haystack, F.lit(text.lower())) > 0)
    return kept.select("control_id", "control_code", "control_name", "regulation")


def mapped_controls(mappings: DataFrame, controls: DataFrame, ids=None) -> DataFrame:
    """Mappings with their control's code, name and regulation, inactive controls included."""
    maps = mappings
    if ids is not None:
        maps = maps.join(ids_frame(mappings.sparkSession, ids), "risk_id", "left_semi")
    ctl = controls.select("control_id", "control_code", "control_name", "regulation")
    return maps.join(ctl, "control_id").select("mapping_id", "risk_id", "mapping_type", "mapped_at", "control_id",
                                              "control_code", "control_name", "regulation")


def available_controls(risks: DataFrame, controls: DataFrame, mappings: DataFrame, ids) -> DataFrame:
    """For each listed risk, the active controls it is not mapped to.

    The output is one row per (risk, control) pair, so the caller bounds it
    with the list of risks; it is a product of that list with the active
    controls, minus the existing pairs.
    """
    chosen = risks.join(ids_frame(risks.sparkSession, ids).distinct(), "risk_id", "left_semi").select("risk_id")
    ctl = active(controls).select("control_id", "control_code", "control_name", "regulation")
    pairs = chosen.crossJoin(ctl)
    taken = mappings.select("risk_id", "control_id")
    return pairs.join(taken, ["risk_id", "control_id"], "left_anti")


def risk_control_pairs(risks: DataFrame, mappings: DataFrame, controls: DataFrame) -> DataFrame:
    """Every mapping whose risk and control exist, as (risk title, control code, regulation)."""
    return (mappings.select("mapping_id", "risk_id", "control_id")
            .join(risks.select("risk_id", "risk_title"), "risk_id")
            .join(controls.select("control_id", "control_code", "regulation"), "control_id")
            .select("mapping_id", "risk_title", "control_code", "regulation"))


def _mapping_counts(mappings: DataFrame) -> DataFrame:
    # aggregate before joining: one row per control instead of one per mapping
    return mappings.groupBy("control_id").agg(F.count(F.lit(1)).alias("_n"))


def control_risk_counts(controls: DataFrame, mappings: DataFrame) -> DataFrame:
    """Mapped-risk count of each active control, 0 if none."""
    return (active(controls).select("control_id").join(_mapping_counts(mappings), "control_id", "left")
            .select("control_id", F.coalesce("_n", F.lit(0)).cast("long").alias("risk_count")))


def existing_mappings(requests: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add requests whose (risk, control) pair is already mapped before the batch."""
    adds = requests.where(F.col("op") == "add").select("seq", "risk_id", "control_id")
    return adds.join(mappings.select("risk_id", "control_id", "mapping_id"), ["risk_id", "control_id"]).select(
        "seq", "risk_id", "control_id", "mapping_id")


def risk_mapping_counts(risks: DataFrame, mappings: DataFrame, controls: DataFrame) -> DataFrame:
    """Per risk: mapped controls, active controls still available, and the screen's badge figure."""
    ctl = controls.select("control_id", (F.col("is_active") == F.lit(True)).alias("_active"))
    per_risk = (mappings.select("risk_id", "control_id").join(ctl, "control_id")
                .groupBy("risk_id").agg(F.count(F.lit(1)).alias("_mapped"),
                                        F.count_if(F.coalesce("_active", F.lit(False))).alias("_mapped_active")))
    total_active = active(controls).agg(F.count(F.lit(1)).alias("_total"))
    return (risks.select("risk_id").join(per_risk, "risk_id", "left").crossJoin(F.broadcast(total_active))
            .select("risk_id",
                    F.coalesce("_mapped", F.lit(0)).cast("long").alias("mapped_controls"),
                    (F.col("_total") - F.coalesce("_mapped_active", F.lit(0))).cast("long").alias("available_controls"),
                    (F.col("_total") - F.coalesce("_mapped", F.lit(0))).cast("long").alias("available_badge")))


def uncovered_high_risks(risks: DataFrame, mappings: DataFrame, controls: DataFrame) -> DataFrame:
    """High risks with no mapping to an active control."""
    high = (risks.withColumn("risk_score", risk_score()).where(risk_level("risk_score") == "High")
            .select("risk_id", "risk_code", "risk_score", "status"))
    covered = mappings.select("risk_id", "control_id").join(active(controls).select("control_id"), "control_id")
    return high.join(covered.select("risk_id"), "risk_id", "left_anti")


def control_gaps(controls: DataFrame, mappings: DataFrame, risks: DataFrame) -> DataFrame:
    """Active controls not yet implemented, with the number and highest score of the open risks that rely on them.

    A risk is open unless it is accepted, closed or has no status, and counts once for a
    control however often it is mapped to it.
    """
    score = risk_score()
    open_risks = risks.where(F.coalesce(~fold_in("status", ("Accepted", "Closed")), F.lit(False))).select(
        "risk_id", score.alias("_score"), (risk_level(score) == "High").alias("_high"))
    per_control = (mappings.select("control_id", "risk_id").distinct().join(open_risks, "risk_id").groupBy("control_id")
                   .agg(F.count(F.lit(1)).alias("_open"), F.count_if("_high").alias("_high"), F.max("_score").alias("max_score")))
    gaps = active(controls).where(~F.coalesce(_is_implemented(), F.lit(False)))
    return gaps.join(per_control, "control_id", "left").select(
        "control_id", "control_code", "control_name", "regulation", "implementation_status", "next_review",
        F.coalesce("_open", F.lit(0)).cast("long").alias("open_risks"),
        F.coalesce("_high", F.lit(0)).cast("long").alias("high_risks"), F.col("max_score").cast("int").alias("max_score"))


def _is_implemented() -> Column:
    return F.coalesce(fold_eq("implementation_status", "Implemented"), F.lit(False))


def _framework_counts(controls: DataFrame) -> DataFrame:
    # plain pre-aggregation on the stored spellings, then the case/accent-blind grouping on few rows
    raw = (active(controls).groupBy("regulation", "implementation_status")
           .agg(F.count(F.lit(1)).alias("_n"), F.min("control_id").alias("_first")))
    raw = raw.withColumn("_impl", F.when(_is_implemented(), F.col("_n")).otherwise(F.lit(0)))
    by_spelling = raw.groupBy("regulation").agg(F.sum("_n").alias("_n"), F.sum("_impl").alias("_impl"),
                                               F.min("_first").alias("_first"))
    return by_spelling.groupBy(fold("regulation").alias("_reg")).agg(
        F.min_by("regulation", "_first").alias("regulation"),
        F.sum("_n").cast("long").alias("total_controls"),
        F.sum("_impl").cast("long").alias("implemented"))


def _round_half_up(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer (num, den >= 0, exact in longs)."""
    return F.floor((num * 2 + den) / (den * 2)).cast("long")


def compliance_by_framework(controls: DataFrame) -> DataFrame:
    """Per regulation over active controls: total, implemented and the percentage to one decimal.

    The percentage is rounded to four decimals and then to one, half away
    from zero, computed exactly in integers.
    """
    counts = _framework_counts(controls)
    impl, total = F.col("implemented"), F.col("total_controls")
    four = _round_half_up(impl * F.lit(1_000_000), total)   # percent x 10^4
    one = _round_half_up(four, F.lit(1000))                    # percent x 10
    return counts.select("regulation", "total_controls", "implemented",
                         (one.cast("double") / F.lit(10.0)).alias("compliance_pct"))


def framework_scorecard(controls: DataFrame) -> DataFrame:
    """Per regulation: whole percentage (halves to even), colour band and framework family."""
    counts = _framework_counts(controls)
    num, den = F.col("implemented") * F.lit(100), F.col("total_controls")
    q, r = F.floor(num / den).cast("long"), num % den
    pct = (F.when(r * 2 > den, q + 1).when((r * 2 == den) & (q % 2 == 1), q + 1).otherwise(q)).cast("int")
    return counts.select("regulation", "total_controls", "implemented", pct.alias("pct")).select(
        "regulation", "total_controls", "implemented", "pct", compliance_band("pct").alias("band"),
        framework_family("regulation").alias("family"))


def total_active_controls(controls: DataFrame) -> DataFrame:
    return active(controls).agg(F.count(F.lit(1)).alias("total_active_controls"))


def control_status_breakdown(controls: DataFrame) -> DataFrame:
    """Controls per (regulation, status), inactive included, both grouped case/accent/space blind."""
    raw = (controls.groupBy("regulation", "implementation_status")
           .agg(F.count(F.lit(1)).alias("_n"), F.min("control_id").alias("_first")))
    grouped = raw.groupBy(fold("regulation").alias("_reg"), fold("implementation_status").alias("_st")).agg(
        F.min_by("regulation", "_first").alias("regulation"),
        F.min_by("implementation_status", "_first").alias("implementation_status"),
        F.sum("_n").cast("long").alias("control_count"))
    return grouped.select("regulation", "implementation_status", "control_count")


def framework_labels(controls: DataFrame) -> DataFrame:
    """Family and short display name of every distinct regulation spelling."""
    regs = controls.select("regulation").distinct()
    return regs.select("regulation", framework_family("regulation").alias("family"),
                       framework_short_name("regulation").alias("short_name"))


COMPLIANCE_BY_FRAMEWORK_SQL = """
WITH a AS (SELECT * FROM compliance_controls WHERE is_active),
     g AS (SELECT lower(strip_accents(rtrim(regulation, ' '))) AS k, count(*) AS total_controls,
                  count(*) FILTER (WHERE lower(strip_accents(rtrim(implementation_status, ' '))) = 'implemented')
                    AS implemented,
                  arg_min(regulation, control_id) AS regulation
           FROM a GROUP BY 1)
SELECT regulation, total_controls::BIGINT AS total_controls, implemented::BIGINT AS implemented,
       round(round(implemented::DECIMAL(38, 10) * 100 / total_controls, 4), 1)::DOUBLE AS compliance_pct
FROM g
"""

CONTROL_RISK_COUNTS_SQL = """
SELECT c.control_id, count(m.mapping_id)::BIGINT AS risk_count
FROM compliance_controls c LEFT JOIN risk_compliance_mapping m ON m.control_id = c.control_id
WHERE c.is_active GROUP BY c.control_id
"""

UNCOVERED_HIGH_RISKS_SQL = """
SELECT r.risk_id, r.risk_code, (r.probability * r.impact)::INT AS risk_score, r.status
FROM risks r
WHERE r.probability * r.impact >= 16
  AND NOT EXISTS (SELECT 1 FROM risk_compliance_mapping m JOIN compliance_controls c USING (control_id)
                  WHERE m.risk_id = r.risk_id AND c.is_active)
"""

TOTAL_ACTIVE_CONTROLS_SQL = """
SELECT count(*)::BIGINT AS total_active_controls FROM compliance_controls WHERE is_active
"""

FRAMEWORK_LABELS_SQL = """
SELECT regulation,
       CASE WHEN regulation LIKE '%PCI%' THEN 'pci' WHEN regulation LIKE '%GDPR%' THEN 'gdpr'
            WHEN regulation LIKE '%ISO%' THEN 'iso' ELSE 'rbi' END AS family,
       replace(replace(regulation, ' Guidelines 2020', ''), ':2022', '') AS short_name
FROM (SELECT DISTINCT regulation FROM compliance_controls)
"""

MAPPED_CONTROLS_SQL = """
SELECT m.mapping_id, m.risk_id, m.mapping_type, m.mapped_at, c.control_id, c.control_code, c.control_name,
       c.regulation
FROM risk_compliance_mapping m JOIN compliance_controls c USING (control_id)
"""

RISK_CONTROL_PAIRS_SQL = """
SELECT m.mapping_id, r.risk_title, c.control_code, c.regulation
FROM risk_compliance_mapping m JOIN risks r USING (risk_id) JOIN compliance_controls c USING (control_id)
"""

EXISTING_MAPPINGS_SQL = """
SELECT q.seq, q.risk_id, q.control_id, m.mapping_id
FROM mapping_requests q JOIN risk_compliance_mapping m ON m.risk_id = q.risk_id AND m.control_id = q.control_id
WHERE q.op = 'add'
"""

RISK_MAPPING_COUNTS_SQL = """
WITH total AS (SELECT count(*) AS n FROM compliance_controls WHERE is_active),
     per AS (SELECT m.risk_id, count(*) AS mapped, count(*) FILTER (WHERE c.is_active) AS mapped_active
             FROM risk_compliance_mapping m JOIN compliance_controls c USING (control_id) GROUP BY m.risk_id)
SELECT r.risk_id, coalesce(p.mapped, 0)::BIGINT AS mapped_controls,
       ((SELECT n FROM total) - coalesce(p.mapped_active, 0))::BIGINT AS available_controls,
       ((SELECT n FROM total) - coalesce(p.mapped, 0))::BIGINT AS available_badge
FROM risks r LEFT JOIN per p USING (risk_id)
"""

CONTROL_CATALOG_SQL = """
SELECT control_id, control_code, control_name, control_description, regulation, control_category,
       implementation_status, last_tested, is_mandatory,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(regulation, ' '))),
                                   lower(strip_accents(rtrim(control_code, ' '))), control_id)::BIGINT AS rank
FROM compliance_controls WHERE is_active
"""

FRAMEWORK_SCORECARD_SQL = """
WITH a AS (SELECT * FROM compliance_controls WHERE is_active),
     g AS (SELECT arg_min(regulation, control_id) AS regulation, count(*)::BIGINT AS total_controls,
                  (count(*) FILTER (WHERE lower(strip_accents(rtrim(implementation_status, ' '))) = 'implemented'))::BIGINT
                    AS implemented
           FROM a GROUP BY lower(strip_accents(rtrim(regulation, ' ')))),
     p AS (SELECT *, (implemented * 100) // total_controls AS q, (implemented * 100) % total_controls AS r FROM g),
     w AS (SELECT regulation, total_controls, implemented,
                  (CASE WHEN 2 * r > total_controls OR (2 * r = total_controls AND q % 2 = 1) THEN q + 1 ELSE q END)::INT
                    AS pct
           FROM p)
SELECT regulation, total_controls, implemented, pct,
       CASE WHEN pct >= 75 THEN 'high' WHEN pct >= 50 THEN 'medium' ELSE 'low' END AS band,
       CASE WHEN regulation LIKE '%PCI%' THEN 'pci' WHEN regulation LIKE '%GDPR%' THEN 'gdpr'
            WHEN regulation LIKE '%ISO%' THEN 'iso' ELSE 'rbi' END AS family
FROM w
"""

CONTROL_STATUS_BREAKDOWN_SQL = """
SELECT arg_min(regulation, control_id) AS regulation, arg_min(implementation_status, control_id) AS implementation_status,
       count(*)::BIGINT AS control_count
FROM compliance_controls
GROUP BY lower(strip_accents(rtrim(regulation, ' '))), lower(strip_accents(rtrim(implementation_status, ' ')))
"""

AVAILABLE_CONTROLS_SQL = """
WITH chosen AS (SELECT DISTINCT risk_id FROM risks WHERE risk_id IN (1, 2, 3))
SELECT ch.risk_id, c.control_id, c.control_code, c.control_name, c.regulation
FROM chosen ch CROSS JOIN compliance_controls c
WHERE c.is_active AND NOT EXISTS (SELECT 1 FROM risk_compliance_mapping m
                                  WHERE m.risk_id = ch.risk_id AND m.control_id = c.control_id)
"""

CONTROL_GAPS_SQL = """
WITH o AS (SELECT risk_id, probability * impact AS score FROM risks
           WHERE lower(strip_accents(rtrim(status, ' '))) NOT IN ('accepted', 'closed')),
     m AS (SELECT DISTINCT control_id, risk_id FROM risk_compliance_mapping),
     g AS (SELECT m.control_id, count(*) AS n, count(*) FILTER (WHERE score >= 16) AS high, max(score) AS top
           FROM m JOIN o USING (risk_id) GROUP BY m.control_id)
SELECT c.control_id, control_code, control_name, regulation, implementation_status, next_review,
       coalesce(n, 0)::BIGINT AS open_risks, coalesce(high, 0)::BIGINT AS high_risks, top::INT AS max_score
FROM compliance_controls c LEFT JOIN g USING (control_id)
WHERE is_active AND coalesce(lower(strip_accents(rtrim(implementation_status, ' '))), '') <> 'implemented'
"""
