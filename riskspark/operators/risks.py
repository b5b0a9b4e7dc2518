"""Risk reports: scoring, the register, rankings, summaries and the heatmap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.scoring import LEVELS, risk_level, risk_score
from riskspark.functions.text import fold, fold_in
from riskspark.functions.timefmt import as_datetime
from riskspark.operators.sequence import rank_column, small_rank

OPEN_EXCLUDED = ("Accepted", "Closed")        # open = status neither of these
FINDING_STATUSES = ("Identified", "Assessed")  # open findings


def score_risks(risks: DataFrame) -> DataFrame:
    """Every risk with ``risk_score`` (probability x impact) and ``risk_level``."""
    return risks.withColumn("risk_score", risk_score()).withColumn("risk_level", risk_level("risk_score"))


def ids_frame(spark: SparkSession, ids, name: str = "risk_id") -> DataFrame:
    """A one-column frame of ids from a Python list or an existing frame."""
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("long").alias(name))
    return spark.createDataFrame([(int(i),) for i in ids], f"{name} long")


def lookup_risks(risks: DataFrame, ids) -> DataFrame:
    """Risks whose id is listed (repeats and unknown ids are harmless)."""
    wanted = ids_frame(risks.sparkSession, ids)
    found = risks.join(wanted, "risk_id", "left_semi")
    return score_risks(found).select("risk_id", "risk_code", "risk_title", "category_id", "risk_owner_id",
                                     "probability", "impact", "risk_score", "risk_level", "status")


def list_categories(categories: DataFrame) -> DataFrame:
    """All categories (active or not), ranked by name ignoring case/accents/trailing spaces, then id."""
    # the category table is a fixed, small dimension
    return small_rank(categories.select("category_id", "category_name", "nist_csf_domain"),
                      [fold("category_name").asc_nulls_last(), F.col("category_id")])


def risk_register(risks: DataFrame, categories: DataFrame, users: DataFrame) -> DataFrame:
    """Risks with a known category and owner, scored, with category and owner details, ranked."""
    cats = categories.select("category_id", "category_name", "nist_csf_domain")
    owners = users.select(F.col("user_id").alias("risk_owner_id"), F.col("full_name").alias("owner_name"),
                          F.col("job_title").alias("owner_title"), F.col("department").alias("owner_dept"))
    joined = (score_risks(risks)
              .join(cats, "category_id")
              .join(owners, "risk_owner_id"))
    cols = ["risk_id", "risk_code", "risk_title", "risk_description", "probability", "impact", "risk_score",
            "risk_level", "status", "treatment_type", "business_impact", "review_date", "created_at",
            "updated_at", "category_name", "nist_csf_domain", "owner_name", "owner_title", "owner_dept"]
    return rank_column(joined.select(*cols),
                       [F.col("risk_score").desc(), F.col("created_at").desc_nulls_last(), F.col("risk_id").asc()])


def risk_header(risks: DataFrame, categories: DataFrame, ids) -> DataFrame:
    """Id, code, title, level and category name of the listed risks that have a known category."""
    wanted = ids_frame(risks.sparkSession, ids)
    chosen = score_risks(risks.join(wanted, "risk_id", "left_semi"))
    cats = categories.select("category_id", "category_name")
    return chosen.join(cats, "category_id").select("risk_id", "risk_code", "risk_title", "risk_level",
                                                  "category_name")


def risk_summary(risks: DataFrame) -> DataFrame:
    """One row: total, High/Medium/Low counts, open risks and the average score (4 decimals)."""
    scored = score_risks(risks)
    open_cond = F.col("status").isNotNull() & ~F.coalesce(fold_in("status", OPEN_EXCLUDED), F.lit(False))
    return scored.agg(
        F.count(F.lit(1)).alias("total_risks"),
        F.count_if(F.col("risk_level") == "High").alias("high_risks"),
        F.count_if(F.col("risk_level") == "Medium").alias("medium_risks"),
        F.count_if(F.col("risk_level") == "Low").alias("low_risks"),
        F.count_if(open_cond).alias("open_risks"),
        F.round(F.avg(F.col("risk_score").cast("decimal(20,0)")), 4).cast("double").alias("avg_risk_score"),
    )


def level_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(lv,) for lv in LEVELS], "risk_level string")


def risk_level_counts(risks: DataFrame) -> DataFrame:
    """Number of risks per level; always the three levels, zero-filled."""
    counts = score_risks(risks).groupBy("risk_level").agg(F.count(F.lit(1)).alias("risk_count"))
    return (F.broadcast(level_frame(risks.sparkSession)).join(counts, "risk_level", "left")
            .select("risk_level", F.coalesce("risk_count", F.lit(0)).cast("long").alias("risk_count")))


def risk_by_category(risks: DataFrame, categories: DataFrame) -> DataFrame:
    """Risk count and highest score per category name (same names merge), largest first."""
    per_id = (score_risks(risks).groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("n"), F.max("risk_score").alias("m")))
    cats = categories.select("category_id", "category_name")
    named = cats.join(per_id, "category_id")  # both small after the partial aggregate
    grouped = named.groupBy(fold("category_name").alias("_name")).agg(
        F.min_by("category_name", "category_id").alias("category_name"),
        F.sum("n").cast("long").alias("risk_count"),
        F.max("m").cast("int").alias("max_score"))
    ranked = small_rank(grouped, [F.col("risk_count").desc(), F.col("category_name").asc()])
    return ranked.select("category_name", "risk_count", "max_score", "rank")


def grid_frame(spark: SparkSession) -> DataFrame:
    cells = [(p, i) for p in range(1, 6) for i in range(1, 6)]
    return spark.createDataFrame(cells, "probability int, impact int")


def risk_heatmap(risks: DataFrame) -> DataFrame:
    """All 25 probability x impact cells with their risk counts and the overall total."""
    counts = risks.groupBy("probability", "impact").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_risks"))
    grid = F.broadcast(grid_frame(risks.sparkSession))
    return (grid.join(counts, ["probability", "impact"], "left").crossJoin(F.broadcast(totals))
            .select("probability", "impact", F.coalesce("n", F.lit(0)).cast("long").alias("risk_count"),
                    "total_risks"))


def heatmap_members(risks: DataFrame) -> DataFrame:
    """Every risk inside the 5x5 grid with its cell and level; no cap on a cell."""
    inside = risks.where(F.col("probability").between(1, 5) & F.col("impact").between(1, 5))
    return score_risks(inside).select("risk_id", "risk_code", "risk_title", "probability", "impact", "risk_level")


def top_high_risks(risks: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-scoring High risks, whatever their status; ties by lower id."""
    high = score_risks(risks).where(F.col("risk_level") == "High")
    order = [F.col("risk_score").desc(), F.col("risk_id").asc()]
    top = high.select("risk_id", "risk_code", "risk_title", "risk_score", "status").orderBy(*order).limit(k)
    return small_rank(top, order)


def open_findings(risks: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-scoring risks still Identified or Assessed."""
    found = score_risks(risks).where(F.coalesce(fold_in("status", FINDING_STATUSES), F.lit(False)))
    order = [F.col("risk_score").desc(), F.col("risk_id").asc()]
    top = (found.select("risk_id", "risk_code", "risk_title", "risk_level", "status", "risk_score")
           .orderBy(*order).limit(k))
    return small_rank(top, order)


RISK_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_risks,
       count(*) FILTER (WHERE probability * impact >= 16)::BIGINT AS high_risks,
       count(*) FILTER (WHERE probability * impact >= 6 AND probability * impact < 16)::BIGINT AS medium_risks,
       count(*) FILTER (WHERE probability * impact < 6)::BIGINT AS low_risks,
       count(*) FILTER (WHERE status IS NOT NULL
             AND lower(strip_accents(rtrim(status, ' '))) NOT IN ('accepted', 'closed'))::BIGINT AS open_risks,
       round(avg(probability * impact)::DECIMAL(18, 6), 4)::DOUBLE AS avg_risk_score
FROM risks
"""

RISK_HEATMAP_SQL = """
WITH grid AS (SELECT p AS probability, i AS impact FROM range(1, 6) t(p), range(1, 6) u(i)),
     counts AS (SELECT probability, impact, count(*) AS n FROM risks GROUP BY ALL)
SELECT g.probability::INT AS probability, g.impact::INT AS impact,
       coalesce(c.n, 0)::BIGINT AS risk_count,
       (SELECT count(*) FROM risks)::BIGINT AS total_risks
FROM grid g LEFT JOIN counts c ON c.probability = g.probability AND c.impact = g.impact
"""

TOP_HIGH_RISKS_SQL = """
SELECT risk_id, risk_code, risk_title, (probability * impact)::INT AS risk_score, status,
       row_number() OVER (ORDER BY probability * impact DESC, risk_id)::INT AS rank
FROM risks WHERE probability * impact >= 16
ORDER BY rank LIMIT 3
"""


def overdue_reviews(risks: DataFrame, users: DataFrame, as_of) -> DataFrame:
    """Open risks whose review date has passed: how many days overdue, with the owner's name.

    Open means a status that is neither Accepted nor Closed (compared ignoring
    case, accents and trailing spaces); a NULL status is not open.
    """
    today = F.lit(as_datetime(as_of).date())
    open_cond = F.col("status").isNotNull() & ~F.coalesce(fold_in("status", OPEN_EXCLUDED), F.lit(False))
    due = score_risks(risks).where(open_cond & (F.col("review_date") < today))
    owners = users.select(F.col("user_id").alias("risk_owner_id"), F.col("full_name").alias("owner_name"))
    return due.join(owners, "risk_owner_id", "left").select(
        "risk_id", "risk_code", "risk_title", "risk_level", "status", "review_date",
        F.datediff(today, F.col("review_date")).alias("days_overdue"), "owner_name")

SCORE_RISKS_SQL = """
SELECT risk_id, (probability * impact)::INT AS risk_score,
       CASE WHEN probability * impact >= 16 THEN 'High' WHEN probability * impact >= 6 THEN 'Medium' ELSE 'Low' END
         AS risk_level
FROM risks
"""

RISK_LEVEL_COUNTS_SQL = """
WITH levels(risk_level) AS (VALUES ('High'), ('Medium'), ('Low')),
     scored AS (SELECT CASE WHEN probability * impact >= 16 THEN 'High' WHEN probability * impact >= 6 THEN 'Medium'
                            ELSE 'Low' END AS risk_level FROM risks)
SELECT l.risk_level, count(s.risk_level)::BIGINT AS risk_count
FROM levels l LEFT JOIN scored s USING (risk_level) GROUP BY l.risk_level
"""

HEATMAP_MEMBERS_SQL = """
SELECT risk_id, risk_code, risk_title, probability, impact,
       CASE WHEN probability * impact >= 16 THEN 'High' WHEN probability * impact >= 6 THEN 'Medium' ELSE 'Low' END
         AS risk_level
FROM risks WHERE probability BETWEEN 1 AND 5 AND impact BETWEEN 1 AND 5
"""

RISK_REGISTER_SQL = """
SELECT r.risk_id, r.risk_code, r.risk_title, r.risk_description, r.probability, r.impact,
       (r.probability * r.impact)::INT AS risk_score,
       CASE WHEN r.probability * r.impact >= 16 THEN 'High' WHEN r.probability * r.impact >= 6 THEN 'Medium'
            ELSE 'Low' END AS risk_level,
       r.status, r.treatment_type, r.business_impact, r.review_date, r.created_at, r.updated_at,
       c.category_name, c.nist_csf_domain, u.full_name AS owner_name, u.job_title AS owner_title,
       u.department AS owner_dept,
       row_number() OVER (ORDER BY r.probability * r.impact DESC, r.created_at DESC NULLS LAST, r.risk_id)::BIGINT
         AS rank
FROM risks r JOIN risk_categories c USING (category_id) JOIN app_users u ON u.user_id = r.risk_owner_id
"""

LIST_CATEGORIES_SQL = """
SELECT category_id, category_name, nist_csf_domain,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(category_name, ' '))), category_id)::INT AS rank
FROM risk_categories
"""

RISK_BY_CATEGORY_SQL = """
WITH j AS (SELECT c.category_id, c.category_name, r.probability * r.impact AS s
           FROM risks r JOIN risk_categories c USING (category_id)),
     g AS (SELECT arg_min(category_name, category_id) AS category_name, count(*)::BIGINT AS risk_count,
                  max(s)::INT AS max_score
           FROM j GROUP BY lower(strip_accents(rtrim(category_name, ' '))))
SELECT category_name, risk_count, max_score,
       row_number() OVER (ORDER BY risk_count DESC, category_name)::INT AS rank
FROM g
"""

OPEN_FINDINGS_SQL = """
SELECT risk_id, risk_code, risk_title,
       CASE WHEN probability * impact >= 16 THEN 'High' WHEN probability * impact >= 6 THEN 'Medium' ELSE 'Low' END
         AS risk_level,
       status, (probability * impact)::INT AS risk_score,
       row_number() OVER (ORDER BY probability * impact DESC, risk_id)::INT AS rank
FROM risks WHERE lower(strip_accents(rtrim(status, ' '))) IN ('identified', 'assessed')
ORDER BY rank LIMIT 5
"""

OVERDUE_REVIEWS_SQL = """
SELECT r.risk_id, r.risk_code, r.risk_title,
       CASE WHEN r.probability * r.impact >= 16 THEN 'High' WHEN r.probability * r.impact >= 6 THEN 'Medium'
            ELSE 'Low' END AS risk_level,
       r.status, r.review_date, date_diff('day', r.review_date, DATE '2025-01-01')::INT AS days_overdue,
       u.full_name AS owner_name
FROM risks r LEFT JOIN app_users u ON u.user_id = r.risk_owner_id
WHERE r.status IS NOT NULL AND lower(strip_accents(rtrim(r.status, ' '))) NOT IN ('accepted', 'closed')
  AND r.review_date < DATE '2025-01-01'
"""

RISK_HEADER_SQL = """
SELECT r.risk_id, r.risk_code, r.risk_title,
       CASE WHEN r.probability * r.impact >= 16 THEN 'High' WHEN r.probability * r.impact >= 6 THEN 'Medium'
            ELSE 'Low' END AS risk_level,
       c.category_name
FROM risks r JOIN risk_categories c USING (category_id)
WHERE r.risk_id IN (SELECT risk_id FROM mapping_requests)
"""

LOOKUP_RISKS_SQL = """
SELECT risk_id, risk_code, risk_title, category_id, risk_owner_id, probability, impact,
       (probability * impact)::INT AS risk_score,
       CASE WHEN probability * impact >= 16 THEN 'High' WHEN probability * impact >= 6 THEN 'Medium' ELSE 'Low' END
         AS risk_level,
       status
FROM risks
WHERE risk_id IN (SELECT risk_id FROM mapping_requests UNION SELECT risk_id FROM risk_changes)
"""
