"""Data-quality checks over the application tables: duplicate keys, orphan
references, out-of-domain values, missing required values, and load counts.

Checks never drop rows; they list the rows that break a rule.  All unique
keys of a table are counted together in one scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.text import fold
from riskspark.operators.changes import STATUSES
from riskspark.sources.tables import PRIMARY_KEYS

TREATMENTS = ("Mitigate", "Accept", "Transfer", "Avoid")
CONTROL_STATUSES = ("Not Started", "In Progress", "Implemented", "Under Review", "Not Applicable")

# (table, key columns, text key?) for every primary and unique key
KEYS = (
    ("app_roles", ("role_id",), False), ("app_roles", ("role_name",), True),
    ("app_users", ("user_id",), False), ("app_users", ("username",), True), ("app_users", ("email",), True),
    ("user_roles", ("id",), False), ("user_roles", ("user_id", "role_id"), False),
    ("risk_categories", ("category_id",), False),
    ("risks", ("risk_id",), False), ("risks", ("risk_code",), True),
    ("compliance_controls", ("control_id",), False),
    ("risk_compliance_mapping", ("mapping_id",), False),
    ("risk_compliance_mapping", ("risk_id", "control_id"), False),
    ("audit_logs", ("log_id",), False),
)

# (table, column, referenced table, referenced column)
REFERENCES = (
    ("user_roles", "user_id", "app_users", "user_id"),
    ("user_roles", "role_id", "app_roles", "role_id"),
    ("risks", "category_id", "risk_categories", "category_id"),
    ("risks", "risk_owner_id", "app_users", "user_id"),
    ("risks", "created_by", "app_users", "user_id"),
    ("risk_compliance_mapping", "risk_id", "risks", "risk_id"),
    ("risk_compliance_mapping", "control_id", "compliance_controls", "control_id"),
    ("risk_compliance_mapping", "mapped_by", "app_users", "user_id"),
)

# maximum lengths in characters
LENGTHS = (
    ("risks", "risk_code", 20), ("risks", "risk_title", 255),
    ("compliance_controls", "control_code", 50), ("compliance_controls", "control_name", 255),
    ("compliance_controls", "regulation", 100),
    ("app_users", "username", 50), ("app_users", "email", 100), ("app_users", "full_name", 100),
    ("audit_logs", "action", 100), ("audit_logs", "ip_address", 45),
)

VALUE_LISTS = (
    ("risks", "status", STATUSES), ("risks", "treatment_type", TREATMENTS),
    ("compliance_controls", "implementation_status", CONTROL_STATUSES),
)

RANGES = (("risks", "probability", 1, 5), ("risks", "impact", 1, 5))

# columns that must never be NULL
REQUIRED = {
    "app_roles": ("role_id", "role_name"),
    "app_users": ("user_id", "username", "email", "full_name"),
    "user_roles": ("id", "user_id", "role_id"),
    "risk_categories": ("category_id", "category_name"),
    "risks": ("risk_id", "risk_code", "risk_title", "probability", "impact"),
    "compliance_controls": ("control_id", "control_code", "control_name", "regulation"),
    "risk_compliance_mapping": ("mapping_id", "risk_id", "control_id"),
    "audit_logs": ("log_id", "action", "created_at"),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _duplicates_of(df: DataFrame, table: str, keys: list[tuple[tuple, bool]]) -> DataFrame:
    """Key values of all keys of a table that distinct rows share, from one scan.

    Every row gives one entry per key, with two hashes that tell rows apart from copies.
    """
    columns = [F.col(c) for c in df.columns]
    row = [*columns, *[c.isNull() for c in columns]]  # hashes pass over NULL
    entries = F.array_compact(F.array(*[
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]), F.struct(
            F.lit("+".join(cols)).alias("key_name"),
            F.concat_ws("|", *[fold(c) if text else F.col(c).cast("string") for c in cols]).alias("key"),
            F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("value")))
        for cols, text in keys]))
    found = df.select(F.xxhash64(*row).alias("_h1"), F.hash(*row).alias("_h2"), F.explode(entries).alias("_e"))
    per_key = found.groupBy("_e.key_name", "_e.key").agg(F.count_distinct("_h1", "_h2").alias("row_count"),
                                                         F.min("_e.value").alias("key_value"))
    return per_key.where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), "key_name", "key_value", F.col("row_count").cast("long"))


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more distinct rows, for every primary and unique key."""
    by_table: dict[str, list] = {}
    for table, cols, text in KEYS:
        by_table.setdefault(table, []).append((cols, text))
    return _union([_duplicates_of(tables[table], table, keys) for table, keys in by_table.items()])


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL foreign-key value names no row of the referenced table."""
    frames = []
    for table, col, ref_table, ref_col in REFERENCES:
        rows = tables[table].where(F.col(col).isNotNull())
        ref = tables[ref_table].select(F.col(ref_col).alias(col)).distinct()
        missing = rows.join(ref, col, "left_anti")
        frames.append(missing.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                     F.col(PRIMARY_KEYS[table]).cast("long").alias("row_key"),
                                     F.col(col).cast("long").alias("missing_value")))
    return _union(frames)


def _broken_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One row per (row, column) whose condition holds, from a single scan of the table."""
    any_broken = reduce(lambda a, b: a | b, [broken for _, broken in rules])
    found = F.array_compact(F.array(*[
        F.when(broken, F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")))
        for col, broken in rules]))
    rows = df.where(any_broken).select(F.col(PRIMARY_KEYS[table]).cast("long").alias("row_key"),
                                       F.explode(found).alias("_found"))
    return rows.select(F.lit(table).alias("table_name"), "_found.column_name", "row_key", "_found.value")


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Stored values outside their range, value list or length (NULL breaks none of these)."""
    rules: dict[str, list[tuple[str, Column]]] = {}
    for table, col, lo, hi in RANGES:
        rules.setdefault(table, []).append((col, ~F.col(col).between(lo, hi)))
    for table, col, values in VALUE_LISTS:
        rules.setdefault(table, []).append((col, ~F.col(col).isin(*values)))
    for table, col, n in LENGTHS:
        rules.setdefault(table, []).append((col, F.char_length(col) > n))
    frames = {table: _broken_rules(tables[table], table, own) for table, own in rules.items()}
    frames["audit_logs"] = frames["audit_logs"].distinct()  # redelivered copies count once
    return _union(list(frames.values()))


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows without a value in a column that needs one."""
    return _union([_broken_rules(tables[table], table, [(col, F.col(col).isNull()) for col in cols]).drop("value")
                   for table, cols in REQUIRED.items()])


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations as (table_name, rule, column_name, row_key, value)."""
    dup = duplicate_keys(tables).select("table_name", F.lit("unique").alias("rule"),
                                        F.col("key_name").alias("column_name"),
                                        F.lit(None).cast("long").alias("row_key"),
                                        F.concat(F.col("key_value"), F.lit(" x"), F.col("row_count").cast("string"))
                                        .alias("value"))
    orphans = orphan_references(tables).select("table_name", F.lit("foreign_key").alias("rule"), "column_name",
                                               "row_key", F.col("missing_value").cast("string").alias("value"))
    domain = domain_violations(tables)
    rule = (F.when(F.col("column_name").isin("probability", "impact"), F.lit("range"))
            .when(F.col("column_name").isin("status", "treatment_type", "implementation_status"), F.lit("value_list"))
            .otherwise(F.lit("length")))
    domain = domain.select("table_name", rule.alias("rule"), "column_name", "row_key", "value")
    nulls = missing_required(tables).select("table_name", F.lit("not_null").alias("rule"), "column_name",
                                            "row_key", F.lit(None).cast("string").alias("value"))
    return _union([dup, orphans, domain, nulls])


def table_counts(users: DataFrame, risks: DataFrame, controls: DataFrame, mappings: DataFrame,
                 logs: DataFrame) -> DataFrame:
    """Row counts of the five main tables; audit copies count once."""
    def count(name, df, distinct_key=None):
        agg = F.count_distinct(distinct_key) if distinct_key else F.count(F.lit(1))
        return df.agg(agg.cast("long").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
    return _union([count("app_users", users), count("risks", risks), count("compliance_controls", controls),
                   count("risk_compliance_mapping", mappings), count("audit_logs", logs, "log_id")])


def resolve_codes(coded: DataFrame, risks: DataFrame, controls: DataFrame) -> DataFrame:
    """Natural keys back to ids: a risk code names its risk; a repeated control code the highest id."""
    risk_ids = risks.where(F.col("risk_code").isNotNull()).groupBy("risk_code").agg(F.max("risk_id").alias("risk_id"))
    control_ids = (controls.where(F.col("control_code").isNotNull())
                   .groupBy("control_code").agg(F.max("control_id").alias("control_id")))
    return coded.join(risk_ids, "risk_code").join(control_ids, "control_code").select(
        "mapping_id", "risk_id", "control_id")


class UnresolvedKeys(ValueError):
    """Raised by a strict key resolution when some natural keys name no row."""


def resolve_keys(rows: DataFrame, dim: DataFrame, key: str, id_col: str, out: str | None = None,
                 strict: bool = True) -> DataFrame:
    """Swap the natural key ``key`` of ``rows`` for ``dim``'s id (``max(id)`` where a key repeats).

    Strict resolution fails when any non-NULL key is unknown (a load of users,
    roles or categories must not lose rows); otherwise rows with unknown keys
    are skipped.  Keys compare exactly.
    """
    ids = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(id_col).alias(out or id_col))
    if strict:
        unknown = rows.where(F.col(key).isNotNull()).join(ids, key, "left_anti").select(key).limit(5).collect()
        if unknown:
            raise UnresolvedKeys(f"unknown {key}: {[r[0] for r in unknown]}")
    return rows.join(ids, key, "inner" if not strict else "left")

TABLE_COUNTS_SQL = """
SELECT 'app_users' AS table_name, count(*)::BIGINT AS row_count FROM app_users
UNION ALL SELECT 'risks', count(*) FROM risks
UNION ALL SELECT 'compliance_controls', count(*) FROM compliance_controls
UNION ALL SELECT 'risk_compliance_mapping', count(*) FROM risk_compliance_mapping
UNION ALL SELECT 'audit_logs', count(DISTINCT log_id) FROM audit_logs
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'user_roles' AS table_name, 'user_id' AS column_name, id AS row_key, user_id AS missing_value
FROM user_roles WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'user_roles', 'role_id', id, role_id
FROM user_roles WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT role_id FROM app_roles)
UNION ALL SELECT 'risks', 'category_id', risk_id, category_id
FROM risks WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM risk_categories)
UNION ALL SELECT 'risks', 'risk_owner_id', risk_id, risk_owner_id
FROM risks WHERE risk_owner_id IS NOT NULL AND risk_owner_id NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'risks', 'created_by', risk_id, created_by
FROM risks WHERE created_by IS NOT NULL AND created_by NOT IN (SELECT user_id FROM app_users)
UNION ALL SELECT 'risk_compliance_mapping', 'risk_id', mapping_id, risk_id
FROM risk_compliance_mapping WHERE risk_id IS NOT NULL AND risk_id NOT IN (SELECT risk_id FROM risks)
UNION ALL SELECT 'risk_compliance_mapping', 'control_id', mapping_id, control_id
FROM risk_compliance_mapping
WHERE control_id IS NOT NULL AND control_id NOT IN (SELECT control_id FROM compliance_controls)
UNION ALL SELECT 'risk_compliance_mapping', 'mapped_by', mapping_id, mapped_by
FROM risk_compliance_mapping WHERE mapped_by IS NOT NULL AND mapped_by NOT IN (SELECT user_id FROM app_users)
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT 'risks' AS table_name, 'probability' AS column_name, risk_id AS row_key, probability::VARCHAR AS value
FROM risks WHERE probability NOT BETWEEN 1 AND 5
UNION ALL SELECT 'risks', 'impact', risk_id, impact::VARCHAR FROM risks WHERE impact NOT BETWEEN 1 AND 5
UNION ALL SELECT 'risks', 'status', risk_id, status FROM risks
WHERE status NOT IN ('Identified', 'Assessed', 'Treatment Planned', 'Mitigating', 'Accepted', 'Closed')
UNION ALL SELECT 'risks', 'treatment_type', risk_id, treatment_type FROM risks
WHERE treatment_type NOT IN ('Mitigate', 'Accept', 'Transfer', 'Avoid')
UNION ALL SELECT 'compliance_controls', 'implementation_status', control_id, implementation_status
FROM compliance_controls
WHERE implementation_status NOT IN ('Not Started', 'In Progress', 'Implemented', 'Under Review', 'Not Applicable')
UNION ALL SELECT 'risks', 'risk_code', risk_id, risk_code FROM risks WHERE length(risk_code) > 20
UNION ALL SELECT 'risks', 'risk_title', risk_id, risk_title FROM risks WHERE length(risk_title) > 255
UNION ALL SELECT 'compliance_controls', 'control_code', control_id, control_code FROM compliance_controls
WHERE length(control_code) > 50
UNION ALL SELECT 'compliance_controls', 'control_name', control_id, control_name FROM compliance_controls
WHERE length(control_name) > 255
UNION ALL SELECT 'compliance_controls', 'regulation', control_id, regulation FROM compliance_controls
WHERE length(regulation) > 100
UNION ALL SELECT 'app_users', 'username', user_id, username FROM app_users WHERE length(username) > 50
UNION ALL SELECT 'app_users', 'email', user_id, email FROM app_users WHERE length(email) > 100
UNION ALL SELECT 'app_users', 'full_name', user_id, full_name FROM app_users WHERE length(full_name) > 100
UNION ALL SELECT DISTINCT 'audit_logs', 'action', log_id, action FROM audit_logs WHERE length(action) > 100
UNION ALL SELECT DISTINCT 'audit_logs', 'ip_address', log_id, ip_address FROM audit_logs
WHERE length(ip_address) > 45
"""
