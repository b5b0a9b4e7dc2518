"""Bring tables spelled in either shipped schema to the canonical one.

Tables come in two spellings: the canonical one, and an older one that
renames a few columns and adds optional ones.  Renamed columns are mapped
back, missing columns take their declared default (an
explicit NULL stays NULL) and the extra columns of the other spelling are
kept at the end.

``normalise`` does the same for values: known ones that differ from their
canonical spelling in case, accents or trailing spaces take that spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.text import fold, fold_text
from riskspark.sources.tables import PRIMARY_KEYS, SCHEMAS

# other spelling -> canonical column
RENAMES = {
    "app_roles": {"role_description": "description"},
    "app_users": {"failed_login_attempts": "failed_login_count"},
    "user_roles": {"user_role_id": "id"},
}

# declared defaults of canonical columns
DEFAULTS = {
    "app_users": {"is_active": True, "failed_login_count": 0, "account_locked": False},
    "risk_categories": {"color_code": "#6366f1", "is_active": True},
    "risks": {"status": "Identified", "treatment_type": "Mitigate"},
    "compliance_controls": {"implementation_status": "Not Started", "is_mandatory": True, "is_active": True},
    "risk_compliance_mapping": {"mapping_type": "Mitigating"},
}


def conform(df: DataFrame, name: str) -> DataFrame:
    """The table in canonical column names and types, extra columns kept after them."""
    renamed = df
    for old, new in RENAMES.get(name, {}).items():
        if old in renamed.columns and new not in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    schema = SCHEMAS[name]
    defaults = DEFAULTS.get(name, {})
    cols = []
    for field in schema.fields:
        if field.name in renamed.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    canonical = {f.name for f in schema.fields}
    extras = [F.col(c) for c in renamed.columns if c not in canonical]
    return renamed.select(*cols, *extras)


def conform_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and canonical column: where it came from and how many values it holds after conforming."""
    frames = []
    for name, df in tables.items():
        out = conform(df, name)
        fields = SCHEMAS[name].fields
        renamed_to = set(RENAMES.get(name, {}).values())
        counts = out.agg(*[F.count(f.name).alias(f.name) for f in fields], F.count(F.lit(1)).alias("_rows"))
        entries = []
        for field in fields:
            origin = ("stored" if field.name in df.columns else
                      "renamed" if field.name in renamed_to else "default")
            entries.append(F.struct(F.lit(field.name).alias("column_name"),
                                    F.lit(field.dataType.simpleString()).alias("data_type"),
                                    F.lit(origin).alias("origin"),
                                    F.col(field.name).alias("non_null_count")))
        frames.append(counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                    F.explode(F.array(*entries)).alias("e"))
                      .select("table_name", "e.column_name", "e.data_type", "e.origin", "row_count",
                              "e.non_null_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# (table, column) -> its canonical values
CANONICAL_VALUES = {
    ("risks", "status"): ("Identified", "Assessed", "Treatment Planned", "Mitigating", "Accepted", "Closed"),
    ("risks", "treatment_type"): ("Mitigate", "Accept", "Transfer", "Avoid"),
    ("compliance_controls", "implementation_status"):
        ("Not Started", "In Progress", "Implemented", "Under Review", "Not Applicable"),
    ("compliance_controls", "regulation"): ("PCI-DSS v4.0", "GDPR", "ISO 27001:2022", "RBI PA/PG Guidelines 2020"),
    ("risk_compliance_mapping", "mapping_type"): ("Mitigating", "Compensating", "Detective", "Preventive"),
}


def _canonical(name: str, column: str) -> F.Column:
    """The canonical spelling of a stored value; unknown values, NULL and leading spaces stay."""
    known = F.create_map(*[F.lit(v) for value in CANONICAL_VALUES[name, column] for v in (fold_text(value), value)])
    return F.coalesce(known[fold(column)], F.col(column))


def normalise(df: DataFrame, name: str) -> DataFrame:
    """The table with canonical spellings of known values; all else as it was."""
    return df.withColumns({column: _canonical(name, column) for table, column in CANONICAL_VALUES if table == name})


def changed_values(df: DataFrame, name: str) -> DataFrame:
    """Each value that ``normalise`` changes: table_name, column_name, row_key, old_value, new_value."""
    changes = F.array_compact(F.array(*[
        F.when(_canonical(name, column) != F.col(column), F.struct(
            F.lit(column).alias("column_name"), F.col(column).alias("old_value"), _canonical(name, column).alias("new_value")))
        for table, column in CANONICAL_VALUES if table == name]))
    return df.select(F.col(PRIMARY_KEYS[name]).alias("row_key"), F.explode(changes).alias("c")).select(
        F.lit(name).alias("table_name"), "c.column_name", "row_key", "c.old_value", "c.new_value")
