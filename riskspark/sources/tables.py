"""Declared schemas of the application and request tables, and typed reads.

Every table is read with its declared ``StructType`` so that a file whose
columns or types differ fails the read instead of silently changing type.
Timestamps are ``TIMESTAMP_NTZ`` (UTC wall time, whole seconds) and ids are
``LONG``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "app_roles": _schema(("role_id", L), ("role_name", S), ("description", S), ("created_at", TS)),
    "app_users": _schema(
        ("user_id", L), ("username", S), ("email", S), ("full_name", S), ("job_title", S),
        ("department", S), ("phone", S), ("is_active", B), ("failed_login_count", I),
        ("account_locked", B), ("last_login", TS), ("created_at", TS), ("updated_at", TS)),
    "user_roles": _schema(("id", L), ("user_id", L), ("role_id", L), ("assigned_at", TS)),
    "risk_categories": _schema(
        ("category_id", L), ("category_name", S), ("nist_csf_domain", S), ("description", S),
        ("color_code", S), ("is_active", B)),
    "risks": _schema(
        ("risk_id", L), ("risk_code", S), ("risk_title", S), ("risk_description", S),
        ("category_id", L), ("risk_owner_id", L), ("probability", I), ("impact", I),
        ("status", S), ("treatment_type", S), ("mitigation_plan", S), ("business_impact", S),
        ("review_date", D), ("created_by", L), ("created_at", TS), ("updated_at", TS)),
    "compliance_controls": _schema(
        ("control_id", L), ("control_code", S), ("control_name", S), ("control_description", S),
        ("regulation", S), ("control_category", S), ("implementation_status", S),
        ("last_tested", D), ("next_review", D), ("evidence_location", S), ("is_mandatory", B),
        ("is_active", B), ("created_at", TS), ("updated_at", TS)),
    "risk_compliance_mapping": _schema(
        ("mapping_id", L), ("risk_id", L), ("control_id", L), ("mapping_type", S),
        ("mapped_by", L), ("mapped_at", TS)),
    "audit_logs": _schema(
        ("log_id", L), ("user_id", L), ("action", S), ("entity_type", S), ("entity_id", L),
        ("details", S), ("ip_address", S), ("created_at", TS)),
    # request tables: one row per queued request, applied in seq order
    "risk_submissions": _schema(
        ("seq", L), ("user_id", L), ("ip_address", S), ("requested_at", TS), ("risk_title", S),
        ("risk_description", S), ("category_id", S), ("risk_owner_id", S), ("probability", S),
        ("impact", S), ("mitigation_plan", S), ("business_impact", S), ("treatment_type", S),
        ("review_date", S)),
    "risk_changes": _schema(
        ("seq", L), ("user_id", L), ("ip_address", S), ("requested_at", TS), ("op", S),
        ("risk_id", L), ("status", S)),
    "mapping_requests": _schema(
        ("seq", L), ("user_id", L), ("ip_address", S), ("requested_at", TS), ("op", S),
        ("risk_id", L), ("control_id", L), ("mapping_id", L), ("mapping_type", S)),
    "login_attempts": _schema(
        ("seq", L), ("ip_address", S), ("requested_at", TS), ("username", S),
        ("password_given", B), ("password_ok", B)),
}

APP_TABLES = ("app_roles", "app_users", "user_roles", "risk_categories", "risks",
              "compliance_controls", "risk_compliance_mapping", "audit_logs")
REQUEST_TABLES = ("risk_submissions", "risk_changes", "mapping_requests", "login_attempts")

# first column of each table is its primary key
PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}


def table_path(root: str, name: str) -> str:
    """Location of one table under a folder of tables (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


#: Tables whose columns were found right, with the time of their last change.
_checked: set[tuple[str, int]] = set()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of one table; fails if it lacks a declared column or holds another type.

    Parquet readers would give NULL for a missing column, so the table's own schema is read
    first, once for each state of the table.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    state = (path.toString(), files.getFileStatus(path).getModificationTime())
    if state not in _checked:
        require_schema(spark, root, name)
        _checked.add(state)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def require_schema(spark: SparkSession, root: str, name: str) -> None:
    """Fail unless the table's own schema has every declared column with its type."""
    own = dict(spark.read.parquet(table_path(root, name)).dtypes)
    wrong = [f"{f.name} {f.dataType.simpleString()} (found {own.get(f.name, 'none')})"
             for f in SCHEMAS[name].fields if own.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"{name} does not have its declared columns: {', '.join(wrong)}")


@dataclass
class Tables:
    """Lazily read application tables under one folder.

    With ``log_root`` the audit log is the one that jobs have appended to under that folder
    (``snapshot.read_audit``), and new events go there too.
    """

    spark: SparkSession
    root: str
    log_root: str | None = None

    @property
    def log_path(self) -> str:
        return table_path(self.root, "audit_logs")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        if name == "audit_logs" and self.log_root:
            from riskspark.sources.snapshot import read_audit
            return read_audit(self.spark, self.log_root)
        return read_table(self.spark, self.root, name)


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read one table from a live database, split on a numeric key into parallel range queries.

    The result is cast to the declared schema, so a column that no longer
    converts fails loudly instead of changing type.
    """
    if partition_column:
        df = spark.read.jdbc(url, name, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                             numPartitions=num_partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, name, properties=properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
