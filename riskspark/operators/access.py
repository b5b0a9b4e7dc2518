"""Users, roles, access decisions and sign-in outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.labels import ACCESS_POLICY, primary_role
from riskspark.functions.text import fold, fold_eq, fold_text, strip
from riskspark.operators.sequence import rank_column

USER_COLUMNS = ["user_id", "username", "full_name", "job_title", "department"]


def list_users(users: DataFrame, active_only: bool = True, user_id=None) -> DataFrame:
    """User directory ranked by full name (case/accent/trailing-space blind), then id."""
    kept = users
    if active_only:
        kept = kept.where(F.col("is_active") == F.lit(True))
    if user_id is not None:
        kept = kept.where(F.col("user_id") == F.lit(int(user_id)))
    return rank_column(kept.select(*USER_COLUMNS), [fold("full_name").asc_nulls_last(), F.col("user_id").asc()])


def user_role_names(user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Each user's sorted role names (known roles only) and primary role."""
    named = user_roles.select("user_id", "role_id").join(roles.select("role_id", "role_name"), "role_id")
    grouped = named.groupBy("user_id").agg(F.sort_array(F.collect_set("role_name")).alias("role_names"))
    return grouped.select("user_id", "role_names", primary_role("role_names").alias("primary_role"))


def policy_column() -> Column:
    """The access policy as a literal array of (operation, listed roles)."""
    return F.array(*[F.struct(F.lit(op).alias("operation"),
                              F.array(*[F.lit(r) for r in listed]).cast("array<string>").alias("listed_roles"))
                     for op, listed in ACCESS_POLICY])


def access_matrix(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Whether each user may perform each operation under the access policy."""
    names = user_role_names(user_roles, roles)
    people = users.select("user_id", "is_active").join(names, "user_id", "left")
    grid = people.withColumn("_p", F.explode(policy_column())).select(
        "user_id", "is_active", "role_names", "primary_role", "_p.operation", "_p.listed_roles")
    holds = F.coalesce(F.size("role_names") > 0, F.lit(False))
    listed_ok = (F.size("listed_roles") == 0) | F.coalesce(F.arrays_overlap("role_names", "listed_roles"), F.lit(False))
    allowed = F.coalesce(F.col("is_active"), F.lit(False)) & holds & listed_ok
    return grid.select("user_id", "operation", allowed.alias("allowed"), "primary_role")


#: The operation that each logged action carries out.
OPERATIONS = {
    "RISK_CREATED": "create_risk", "RISK_STATUS_UPDATED": "update_risk_status", "RISK_DELETED": "delete_risk",
    "RISK_CONTROL_MAPPED": "map_risk", "RISK_CONTROL_UNMAPPED": "map_risk", "COMPLIANCE_CONTROLS_VIEWED": "view_controls",
    "AUDIT_TRAIL_VIEWED": "view_audit_trail", "AUDIT_LOG_EXPORTED": "export_audit",
}


def unauthorised_events(logs: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Logged operations that the access policy, as it stands now, would deny their actor.

    ``reason`` is the first that applies: ``unknown_actor``, ``inactive``, ``role``. Events
    without an actor take no part in the join with users.
    """
    known = F.create_map(*[F.lit(v) for action, operation in OPERATIONS.items() for v in (fold_text(action), operation)])
    events = (logs.select("log_id", "user_id", known[fold("action")].alias("operation"), "created_at")
              .where("operation is not null"))
    matrix = access_matrix(users, user_roles, roles).where("allowed")
    allowed = matrix.groupBy("user_id").agg(F.collect_set("operation").alias("_allowed"))  # at most one of each operation
    people = users.select("user_id", F.coalesce("is_active", F.lit(False)).alias("_active")).join(allowed, "user_id", "left")
    reason = (F.when(F.col("_active").isNull(), F.lit("unknown_actor")).when(~F.col("_active"), F.lit("inactive"))
              .when(~F.coalesce(F.array_contains("_allowed", F.col("operation")), F.lit(False)), F.lit("role")))
    named = events.where("user_id is not null").join(people, "user_id", "left").withColumn("reason", reason)
    columns = ["log_id", "user_id", "operation", "created_at", "reason"]
    denied = named.where("reason is not null").select(*columns).unionByName(
        events.where("user_id is null").withColumn("reason", F.lit("unknown_actor")).select(*columns))
    return denied.distinct()  # redelivered copies


def match_accounts(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Attempts with the matched account (username stripped, compared case/accent/trailing-space blind)."""
    tried = attempts.withColumn("_login", strip("username"))
    accounts = users.select(F.col("user_id").alias("_uid"), fold("username").alias("_key"),
                            F.col("is_active").alias("_active"))
    return tried.join(accounts, fold("_login") == F.col("_key"), "left")


def login_outcomes(attempts: DataFrame, users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """First failing reason of each sign-in attempt, or success, with the response status."""
    matched = match_accounts(attempts, users)
    holders = (user_roles.select("user_id", "role_id").join(roles.select("role_id"), "role_id")
               .select(F.col("user_id").alias("_uid")).distinct().withColumn("_has_role", F.lit(True)))
    full = matched.join(holders, "_uid", "left")
    missing = F.col("_login").isNull() | (F.col("_login") == "") | ~F.col("password_given")
    outcome = (F.when(missing, F.lit("missing_input"))
               .when(F.col("_uid").isNull(), F.lit("unknown_user"))
               .when(~F.coalesce(F.col("_active"), F.lit(False)), F.lit("inactive"))
               .when(~F.col("password_ok"), F.lit("wrong_password"))
               .when(F.col("_has_role").isNull(), F.lit("no_role"))
               .otherwise(F.lit("success")))
    status = (F.when(F.col("outcome") == "missing_input", 400)
              .when(F.col("outcome").isin("unknown_user", "wrong_password"), 401)
              .when(F.col("outcome").isin("inactive", "no_role"), 403)
              .otherwise(200))
    return (full.select("seq", F.col("_uid").alias("user_id"), outcome.alias("outcome"))
            .withColumn("status", status.cast("int")))


def latest_logins(logs: DataFrame) -> DataFrame:
    """Each user's latest successful-login event time (key test on distinct spellings only)."""
    per_spelling = (logs.where(F.col("user_id").isNotNull())
                    .groupBy("user_id", "action").agg(F.max("created_at").alias("_t")))
    return (per_spelling.where(F.coalesce(fold_eq("action", "USER_LOGIN"), F.lit(False)))
            .groupBy("user_id").agg(F.max("_t").alias("_latest")))


def update_last_login(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Each user's last_login raised to their latest successful login; others unchanged."""
    return (users.select("user_id", "last_login").join(latest_logins(logs), "user_id", "left")
            .select("user_id", F.greatest("last_login", "_latest").alias("last_login")))


LOGIN_OUTCOMES_SQL = """
WITH a AS (SELECT *, regexp_replace(username, '^[\\s\\x{A0}\\x{2000}-\\x{200B}\\x{3000}]+|[\\s\\x{A0}\\x{2000}-\\x{200B}\\x{3000}]+$', '', 'g') AS login
           FROM login_attempts),
     u AS (SELECT user_id, is_active, lower(strip_accents(rtrim(username, ' '))) AS k FROM app_users),
     h AS (SELECT DISTINCT ur.user_id FROM user_roles ur JOIN app_roles r USING (role_id)),
     j AS (SELECT a.seq, a.login, a.password_given, a.password_ok, u.user_id, u.is_active,
                  h.user_id IS NOT NULL AS has_role
           FROM a LEFT JOIN u ON lower(strip_accents(rtrim(a.login, ' '))) = u.k
                  LEFT JOIN h ON h.user_id = u.user_id)
SELECT seq, user_id,
       CASE WHEN login IS NULL OR login = '' OR NOT password_given THEN 'missing_input'
            WHEN user_id IS NULL THEN 'unknown_user'
            WHEN NOT coalesce(is_active, false) THEN 'inactive'
            WHEN NOT password_ok THEN 'wrong_password'
            WHEN NOT has_role THEN 'no_role' ELSE 'success' END AS outcome
FROM j
"""

LIST_USERS_SQL = """
SELECT user_id, username, full_name, job_title, department,
       row_number() OVER (ORDER BY lower(strip_accents(rtrim(full_name, ' '))), user_id)::BIGINT AS rank
FROM app_users WHERE is_active
"""

USER_ROLE_NAMES_SQL = """
WITH n AS (SELECT ur.user_id, list_sort(list_distinct(list(r.role_name))) AS role_names
           FROM user_roles ur JOIN app_roles r USING (role_id) GROUP BY ur.user_id)
SELECT user_id, role_names,
       CASE WHEN list_contains(role_names, 'admin') THEN 'admin'
            WHEN list_contains(role_names, 'risk_manager') THEN 'risk_manager'
            WHEN list_contains(role_names, 'compliance_officer') THEN 'compliance_officer'
            WHEN list_contains(role_names, 'auditor') THEN 'auditor' END AS primary_role
FROM n
"""

UPDATE_LAST_LOGIN_SQL = """
WITH l AS (SELECT user_id, max(created_at) AS latest FROM audit_logs
           WHERE user_id IS NOT NULL AND lower(strip_accents(rtrim(action, ' '))) = 'user_login' GROUP BY user_id)
SELECT u.user_id, CASE WHEN u.last_login IS NULL THEN l.latest WHEN l.latest IS NULL THEN u.last_login
                       ELSE greatest(u.last_login, l.latest) END AS last_login
FROM app_users u LEFT JOIN l USING (user_id)
"""

ACCESS_MATRIX_SQL = """
WITH n AS (SELECT ur.user_id, list_distinct(list(r.role_name)) AS roles
           FROM user_roles ur JOIN app_roles r USING (role_id) GROUP BY 1),
     p(operation, listed) AS (VALUES
       ('view_dashboard', []::VARCHAR[]), ('view_register', []::VARCHAR[]), ('view_heatmap', []::VARCHAR[]),
       ('view_controls', []::VARCHAR[]), ('create_risk', ['admin', 'risk_manager']),
       ('update_risk_status', ['admin', 'risk_manager']), ('delete_risk', ['admin']),
       ('map_risk', ['admin', 'risk_manager', 'compliance_officer']), ('view_audit_trail', ['admin', 'auditor']),
       ('export_audit', ['admin']))
SELECT u.user_id, p.operation,
       coalesce(u.is_active, false) AND coalesce(len(n.roles), 0) > 0
         AND (len(p.listed) = 0 OR coalesce(list_has_any(n.roles, p.listed), false)) AS allowed,
       CASE WHEN list_contains(n.roles, 'admin') THEN 'admin'
            WHEN list_contains(n.roles, 'risk_manager') THEN 'risk_manager'
            WHEN list_contains(n.roles, 'compliance_officer') THEN 'compliance_officer'
            WHEN list_contains(n.roles, 'auditor') THEN 'auditor' END AS primary_role
FROM app_users u LEFT JOIN n USING (user_id) CROSS JOIN p
"""

UNAUTHORISED_EVENTS_SQL = """
WITH p(action, operation, listed) AS (VALUES
       ('risk_created', 'create_risk', ['admin', 'risk_manager']),
       ('risk_status_updated', 'update_risk_status', ['admin', 'risk_manager']),
       ('risk_deleted', 'delete_risk', ['admin']),
       ('risk_control_mapped', 'map_risk', ['admin', 'risk_manager', 'compliance_officer']),
       ('risk_control_unmapped', 'map_risk', ['admin', 'risk_manager', 'compliance_officer']),
       ('compliance_controls_viewed', 'view_controls', []),
       ('audit_trail_viewed', 'view_audit_trail', ['admin', 'auditor']),
       ('audit_log_exported', 'export_audit', ['admin'])),
     r AS (SELECT user_id, list(role_name) AS held FROM user_roles JOIN app_roles USING (role_id) GROUP BY user_id),
     e AS (SELECT DISTINCT l.log_id, l.user_id, p.operation, l.created_at, u.user_id IS NOT NULL AS known,
                  coalesce(u.is_active, false) AS active, r.held,
                  r.held IS NOT NULL AND (len(p.listed) = 0 OR list_has_any(r.held, p.listed)) AS allowed
           FROM audit_logs l JOIN p ON lower(strip_accents(rtrim(l.action, ' '))) = p.action
                LEFT JOIN app_users u USING (user_id) LEFT JOIN r USING (user_id))
SELECT log_id, user_id, operation, created_at,
       CASE WHEN NOT known THEN 'unknown_actor' WHEN NOT active THEN 'inactive' ELSE 'role' END AS reason
FROM e WHERE NOT (known AND active AND allowed)
"""
