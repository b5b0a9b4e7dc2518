"""Classification of actions, regulations, roles and percentages.

Substring tests here are case-sensitive and the first match wins, as on
the portal's screens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four roles that open a screen, highest priority first.
ROLE_PRIORITY = ("admin", "risk_manager", "compliance_officer", "auditor")

# Application operations and the roles each lists; an empty list means any
# signed-in user (active, holding at least one known role).
ACCESS_POLICY = (
    ("view_dashboard", ()),
    ("view_register", ()),
    ("view_heatmap", ()),
    ("view_controls", ()),
    ("create_risk", ("admin", "risk_manager")),
    ("update_risk_status", ("admin", "risk_manager")),
    ("delete_risk", ("admin",)),
    ("map_risk", ("admin", "risk_manager", "compliance_officer")),
    ("view_audit_trail", ("admin", "auditor")),
    ("export_audit", ("admin",)),
)


def _first_match(col: Column, rules, default: str) -> Column:
    expr = None
    for needles, label in rules:
        cond = None
        for needle in needles:
            term = col.contains(needle)
            cond = term if cond is None else (cond | term)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def activity_class(c) -> Column:
    """Dashboard feed class of an action: risk, compliance, audit or other."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit("other")).otherwise(_first_match(col, [
        (("RISK",), "risk"),
        (("CONTROL", "COMPLIANCE"), "compliance"),
        (("AUDIT",), "audit"),
    ], "other"))


def trail_class(c) -> Column:
    """Audit trail class of an action: login, logout, risk, compliance, export or other."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit("other")).otherwise(_first_match(col, [
        (("LOGIN",), "login"),
        (("LOGOUT",), "logout"),
        (("RISK",), "risk"),
        (("CONTROL", "COMPLIANCE", "MERCHANT"), "compliance"),
        (("EXPORT", "REPORT"), "export"),
    ], "other"))


def framework_family(c) -> Column:
    """pci, gdpr or iso by case-sensitive substring; anything else is rbi."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit("rbi")).otherwise(_first_match(col, [
        (("PCI",), "pci"), (("GDPR",), "gdpr"), (("ISO",), "iso"),
    ], "rbi"))


def framework_short_name(c) -> Column:
    """The regulation without ' Guidelines 2020' and ':2022'."""
    col = F.col(c) if isinstance(c, str) else c
    return F.replace(F.replace(col, F.lit(" Guidelines 2020"), F.lit("")), F.lit(":2022"), F.lit(""))


def compliance_band(pct) -> Column:
    """high from 75, medium from 50, else low."""
    col = F.col(pct) if isinstance(pct, str) else pct
    return F.when(col >= 75, F.lit("high")).when(col >= 50, F.lit("medium")).when(col.isNotNull(), F.lit("low"))


def primary_role(role_names) -> Column:
    """First of the prioritised roles held (exact names); NULL if none."""
    col = F.col(role_names) if isinstance(role_names, str) else role_names
    expr = None
    for role in ROLE_PRIORITY:
        cond = F.array_contains(col, F.lit(role))
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return expr
