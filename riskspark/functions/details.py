"""Audit details: each action's payload serialised as a JSON object.

Keys keep the order the action defines and NULL values are written as
``null`` rather than left out.  ``to_json`` escapes quotes, line breaks and
control characters, so every value parses back to itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload keys of each audit action, in order.
PAYLOAD_KEYS = {
    "USER_LOGIN": ("event",),
    "USER_LOGOUT": ("event",),
    "USER_ACCOUNT_LOCKED": ("username", "failed_count", "locked_until"),
    "RISK_CREATED": ("risk_code", "risk_title", "risk_level", "probability", "impact", "score", "created_by"),
    "RISK_STATUS_UPDATED": ("risk_code", "risk_title", "previous_status", "new_status", "updated_by"),
    "RISK_DELETED": ("risk_code", "risk_title", "deleted_by"),
    "RISK_CONTROL_MAPPED": ("risk_code", "control", "mapping_type", "mapped_by"),
    "RISK_CONTROL_UNMAPPED": ("risk_code", "mapping_id", "removed_by"),
    "RISK_REGISTER_VIEWED": ("viewed_by", "risk_count"),
    "COMPLIANCE_CONTROLS_VIEWED": ("viewed_by", "control_count"),
    "AUDIT_TRAIL_VIEWED": ("viewed_by", "filter_days", "filter_user", "filter_action"),
    "AUDIT_LOG_EXPORTED": ("exported_by", "record_count", "last_n_days"),
}


def audit_details(action: str, **values) -> Column:
    """JSON text of one action's payload; values are columns or literals, keyed by payload key."""
    keys = PAYLOAD_KEYS[action]
    missing = set(keys) - set(values)
    extra = set(values) - set(keys)
    if missing or extra:
        raise ValueError(f"{action} payload needs {keys}, got {sorted(values)}")
    fields = []
    for key in keys:
        v = values[key]
        col = v if isinstance(v, Column) else F.lit(v)
        fields.append(col.alias(key))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def detail_text(details, key: str) -> Column:
    """The string that a details object holds under ``key``; NULL for any other value or text."""
    value = F.try_variant_get(F.try_parse_json(F.col(details) if isinstance(details, str) else details), f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
