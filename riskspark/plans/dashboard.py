"""The dashboard's seven panels from one snapshot and one ``as_of``, as one long result."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskspark.functions.timefmt import DEFAULT_AS_OF, PLAIN_STYLE, fmt
from riskspark.operators import audit, compliance, risks


def _text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return fmt(col, PLAIN_STYLE)
    return col.cast("string")


def long_panel(df: DataFrame, panel: str, item: F.Column | None) -> DataFrame:
    """One row per (row, column) of a panel: (panel, item, field, value as text)."""
    entries = F.array(*[F.struct(F.lit(c).alias("field"), _text(df, c).alias("value")) for c in df.columns])
    item_col = F.lit("1") if item is None else item.cast("string")
    return df.select(F.lit(panel).alias("panel"), item_col.alias("item"), F.explode(entries).alias("e")).select(
        "panel", "item", "e.field", "e.value")


def panels(tables, as_of=DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The seven panel results by name, all over the same tables."""
    r, controls, logs, users = tables.risks, tables.compliance_controls, tables.audit_logs, tables.app_users
    return {
        "risk_summary": risks.risk_summary(r),
        "top_high_risks": risks.top_high_risks(r),
        "compliance_by_framework": compliance.compliance_by_framework(controls),
        "audit_activity": audit.audit_activity(logs, as_of),
        "recent_events": audit.recent_events(logs, users),
        "open_findings": risks.open_findings(r),
        "risk_by_category": risks.risk_by_category(r, tables.risk_categories),
    }


ITEMS = {
    "risk_summary": None, "audit_activity": None,
    "top_high_risks": "rank", "recent_events": "rank", "open_findings": "rank",
    "compliance_by_framework": "regulation", "risk_by_category": "category_name",
}


def dashboard(tables, as_of=DEFAULT_AS_OF) -> DataFrame:
    frames = [long_panel(df, name, None if ITEMS[name] is None else F.col(ITEMS[name]))
              for name, df in panels(tables, as_of).items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
