"""Risk score and level.

The score is probability times impact of the stored values; the level is
High from 16, Medium from 6, else Low.  Out-of-range inputs (0 or 6 from a
legacy import) are scored as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_FROM = 16
MEDIUM_FROM = 6
LEVELS = ("High", "Medium", "Low")


def risk_score(probability="probability", impact="impact") -> Column:
    p = F.col(probability) if isinstance(probability, str) else probability
    i = F.col(impact) if isinstance(impact, str) else impact
    return (p * i).cast("int")


def risk_level(score) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= HIGH_FROM, F.lit("High"))
            .when(s >= MEDIUM_FROM, F.lit("Medium"))
            .when(s.isNotNull(), F.lit("Low")))


def risk_code(risk_id, prefix: str = "RISK-2025-") -> Column:
    """Prefix plus the id, zero-padded to at least three digits and never cut."""
    rid = F.col(risk_id) if isinstance(risk_id, str) else risk_id
    return F.format_string(prefix.replace("%", "%%") + "%03d", rid)
