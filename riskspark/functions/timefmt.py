"""Time windows and display formats."""

from __future__ import annotations

import re
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = datetime(2025, 1, 1, 0, 0, 0)

DATE_STYLE = "dd MMM yyyy"
DATE_MINUTES_STYLE = "dd MMM yyyy, HH:mm"
TIME_STYLE = "HH:mm:ss"
ISO_STYLE = "yyyy-MM-dd'T'HH:mm:ss"
PLAIN_STYLE = "yyyy-MM-dd HH:mm:ss"


def as_datetime(value) -> datetime:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value))


def parse_days(days, default: int) -> int:
    """Whole days from a form value; anything that is not an integer gives the default."""
    if isinstance(days, bool):
        return default
    if isinstance(days, int):
        return days
    try:
        return int(str(days).strip())
    except (TypeError, ValueError):
        return default


def window_start(as_of, days: int) -> datetime:
    """as_of minus whole days, time of day kept."""
    return as_datetime(as_of) - timedelta(days=days)


def ntz(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal, so comparisons on stored columns push down to the scan."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def micros(c) -> Column:
    """Microseconds since 1970 of a stored time as it stands, whatever the session's time zone."""
    at = F.col(c) if isinstance(c, str) else c
    seconds = F.unix_date(F.to_date(at)) * F.lit(86400).cast("long") + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1000000 + (F.extract(F.lit("SECOND"), at) * 1000000).cast("long")


def from_micros(at: Column) -> Column:
    """The stored time that ``micros`` gives a number for."""
    return F.timestamp_add("MICROSECOND", at, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


_MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
#: Where each part stands in the text of a time, as (first character, length).
_PARTS = {"yyyy": (1, 4), "MM": (6, 2), "dd": (9, 2), "HH": (12, 2), "mm": (15, 2), "ss": (18, 2)}
_STYLE = re.compile(r"yyyy|MMM|MM|dd|HH|mm|ss|'[^']*'|.")


def fmt(c, style: str) -> Column:
    """A stored time in a display style, as it stands: the session's time zone has no part in it."""
    text = (F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz").cast("string")
    parts = []
    for part in _STYLE.findall(style):
        if part in _PARTS:
            parts.append(F.substring(text, *_PARTS[part]))
        elif part == "MMM":
            month = F.substring(text, *_PARTS["MM"]).cast("int")
            parts.append(F.element_at(F.array(*map(F.lit, _MONTHS)), month))
        else:
            parts.append(F.lit(part.strip("'")))
    return F.concat(*parts)
