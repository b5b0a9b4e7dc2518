"""Text comparison and display helpers.

Names, statuses, actions and regulations are compared the way the portal's
database compared them: ignoring case, accents and trailing spaces.  Each
such value is reduced to a comparison key -- compatibility-decomposed with
its combining marks removed, trailing spaces trimmed, lower-cased -- and
keys are compared, grouped and sorted as plain strings (code-point order).
The key is built from ``translate``, ``rtrim`` and ``lower``, so it stays in
generated code and groups with hash aggregates.  Letters without a
decomposition (such as the Polish l with stroke or the Danish o with
stroke) remain distinct from their base letters.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() sees it: \s, the separator
# categories (no-break and other spaces, line and paragraph separators),
# the information separators U+001C..U+001F and NEXT LINE U+0085.
WHITESPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
_STRIP = rf"^{WHITESPACE}+|{WHITESPACE}+$"

ELLIPSIS = "…"
DASH = "—"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _base(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))


@lru_cache(maxsize=1)
def fold_table() -> tuple[str, str]:
    """(from, to) for ``translate``: every character whose
    decomposition without combining marks is one other character maps to it;
    characters that reduce to nothing (lone combining marks) are dropped.
    Characters that decompose into several characters are left as they are.
    """
    src, dst, drop = [], [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        out = _base(ch)
        if out == ch:
            continue
        if len(out) == 1:
            src.append(ch)
            dst.append(out)
        elif not out:
            drop.append(ch)
    return "".join(src) + "".join(drop), "".join(dst)


def fold_text(value: str | None) -> str | None:
    """The comparison key of a Python string, by the same rule as ``fold``."""
    if value is None:
        return None
    src, dst = fold_table()
    mapping = {s: (dst[i] if i < len(dst) else None) for i, s in enumerate(src)}
    out = "".join(mapping.get(ch, ch) or "" for ch in value)
    return out.rstrip(" ").lower()


def fold(c) -> Column:
    """Comparison key ignoring case, accents and trailing spaces."""
    src, dst = fold_table()
    return F.lower(F.rtrim(F.translate(_col(c), src, dst)))


def fold_eq(c, value: str) -> Column:
    return fold(c) == F.lit(fold_text(value))


def fold_in(c, values) -> Column:
    return fold(c).isin([fold_text(v) for v in values])


def risk_prefixed(c) -> Column:
    """RISK followed by at least one more character, ignoring case, accents, trailing spaces."""
    return fold(c).like("risk_%")


def strip(c) -> Column:
    """Trim leading and trailing Unicode white space (tabs, no-break spaces, line breaks)."""
    return F.regexp_replace(_col(c), _STRIP, "")


def or_default(c, fallback: str) -> Column:
    """NULL or empty becomes the fallback."""
    col = _col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit(fallback)).otherwise(col)


def preview(c, n: int = 120) -> Column:
    """The first n characters, with an ellipsis only when the text is longer; NULL stays NULL."""
    col = _col(c)
    return F.when(F.length(col) > n, F.concat(F.substring(col, 1, n), F.lit(ELLIPSIS))).otherwise(col)


def underscores_to_spaces(c) -> Column:
    return F.translate(_col(c), "_", " ")


def css_label(c) -> Column:
    """Lower-case, spaces to hyphens: the token used to pick a badge style."""
    return F.lower(F.translate(_col(c), " ", "-"))


def title_label(c) -> Column:
    """Underscores to spaces, each word capitalised."""
    return F.initcap(F.lower(underscores_to_spaces(c)))
