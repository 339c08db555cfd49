"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space, and the Unicode space separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def sql_literal(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def strip_unicode_sql(expr: str) -> str:
    """SQL text of :func:`strip_unicode` applied to the SQL expression ``expr``."""
    return f"regexp_replace({expr}, {sql_literal(STRIP_PATTERN)}, '')"
