"""CSV text as column expressions, for exports whose exact bytes matter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEEDS_QUOTES = r'[,"\r\n]'


def csv_field(value: Column) -> Column:
    """One CSV field: null -> empty; quoted with doubled quotes when it holds , " CR or LF.

    Outer spaces alone do not cause quoting.
    """
    text = value.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(NEEDS_QUOTES), quoted).otherwise(text)


def python_csv_field(value) -> str:
    """The same rule for a driver-side header field."""
    if value is None:
        return ""
    text = str(value)
    if any(ch in text for ch in ',"\r\n'):
        return '"' + text.replace('"', '""') + '"'
    return text
