"""Small text helpers shared by the file parsers (native expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's \s with UNICODE_CHARACTER_CLASS): tabs, CR, LF, no-break spaces...
_WS = r"(?U)\s"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """The string without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def without_space(c) -> Column:
    """The string with every white-space character removed."""
    return F.regexp_replace(_col(c), _WS, "")


def is_blank(c) -> Column:
    """True for an empty or all-white-space string."""
    return without_space(c) == ""
