"""Text expressions, all evaluated inside the JVM (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: space, tab, line feed, carriage
# return, vertical tab and form feed.  No-break spaces and inner spacing stay.
EDGE_WHITESPACE = " \t\n\r\u000b\u000c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(EDGE_WHITESPACE))


def upper_full(c: Column | str) -> Column:
    """Upper-case by full, locale-independent Unicode mapping (ß -> SS, ı -> I)."""
    return F.upper(_col(c))


def lower_full(c: Column | str) -> Column:
    """Lower-case by full, locale-independent Unicode mapping."""
    return F.lower(_col(c))


def upper_stripped(c: Column | str) -> Column:
    """Strip surrounding white space, then upper-case."""
    return upper_full(strip_ws(c))


def lower_stripped(c: Column | str) -> Column:
    """Strip surrounding white space, then lower-case."""
    return lower_full(strip_ws(c))
