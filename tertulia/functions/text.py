"""Text helpers that match the service's Python semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes (str.isspace() is true for
# exactly these): tab, line feed, vertical tab, form feed, carriage return,
# the four information separators U+001C-U+001F, space, next line U+0085,
# no-break space U+00A0, ogham space U+1680, the spaces U+2000-U+200A,
# line and paragraph separators U+2028 and U+2029, narrow no-break space
# U+202F, medium mathematical space U+205F and ideographic space U+3000.
PY_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def py_strip(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, as ``str.strip()`` does."""
    return F.btrim(col, F.lit(PY_WHITESPACE))


def is_missing_id(col: Column) -> Column:
    """An id is missing when it is NULL or the service's placeholder ``0``."""
    return col.isNull() | (col == 0)


def is_missing_text(col: Column) -> Column:
    """A text value is missing when it is NULL or empty."""
    return col.isNull() | (col == "")
