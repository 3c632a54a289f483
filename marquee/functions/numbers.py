"""Lenient reading of numbers held as text.

Workbook cells arrive as text.  A cell is a number when it is plain decimal
text with optional sign, fraction and exponent; everything else (decimal
commas, hex, ``1f``, junk such as ``n/a`` or ``#WERT!``) becomes NULL.  The
regular expression guards the cast, because Spark's own string-to-double cast
accepts forms such as ``1f`` that the feeds never mean as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ASCII_BLANKS = "[ \t]"

INT_MIN = -2147483648
INT_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_double(c, blanks: str = ASCII_BLANKS) -> Column:
    """Decimal or exponent text, optionally padded with ``blanks``, as a double.

    The cast itself ignores surrounding spaces and tabs, so text that passed
    the pattern is cast as it is; other blank sets are stripped first.
    """
    text = _col(c)
    castable = text if blanks == ASCII_BLANKS else F.regexp_replace(text, f"^{blanks}+|{blanks}+$", "")
    return F.when(text.rlike(f"^{blanks}*{DECIMAL_TEXT}{blanks}*\\z"), castable.try_cast("double"))


def truncate_to_int(d: Column) -> Column:
    """Truncate a double toward zero; NULL outside the 32-bit range."""
    return F.when((d > INT_MIN - 1.0) & (d < INT_MAX + 1.0), d.cast("int"))


def read_int(c, blanks: str = ASCII_BLANKS) -> Column:
    """Like :func:`read_double`, then truncated toward zero to a 32-bit int."""
    return truncate_to_int(read_double(c, blanks))
