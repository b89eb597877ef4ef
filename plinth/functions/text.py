"""NULL-aware concatenation of mixed-type columns as text.

Numbers are written in plain notation (a decimal keeps all of its fraction
digits, never an exponent) and strings exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(c: Column | str) -> Column:
    """The column's value as text; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def concat_strict(*cols: Column | str) -> Column:
    """Columns run together as text; NULL when any of them is NULL."""
    return F.concat(*[as_text(c) for c in cols])


def concat_skip_nulls(*cols: Column | str, sep: str = "") -> Column:
    """Non-NULL columns joined by ``sep``; NULLs are skipped with their separator.

    All NULL gives the empty string, never NULL.  Empty strings are values
    and keep their separator.
    """
    return F.concat_ws(sep, *[as_text(c) for c in cols])
