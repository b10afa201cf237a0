"""JavaScript-style value rules expressed as Spark columns.

The upstream documents were produced by code that treats ``null``, ``""``,
``0`` and ``false`` as "missing" in logical-or fallbacks.  These helpers make
that rule explicit so each job states which rule it applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL for NULL or the empty string; the value otherwise."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_blank(c) -> Column:
    """True when a string is NULL or ``""``."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def falsy_to_null(c, kind: str = "string") -> Column:
    """NULL when the value is falsy for its kind (string, number or boolean)."""
    c = _col(c)
    if kind == "string":
        return F.when(c != F.lit(""), c)
    if kind == "number":
        return F.when(c != F.lit(0), c)
    if kind == "boolean":
        return F.when(c, c)
    raise ValueError(f"unknown kind {kind!r}")


def falsy_or(*cols, kind: str = "string", default=None) -> Column:
    """First value that is not falsy, else ``default`` (NULL when not given)."""
    parts = [falsy_to_null(c, kind) for c in cols]
    if default is not None:
        parts.append(default if isinstance(default, Column) else F.lit(default))
    return F.coalesce(*parts) if len(parts) > 1 else parts[0]


def truthy_or_false(c) -> Column:
    """Boolean value with NULL read as false."""
    return F.coalesce(_col(c), F.lit(False))
