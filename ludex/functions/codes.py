"""Map code shape."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A map code is three groups of four ASCII digits joined by dashes.  \A and \z
# anchor the whole string: Java's $ would also accept a trailing newline.
MAP_CODE_PATTERN = r"\A[0-9]{4}-[0-9]{4}-[0-9]{4}\z"


def is_map_code(c) -> Column:
    """True for strings shaped ``dddd-dddd-dddd`` and nothing else; NULL stays false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(MAP_CODE_PATTERN), F.lit(False))
