"""Time-grid helpers that do not depend on the session time zone.

Slots, hours and months are computed from epoch microseconds, so a job gives the
same result whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to_minutes(ts, minutes: int = 10) -> Column:
    """Start of the UTC grid cell of ``minutes`` length that holds ``ts``."""
    step = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def next_slot(ts, minutes: int = 10) -> Column:
    """Start of the following grid cell: strictly later, even on a boundary."""
    step = minutes * MICROS_PER_MINUTE
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)) + F.lit(step))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """``yyyy-MM`` of ``ts`` in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def utc_text(ts) -> Column:
    """ISO-8601 text of ``ts`` in UTC with a ``Z`` suffix, to the second."""
    micros = F.unix_micros(_col(ts))
    secs = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(1_000_000)).cast("int")
    hh = F.lpad((secs / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((secs % 3600) / 60).cast("int").cast("string"), 2, "0")
    ss = F.lpad((secs % 60).cast("string"), 2, "0")
    return F.when(
        micros.isNotNull(),
        F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("Z")),
    )


def utc_timestamp(text: str) -> Column:
    """Literal timestamp from ISO text with an explicit zone, e.g. ``2026-01-04T00:00:00Z``."""
    return F.to_timestamp(F.lit(text), "yyyy-MM-dd'T'HH:mm:ssXXX")


def within_trailing(ts, as_of: Column, length_micros: int) -> Column:
    """True when ``ts`` lies in the half-open window ``(as_of - length, as_of]``.

    Both bounds fold to timestamp literals, so the comparison reaches the Parquet
    reader as a pushed filter.
    """
    t = _col(ts)
    start = F.timestamp_micros(F.unix_micros(as_of) - F.lit(length_micros))
    return (t > start) & (t <= as_of)


def months_between_texts(start: str, end: str, pad: int = 1) -> list[str]:
    """``yyyy-MM`` labels from the month of ``start`` to that of ``end``, widened by ``pad`` months.

    ``start`` and ``end`` are ISO texts (a ``yyyy-MM`` prefix is enough).

    Used to prune month partitions; the padding keeps readings whose stored month
    label is off by one near a month boundary.
    """
    y0, m0 = int(start[:4]), int(start[5:7])
    y1, m1 = int(end[:4]), int(end[5:7])
    first = y0 * 12 + m0 - 1 - pad
    last = y1 * 12 + m1 - 1 + pad
    return [f"{k // 12:04d}-{k % 12 + 1:02d}" for k in range(first, last + 1)]
