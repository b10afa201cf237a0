"""Column rules: falsy fallbacks, map-code shape, the UTC time grid and month lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ludex.functions import blank_to_null, falsy_or, floor_to_minutes, is_map_code, next_slot, utc_month
from ludex.functions.timegrid import months_between_texts, within_trailing
from tests.tables import ts


def test_falsy_rules(spark):
    df = spark.createDataFrame([("", "b"), (None, "b"), ("a", "b"), ("", "")], "x string, y string")
    got = [r[0] for r in df.select(falsy_or("x", "y", default="z")).collect()]
    assert got == ["b", "b", "a", "z"]
    nums = spark.createDataFrame([(0, 5), (None, 5), (3, 5), (0, 0)], "x bigint, y bigint")
    assert [r[0] for r in nums.select(falsy_or("x", "y", kind="number", default=0)).collect()] == [5, 5, 3, 0]
    assert [r[0] for r in df.select(blank_to_null("x")).collect()] == [None, None, "a", None]


def test_map_code_shape(spark):
    ids = ["0123-4567-8901", "0123-4567-8901\n", "playlist_x", "012345678901", "0123-4567-890", None, "٠١٢٣-4567-8901"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(is_map_code("id")).collect()]
    assert got == [True, False, False, False, False, False, False]


def test_slots_are_utc_and_next_slot_is_strictly_later(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(ts("2026-01-31 23:55:40"),), (ts("2026-02-01 00:10:00"),)], "t timestamp")
        rows = df.select(F.unix_micros(floor_to_minutes("t")).alias("s"), F.unix_micros(next_slot("t")).alias("n"),
                         utc_month(floor_to_minutes("t")).alias("m")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    micros = [int(ts(x).timestamp() * 1_000_000) for x in ("2026-01-31 23:50", "2026-02-01 00:00",
                                                            "2026-02-01 00:10", "2026-02-01 00:20")]
    assert [(r.s, r.n, r.m) for r in rows] == [(micros[0], micros[1], "2026-01"), (micros[2], micros[3], "2026-02")]


def test_trailing_window_is_half_open(spark):
    as_of = F.lit(dt.datetime(2026, 1, 2)).cast("timestamp")
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1),), (dt.datetime(2026, 1, 1, 0, 10),),
                                (dt.datetime(2026, 1, 2),)], "t timestamp")
    got = [r[0] for r in df.select(within_trailing("t", as_of, 86_400_000_000)).collect()]
    assert got == [False, True, True]


def test_month_lists_cross_years():
    assert months_between_texts("2025-12-04T23:50:00", "2026-01-03T23:50:00", pad=0) == ["2025-12", "2026-01"]
    assert months_between_texts("2025-12", "2025-12", pad=1) == ["2025-11", "2025-12", "2026-01"]
