"""The archive import leaves an imported catalog as it is, and the forecast follows what repeats daily."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from ludex.operators import timeseries as ops
from ludex.plans import archive, timeseries
from ludex.plans.common import as_of_column
from ludex.sources.tables import read_table
from tests.tables import Responses, folder_of, like, ts

READINGS = "map_id string, timestamp timestamp, ccu bigint, creator_id string"


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_a_second_import_keeps_all_and_logs_nothing(spark, sf001):
    one, two = (tempfile.mkdtemp(prefix="import-") + "/out" for _ in range(2))
    first = archive.archive_import_run(spark, sf001, out=one)
    found = {r["change"]: r["count"] for r in first.groupBy("change").count().collect()}
    assert set(found) == {"kept", "enriched", "added", "listed"}
    assert 0 < spark.read.parquet(f"{one}/map_changelog").count() <= found["enriched"]
    again = archive.archive_import_run(spark, sf001, stored=one, out=two)
    assert rows_of(again) == rows_of(first.withColumn("change", F.lit("kept")))
    assert spark.read.schema("map_id string").parquet(f"{two}/map_changelog").count() == 0
    for name in ("maps", "creators"):
        assert rows_of(spark.read.parquet(f"{one}/{name}")) == rows_of(spark.read.parquet(f"{two}/{name}"))


def test_flat_payloads_complete_placeholders_only(spark, sf001):
    """Made-up payloads: nested fields that are empty fall back to flat ones, and real documents stay."""
    maps, creators = read_table(spark, sf001, "maps"), read_table(spark, sf001, "creators")
    stored = [{"code": c, "ingestionSource": s, "firstIndexed": ts("2026-01-01 00:00"), "accountId": "old"}
              for c, s in (("real", "map_ingestion_bulk"), ("holder", "discovery_auto_discover"))]
    lookups = Responses().add("2025-12-02 00:00", body=[{"mnemonic": c, "title": "Flat", "metadata": {"title": ""}, "creatorAccountId": "new", "extra": 1}
                                                       for c in ("real", "holder", "fresh")])
    link = {"linkCode": "seen", "mnemonic": "seen", "globalCCU": 1, "lastActivatedDate": None}
    pages = Responses()
    for owner, cycle in (("b", "2025-12-01 00:00"), ("a", "2025-12-03 00:00")):
        pages.add(cycle, creator_id=owner, page=0, body={"creatorId": owner, "hasMore": False, "links": [link]})
    folder = folder_of(spark, maps=like(spark, maps, stored), creators=creators.limit(0), archived_map_responses=lookups.frame(spark),
                       archived_creator_pages=pages.frame(spark))
    out = tempfile.mkdtemp(prefix="import-") + "/out"
    got = {r["code"]: (r["change"], r["title"], r["creatorAccountId"], r["firstIndexed"].day) for r in archive.archive_import_run(spark, folder, out=out).collect()}
    assert got == {"real": ("kept", None, "old", 1), "holder": ("enriched", "Flat", "new", 1), "fresh": ("added", "Flat", "new", 2), "seen": ("listed", None, "a", 1)}
    assert {r["id"] for r in spark.read.parquet(f"{out}/creators").collect()} == {"new", "a"}
    assert {r["raw"] for r in spark.read.parquet(f"{out}/maps").where("code = 'fresh'").collect()} == {'{"extra":1}'}


def test_forecast_follows_the_hour_of_day(spark):
    as_of = ts("2026-01-03 00:00")
    slots = [as_of - dt.timedelta(minutes=10 * k) for k in range(1, 14 * 144 + 1)]
    rows = [("daily", t, 100 + 50 * t.hour, "c") for t in slots]
    rows += [("steady", slots[0], 7, "c"), ("gone", slots[-1], 9, "c"), ("later", as_of, 5, "c"), ("daily", as_of, 10**6, "c")]
    readings = spark.createDataFrame(rows, READINGS)
    forecast = lambda df: ops.hourly_forecast(ops.dedup_readings(df), as_of_column("2026-01-03T00:00:00Z"))
    got = {(r["map_id"], r["hour"].hour): r["expected_ccu"] for r in forecast(readings).collect()}
    assert got == {("daily", h): 100 + 50 * h for h in range(24)} | {("steady", h): 7 for h in range(24)}
    assert rows_of(forecast(readings.union(readings))) == rows_of(forecast(readings))
    assert forecast(readings.limit(0)).count() == 0


def test_forecast_is_no_worse_than_each_maps_median(spark, sf001):
    as_of = F.lit("2026-01-03T00:00:00Z").cast("timestamp")
    read = ops.dedup_readings(read_table(spark, sf001, "ccu_readings"))
    past = read.where((F.col("timestamp") < as_of) & (F.col("timestamp") >= as_of - F.expr("INTERVAL 7 DAYS")))
    level = past.groupBy("map_id").agg(F.median("ccu").alias("level"))
    day = read.where((F.col("timestamp") >= as_of) & (F.col("timestamp") < as_of + F.expr("INTERVAL 1 DAY"))).withColumn("hour", F.date_trunc("hour", "timestamp"))
    forecast = timeseries.ccu_forecast(spark, sf001)
    assert forecast.count() == 24 * level.count()
    ours, plain = day.join(level, "map_id").join(forecast, ["map_id", "hour"]).agg(
        F.avg(F.abs(F.col("ccu") - F.col("expected_ccu"))), F.avg(F.abs(F.col("ccu") - F.col("level")))).first()
    assert ours <= 1.05 * plain
