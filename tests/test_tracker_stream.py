"""The ranking tracker as a stream, with a page that lands late."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ludex.streaming import discovery
from ludex.streaming.common import read_latest, read_slots, store_batch_by_slot
from tests.tables import ts
from tests.test_ranking_tracker import S, scenario


def test_page_landing_after_the_next_slot_changes_nothing(spark, data_dir):
    folder, root = scenario(spark), tempfile.mkdtemp(prefix="stream-")
    lists, pages, stored = (spark.read.parquet(f"{folder}/{name}.parquet")
                            for name in ("panel_list_responses", "panel_page_responses", "discovery_current"))
    late = (F.col("panel") == "P1") & (F.col("region") == "NAE") & (F.col("cycle_ts") < F.lit(ts("2026-01-03 00:10")))
    maps = spark.read.parquet(f"{data_dir}/sf0.001/maps.parquet").limit(0)

    def run():
        discovery.start_discovery_tracker_stream(
            spark, f"{root}/lists", f"{root}/pages", f"{root}/out", f"{root}/checkpoint", stored, maps).awaitTermination()
        return {tuple(r) for r in discovery.read_stream_events(spark, f"{root}/out").collect()}

    lists.write.parquet(f"{root}/lists")
    pages.where(~late).write.parquet(f"{root}/pages")
    at = ts("2026-01-03 00:10").replace(tzinfo=None)
    events = {
        ("REMOVED", S, "P1", "0000-0000-0001", "NAE", 0, 0, at),
        ("MOVED", S, "P1", "0000-0000-0002", "NAE", 0, 1, at),
        ("ADDED", S, "P1", "0000-0000-0004", "NAE", 1, None, at),
        ("REMOVED", S, "P2", "0000-0000-0003", "NAE", 0, 0, at),
    }
    assert run() == events
    known = read_latest(spark, f"{root}/out/maps", 1 << 62)
    assert {r.code for r in known.where("discovery_summary.is_featured").collect()} == {"0000-0000-0002", "0000-0000-0004"}
    pages.where(late).write.mode("append").parquet(f"{root}/pages")
    assert run() == events


def test_many_slots_of_a_day_share_their_files(spark):
    root = tempfile.mkdtemp(prefix="slots-") + "/responses"
    start = F.unix_seconds(F.lit(ts("2026-01-03 00:00")))
    rows = spark.range(100).coalesce(1).select(F.col("id").alias("seq"), F.timestamp_seconds(start + F.col("id") * 600).alias("cycle_ts"))
    stored, slots = store_batch_by_slot(spark, rows, root, 0)
    assert stored.count() == len(slots) == 100
    assert len(spark.read.parquet(root).inputFiles()) == 1
    some = sorted(slots)[10:20]
    assert sorted(r.seq for r in read_slots(spark, root, some, 0).collect()) == list(range(10, 20))
