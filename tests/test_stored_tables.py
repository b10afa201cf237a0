"""Tables that the jobs write next to what they return, and odd landed bodies."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from ludex.functions.bodies import parse_json
from ludex.plans import creators, discovery, maps
from ludex.sources.tables import read_table
from tests.tables import PLACEMENTS, Responses, folder_of, ts


@pytest.mark.parametrize("job, table, key", [
    (creators.map_placeholders_from_creators, "maps", "code"),
    (discovery.map_placeholders_from_discovery, "maps", "code"),
    (maps.creator_placeholders_from_maps, "creators", "id"),
])
def test_placeholders_are_inserted_into_their_table(spark, sf001, job, table, key):
    out = tempfile.mkdtemp(prefix="placeholders-") + "/out"
    new = {r[key] for r in job(spark, sf001, out=out).collect()}
    before = {r[key] for r in read_table(spark, sf001, table).select(key).collect()}
    after = [r[key] for r in spark.read.parquet(f"{out}/{table}").select(key).collect()]
    assert set(after) == before | new and not before & new
    assert len(after) == read_table(spark, sf001, table).count() + len(new)


def test_tracker_stores_new_maps_owners_and_every_cycle(spark, sf001):
    out = tempfile.mkdtemp(prefix="tracker-") + "/out"
    discovery.discovery_tracker_run(spark, sf001, out=out)
    stored = spark.read.parquet(f"{out}/maps")
    new = spark.read.parquet(f"{out}/map_placeholders")
    state = spark.read.parquet(f"{out}/discovery_current")
    assert new.count() > 0 and new.join(stored, "code", "left_anti").count() == 0
    featured = new.join(state.select(F.col("map_id").alias("code")), "code", "left_semi")
    assert featured.join(stored.where("discovery_summary.is_featured"), "code", "left_anti").count() == 0
    owners = spark.read.parquet(f"{out}/creator_placeholders")
    assert owners.count() > 0 and owners.join(spark.read.parquet(f"{out}/creators"), "id", "left_anti").count() == 0

    # Consecutive states differ exactly by the events of the later one.
    key = ["surface", "panel", "map_id", "region"]
    history = spark.read.parquet(f"{out}/placements_by_cycle").select("cycle", *key, "position").collect()
    events = spark.read.parquet(f"{out}/discovery_events").collect()
    cycles = sorted({r.cycle for r in history})
    states = {c: {tuple(r[k] for k in key): r.position for r in history if r.cycle == c} for c in cycles}
    running = {tuple(r[k] for k in key): r.position for r in read_table(spark, sf001, "discovery_current").collect()}
    for cycle in cycles:
        for e in (e for e in events if e.timestamp == cycle):
            place = tuple(e[k] for k in key)
            if e.event_type == "REMOVED":
                del running[place]
            else:
                running[place] = e.position
        assert states[cycle] == running
    assert running == {tuple(r[k] for k in key): r.position for r in state.collect()}


def test_a_surface_without_panels_has_a_total_and_a_document(spark):
    lists = Responses().add("2026-01-03 00:00", body={"testVariantName": "v", "panels": []}, surface="s", surface_ord=0)
    folder = folder_of(spark, panel_list_responses=lists.frame(spark), panel_page_responses=Responses().frame(spark),
                       discovery_current=spark.createDataFrame([], PLACEMENTS))
    totals = {(r.level, r.surface): (r.panels, r["items"]) for r in discovery.discovery_rollup(spark, folder).collect()}
    assert totals == {("surface", "s"): (0, 0), ("all", None): (0, 0)}
    (doc,) = discovery.discovery_documents(spark, folder).collect()
    assert doc.slot.timestamp() == ts("2026-01-03 00:00").timestamp() and (doc.surface, doc.panel_count) == ("s", 0)


@pytest.mark.parametrize("text, good", [
    ('{"a":1}', True), ("[]", True), ("null", True), (' {"a":[1,2]} ', True),
    ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ("1,2", False), ("1,null", False), ("", False), (None, False), ('{"a":', False),
    ('{"a":1}]', False), ('{"a":1}] trailing', False), ('{"a":1}}', False), ("1],[2", False), ('{"a":1},"b"', False), ("[1]]", False),
])
def test_only_one_whole_value_parses(spark, text, good):
    row = spark.createDataFrame([(text,)], "body string").select(parse_json("body").isNotNull().alias("good")).first()
    assert row.good == good
