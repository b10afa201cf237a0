"""Ranking tracker: completeness, cross-region deduplication, positions, events and state."""

from __future__ import annotations

from pyspark.sql import functions as F

from ludex.plans import discovery
from tests.tables import PLACEMENTS, REGIONS, Responses, folder_of, ts

S = "surface_a"


def page(codes, more=False):
    return {"hasMore": more, "results": [{"linkCode": c, "mnemonic": c} for c in codes]}


def every_region(r: Responses, cycle: str, panel: str, codes_by_region, default=()):
    for region in REGIONS:
        codes = codes_by_region.get(region, default)
        r.add(cycle, body=page(codes), surface=S, surface_ord=0, panel=panel, region=region, page=0)


def scenario(spark):
    lists = Responses()
    pages = Responses()
    # 00:00 lists both panels; P2's NAE page fails, so only P1 completes.
    lists.add("2026-01-03 00:00:05", body={"testVariantName": "Base", "panels": [
        {"panelName": "P1", "panelDisplayName": "One", "panelType": "List", "panelSubtitle": None},
        {"panelName": "P2", "panelDisplayName": None, "panelType": None, "panelSubtitle": None}]},
        surface=S, surface_ord=0)
    every_region(pages, "2026-01-03 00:00:10", "P1", {"NAE": ["0000-0000-0002", "0000-0000-0004"]},
                 default=["0000-0000-0002"])
    pages.add("2026-01-03 00:00:10", status=500, surface=S, surface_ord=0, panel="P2", region="NAE", page=0)
    for region in REGIONS[1:]:
        pages.add("2026-01-03 00:00:10", body=page(["0000-0000-0009"]), surface=S, surface_ord=0, panel="P2",
                  region=region, page=0)
    # 00:10 lists P1 only: P2 completes empty, and its stray pages are ignored.
    lists.add("2026-01-03 00:10:05", body={"testVariantName": "Base", "panels": [
        {"panelName": "P1", "panelDisplayName": "One", "panelType": "List", "panelSubtitle": None}]},
        surface=S, surface_ord=0)
    pages.add("2026-01-03 00:10:10", body=page(["0000-0000-0002"], more=True), surface=S, surface_ord=0, panel="P1",
              region="NAE", page=0)
    pages.add("2026-01-03 00:10:10", body=page(["0000-0000-0004"]), surface=S, surface_ord=0, panel="P1",
              region="NAE", page=1)
    for region in REGIONS[1:]:
        pages.add("2026-01-03 00:10:10", body=page([]), surface=S, surface_ord=0, panel="P1", region=region, page=0)
    every_region(pages, "2026-01-03 00:10:10", "P2", {}, default=["0000-0000-0005"])
    stored = spark.createDataFrame([
        ("x", S, "P1", "0000-0000-0001", "NAE", 0, ts("2026-01-02 23:50")),
        ("x", S, "P1", "0000-0000-0002", "NAE", 1, ts("2026-01-02 23:50")),
        ("x", S, "P2", "0000-0000-0003", "NAE", 0, ts("2026-01-02 23:50")),
    ], PLACEMENTS)
    return folder_of(spark, panel_list_responses=lists.frame(spark), panel_page_responses=pages.frame(spark),
                     discovery_current=stored)


def test_events_follow_complete_panels_only(spark):
    folder = scenario(spark)
    got = {tuple(r) for r in discovery.tracker_events(spark, folder).collect()}
    t0, t1 = ts("2026-01-03 00:00").replace(tzinfo=None), ts("2026-01-03 00:10").replace(tzinfo=None)
    assert got == {
        ("REMOVED", S, "P1", "0000-0000-0001", "NAE", 0, 0, t0),
        ("MOVED", S, "P1", "0000-0000-0002", "NAE", 0, 1, t0),
        ("ADDED", S, "P1", "0000-0000-0004", "NAE", 1, None, t0),
        ("REMOVED", S, "P2", "0000-0000-0003", "NAE", 0, 0, t1),
    }


def test_state_replaces_completed_panels(spark):
    folder = scenario(spark)
    state = discovery.placement_state(spark, folder)
    got = {(r.panel, r.map_id, r.region, r.position, r.last_updated.replace(tzinfo=None)) for r in state.collect()}
    t1 = ts("2026-01-03 00:10").replace(tzinfo=None)
    assert got == {("P1", "0000-0000-0002", "NAE", 0, t1), ("P1", "0000-0000-0004", "NAE", 1, t1)}
    ids = {r.id for r in state.collect()}
    assert f"{S}-P1-0000-0000-0002-NAE" in ids


def test_coverage_counts_regions(spark):
    folder = scenario(spark)
    rows = {(r.slot.replace(tzinfo=None), r.panel): (r.regions_complete, r.complete)
            for r in discovery.panel_region_coverage(spark, folder).collect()}
    t0 = ts("2026-01-03 00:00").replace(tzinfo=None)
    assert rows[(t0, "P1")] == (8, True)
    assert rows[(t0, "P2")] == (7, False)


def test_replaying_is_stable_under_repartitioning(spark):
    folder = scenario(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(map(tuple, discovery.tracker_events(spark, folder).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = sorted(map(tuple, discovery.tracker_events(spark, folder).collect()), key=str)
    assert one == many


def test_summary_uses_scan_order_and_best_position(spark):
    folder = scenario(spark)
    rows = {r.map_id: r for r in discovery.discovery_summary(spark, folder).collect()}
    assert set(rows) == {"0000-0000-0002", "0000-0000-0004"}
    assert rows["0000-0000-0004"].best_position == 1
    assert rows["0000-0000-0002"].first_surface == S and rows["0000-0000-0002"].is_featured
    assert rows["0000-0000-0002"].surface_count == 1


def test_positions_keep_gaps_for_playlists(spark):
    lists = Responses().add("2026-01-03 00:00:05", body={"panels": [{"panelName": "P"}]}, surface=S, surface_ord=0)
    pages = Responses()
    body = {"hasMore": False, "results": [
        {"linkCode": "0000-0000-0001", "mnemonic": "a"},
        {"linkCode": "", "mnemonic": "playlist_x"},
        {"linkCode": None, "mnemonic": None},
        {"linkCode": "0000-0000-0002", "mnemonic": "b"},
    ]}
    for region in REGIONS:
        pages.add("2026-01-03 00:00:10", body=body, surface=S, surface_ord=0, panel="P", region=region, page=0)
    empty_state = spark.createDataFrame([], PLACEMENTS)
    folder = folder_of(spark, panel_list_responses=lists.frame(spark), panel_page_responses=pages.frame(spark),
                       discovery_current=empty_state)
    got = sorted((r.map_id, r.position, r.region) for r in discovery.panel_positions(spark, folder).collect())
    assert got == [("0000-0000-0001", 0, "NAE"), ("0000-0000-0002", 2, "NAE")]
    events = discovery.discovery_events(spark, folder)
    assert events.where(F.col("event_type") == "ADDED").count() == 2


def test_panel_cap_leaves_later_panels_alone(spark):
    folder = scenario(spark)
    capped = discovery.RankingInputs(spark, folder, stop_on_empty=True, max_panels=1)
    assert {r.panel for r in capped.coverage.collect()} == {"P1"}
    assert {r.panel for r in capped.items.collect()} == {"P1"}
    # A panel beyond the cap is still listed, so it does not complete empty; P2 only
    # completes at 00:10, where its surface's list leaves it out.
    events = {(r.panel, r.timestamp) for r in discovery.tracker_events(spark, folder, max_panels=1).collect()}
    assert ("P2", ts("2026-01-03 00:10").replace(tzinfo=None)) in events
    assert ("P2", ts("2026-01-03 00:00").replace(tzinfo=None)) not in events


def test_keep_stale_keeps_departed_placements(spark):
    from ludex.operators.discovery import publish_current_snapshot

    t0, t1 = ts("2026-01-03 00:00"), ts("2026-01-03 00:10")
    current = spark.createDataFrame([("x", S, "P", "0000-0000-0001", "NAE", 0, t0),
                                     ("x", S, "P", "0000-0000-0002", "NAE", 1, t0),
                                     ("x", S, "Q", "0000-0000-0003", "NAE", 0, t0)], PLACEMENTS)
    snapshot = spark.createDataFrame([("x", S, "P", "0000-0000-0002", "NAE", 0, t1)], PLACEMENTS)
    complete = spark.createDataFrame([(S, "P")], "surface string, panel string")
    fixed = {(r.map_id, r.position) for r in publish_current_snapshot(current, snapshot, complete).collect()}
    stale = {(r.map_id, r.position) for r in publish_current_snapshot(current, snapshot, complete, True).collect()}
    assert fixed == {("0000-0000-0002", 0), ("0000-0000-0003", 0)}
    assert stale == {("0000-0000-0001", 0), ("0000-0000-0002", 0), ("0000-0000-0003", 0)}
