"""The whole catalog run and the jobs that look back: placement intervals, entries into discovery and what they bring."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from ludex.operators import discovery as ops
from ludex.operators import timeseries as series
from ludex.plans import catalog, common, discovery, maps as map_jobs, quality, timeseries
from ludex.sources.tables import read_table
from tests.tables import PLACEMENTS, REGIONS, Responses, folder_of, like, ts

LOGS = ["map_changelog", "creator_changelog", "follower_history", "deleted_creators", "discovery_events"]
EVENTS = "event_type string, surface string, panel string, map_id string, region string, position int, previous_position int, timestamp timestamp"
KEY = ops.PLACEMENT_KEY


def rows_of(df):
    return sorted(json.dumps(r.asDict(True), default=str, sort_keys=True) for r in df.collect())


def landed_until(spark, folder: str, share: float) -> str:
    """A copy of a table folder that holds only the first cycles of every landed table."""
    tables = {name: read_table(spark, folder, name) for name in (*catalog.TABLES, "ccu_readings")}
    for name in ("map_responses", "profile_responses", "creator_page_responses", "panel_list_responses", "panel_page_responses"):
        rows = read_table(spark, folder, name)
        first, last = rows.agg(F.unix_micros(F.min("cycle_ts")), F.unix_micros(F.max("cycle_ts"))).first()
        tables[name] = rows.where(F.unix_micros("cycle_ts") <= first + share * (last - first))
    return folder_of(spark, **tables)


def test_a_repeated_catalog_run_changes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="catalog-") + "/out"
    first = rows_of(catalog.full_catalog_run(spark, sf001, out=out))
    logs = {name: spark.read.parquet(f"{out}/{name}").count() for name in LOGS}
    assert all(logs.values())
    assert rows_of(catalog.full_catalog_run(spark, sf001, out=out)) == first
    assert {name: spark.read.parquet(f"{out}/{name}").count() for name in LOGS} == logs
    for name in catalog.TABLES:
        assert rows_of(spark.read.parquet(f"{out}/tables/1/{name}")) == rows_of(spark.read.parquet(f"{out}/tables/2/{name}"))
    people = spark.read.parquet(f"{out}/tables/1/creators")
    assert people.join(spark.read.parquet(f"{out}/deleted_creators"), F.col("id") == F.col("creator_id")).count() == 0
    assert rows_of(spark.read.parquet(f"{out}/tables/1/discovery_current")) == rows_of(discovery.placement_state(spark, sf001))


def test_a_catalog_run_goes_on_where_the_last_one_ended(spark, sf001):
    """Half of the responses first and all of them next give the rankings and catalog of one run over all.

    So do the changes of maps stored from the start.  Others can be a placeholder after the first half,
    whose completion is then a change of its own.
    """
    part, out = landed_until(spark, sf001, 0.5), tempfile.mkdtemp(prefix="catalog-") + "/out"
    catalog.full_catalog_run(spark, part, out=out)
    step = catalog.full_catalog_run(spark, sf001, out=out)
    whole = tempfile.mkdtemp(prefix="catalog-") + "/out"
    columns = ["code", "refreshed", "version", "accountId", "is_featured"]
    assert rows_of(step.select(*columns)) == rows_of(catalog.full_catalog_run(spark, sf001, out=whole).select(*columns))
    assert rows_of(spark.read.parquet(f"{out}/discovery_events")) == rows_of(spark.read.parquet(f"{whole}/discovery_events"))
    stored = read_table(spark, sf001, "maps").select(F.col("code").alias("map_id"))
    changes = [rows_of(spark.read.parquet(f"{path}/map_changelog").join(stored, "map_id", "left_semi")) for path in (out, whole)]
    assert changes[0] == changes[1] and changes[0]


def test_intervals_hold_every_past_state(spark, sf001):
    history = discovery.placement_history(spark, sf001).collect()
    events = discovery.discovery_tracker_run(spark, sf001).collect()
    standing = {tuple(r[k] for k in KEY): r.position for r in read_table(spark, sf001, "discovery_current").collect()}
    ended = [(*[r[k] for k in KEY], r.valid_to, r.ended_by) for r in history if r.valid_to]
    assert sorted(ended) == sorted((*[e[k] for k in KEY], e.timestamp, e.event_type) for e in events if e.event_type != "ADDED")
    for slot in sorted({e.timestamp for e in events}):
        for e in (e for e in events if e.timestamp == slot):
            standing.pop(tuple(e[k] for k in KEY), None)
            if e.event_type != "REMOVED":
                standing[tuple(e[k] for k in KEY)] = e.position
        assert standing == {tuple(r[k] for k in KEY): r.position for r in history
                            if (r.valid_from is None or r.valid_from <= slot) and (r.valid_to is None or r.valid_to > slot)}
    assert standing == {tuple(r[k] for k in KEY): r.position for r in history if r.valid_to is None}


def test_a_returning_placement_starts_a_new_interval(spark):
    a, b, c, d = (ts(f"2026-01-03 0{h}:00") for h in range(4))
    stored = spark.createDataFrame([("i", "s", "p", "m", "EU", 3, a)], PLACEMENTS)
    log = [("MOVED", "s", "p", "m", "EU", 1, 3, b), ("REMOVED", "s", "p", "m", "EU", 1, 1, c), ("ADDED", "s", "p", "m", "EU", 1, None, d)]
    history = ops.placement_intervals(stored, spark.createDataFrame(log, EVENTS))
    naive = lambda t: t and t.replace(tzinfo=None)
    found = [(r.position, r.valid_from, r.valid_to, r.ended_by) for r in history.orderBy(F.col("valid_from").asc_nulls_first()).collect()]
    assert found == [(3, None, naive(b), "MOVED"), (1, naive(b), naive(c), "REMOVED"), (1, naive(d), None, None)]
    assert ops.placements_at(history, F.lit(c)).count() == 0 and ops.placements_at(history, F.lit(b)).count() == 1


def test_ccu_around_entries_equals_plain_counts(spark):
    """A map that enters twice within a day, changes of panel and region, and a map that was featured before."""
    at = ts("2026-01-02 12:00")
    hour = dt.timedelta(hours=1)
    log = [("ADDED", "s", "p", "twice", "EU", 1, None, at), ("REMOVED", "s", "p", "twice", "EU", 1, 1, at + 2 * hour),
           ("ADDED", "s", "q", "twice", "EU", 1, None, at + 5 * hour), ("ADDED", "s", "p", "twice", "BR", 2, None, at + 6 * hour),
           ("REMOVED", "s", "q", "twice", "EU", 1, 1, at + 6 * hour), ("ADDED", "s", "p", "silent", "EU", 4, None, at),
           ("REMOVED", "s", "p", "before", "EU", 1, 1, at), ("ADDED", "s", "q", "before", "EU", 1, None, at), ("ADDED", "s", "p", "before", "BR", 1, None, at + hour)]
    stored = spark.createDataFrame([("i", "s", "p", "before", "EU", 1, at)], PLACEMENTS)
    entries = ops.discovery_entries(stored, spark.createDataFrame(log, EVENTS))
    times = [at + k * dt.timedelta(minutes=10) for k in range(-200, 260)]
    readings = [(m, t, 5 + k % 7) for k, t in enumerate(times) for m in ("twice", "before")]
    found = {(r.map_id, r.entered_at): r for r in series.ccu_around(entries, spark.createDataFrame(readings, "map_id string, timestamp timestamp, ccu long")).collect()}
    naive = lambda t: t.replace(tzinfo=None)
    assert set(found) == {("twice", naive(at)), ("twice", naive(at + 5 * hour)), ("silent", naive(at))}
    for (name, entered), r in found.items():
        sides = [[c for m, t, c in readings if m == name and low <= naive(t) - entered < high] for low, high in ((-24 * hour, 0 * hour), (0 * hour, 24 * hour))]
        assert [r.readings_before, r.readings_after] == [len(s) for s in sides]
        means = [sum(s) / len(s) if s else None for s in sides]
        assert [r.avg_before, r.avg_after, r.lift] == pytest.approx([*means, means[1] / means[0] if all(means) else None])


def test_stale_table_keeps_everything_and_a_replay_changes_nothing(spark, sf001):
    stale = discovery.stale_placement_replay(spark, sf001)
    ids = {r.id for r in stale.collect()}
    current = {r.id for r in discovery.placement_state(spark, sf001).collect()}
    assert ids >= current | {r.id for r in read_table(spark, sf001, "discovery_current").collect()}
    assert {r.id for r in stale.where(~F.col("departed")).collect()} == current
    positions = discovery.panel_positions(spark, sf001)
    again = ops.last_placements(ops.last_placements(read_table(spark, sf001, "discovery_current"), positions), positions)
    assert rows_of(again) == rows_of(ops.last_placements(read_table(spark, sf001, "discovery_current"), positions))


def test_failed_pages_are_unknown_and_zeros_count(spark):
    def page(cycle, number, ccu, more=False, status=200, **link):
        return dict(cycle=cycle, status=status, creator_id="c", page=number, body={"hasMore": more, "links": [{"globalCCU": v, **link} for v in ccu]})

    pages = Responses()
    for p in (page("2026-01-03 00:00", 0, [0], linkCode="m"), page("2026-01-03 00:10", 0, [None, 6, 4], linkCode="m"), page("2026-01-03 00:20", 0, [5], linkCode="m", status=500),
              page("2026-01-03 00:30", 0, [-1], linkCode="m"), page("2026-01-03 00:40", 0, [0], linkCode="", mnemonic="playlist"), page("2026-01-03 00:50", 0, [7])):
        pages.add(p.pop("cycle"), **p)
    found = {tuple(r) for r in timeseries.zero_aware_ccu_averages(spark, folder_of(spark, creator_page_responses=pages.frame(spark))).collect()}
    assert found == {("m", 2, 1, 3.0, 6.0), ("playlist", 1, 1, 0.0, None)}


def test_genre_shares_count_the_day_once(spark, sf001):
    readings = spark.createDataFrame([("a", ts("2026-01-01 23:50"), 6), ("a", ts("2026-01-02 00:00"), 60), ("b", ts("2026-01-02 00:00"), 60), ("c", ts("2026-01-02 00:00"), 30)],
                                     "map_id string, timestamp timestamp, ccu long")
    genres = spark.createDataFrame([("a", ["x", "y", "x", None]), ("b", ["x"]), ("d", ["z"])], "map_id string, genreLabels array<string>")
    found = {(str(r.day), r.genre): tuple(r)[2:] for r in series.genre_player_hours(readings, genres).collect()}
    assert found == {("2026-01-01", "x"): (1, 1, 1, "a"), ("2026-01-01", "y"): (1, 1, 1, "a"), ("2026-01-02", "x"): (20, 0.8, 2, "a"),
                     ("2026-01-02", "y"): (10, 0.4, 1, "a"), ("2026-01-02", None): (5, 0.2, 1, "c")}
    per_day = timeseries.genre_player_hours(spark, sf001).groupBy("day").agg(F.sum("share").alias("s"))
    assert per_day.where("s < 1 - 1e-9").count() == 0


def test_each_finding_of_the_audit_and_none_for_clean_tables(spark, sf001):
    maps, creators, readings, placements = (read_table(spark, sf001, n) for n in ("maps", "creators", "ccu_readings", "discovery_current"))
    at = ts("2026-01-01 00:00")
    featured = {"discovery_summary": {"is_featured": True}}
    clean = folder_of(spark, maps=like(spark, maps, [{"code": "a", "accountId": "c", **featured}, {"code": "b", "accountId": "", "creatorAccountId": "c"}]),
                      creators=like(spark, creators, [{"id": "c"}]), ccu_readings=like(spark, readings, [{"map_id": "a", "creator_id": "c", "ccu": 1, "timestamp": at}]),
                      discovery_current=like(spark, placements, [{"id": "1", "map_id": "a"}]))
    assert quality.catalog_consistency_audit(spark, clean).count() == 0
    reads = [("a", "x"), ("a", "x"), ("a", "c"), ("A", "c"), ("d", "x")]
    dirty = folder_of(spark, maps=like(spark, maps, [{"code": "a", "accountId": "c"}, {"code": "d"}, {"code": "e", "accountId": "gone"}, {"code": "f", "accountId": "gone", **featured}]),
                      creators=like(spark, creators, [{"id": "c"}]), ccu_readings=like(spark, readings, [{"map_id": m, "creator_id": c, "ccu": 1, "timestamp": at} for m, c in reads]),
                      discovery_current=like(spark, placements, [{"id": "1", "map_id": "z"}, {"id": "2", "map_id": "z"}]))
    assert {tuple(r) for r in quality.catalog_consistency_audit(spark, dirty).collect()} == {
        ("reading_without_map", "A", 1), ("reading_of_other_creator", "a", 2), ("placement_without_map", "z", 2),
        ("featured_flag_stale", "f", 1), ("map_without_owner", "d", 1), ("owner_without_creator", "gone", 2)}


def test_an_append_reads_only_the_slots_it_touches(spark):
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    rows = spark.createDataFrame([(k, ts(f"2026-01-03 0{k}:00")) for k in range(9)], "n int, timestamp timestamp")
    assert common.append_log(spark, rows, path).count() == 9
    assert common.append_log(spark, rows.where("n between 3 and 4"), path).count() == 9
    batch = rows.where("n between 3 and 4").withColumn("cycle", F.col("timestamp"))
    read = common.touched_slots(spark.read.parquet(path), batch)
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(cycle" in plan and len({f for (f,) in read.select(F.input_file_name()).distinct().collect()}) == 2


def test_map_history_keeps_runs_of_equal_documents(spark):
    """The same content in flat and nested form is no change; of two lookups at one time, the recent table's counts."""
    nested = lambda title, version, **more: {"mnemonic": "m", "accountId": "a", "version": version, "metadata": {"title": title, "genre_labels": ["x", "y"]}, **more}
    flat = {"mnemonic": "m", "creatorAccountId": "a", "version": 1, "title": "one", "genreLabels": ["y", "x"]}
    old = Responses().add("2025-12-01 00:00", body=[flat]).add("2025-12-03 00:00", body=[nested("late", 9)]).add("2025-12-02 00:00", body=[nested("one", 1), None, {"mnemonic": "n"}])
    new = Responses().add("2025-12-03 00:00", body=[nested("skipped", 5), nested("two", 2)]).add("2025-12-04 00:00", body=[nested("one", 1)]).add("2025-12-05 00:00", status=500, body=[flat])
    folder = folder_of(spark, map_responses=new.frame(spark), archived_map_responses=old.frame(spark))
    day = lambda n: dt.datetime(2025, 12, n)
    assert sorted(tuple(r) for r in map_jobs.map_history(spark, folder).collect()) == [
        ("m", day(1), day(3), 2, "one", 1, []), ("m", day(3), day(4), 1, "two", 2, ["title", "version"]),
        ("m", day(4), None, 1, "one", 1, ["title", "version"]), ("n", day(2), None, 1, None, None, [])]


def test_map_history_counts_every_observation_once(spark, sf001):
    history = map_jobs.map_history(spark, sf001)
    times = [read_table(spark, sf001, t) for t in ("map_responses", "archived_map_responses")]
    seen = [map_jobs.src.accepted_map_payloads(t).select("mnemonic", "cycle_ts") for t in times]
    assert history.agg(F.sum("observations")).first()[0] == seen[0].union(seen[1]).distinct().count()
    assert history.where("valid_to <= valid_from").count() == 0 and history.where("valid_to IS NULL").count() == history.select("map_id").distinct().count()


def test_surges_scale_with_the_series_and_need_their_history(spark):
    start = ts("2026-01-01 00:00")
    calm = [(start + k * dt.timedelta(minutes=10), 10) for k in range(30)]
    later = calm[-1][0]
    burst = [(later + k * dt.timedelta(minutes=m), c) for m, k, c in ((10, 1, 50), (10, 2, 80), (10, 3, 49), (10, 4, 60), (10, 11, 70))]
    rows = [("m", *r) for r in calm + burst] + [("young", *r) for r in calm[:19] + burst]
    find = lambda times: [tuple(r) for r in series.ccu_surges(spark.createDataFrame([(m, t, times * c) for m, t, c in rows], "map_id string, timestamp timestamp, ccu long")).orderBy("map_id", "started_at").collect()]
    naive = lambda k: burst[k][0].replace(tzinfo=None)
    assert find(1) == [("m", naive(0), naive(1), 2, 80, 10.0), ("m", naive(3), naive(3), 1, 60, 10.0), ("m", naive(4), naive(4), 1, 70, 10.0),
                       ("young", naive(1), naive(1), 1, 80, 10.0), ("young", naive(3), naive(3), 1, 60, 10.0), ("young", naive(4), naive(4), 1, 70, 10.0)]
    assert find(2) == [(*r[:4], 2 * r[4], 2 * r[5]) for r in find(1)]


def test_maps_that_share_a_pass_keep_their_own_history(spark, sf001):
    readings = series.dedup_readings(read_table(spark, sf001, "ccu_readings"))
    apart, at_once = (series.ccu_surges(readings, groups=groups).collect() for groups in (100_000, 1))
    assert apart and sorted(apart) == sorted(at_once)


def test_a_second_backfill_adds_nothing(spark, sf001):
    path = tempfile.mkdtemp(prefix="backfill-") + "/ccu_readings"
    added = timeseries.ccu_backfill_run(spark, sf001, path).count()
    assert added > 0 and spark.read.parquet(path).count() == added
    assert timeseries.ccu_backfill_run(spark, sf001, path).count() == 0 and spark.read.parquet(path).count() == added


def test_exposure_shares_add_up_to_one(spark, sf001):
    per_day = discovery.storefront_exposure(spark, sf001).groupBy("day", "surface").agg(F.sum("share").alias("s"))
    assert per_day.count() > 0 and per_day.where("abs(s - 1) > 1e-9").count() == 0
