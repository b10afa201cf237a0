"""Hand-worked edge cases of the change rules, page chains, deletions and link resolution."""

from __future__ import annotations

from ludex.plans import creators, maps, quality
from tests.tables import Responses, folder_of, like, ts

# Made-up creator ids for the tests.
NAMED, NAMELESS, GONE, FLAKY = "1" * 32, "2" * 32, "3" * 32, "4" * 32


def stored_maps(spark, data_dir, rows):
    template = spark.read.parquet(f"{data_dir}/sf0.001/maps.parquet")
    meta = {f: None for f in template.schema["metadata"].dataType.fieldNames()}
    out = []
    for r in rows:
        r = dict(r)
        if "metadata" in r:
            r["metadata"] = dict(meta, **r["metadata"])
        out.append(dict({"firstIndexed": ts("2025-12-01 00:00"), "ingestionSource": "seed"}, **r))
    return like(spark, template, out)


def payload(code, **fields):
    base = {"mnemonic": code, "accountId": NAMED, "creatorName": "n", "active": True, "version": 1,
            "metadata": {"title": "t", "tagline": "", "introduction": "x", "genre_labels": None,
                         "category_labels": ["a", "a"]}}
    base["metadata"].update(fields.pop("metadata", {}))
    base.update(fields)
    return base


def test_map_changes_follow_the_normalized_fields(spark, data_dir):
    common = {"accountId": NAMED, "creatorName": "n", "active": True, "version": 1}
    maps_table = stored_maps(spark, data_dir, [
        # Legacy description equals the new introduction; empty taglines on both sides.
        dict(common, code="0000-0000-0001", description="x", title="t", tagline="", categoryLabels=["a", "a"]),
        # Labels only reordered, or NULL against an empty list.
        dict(common, code="0000-0000-0002", metadata={"title": "t", "tagline": "", "introduction": "x",
                                                      "genre_labels": [], "category_labels": ["a", "a"]}),
        # One label against the same label twice.
        dict(common, code="0000-0000-0003", metadata={"title": "t", "tagline": "", "introduction": "x",
                                                      "category_labels": ["a"]}),
    ])
    responses = Responses().add("2026-01-03 01:00", body=[
        payload("0000-0000-0001"), payload("0000-0000-0002"), payload("0000-0000-0003")])
    folder = folder_of(spark, maps=maps_table, map_responses=responses.frame(spark))
    log = {r.map_id: r for r in maps.map_changelog(spark, folder).collect()}
    assert set(log) == {"0000-0000-0003"}
    assert (log["0000-0000-0003"].categoryLabels.Old, log["0000-0000-0003"].categoryLabels.New) == (["a"], ["a", "a"])
    labels = {r.map_id: r for r in maps.label_changes(spark, folder).collect()}
    assert set(labels) == {"0000-0000-0003"} and labels["0000-0000-0003"].category_changed


def test_profiles_social_deletions_and_nameless_creators(spark, data_dir):
    template = spark.read.parquet(f"{data_dir}/sf0.001/creators.parquet")
    meta = {"first_indexed": ts("2025-12-01 00:00"), "ingestion_source": "seed"}
    stored = like(spark, template, [
        {"id": NAMED, "account_id": NAMED, "display_name": "Named", "bio": "x", "follower_count": 3,
         "social": {"youtube": "y"}, "metadata": meta},
        {"id": NAMELESS, "account_id": NAMELESS, "metadata": meta},
        {"id": GONE, "account_id": GONE, "display_name": "Gone", "metadata": meta},
        {"id": FLAKY, "account_id": FLAKY, "display_name": "Flaky", "metadata": meta},
    ])
    r = Responses()
    r.add("2026-01-03 00:00", body={"displayName": "Named", "bio": None, "social": {}}, creator_id=NAMED)
    r.add("2026-01-03 00:00", body={"displayName": "Now named", "followerCount": 5}, creator_id=NAMELESS)
    r.add("2026-01-03 00:00", status=404, creator_id=GONE)
    r.add("2026-01-03 00:00", status=500, creator_id=FLAKY)
    r.add("2026-01-03 00:10", status=200, body=None, creator_id=FLAKY)
    folder = folder_of(spark, creators=stored, profile_responses=r.frame(spark))
    social = [(x.creator_id, x.platform, x.old_value, x.new_value) for x in creators.social_changes(spark, folder).collect()]
    assert social == [(NAMED, "youtube", "y", None)]
    log = {x.creator_id: x for x in creators.creator_changelog(spark, folder).collect()}
    assert set(log) == {NAMED} and log[NAMED].bio is None
    history = [(x.creator_id, x.follower_count) for x in creators.follower_history(spark, folder).collect()]
    assert history == [(NAMELESS, 5)]
    assert [x.creator_id for x in creators.deleted_creators(spark, folder).collect()] == [GONE]
    merged = {x.id: x for x in creators.merged_profiles(spark, folder).collect()}
    assert merged[NAMED].bio == "x" and merged[NAMED].youtube == "y"


def test_page_chains_stop_at_failures_and_count_links(spark):
    r = Responses()
    link = {"linkCode": "0000-0000-0001", "globalCCU": 4}
    r.add("2026-01-03 00:00:10", body={"hasMore": True, "links": [link, {"mnemonic": "no code"}]},
          creator_id=NAMED, page=0)
    r.add("2026-01-03 00:00:10", status=500, creator_id=NAMED, page=1)
    r.add("2026-01-03 00:00:10", body={"hasMore": False, "links": [link]}, creator_id=NAMED, page=2)
    r.add("2026-01-03 00:00:10", body={"hasMore": False, "links": [{"mnemonic": "no code"}]},
          creator_id=NAMELESS, page=0)
    r.add("2026-01-03 00:00:10", body={"hasMore": False, "links": []}, creator_id=GONE, page=0)
    r.add("2026-01-03 00:00:10", body={"hasMore": False}, creator_id=FLAKY, page=0)
    folder = folder_of(spark, creator_page_responses=r.frame(spark))
    pages = sorted({(x.creator_id, x.page) for x in creators.creator_page_links(spark, folder).collect()})
    assert pages == [(NAMED, 0), (NAMELESS, 0)]
    counts = {x.creator_id: x.maps_created for x in creators.maps_per_creator(spark, folder).collect()}
    assert counts == {NAMED: 2, NAMELESS: 0, GONE: 0, FLAKY: 0}


def test_link_types_resolve_with_hints(spark):
    r = Responses()
    # Made-up upstream error text in the shape the lookups return.
    r.add("2026-01-03 00:00", status=400, body={"errorMessage": "wrong_link_type: A has type Island, but Playlist"},
          map_id="A", link_type="Playlist")
    r.add("2026-01-03 00:01", body={"mnemonic": "A", "version": 7}, map_id="A", link_type="Island")
    r.add("2026-01-03 00:00", status=404, map_id="B", link_type="Island")
    r.add("2026-01-03 00:01", body={"mnemonic": "B", "version": 2}, map_id="B", link_type="Island")
    folder = folder_of(spark, link_lookups=r.frame(spark))
    got = {x.map_id: (x.resolved, x.link_type, x.hint, x.payload_version)
           for x in quality.link_type_resolution(spark, folder).collect()}
    assert got == {"A": (True, "Island", "Island", 7), "B": (False, None, None, None)}


def test_metrics_carry_forward_and_default(spark, data_dir):
    maps_table = stored_maps(spark, data_dir, [
        {"code": "0000-0000-0001", "bestDiscoveryPosition": 0, "inDiscovery": False, "currentCCU": 0,
         "avgCCU7d": 2.5, "firstIndexed": ts("2025-11-01 00:00")},
    ])
    responses = Responses().add("2026-01-03 01:00", body=[payload("0000-0000-0001"), payload("0000-0000-0009")])
    folder = folder_of(spark, maps=maps_table, map_responses=responses.frame(spark))
    docs = {r.code: r for r in maps.map_documents(spark, folder).collect()}
    kept, new = docs["0000-0000-0001"], docs["0000-0000-0009"]
    assert (kept.bestDiscoveryPosition, kept.inDiscovery, kept.currentCCU, kept.avgCCU7d) == (0, False, 0, 2.5)
    assert kept.firstIndexed.replace(tzinfo=None) == ts("2025-11-01 00:00").replace(tzinfo=None)
    assert (new.bestDiscoveryPosition, new.inDiscovery, new.currentCCU, new.avgCCU30d) == (None, False, 0, 0.0)
    assert new.firstIndexed.replace(tzinfo=None) == ts("2026-01-04 00:00").replace(tzinfo=None)
    assert new.ingestionSource == "map_ingestion_bulk"


def test_a_region_change_is_a_removal_and_an_addition(spark):
    from ludex.operators.discovery import diff_placements

    schema = "cycle timestamp, surface string, panel string, map_id string, region string, position int"
    t = ts("2026-01-03 00:10")
    old = spark.createDataFrame([(t, "s", "p", "0000-0000-0001", "NAE", 0)], schema)
    new = spark.createDataFrame([(t, "s", "p", "0000-0000-0001", "EU", 0)], schema)
    got = sorted((r.event_type, r.region, r.position, r.previous_position) for r in diff_placements(old, new).collect())
    assert got == [("ADDED", "EU", 0, None), ("REMOVED", "NAE", 0, 0)]
