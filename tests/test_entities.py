"""Creators, maps and readings on small hand-built tables, including odd rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from ludex.operators.creators import DEFAULT_AVATAR
from ludex.plans import creators, maps, timeseries
from tests import compare
from tests.tables import Responses, duck_of, folder_of, like, ts

# Made-up creator ids and profile values for the tests.
ALICE, BOB = "a" * 32, "b" * 32


def stored_creators(spark, data_dir):
    template = spark.read.parquet(f"{data_dir}/sf0.001/creators.parquet")
    meta = {"first_indexed": ts("2025-12-01 00:00"), "ingestion_source": "seed"}
    return like(spark, template, [
        {"id": ALICE, "account_id": ALICE, "display_name": "Alice", "bio": "old bio", "follower_count": 10,
         "images": {"avatar": "https://img.example.net/a.png", "banner": None},
         "social": {"youtube": "yt-alice", "twitter": ""}, "metadata": meta},
        {"id": BOB, "account_id": BOB, "display_name": "", "follower_count": 0, "metadata": meta},
    ])


def test_follower_replay_keeps_state_through_zero_counts(spark, data_dir):
    profiles = Responses()
    for minute, count in enumerate([10, 0, 0, 10, 12]):
        profiles.add(f"2026-01-03 00:{minute}0", body={"displayName": "Alice", "followerCount": count},
                     creator_id=ALICE)
    profiles.add("2026-01-03 01:00", status=404, creator_id=ALICE)
    profiles.add("2026-01-03 01:10", body={"displayName": "Alice", "followerCount": 99}, creator_id=ALICE)
    folder = folder_of(spark, creators=stored_creators(spark, data_dir), profile_responses=profiles.frame(spark))
    got = [r.follower_count for r in creators.follower_history_replay(spark, folder).orderBy("timestamp").collect()]
    assert got == [0, 0, 12]
    assert [r.creator_id for r in creators.deleted_creators(spark, folder).collect()] == [ALICE]
    assert compare.diff(creators.follower_history_replay(spark, folder), duck_of(folder),
                        creators.FOLLOWER_HISTORY_REPLAY_SQL) == ""


def test_merge_takes_new_values_unless_falsy(spark, data_dir):
    profiles = Responses()
    profiles.add("2026-01-03 00:00", body={"displayName": "", "bio": "new bio", "followerCount": 0,
                                           "images": {"avatar": DEFAULT_AVATAR}, "social": {"youtube": ""},
                                           "isFollowed": None}, creator_id=ALICE)
    profiles.add("2026-01-03 00:00", body={"displayName": "Bob", "followerCount": 0}, creator_id=BOB)
    profiles.add("2026-01-03 00:10", status=200, body="   ", creator_id=BOB)
    folder = folder_of(spark, creators=stored_creators(spark, data_dir), profile_responses=profiles.frame(spark))
    rows = {r.id: r for r in creators.merged_profiles(spark, folder).collect()}
    a, b = rows[ALICE], rows[BOB]
    assert (a.display_name, a.bio, a.follower_count, a.avatar, a.youtube) == (
        "Alice", "new bio", 10, DEFAULT_AVATAR, "yt-alice")
    assert (a.is_followed, a.api_version) == (False, 1)
    assert (b.display_name, b.follower_count) == ("Bob", 0)
    log = {r.creator_id: r for r in creators.creator_changelog(spark, folder).collect()}
    assert set(log) == {ALICE}
    assert log[ALICE].avatar.New == DEFAULT_AVATAR
    # An empty new name is logged as a change although the merge keeps the stored name.
    assert (log[ALICE].displayName.Old, log[ALICE].displayName.New) == ("Alice", "")
    assert log[ALICE].social.youtube.Old == "yt-alice" and log[ALICE].social.youtube.New is None
    for name, sql in [("merged_profiles", creators.MERGED_PROFILES_SQL),
                      ("creator_changelog", creators.CREATOR_CHANGELOG_SQL)]:
        assert compare.diff(getattr(creators, name)(spark, folder), duck_of(folder), sql) == "", name


def test_catalog_placeholders_credit_the_lowest_creator(spark, data_dir):
    pages = Responses()
    link = {"linkCode": "1111-2222-3333", "mnemonic": "m-new", "globalCCU": 5}
    pages.add("2026-01-03 00:00:10", body={"hasMore": True, "links": [
        {"linkCode": "0000-0000-0001", "mnemonic": "old", "globalCCU": 0}]}, creator_id=BOB, page=0)
    pages.add("2026-01-03 00:00:10", body={"hasMore": False, "links": [link]}, creator_id=BOB, page=1)
    pages.add("2026-01-03 00:00:20", body={"hasMore": False, "links": [dict(link, mnemonic="m-alice")]},
              creator_id=ALICE, page=0)
    pages.add("2026-01-03 00:10:20", status=500, creator_id=ALICE, page=0)
    template = spark.read.parquet(f"{data_dir}/sf0.001/maps.parquet")
    stored_maps = like(spark, template, [{"code": "0000-0000-0001", "firstIndexed": ts("2025-12-01 00:00"),
                                          "ingestionSource": "seed"}])
    folder = folder_of(spark, creators=stored_creators(spark, data_dir), maps=stored_maps,
                       creator_page_responses=pages.frame(spark))
    rows = creators.map_placeholders_from_creators(spark, folder).collect()
    assert [(r.code, r.accountId, r.mnemonic, r.creatorName) for r in rows] == [
        ("1111-2222-3333", ALICE, "m-alice", "Alice")]
    counts = {r.creator_id: r.maps_created for r in creators.maps_per_creator(spark, folder).collect()}
    assert counts == {ALICE: 1, BOB: 2}
    assert compare.diff(creators.map_placeholders_from_creators(spark, folder), duck_of(folder),
                        creators.MAP_PLACEHOLDERS_FROM_CREATORS_SQL) == ""


def test_map_fields_fall_back_to_legacy_names(spark, data_dir):
    template = spark.read.parquet(f"{data_dir}/sf0.001/maps.parquet")
    meta_type = template.schema["metadata"].dataType
    nested = {f: None for f in meta_type.fieldNames()}
    rows = like(spark, template, [
        {"code": "0000-0000-0001", "firstIndexed": ts("2025-12-01 00:00"), "ingestionSource": "seed",
         "metadata": dict(nested, title="", genre_labels=["b", "a"]), "title": "Legacy", "mode": "Solo"},
        {"code": "0000-0000-0002", "firstIndexed": ts("2025-12-01 00:00"), "ingestionSource": "seed"},
    ])
    folder = folder_of(spark, maps=rows)
    got = {r.map_id: r for r in maps.normalized_map_fields(spark, folder).collect()}
    assert got["0000-0000-0001"].title == "Legacy" and got["0000-0000-0001"].mode == "Solo"
    assert got["0000-0000-0001"].genreLabels == ["b", "a"]
    assert got["0000-0000-0002"].title is None and got["0000-0000-0002"].categoryLabels == []


def test_readings_keep_lowest_seq_and_rerun_adds_nothing(spark):
    pages = Responses()
    body = {"hasMore": False, "links": [{"linkCode": "1111-2222-3333", "globalCCU": 7},
                                        {"linkCode": "", "mnemonic": "playlist_a", "globalCCU": 3},
                                        {"linkCode": "1111-2222-3333", "globalCCU": 9},
                                        {"linkCode": "1111-2222-4444", "globalCCU": 0},
                                        {"linkCode": "1111-2222-5555", "globalCCU": None}]}
    pages.add("2026-01-31 23:58:30", body=body, creator_id=ALICE, page=0)
    pages.rows.append(dict(pages.rows[-1]))  # an exact repeated row
    folder = folder_of(spark, creator_page_responses=pages.frame(spark))
    path = tempfile.mkdtemp(prefix="readings-") + "/ccu_readings"
    first = timeseries.ccu_snapshot_run(spark, folder, path)
    again = timeseries.ccu_snapshot_run(spark, folder, path)
    got = sorted((r.map_id, r.ccu, r.month) for r in again.collect())
    assert got == [("1111-2222-3333", 7, "2026-01"), ("playlist_a", 3, "2026-01")]
    assert first.count() == again.count() == 2
    assert again.where(F.col("timestamp") != F.lit(ts("2026-01-31 23:50")).cast("timestamp")).count() == 0
