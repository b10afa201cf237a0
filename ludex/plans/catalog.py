"""The whole catalog system in one run: every landed response applied to the shared stored tables.

Five workers feed the catalog: map refresh, profile refresh, creators' map pages, storefront rankings and
map counts.  Run one after another on shared tables, their result would depend on who comes first.  Here
all of them read the same stored version and one plan per table merges what they found, so there is no
order: maps seen anywhere are inserted first, then refreshed; owners likewise, then merged with their
profiles; a deleted creator stays deleted.

A run writes a new version of the tables and then notes, in ``applied``, how far it got in the landed
responses.  The next run over the same ``out`` folder starts from that version and applies only what
landed since, so repeating a run changes no table and adds to no log.  A run that dies before its note
leaves the version before it in force.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.timegrid import floor_to_minutes
from ludex.functions.values import blank_to_null
from ludex.operators import creators as cops
from ludex.operators import discovery as dops
from ludex.operators import maps as mops
from ludex.plans.common import DEFAULT_AS_OF, append_log, as_of_column, output_dir, path_exists, stage, write_and_read
from ludex.plans.creators import CREATOR_PAGE_LINKS_SQL
from ludex.plans.discovery import PANEL_POSITIONS_SQL, PANEL_REGION_COVERAGE_SQL, PLACEMENT_STATE_SQL, RankingInputs, RankingReplay
from ludex.plans.maps import ACCEPTED_PAYLOADS_SQL, LATEST_MAP_PAYLOADS_SQL
from ludex.sources import responses as src
from ludex.sources.tables import read_table

TABLES = ("maps", "creators", "discovery_current")
APPLIED = "version int, map_seq long, profile_seq long, slot_micros long"


class Applied(NamedTuple):
    """The version of the tables in force and how far its run got in the landed responses."""

    version: int
    map_seq: int
    profile_seq: int
    slot_micros: int


def last_applied(spark: SparkSession, base: str) -> Applied:
    """What the last finished run under ``base`` noted; version 0 stands for the given tables."""
    if path_exists(spark, f"{base}/applied"):
        notes = spark.read.schema(APPLIED).parquet(f"{base}/applied")
        found = notes.agg(F.max(F.struct(*notes.columns)).alias("last")).first()["last"]
        if found:
            return Applied(*found)
    return Applied(0, -1, -1, -1)


def sightings(accepted: DataFrame, links: DataFrame, placements: DataFrame) -> DataFrame:
    """Every code that a payload, a counted link or a complete panel's placement shows, and the first slot that did."""
    seen = (accepted.select(F.col("mnemonic").alias("code"), floor_to_minutes("cycle_ts").alias("slot"))
            .unionByName(links.where(blank_to_null(F.col("linkCode")).isNotNull()).select(F.col("linkCode").alias("code"), floor_to_minutes("cycle_ts").alias("slot")))
            .unionByName(placements.select(F.col("map_id").alias("code"), "slot")))
    return seen.groupBy("code").agg(F.min("slot").alias("first_indexed"))


def full_catalog_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Apply everything landed to the stored tables and return the catalog as it then stands, a row per map.

    Writes, under ``out`` (a new folder under the shared output folder when not given): the next maps,
    creators and discovery_current tables as ``tables/<version>``, and the logs map_changelog,
    creator_changelog, follower_history, deleted_creators and discovery_events.
    """
    ts = as_of_column(as_of)
    base = out or output_dir(spark, "full_catalog")
    done = last_applied(spark, base)
    work, target = output_dir(spark, "full_catalog_work"), f"{base}/tables/{done.version + 1}"
    maps, creators, state = (read_table(spark, f"{base}/tables/{done.version}" if done.version else folder, name) for name in TABLES)

    accepted = stage(spark, src.accepted_map_payloads(read_table(spark, folder, "map_responses")), work, "payloads")
    outcomes = stage(spark, src.profile_outcomes(read_table(spark, folder, "profile_responses")), work, "outcomes")
    page_rows = read_table(spark, folder, "creator_page_responses")
    links = stage(spark, src.creator_page_chains(page_rows), work, "links")
    placed = stage(spark, RankingInputs(spark, folder).complete_positions(), work, "placements")
    replay = RankingReplay(spark, folder, work, state=state, after=F.timestamp_micros(F.lit(done.slot_micros)))
    new_payloads, new_outcomes = accepted.where(F.col("seq") > done.map_seq), outcomes.where(F.col("seq") > done.profile_seq)

    # Maps: insert every code seen, then let the last payload replace its document.
    append_log(spark, mops.sequential_map_changelog(maps, new_payloads), f"{base}/map_changelog")
    listed = cops.new_maps_from_creators(links, maps, creators, ts).drop("first_indexed", "discovery_source")
    unseen = sightings(accepted, links, placed).join(maps.select("code"), "code", "left_anti").join(listed, "code", "left")
    source = F.when(F.col("awaiting_enrichment"), "creator_maps_discovery_worker").otherwise("discovery_auto_discover")
    known = stage(spark, cops.insert_map_placeholders(maps, unseen.withColumn("ingestion_source", source)), work, "known_maps")
    documents = mops.build_map_documents(mops.latest_payloads(new_payloads), known, ts).drop("cycle_ts")
    placements = write_and_read(spark, replay.state, f"{target}/discovery_current")
    append_log(spark, replay.events, f"{base}/discovery_events")
    summaries = dops.discovery_summary(placements, replay.inputs.surface_ords)
    catalog = write_and_read(spark, dops.patch_map_summaries(mops.upsert_replace(known, documents), summaries, ts), f"{target}/maps")

    # Creators: insert owners that aren't stored, merge profiles and counts, and leave out deleted ones.
    gone = outcomes.where(F.col("outcome") == "not_found").select("creator_id").distinct()
    owners = mops.new_creators_from_maps(mops.creator_candidates(new_payloads), creators, ts).join(gone.withColumnRenamed("creator_id", "id"), "id", "left_anti")
    people = stage(spark, cops.insert_creator_placeholders(creators, owners), work, "known_creators")
    pairs = stage(spark, cops.sequential_pairs(people, new_outcomes), work, "profile_pairs")
    append_log(spark, cops.changelog_rows(pairs), f"{base}/creator_changelog")
    append_log(spark, cops.follower_replay(people, new_outcomes), f"{base}/follower_history")
    deleted = append_log(spark, cops.deletions(people, new_outcomes), f"{base}/deleted_creators", "deleted_at")
    last = pairs.groupBy("creator_id").agg(F.max("seq").alias("seq"))
    merged = cops.merge_profiles(people, cops.merged_fields(pairs.join(last, ["creator_id", "seq"])), ts)
    counts = cops.maps_per_creator(links, src.creator_page_heads(page_rows))
    write_and_read(spark, cops.delete_creators(cops.patch_creator_counts(merged, counts, ts), deleted), f"{target}/creators")

    _note(spark, base, done, accepted, outcomes, replay.inputs.lists)
    refreshed = accepted.select(F.col("mnemonic").alias("code")).distinct().withColumn("refreshed", F.lit(True))
    return catalog.join(refreshed, "code", "left").select(
        "code", F.coalesce("refreshed", F.lit(False)).alias("refreshed"), "version", "accountId", "firstIndexed",
        F.coalesce("discovery_summary.is_featured", F.lit(False)).alias("is_featured"))


def _note(spark: SparkSession, base: str, done: Applied, accepted: DataFrame, outcomes: DataFrame, lists: DataFrame) -> None:
    """Note that the next version is complete, as the last step of a run."""
    reached = [df.agg(F.max(c)).first()[0] for df, c in ((accepted, "seq"), (outcomes, "seq"), (lists, F.unix_micros("slot")))]
    marks = [before if now is None else max(before, now) for before, now in zip(done[1:], reached)]
    spark.createDataFrame([(done.version + 1, *marks)], APPLIED).coalesce(1).write.mode("append").parquet(f"{base}/applied")


# Reference SQL (DuckDB, tables as views, time zone UTC) for the catalog after a first run.
FULL_CATALOG_SQL = "WITH payload AS (" + LATEST_MAP_PAYLOADS_SQL + "), shown AS (" + ACCEPTED_PAYLOADS_SQL + "), link AS (" + CREATOR_PAGE_LINKS_SQL + \
    "), cover AS (" + PANEL_REGION_COVERAGE_SQL + "), place AS (" + PANEL_POSITIONS_SQL + "), standing AS (" + PLACEMENT_STATE_SQL + """),
seen AS (
  SELECT map_id AS code, time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot FROM shown
  UNION ALL SELECT linkCode, time_bucket(INTERVAL 10 MINUTE, cycle_ts) FROM link WHERE linkCode <> ''
  UNION ALL SELECT p.map_id, p.slot FROM place p JOIN cover c ON c.slot = p.slot AND c.surface = p.surface AND c.panel = p.panel AND c.complete),
first_seen AS (SELECT code, min(slot) AS slot FROM seen GROUP BY code),
lister AS (SELECT linkCode AS code, min(creator_id) AS creator_id FROM link WHERE linkCode <> '' GROUP BY linkCode)
SELECT coalesce(m.code, f.code) AS code, p.map_id IS NOT NULL AS refreshed,
       CASE WHEN p.map_id IS NOT NULL THEN p.version ELSE m.version END AS version,
       CASE WHEN p.map_id IS NOT NULL THEN p.accountId WHEN m.code IS NOT NULL THEN m.accountId ELSE l.creator_id END AS accountId,
       coalesce(m.firstIndexed, f.slot) AS firstIndexed,
       coalesce(m.code, f.code) IN (SELECT map_id FROM standing) AS is_featured
FROM maps m FULL OUTER JOIN first_seen f ON f.code = m.code
LEFT JOIN payload p ON p.map_id = coalesce(m.code, f.code) LEFT JOIN lister l ON l.code = f.code
"""
