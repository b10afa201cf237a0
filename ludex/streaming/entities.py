"""Map refresh, profile refresh and catalog discovery streams.

The three jobs share the stored ``maps`` and ``creators`` tables; each writes its
next version of them per micro-batch (``v=<batch_id>``) and appends its logs
keyed by batch id.  Each micro-batch is stored once and read
back, so the later steps do not rerun the streaming plan.  Run them one after another with ``availableNow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import creators as cops
from ludex.operators import maps as mops
from ludex.sources import responses as src
from ludex.streaming.common import (
    landed_stream, read_batch_rows, read_latest, read_slots, store_batch, store_batch_by_slot, write_batch_rows, write_version,
)


def _batch_time(batch: DataFrame):
    """Latest cycle start in the batch: the batch's ``as_of`` (a single scalar)."""
    value = batch.agg(F.max("cycle_ts")).first()[0]
    return None if value is None else F.lit(value).cast("timestamp")


def map_refresh_batch(spark: SparkSession, out: str, stored_maps: DataFrame, stored_creators: DataFrame):
    """Per batch: changelog against the current maps, upsert of the latest payloads, owner placeholders."""

    def run(batch: DataFrame, batch_id: int) -> None:
        responses = store_batch(spark, batch.dropDuplicates(["seq"]), f"{out}/responses", batch_id)
        if responses is None:
            return
        as_of = _batch_time(responses)
        maps = read_latest(spark, f"{out}/maps", batch_id, stored_maps)
        creators = read_latest(spark, f"{out}/creators", batch_id, stored_creators)
        accepted = src.accepted_map_payloads(responses)
        write_batch_rows(spark, mops.sequential_map_changelog(maps, accepted), f"{out}/map_changelog", batch_id)
        docs = mops.build_map_documents(mops.latest_payloads(accepted), maps, as_of).drop("cycle_ts")
        write_version(mops.upsert_replace(maps, docs), f"{out}/maps", batch_id)
        owners = mops.new_creators_from_maps(mops.creator_candidates(accepted), creators, as_of)
        write_version(cops.insert_creator_placeholders(creators, owners), f"{out}/creators", batch_id)

    return run


def profile_refresh_batch(spark: SparkSession, out: str, stored_creators: DataFrame):
    """Per batch: merge, changelog and follower history against the running state; 404 deletions."""

    def run(batch: DataFrame, batch_id: int) -> None:
        responses = store_batch(spark, batch.dropDuplicates(["seq"]), f"{out}/responses", batch_id)
        if responses is None:
            return
        as_of = _batch_time(responses)
        creators = read_latest(spark, f"{out}/creators", batch_id, stored_creators)
        outcomes = src.profile_outcomes(responses)
        pairs = cops.sequential_pairs(creators, outcomes)
        write_batch_rows(spark, cops.changelog_rows(pairs), f"{out}/creator_changelog", batch_id)
        write_batch_rows(spark, cops.follower_replay(creators, outcomes), f"{out}/follower_history", batch_id)
        gone = cops.deletions(creators, outcomes)
        write_batch_rows(spark, gone, f"{out}/deleted_creators", batch_id)
        last = pairs.groupBy("creator_id").agg(F.max("seq").alias("seq"))
        merged = cops.merged_fields(pairs.join(last, ["creator_id", "seq"]))
        write_version(cops.delete_creators(cops.merge_profiles(creators, merged, as_of), gone), f"{out}/creators",
                      batch_id)

    return run


def catalog_discovery_batch(spark: SparkSession, out: str, stored_maps: DataFrame, stored_creators: DataFrame):
    """Per batch: rebuild touched chains, insert placeholders for unseen codes, refresh map counts.

    Responses are stored partitioned by day, and a batch reads back only the slots
    it touched.  Each creator's latest count is kept in a small versioned table
    (``counts``, whose ``_fresh`` flag marks the counts this batch advanced); a count
    replaces it only for a cycle at least as new, so late pages of an old cycle never
    undo a newer count.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        stored_rows = store_batch_by_slot(spark, batch.dropDuplicates(["seq"]), f"{out}/responses", batch_id)
        if stored_rows is None:
            return
        responses, slots = stored_rows
        as_of = _batch_time(responses)
        touched = responses.select("cycle_ts", "creator_id").distinct()
        rows = (read_slots(spark, f"{out}/responses", slots, batch_id)
                .join(touched, ["cycle_ts", "creator_id"], "left_semi"))
        chains = src.creator_page_chains(rows)
        maps = read_latest(spark, f"{out}/maps", batch_id, stored_maps)
        creators = read_latest(spark, f"{out}/creators", batch_id, stored_creators)
        placeholders = cops.new_maps_from_creators(chains, maps, creators, as_of)
        write_batch_rows(spark, placeholders, f"{out}/map_placeholders", batch_id)
        write_version(cops.insert_map_placeholders(maps, placeholders), f"{out}/maps", batch_id)

        fresh = cops.maps_per_creator(chains, src.creator_page_heads(rows))
        known = read_latest(spark, f"{out}/counts", batch_id)
        if known is None:
            known = spark.createDataFrame([], "creator_id string, maps_created bigint, as_of_cycle timestamp")
        known = known.select("creator_id", "maps_created", "as_of_cycle")
        candidates = (known.select("*", F.lit(0).alias("_fresh"))
                      .unionByName(fresh.select("creator_id", "maps_created", "as_of_cycle", F.lit(1).alias("_fresh"))))
        best = candidates.groupBy("creator_id").agg(
            F.max_by(F.struct("maps_created", "as_of_cycle", "_fresh"), F.struct("as_of_cycle", "_fresh")).alias("b"))
        counts_path = write_version(best.select("creator_id", "b.maps_created", "b.as_of_cycle", "b._fresh"),
                                    f"{out}/counts", batch_id)
        advanced = spark.read.parquet(counts_path).where(F.col("_fresh") == 1).drop("_fresh")
        write_version(cops.patch_creator_counts(creators, advanced, as_of), f"{out}/creators", batch_id)

    return run


def catalog_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Per creator: the latest count the catalog stream kept and the placeholders credited to them."""
    counts = read_latest(spark, f"{out}/counts", 1 << 62)
    if counts is None:
        raise FileNotFoundError("no creator counts written yet")
    placeholders = read_batch_rows(spark, f"{out}/map_placeholders")
    if placeholders is None:
        placeholders = spark.createDataFrame([], "accountId string")
    return cops.catalog_outcomes(counts.drop("_fresh"), placeholders)


def start(spark: SparkSession, landing: str, checkpoint: str, run, max_files_per_trigger: int | None = None):
    """Start one entity stream over ``landing`` with ``availableNow``."""
    return (landed_stream(spark, landing, max_files_per_trigger).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_log(spark: SparkSession, out: str, name: str) -> DataFrame:
    """All rows of log ``name`` written by a stream."""
    rows = read_batch_rows(spark, f"{out}/{name}")
    if rows is None:
        raise FileNotFoundError(f"no rows written to {name} yet")
    return rows.drop("batch_id")
