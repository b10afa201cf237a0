"""Ranking tracker stream over landed panel lists and panel pages.

Each micro-batch stores its responses partitioned by day, re-evaluates
completeness for the slots it touched (reading back only those slots), and
replays, in slot order, each panel's completions that are newer than the panel's
progress.  Events
are appended per batch; the placement state, the per-panel progress and the
patched maps table are written as versions named by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.timegrid import floor_to_minutes
from ludex.operators import discovery as ops
from ludex.operators.creators import insert_creator_placeholders, insert_map_placeholders
from ludex.plans.common import write_and_read
from ludex.sources import responses as src
from ludex.streaming.common import (
    landed_stream, read_latest, read_slots, store_batch_by_slot, write_batch_rows, write_version,
)


def tracker_batch(spark: SparkSession, out: str, stored_state: DataFrame, stored_maps: DataFrame,
                  stored_creators: DataFrame | None = None, payloads: DataFrame | None = None):
    """``foreachBatch`` function; the stored tables seed the first batch.

    Unknown featured maps are inserted into ``maps``.  With ``stored_creators`` and ``payloads`` (latest
    accepted payload per map) their unknown owners are inserted into ``creators`` too.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        stored_rows = store_batch_by_slot(spark, batch.dropDuplicates(["kind", "seq"]), f"{out}/responses", batch_id)
        if stored_rows is None:
            return
        responses, slots = stored_rows
        seen = read_slots(spark, f"{out}/responses", slots, batch_id)
        list_rows = seen.where(F.col("kind") == "list").drop("kind")
        page_rows = seen.where(F.col("kind") == "page").drop("kind")

        state = read_latest(spark, f"{out}/state", batch_id, stored_state)
        progress = read_latest(
            spark, f"{out}/progress", batch_id,
            stored_state.groupBy("surface", "panel").agg(F.max("last_updated").alias("last_slot")))
        known_ords = read_latest(spark, f"{out}/surface_ords", batch_id)
        ords = ops.surface_order(*([known_ords] if known_ords is not None else []), responses)
        ords_path = write_version(ords, f"{out}/surface_ords", batch_id)

        lists = src.surface_lists(list_rows)
        catalog = src.panel_catalog(list_rows)
        coverage = ops.panel_region_coverage(catalog, src.region_completeness(page_rows, stop_on_empty=True))
        positions = ops.assign_positions(ops.dedup_panel_items(src.panel_items(page_rows, stop_on_empty=True)))
        known = state.select("surface", "panel").unionByName(progress.select("surface", "panel"))
        completions = (
            ops.panel_completions(lists, catalog, coverage, known)
            .join(progress, ["surface", "panel"], "left")
            .where(F.col("last_slot").isNull() | (F.col("slot") > F.col("last_slot")))
            .select("slot", "surface", "panel", "empty")
        )
        events, next_state = ops.replay_panel_cycles(state, positions, completions)
        write_batch_rows(spark, events, f"{out}/events", batch_id)
        state_path = write_version(next_state, f"{out}/state", batch_id)
        advanced = (
            progress.unionByName(completions.select("surface", "panel", F.col("slot").alias("last_slot")))
            .unionByName(catalog.select("surface", "panel", F.lit(None).cast("timestamp").alias("last_slot")))
            .where(F.col("panel").isNotNull())
            .groupBy("surface", "panel").agg(F.max("last_slot").alias("last_slot"))
        )
        write_version(advanced, f"{out}/progress", batch_id)

        as_of = responses.agg(F.max(floor_to_minutes("cycle_ts"))).first()[0]
        maps = read_latest(spark, f"{out}/maps", batch_id, stored_maps)
        placed = positions.join(ops.filled_completions(completions), ["slot", "surface", "panel"], "left_semi")
        new_maps = write_and_read(spark, ops.new_maps_from_placements(placed, maps), f"{out}/map_placeholders/v={batch_id}")
        if stored_creators is not None and payloads is not None:
            creators = read_latest(spark, f"{out}/creators", batch_id, stored_creators)
            owners = ops.new_owners_of_maps(new_maps, payloads, creators, F.lit(as_of).cast("timestamp"))
            write_version(insert_creator_placeholders(creators, owners), f"{out}/creators", batch_id)
        maps = insert_map_placeholders(maps, new_maps)
        summaries = ops.discovery_summary(spark.read.parquet(state_path), spark.read.parquet(ords_path))
        write_version(ops.patch_map_summaries(maps, summaries, F.lit(as_of).cast("timestamp")), f"{out}/maps",
                      batch_id)

    return run


def start_discovery_tracker_stream(spark: SparkSession, lists_landing: str, pages_landing: str, out: str,
                                   checkpoint: str, stored_state: DataFrame, stored_maps: DataFrame,
                                   max_files_per_trigger: int | None = None, stored_creators: DataFrame | None = None,
                                   payloads: DataFrame | None = None):
    """Start the tracker over two landing folders (panel lists and panel pages), ``availableNow``."""
    lists = landed_stream(spark, lists_landing, max_files_per_trigger, "landed_lists").withColumn("kind", F.lit("list"))
    pages = landed_stream(spark, pages_landing, max_files_per_trigger, "landed_pages").withColumn("kind", F.lit("page"))
    return (lists.unionByName(pages).writeStream
            .foreachBatch(tracker_batch(spark, out, stored_state, stored_maps, stored_creators, payloads))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_stream_events(spark: SparkSession, out: str) -> DataFrame:
    """All events written by the tracker stream so far."""
    return spark.read.parquet(f"{out}/events").select(*ops.EVENT_COLUMNS)
