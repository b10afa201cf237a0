"""Storefront rankings: deduplication, positions, completeness, events and state.

A ranking cycle is the 10-minute slot of the responses' ``cycle_ts``.  A panel is
diffed only in slots where it was fetched completely; its stored placements are
then replaced as a whole.  Removal is an absence, so events come from a full
outer join of a panel's placements in one completed slot against its placements
in the previous completed slot (or the stored state before the first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.timegrid import utc_date, within_trailing
from ludex.functions.values import blank_to_null
from ludex.sources.tables import REGIONS

PLACEMENT_KEY = ["surface", "panel", "map_id", "region"]
EVENT_COLUMNS = ["event_type", "surface", "panel", "map_id", "region", "position", "previous_position", "timestamp"]
_LAST = 2_147_483_647


def dedup_panel_items(items: DataFrame) -> DataFrame:
    """Keep the first item per map key in each (slot, surface, panel), across regions in order.

    The key is ``linkCode`` unless blank, else ``mnemonic``; items with neither are
    dropped.  "First" follows (region_ord, page, item_ord).  One aggregate with
    partial aggregation before the shuffle.
    """
    key = F.coalesce(blank_to_null(F.col("linkCode")), blank_to_null(F.col("mnemonic")))
    order = F.struct(
        F.coalesce(F.col("region_ord"), F.lit(_LAST)).alias("o_region"), "page", "item_ord", "region",
        "region_ord", "linkCode", "mnemonic", "surface_ord",
    )
    return (
        items.select("*", key.alias("item_key"))
        .where(F.col("item_key").isNotNull())
        .groupBy("slot", "surface", "panel", "item_key")
        .agg(F.min(order).alias("f"))
        .select("slot", "surface", "panel", "item_key", "f.region", "f.region_ord", "f.page", "f.item_ord",
                "f.linkCode", "f.mnemonic", "f.surface_ord")
    )


def assign_positions(deduped: DataFrame) -> DataFrame:
    """Zero-based positions in each panel's deduplicated list; keyless-code items leave gaps.

    Items are numbered first and those whose ``linkCode`` is blank are dropped after,
    so a mnemonic-only playlist keeps its slot in the numbering.
    """
    w = Window.partitionBy("slot", "surface", "panel").orderBy(
        F.coalesce(F.col("region_ord"), F.lit(_LAST)), "page", "item_ord")
    return (
        deduped.select("*", (F.row_number().over(w) - 1).cast("int").alias("position"))
        .where(blank_to_null(F.col("linkCode")).isNotNull())
        .select("slot", "surface", "surface_ord", "panel", F.col("linkCode").alias("map_id"), "region", "position")
    )


def cap_panels(catalog: DataFrame, max_panels: int | None = None) -> DataFrame:
    """The first ``max_panels`` panels of each surface's list (all of them when None or 0)."""
    if not max_panels:
        return catalog
    return catalog.where(F.col("panel_ord") < F.lit(max_panels))


def panel_region_coverage(catalog: DataFrame, completeness: DataFrame, regions=REGIONS) -> DataFrame:
    """Per listed (slot, surface, panel): how many regions were fetched completely, and whether all were."""
    panels = catalog.groupBy("slot", "surface", "panel").agg(F.min("surface_ord").alias("surface_ord"))
    grid = panels.select("*", F.explode(F.array(*[F.lit(r) for r in regions])).alias("region"))
    joined = grid.join(completeness, ["slot", "surface", "panel", "region"], "left")
    return joined.groupBy("slot", "surface", "panel").agg(
        F.count_if(F.coalesce(F.col("complete"), F.lit(False))).cast("int").alias("regions_complete"),
    ).select("*", (F.col("regions_complete") == F.lit(len(regions))).alias("complete"))


def panel_completions(lists: DataFrame, catalog: DataFrame, coverage: DataFrame, state: DataFrame) -> DataFrame:
    """(slot, surface, panel, empty) rows whose stored placements are replaced in that slot.

    A listed panel completes when all regions were fetched completely.  A panel the
    surface is known to have (stored, or listed in any slot) that is missing from a
    successfully fetched list completes empty (``empty`` true): pages fetched for it
    in that slot are ignored.  Panels with no stored placements that complete empty
    produce neither events nor state, so the broader set is safe.
    """
    listed = coverage.where(F.col("complete")).select("slot", "surface", "panel", F.lit(False).alias("empty"))
    known = (
        state.select("surface", "panel")
        .unionByName(catalog.select("surface", "panel"))
        .where(F.col("panel").isNotNull())
        .distinct()
    )
    ok_lists = lists.where(F.col("ok")).select("slot", "surface")
    missing = (
        ok_lists.join(known, "surface")
        .join(catalog.select("slot", "surface", "panel"), ["slot", "surface", "panel"], "left_anti")
    )
    return listed.unionByName(missing.select("slot", "surface", "panel", F.lit(True).alias("empty"))).distinct()


def filled_completions(completions: DataFrame) -> DataFrame:
    """The completions whose placements come from the slot's pages (not the empty ones)."""
    if "empty" not in completions.columns:
        return completions.select("slot", "surface", "panel")
    return completions.where(~F.col("empty")).select("slot", "surface", "panel")


def diff_placements(old: DataFrame, new: DataFrame) -> DataFrame:
    """ADDED, REMOVED and MOVED events between two placement sets of the same cycles.

    Both inputs carry (cycle, surface, panel, map_id, region, position).  New only is
    ADDED with no previous position; old only is REMOVED with both positions equal to
    the old one; a changed position is MOVED.  Equal placements give no row.
    """
    keys = ["cycle"] + PLACEMENT_KEY
    n = new.select(*keys, F.col("position").alias("new_pos"), F.lit(True).alias("in_new"))
    o = old.select(*keys, F.col("position").alias("old_pos"), F.lit(True).alias("in_old"))
    j = n.join(o, keys, "full_outer")
    in_new = F.coalesce(F.col("in_new"), F.lit(False))
    in_old = F.coalesce(F.col("in_old"), F.lit(False))
    event = (
        F.when(in_new & ~in_old, F.lit("ADDED"))
        .when(in_old & ~in_new, F.lit("REMOVED"))
        .when(~F.col("new_pos").eqNullSafe(F.col("old_pos")), F.lit("MOVED"))
    )
    position = F.when(in_new, F.col("new_pos")).otherwise(F.col("old_pos"))
    previous = F.when(in_old, F.col("old_pos"))
    return (
        j.select(event.alias("event_type"), *PLACEMENT_KEY, position.cast("int").alias("position"),
                 previous.cast("int").alias("previous_position"), F.col("cycle").alias("timestamp"))
        .where(F.col("event_type").isNotNull())
    )


def replay_panel_cycles(state: DataFrame, positions: DataFrame, completions: DataFrame):
    """Apply every completed (slot, panel) in slot order to the stored placements.

    Returns ``(events, next_state)``.  Each completion is diffed against the panel's
    previous completion, or the stored rows before its first; the next state holds,
    per panel, the placements of its last completion (``last_updated`` = that slot)
    or the stored rows if it never completed.
    """
    w = Window.partitionBy("surface", "panel").orderBy("slot")
    comps = completions.select("slot", "surface", "panel", F.lag("slot").over(w).alias("prev_slot"))
    placed = positions.join(filled_completions(completions), ["slot", "surface", "panel"], "left_semi").select(
        "slot", *PLACEMENT_KEY, "position")
    stored = state.select(F.lit(None).cast("timestamp").alias("slot"), *PLACEMENT_KEY, "position")
    new = comps.join(placed, ["slot", "surface", "panel"]).select(
        F.col("slot").alias("cycle"), *PLACEMENT_KEY, "position")
    versions = placed.unionByName(stored)
    c = comps.alias("c")
    v = versions.alias("v")
    old = c.join(
        v,
        (F.col("c.surface") == F.col("v.surface")) & (F.col("c.panel") == F.col("v.panel"))
        & F.col("c.prev_slot").eqNullSafe(F.col("v.slot")),
    ).select(F.col("c.slot").alias("cycle"), "v.surface", "v.panel", "v.map_id", "v.region", "v.position")
    events = diff_placements(old, new)
    last = completions.groupBy("surface", "panel").agg(F.max("slot").alias("slot"))
    from_cycles = placed.join(last, ["surface", "panel", "slot"]).select(
        *PLACEMENT_KEY, "position", F.col("slot").alias("last_updated"))
    next_state = publish_current_snapshot(state, from_cycles, last)
    return events.select(*EVENT_COLUMNS), next_state


def placement_history(state: DataFrame, positions: DataFrame, completions: DataFrame, minutes: int = 10) -> DataFrame:
    """The placement table after each slot in which a panel completed, with the slot as ``cycle``.

    A panel's placements stand from its completion to the slot before its next one, its
    stored rows until its first.
    """
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    first, last = completions.agg(F.unix_micros(F.min("slot")), F.unix_micros(F.max("slot"))).first()
    begin, end = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
    following = F.lead("slot").over(Window.partitionBy("surface", "panel").orderBy("slot"))
    spans = completions.select("slot", "surface", "panel", F.coalesce(following - step, end).alias("until"))
    placed = positions.join(filled_completions(completions), ["slot", "surface", "panel"], "left_semi").join(
        spans, ["slot", "surface", "panel"]).select(
        *PLACEMENT_KEY, "position", F.col("slot").alias("last_updated"), F.col("slot").alias("since"), "until")
    firsts = completions.groupBy("surface", "panel").agg((F.min("slot") - step).alias("until"))
    stored = state.join(firsts, ["surface", "panel"], "left").select(
        *PLACEMENT_KEY, "position", "last_updated", begin.alias("since"), F.coalesce("until", end).alias("until"))
    standing = placed.unionByName(stored).where(F.col("since") <= F.col("until"))
    by_cycle = standing.select(*PLACEMENT_KEY, "position", "last_updated",
                               F.explode(F.sequence("since", "until", step)).alias("cycle"))
    return by_cycle.join(completions.select(F.col("slot").alias("cycle")), "cycle", "left_semi")


def placement_intervals(stored: DataFrame, events: DataFrame) -> DataFrame:
    """One row per unbroken stretch in which a placement stands at one position.

    ``valid_from`` is NULL where ``stored`` already had it there, ``valid_to`` and ``ended_by``
    (``MOVED`` or ``REMOVED``) while it still stands.  Every event of a placement ends the stretch
    before it, so a stretch needs no copy of the table per slot and no second diff.
    """
    w = Window.partitionBy(*PLACEMENT_KEY).orderBy("valid_from")  # NULL comes first
    changes = (
        stored.select(*PLACEMENT_KEY, "position", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("STORED").alias("event_type"))
        .unionByName(events.select(*PLACEMENT_KEY, "position", F.col("timestamp").alias("valid_from"), "event_type"))
        .select("*", F.lead("valid_from").over(w).alias("valid_to"), F.lead("event_type").over(w).alias("ended_by"))
    )
    return changes.where(F.col("event_type") != "REMOVED").select(
        *PLACEMENT_KEY, F.col("position").cast("int").alias("position"), "valid_from", "valid_to", "ended_by")


def placements_at(history: DataFrame, moment) -> DataFrame:
    """The placements of :func:`placement_intervals` that stood after the slot ``moment``."""
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).select(*PLACEMENT_KEY, "position")


def discovery_entries(stored: DataFrame, events: DataFrame) -> DataFrame:
    """(map_id, entered_at): slots before which a map had no placement anywhere and after which it has one.

    Counts a map's placements over time from its events, so moves between panels, surfaces or
    regions in one slot are no entry.
    """
    step = F.when(F.col("event_type") == "ADDED", 1).when(F.col("event_type") == "REMOVED", -1).otherwise(0)
    changes = events.groupBy("map_id", F.col("timestamp").alias("entered_at")).agg(F.sum(step).alias("change")).unionByName(
        stored.groupBy("map_id").agg(F.count("*").alias("change")).withColumn("entered_at", F.lit(None).cast("timestamp")))
    after = F.sum("change").over(Window.partitionBy("map_id").orderBy("entered_at").rowsBetween(Window.unboundedPreceding, 0))
    return changes.select("map_id", "entered_at", "change", after.alias("after")).where(
        F.col("entered_at").isNotNull() & (F.col("after") > 0) & (F.col("after") == F.col("change"))).select("map_id", "entered_at")


def storefront_exposure(history: DataFrame, slots: DataFrame, owners: DataFrame, minutes: int = 10) -> DataFrame:
    """Each creator's placement time, share, maps and best position per UTC day and surface.

    Every placement of :func:`placement_intervals` counts for each of ``slots`` after which it stands.
    It meets each day's slots as one short list, so no table is built per slot.  ``owners`` has map_id and
    creator_id; placements of maps without one go to NULL.
    """
    days = slots.groupBy(utc_date(F.col("slot")).alias("day")).agg(F.collect_set("slot").alias("slots"))
    first, last = slots.agg(F.unix_micros(F.min("slot")), F.unix_micros(F.max("slot"))).first()
    begin, end = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
    spans = history.select("*", F.coalesce("valid_from", begin).alias("since"), F.coalesce("valid_to", end + F.expr(f"INTERVAL {minutes} MINUTES")).alias("until"))
    daily = spans.where(F.col("since") < F.col("until")).select("*", F.explode(F.sequence(utc_date(F.col("since")), utc_date(F.col("until")))).alias("day")).join(days, "day")
    stood = F.size(F.filter("slots", lambda s: (s >= F.col("since")) & (s < F.col("until"))))
    counted = daily.select("day", "surface", "map_id", "position", stood.alias("n")).where("n > 0").join(owners, "map_id", "left").groupBy(
        "day", "surface", "creator_id").agg(F.sum("n").alias("n"), F.count_distinct("map_id").alias("maps"), F.min("position").cast("int").alias("best_position"))
    return counted.select("day", "surface", "creator_id", (F.col("n") * minutes / 60).alias("placement_hours"),
                          (F.col("n") / F.sum("n").over(Window.partitionBy("day", "surface"))).alias("share"), "maps", "best_position")


def last_placements(stored: DataFrame, positions: DataFrame) -> DataFrame:
    """Every placement ever held, as it was last written; nothing is ever removed.

    ``positions`` (with ``slot``) overwrite ``stored`` placements, later slots earlier ones.
    """
    written = F.struct("slot", F.col("position").cast("int").alias("position"), "last_updated")
    rows = (stored.select(*PLACEMENT_KEY, "position", "last_updated", F.lit(None).cast("timestamp").alias("slot"))
            .unionByName(positions.select(*PLACEMENT_KEY, "position", F.col("slot").alias("last_updated"), "slot")))
    return with_placement_id(rows.groupBy(*PLACEMENT_KEY).agg(F.max(written).alias("r")).select(*PLACEMENT_KEY, "r.position", "r.last_updated"))


def first_complete_events(state: DataFrame, positions: DataFrame, coverage: DataFrame) -> DataFrame:
    """Events between the stored placements and each listed panel's first complete slot."""
    first = coverage.where(F.col("complete")).groupBy("surface", "panel").agg(F.min("slot").alias("slot"))
    new = positions.join(first, ["slot", "surface", "panel"]).select(
        F.col("slot").alias("cycle"), *PLACEMENT_KEY, "position")
    old = state.join(first, ["surface", "panel"]).select(F.col("slot").alias("cycle"), *PLACEMENT_KEY, "position")
    return diff_placements(old, new).select(*EVENT_COLUMNS)


def publish_current_snapshot(current: DataFrame, snapshot: DataFrame, complete: DataFrame,
                             keep_stale: bool = False) -> DataFrame:
    """Next placement table after one cycle: ``snapshot`` replaces the ``complete`` panels.

    ``snapshot`` holds the new placements (placement key, position, last_updated) of
    the completed (surface, panel) pairs in ``complete``.  With ``keep_stale`` a
    placement that left its panel is kept with its old position and time, as the
    original tracker did; by default a completed panel is replaced as a whole.
    """
    new = snapshot.select(*PLACEMENT_KEY, "position", "last_updated")
    if keep_stale:
        kept = current.join(new.select(*PLACEMENT_KEY), PLACEMENT_KEY, "left_anti")
    else:
        kept = current.join(complete.select("surface", "panel").distinct(), ["surface", "panel"], "left_anti")
    return with_placement_id(kept.select(*PLACEMENT_KEY, "position", "last_updated").unionByName(new))


def with_placement_id(placements: DataFrame) -> DataFrame:
    """Add the stored id ``surface-panel-map_id-region`` (joins always use the four columns)."""
    return placements.select(
        F.concat_ws("-", *PLACEMENT_KEY).alias("id"), *PLACEMENT_KEY,
        F.col("position").cast("int").alias("position"), "last_updated")


def event_type_counts(events: DataFrame) -> DataFrame:
    """ADDED, REMOVED, MOVED and total counts per event timestamp."""
    return events.groupBy("timestamp").agg(
        F.count_if(F.col("event_type") == "ADDED").alias("added"),
        F.count_if(F.col("event_type") == "REMOVED").alias("removed"),
        F.count_if(F.col("event_type") == "MOVED").alias("moved"),
    ).select("timestamp", "added", "removed", "moved", (F.col("added") + F.col("removed") + F.col("moved")).alias("total"))


def surface_order(*frames: DataFrame) -> DataFrame:
    """Scan order of each surface from any frames carrying (surface, surface_ord)."""
    parts = [f.select("surface", "surface_ord") for f in frames]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("surface").agg(F.min("surface_ord").alias("surface_ord"))


def discovery_summary(placements: DataFrame, surface_ords: DataFrame) -> DataFrame:
    """Per featured map: distinct surfaces, first surface in scan order and best position."""
    scan = F.struct(F.coalesce(F.col("surface_ord"), F.lit(_LAST)).alias("o"), "surface", "panel", "position")
    return (
        placements.join(surface_ords, "surface", "left")
        .groupBy("map_id")
        .agg(
            F.count_distinct("surface").alias("surface_count"),
            F.min(scan).alias("first"),
            F.min("position").alias("best_position"),
        )
        .select("map_id", F.lit(True).alias("is_featured"), "surface_count",
                F.col("first.surface").alias("first_surface"), F.col("best_position").cast("int").alias("best_position"))
    )


def patch_map_summaries(maps: DataFrame, summaries: DataFrame, as_of) -> DataFrame:
    """Write summaries into ``discovery_summary`` of stored maps; maps that left become not featured.

    Maps with a summary take its fields and ``last_updated = as_of``.  A stored map
    without one that was featured keeps its other summary fields with
    ``is_featured = false``; otherwise its summary is unchanged.  Summaries of maps
    that are not stored are not inserted.
    """
    s = summaries.select(F.col("map_id").alias("code"),
                         F.struct(F.col("is_featured"), F.col("surface_count"), F.col("first_surface"),
                                  F.col("best_position"), as_of.alias("last_updated")).alias("new_summary"))
    joined = maps.join(s, "code", "left")
    old = F.col("discovery_summary")
    left = old.withField("is_featured", F.lit(False))
    patched = (
        F.when(F.col("new_summary").isNotNull(), F.col("new_summary"))
        .when(F.coalesce(old.getField("is_featured"), F.lit(False)), left)
        .otherwise(old)
    )
    return joined.withColumn("discovery_summary", patched.cast(maps.schema["discovery_summary"].dataType)).drop(
        "new_summary")


def new_maps_from_placements(placements: DataFrame, maps: DataFrame) -> DataFrame:
    """Featured maps not stored yet, with the earliest slot each was placed."""
    return (
        placements.groupBy("map_id").agg(F.min("slot").alias("first_indexed"))
        .join(maps.select(F.col("code").alias("map_id")), "map_id", "left_anti")
        .select(F.col("map_id").alias("code"), "first_indexed",
                F.lit("discovery_auto_discover").alias("ingestion_source"))
    )


def new_owners_of_maps(new_maps: DataFrame, latest_payloads: DataFrame, creators: DataFrame, as_of) -> DataFrame:
    """Nameless placeholders for unknown owners of newly featured maps."""
    owners = (
        new_maps.select(F.col("code").alias("map_id"))
        .join(latest_payloads.select("map_id", "accountId"), "map_id")
        .select(blank_to_null(F.col("accountId")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
        .join(creators.select("id"), "id", "left_anti")
    )
    return owners.select("id", F.col("id").alias("account_id"), F.lit(None).cast("string").alias("display_name"),
                         as_of.alias("first_indexed"), F.lit("discovery_auto_discover").alias("ingestion_source"))


def discovery_rollup(catalog: DataFrame, lists: DataFrame, deduped: DataFrame) -> DataFrame:
    """Deduplicated item totals per panel, per surface and per slot in one ROLLUP.

    Listed panels count 1 with their items (0 when empty or failed); surfaces whose
    list failed or is empty appear at surface level with 0 panels and 0 items.
    """
    counts = deduped.groupBy("slot", "surface", "panel").agg(F.count(F.lit(1)).alias("n"))
    listed = (
        catalog.select("slot", "surface", "panel").distinct()
        .join(counts, ["slot", "surface", "panel"], "left")
        .select("slot", "surface", "panel", F.lit(1).alias("panels"), F.coalesce("n", F.lit(0)).alias("items"),
                F.lit(False).alias("filler"))
    )
    surfaces = lists.select(
        "slot", "surface", F.lit(None).cast("string").alias("panel"), F.lit(0).alias("panels"),
        F.lit(0).alias("items"), F.lit(True).alias("filler"))
    base = listed.unionByName(surfaces)
    rolled = base.rollup("slot", "surface", "panel").agg(
        F.sum("panels").cast("bigint").alias("panels"), F.sum("items").cast("bigint").alias("items"),
        F.min(F.col("filler").cast("int")).alias("only_filler"), F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, F.lit("panel")).when(F.col("gid") == 1, F.lit("surface")).when(
        F.col("gid") == 3, F.lit("all"))
    return (
        rolled.where(F.col("slot").isNotNull() & F.col("gid").isin(0, 1, 3)
                     & ~((F.col("gid") == 0) & (F.col("only_filler") == 1)))
        .select("slot", level.alias("level"), "surface", "panel", "panels", "items")
    )


def nest_discovery_documents(lists: DataFrame, catalog: DataFrame, deduped: DataFrame) -> DataFrame:
    """One JSON document per fetched list: ordered panels (maybe none), each with ordered items and counts."""
    w = Window.partitionBy("slot", "surface", "panel").orderBy(
        F.coalesce(F.col("region_ord"), F.lit(_LAST)), "page", "item_ord")
    items = deduped.select("*", (F.row_number().over(w) - 1).alias("rank")).groupBy("slot", "surface", "panel").agg(
        F.sort_array(F.collect_list(F.struct("rank", "item_key", "linkCode", "mnemonic", "region"))).alias("items"))
    panels = catalog.join(items, ["slot", "surface", "panel"], "left").select(
        "slot", "surface",
        F.struct(
            "panel_ord", F.col("panel").alias("name"), "display_name", "panel_type", "subtitle",
            F.coalesce(F.size("items"), F.lit(0)).alias("item_count"),
            F.transform(F.coalesce("items", F.array()),
                        lambda x: F.struct(x["rank"].alias("position"), x["linkCode"].alias("linkCode"),
                                           x["mnemonic"].alias("mnemonic"), x["region"].alias("region"))).alias("items"),
        ).alias("p"),
    )
    nested = panels.groupBy("slot", "surface").agg(F.sort_array(F.collect_list("p")).alias("panels"))
    none = F.array().cast(nested.schema["panels"].dataType)
    docs = lists.where(F.col("ok")).join(nested, ["slot", "surface"], "left").select(
        "slot", "surface", "surface_ord", F.col("p.testVariantName").alias("test_variant"),
        F.coalesce("panels", none).alias("panels"))
    body = F.struct(
        F.col("surface").alias("surface"), F.col("test_variant").alias("testVariantName"),
        F.size("panels").alias("panel_count"),
        F.aggregate("panels", F.lit(0), lambda acc, p: acc + p["item_count"]).alias("item_count"),
        F.col("panels").alias("panels"),
    )
    return docs.select("slot", "surface", "surface_ord", F.size("panels").alias("panel_count"),
                       F.to_json(body).alias("document"))


def discovery_history_metrics(maps: DataFrame, events: DataFrame, state: DataFrame, stored: DataFrame,
                              placements: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per stored map: in discovery now, ADDED events in the last ``days``, best position ever,
    first and last time seen in discovery.

    ``placements`` are the placements of completed panels over all slots; ``stored``
    is the placement state before them.  Last seen is ``as_of`` for a featured map,
    else its last REMOVED event (else the stored last-seen value).
    """
    now = state.groupBy("map_id").agg(F.lit(True).alias("in_now"))
    ev = events.groupBy("map_id").agg(
        F.count_if((F.col("event_type") == "ADDED") & within_trailing("timestamp", as_of, days * 86_400_000_000)).alias(
            "added_recent"),
        F.max(F.when(F.col("event_type") == "REMOVED", F.col("timestamp"))).alias("last_removed"),
    )
    seen = (
        placements.select("map_id", "position", F.col("slot").alias("t"))
        .unionByName(stored.select("map_id", "position", F.col("last_updated").alias("t")))
        .groupBy("map_id").agg(F.min("position").alias("best"), F.min("t").alias("first_seen"))
    )
    m = maps.select("code", "discoveryFirstSeen", "discoveryLastSeen", "bestDiscoveryPosition")
    j = (m.join(now.withColumnRenamed("map_id", "code"), "code", "left")
         .join(ev.withColumnRenamed("map_id", "code"), "code", "left")
         .join(seen.withColumnRenamed("map_id", "code"), "code", "left"))
    in_now = F.coalesce(F.col("in_now"), F.lit(False))
    return j.select(
        "code",
        in_now.alias("inDiscovery"),
        F.coalesce(F.col("added_recent"), F.lit(0)).cast("bigint").alias("discoveryAppearances7d"),
        F.least(F.col("best"), F.col("bestDiscoveryPosition")).cast("int").alias("bestDiscoveryPosition"),
        F.least(F.col("first_seen"), F.col("discoveryFirstSeen")).alias("discoveryFirstSeen"),
        F.when(in_now, as_of).otherwise(F.coalesce(F.col("last_removed"), F.col("discoveryLastSeen"))).alias(
            "discoveryLastSeen"),
    )
