"""Ranking tracker jobs over landed panel lists and pages and the stored placements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.timegrid import floor_to_minutes
from ludex.operators import discovery as ops
from ludex.operators.creators import insert_creator_placeholders, insert_map_placeholders
from ludex.operators.quality import map_owner
from ludex.plans.common import (
    DEFAULT_AS_OF, append_log, as_of_column, output_dir, stage, store_placeholders, write_and_read,
)
from ludex.plans.maps import LATEST_MAP_PAYLOADS_SQL, latest_payloads_of
from ludex.sources import responses as src
from ludex.sources.tables import read_table, scan_current_snapshot, table_path

MAX_PAGES = 2


class RankingInputs:
    """Lazily built inputs of the ranking jobs for one folder of tables.

    A replay that goes on from an earlier one gives that one's ``state`` and reads only slots ``after`` its last.
    """

    def __init__(self, spark: SparkSession, folder: str, stop_on_empty: bool = False, max_pages: int = MAX_PAGES,
                 max_panels: int | None = None, staging: str | None = None, state: DataFrame | None = None, after=None):
        self.spark = spark
        self.folder = folder
        list_rows = read_table(spark, folder, "panel_list_responses")
        page_rows = read_table(spark, folder, "panel_page_responses")
        self.surface_ords = ops.surface_order(list_rows, page_rows)
        if after is not None:
            list_rows, page_rows = (r.where(floor_to_minutes("cycle_ts") > after) for r in (list_rows, page_rows))
        self.lists = src.surface_lists(list_rows)
        self.listed = src.panel_catalog(list_rows)
        self.catalog = ops.cap_panels(self.listed, max_panels)
        chains = src.panel_page_chains(page_rows, max_pages, stop_on_empty=stop_on_empty)
        if staging:
            # Pages are parsed once; items and completeness both read the staged chains.
            chains = stage(spark, chains, staging, "page_chains")
        items = src.items_of_chains(chains)
        if max_panels:
            capped = self.catalog.select("slot", "surface", "panel").distinct()
            items = items.join(capped, ["slot", "surface", "panel"], "left_semi")
        self.items = items
        self.completeness = src.completeness_of_chains(chains)
        self.coverage = ops.panel_region_coverage(self.catalog, self.completeness)
        self.deduped = ops.dedup_panel_items(self.items)
        self.positions = ops.assign_positions(self.deduped)
        self.state = scan_current_snapshot(spark, table_path(folder, "discovery_current")) if state is None else state

    def completions(self) -> DataFrame:
        # Panels cut by the cap are still listed: only panels absent from the list complete empty.
        return ops.panel_completions(self.lists, self.listed, self.coverage, self.state)

    def replay(self):
        return ops.replay_panel_cycles(self.state, self.positions, self.completions())

    def complete_positions(self) -> DataFrame:
        listed = self.coverage.where(F.col("complete")).select("slot", "surface", "panel")
        return self.positions.join(listed, ["slot", "surface", "panel"], "left_semi")


class RankingReplay:
    """Replay of every landed slot.

    Page chains, panel completions and the positions of filled panels are staged once under
    ``base``; events, states and metrics all start from them.
    """

    def __init__(self, spark: SparkSession, folder: str, base: str | None = None, **limits):
        base = base or output_dir(spark, "ranking_replay")
        self.inputs = i = RankingInputs(spark, folder, stop_on_empty=True, staging=base, **limits)
        self.completions = stage(spark, i.completions(), base, "completions")
        self.positions = stage(spark, i.positions.join(ops.filled_completions(self.completions),
                                                       ["slot", "surface", "panel"], "left_semi"), base, "positions")
        self.events, self.state = ops.replay_panel_cycles(i.state, self.positions, self.completions)

    def summaries(self) -> DataFrame:
        return ops.discovery_summary(self.state, self.inputs.surface_ords)


def panel_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per storefront panel per ranking slot, with display defaults."""
    return RankingInputs(spark, folder).catalog


def panel_items(spark: SparkSession, folder: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Ordered items of landed panel pages, tagged with region and page; cross-region repeats stay."""
    rows = read_table(spark, folder, "panel_page_responses")
    return src.panel_items(rows, max_pages).select(
        "slot", "surface", "panel", "region", "region_ord", "page", "item_ord", "linkCode", "mnemonic")


def panel_item_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First item per map key in each panel and slot, across regions in region order."""
    return RankingInputs(spark, folder).deduped.select(
        "slot", "surface", "panel", "item_key", "region", "page", "item_ord", "linkCode", "mnemonic")


def panel_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-based ranking positions of deduplicated items, with gaps where playlists drop out."""
    return RankingInputs(spark, folder).positions.select("slot", "surface", "panel", "map_id", "region", "position")


def panel_region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which listed panels were fetched completely in each slot, across all eight regions."""
    return RankingInputs(spark, folder).coverage.select("slot", "surface", "panel", "regions_complete", "complete")


def discovery_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events between the stored placements and the first complete slot of each listed panel."""
    i = RankingInputs(spark, folder)
    return ops.first_complete_events(i.state, i.positions, i.coverage)


def discovery_tracker_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, max_pages: int = MAX_PAGES,
                          max_panels: int | None = None, out: str | None = None) -> DataFrame:
    """Whole ranking tracker over every landed slot in order.

    Parsed placements and panel completions are staged once; from them the job
    writes, under ``out`` (a new folder under the shared output folder when not
    given): the event log (partitioned by slot; a replay adds no rows), the placement
    state after each slot and after the last, and the maps and creators tables with
    placeholders for unknown featured maps and their unknown owners inserted and the
    discovery summaries patched.  Returns the event log read back.
    ``max_pages`` pages are read per region and the first ``max_panels`` panels of
    each surface's list (all when None).
    """
    ts = as_of_column(as_of)
    base = out or output_dir(spark, "discovery_tracker")
    replay = RankingReplay(spark, folder, base, max_pages=max_pages, max_panels=max_panels)
    i, positions = replay.inputs, replay.positions
    log = append_log(spark, replay.events, f"{base}/discovery_events")
    state = write_and_read(spark, replay.state, f"{base}/discovery_current")
    write_and_read(spark, ops.placement_history(i.state, positions, replay.completions), f"{base}/placements_by_cycle",
                   ["cycle"], written_partitions_only=True)
    maps = read_table(spark, folder, "maps")
    creators = read_table(spark, folder, "creators")
    new_maps = write_and_read(spark, ops.new_maps_from_placements(positions, maps), f"{base}/map_placeholders")
    owners = ops.new_owners_of_maps(new_maps, latest_payloads_of(spark, folder), creators, ts)
    store_placeholders(spark, "creators", creators, owners, insert_creator_placeholders, base)
    summaries = ops.discovery_summary(state, i.surface_ords)
    known = insert_map_placeholders(maps, new_maps)
    write_and_read(spark, ops.patch_map_summaries(known, summaries, ts), f"{base}/maps")
    return log.select(*ops.EVENT_COLUMNS)


def tracker_events(spark: SparkSession, folder: str, max_pages: int = MAX_PAGES,
                   max_panels: int | None = None) -> DataFrame:
    """Events of the whole tracker replay, computed without writing anything."""
    return RankingInputs(spark, folder, stop_on_empty=True, max_pages=max_pages, max_panels=max_panels).replay()[0]


def event_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """ADDED, REMOVED and MOVED counts per ranking slot of the whole tracker replay."""
    return ops.event_type_counts(RankingReplay(spark, folder).events)


def placement_state(spark: SparkSession, folder: str) -> DataFrame:
    """The placement table after every landed complete slot; written as the next stored state."""
    return write_and_read(spark, RankingReplay(spark, folder).state, output_dir(spark, "discovery_current"))


def placement_history(spark: SparkSession, folder: str) -> DataFrame:
    """The placement table as it stood after every landed slot, as validity intervals.

    ``operators.discovery.placements_at`` looks up the ranking of any past slot in it.
    """
    replay = RankingReplay(spark, folder)
    return ops.placement_intervals(replay.inputs.state, replay.events)


def storefront_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Who gets featured: each creator's share of the storefront per day and surface."""
    slots = read_table(spark, folder, "panel_list_responses").select(floor_to_minutes("cycle_ts").alias("slot")).distinct()
    owners = read_table(spark, folder, "maps").select(F.col("code").alias("map_id"), map_owner().alias("creator_id"))
    return ops.storefront_exposure(placement_history(spark, folder), slots, owners)


def stale_placement_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The placement table of a tracker that never deletes, replayed over all landed slots.

    Every listed panel is written in every slot, completely fetched or not.  ``departed`` marks
    placements that the placement state no longer has, which shows what such a table overstates.
    """
    i = RankingInputs(spark, folder)
    listed = i.positions.join(i.catalog.select("slot", "surface", "panel"), ["slot", "surface", "panel"], "left_semi")
    current = RankingReplay(spark, folder).state.select(*ops.PLACEMENT_KEY, F.lit(True).alias("current"))
    return ops.last_placements(i.state, listed).join(current, ops.PLACEMENT_KEY, "left").select(
        "id", *ops.PLACEMENT_KEY, "position", "last_updated", F.col("current").isNull().alias("departed"))


def map_entries(spark: SparkSession, folder: str) -> DataFrame:
    """When maps entered discovery: (map_id, entered_at), staged."""
    replay = RankingReplay(spark, folder)
    return stage(spark, ops.discovery_entries(replay.inputs.state, replay.events), output_dir(spark, "map_entries"), "entries")


def discovery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per featured map over the next placement state: surfaces, first surface and best position."""
    return RankingReplay(spark, folder).summaries()


def map_summary_patch(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored maps with discovery summaries written in; maps that left become not featured."""
    maps = read_table(spark, folder, "maps")
    patched = ops.patch_map_summaries(maps, RankingReplay(spark, folder).summaries(), as_of_column(as_of))
    out = write_and_read(spark, patched, output_dir(spark, "maps"))
    s = F.col("discovery_summary")
    return out.select("code", s.is_featured.alias("is_featured"), s.surface_count.alias("surface_count"),
                      s.first_surface.alias("first_surface"), s.best_position.alias("best_position"),
                      s.last_updated.alias("last_updated"))


def map_placeholders_from_discovery(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Placeholders for maps placed in a complete panel that are not stored yet; they are inserted into ``maps``.

    The next maps table is written under ``out`` (a new folder when not given).
    """
    maps = read_table(spark, folder, "maps")
    new = ops.new_maps_from_placements(RankingInputs(spark, folder).complete_positions(), maps)
    return store_placeholders(spark, "maps", maps, new, insert_map_placeholders,
                              out or output_dir(spark, "map_placeholders"))


def creator_placeholders_from_discovery(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Nameless placeholders for unknown owners of newly featured maps."""
    i = RankingInputs(spark, folder)
    new_maps = ops.new_maps_from_placements(i.complete_positions(), read_table(spark, folder, "maps"))
    return ops.new_owners_of_maps(new_maps, latest_payloads_of(spark, folder), read_table(spark, folder, "creators"),
                                  as_of_column(as_of))


def discovery_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated item totals per panel, per surface and overall for each slot."""
    i = RankingInputs(spark, folder)
    return ops.discovery_rollup(i.catalog, i.lists, i.deduped)


def discovery_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One nested JSON document per surface and slot: ordered panels with ordered items and counts."""
    i = RankingInputs(spark, folder)
    return ops.nest_discovery_documents(i.lists, i.catalog, i.deduped)


def discovery_history_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per stored map: in discovery now, ADDED events in 7 days, best position ever, first and last seen."""
    replay = RankingReplay(spark, folder)
    return ops.discovery_history_metrics(read_table(spark, folder, "maps"), replay.events, replay.state,
                                         replay.inputs.state, replay.positions, as_of_column(as_of))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views, time zone UTC) for the ranking jobs.

PANEL_CATALOG_SQL = """
WITH l AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot, surface, arg_min(surface_ord, seq) AS surface_ord,
         arg_min(status, seq) AS status, arg_min(body, seq) AS body
  FROM panel_list_responses GROUP BY ALL),
g AS (SELECT slot, surface, surface_ord, CASE WHEN status = 200 AND json_valid(body) THEN body END AS b FROM l),
ok AS (SELECT * FROM g WHERE json_type(b) = 'OBJECT'),
p AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(b -> '$.panels'), 0) AS BIGINT))) AS i FROM ok)
SELECT slot, surface, surface_ord, CAST(i AS INTEGER) AS panel_ord,
  b ->> ('$.panels[' || i || '].panelName') AS panel,
  coalesce(nullif(b ->> ('$.panels[' || i || '].panelDisplayName'), ''), 'N/A') AS display_name,
  coalesce(nullif(b ->> ('$.panels[' || i || '].panelType'), ''), 'unknown') AS panel_type,
  coalesce(nullif(b ->> ('$.panels[' || i || '].panelSubtitle'), ''), '') AS subtitle,
  b ->> '$.testVariantName' AS test_variant
FROM p
"""

_PAGE_CHAIN_CTE = """
WITH pg AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot, surface, panel, region, page,
         arg_min(status, seq) AS status, arg_min(body, seq) AS body
  FROM panel_page_responses WHERE page >= 0 AND page < 2 GROUP BY ALL),
g AS (SELECT slot, surface, panel, region, page, status, CASE WHEN json_valid(body) THEN body END AS b FROM pg),
f AS (SELECT *, status = 200 AND coalesce(json_type(b) = 'OBJECT', false) AS ok,
             row_number() OVER (PARTITION BY slot, surface, panel, region ORDER BY page) - 1 AS rk FROM g),
h AS (SELECT *, ok AND coalesce(TRY_CAST(b ->> '$.hasMore' AS BOOLEAN), false) AS more FROM f),
k AS (SELECT *, min(CASE WHEN more THEN 1 ELSE 0 END) OVER (PARTITION BY slot, surface, panel, region ORDER BY page
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_more FROM h),
chain AS (SELECT *, ok AND page = rk AND coalesce(prev_more = 1, true) AS counted FROM k)
"""

PANEL_ITEMS_SQL = _PAGE_CHAIN_CTE + """
, it AS (SELECT *, unnest(range(CAST(coalesce(json_array_length(b -> '$.results'), 0) AS BIGINT))) AS i
         FROM chain WHERE counted)
SELECT slot, surface, panel, region,
  CAST(list_position(['NAE', 'NAW', 'NAC', 'EU', 'ME', 'OCE', 'BR', 'ASIA'], region) - 1 AS INTEGER) AS region_ord,
  CAST(page AS INTEGER) AS page, CAST(i AS INTEGER) AS item_ord,
  b ->> ('$.results[' || i || '].linkCode') AS linkCode, b ->> ('$.results[' || i || '].mnemonic') AS mnemonic
FROM it
"""

PANEL_ITEM_DEDUP_SQL = "WITH items AS (" + PANEL_ITEMS_SQL + """)
SELECT slot, surface, panel, coalesce(nullif(linkCode, ''), nullif(mnemonic, '')) AS item_key, region, page, item_ord,
       linkCode, mnemonic
FROM items WHERE coalesce(nullif(linkCode, ''), nullif(mnemonic, '')) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slot, surface, panel, coalesce(nullif(linkCode, ''), nullif(mnemonic, ''))
                           ORDER BY coalesce(region_ord, 2147483647), page, item_ord) = 1
"""

PANEL_POSITIONS_SQL = "WITH kept AS (" + PANEL_ITEM_DEDUP_SQL.replace(
    "SELECT slot, surface, panel, coalesce", "SELECT list_position(['NAE', 'NAW', 'NAC', 'EU', 'ME', 'OCE', 'BR', 'ASIA'], "
    "region) AS region_pos, slot, surface, panel, coalesce", 1) + """),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY slot, surface, panel
                                    ORDER BY coalesce(region_pos, 2147483647), page, item_ord) - 1 AS INTEGER) AS position
  FROM kept)
SELECT slot, surface, panel, linkCode AS map_id, region, position FROM numbered WHERE nullif(linkCode, '') IS NOT NULL
"""

PANEL_REGION_COVERAGE_SQL = "WITH cat AS (" + PANEL_CATALOG_SQL + "), done AS (" + _PAGE_CHAIN_CTE + """
  SELECT slot, surface, panel, region, bool_or(counted AND (NOT more OR page = 1)) AS complete
  FROM chain GROUP BY ALL),
grid AS (SELECT DISTINCT slot, surface, panel FROM cat),
r AS (SELECT * FROM grid CROSS JOIN (VALUES ('NAE'), ('NAW'), ('NAC'), ('EU'), ('ME'), ('OCE'), ('BR'), ('ASIA')) v(region))
SELECT r.slot, r.surface, r.panel, CAST(count(*) FILTER (WHERE coalesce(d.complete, false)) AS INTEGER) AS regions_complete,
       count(*) FILTER (WHERE coalesce(d.complete, false)) = 8 AS complete
FROM r LEFT JOIN done d ON d.slot = r.slot AND d.surface = r.surface AND d.panel = r.panel AND d.region = r.region
GROUP BY ALL
"""

DISCOVERY_EVENTS_SQL = "WITH cov AS (" + PANEL_REGION_COVERAGE_SQL + "), pos AS (" + PANEL_POSITIONS_SQL + """),
first AS (SELECT surface, panel, min(slot) AS slot FROM cov WHERE complete GROUP BY ALL),
n AS (SELECT p.* FROM pos p JOIN first f USING (slot, surface, panel)),
o AS (SELECT f.slot, d.surface, d.panel, d.map_id, d.region, d.position
      FROM discovery_current d JOIN first f USING (surface, panel)),
j AS (SELECT coalesce(n.slot, o.slot) AS slot, coalesce(n.surface, o.surface) AS surface,
             coalesce(n.panel, o.panel) AS panel, coalesce(n.map_id, o.map_id) AS map_id,
             coalesce(n.region, o.region) AS region, n.position AS np, o.position AS op,
             n.map_id IS NOT NULL AS in_new, o.map_id IS NOT NULL AS in_old
      FROM n FULL OUTER JOIN o ON n.slot = o.slot AND n.surface = o.surface AND n.panel = o.panel
                               AND n.map_id = o.map_id AND n.region = o.region)
SELECT CASE WHEN in_new AND NOT in_old THEN 'ADDED' WHEN in_old AND NOT in_new THEN 'REMOVED' ELSE 'MOVED' END
         AS event_type, surface, panel, map_id, region,
       CAST(CASE WHEN in_new THEN np ELSE op END AS INTEGER) AS position,
       CAST(CASE WHEN in_old THEN op END AS INTEGER) AS previous_position, slot AS "timestamp"
FROM j WHERE NOT (in_new AND in_old AND np = op)
"""

DISCOVERY_ROLLUP_SQL = "WITH cat AS (" + PANEL_CATALOG_SQL + "), dd AS (" + PANEL_ITEM_DEDUP_SQL + """),
lists AS (SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot, surface FROM panel_list_responses),
cnt AS (SELECT slot, surface, panel, count(*) AS n FROM dd GROUP BY ALL),
pl AS (SELECT DISTINCT c.slot, c.surface, c.panel, coalesce(cnt.n, 0) AS items FROM cat c
       LEFT JOIN cnt ON cnt.slot = c.slot AND cnt.surface = c.surface AND cnt.panel IS NOT DISTINCT FROM c.panel),
surf AS (
  SELECT l.slot, l.surface, count(pl.slot) AS panels, coalesce(sum(pl.items), 0) AS items
  FROM lists l LEFT JOIN pl ON pl.slot = l.slot AND pl.surface = l.surface GROUP BY ALL)
SELECT slot, 'panel' AS level, surface, panel, CAST(1 AS BIGINT) AS panels, CAST(items AS BIGINT) AS items FROM pl
UNION ALL SELECT slot, 'surface', surface, NULL, CAST(panels AS BIGINT), CAST(items AS BIGINT) FROM surf
UNION ALL SELECT slot, 'all', NULL, NULL, CAST(sum(panels) AS BIGINT), CAST(sum(items) AS BIGINT) FROM surf GROUP BY slot
"""

MAP_PLACEHOLDERS_FROM_DISCOVERY_SQL = "WITH cov AS (" + PANEL_REGION_COVERAGE_SQL + "), pos AS (" + PANEL_POSITIONS_SQL + """)
SELECT p.map_id AS code, min(p.slot) AS first_indexed, 'discovery_auto_discover' AS ingestion_source
FROM pos p JOIN cov c ON c.slot = p.slot AND c.surface = p.surface AND c.panel = p.panel AND c.complete
WHERE p.map_id NOT IN (SELECT code FROM maps)
GROUP BY p.map_id
"""

CREATOR_PLACEHOLDERS_FROM_DISCOVERY_SQL = "WITH nm AS (" + MAP_PLACEHOLDERS_FROM_DISCOVERY_SQL + "), lp AS (" + \
    LATEST_MAP_PAYLOADS_SQL + """),
owners AS (SELECT DISTINCT nullif(lp.accountId, '') AS id FROM nm JOIN lp ON lp.map_id = nm.code)
SELECT id, id AS account_id, CAST(NULL AS VARCHAR) AS display_name,
       TIMESTAMPTZ '2026-01-04 00:00:00+00' AS first_indexed, 'discovery_auto_discover' AS ingestion_source
FROM owners WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM creators)
"""

# The tracker also ends a region's chain at a page with no results.
_MORE = "ok AND coalesce(TRY_CAST(b ->> '$.hasMore' AS BOOLEAN), false) AS more"
_MORE_UNLESS_EMPTY = ("ok AND coalesce(TRY_CAST(b ->> '$.hasMore' AS BOOLEAN), false) "
                      "AND coalesce(json_array_length(b -> '$.results'), 0) > 0 AS more")

_TRACKER_CTE = "WITH cov AS (" + PANEL_REGION_COVERAGE_SQL.replace(_MORE, _MORE_UNLESS_EMPTY) + \
    "), pos AS (" + PANEL_POSITIONS_SQL.replace(_MORE, _MORE_UNLESS_EMPTY) + "), cat AS (" + PANEL_CATALOG_SQL + """),
lists AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot, surface, arg_min(status, seq) AS status,
         arg_min(body, seq) AS body
  FROM panel_list_responses GROUP BY ALL),
lok AS (SELECT slot, surface FROM lists
        WHERE status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)),
known AS (SELECT surface, panel FROM discovery_current UNION SELECT surface, panel FROM cat WHERE panel IS NOT NULL),
comp AS (
  SELECT slot, surface, panel, false AS empty FROM cov WHERE complete
  UNION ALL
  SELECT l.slot, l.surface, k.panel, true FROM lok l JOIN known k ON k.surface = l.surface
  WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.slot = l.slot AND c.surface = l.surface AND c.panel = k.panel)),
seqd AS (SELECT *, lag(slot) OVER (PARTITION BY surface, panel ORDER BY slot) AS prev_slot FROM comp),
placed AS (SELECT p.slot, p.surface, p.panel, p.map_id, p.region, p.position
           FROM pos p JOIN comp c ON c.slot = p.slot AND c.surface = p.surface AND c.panel = p.panel AND NOT c.empty),
nw AS (SELECT s.slot AS cycle, p.surface, p.panel, p.map_id, p.region, p.position
       FROM seqd s JOIN placed p ON p.slot = s.slot AND p.surface = s.surface AND p.panel = s.panel),
od AS (
  SELECT s.slot AS cycle, p.surface, p.panel, p.map_id, p.region, p.position
  FROM seqd s JOIN placed p ON p.slot = s.prev_slot AND p.surface = s.surface AND p.panel = s.panel
  UNION ALL
  SELECT s.slot, d.surface, d.panel, d.map_id, d.region, d.position
  FROM seqd s JOIN discovery_current d ON d.surface = s.surface AND d.panel = s.panel WHERE s.prev_slot IS NULL),
j AS (
  SELECT coalesce(nw.cycle, od.cycle) AS cycle, coalesce(nw.surface, od.surface) AS surface,
         coalesce(nw.panel, od.panel) AS panel, coalesce(nw.map_id, od.map_id) AS map_id,
         coalesce(nw.region, od.region) AS region, nw.position AS np, od.position AS op,
         nw.map_id IS NOT NULL AS in_new, od.map_id IS NOT NULL AS in_old
  FROM nw FULL OUTER JOIN od ON nw.cycle = od.cycle AND nw.surface = od.surface AND nw.panel = od.panel
                            AND nw.map_id = od.map_id AND nw.region = od.region),
events AS (
  SELECT CASE WHEN in_new AND NOT in_old THEN 'ADDED' WHEN in_old AND NOT in_new THEN 'REMOVED' ELSE 'MOVED' END
           AS event_type, surface, panel, map_id, region,
         CAST(CASE WHEN in_new THEN np ELSE op END AS INTEGER) AS position,
         CAST(CASE WHEN in_old THEN op END AS INTEGER) AS previous_position, cycle AS "timestamp"
  FROM j WHERE NOT (in_new AND in_old AND np = op)),
last AS (SELECT surface, panel, max(slot) AS slot FROM comp GROUP BY ALL),
state AS (
  SELECT p.surface, p.panel, p.map_id, p.region, p.position, p.slot AS last_updated
  FROM placed p JOIN last l ON l.surface = p.surface AND l.panel = p.panel AND l.slot = p.slot
  UNION ALL
  SELECT d.surface, d.panel, d.map_id, d.region, d.position, d.last_updated FROM discovery_current d
  WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.surface = d.surface AND l.panel = d.panel)),
ords AS (
  SELECT surface, min(surface_ord) AS surface_ord FROM (
    SELECT surface, surface_ord FROM panel_list_responses UNION ALL SELECT surface, surface_ord FROM panel_page_responses)
  GROUP BY surface),
summary AS (
  SELECT s.map_id, true AS is_featured, count(DISTINCT s.surface) AS surface_count,
         first(s.surface ORDER BY coalesce(o.surface_ord, 2147483647), s.surface, s.panel, s.position) AS first_surface,
         CAST(min(s.position) AS INTEGER) AS best_position
  FROM state s LEFT JOIN ords o ON o.surface = s.surface GROUP BY s.map_id)
"""

# Reference SQL (DuckDB) for the whole tracker replay and the tables it derives.
TRACKER_EVENTS_SQL = _TRACKER_CTE + "SELECT * FROM events"

EVENT_TYPE_COUNTS_SQL = _TRACKER_CTE + """
SELECT "timestamp", count(*) FILTER (WHERE event_type = 'ADDED') AS added,
       count(*) FILTER (WHERE event_type = 'REMOVED') AS removed,
       count(*) FILTER (WHERE event_type = 'MOVED') AS moved, count(*) AS total
FROM events GROUP BY "timestamp"
"""

PLACEMENT_STATE_SQL = _TRACKER_CTE + """
SELECT concat_ws('-', surface, panel, map_id, region) AS id, surface, panel, map_id, region,
       CAST(position AS INTEGER) AS position, last_updated
FROM state
"""

DISCOVERY_SUMMARY_SQL = _TRACKER_CTE + "SELECT * FROM summary"

MAP_SUMMARY_PATCH_SQL = _TRACKER_CTE + """
SELECT m.code,
  CASE WHEN s.map_id IS NOT NULL THEN true WHEN m.discovery_summary.is_featured THEN false
       ELSE m.discovery_summary.is_featured END AS is_featured,
  CASE WHEN s.map_id IS NOT NULL THEN s.surface_count ELSE m.discovery_summary.surface_count END AS surface_count,
  CASE WHEN s.map_id IS NOT NULL THEN s.first_surface ELSE m.discovery_summary.first_surface END AS first_surface,
  CASE WHEN s.map_id IS NOT NULL THEN s.best_position ELSE m.discovery_summary.best_position END AS best_position,
  CASE WHEN s.map_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-04 00:00:00+00' ELSE m.discovery_summary.last_updated END
    AS last_updated
FROM maps m LEFT JOIN summary s ON s.map_id = m.code
"""

DISCOVERY_HISTORY_METRICS_SQL = _TRACKER_CTE + """,
now AS (SELECT DISTINCT map_id FROM state),
ev AS (
  SELECT map_id,
    count(*) FILTER (WHERE event_type = 'ADDED' AND "timestamp" > TIMESTAMPTZ '2026-01-04 00:00:00+00' - INTERVAL 7 DAY
                     AND "timestamp" <= TIMESTAMPTZ '2026-01-04 00:00:00+00') AS added_recent,
    max("timestamp") FILTER (WHERE event_type = 'REMOVED') AS last_removed
  FROM events GROUP BY map_id),
seen AS (
  SELECT map_id, min(position) AS best, min(t) AS first_seen FROM (
    SELECT map_id, position, slot AS t FROM placed UNION ALL
    SELECT map_id, position, last_updated FROM discovery_current) GROUP BY map_id)
SELECT m.code, now.map_id IS NOT NULL AS "inDiscovery", coalesce(ev.added_recent, 0) AS "discoveryAppearances7d",
  CAST(CASE WHEN seen.best IS NULL THEN m."bestDiscoveryPosition"
            WHEN m."bestDiscoveryPosition" IS NULL THEN seen.best
            ELSE least(seen.best, m."bestDiscoveryPosition") END AS INTEGER) AS "bestDiscoveryPosition",
  CASE WHEN seen.first_seen IS NULL THEN m."discoveryFirstSeen" WHEN m."discoveryFirstSeen" IS NULL THEN seen.first_seen
       ELSE least(seen.first_seen, m."discoveryFirstSeen") END AS "discoveryFirstSeen",
  CASE WHEN now.map_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-04 00:00:00+00'
       ELSE coalesce(ev.last_removed, m."discoveryLastSeen") END AS "discoveryLastSeen"
FROM maps m LEFT JOIN now ON now.map_id = m.code LEFT JOIN ev ON ev.map_id = m.code
LEFT JOIN seen ON seen.map_id = m.code
"""

PLACEMENT_HISTORY_SQL = _TRACKER_CTE + """,
changes AS (
  SELECT surface, panel, map_id, region, position, CAST(NULL AS TIMESTAMPTZ) AS valid_from, 'STORED' AS kind FROM discovery_current
  UNION ALL SELECT surface, panel, map_id, region, position, "timestamp", event_type FROM events),
spans AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lead(kind) OVER w AS ended_by FROM changes
  WINDOW w AS (PARTITION BY surface, panel, map_id, region ORDER BY valid_from NULLS FIRST))
SELECT surface, panel, map_id, region, CAST(position AS INTEGER) AS position, valid_from, valid_to, ended_by
FROM spans WHERE kind <> 'REMOVED'
"""

STALE_PLACEMENT_REPLAY_SQL = "WITH plain AS (" + PANEL_POSITIONS_SQL + "), tracked AS (" + PLACEMENT_STATE_SQL + "), cat AS (" + PANEL_CATALOG_SQL + """),
written AS (
  SELECT surface, panel, map_id, region, position, last_updated, CAST(NULL AS TIMESTAMPTZ) AS slot FROM discovery_current
  UNION ALL
  SELECT p.surface, p.panel, p.map_id, p.region, p.position, p.slot, p.slot FROM plain p
  WHERE EXISTS (SELECT 1 FROM cat c WHERE c.slot = p.slot AND c.surface = p.surface AND c.panel = p.panel)),
kept AS (
  SELECT * FROM written
  QUALIFY row_number() OVER (PARTITION BY surface, panel, map_id, region ORDER BY slot DESC NULLS LAST) = 1)
SELECT concat_ws('-', k.surface, k.panel, k.map_id, k.region) AS id, k.surface, k.panel, k.map_id, k.region,
       CAST(k.position AS INTEGER) AS position, k.last_updated,
       NOT EXISTS (SELECT 1 FROM tracked t WHERE t.surface = k.surface AND t.panel = k.panel AND t.map_id = k.map_id
                   AND t.region = k.region) AS departed
FROM kept k
"""

# When maps enter discovery: the slots before which a map is placed nowhere and after which it is.
MAP_ENTRIES_SQL = _TRACKER_CTE + """,
slots AS (SELECT DISTINCT map_id, "timestamp" AS t FROM events),
standing AS (
  SELECT s.map_id, s.t,
    (SELECT count(*) FROM discovery_current d WHERE d.map_id = s.map_id)
    + coalesce((SELECT sum(CASE event_type WHEN 'ADDED' THEN 1 WHEN 'REMOVED' THEN -1 ELSE 0 END) FROM events e
                WHERE e.map_id = s.map_id AND e."timestamp" < s.t), 0) AS before,
    (SELECT sum(CASE event_type WHEN 'ADDED' THEN 1 WHEN 'REMOVED' THEN -1 ELSE 0 END) FROM events e
     WHERE e.map_id = s.map_id AND e."timestamp" = s.t) AS change
  FROM slots s)
SELECT map_id, t AS entered_at FROM standing WHERE before = 0 AND change > 0
"""

STOREFRONT_EXPOSURE_SQL = "WITH h AS (" + PLACEMENT_HISTORY_SQL + """),
slots AS (SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot FROM panel_list_responses),
owners AS (SELECT code, coalesce(nullif(accountId, ''), nullif(creatorAccountId, '')) AS creator_id FROM maps),
s AS (
  SELECT CAST(slot AS DATE) AS day, h.surface, o.creator_id, h.map_id, h.position
  FROM slots JOIN h ON (h.valid_from IS NULL OR h.valid_from <= slot) AND (h.valid_to IS NULL OR h.valid_to > slot)
  LEFT JOIN owners o ON o.code = h.map_id),
g AS (SELECT day, surface, creator_id, count(*) AS n, count(DISTINCT map_id) AS maps, min(position) AS best FROM s GROUP BY ALL)
SELECT day, surface, creator_id, n / 6.0 AS placement_hours, n / sum(n) OVER (PARTITION BY day, surface) AS share, maps, best AS best_position
FROM g
"""
