"""Response validation and per-cycle outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.bodies import CREATOR_PAGE_TYPE, json_array, json_object
from ludex.functions.timegrid import floor_to_minutes
from ludex.operators import creators as cops
from ludex.operators import links as lops
from ludex.operators import maps as mops
from ludex.operators import quality as ops
from ludex.plans.common import output_dir, write_and_read
from ludex.sources import responses as src
from ludex.sources.tables import read_table


def link_type_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each looked-up map's link type, resolved from its log of lookup attempts."""
    return lops.resolve_link_types(src.link_lookup_attempts(read_table(spark, folder, "link_lookups")))


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed responses no job can use, written to a side table and read back."""
    parts = []
    for name, shape in ops.RESPONSE_SHAPES.items():
        usable = (200, 404) if name == "profile_responses" else (200,)
        parts.append(ops.quarantine(read_table(spark, folder, name), name, shape, usable))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_and_read(spark, out, output_dir(spark, "response_quarantine"))


def catalog_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored tables, which several jobs write without constraints, against each other.

    Findings: readings and placements of maps that aren't stored, readings of another creator than the map's
    owner, maps flagged as featured without a placement, maps without owner and owners that aren't stored.
    """
    return ops.catalog_findings(*[read_table(spark, folder, name) for name in ("maps", "creators", "ccu_readings", "discovery_current")])


def cycle_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per job and cycle: processed, updated, changed, deleted, new, known, not found and failed counts.

    Cycles are 10-minute slots.

    * map_refresh: payload elements processed; accepted elements of stored (known,
      updated) or unstored (new) maps; changelog rows; elements reporting an error
      (not found); responses that failed or hold no JSON array.
    * profile_refresh: fetches; ok fetches of stored creators not deleted before
      (updated); changelog rows against the running state; creators deleted; 404s
      (not found); failed fetches.
    * catalog_discovery: creators with a chain; links of stored maps (known) and of
      unstored maps (new); failed pages.
    """
    maps = read_table(spark, folder, "maps")
    creators = read_table(spark, folder, "creators")
    zero = F.lit(0).cast("bigint")

    # map refresh
    map_rows = read_table(spark, folder, "map_responses")
    items = src.classify_map_payloads(src.map_payload_items(map_rows))
    accepted = src.accepted_map_payloads(map_rows)
    stored_codes = maps.select(F.col("code").alias("mnemonic"), F.lit(True).alias("stored"))
    acc = accepted.join(stored_codes, "mnemonic", "left").groupBy(floor_to_minutes("cycle_ts").alias("cycle")).agg(
        F.count_if(F.coalesce("stored", F.lit(False))).alias("known"),
        F.count_if(F.col("stored").isNull()).alias("new"))
    proc = items.groupBy(floor_to_minutes("cycle_ts").alias("cycle")).agg(
        F.count(F.lit(1)).alias("processed"), F.count_if(F.col("reason") == "error").alias("not_found"))
    failed = map_rows.where((F.col("status") != 200) | json_array("body").isNull()).groupBy(floor_to_minutes("cycle_ts").alias("cycle")).agg(
        F.count(F.lit(1)).alias("failed"))
    changed = mops.sequential_map_changelog(maps, accepted).groupBy(floor_to_minutes("timestamp").alias("cycle")).agg(
        F.count(F.lit(1)).alias("changed"))
    cycles = map_rows.select(floor_to_minutes("cycle_ts").alias("cycle")).distinct()
    m = (cycles.join(proc, "cycle", "left").join(acc, "cycle", "left").join(failed, "cycle", "left")
         .join(changed, "cycle", "left"))
    map_out = m.select(F.lit("map_refresh").alias("pipeline"), "cycle",
                       F.coalesce("processed", zero).alias("processed"), F.coalesce("known", zero).alias("updated"),
                       F.coalesce("changed", zero).alias("changed"), zero.alias("deleted"),
                       F.coalesce("new", zero).alias("new"), F.coalesce("known", zero).alias("known"),
                       F.coalesce("not_found", zero).alias("not_found"), F.coalesce("failed", zero).alias("failed"))

    # profile refresh
    outcomes = src.profile_outcomes(read_table(spark, folder, "profile_responses"))
    slot = floor_to_minutes("cycle_ts").alias("cycle")
    stored_ids = creators.select(F.col("id").alias("creator_id"), F.lit(True).alias("stored"))
    p = outcomes.join(stored_ids, "creator_id", "left").groupBy(slot).agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if((F.col("outcome") == "ok") & F.col("stored").isNull()).alias("new"),
        F.count_if(F.col("outcome") == "not_found").alias("not_found"),
        F.count_if(F.col("outcome").isin("error", "empty")).alias("failed"),
    )
    pch = cops.changelog_rows(cops.sequential_pairs(creators, outcomes)).groupBy(
        floor_to_minutes("timestamp").alias("cycle")).agg(F.count(F.lit(1)).alias("changed"))
    updated = cops.live_fetches(creators, outcomes).where(F.col("outcome") == "ok").groupBy(slot).agg(
        F.count(F.lit(1)).alias("updated"))
    deleted = cops.deletions(creators, outcomes).groupBy(floor_to_minutes("deleted_at").alias("cycle")).agg(
        F.count(F.lit(1)).alias("deleted"))
    counted = p.join(pch, "cycle", "left").join(updated, "cycle", "left").join(deleted, "cycle", "left")
    prof_out = counted.select(
        F.lit("profile_refresh").alias("pipeline"), "cycle", "processed", F.coalesce("updated", zero).alias("updated"),
        F.coalesce("changed", zero).alias("changed"), F.coalesce("deleted", zero).alias("deleted"), "new",
        F.coalesce("updated", zero).alias("known"),
        "not_found", "failed")

    # catalog discovery
    page_rows = read_table(spark, folder, "creator_page_responses")
    chains = src.creator_page_chains(page_rows)
    known_codes = maps.select(F.col("code").alias("linkCode"), F.lit(True).alias("stored"))
    slot = floor_to_minutes("cycle_ts").alias("cycle")
    c = chains.join(known_codes, "linkCode", "left").groupBy(slot).agg(
        F.count_if(F.coalesce("stored", F.lit(False))).alias("known"),
        F.count_if(F.col("stored").isNull() & F.col("linkCode").isNotNull() & (F.col("linkCode") != "")).alias("new"))
    usable = F.coalesce((F.col("status") == 200) & json_object("body", CREATOR_PAGE_TYPE).isNotNull(), F.lit(False))
    cf = page_rows.select("seq", slot, usable.alias("ok")).dropDuplicates(["seq"]).groupBy("cycle").agg(F.count_if(~F.col("ok")).alias("failed"))
    heads = src.creator_page_heads(page_rows).where("ok").groupBy(slot).agg(F.count_distinct("creator_id").alias("processed"))
    c = c.join(heads, "cycle", "full_outer")
    cat_out = c.join(cf, "cycle", "full_outer").select(
        F.lit("catalog_discovery").alias("pipeline"), "cycle", F.coalesce("processed", zero).alias("processed"),
        F.coalesce("processed", zero).alias("updated"), zero.alias("changed"), zero.alias("deleted"),
        F.coalesce("new", zero).alias("new"), F.coalesce("known", zero).alias("known"), zero.alias("not_found"),
        F.coalesce("failed", zero).alias("failed"))
    cols = ["pipeline", "cycle", "processed", "updated", "changed", "deleted", "new", "known", "not_found", "failed"]
    return map_out.select(*cols).unionByName(prof_out.select(*cols)).unionByName(cat_out.select(*cols)).select(
        "pipeline", "cycle", *[F.col(x).cast("bigint").alias(x) for x in cols[2:]])


# Reference SQL (DuckDB) for link-type resolution.
LINK_TYPE_RESOLUTION_SQL = """
WITH a AS (SELECT seq, map_id, link_type, status, CASE WHEN json_valid(body) THEN body END AS b FROM link_lookups),
f AS (
  SELECT map_id,
    min(seq) FILTER (WHERE status = 200 AND nullif(b ->> '$.mnemonic', '') IS NOT NULL) AS ok_seq,
    min(seq) FILTER (WHERE status NOT IN (200, 400)) AS blocked_at,
    min(seq) FILTER (WHERE status = 400 AND coalesce(contains(b ->> '$.errorMessage', 'wrong_link_type'), false))
      AS hint_seq
  FROM a GROUP BY map_id),
g AS (SELECT *, ok_seq IS NOT NULL AND (blocked_at IS NULL OR blocked_at > ok_seq) AS resolved FROM f)
SELECT g.map_id, g.resolved, CASE WHEN g.resolved THEN r.link_type END AS link_type,
  CASE WHEN contains(h.b ->> '$.errorMessage', 'has type ')
       THEN regexp_extract(h.b ->> '$.errorMessage', 'has type ([^,]*)', 1) END AS hint,
  CASE WHEN g.resolved THEN TRY_CAST(r.b ->> '$.version' AS BIGINT) END AS payload_version
FROM g LEFT JOIN a r ON r.map_id = g.map_id AND r.seq = g.ok_seq
LEFT JOIN a h ON h.map_id = g.map_id AND h.seq = g.hint_seq
"""


def _quarantine_sql(table: str, shape: str, usable: str) -> str:
    return f"""
SELECT '{table}' AS table_name, seq, cycle_ts, status,
  CASE WHEN status NOT IN ({usable}) THEN 'http_error'
       WHEN status <> 200 THEN NULL
       WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'no_body'
       WHEN NOT json_valid(body) THEN 'bad_json'
       WHEN json_type(body) <> '{shape}' THEN 'wrong_shape' END AS reason
FROM (SELECT DISTINCT seq, cycle_ts, status, body FROM {table})"""


# Reference SQL (DuckDB) for response validation.
RESPONSE_QUARANTINE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    _quarantine_sql(t, "ARRAY" if shape == "array" else "OBJECT", "200, 404" if t == "profile_responses" else "200")
    for t, shape in ops.RESPONSE_SHAPES.items()) + ") WHERE reason IS NOT NULL"

CATALOG_CONSISTENCY_AUDIT_SQL = """
WITH m AS (
  SELECT code, coalesce(nullif(accountId, ''), nullif(creatorAccountId, '')) AS owner, discovery_summary.is_featured AS featured FROM maps)
SELECT 'reading_without_map' AS finding, map_id AS id, count(*) AS n FROM ccu_readings
WHERE map_id NOT IN (SELECT code FROM maps) GROUP BY map_id
UNION ALL SELECT 'reading_of_other_creator', m.code, count(*) FROM ccu_readings r JOIN m ON m.code = r.map_id
WHERE r.creator_id <> m.owner GROUP BY m.code
UNION ALL SELECT 'placement_without_map', map_id, count(*) FROM discovery_current
WHERE map_id NOT IN (SELECT code FROM maps) GROUP BY map_id
UNION ALL SELECT 'featured_flag_stale', code, 1 FROM m WHERE featured AND code NOT IN (SELECT map_id FROM discovery_current)
UNION ALL SELECT 'map_without_owner', code, 1 FROM m WHERE owner IS NULL
UNION ALL SELECT 'owner_without_creator', owner, count(*) FROM m
WHERE owner IS NOT NULL AND owner NOT IN (SELECT id FROM creators) GROUP BY owner
"""
