"""Map refresh jobs over landed bulk lookups and the stored maps and creators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.bodies import FLAT_MAP_TYPE, variant_as
from ludex.operators import maps as ops
from ludex.operators.creators import insert_creator_placeholders
from ludex.plans.common import DEFAULT_AS_OF, append_log, as_of_column, output_dir, stage, store_placeholders, write_and_read
from ludex.sources import responses as src
from ludex.sources.tables import read_table


def accepted_payloads_of(spark: SparkSession, folder: str) -> DataFrame:
    return src.accepted_map_payloads(read_table(spark, folder, "map_responses"))


def latest_payloads_of(spark: SparkSession, folder: str) -> DataFrame:
    return ops.latest_payloads(accepted_payloads_of(spark, folder))


def latest_map_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted payloads of the landed window, the last one per map code."""
    return latest_payloads_of(spark, folder).select(
        "map_id", "seq", "cycle_ts", "accountId", "creatorName", "version", "linkState",
        F.col("metadata.title").alias("title"))


def rejected_map_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payload elements set aside for audit: JSON null items and items carrying a truthy error."""
    items = src.classify_map_payloads(src.map_payload_items(read_table(spark, folder, "map_responses")))
    return items.where(F.col("rejected")).select("seq", F.col("item_ord").cast("int").alias("item_ord"), "reason",
                                                 "error")


def normalized_map_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The 19 compared fields of every stored map, read from nested or legacy flat shapes."""
    return ops.normalize_map_fields(read_table(spark, folder, "maps"))


def _documents(spark: SparkSession, folder: str, as_of: str) -> DataFrame:
    maps = read_table(spark, folder, "maps")
    return ops.build_map_documents(latest_payloads_of(spark, folder), maps, as_of_column(as_of))


def map_documents(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Refreshed map documents from the latest payloads, stored metrics carried forward."""
    return _documents(spark, folder, as_of).select(
        "code", "version", "linkState", "currentCCU", "peakCCU24h", "avgCCU24h", "avgCCU7d", "avgCCU30d",
        "inDiscovery", "discoveryAppearances7d", "bestDiscoveryPosition", "discoveryFirstSeen", "discoveryLastSeen",
        F.col("discovery_summary.best_position").alias("summary_best_position"), "firstIndexed", "lastUpdated",
        "ingestionSource")


def next_maps_table(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The full next maps table: stored rows without a refresh plus one document per refreshed code."""
    maps = read_table(spark, folder, "maps")
    docs = _documents(spark, folder, as_of).drop("cycle_ts")
    refreshed = docs.select("*", F.lit(True).alias("refreshed"))
    kept = maps.join(docs.select("code"), "code", "left_anti").select("*", F.lit(False).alias("refreshed"))
    return kept.unionByName(refreshed.select(*kept.columns))


def map_upsert(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Upsert refreshed documents into the maps table, write the full next table, and read it back."""
    table = write_and_read(spark, next_maps_table(spark, folder, as_of), output_dir(spark, "maps"))
    return table.select("code", "refreshed", "version", "lastUpdated", "ingestionSource", "firstIndexed")


def map_changelog(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Field-level changelog of the 19 fields between stored maps and their latest payload.

    It is appended to the log at ``path`` (a new one when not given), which is returned.
    """
    rows = ops.map_changelog(read_table(spark, folder, "maps"), latest_payloads_of(spark, folder))
    return append_log(spark, rows, path or output_dir(spark, "map_changelog"))


def label_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Maps whose genre or category labels changed, ignoring order."""
    return ops.label_changes(read_table(spark, folder, "maps"), latest_payloads_of(spark, folder))


def creator_candidates_from_maps(spark: SparkSession, folder: str) -> DataFrame:
    """One owner per account seen in accepted payloads, with the last name seen."""
    return ops.creator_candidates(accepted_payloads_of(spark, folder))


def creator_placeholders_from_maps(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                                   out: str | None = None) -> DataFrame:
    """Placeholders for owners of refreshed maps who are not stored; they are inserted into ``creators``.

    The next creators table is written under ``out`` (a new folder when not given).
    """
    creators = read_table(spark, folder, "creators")
    new = ops.new_creators_from_maps(ops.creator_candidates(accepted_payloads_of(spark, folder)), creators,
                                     as_of_column(as_of))
    return store_placeholders(spark, "creators", creators, new, insert_creator_placeholders,
                              out or output_dir(spark, "creator_placeholders"))


def stored_maps_for_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored map rows whose code is among the accepted payloads, each once."""
    codes = accepted_payloads_of(spark, folder).select(F.col("mnemonic").alias("code"))
    return read_table(spark, folder, "maps").join(codes, "code", "left_semi").select(
        "code", "ingestionSource", "lastUpdated", F.col("metadata").isNotNull().alias("has_metadata"))


def map_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every map's document over time, as validity intervals, from archived and recent lookups.

    Of several lookups at one time the recent table's counts, then the last.  Nested and flat payloads are
    read into one shape first, so a change of form is no change.
    """
    def seen(table: str, recent: int) -> DataFrame:
        rows = src.accepted_map_payloads(read_table(spark, folder, table))
        flat = variant_as("item", FLAT_MAP_TYPE)
        return rows.withColumn("flat", flat).select("*", "flat.*", F.struct(F.lit(recent).alias("recent"), "seq", "item_ord").alias("rank")).drop("flat")

    every = ops.normalize_map_fields(seen("map_responses", 1).unionByName(seen("archived_map_responses", 0)), "mnemonic", ["cycle_ts", "rank"])
    fields = [c for c in every.columns if c not in ("map_id", "cycle_ts", "rank")]
    last = every.groupBy("map_id", "cycle_ts").agg(F.max_by(F.struct(*fields), "rank").alias("r"))
    return ops.map_intervals(last.select("map_id", "cycle_ts", "r.*"))


def map_api_view(spark: SparkSession, folder: str) -> DataFrame:
    """Nested serving view of the stored maps."""
    return ops.map_api_view(read_table(spark, folder, "maps"))


def map_refresh_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Whole map refresh over the landed window, payloads applied in landing order.

    Accepted payload elements are parsed once and staged.  Writes, under ``out`` (a
    new folder under the shared output folder when not given), the changelog of
    every payload against the map's previous state (partitioned by cycle), the full
    next maps table, and the creators table with placeholders for unknown owners.
    Returns the changelog read back.
    """
    ts = as_of_column(as_of)
    base = out or output_dir(spark, "map_refresh")
    maps = read_table(spark, folder, "maps")
    creators = read_table(spark, folder, "creators")
    accepted = stage(spark, accepted_payloads_of(spark, folder), base, "accepted_payloads")
    written = append_log(spark, ops.sequential_map_changelog(maps, accepted), f"{base}/map_changelog")
    docs = ops.build_map_documents(ops.latest_payloads(accepted), maps, ts).drop("cycle_ts")
    write_and_read(spark, ops.upsert_replace(maps, docs), f"{base}/maps")
    placeholders = ops.new_creators_from_maps(ops.creator_candidates(accepted), creators, ts)
    write_and_read(spark, insert_creator_placeholders(creators, placeholders), f"{base}/creators")
    return written


# Reference SQL (DuckDB) for the 19 normalized fields of stored maps.
NORMALIZED_MAP_FIELDS_SQL = """
SELECT code AS map_id,
  coalesce(nullif(metadata.title, ''), title, metadata.title) AS title,
  coalesce(nullif(metadata.introduction, ''), description, metadata.introduction) AS introduction,
  coalesce(nullif(metadata.tagline, ''), tagline, metadata.tagline) AS tagline,
  coalesce(accountId, creatorAccountId) AS creatorAccountId,
  creatorName,
  coalesce(metadata.genre_labels, genreLabels, []::VARCHAR[]) AS genreLabels,
  coalesce(metadata.category_labels, categoryLabels, []::VARCHAR[]) AS categoryLabels,
  active,
  coalesce(nullif(metadata.image_url, ''), image, metadata.image_url) AS imageUrl,
  version, published,
  coalesce(nullif(metadata.supportCode, ''), supportCode, metadata.supportCode) AS supportCode,
  moderationStatus, discoveryIntent, linkState,
  coalesce(nullif(metadata.matchmakingV2.maxPlayers, 0), maxPlayers, metadata.matchmakingV2.maxPlayers) AS maxPlayers,
  coalesce(nullif(metadata.matchmakingV2.minPlayers, 0), minPlayers, metadata.matchmakingV2.minPlayers) AS minPlayers,
  coalesce(nullif(metadata.ratings.boards.ESRB.rating, ''), contentRating, metadata.ratings.boards.ESRB.rating)
    AS esrbRating,
  coalesce(nullif(metadata."mode", ''), "mode", metadata."mode") AS "mode"
FROM maps
"""

_ITEMS_CTE = """
WITH arr AS (
  SELECT seq, cycle_ts, body FROM (
    SELECT seq, cycle_ts, CASE WHEN status = 200 AND json_valid(body) THEN body END AS body FROM map_responses)
  WHERE json_type(body) = 'ARRAY'),
it AS (SELECT seq, cycle_ts, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS item_ord, body FROM arr),
e AS (SELECT seq, cycle_ts, item_ord, json_extract(body, '$[' || item_ord || ']') AS item FROM it),
k AS (
  SELECT *, coalesce(json_type(item), 'NULL') = 'NULL' AS null_item,
    CASE coalesce(json_type(item -> '$.error'), 'NULL')
      WHEN 'VARCHAR' THEN item ->> '$.error' <> ''
      WHEN 'BOOLEAN' THEN item ->> '$.error' = 'true'
      WHEN 'BIGINT' THEN TRY_CAST(item ->> '$.error' AS DOUBLE) <> 0
      WHEN 'UBIGINT' THEN TRY_CAST(item ->> '$.error' AS DOUBLE) <> 0
      WHEN 'DOUBLE' THEN TRY_CAST(item ->> '$.error' AS DOUBLE) <> 0
      WHEN 'NULL' THEN false
      ELSE true END AS err
  FROM e)
"""

# Reference SQL (DuckDB) for payload selection.
REJECTED_MAP_PAYLOADS_SQL = _ITEMS_CTE + """
SELECT seq, CAST(item_ord AS INTEGER) AS item_ord,
  CASE WHEN null_item THEN 'null_item' ELSE 'error' END AS reason,
  CASE WHEN NOT null_item THEN item ->> '$.error' END AS error
FROM k WHERE null_item OR coalesce(err, false)
"""

ACCEPTED_PAYLOADS_SQL = _ITEMS_CTE + """
SELECT item ->> '$.mnemonic' AS map_id, seq, cycle_ts FROM k
WHERE NOT null_item AND NOT coalesce(err, false) AND nullif(item ->> '$.mnemonic', '') IS NOT NULL
"""

LATEST_MAP_PAYLOADS_SQL = _ITEMS_CTE + """
, a AS (SELECT * FROM k WHERE NOT null_item AND NOT coalesce(err, false) AND nullif(item ->> '$.mnemonic', '') IS NOT NULL)
SELECT item ->> '$.mnemonic' AS map_id, seq, cycle_ts, item ->> '$.accountId' AS accountId,
  item ->> '$.creatorName' AS creatorName, TRY_CAST(item ->> '$.version' AS BIGINT) AS version,
  item ->> '$.linkState' AS linkState, item ->> '$.metadata.title' AS title
FROM a QUALIFY row_number() OVER (PARTITION BY item ->> '$.mnemonic' ORDER BY seq DESC, item_ord DESC) = 1
"""

# The accepted elements and, per map code, the last one (highest seq, then array index).
ACCEPTED_ITEMS_CTE = _ITEMS_CTE + """
, a AS (SELECT * FROM k WHERE NOT null_item AND NOT coalesce(err, false) AND nullif(item ->> '$.mnemonic', '') IS NOT NULL)
, latest AS (
  SELECT item ->> '$.mnemonic' AS map_id, seq, cycle_ts, item FROM a
  QUALIFY row_number() OVER (PARTITION BY item ->> '$.mnemonic' ORDER BY seq DESC, item_ord DESC) = 1)
"""

# Reference SQL (DuckDB) for the refresh steps; as_of is 2026-01-04T00:00:00Z.
STORED_MAPS_FOR_PAYLOADS_SQL = ACCEPTED_ITEMS_CTE + """
SELECT code, ingestionSource, lastUpdated, metadata IS NOT NULL AS has_metadata
FROM maps WHERE code IN (SELECT map_id FROM latest)
"""

CREATOR_CANDIDATES_SQL = ACCEPTED_ITEMS_CTE + """
SELECT nullif(item ->> '$.accountId', '') AS creator_id,
       arg_max_null(item ->> '$.creatorName', seq * 100000 + item_ord) AS creator_name
FROM a WHERE nullif(item ->> '$.accountId', '') IS NOT NULL GROUP BY 1
"""

CREATOR_PLACEHOLDERS_FROM_MAPS_SQL = "WITH c AS (" + CREATOR_CANDIDATES_SQL + """)
SELECT creator_id AS id, creator_id AS account_id, creator_name AS display_name,
       TIMESTAMPTZ '2026-01-04 00:00:00+00' AS first_indexed, 'map_ingestion_auto_discover' AS ingestion_source
FROM c WHERE creator_id NOT IN (SELECT id FROM creators)
"""

LABEL_CHANGES_SQL = ACCEPTED_ITEMS_CTE + ", norm AS (" + NORMALIZED_MAP_FIELDS_SQL + """),
j AS (
  SELECT l.map_id, list_sort(n.genreLabels) AS og, list_sort(n.categoryLabels) AS oc,
    list_sort(coalesce(from_json(l.item -> '$.metadata.genre_labels', '["VARCHAR"]'), []::VARCHAR[])) AS ng,
    list_sort(coalesce(from_json(l.item -> '$.metadata.category_labels', '["VARCHAR"]'), []::VARCHAR[])) AS nc
  FROM latest l JOIN norm n ON n.map_id = l.map_id)
SELECT map_id, og IS DISTINCT FROM ng AS genre_changed, oc IS DISTINCT FROM nc AS category_changed,
       og AS old_genres, ng AS new_genres, oc AS old_categories, nc AS new_categories
FROM j WHERE og IS DISTINCT FROM ng OR oc IS DISTINCT FROM nc
"""

MAP_DOCUMENTS_SQL = ACCEPTED_ITEMS_CTE + """
SELECT l.map_id AS code, TRY_CAST(l.item ->> '$.version' AS BIGINT) AS version, l.item ->> '$.linkState' AS linkState,
  coalesce(m.currentCCU, 0) AS currentCCU, coalesce(m.peakCCU24h, 0) AS peakCCU24h,
  coalesce(m.avgCCU24h, 0.0) AS avgCCU24h, coalesce(m.avgCCU7d, 0.0) AS avgCCU7d, coalesce(m.avgCCU30d, 0.0) AS avgCCU30d,
  coalesce(m.inDiscovery, false) AS inDiscovery, coalesce(m.discoveryAppearances7d, 0) AS discoveryAppearances7d,
  m.bestDiscoveryPosition, m.discoveryFirstSeen, m.discoveryLastSeen,
  m.discovery_summary.best_position AS summary_best_position,
  coalesce(m.firstIndexed, TIMESTAMPTZ '2026-01-04 00:00:00+00') AS firstIndexed,
  TIMESTAMPTZ '2026-01-04 00:00:00+00' AS lastUpdated, 'map_ingestion_bulk' AS ingestionSource
FROM latest l LEFT JOIN maps m ON m.code = l.map_id
"""

MAP_UPSERT_SQL = "WITH d AS (" + MAP_DOCUMENTS_SQL + """)
SELECT code, true AS refreshed, version, lastUpdated, ingestionSource, firstIndexed FROM d
UNION ALL
SELECT code, false, version, lastUpdated, ingestionSource, firstIndexed FROM maps WHERE code NOT IN (SELECT code FROM d)
"""

# JSON path of each compared field in a payload element, with its DuckDB type (text when None).
_PAYLOAD_PATHS = {
    "title": ("$.metadata.title", None), "introduction": ("$.metadata.introduction", None),
    "tagline": ("$.metadata.tagline", None), "creatorAccountId": ("$.accountId", None),
    "creatorName": ("$.creatorName", None), "active": ("$.active", "BOOLEAN"), "imageUrl": ("$.metadata.image_url", None),
    "version": ("$.version", "BIGINT"), "published": ("$.published", None),
    "supportCode": ("$.metadata.supportCode", None), "moderationStatus": ("$.moderationStatus", None),
    "discoveryIntent": ("$.discoveryIntent", None), "linkState": ("$.linkState", None),
    "maxPlayers": ("$.metadata.matchmakingV2.maxPlayers", "INTEGER"),
    "minPlayers": ("$.metadata.matchmakingV2.minPlayers", "INTEGER"),
    "esrbRating": ("$.metadata.ratings.boards.ESRB.rating", None), "mode": ("$.metadata.mode", None),
}


def _payload_value_sql(name: str) -> str:
    if name in ops.LABEL_FIELDS:
        key = "genre_labels" if name == "genreLabels" else "category_labels"
        return f"list_sort(coalesce(from_json(item -> '$.metadata.{key}', '[\"VARCHAR\"]'), []::VARCHAR[]))"
    path, dtype = _PAYLOAD_PATHS[name]
    return f"TRY_CAST(item ->> '{path}' AS {dtype})" if dtype else f"item ->> '{path}'"


_FIELDS = [name for name, _ in ops.CHANGELOG_FIELDS]

# Reference SQL (DuckDB) for the 19-field changelog against the latest payloads.
MAP_CHANGELOG_SQL = ACCEPTED_ITEMS_CTE + ", norm AS (" + NORMALIZED_MAP_FIELDS_SQL + "),\nn AS (SELECT map_id, cycle_ts, " + \
    ", ".join(f'{_payload_value_sql(f)} AS "n_{f}"' for f in _FIELDS) + " FROM latest),\nj AS (SELECT n.*, " + \
    ", ".join((f'list_sort(o."{f}")' if f in ops.LABEL_FIELDS else f'o."{f}"') + f' AS "o_{f}"' for f in _FIELDS) + \
    " FROM n JOIN norm o ON o.map_id = n.map_id)\nSELECT map_id, cycle_ts AS \"timestamp\", 'map_ingestion_bulk' AS source, " + \
    ", ".join(f'CASE WHEN "o_{f}" IS DISTINCT FROM "n_{f}" THEN struct_pack("Old" := "o_{f}", "New" := "n_{f}") END AS "{f}"'
              for f in _FIELDS) + \
    "\nFROM j WHERE " + " OR ".join(f'"o_{f}" IS DISTINCT FROM "n_{f}"' for f in _FIELDS) + "\n"


def _stored_value_sql(name: str) -> str:
    return f'list_sort(o."{name}")' if name in ops.LABEL_FIELDS else f'o."{name}"'


# Reference SQL (DuckDB) for the whole map refresh: every accepted payload against the map's state
# just before it (the previous payload, or the stored row before the first).
MAP_REFRESH_RUN_SQL = ACCEPTED_ITEMS_CTE + ", norm AS (" + NORMALIZED_MAP_FIELDS_SQL + "),\nn AS (" + \
    "SELECT item ->> '$.mnemonic' AS map_id, seq, item_ord, cycle_ts, " + \
    ", ".join(f'{_payload_value_sql(f)} AS "{f}"' for f in _FIELDS) + " FROM a),\n" + \
    "seed AS (SELECT o.map_id, -1 AS seq, -1 AS item_ord, CAST(NULL AS TIMESTAMPTZ) AS cycle_ts, " + \
    ", ".join(f'{_stored_value_sql(f)} AS "{f}"' for f in _FIELDS) + \
    " FROM norm o WHERE o.map_id IN (SELECT map_id FROM n)),\nallv AS (SELECT * FROM n UNION ALL SELECT * FROM seed),\n" + \
    "l AS (SELECT *, lag(seq) OVER w AS prev_seq, " + ", ".join(f'lag("{f}") OVER w AS "o_{f}"' for f in _FIELDS) + \
    " FROM allv WINDOW w AS (PARTITION BY map_id ORDER BY seq, item_ord))\n" + \
    "SELECT map_id, cycle_ts AS \"timestamp\", 'map_ingestion_bulk' AS source, seq, " + \
    ", ".join(f'CASE WHEN "o_{f}" IS DISTINCT FROM "{f}" THEN struct_pack("Old" := "o_{f}", "New" := "{f}") END AS "{f}"'
              for f in _FIELDS) + \
    "\nFROM l WHERE seq >= 0 AND prev_seq IS NOT NULL AND (" + \
    " OR ".join(f'"o_{f}" IS DISTINCT FROM "{f}"' for f in _FIELDS) + ")\n"
