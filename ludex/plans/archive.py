"""One-off import of an archive of older responses into the stored catalog.

The archive knows less than the catalog wherever both describe a map, so it only fills gaps: it adds maps
that were never stored and completes placeholders.  Older payloads carry most fields at top level; they are
stored in today's nested form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.bodies import FLAT_MAP_FIELDS, FLAT_MAP_TYPE, MAP_PAYLOAD_FIELDS, variant_as
from ludex.functions.values import blank_to_null
from ludex.operators import creators as cops
from ludex.operators import maps as mops
from ludex.plans.common import DEFAULT_AS_OF, append_log, as_of_column, output_dir, stage, write_and_read
from ludex.plans.creators import CREATOR_PAGE_LINKS_SQL
from ludex.plans.maps import ACCEPTED_ITEMS_CTE, NORMALIZED_MAP_FIELDS_SQL
from ludex.sources import responses as src
from ludex.sources.tables import read_table

SOURCE = "legacy_import"
PLACEHOLDER_SOURCES = ("creator_maps_discovery_worker", "discovery_auto_discover")


def archive_import_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, stored: str | None = None,
                       out: str | None = None) -> DataFrame:
    """Add archived maps that the catalog never saw, complete its placeholders, and return the catalog as it then stands.

    ``change`` says what the import did to a map: ``added`` or ``enriched`` from a payload, ``listed`` when
    only a creator's page names it, else ``kept``.  ``stored`` is the folder of the maps and creators
    tables to add to (``folder`` when not given).  Writes, under ``out``, the next version of both tables,
    with placeholders for unknown owners of imported maps, and the map_changelog of completed placeholders.
    An import into tables that an import wrote keeps every row and logs nothing.
    """
    ts = as_of_column(as_of)
    base, work = out or output_dir(spark, "archive_import"), output_dir(spark, "archive_import_work")
    maps, creators = (read_table(spark, stored or folder, name) for name in ("maps", "creators"))
    accepted = stage(spark, src.accepted_map_payloads(read_table(spark, folder, "archived_map_responses")), work, "payloads")
    links = stage(spark, src.creator_page_chains(read_table(spark, folder, "archived_creator_pages")), work, "links")

    # What the archive may write: codes that aren't stored, and payloads of placeholders.
    standing = maps.select("code", F.col("ingestionSource").isin(*PLACEHOLDER_SOURCES).alias("placeholder"))
    payloads = mops.latest_payloads(accepted).join(standing.withColumnRenamed("code", "map_id"), "map_id", "left")
    payloads = payloads.where(F.coalesce("placeholder", F.lit(True)))
    payloads = payloads.withColumn("change", F.when(F.col("placeholder"), "enriched").otherwise("added"))
    payloads = stage(spark, mops.nested_payloads(payloads.select("*", variant_as("item", FLAT_MAP_TYPE).alias("flat")).select("*", "flat.*")), work, "imported")

    seen = accepted.select(F.col("mnemonic").alias("code"), "cycle_ts").unionByName(
        links.where(blank_to_null(F.col("linkCode")).isNotNull()).select(F.col("linkCode").alias("code"), "cycle_ts"))
    first_seen = seen.groupBy("code").agg(F.min("cycle_ts").alias("first_indexed"))
    listed = cops.new_maps_from_creators(links, maps, creators, ts).drop("first_indexed", "discovery_source")
    unseen = stage(spark, first_seen.join(maps.select("code"), "code", "left_anti").join(listed, "code", "left")
                   .withColumn("ingestion_source", F.lit(PLACEHOLDER_SOURCES[0])), work, "unseen")
    known = cops.insert_map_placeholders(maps, unseen)
    documents = mops.build_map_documents(payloads, known, ts, SOURCE, [*MAP_PAYLOAD_FIELDS, *FLAT_MAP_FIELDS]).drop("cycle_ts")
    catalog = write_and_read(spark, mops.upsert_replace(known, documents), f"{base}/maps")
    append_log(spark, mops.map_changelog(maps, payloads, SOURCE), f"{base}/map_changelog")

    # An owner's name is the one in its last payload, if any.
    listings = unseen.join(payloads.select(F.col("map_id").alias("code")), "code", "left_anti").select(
        "accountId", F.lit(None).cast("string").alias("creatorName"), F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).alias("item_ord"))
    owners = mops.creator_candidates(payloads.select("accountId", "creatorName", "seq", "item_ord").unionByName(listings))
    write_and_read(spark, cops.insert_creator_placeholders(creators, mops.new_creators_from_maps(owners, creators, ts)), f"{base}/creators")

    changes = payloads.select(F.col("map_id").alias("code"), "change")
    fields = mops.normalize_map_fields(catalog, carry=["firstIndexed", "ingestionSource"]).withColumnRenamed("map_id", "code")
    return (fields.join(changes, "code", "left").join(unseen.select("code", F.lit("listed").alias("new")), "code", "left")
            .select("code", F.coalesce("change", "new", F.lit("kept")).alias("change"), "title", "creatorAccountId", "version", "genreLabels",
                    "firstIndexed", "ingestionSource"))


# Reference SQL (DuckDB, tables as views, time zone UTC) for the catalog after an import.
ARCHIVE_IMPORT_SQL = ACCEPTED_ITEMS_CTE.replace("map_responses", "archived_map_responses") + \
    ", norm AS (" + NORMALIZED_MAP_FIELDS_SQL + "), link AS (" + \
    CREATOR_PAGE_LINKS_SQL.replace("creator_page_responses", "archived_creator_pages") + """),
seen AS (
  SELECT code, min(cycle_ts) AS first_seen FROM (
    SELECT item ->> '$.mnemonic' AS code, cycle_ts FROM a UNION ALL SELECT linkCode, cycle_ts FROM link WHERE linkCode <> '')
  GROUP BY code),
lister AS (SELECT linkCode AS code, min(creator_id) AS creator_id FROM link WHERE linkCode <> '' GROUP BY linkCode),
r AS (
  SELECT coalesce(m.code, s.code) AS code, m.firstIndexed, s.first_seen, m.ingestionSource, l.item, n.*, c.creator_id,
    CASE WHEN m.code IS NULL THEN CASE WHEN l.map_id IS NULL THEN 'listed' ELSE 'added' END
         WHEN l.map_id IS NOT NULL AND m.ingestionSource IN ('creator_maps_discovery_worker', 'discovery_auto_discover') THEN 'enriched'
         ELSE 'kept' END AS change
  FROM maps m FULL OUTER JOIN seen s ON s.code = m.code LEFT JOIN latest l ON l.map_id = coalesce(m.code, s.code)
  LEFT JOIN norm n ON n.map_id = m.code LEFT JOIN lister c ON c.code = s.code)
SELECT code, change,
  CASE change WHEN 'kept' THEN title WHEN 'listed' THEN NULL
    ELSE coalesce(nullif(item ->> '$.metadata.title', ''), item ->> '$.title', item ->> '$.metadata.title') END AS title,
  CASE change WHEN 'kept' THEN creatorAccountId WHEN 'listed' THEN creator_id
    ELSE coalesce(item ->> '$.accountId', item ->> '$.creatorAccountId') END AS creatorAccountId,
  CASE change WHEN 'kept' THEN version WHEN 'listed' THEN NULL ELSE TRY_CAST(item ->> '$.version' AS BIGINT) END AS version,
  CASE change WHEN 'kept' THEN genreLabels WHEN 'listed' THEN []::VARCHAR[]
    ELSE coalesce(from_json(item -> '$.metadata.genre_labels', '["VARCHAR"]'), from_json(item -> '$.genreLabels', '["VARCHAR"]'), []::VARCHAR[]) END AS genreLabels,
  coalesce(firstIndexed, first_seen) AS firstIndexed,
  CASE change WHEN 'kept' THEN ingestionSource WHEN 'listed' THEN 'creator_maps_discovery_worker' ELSE 'legacy_import' END AS ingestionSource
FROM r
"""
