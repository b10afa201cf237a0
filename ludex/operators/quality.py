"""Validation of landed responses and per-cycle outcome counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.functions.bodies import is_blank_text, parse_json, variant_as
from ludex.functions.values import blank_to_null

# Landed tables and the top-level JSON shape each one's 200 bodies must have.
RESPONSE_SHAPES = {
    "map_responses": "array",
    "profile_responses": "object",
    "creator_page_responses": "object",
    "panel_list_responses": "object",
    "panel_page_responses": "object",
    "link_lookups": "object",
}


def quarantine(responses: DataFrame, table_name: str, shape: str, usable_statuses=(200,)) -> DataFrame:
    """Rows of one landed table that no job can use, with the reason.

    ``http_error`` for a status outside ``usable_statuses``; then, for 200 rows,
    ``no_body`` (NULL or blank), ``bad_json`` (does not parse) or ``wrong_shape``.
    Exact copies (same seq) count once.
    """
    v = parse_json(F.col("body"))
    typed = variant_as(v, "array<variant>") if shape == "array" else variant_as(v, "map<string,variant>")
    reason = (
        F.when(~F.col("status").isin(*usable_statuses), F.lit("http_error"))
        .when(F.col("status") != 200, F.lit(None))
        .when(is_blank_text(F.col("body")), F.lit("no_body"))
        .when(v.isNull(), F.lit("bad_json"))
        .when(typed.isNull(), F.lit("wrong_shape"))
    )
    return (
        responses.select(F.lit(table_name).alias("table_name"), "seq", "cycle_ts", "status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["seq"])
    )


def map_owner() -> Column:
    """A stored map's owner: ``accountId`` unless blank, else ``creatorAccountId`` unless blank, else NULL."""
    return F.coalesce(blank_to_null(F.col("accountId")), blank_to_null(F.col("creatorAccountId")))


def catalog_findings(maps: DataFrame, creators: DataFrame, readings: DataFrame, placements: DataFrame) -> DataFrame:
    """What doesn't fit between the stored tables: (finding, id, n affected rows).

    Readings and placements are counted per key before they meet the maps.  A map's owner is
    ``accountId``, else ``creatorAccountId``; blank ones don't count.
    """
    owned = maps.select("code", map_owner().alias("owner"),
                        F.col("discovery_summary.is_featured").alias("featured"))
    read = readings.groupBy(F.col("map_id").alias("id"), "creator_id").agg(F.count("*").alias("n")).join(
        owned.select(F.col("code").alias("id"), "owner", F.lit(True).alias("stored")), "id", "left")
    of_readings = read.select(F.when(F.col("stored").isNull(), "reading_without_map").when(F.col("creator_id") != F.col("owner"), "reading_of_other_creator")
                              .alias("finding"), "id", "n").where(F.col("finding").isNotNull()).groupBy("finding", "id").agg(F.sum("n").alias("n"))
    placed = placements.groupBy(F.col("map_id").alias("id")).agg(F.count("*").alias("n"))
    codes = owned.select(F.col("code").alias("id"))
    owners = owned.where(F.col("owner").isNotNull()).groupBy(F.col("owner").alias("id")).agg(F.count("*").alias("n"))
    one = F.lit(1).cast("long").alias("n")
    parts = {
        "placement_without_map": placed.join(codes, "id", "left_anti"),
        "featured_flag_stale": owned.where("featured").select(F.col("code").alias("id"), one).join(placed.select("id"), "id", "left_anti"),
        "map_without_owner": owned.where(F.col("owner").isNull()).select(F.col("code").alias("id"), one),
        "owner_without_creator": owners.join(creators.select("id"), "id", "left_anti"),
    }
    found = of_readings
    for name, rows in parts.items():
        found = found.unionByName(rows.select(F.lit(name).alias("finding"), "id", "n"))
    return found
