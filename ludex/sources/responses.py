"""Landed upstream responses turned into typed rows.

Every landed table shares one envelope: ``seq`` (landing order), ``cycle_ts``
(start of the requesting cycle), ``status``, request fields and ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.bodies import (
    CREATOR_PAGE_TYPE,
    LINK_LOOKUP_TYPE,
    PANEL_LIST_TYPE,
    PANEL_PAGE_TYPE,
    PROFILE_TYPE,
    SOCIAL_TYPE,
    is_blank_text,
    json_array,
    json_object,
    js_truthy,
    parse_json,
    variant_as,
)
from ludex.functions.timegrid import floor_to_minutes
from ludex.functions.values import blank_to_null, falsy_to_null
from ludex.sources.tables import REGIONS


# ---------------------------------------------------------------- map lookups

def map_payload_items(responses: DataFrame) -> DataFrame:
    """One row per element of every status-200 bulk lookup whose body is a JSON array.

    Columns: seq, cycle_ts, item_ord (0-based), item (VARIANT, JSON null kept).
    """
    arr = json_array(F.col("body"))
    return (
        responses.where(F.col("status") == 200)
        .select("seq", "cycle_ts", arr.alias("items"))
        .where(F.col("items").isNotNull())
        .select("seq", "cycle_ts", F.posexplode("items").alias("item_ord", "item"))
    )


def classify_map_payloads(items: DataFrame) -> DataFrame:
    """Mark each element ``rejected`` with a ``reason`` (``null_item`` or ``error``).

    An element is rejected when it is JSON null or its ``error`` field is truthy;
    ``error`` keeps that field's text as given.
    """
    err = F.try_variant_get(F.col("item"), "$.error", "variant")
    is_null_item = F.is_variant_null(F.col("item"))
    has_error = js_truthy(err)
    return items.select(
        "*",
        F.when(is_null_item, F.lit("null_item")).when(has_error, F.lit("error")).alias("reason"),
        F.when(~is_null_item & has_error, F.try_variant_get(err, "$", "string")).alias("error"),
    ).withColumn("rejected", F.col("reason").isNotNull())


def accepted_map_payloads(responses: DataFrame) -> DataFrame:
    """Accepted payload elements: not null, error falsy and a non-empty mnemonic.

    Columns: seq, cycle_ts, item_ord, item (VARIANT) and the typed payload fields.
    """
    from ludex.functions.bodies import MAP_PAYLOAD_TYPE

    typed = variant_as(F.col("item"), MAP_PAYLOAD_TYPE)
    return (
        classify_map_payloads(map_payload_items(responses))
        .where(~F.col("rejected"))
        .select("seq", "cycle_ts", "item_ord", "item", typed.alias("p"))
        .where(blank_to_null(F.col("p.mnemonic")).isNotNull())
        .select("seq", "cycle_ts", "item_ord", "item", "p.*")
    )


# ------------------------------------------------------------------- profiles

def profile_outcomes(responses: DataFrame) -> DataFrame:
    """Label every profile fetch ``ok``, ``not_found``, ``empty`` or ``error`` and parse ok bodies."""
    v = parse_json(F.col("body"))
    obj = variant_as(v, PROFILE_TYPE)
    social_v = F.try_variant_get(v, "$.social", "variant")
    social_obj = variant_as(social_v, SOCIAL_TYPE)
    outcome = (
        F.when(F.col("status") == 404, F.lit("not_found"))
        .when((F.col("status") == 200) & is_blank_text(F.col("body")), F.lit("empty"))
        .when((F.col("status") == 200) & obj.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    base = responses.select("seq", "cycle_ts", "creator_id", "status", outcome.alias("outcome"), obj.alias("p"),
                            social_obj.alias("soc"))
    ok = F.col("outcome") == "ok"

    def field(c):
        return F.when(ok, c)

    return base.select(
        "seq", "cycle_ts", "creator_id", "outcome",
        field(F.col("p.displayName")).alias("display_name"),
        field(F.col("p.bio")).alias("bio"),
        field(F.col("p.followerCount")).alias("follower_count"),
        field(F.col("p.images.avatar")).alias("avatar"),
        field(F.col("p.images.banner")).alias("banner"),
        F.when(ok, F.col("soc").isNotNull()).alias("social_present"),
        field(F.col("soc")).alias("social"),
        field(F.col("p.isFollowed")).alias("is_followed"),
        field(F.col("p.isSubscribed")).alias("is_subscribed"),
    )


def latest_ok_profiles(outcomes: DataFrame) -> DataFrame:
    """The highest-seq ``ok`` profile per creator, all parsed fields kept."""
    ok = outcomes.where(F.col("outcome") == "ok")
    cols = [c for c in ok.columns if c not in ("creator_id", "seq")]
    return ok.groupBy("creator_id").agg(F.max(F.struct("seq", *cols)).alias("r")).select("creator_id", "r.*")


# -------------------------------------------------------- creator map pages

def creator_page_chains(responses: DataFrame) -> DataFrame:
    """Concatenate each creator's page chain per ``cycle_ts`` into ordered links.

    Exact copies (same ``seq``) count once and, per (cycle_ts, creator_id, page), the
    lowest ``seq`` counts.  Pages ascend from 0; the chain stops at the first missing
    page, non-200 status, unparsable body or empty link list (which adds nothing),
    and after a page whose ``hasMore`` is not true (whose links count).

    Columns: cycle_ts, creator_id, page, seq, link_ord, item_ord, linkCode, mnemonic,
    globalCCU, lastActivatedDate.
    """
    # Bodies are parsed where they are read; one shuffle by chain carries only the links.
    landed = Window.partitionBy("cycle_ts", "creator_id").orderBy("page", "seq")
    pages = (
        responses.where(F.col("page") >= 0)
        .select("cycle_ts", "creator_id", "page", "seq", "status", json_object(F.col("body"), CREATOR_PAGE_TYPE).alias("p"))
        .select("*", F.lag("page").over(landed).alias("page_before"))
        .where(F.col("page_before").isNull() | (F.col("page_before") != F.col("page")))
    )
    n_links = F.coalesce(F.size(F.col("p.links")), F.lit(0))
    ok = (F.col("status") == 200) & F.col("p").isNotNull() & (n_links > 0)
    ok = F.coalesce(ok, F.lit(False))
    more = ok & F.coalesce(F.col("p.hasMore"), F.lit(False))
    chain = Window.partitionBy("cycle_ts", "creator_id").orderBy("page")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    counted = (
        pages.select("*", ok.alias("ok"), more.alias("more"), n_links.alias("n_links"))
        .select(
            "*",
            (F.row_number().over(chain) - 1).alias("rank"),
            F.min(F.col("more").cast("int")).over(before).alias("prev_more"),
            F.coalesce(F.sum("n_links").over(before), F.lit(0)).alias("links_before"),
        )
        .where(F.col("ok") & (F.col("page") == F.col("rank")) & F.coalesce(F.col("prev_more") == 1, F.lit(True)))
    )
    return counted.select(
        "cycle_ts", "creator_id", "page", "seq", "links_before",
        F.posexplode("p.links").alias("item_ord", "link"),
    ).select(
        "cycle_ts", "creator_id", "page", "seq",
        (F.col("links_before") + F.col("item_ord")).cast("int").alias("link_ord"),
        F.col("item_ord").cast("int").alias("item_ord"),
        F.col("link.linkCode").alias("linkCode"),
        F.col("link.mnemonic").alias("mnemonic"),
        F.col("link.globalCCU").alias("globalCCU"),
        F.col("link.lastActivatedDate").alias("lastActivatedDate"),
    )


def creator_page_heads(responses: DataFrame) -> DataFrame:
    """Page 0 of each (cycle_ts, creator_id) chain (lowest seq) with an ``ok`` flag."""
    ok = (F.col("status") == 200) & json_object(F.col("body"), CREATOR_PAGE_TYPE).isNotNull()
    return (
        responses.where(F.col("page") == 0)
        .select("cycle_ts", "creator_id", "seq", F.coalesce(ok, F.lit(False)).alias("ok"))
        .groupBy("cycle_ts", "creator_id")
        .agg(F.min_by("ok", "seq").alias("ok"))
    )


# ----------------------------------------------------------------- panels

def panel_catalog(responses: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per storefront panel per ranking slot, with display defaults.

    Per (slot, surface) the lowest-seq list counts; it must be status 200 with an
    object body, else the surface lists no panels in that slot.
    """
    lists = surface_lists(responses, minutes)
    return lists.where(F.col("ok")).select(
        "slot", "surface", "surface_ord", F.col("p.testVariantName").alias("test_variant"),
        F.posexplode("p.panels").alias("panel_ord", "x"),
    ).select(
        "slot", "surface", "surface_ord", F.col("panel_ord").cast("int").alias("panel_ord"),
        F.col("x.panelName").alias("panel"),
        F.coalesce(falsy_to_null(F.col("x.panelDisplayName")), F.lit("N/A")).alias("display_name"),
        F.coalesce(falsy_to_null(F.col("x.panelType")), F.lit("unknown")).alias("panel_type"),
        F.coalesce(falsy_to_null(F.col("x.panelSubtitle")), F.lit("")).alias("subtitle"),
        "test_variant",
    )


def surface_lists(responses: DataFrame, minutes: int = 10) -> DataFrame:
    """Lowest-seq panel list per (slot, surface) with its parsed body and an ``ok`` flag."""
    first = (
        responses.select(floor_to_minutes("cycle_ts", minutes).alias("slot"), "surface", "surface_ord", "seq",
                         "status", "body")
        .groupBy("slot", "surface")
        .agg(F.min(F.struct("seq", "surface_ord", "status", "body")).alias("r"))
    )
    p = json_object(F.col("r.body"), PANEL_LIST_TYPE)
    return first.select(
        "slot", "surface", F.col("r.surface_ord").alias("surface_ord"), F.col("r.seq").alias("seq"),
        p.alias("p"),
        F.coalesce((F.col("r.status") == 200) & p.isNotNull(), F.lit(False)).alias("ok"),
    )


def panel_page_chains(responses: DataFrame, max_pages: int = 2, minutes: int = 10,
                      stop_on_empty: bool = False, regions=REGIONS) -> DataFrame:
    """Page chains per (slot, surface, panel, region), one row per page.

    Pages ascend from 0 (lowest seq per page) and pages from ``max_pages`` on are
    ignored.  ``counted`` marks pages that contribute items: the chain stops at a
    missing page, non-200 status or unparsable body, and after a page whose
    ``hasMore`` is not true (or, with ``stop_on_empty``, whose results are empty).
    ``ends`` marks a counted page that closes the chain cleanly.
    """
    region_list = F.array(*[F.lit(r) for r in regions])
    pages = (
        responses.where((F.col("page") >= 0) & (F.col("page") < max_pages))
        .select(floor_to_minutes("cycle_ts", minutes).alias("slot"), "surface", "surface_ord", "panel", "region",
                "page", "seq", "status", "body")
        .groupBy("slot", "surface", "panel", "region", "page")
        .agg(F.min(F.struct("seq", "surface_ord", "status", "body")).alias("r"))
        .select("slot", "surface", "panel", "region", "page", F.col("r.seq").alias("seq"),
                F.col("r.surface_ord").alias("surface_ord"), F.col("r.status").alias("status"),
                json_object(F.col("r.body"), PANEL_PAGE_TYPE).alias("p"))
    )
    ok = F.coalesce((F.col("status") == 200) & F.col("p").isNotNull(), F.lit(False))
    n_items = F.coalesce(F.size(F.col("p.results")), F.lit(0))
    more = ok & F.coalesce(F.col("p.hasMore"), F.lit(False))
    if stop_on_empty:
        more = more & (n_items > 0)
    chain = Window.partitionBy("slot", "surface", "panel", "region").orderBy("page")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    pos = F.array_position(region_list, F.col("region"))
    staged = pages.select(
        "*", ok.alias("ok"), more.alias("more"),
        F.when(pos > 0, (pos - 1).cast("int")).alias("region_ord"),
        (F.row_number().over(chain) - 1).alias("rank"),
        F.min(more.cast("int")).over(before).alias("prev_more"),
    )
    counted = F.col("ok") & (F.col("page") == F.col("rank")) & F.coalesce(F.col("prev_more") == 1, F.lit(True))
    ends = counted & (~F.col("more") | (F.col("page") == F.lit(max_pages - 1)))
    return staged.select("*", counted.alias("counted"), ends.alias("ends"))


def panel_items(responses: DataFrame, max_pages: int = 2, minutes: int = 10, stop_on_empty: bool = False,
                regions=REGIONS) -> DataFrame:
    """Items of counted panel pages, tagged with region, ``region_ord``, page and ``item_ord``."""
    return items_of_chains(panel_page_chains(responses, max_pages, minutes, stop_on_empty, regions))


def items_of_chains(chains: DataFrame) -> DataFrame:
    """Items of the counted pages of :func:`panel_page_chains` output."""
    return chains.where(F.col("counted")).select(
        "slot", "surface", "surface_ord", "panel", "region", "region_ord", "page",
        F.posexplode("p.results").alias("item_ord", "x"),
    ).select(
        "slot", "surface", "surface_ord", "panel", "region", "region_ord", F.col("page").cast("int").alias("page"),
        F.col("item_ord").cast("int").alias("item_ord"),
        F.col("x.linkCode").alias("linkCode"), F.col("x.mnemonic").alias("mnemonic"),
    )


def region_completeness(responses: DataFrame, max_pages: int = 2, minutes: int = 10, stop_on_empty: bool = False,
                        regions=REGIONS) -> DataFrame:
    """Per (slot, surface, panel, region): True when its chain ended cleanly within ``max_pages``."""
    return completeness_of_chains(panel_page_chains(responses, max_pages, minutes, stop_on_empty, regions))


def completeness_of_chains(chains: DataFrame) -> DataFrame:
    """Region completeness from :func:`panel_page_chains` output."""
    return chains.groupBy("slot", "surface", "panel", "region").agg(F.bool_or("ends").alias("complete"))


# ------------------------------------------------------------- link lookups

def link_lookup_attempts(responses: DataFrame) -> DataFrame:
    """Single-map lookups with their parsed body fields."""
    b = json_object(F.col("body"), LINK_LOOKUP_TYPE)
    return responses.select("seq", "cycle_ts", "status", "map_id", "link_type", b.alias("b"))
