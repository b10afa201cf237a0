"""Creator profiles: merge, change capture, follower history, deletions and catalog counts.

Profiles are compared with the merged creator state, not with the previous fetch:
the stored document takes each new value unless it is falsy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.values import blank_to_null, falsy_to_null, truthy_or_false

PLATFORMS = ["youtube", "twitter", "twitch", "instagram", "tiktok"]
# Default profile images: a move from a missing or default image to the default is not a change.
DEFAULT_AVATAR = "https://img.example.net/profile/default-avatar-256.png"
DEFAULT_BANNER = "https://img.example.net/profile/default-banner-1920.png"
TEXT_FIELDS = ["display_name", "bio", "avatar", "banner"] + PLATFORMS
OLD_STRUCT = "struct<Old:string,New:string>"


def stored_fields(creators: DataFrame) -> DataFrame:
    """Stored creator fields flattened under ``old_`` names."""
    return creators.select(
        "id", F.col("display_name").alias("old_display_name"), F.col("bio").alias("old_bio"),
        F.col("follower_count").alias("old_follower_count"),
        F.col("images.avatar").alias("old_avatar"), F.col("images.banner").alias("old_banner"),
        *[F.col(f"social.{p}").alias(f"old_{p}") for p in PLATFORMS],
    )


def profile_fields(profiles: DataFrame) -> DataFrame:
    """Fetched profile fields flattened under ``new_`` names (absent social reads as all NULL)."""
    return profiles.select(
        "creator_id", "seq", "cycle_ts", F.col("display_name").alias("new_display_name"),
        F.col("bio").alias("new_bio"), F.col("follower_count").alias("new_follower_count"),
        F.col("avatar").alias("new_avatar"), F.col("banner").alias("new_banner"),
        *[F.col(f"social.{p}").alias(f"new_{p}") for p in PLATFORMS],
        F.coalesce(F.col("social_present"), F.lit(False)).alias("social_present"),
        F.col("is_followed").alias("new_is_followed"), F.col("is_subscribed").alias("new_is_subscribed"),
    )


def pair_with_stored(creators: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stored creators joined to one fetched profile each (inner join on id)."""
    return profile_fields(profiles).join(stored_fields(creators), F.col("creator_id") == F.col("id")).drop("id")


def _image_change(old: Column, new: Column, default: str) -> Column:
    d = F.lit(default)
    to_default_from_nothing = (old.isNull() | (old == d)) & (new == d)
    return new.isNotNull() & ~new.eqNullSafe(old) & ~F.coalesce(to_default_from_nothing, F.lit(False))


def _text_change(old: Column, new: Column) -> Column:
    return new.isNotNull() & ~new.eqNullSafe(old)


def _social_change(p: str) -> Column:
    return F.col("social_present") & ~blank_to_null(F.col(f"old_{p}")).eqNullSafe(blank_to_null(F.col(f"new_{p}")))


def _named(paired: DataFrame) -> DataFrame:
    return paired.where(blank_to_null(F.col("old_display_name")).isNotNull())


def changelog_rows(paired: DataFrame, source: str = "creator_ingestion_worker") -> DataFrame:
    """Name, bio, image and social changes of named creators; one row per creator and fetch."""
    def pair(c: Column, old: Column, new: Column) -> Column:
        return F.when(c, F.struct(old.alias("Old"), new.alias("New")))

    name_c = _text_change(F.col("old_display_name"), F.col("new_display_name"))
    bio_c = _text_change(F.col("old_bio"), F.col("new_bio"))
    av_c = _image_change(F.col("old_avatar"), F.col("new_avatar"), DEFAULT_AVATAR)
    bn_c = _image_change(F.col("old_banner"), F.col("new_banner"), DEFAULT_BANNER)
    soc = {p: _social_change(p) for p in PLATFORMS}
    any_social = F.lit(False)
    for c in soc.values():
        any_social = any_social | c
    social = F.when(any_social, F.struct(*[
        pair(soc[p], blank_to_null(F.col(f"old_{p}")), blank_to_null(F.col(f"new_{p}"))).alias(p) for p in PLATFORMS]))
    rows = _named(paired).select(
        "creator_id", F.col("cycle_ts").alias("timestamp"), F.lit(source).alias("source"), "seq",
        pair(name_c, F.col("old_display_name"), F.col("new_display_name")).alias("displayName"),
        pair(bio_c, F.col("old_bio"), F.col("new_bio")).alias("bio"),
        pair(av_c, F.col("old_avatar"), F.col("new_avatar")).alias("avatar"),
        pair(bn_c, F.col("old_banner"), F.col("new_banner")).alias("banner"),
        social.alias("social"),
    )
    return rows.where(F.col("displayName").isNotNull() | F.col("bio").isNotNull() | F.col("avatar").isNotNull()
                      | F.col("banner").isNotNull() | F.col("social").isNotNull())


def image_changes(paired: DataFrame) -> DataFrame:
    """One row per changed avatar or banner of a named creator."""
    named = _named(paired)
    parts = []
    for image, default in (("avatar", DEFAULT_AVATAR), ("banner", DEFAULT_BANNER)):
        o, n = F.col(f"old_{image}"), F.col(f"new_{image}")
        parts.append(named.where(_image_change(o, n, default)).select(
            "creator_id", F.lit(image).alias("image"), o.alias("old_url"), n.alias("new_url")))
    return parts[0].unionByName(parts[1])


def social_changes(paired: DataFrame) -> DataFrame:
    """One row per changed social platform of a named creator whose profile has a social object."""
    named = _named(paired).where(F.col("social_present"))
    arr = F.array(*[F.struct(F.lit(p).alias("platform"), blank_to_null(F.col(f"old_{p}")).alias("old_value"),
                             blank_to_null(F.col(f"new_{p}")).alias("new_value")) for p in PLATFORMS])
    return (named.select("creator_id", F.inline(arr))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def follower_points(paired: DataFrame) -> DataFrame:
    """A history point when a supplied follower count differs from the stored one (no name gate)."""
    return paired.where(F.col("new_follower_count").isNotNull()
                        & ~F.col("new_follower_count").eqNullSafe(F.col("old_follower_count"))).select(
        "creator_id", F.col("new_follower_count").alias("follower_count"), F.col("cycle_ts").alias("timestamp"))


def merged_fields(paired: DataFrame) -> DataFrame:
    """Merged values: new unless falsy, else stored unless falsy, else NULL (followers: 0)."""
    cols = [F.coalesce(falsy_to_null(F.col(f"new_{f}")), falsy_to_null(F.col(f"old_{f}"))).alias(f)
            for f in TEXT_FIELDS]
    followers = F.coalesce(falsy_to_null(F.col("new_follower_count"), "number"),
                           falsy_to_null(F.col("old_follower_count"), "number"), F.lit(0)).cast("bigint")
    return paired.select("creator_id", "seq", "cycle_ts", *cols, followers.alias("follower_count"),
                         truthy_or_false(F.col("new_is_followed")).alias("is_followed"),
                         truthy_or_false(F.col("new_is_subscribed")).alias("is_subscribed"))


def merge_profiles(creators: DataFrame, merged: DataFrame, as_of: Column) -> DataFrame:
    """Stored creator documents with merged fields written in; other creators unchanged.

    ``metadata`` keeps its fields, with ``last_synced`` and ``last_updated`` set to
    ``as_of`` and ``api_version`` 1; ``totals`` is carried forward.
    """
    m = merged.select(F.col("creator_id").alias("id"), *[F.col(c).alias(f"m_{c}") for c in merged.columns
                                                          if c not in ("creator_id", "seq", "cycle_ts")],
                      F.lit(True).alias("_merged"))
    j = creators.join(m, "id", "left")
    hit = F.coalesce(F.col("_merged"), F.lit(False))
    schema = creators.schema
    md = F.col("metadata")
    new_md = F.when(md.isNull(), F.struct(
        F.lit(None).cast("timestamp").alias("first_indexed"), F.lit(None).cast("string").alias("ingestion_source"),
        as_of.alias("last_synced"), as_of.alias("last_updated"), F.lit(None).cast("timestamp").alias("last_maps_check"),
        F.lit(1).alias("api_version"))).otherwise(
        md.withField("last_synced", as_of).withField("last_updated", as_of).withField("api_version", F.lit(1)))
    out = {
        "display_name": F.when(hit, F.col("m_display_name")).otherwise(F.col("display_name")),
        "bio": F.when(hit, F.col("m_bio")).otherwise(F.col("bio")),
        "follower_count": F.when(hit, F.col("m_follower_count")).otherwise(F.col("follower_count")),
        "images": F.when(hit, F.struct(F.col("m_avatar").alias("avatar"), F.col("m_banner").alias("banner"))).otherwise(
            F.col("images")),
        "social": F.when(hit, F.struct(*[F.col(f"m_{p}").alias(p) for p in PLATFORMS])).otherwise(F.col("social")),
        "is_followed": F.when(hit, F.col("m_is_followed")).otherwise(F.col("is_followed")),
        "is_subscribed": F.when(hit, F.col("m_is_subscribed")).otherwise(F.col("is_subscribed")),
        "metadata": F.when(hit, new_md).otherwise(md),
    }
    return j.select(*[(out[f.name] if f.name in out else F.col(f.name)).cast(f.dataType).alias(f.name)
                      for f in schema.fields])


def deletions(creators: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Stored creators whose profile fetch returned 404, with the cycle of the first such fetch."""
    return (
        outcomes.where(F.col("outcome") == "not_found")
        .groupBy("creator_id").agg(F.min(F.struct("seq", "cycle_ts")).alias("r"))
        .join(creators.select(F.col("id").alias("creator_id")), "creator_id", "left_semi")
        .select("creator_id", F.col("r.cycle_ts").alias("deleted_at"))
    )


def delete_creators(creators: DataFrame, deleted: DataFrame) -> DataFrame:
    """Creators without the deleted ids; maps and logs are not touched."""
    return creators.join(deleted.select(F.col("creator_id").alias("id")), "id", "left_anti")


def live_fetches(creators: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fetches of stored creators before the creator's first 404, in seq order."""
    w = Window.partitionBy("creator_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return (
        outcomes.join(creators.select(F.col("id").alias("creator_id")), "creator_id", "left_semi")
        .select("*", F.count_if(F.col("outcome") == "not_found").over(w).alias("gone"))
        .where(F.col("gone") == 0).drop("gone")
    )


def sequential_pairs(creators: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every ok fetch of a live stored creator paired with the merged state just before it.

    The state before the first fetch is the stored row; after each fetch a field
    takes the new value unless falsy, else keeps its merged value unless falsy.
    """
    ok = live_fetches(creators, outcomes).where(F.col("outcome") == "ok")
    fetched = profile_fields(ok)
    stored = stored_fields(creators).withColumnRenamed("id", "creator_id")
    j = fetched.join(stored, "creator_id")
    w = Window.partitionBy("creator_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    first = F.count(F.lit(1)).over(w) == 0
    state = []
    for f in TEXT_FIELDS:
        running = F.last(falsy_to_null(F.col(f"new_{f}")), ignorenulls=True).over(w)
        state.append(F.when(first, F.col(f"old_{f}")).otherwise(
            F.coalesce(running, falsy_to_null(F.col(f"old_{f}")))).alias(f"old_{f}"))
    fc = F.last(falsy_to_null(F.col("new_follower_count"), "number"), ignorenulls=True).over(w)
    state.append(F.when(first, F.col("old_follower_count")).otherwise(
        F.coalesce(fc, falsy_to_null(F.col("old_follower_count"), "number"), F.lit(0))).alias("old_follower_count"))
    keep = [c for c in fetched.columns]
    return j.select(*keep, *state)


def follower_replay(creators: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Follower history over every fetch in order, against the running follower state.

    The state starts at the stored count; a supplied count that differs emits a point
    and, unless 0, becomes the state.  Nothing is emitted after a 404.  ``seq`` tells equal points of
    one cycle apart.
    """
    ok = live_fetches(creators, outcomes).where((F.col("outcome") == "ok") & F.col("follower_count").isNotNull())
    j = ok.select("creator_id", "seq", "cycle_ts", "follower_count").join(
        creators.select(F.col("id").alias("creator_id"), F.col("follower_count").alias("stored")), "creator_id")
    w = Window.partitionBy("creator_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    running = F.last(falsy_to_null(F.col("follower_count"), "number"), ignorenulls=True).over(w)
    state = F.coalesce(running, F.col("stored"))
    return j.select("*", state.alias("state")).where(~F.col("follower_count").eqNullSafe(F.col("state"))).select(
        "creator_id", "follower_count", F.col("cycle_ts").alias("timestamp"), "seq")


# ------------------------------------------------------------ catalog counts

def maps_per_creator(chains: DataFrame, heads: DataFrame) -> DataFrame:
    """Maps created per creator from its latest chain whose first page was fetched fine.

    Counts every link (repeats and links without a code included), but 0 when no
    link has a code; an empty chain counts 0.
    """
    latest = heads.where(F.col("ok")).groupBy("creator_id").agg(F.max("cycle_ts").alias("as_of_cycle"))
    links = chains.groupBy("cycle_ts", "creator_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(blank_to_null(F.col("linkCode")).isNotNull()).alias("coded"))
    j = latest.join(links.withColumnRenamed("cycle_ts", "as_of_cycle"), ["creator_id", "as_of_cycle"], "left")
    count = F.when(F.coalesce(F.col("coded"), F.lit(False)), F.col("n")).otherwise(F.lit(0)).cast("bigint")
    return j.select("creator_id", count.alias("maps_created"), "as_of_cycle")


def patch_creator_counts(creators: DataFrame, counts: DataFrame, as_of: Column) -> DataFrame:
    """Set ``totals.maps_created`` and ``metadata.last_maps_check`` where a count exists.

    Sibling fields are kept; counted creators that are not stored are not inserted.
    """
    c = counts.select(F.col("creator_id").alias("id"), F.col("maps_created").alias("_n"))
    j = creators.join(c, "id", "left")
    hit = F.col("_n").isNotNull()
    totals = F.when(hit, F.struct(F.col("_n").alias("maps_created"))).otherwise(F.col("totals"))
    md = F.col("metadata")
    md_new = F.when(md.isNull(), F.struct(
        F.lit(None).cast("timestamp").alias("first_indexed"), F.lit(None).cast("string").alias("ingestion_source"),
        F.lit(None).cast("timestamp").alias("last_synced"), F.lit(None).cast("timestamp").alias("last_updated"),
        as_of.alias("last_maps_check"), F.lit(None).cast("int").alias("api_version"))).otherwise(
        md.withField("last_maps_check", as_of))
    out = {"totals": totals, "metadata": F.when(hit, md_new).otherwise(md)}
    return j.select(*[(out[f.name] if f.name in out else F.col(f.name)).cast(f.dataType).alias(f.name)
                      for f in creators.schema.fields])


def new_maps_from_creators(chains: DataFrame, maps: DataFrame, creators: DataFrame, as_of: Column) -> DataFrame:
    """Placeholders for codes listed on creator pages but not stored as maps.

    Each code goes to the lowest creator id listing it, with that creator's first
    listing's mnemonic; the name is the stored display name, else ``Unknown``.
    """
    coded = chains.where(blank_to_null(F.col("linkCode")).isNotNull())
    first = (
        coded.join(maps.select(F.col("code").alias("linkCode")), "linkCode", "left_anti")
        .groupBy("linkCode")
        .agg(F.min(F.struct("creator_id", "cycle_ts", "link_ord", "mnemonic")).alias("f"))
    )
    names = creators.select(F.col("id").alias("accountId"), F.col("display_name").alias("_name"))
    return (
        first.select(F.col("linkCode").alias("code"), F.col("f.mnemonic").alias("mnemonic"),
                     F.col("f.creator_id").alias("accountId"))
        .join(names, "accountId", "left")
        .select("code", "mnemonic", "accountId",
                F.coalesce(blank_to_null(F.col("_name")), F.lit("Unknown")).alias("creatorName"),
                as_of.alias("first_indexed"), F.lit("creator_maps_discovery_worker").alias("discovery_source"),
                F.lit(True).alias("awaiting_enrichment"))
    )


def catalog_outcomes(counts: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Per counted creator: maps created, the cycle counted and the map placeholders credited to them."""
    credited = placeholders.groupBy(F.col("accountId").alias("creator_id")).agg(
        F.count(F.lit(1)).alias("new_maps"))
    return (counts.join(credited, "creator_id", "left")
            .select("creator_id", "maps_created", "as_of_cycle",
                    F.coalesce(F.col("new_maps"), F.lit(0)).cast("bigint").alias("new_maps")))


def insert_creator_placeholders(creators: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Creators table with placeholder rows (id, account_id, display_name, first_indexed, source) added."""
    rows = placeholders.join(creators.select("id"), "id", "left_anti").select(
        "id", "account_id", "display_name",
        F.struct(F.col("first_indexed").alias("first_indexed"), F.col("ingestion_source").alias("ingestion_source"))
        .alias("metadata"))
    schema = creators.schema
    cols = []
    for f in schema.fields:
        if f.name == "metadata":
            md = F.struct(*[
                (F.col(f"metadata.{g.name}") if g.name in ("first_indexed", "ingestion_source") else F.lit(None))
                .cast(g.dataType).alias(g.name) for g in f.dataType.fields])
            cols.append(md.alias("metadata"))
        elif f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return creators.unionByName(rows.select(*cols))


def insert_map_placeholders(maps: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Maps table with placeholder rows added for codes not stored yet."""
    rows = placeholders.join(maps.select("code"), "code", "left_anti")
    names = {"first_indexed": "firstIndexed", "ingestion_source": "ingestionSource",
             "discovery_source": "ingestionSource"}
    rows = rows.select(*[F.col(c).alias(names.get(c, c)) for c in rows.columns])
    cols = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in maps.schema.fields]
    return maps.unionByName(rows.select(*cols))
