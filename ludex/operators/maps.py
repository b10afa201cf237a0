"""Map refresh: payload selection, field normalization, documents, upserts and changelogs.

Stored maps come in four shapes (enriched with nested ``metadata``, legacy flat,
catalog placeholder, discovery placeholder).  Comparisons always go through
:func:`normalize_map_fields`, which reads the 19 compared fields into one shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludex.functions.bodies import MAP_PAYLOAD_FIELDS
from ludex.functions.values import blank_to_null, falsy_to_null

# The compared fields in changelog order, with their Spark types.
CHANGELOG_FIELDS = [
    ("title", "string"), ("introduction", "string"), ("tagline", "string"), ("creatorAccountId", "string"),
    ("creatorName", "string"), ("genreLabels", "array<string>"), ("categoryLabels", "array<string>"),
    ("active", "boolean"), ("imageUrl", "string"), ("version", "bigint"), ("published", "string"),
    ("supportCode", "string"), ("moderationStatus", "string"), ("discoveryIntent", "string"),
    ("linkState", "string"), ("maxPlayers", "int"), ("minPlayers", "int"), ("esrbRating", "string"),
    ("mode", "string"),
]
LABEL_FIELDS = {"genreLabels", "categoryLabels"}


def _has(df: DataFrame, path: str) -> bool:
    parts = path.split(".")
    schema = df.schema
    for p in parts:
        if not isinstance(schema, StructType) or p not in schema.fieldNames():
            return False
        schema = schema[p].dataType
    return True


def _get(df: DataFrame, path: str, dtype: str) -> Column:
    return F.col(path).cast(dtype) if _has(df, path) else F.lit(None).cast(dtype)


def normalize_map_fields(maps: DataFrame, id_col: str = "code", carry=()) -> DataFrame:
    """The 19 compared fields of nested or legacy flat map documents, in one shape.

    Each text or number field is the nested value unless falsy, else the legacy flat
    value, else the nested value.  Labels are the nested array if not NULL, else the
    legacy array, else empty.  The owner is ``accountId``, else ``creatorAccountId``.
    """
    def pick(nested: str, legacy: str | None, dtype: str, kind: str = "string") -> Column:
        n = _get(maps, nested, dtype)
        lg = _get(maps, legacy, dtype) if legacy else F.lit(None).cast(dtype)
        return F.coalesce(falsy_to_null(n, kind), lg, n)

    def labels(nested: str, legacy: str) -> Column:
        return F.coalesce(_get(maps, nested, "array<string>"), _get(maps, legacy, "array<string>"),
                          F.array().cast("array<string>"))

    values = {
        "title": pick("metadata.title", "title", "string"),
        "introduction": pick("metadata.introduction", "description", "string"),
        "tagline": pick("metadata.tagline", "tagline", "string"),
        "creatorAccountId": F.coalesce(_get(maps, "accountId", "string"), _get(maps, "creatorAccountId", "string")),
        "creatorName": _get(maps, "creatorName", "string"),
        "genreLabels": labels("metadata.genre_labels", "genreLabels"),
        "categoryLabels": labels("metadata.category_labels", "categoryLabels"),
        "active": _get(maps, "active", "boolean"),
        "imageUrl": pick("metadata.image_url", "image", "string"),
        "version": _get(maps, "version", "bigint"),
        "published": _get(maps, "published", "string"),
        "supportCode": pick("metadata.supportCode", "supportCode", "string"),
        "moderationStatus": _get(maps, "moderationStatus", "string"),
        "discoveryIntent": _get(maps, "discoveryIntent", "string"),
        "linkState": _get(maps, "linkState", "string"),
        "maxPlayers": pick("metadata.matchmakingV2.maxPlayers", "maxPlayers", "int", "number"),
        "minPlayers": pick("metadata.matchmakingV2.minPlayers", "minPlayers", "int", "number"),
        "esrbRating": pick("metadata.ratings.boards.ESRB.rating", "contentRating", "string"),
        "mode": pick("metadata.mode", "mode", "string"),
    }
    return maps.select(F.col(id_col).alias("map_id"), *[values[name].alias(name) for name, _ in CHANGELOG_FIELDS], *carry)


def latest_payloads(accepted: DataFrame) -> DataFrame:
    """The last accepted payload per map code: highest seq, then highest array index."""
    cols = [c for c in accepted.columns if c not in ("seq", "item_ord", "mnemonic")]
    return (
        accepted.groupBy("mnemonic")
        .agg(F.max_by(F.struct("seq", "item_ord", *cols), F.struct("seq", "item_ord")).alias("r"))
        .select(F.col("mnemonic").alias("map_id"), F.col("mnemonic"), "r.*")
    )


def field_changes(old: DataFrame, new: DataFrame, timestamp: Column, source: str) -> DataFrame:
    """One changelog row per map with at least one changed field; unchanged fields are NULL.

    ``old`` and ``new`` are normalized field tables keyed by ``map_id``.  NULL equals
    NULL; labels compare as sorted arrays (duplicates count) and are logged sorted.
    """
    o = old.select("map_id", *[F.col(n).alias(f"o_{n}") for n, _ in CHANGELOG_FIELDS])
    n = new.select("map_id", "_ts", *[F.col(n).alias(f"n_{n}") for n, _ in CHANGELOG_FIELDS])
    j = n.join(o, "map_id")
    structs = []
    changed = []
    for name, _ in CHANGELOG_FIELDS:
        ov, nv = F.col(f"o_{name}"), F.col(f"n_{name}")
        if name in LABEL_FIELDS:
            ov, nv = F.array_sort(F.coalesce(ov, F.array())), F.array_sort(F.coalesce(nv, F.array()))
        diff = ~ov.eqNullSafe(nv)
        changed.append(diff)
        structs.append(F.when(diff, F.struct(ov.alias("Old"), nv.alias("New"))).alias(name))
    any_change = changed[0]
    for c in changed[1:]:
        any_change = any_change | c
    return j.where(any_change).select("map_id", timestamp.alias("timestamp"), F.lit(source).alias("source"), *structs)


def map_changelog(stored: DataFrame, latest: DataFrame, source: str = "map_ingestion_bulk") -> DataFrame:
    """Changelog between stored maps and their latest payload; maps not stored log nothing."""
    old = normalize_map_fields(stored)
    new = normalize_map_fields(latest, "map_id", [F.col("cycle_ts").alias("_ts")])
    return field_changes(old, new, F.col("_ts"), source)


def sequential_map_changelog(stored: DataFrame, accepted: DataFrame, source: str = "map_ingestion_bulk") -> DataFrame:
    """Changelog of every accepted payload against the map's state just before it.

    Payloads of a map are applied in (seq, array index) order; each replaces the
    whole document, so its "old" side is the previous payload, or the stored row for
    the first.  A map with no stored row logs nothing for its first payload.
    """
    ordered = accepted.select(F.col("mnemonic").alias("map_id"), "seq", "item_ord", "cycle_ts",
                              *[_payload_field(accepted, n).alias(n) for n, _ in CHANGELOG_FIELDS])
    seed = normalize_map_fields(stored).join(ordered.select("map_id").distinct(), "map_id", "left_semi").select(
        "map_id", F.lit(-1).cast("bigint").alias("seq"), F.lit(-1).cast("int").alias("item_ord"),
        F.lit(None).cast("timestamp").alias("cycle_ts"), *[n for n, _ in CHANGELOG_FIELDS])
    allv = ordered.unionByName(seed)
    w = Window.partitionBy("map_id").orderBy("seq", "item_ord")
    lagged = allv.select("*", *[F.lag(n).over(w).alias(f"o_{n}") for n, _ in CHANGELOG_FIELDS],
                         F.lag("seq").over(w).alias("prev_seq"))
    rows = lagged.where((F.col("seq") >= 0) & F.col("prev_seq").isNotNull())
    structs, changed = [], []
    for name, _ in CHANGELOG_FIELDS:
        ov, nv = F.col(f"o_{name}"), F.col(name)
        if name in LABEL_FIELDS:
            ov, nv = F.array_sort(F.coalesce(ov, F.array())), F.array_sort(F.coalesce(nv, F.array()))
        diff = ~ov.eqNullSafe(nv)
        changed.append(diff)
        structs.append(F.when(diff, F.struct(ov.alias("Old"), nv.alias("New"))).alias(name))
    any_change = changed[0]
    for c in changed[1:]:
        any_change = any_change | c
    return rows.where(any_change).select("map_id", F.col("cycle_ts").alias("timestamp"), F.lit(source).alias("source"),
                                         "seq", *structs)


def map_intervals(observed: DataFrame) -> DataFrame:
    """One row per map and longest run of successive observations in which no compared field changes.

    ``observed`` has map_id, cycle_ts and the compared fields, one row per map and time.  ``changed``
    names the fields that differ from the run before, in string order.  A run's end and length follow from
    where the next one starts, so a map's observations are sorted once.
    """
    w = Window.partitionBy("map_id").orderBy("cycle_ts")
    sides = {n: F.array_sort(n) if n in LABEL_FIELDS else F.col(n) for n, _ in CHANGELOG_FIELDS}
    differs = F.array_compact(F.array(*[F.when(~c.eqNullSafe(F.lag(c).over(w)), n) for n, c in sorted(sides.items())]))
    number = F.row_number().over(w)
    marked = observed.select("map_id", "cycle_ts", "title", "version", number.alias("number"), F.count("*").over(Window.partitionBy("map_id")).alias("total"),
                             F.when(number > 1, differs).otherwise(F.array().cast("array<string>")).alias("changed"))
    starts = marked.where((F.col("number") == 1) | (F.size("changed") > 0))
    return starts.select("map_id", F.col("cycle_ts").alias("valid_from"), F.lead("cycle_ts").over(w).alias("valid_to"),
                         (F.coalesce(F.lead("number").over(w), F.col("total") + 1) - F.col("number")).cast("long").alias("observations"), "title", "version", "changed")


def _payload_field(payloads: DataFrame, name: str) -> Column:
    norm = {
        "title": "metadata.title", "introduction": "metadata.introduction", "tagline": "metadata.tagline",
        "creatorAccountId": "accountId", "creatorName": "creatorName", "genreLabels": "metadata.genre_labels",
        "categoryLabels": "metadata.category_labels", "active": "active", "imageUrl": "metadata.image_url",
        "version": "version", "published": "published", "supportCode": "metadata.supportCode",
        "moderationStatus": "moderationStatus", "discoveryIntent": "discoveryIntent", "linkState": "linkState",
        "maxPlayers": "metadata.matchmakingV2.maxPlayers", "minPlayers": "metadata.matchmakingV2.minPlayers",
        "esrbRating": "metadata.ratings.boards.ESRB.rating", "mode": "metadata.mode",
    }
    dtype = dict(CHANGELOG_FIELDS)[name]
    c = _get(payloads, norm[name], dtype)
    if name in LABEL_FIELDS:
        return F.coalesce(c, F.array().cast("array<string>"))
    return c


def label_changes(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Maps whose genre or category labels changed, ignoring order; both sides sorted."""
    old = normalize_map_fields(stored).select("map_id", F.array_sort("genreLabels").alias("og"),
                                              F.array_sort("categoryLabels").alias("oc"))
    new = latest.select(
        "map_id",
        F.array_sort(F.coalesce(F.col("metadata.genre_labels"), F.array().cast("array<string>"))).alias("ng"),
        F.array_sort(F.coalesce(F.col("metadata.category_labels"), F.array().cast("array<string>"))).alias("nc"),
    )
    j = new.join(old, "map_id")
    g = ~F.col("og").eqNullSafe(F.col("ng"))
    c = ~F.col("oc").eqNullSafe(F.col("nc"))
    return j.where(g | c).select("map_id", g.alias("genre_changed"), c.alias("category_changed"),
                                 F.col("og").alias("old_genres"), F.col("ng").alias("new_genres"),
                                 F.col("oc").alias("old_categories"), F.col("nc").alias("new_categories"))


# Performance and discovery fields carried across a refresh, with their defaults.
CARRIED_METRICS = [
    ("currentCCU", "bigint", 0), ("peakCCU24h", "bigint", 0), ("avgCCU24h", "double", 0.0),
    ("avgCCU7d", "double", 0.0), ("avgCCU30d", "double", 0.0), ("inDiscovery", "boolean", False),
    ("discoveryAppearances7d", "bigint", 0), ("bestDiscoveryPosition", "int", None),
    ("discoveryFirstSeen", "timestamp", None), ("discoveryLastSeen", "timestamp", None),
]


def nested_payloads(latest: DataFrame) -> DataFrame:
    """Payloads with every compared field in its nested place, whichever form they came in.

    ``latest`` has ``map_id`` and may carry the legacy flat fields beside ``metadata``.
    """
    carry = [c for c in ("mnemonic", "seq", "item_ord", "cycle_ts", "item", "change") if c in latest.columns]
    n = normalize_map_fields(latest, "map_id", carry)
    ratings = F.struct(F.struct(F.struct(F.col("esrbRating").alias("rating")).alias("ESRB")).alias("boards"))
    return n.select(
        "map_id", *carry, F.col("creatorAccountId").alias("accountId"), "creatorName", "active", "version", "published",
        "moderationStatus", "discoveryIntent", "linkState",
        F.struct("title", "tagline", "introduction", F.col("imageUrl").alias("image_url"), F.col("genreLabels").alias("genre_labels"),
                 F.col("categoryLabels").alias("category_labels"), "supportCode", "mode",
                 F.struct("minPlayers", "maxPlayers").alias("matchmakingV2"), ratings.alias("ratings")).alias("metadata"))


def build_map_documents(latest: DataFrame, stored: DataFrame, as_of: Column, source: str = "map_ingestion_bulk",
                        known_fields: list[str] = MAP_PAYLOAD_FIELDS) -> DataFrame:
    """Refreshed map documents in the stored table's shape, metrics carried forward.

    The payload supplies the upstream fields; the stored row with the same code
    supplies metrics (stored 0 and false survive, NULL takes the default), the
    discovery summary and ``firstIndexed`` (else ``as_of``).  ``lastUpdated`` is
    ``as_of``.  Unknown upstream fields are kept as JSON text in ``raw``.
    """
    s = stored.select(
        F.col("code").alias("map_id"), *[F.col(n).alias(f"s_{n}") for n, _, _ in CARRIED_METRICS],
        F.col("firstIndexed").alias("s_firstIndexed"), F.col("lastCalculated").alias("s_lastCalculated"),
        F.col("discovery_summary").alias("s_summary"),
    )
    j = latest.join(s, "map_id", "left")
    extra = F.map_filter(
        F.coalesce(F.try_variant_get(F.col("item"), "$", "map<string,variant>"),
                   F.create_map().cast("map<string,variant>")),
        lambda k, v: ~k.isin(known_fields),
    )
    cols = {
        "code": F.col("map_id"),
        "mnemonic": F.col("mnemonic"), "accountId": F.col("accountId"), "creatorName": F.col("creatorName"),
        "active": F.col("active"), "version": F.col("version"), "published": F.col("published"),
        "moderationStatus": F.col("moderationStatus"), "discoveryIntent": F.col("discoveryIntent"),
        "linkState": F.col("linkState"), "metadata": F.col("metadata"),
    }
    for name, dtype, default in CARRIED_METRICS:
        c = F.col(f"s_{name}")
        cols[name] = (F.coalesce(c, F.lit(default)) if default is not None else c).cast(dtype)
    cols.update({
        "firstIndexed": F.coalesce(F.col("s_firstIndexed"), as_of),
        "lastUpdated": as_of,
        "lastCalculated": F.col("s_lastCalculated"),
        "ingestionSource": F.lit(source),
        "awaiting_enrichment": F.lit(None).cast("boolean"),
        "discovery_summary": F.col("s_summary"),
        "raw": F.when(F.size(extra) > 0, F.to_json(extra)),
        "cycle_ts": F.col("cycle_ts"),
    })
    out = j.select(*[v.alias(k) for k, v in cols.items()])
    return conform(out, stored.schema, keep=["cycle_ts"])


def conform(df: DataFrame, schema: StructType, keep=()) -> DataFrame:
    """Columns of ``schema`` in order and type (missing ones NULL), plus ``keep`` columns."""
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def upsert_replace(current: DataFrame, updates: DataFrame, key: str = "code") -> DataFrame:
    """Next table: current rows whose key has no update, plus every update row.

    ``updates`` must hold one row per key (choose the last update before calling).
    Applying the same updates twice gives the same table.
    """
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def creator_candidates(accepted: DataFrame) -> DataFrame:
    """One owner per account seen in accepted payloads; the last name seen wins, even NULL."""
    owner = blank_to_null(F.col("accountId"))
    return (
        accepted.where(owner.isNotNull())
        .groupBy(owner.alias("creator_id"))
        .agg(F.max_by("creatorName", F.struct("seq", "item_ord")).alias("creator_name"))
    )


def new_creators_from_maps(candidates: DataFrame, creators: DataFrame, as_of: Column) -> DataFrame:
    """Named placeholders for owners of refreshed maps who are not stored creators."""
    return (
        candidates.join(creators.select(F.col("id").alias("creator_id")), "creator_id", "left_anti")
        .select(F.col("creator_id").alias("id"), F.col("creator_id").alias("account_id"),
                F.col("creator_name").alias("display_name"), as_of.alias("first_indexed"),
                F.lit("map_ingestion_auto_discover").alias("ingestion_source"))
    )


def map_api_view(maps: DataFrame) -> DataFrame:
    """Nested serving view: normalized fields with ``creator``, ``stats`` and ``discovery`` objects."""
    j = normalize_map_fields(maps, carry=[
        "currentCCU", "peakCCU24h", "avgCCU24h", "avgCCU7d", "avgCCU30d",
        "inDiscovery", "discoveryAppearances7d", "bestDiscoveryPosition", "discoveryFirstSeen", "discoveryLastSeen",
        "discovery_summary", "firstIndexed", "lastUpdated", "lastCalculated", "ingestionSource",
    ])
    return j.select(
        F.col("map_id").alias("code"), "title", F.col("introduction").alias("description"), "tagline",
        F.col("imageUrl").alias("image"), "genreLabels", "categoryLabels", "mode", "minPlayers", "maxPlayers",
        F.col("esrbRating").alias("contentRating"), "supportCode", "active", "version", "published",
        F.struct(F.col("creatorAccountId").alias("accountId"), F.col("creatorName").alias("name")).alias("creator"),
        F.struct(
            F.coalesce("currentCCU", F.lit(0)).cast("bigint").alias("currentCCU"),
            F.coalesce("peakCCU24h", F.lit(0)).cast("bigint").alias("peakCCU24h"),
            F.coalesce("avgCCU24h", F.lit(0.0)).alias("avgCCU24h"),
            F.coalesce("avgCCU7d", F.lit(0.0)).alias("avgCCU7d"),
            F.coalesce("avgCCU30d", F.lit(0.0)).alias("avgCCU30d"),
            F.col("lastCalculated").alias("lastCalculated"),
        ).alias("stats"),
        F.struct(
            F.coalesce("inDiscovery", F.lit(False)).alias("inDiscovery"),
            F.coalesce("discoveryAppearances7d", F.lit(0)).cast("bigint").alias("appearances7d"),
            F.col("bestDiscoveryPosition").alias("bestPosition"),
            F.col("discoveryFirstSeen").alias("firstSeen"), F.col("discoveryLastSeen").alias("lastSeen"),
            F.col("discovery_summary.is_featured").alias("isFeatured"),
            F.col("discovery_summary.surface_count").alias("surfaceCount"),
        ).alias("discovery"),
        "firstIndexed", "lastUpdated", "ingestionSource",
    )


def map_shape(maps: DataFrame) -> Column:
    """Which of the four stored shapes a map document has.

    ``catalog_placeholder`` (awaiting enrichment), ``enriched`` (nested metadata),
    ``legacy`` (flat fields, no metadata) or ``discovery_placeholder`` (code only).
    """
    awaiting = _get(maps, "awaiting_enrichment", "boolean")
    flat = F.coalesce(_get(maps, "mnemonic", "string").isNotNull(), F.lit(False)) | F.coalesce(
        _get(maps, "title", "string").isNotNull(), F.lit(False))
    return (F.when(F.coalesce(awaiting, F.lit(False)), F.lit("catalog_placeholder"))
            .when(F.col("metadata").isNotNull(), F.lit("enriched"))
            .when(flat, F.lit("legacy"))
            .otherwise(F.lit("discovery_placeholder")))


def map_lifecycle(maps: DataFrame, deduped: DataFrame, placements: DataFrame) -> DataFrame:
    """Per stored map: document shape, reading span and peak, featured now, and whether a refresh is due.

    Readings are reduced to one row per map before the join.  A placeholder is due
    for a refresh once it has readings or is featured, which is when the refresh
    worklist picks it up.
    """
    reads = deduped.groupBy("map_id").agg(
        F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.count(F.lit(1)).alias("slots_read"), F.max("ccu").alias("peak_ccu"))
    featured = placements.select("map_id").distinct().select("map_id", F.lit(True).alias("featured"))
    j = (maps.select(F.col("code").alias("map_id"), map_shape(maps).alias("shape"))
         .join(reads, "map_id", "left").join(featured, "map_id", "left"))
    featured_now = F.coalesce(F.col("featured"), F.lit(False))
    placeholder = F.col("shape").isin("catalog_placeholder", "discovery_placeholder")
    return j.select(
        F.col("map_id").alias("code"), "shape", "first_reading", "last_reading",
        F.coalesce(F.col("slots_read"), F.lit(0)).alias("slots_read"), "peak_ccu", featured_now.alias("featured_now"),
        (placeholder & (F.col("slots_read").isNotNull() | featured_now)).alias("refresh_due"))
