"""Parsing of landed JSON response bodies.

Bodies are parsed once with ``try_parse_json`` into a VARIANT and then cast to a
typed struct with ``try_variant_get``.  Both run inside the JVM, keep text
exactly, and return NULL instead of failing on truncated or malformed input, so
a job can tell "did not parse" apart from "parsed but empty".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Typed shapes of the upstream payloads.  Unknown fields are ignored by the
# casts; jobs that keep them read the VARIANT directly.
PROFILE_TYPE = (
    "struct<displayName:string,bio:string,followerCount:bigint,"
    "images:struct<avatar:string,banner:string>,"
    "social:struct<youtube:string,twitter:string,twitch:string,instagram:string,tiktok:string>,"
    "isFollowed:boolean,isSubscribed:boolean>"
)
SOCIAL_TYPE = "struct<youtube:string,twitter:string,twitch:string,instagram:string,tiktok:string>"
CREATOR_PAGE_TYPE = (
    "struct<creatorId:string,hasMore:boolean,"
    "links:array<struct<linkCode:string,mnemonic:string,globalCCU:bigint,lastActivatedDate:string>>>"
)
PANEL_LIST_TYPE = (
    "struct<testVariantName:string,"
    "panels:array<struct<panelName:string,panelDisplayName:string,panelType:string,panelSubtitle:string>>>"
)
PANEL_PAGE_TYPE = "struct<hasMore:boolean,results:array<struct<linkCode:string,mnemonic:string>>>"
MAP_METADATA_TYPE = (
    "struct<title:string,tagline:string,introduction:string,image_url:string,"
    "genre_labels:array<string>,category_labels:array<string>,supportCode:string,mode:string,"
    "matchmakingV2:struct<minPlayers:int,maxPlayers:int>,"
    "ratings:struct<boards:struct<ESRB:struct<rating:string>>>>"
)
MAP_PAYLOAD_TYPE = (
    "struct<mnemonic:string,accountId:string,creatorName:string,active:boolean,version:bigint,"
    "published:string,moderationStatus:string,discoveryIntent:string,linkState:string,"
    f"metadata:{MAP_METADATA_TYPE}>"
)
# Fields that older map payloads carry at top level instead of in ``metadata``.
FLAT_MAP_TYPE = (
    "struct<title:string,description:string,tagline:string,image:string,creatorAccountId:string,"
    "genreLabels:array<string>,categoryLabels:array<string>,contentRating:string,supportCode:string,"
    "mode:string,minPlayers:int,maxPlayers:int>"
)
FLAT_MAP_FIELDS = [
    "title", "description", "tagline", "image", "creatorAccountId", "genreLabels", "categoryLabels",
    "contentRating", "supportCode", "mode", "minPlayers", "maxPlayers",
]
LINK_LOOKUP_TYPE = (
    "struct<mnemonic:string,linkType:string,version:bigint,accountId:string,"
    "errorCode:string,errorMessage:string>"
)
# Top-level fields of a map payload that the typed shape covers; the rest of a
# payload is kept as JSON text in ``raw``.
MAP_PAYLOAD_FIELDS = [
    "mnemonic", "accountId", "creatorName", "active", "version", "published",
    "moderationStatus", "discoveryIntent", "linkState", "metadata", "error",
]

END_OF_BODY = "end of body"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(body) -> Column:
    """VARIANT of a JSON text, NULL when the text is NULL, empty or malformed.

    The parser alone ignores whatever follows the first value.  So the text is parsed as
    the first element of an array with a second one after it: only a text that is one
    whole value leaves that mark in its place.
    """
    marked = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{END_OF_BODY}"]')))
    return F.when(F.try_variant_get(marked, "$[1]", "string") == END_OF_BODY, F.try_variant_get(marked, "$[0]", "variant"))


def variant_as(v, type_ddl: str, path: str = "$") -> Column:
    """Typed value at ``path`` of a VARIANT; NULL when absent or of another shape."""
    return F.try_variant_get(_col(v), path, type_ddl)


def json_object(body, type_ddl: str) -> Column:
    """Typed struct of a body that parses as a JSON object, else NULL."""
    return variant_as(parse_json(body), type_ddl)


def json_array(body) -> Column:
    """ARRAY<VARIANT> of a body that parses as a JSON array, else NULL."""
    return variant_as(parse_json(body), "array<variant>")


def is_json_object(v) -> Column:
    """True when a VARIANT holds an object (``{}`` included)."""
    return F.coalesce(F.substring(F.schema_of_variant(_col(v)), 1, 6) == F.lit("OBJECT"), F.lit(False))


def is_blank_text(body) -> Column:
    """True for NULL bodies and bodies holding only white space."""
    c = _col(body)
    return c.isNull() | c.rlike(r"\A\s*\z")


def js_truthy(v) -> Column:
    """JavaScript truthiness of a VARIANT value.

    Missing, JSON null, ``false``, ``0`` and ``""`` are falsy; everything else,
    including empty arrays and objects, is truthy.
    """
    v = _col(v)
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    number = F.try_variant_get(v, "$", "double")
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(False))
        .when(kind == F.lit("STRING"), text != F.lit(""))
        .when(kind == F.lit("BOOLEAN"), text == F.lit("true"))
        .when(kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"), number != F.lit(0.0))
        .otherwise(F.lit(True))
    )
