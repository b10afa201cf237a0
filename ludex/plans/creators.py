"""Profile refresh and catalog discovery jobs over landed profiles and creator pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.operators import creators as ops
from ludex.plans.common import DEFAULT_AS_OF, append_log, as_of_column, output_dir, stage, store_placeholders, write_and_read
from ludex.sources import responses as src
from ludex.sources.tables import read_table, scan_creators


def _outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return src.profile_outcomes(read_table(spark, folder, "profile_responses"))


def _paired(spark: SparkSession, folder: str) -> DataFrame:
    creators = read_table(spark, folder, "creators")
    return ops.pair_with_stored(creators, src.latest_ok_profiles(_outcomes(spark, folder)))


def profile_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed profile fetch labelled ok, not_found, empty or error, with parsed fields."""
    return _outcomes(spark, folder)


def creator_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Stored creators as (creator_id, display_name) for the CCU and catalog jobs."""
    return scan_creators(read_table(spark, folder, "creators"))


def merged_profiles(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each stored creator's latest ok profile merged into its document; the table is written back."""
    creators = read_table(spark, folder, "creators")
    merged = ops.merged_fields(_paired(spark, folder))
    table = write_and_read(spark, ops.merge_profiles(creators, merged, as_of_column(as_of)),
                           output_dir(spark, "creators"))
    return table.join(merged.select(F.col("creator_id").alias("id")), "id", "left_semi").select(
        "id", "display_name", "bio", "follower_count", F.col("images.avatar").alias("avatar"),
        F.col("images.banner").alias("banner"), *[F.col(f"social.{p}").alias(p) for p in ops.PLATFORMS],
        "is_followed", "is_subscribed", F.col("metadata.first_indexed").alias("first_indexed"),
        F.col("metadata.last_synced").alias("last_synced"), F.col("metadata.api_version").alias("api_version"))


def creator_changelog(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Name, bio, image and social changes between stored creators and their latest profile.

    They are appended to the log at ``path`` (a new one when not given), which is returned.
    """
    rows = ops.changelog_rows(_paired(spark, folder))
    return append_log(spark, rows, path or output_dir(spark, "creator_changelog")).drop("seq")


def image_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Avatar and banner changes of named creators."""
    return ops.image_changes(_paired(spark, folder))


def social_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per-platform social link changes, removals included."""
    return ops.social_changes(_paired(spark, folder))


def follower_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Follower points where the latest profile reports a different count than stored.

    They are appended to the history at ``path`` (a new one when not given), which is returned.
    """
    return append_log(spark, ops.follower_points(_paired(spark, folder)), path or output_dir(spark, "follower_history"))


def follower_history_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Follower history over every landed fetch in order, against the running state."""
    return ops.follower_replay(read_table(spark, folder, "creators"), _outcomes(spark, folder)).drop("seq")


def deleted_creators(spark: SparkSession, folder: str) -> DataFrame:
    """Creators removed by a 404 fetch; the creators table without them is written."""
    creators = read_table(spark, folder, "creators")
    gone = ops.deletions(creators, _outcomes(spark, folder))
    write_and_read(spark, ops.delete_creators(creators, gone), output_dir(spark, "creators"))
    return gone


def profile_refresh_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                        out: str | None = None) -> DataFrame:
    """Whole profile refresh over every landed fetch in landing order.

    Each ok fetch is merged into the running creator state and compared with it;
    a 404 deletes the creator and ends its fetches.  Writes, under ``out`` (a new
    folder under the shared output folder when not given), the changelog, the
    follower history and the deletions (each partitioned by cycle) and the next
    creators table; returns the changelog read back.
    """
    ts = as_of_column(as_of)
    base = out or output_dir(spark, "profile_refresh")
    creators = read_table(spark, folder, "creators")
    outcomes = stage(spark, _outcomes(spark, folder), base, "outcomes")
    pairs = stage(spark, ops.sequential_pairs(creators, outcomes), base, "pairs")
    log = append_log(spark, ops.changelog_rows(pairs), f"{base}/creator_changelog")
    append_log(spark, ops.follower_replay(creators, outcomes), f"{base}/follower_history")
    gone = append_log(spark, ops.deletions(creators, outcomes), f"{base}/deleted_creators", "deleted_at")
    last = pairs.groupBy("creator_id").agg(F.max("seq").alias("seq"))
    final = ops.merged_fields(pairs.join(last, ["creator_id", "seq"]))
    next_creators = ops.delete_creators(ops.merge_profiles(creators, final, ts), gone)
    write_and_read(spark, next_creators, f"{base}/creators")
    return log.drop("seq")


# ------------------------------------------------------------- catalog pages

def _chains(spark: SparkSession, folder: str) -> DataFrame:
    return src.creator_page_chains(read_table(spark, folder, "creator_page_responses"))


def creator_page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each creator's landed page chain per cycle as one ordered link list."""
    return _chains(spark, folder).select("cycle_ts", "creator_id", "page", "link_ord", "linkCode", "mnemonic",
                                         "globalCCU", "lastActivatedDate")


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "creator_page_responses")
    return ops.maps_per_creator(src.creator_page_chains(rows), src.creator_page_heads(rows))


def maps_per_creator(spark: SparkSession, folder: str) -> DataFrame:
    """Maps created per creator, from its latest landed page chain."""
    return _counts(spark, folder)


def map_placeholders_from_creators(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                                   out: str | None = None) -> DataFrame:
    """Placeholders for codes listed on creator pages but not yet stored as maps; they are inserted into ``maps``.

    The next maps table is written under ``out`` (a new folder when not given).
    """
    maps = read_table(spark, folder, "maps")
    new = ops.new_maps_from_creators(_chains(spark, folder), maps, read_table(spark, folder, "creators"),
                                     as_of_column(as_of))
    return store_placeholders(spark, "maps", maps, new, ops.insert_map_placeholders,
                              out or output_dir(spark, "map_placeholders"))


def creator_count_patch(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored creators with map counts and check times patched in; the table is written back."""
    creators = read_table(spark, folder, "creators")
    patched = ops.patch_creator_counts(creators, _counts(spark, folder), as_of_column(as_of))
    table = write_and_read(spark, patched, output_dir(spark, "creators"))
    return table.select("id", F.col("totals.maps_created").alias("maps_created"),
                        F.col("metadata.last_maps_check").alias("last_maps_check"),
                        F.col("metadata.first_indexed").alias("first_indexed"),
                        F.col("metadata.ingestion_source").alias("ingestion_source"))


def catalog_discovery_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Whole catalog discovery: map placeholders for unseen codes and a map count per creator.

    Writes the placeholders, the maps table with placeholders inserted, the counts
    and the creators table with counts patched in (counted creators that are not
    stored are not inserted).  Returns one row per counted creator: ``maps_created``,
    the cycle it was counted from and the number of placeholders credited to it.
    """
    ts = as_of_column(as_of)
    base = out or output_dir(spark, "catalog_discovery")
    rows = read_table(spark, folder, "creator_page_responses")
    maps = read_table(spark, folder, "maps")
    creators = read_table(spark, folder, "creators")
    chains = stage(spark, src.creator_page_chains(rows), base, "page_links")
    placeholders = write_and_read(spark, ops.new_maps_from_creators(chains, maps, creators, ts),
                                  f"{base}/map_placeholders")
    write_and_read(spark, ops.insert_map_placeholders(maps, placeholders), f"{base}/maps")
    counts = write_and_read(spark, ops.maps_per_creator(chains, src.creator_page_heads(rows)), f"{base}/counts")
    write_and_read(spark, ops.patch_creator_counts(creators, counts, ts), f"{base}/creators")
    return ops.catalog_outcomes(counts, placeholders)


# Reference SQL (DuckDB) for the roster scan.
CREATOR_ROSTER_SQL = """
SELECT coalesce(nullif(account_id, ''), id) AS creator_id,
       coalesce(nullif(display_name, ''), nullif(account_id, ''), id) AS display_name
FROM creators
"""

# Reference SQL (DuckDB) for profile parsing and the single-profile jobs.
PROFILE_OUTCOMES_SQL = """
WITH r AS (
  SELECT *, status = 200 AND coalesce(json_type(body) = 'OBJECT', false) AS ok FROM (
    SELECT seq, cycle_ts, creator_id, status, CASE WHEN json_valid(body) THEN body END AS body, body AS raw_body
    FROM profile_responses))
SELECT seq, cycle_ts, creator_id,
  CASE WHEN status = 404 THEN 'not_found'
       WHEN status = 200 AND (raw_body IS NULL OR regexp_full_match(raw_body, '\\s*')) THEN 'empty'
       WHEN ok THEN 'ok' ELSE 'error' END AS outcome,
  CASE WHEN ok THEN body ->> '$.displayName' END AS display_name,
  CASE WHEN ok THEN body ->> '$.bio' END AS bio,
  CASE WHEN ok THEN TRY_CAST(body ->> '$.followerCount' AS BIGINT) END AS follower_count,
  CASE WHEN ok THEN body ->> '$.images.avatar' END AS avatar,
  CASE WHEN ok THEN body ->> '$.images.banner' END AS banner,
  CASE WHEN ok THEN coalesce(json_type(body -> '$.social') = 'OBJECT', false) END AS social_present,
  CASE WHEN ok AND json_type(body -> '$.social') = 'OBJECT' THEN struct_pack(
    youtube := body ->> '$.social.youtube', twitter := body ->> '$.social.twitter',
    twitch := body ->> '$.social.twitch', instagram := body ->> '$.social.instagram',
    tiktok := body ->> '$.social.tiktok') END AS social,
  CASE WHEN ok THEN TRY_CAST(body ->> '$.isFollowed' AS BOOLEAN) END AS is_followed,
  CASE WHEN ok THEN TRY_CAST(body ->> '$.isSubscribed' AS BOOLEAN) END AS is_subscribed
FROM r
"""

_LATEST_PROFILE_CTE = "WITH o AS (" + PROFILE_OUTCOMES_SQL + """),
p AS (SELECT * FROM o WHERE outcome = 'ok' QUALIFY row_number() OVER (PARTITION BY creator_id ORDER BY seq DESC) = 1)
"""

FOLLOWER_HISTORY_SQL = _LATEST_PROFILE_CTE + """
SELECT c.id AS creator_id, p.follower_count, p.cycle_ts AS "timestamp"
FROM creators c JOIN p ON p.creator_id = c.id
WHERE p.follower_count IS NOT NULL AND p.follower_count IS DISTINCT FROM c.follower_count
"""

DELETED_CREATORS_SQL = """
SELECT creator_id, arg_min(cycle_ts, seq) AS deleted_at FROM profile_responses
WHERE status = 404 AND creator_id IN (SELECT id FROM creators) GROUP BY creator_id
"""

SOCIAL_CHANGES_SQL = _LATEST_PROFILE_CTE + """
, s AS (
  SELECT c.id AS creator_id, plat.platform,
    nullif(CASE plat.platform WHEN 'youtube' THEN c.social.youtube WHEN 'twitter' THEN c.social.twitter
      WHEN 'twitch' THEN c.social.twitch WHEN 'instagram' THEN c.social.instagram ELSE c.social.tiktok END, '') AS old_value,
    nullif(CASE plat.platform WHEN 'youtube' THEN p.social.youtube WHEN 'twitter' THEN p.social.twitter
      WHEN 'twitch' THEN p.social.twitch WHEN 'instagram' THEN p.social.instagram ELSE p.social.tiktok END, '') AS new_value
  FROM creators c JOIN p ON p.creator_id = c.id
  CROSS JOIN (VALUES ('youtube'), ('twitter'), ('twitch'), ('instagram'), ('tiktok')) plat(platform)
  WHERE nullif(c.display_name, '') IS NOT NULL AND p.social_present)
SELECT * FROM s WHERE old_value IS DISTINCT FROM new_value
"""

IMAGE_CHANGES_SQL = _LATEST_PROFILE_CTE + """
, i AS (
  SELECT c.id AS creator_id, 'avatar' AS image, c.images.avatar AS old_url, p.avatar AS new_url,
         'https://img.example.net/profile/default-avatar-256.png' AS dflt
  FROM creators c JOIN p ON p.creator_id = c.id WHERE nullif(c.display_name, '') IS NOT NULL
  UNION ALL
  SELECT c.id, 'banner', c.images.banner, p.banner, 'https://img.example.net/profile/default-banner-1920.png'
  FROM creators c JOIN p ON p.creator_id = c.id WHERE nullif(c.display_name, '') IS NOT NULL)
SELECT creator_id, image, old_url, new_url FROM i
WHERE new_url IS NOT NULL AND new_url IS DISTINCT FROM old_url
  AND NOT ((old_url IS NULL OR old_url = dflt) AND new_url = dflt)
"""

CREATOR_PAGE_LINKS_SQL = """
WITH pg AS (
  SELECT cycle_ts, creator_id, page, status, CASE WHEN json_valid(body) THEN body END AS body FROM (
    SELECT cycle_ts, creator_id, page, arg_min(status, seq) AS status, arg_min(body, seq) AS body
    FROM creator_page_responses WHERE page >= 0 GROUP BY ALL)),
f AS (
  SELECT *, status = 200 AND coalesce(json_type(body) = 'OBJECT', false)
            AND coalesce(json_array_length(body -> '$.links'), 0) > 0 AS ok,
         coalesce(json_array_length(body -> '$.links'), 0) AS n,
         row_number() OVER (PARTITION BY cycle_ts, creator_id ORDER BY page) - 1 AS rk
  FROM pg),
g AS (
  SELECT *, ok AND coalesce(TRY_CAST(body ->> '$.hasMore' AS BOOLEAN), false) AS more FROM f),
h AS (
  SELECT *, min(CASE WHEN more THEN 1 ELSE 0 END) OVER w AS prev_more,
         coalesce(sum(n) OVER w, 0) AS before
  FROM g WINDOW w AS (PARTITION BY cycle_ts, creator_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT * FROM h WHERE ok AND page = rk AND coalesce(prev_more = 1, true)),
l AS (SELECT cycle_ts, creator_id, page, before, unnest(range(CAST(n AS BIGINT))) AS i, body FROM c)
SELECT cycle_ts, creator_id, page, CAST(before + i AS INTEGER) AS link_ord,
  body ->> ('$.links[' || i || '].linkCode') AS linkCode,
  body ->> ('$.links[' || i || '].mnemonic') AS mnemonic,
  TRY_CAST(body ->> ('$.links[' || i || '].globalCCU') AS BIGINT) AS globalCCU,
  body ->> ('$.links[' || i || '].lastActivatedDate') AS lastActivatedDate
FROM l
"""

MAPS_PER_CREATOR_SQL = "WITH links AS (" + CREATOR_PAGE_LINKS_SQL + """),
heads AS (
  SELECT cycle_ts, creator_id, status, CASE WHEN json_valid(body) THEN body END AS body FROM (
    SELECT cycle_ts, creator_id, arg_min(status, seq) AS status, arg_min(body, seq) AS body
    FROM creator_page_responses WHERE page = 0 GROUP BY ALL)),
latest AS (
  SELECT creator_id, max(cycle_ts) AS as_of_cycle FROM heads
  WHERE status = 200 AND json_type(body) = 'OBJECT' GROUP BY creator_id),
cnt AS (SELECT cycle_ts, creator_id, count(*) AS n, bool_or(nullif(linkCode, '') IS NOT NULL) AS coded
        FROM links GROUP BY ALL)
SELECT l.creator_id, CAST(CASE WHEN coalesce(c.coded, false) THEN c.n ELSE 0 END AS BIGINT) AS maps_created, l.as_of_cycle
FROM latest l LEFT JOIN cnt c ON c.creator_id = l.creator_id AND c.cycle_ts = l.as_of_cycle
"""

MERGED_PROFILES_SQL = _LATEST_PROFILE_CTE + """
SELECT c.id,
  coalesce(nullif(p.display_name, ''), nullif(c.display_name, '')) AS display_name,
  coalesce(nullif(p.bio, ''), nullif(c.bio, '')) AS bio,
  coalesce(nullif(p.follower_count, 0), nullif(c.follower_count, 0), 0) AS follower_count,
  coalesce(nullif(p.avatar, ''), nullif(c.images.avatar, '')) AS avatar,
  coalesce(nullif(p.banner, ''), nullif(c.images.banner, '')) AS banner,
  coalesce(nullif(p.social.youtube, ''), nullif(c.social.youtube, '')) AS youtube,
  coalesce(nullif(p.social.twitter, ''), nullif(c.social.twitter, '')) AS twitter,
  coalesce(nullif(p.social.twitch, ''), nullif(c.social.twitch, '')) AS twitch,
  coalesce(nullif(p.social.instagram, ''), nullif(c.social.instagram, '')) AS instagram,
  coalesce(nullif(p.social.tiktok, ''), nullif(c.social.tiktok, '')) AS tiktok,
  coalesce(p.is_followed, false) AS is_followed, coalesce(p.is_subscribed, false) AS is_subscribed,
  c.metadata.first_indexed AS first_indexed, TIMESTAMPTZ '2026-01-04 00:00:00+00' AS last_synced,
  CAST(1 AS INTEGER) AS api_version
FROM creators c JOIN p ON p.creator_id = c.id
"""

# State is the last non-zero count supplied before the row, else the stored count; a 404 ends the creator.
FOLLOWER_HISTORY_REPLAY_SQL = "WITH o AS (" + PROFILE_OUTCOMES_SQL + """),
r AS (SELECT o.*, c.follower_count AS stored FROM o JOIN creators c ON c.id = o.creator_id),
s AS (
  SELECT *,
    coalesce(sum(CASE WHEN outcome = 'not_found' THEN 1 ELSE 0 END) OVER w, 0) AS deletions_before,
    coalesce(last_value(CASE WHEN outcome = 'ok' AND follower_count <> 0 THEN follower_count END IGNORE NULLS) OVER w,
             stored) AS state
  FROM r WINDOW w AS (PARTITION BY creator_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT creator_id, follower_count, cycle_ts AS "timestamp" FROM s
WHERE deletions_before = 0 AND outcome = 'ok' AND follower_count IS NOT NULL AND follower_count IS DISTINCT FROM state
"""

CREATOR_COUNT_PATCH_SQL = "WITH m AS (" + MAPS_PER_CREATOR_SQL + """)
SELECT c.id,
  CASE WHEN m.creator_id IS NOT NULL THEN m.maps_created ELSE c.totals.maps_created END AS maps_created,
  CASE WHEN m.creator_id IS NOT NULL THEN TIMESTAMPTZ '2026-01-04 00:00:00+00' ELSE c.metadata.last_maps_check END
    AS last_maps_check,
  c.metadata.first_indexed AS first_indexed, c.metadata.ingestion_source AS ingestion_source
FROM creators c LEFT JOIN m ON m.creator_id = c.id
"""

MAP_PLACEHOLDERS_FROM_CREATORS_SQL = "WITH l AS (" + CREATOR_PAGE_LINKS_SQL + """),
c AS (
  SELECT linkCode AS code, min(creator_id) AS accountId FROM l
  WHERE nullif(linkCode, '') IS NOT NULL AND linkCode NOT IN (SELECT code FROM maps) GROUP BY linkCode),
m AS (
  SELECT c.code, c.accountId, first(l.mnemonic ORDER BY l.cycle_ts, l.link_ord) AS mnemonic
  FROM c JOIN l ON l.linkCode = c.code AND l.creator_id = c.accountId GROUP BY c.code, c.accountId)
SELECT m.code, m.mnemonic, m.accountId, coalesce(nullif(cr.display_name, ''), 'Unknown') AS creatorName,
       TIMESTAMPTZ '2026-01-04 00:00:00+00' AS first_indexed, 'creator_maps_discovery_worker' AS discovery_source,
       true AS awaiting_enrichment
FROM m LEFT JOIN creators cr ON cr.id = m.accountId
"""

_SOCIAL_CHANGED = {p: f"p.social_present AND nullif(c.social.{p}, '') IS DISTINCT FROM nullif(p.social.{p}, '')"
                   for p in ops.PLATFORMS}

# Reference SQL (DuckDB) for the changelog of named creators against their latest profile.
CREATOR_CHANGELOG_SQL = _LATEST_PROFILE_CTE + f"""
, k AS (
  SELECT c.id AS creator_id, p.cycle_ts,
    CASE WHEN p.display_name IS NOT NULL AND p.display_name IS DISTINCT FROM c.display_name
         THEN struct_pack("Old" := c.display_name, "New" := p.display_name) END AS "displayName",
    CASE WHEN p.bio IS NOT NULL AND p.bio IS DISTINCT FROM c.bio
         THEN struct_pack("Old" := c.bio, "New" := p.bio) END AS bio,
    CASE WHEN p.avatar IS NOT NULL AND p.avatar IS DISTINCT FROM c.images.avatar
              AND NOT ((c.images.avatar IS NULL OR c.images.avatar = '{ops.DEFAULT_AVATAR}') AND p.avatar = '{ops.DEFAULT_AVATAR}')
         THEN struct_pack("Old" := c.images.avatar, "New" := p.avatar) END AS avatar,
    CASE WHEN p.banner IS NOT NULL AND p.banner IS DISTINCT FROM c.images.banner
              AND NOT ((c.images.banner IS NULL OR c.images.banner = '{ops.DEFAULT_BANNER}') AND p.banner = '{ops.DEFAULT_BANNER}')
         THEN struct_pack("Old" := c.images.banner, "New" := p.banner) END AS banner,
    CASE WHEN {" OR ".join(f"({v})" for v in _SOCIAL_CHANGED.values())} THEN struct_pack(
      {", ".join(f'{p} := CASE WHEN {v} THEN struct_pack("Old" := nullif(c.social.{p}, ' + "''), " +
                 f'"New" := nullif(p.social.{p}, ' + "'')) END" for p, v in _SOCIAL_CHANGED.items())}) END AS social
  FROM creators c JOIN p ON p.creator_id = c.id WHERE nullif(c.display_name, '') IS NOT NULL)
SELECT creator_id, cycle_ts AS "timestamp", 'creator_ingestion_worker' AS source, "displayName", bio, avatar, banner, social
FROM k WHERE "displayName" IS NOT NULL OR bio IS NOT NULL OR avatar IS NOT NULL OR banner IS NOT NULL OR social IS NOT NULL
"""

CATALOG_DISCOVERY_SQL = "WITH m AS (" + MAPS_PER_CREATOR_SQL + "), p AS (" + MAP_PLACEHOLDERS_FROM_CREATORS_SQL + """),
n AS (SELECT accountId, count(*) AS new_maps FROM p GROUP BY accountId)
SELECT m.creator_id, m.maps_created, m.as_of_cycle, coalesce(n.new_maps, 0) AS new_maps
FROM m LEFT JOIN n ON n.accountId = m.creator_id
"""

_STATE_FIELDS = {"display_name": "display_name", "bio": "bio", "avatar": "images.avatar", "banner": "images.banner",
                 **{p: f"social.{p}" for p in ops.PLATFORMS}}
_NEW_FIELDS = {"display_name": "display_name", "bio": "bio", "avatar": "avatar", "banner": "banner",
               **{p: f"social.{p}" for p in ops.PLATFORMS}}


def _pair(cond: str, old: str, new: str) -> str:
    return f'CASE WHEN {cond} THEN struct_pack("Old" := {old}, "New" := {new}) END'


def _image_cond(f: str, default: str) -> str:
    return (f"n_{f} IS NOT NULL AND n_{f} IS DISTINCT FROM o_{f} "
            f"AND NOT ((o_{f} IS NULL OR o_{f} = '{default}') AND n_{f} = '{default}')")


_SOCIAL_SEQ = {p: f"social_present AND nullif(o_{p}, '') IS DISTINCT FROM nullif(n_{p}, '')" for p in ops.PLATFORMS}

# Reference SQL (DuckDB) for the whole profile refresh: every ok fetch of a live stored creator
# against the merged state just before it (the stored row before the first fetch).
PROFILE_REFRESH_RUN_SQL = "WITH o AS (" + PROFILE_OUTCOMES_SQL + """),
live AS (
  SELECT o.* FROM o JOIN creators c ON c.id = o.creator_id
  QUALIFY sum(CASE WHEN outcome = 'not_found' THEN 1 ELSE 0 END)
          OVER (PARTITION BY o.creator_id ORDER BY seq ROWS UNBOUNDED PRECEDING) = 0),
j AS (
  SELECT l.seq, l.creator_id, l.cycle_ts, coalesce(l.social_present, false) AS social_present, """ + \
    ", ".join(f"l.{v} AS n_{k}, c.{_STATE_FIELDS[k]} AS s_{k}" for k, v in _NEW_FIELDS.items()) + """
  FROM live l JOIN creators c ON c.id = l.creator_id WHERE l.outcome = 'ok'),
st AS (
  SELECT *, count(*) OVER w AS n_before, """ + \
    ", ".join(f"last_value(nullif(n_{k}, '') IGNORE NULLS) OVER w AS r_{k}" for k in _NEW_FIELDS) + """
  FROM j WINDOW w AS (PARTITION BY creator_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
pr AS (
  SELECT creator_id, cycle_ts, social_present, """ + \
    ", ".join(f"n_{k}, CASE WHEN n_before = 0 THEN s_{k} ELSE coalesce(r_{k}, nullif(s_{k}, '')) END AS o_{k}"
              for k in _NEW_FIELDS) + """
  FROM st),
k AS (
  SELECT creator_id, cycle_ts, """ + ", ".join([
        _pair("n_display_name IS NOT NULL AND n_display_name IS DISTINCT FROM o_display_name", "o_display_name",
              "n_display_name") + ' AS "displayName"',
        _pair("n_bio IS NOT NULL AND n_bio IS DISTINCT FROM o_bio", "o_bio", "n_bio") + " AS bio",
        _pair(_image_cond("avatar", ops.DEFAULT_AVATAR), "o_avatar", "n_avatar") + " AS avatar",
        _pair(_image_cond("banner", ops.DEFAULT_BANNER), "o_banner", "n_banner") + " AS banner",
        "CASE WHEN " + " OR ".join(f"({c})" for c in _SOCIAL_SEQ.values()) + " THEN struct_pack(" + ", ".join(
            f"{p} := " + _pair(c, f"nullif(o_{p}, '')", f"nullif(n_{p}, '')") for p, c in _SOCIAL_SEQ.items())
        + ") END AS social"]) + """
  FROM pr WHERE nullif(o_display_name, '') IS NOT NULL)
SELECT creator_id, cycle_ts AS "timestamp", 'creator_ingestion_worker' AS source, "displayName", bio, avatar, banner,
       social
FROM k WHERE "displayName" IS NOT NULL OR bio IS NOT NULL OR avatar IS NOT NULL OR banner IS NOT NULL
             OR social IS NOT NULL
"""
