"""CCU series jobs over landed creator pages and the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.functions.timegrid import months_between_texts, within_trailing
from ludex.operators import timeseries as ops
from ludex.operators.maps import normalize_map_fields
from ludex.plans.creators import CREATOR_PAGE_LINKS_SQL
from ludex.plans.common import DEFAULT_METRICS_AS_OF, as_of_column, open_partitions, output_dir, path_exists, stage, write_and_read
from ludex.plans.discovery import MAP_ENTRIES_SQL, map_entries
from ludex.plans.maps import NORMALIZED_MAP_FIELDS_SQL
from ludex.sources import responses as src
from ludex.sources.tables import read_table, scan_monthly_readings, table_path

TOP_K = 50000


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ccu_readings")


def _deduped(spark: SparkSession, folder: str, together: str = "map_id") -> DataFrame:
    readings = _readings(spark, folder)
    return ops.dedup_readings(readings.select("map_id", "timestamp", "ccu", "creator_id"), together, ops.tasks_for(readings))


def snapshot_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Slot, next slot and month of every distinct CCU cycle start."""
    return ops.align_snapshot_slots(read_table(spark, folder, "creator_page_responses"))


def snapshot_readings_of(spark: SparkSession, folder: str) -> DataFrame:
    rows = read_table(spark, folder, "creator_page_responses")
    return ops.snapshot_readings(src.creator_page_chains(rows))


def write_monthly_readings(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Add readings to a month-partitioned table, skipping those already stored.

    Readings are keyed by (creator_id, map_id, timestamp), so a rerun adds nothing.
    Only stored rows of the batch's months and time range are read for the check:
    the month filter prunes partitions and the time bounds are pushed to the
    reader.  ``readings`` should be cheap to scan twice (staged or small), since its
    time range is computed first.  Returns the table read back.
    """
    batch = readings.select(*ops.READING_COLUMNS)
    schema = batch.schema  # known, so that a table without any reading yet can be read too
    if path_exists(spark, path):
        first, last, first_month, last_month = batch.agg(
            F.min("timestamp"), F.max("timestamp"), F.min("month"), F.max("month")).first()
        if first is not None:
            months = months_between_texts(first_month, last_month, pad=0)
            stored = (spark.read.schema(schema).parquet(path).where(F.col("month").isin(months))
                      .where(F.col("timestamp").between(F.lit(first), F.lit(last)))
                      .select("month", "creator_id", "map_id", "timestamp"))
            batch = batch.join(stored, ["month", "creator_id", "map_id", "timestamp"], "left_anti")
    with open_partitions(batch):
        batch.write.mode("append").partitionBy("month").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*ops.READING_COLUMNS)


def ccu_snapshot_run(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Whole CCU snapshot job: landed creator pages to the 10-minute series, written by month.

    ``path`` is the month-partitioned readings table to add to (a new one under the
    shared output folder when not given).
    """
    base = output_dir(spark, "ccu_snapshot")
    readings = stage(spark, snapshot_readings_of(spark, folder), base, "readings")
    return write_monthly_readings(spark, readings, path or f"{base}/ccu_readings")


def ccu_cycle_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per CCU slot: creators processed, links seen, readings kept and page errors."""
    rows = read_table(spark, folder, "creator_page_responses")
    links = src.creator_page_chains(rows)
    return ops.ccu_cycle_totals(rows, links, ops.snapshot_readings(links))


def readings_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One stored reading per map and slot: largest ccu, smallest creator with it, row count."""
    return _deduped(spark, folder)


def creator_slot_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total CCU per creator and slot across the creator's maps, with the top map."""
    return ops.creator_slot_totals(_deduped(spark, folder, together="timestamp"))


def creator_daily_ccu(spark: SparkSession, folder: str) -> DataFrame:
    """Per creator and UTC day: peak and mean total CCU across the creator's maps, slots and maps seen."""
    return ops.creator_daily_ccu(_deduped(spark, folder))


def map_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored map: shape, first and last reading, slots read, peak CCU, featured now, refresh due."""
    from ludex.operators.maps import map_lifecycle as lifecycle

    return lifecycle(read_table(spark, folder, "maps"), _deduped(spark, folder),
                     read_table(spark, folder, "discovery_current"))


def hourly_ccu_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly peak, mean and reading count per map from the deduplicated series."""
    return ops.hourly_series(_deduped(spark, folder))


def trailing_ccu_series(spark: SparkSession, folder: str) -> DataFrame:
    """For every reading, its map's trailing 24-hour mean, peak and count."""
    return ops.trailing_series(_deduped(spark, folder))


def rolling_ccu_metrics(spark: SparkSession, folder: str, as_of: str = DEFAULT_METRICS_AS_OF) -> DataFrame:
    """Current, 24-hour peak and 24-hour, 7-day and 30-day mean CCU per stored map.

    The window's bounds reach the Parquet reader as pushed filters.  Stored month labels
    are not relied on, since some disagree with their readings' times.
    """
    ts = as_of_column(as_of)
    window = (
        _readings(spark, folder).where(within_trailing("timestamp", ts, 30 * ops.DAY))
        .select("map_id", "timestamp", "ccu", "creator_id")
    )
    return ops.rolling_metrics(read_table(spark, folder, "maps"), ops.dedup_readings(window, tasks=ops.tasks_for(_readings(spark, folder))), ts)


def featuring_ccu_lift(spark: SparkSession, folder: str) -> DataFrame:
    """What being featured does to a map: its players in the day before and after each entry into discovery.

    The readings are cut to the days around the entries, and to maps that entered, before they are deduplicated.
    """
    entries = map_entries(spark, folder)
    first, last = entries.agg(F.unix_micros(F.min("entered_at")), F.unix_micros(F.max("entered_at"))).first()
    begin, end = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first and first - ops.DAY, last and last + ops.DAY))
    near = (_readings(spark, folder).where((F.col("timestamp") >= begin) & (F.col("timestamp") < end))
            .select("map_id", "timestamp", "ccu", "creator_id").join(entries.select("map_id"), "map_id", "left_semi"))
    return ops.ccu_around(entries, ops.dedup_readings(near, tasks=ops.tasks_for(_readings(spark, folder))))


def ccu_surges(spark: SparkSession, folder: str) -> DataFrame:
    """When a map suddenly draws far more players than usual: each surge with its length and peak."""
    return ops.ccu_surges(_deduped(spark, folder))


def ccu_forecast(spark: SparkSession, folder: str, as_of: str = "2026-01-03T00:00:00Z") -> DataFrame:
    """Expected players of every active map for each hour of the day from ``as_of``, learned from the series before it."""
    return ops.hourly_forecast(_deduped(spark, folder), as_of_column(as_of))


def ccu_backfill_run(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fill gaps in the stored series from archived creator pages, leaving every stored reading as it is.

    The added readings are written by month to the part of the series at ``path`` (a new one when not
    given) and returned.  What is at ``path`` already counts as stored, so a second run adds nothing.  Only
    the archived time range of the stored series is read.
    """
    base = output_dir(spark, "ccu_backfill")
    archived = src.creator_page_chains(read_table(spark, folder, "archived_creator_pages"))
    found = stage(spark, ops.snapshot_readings(archived), base, "readings")
    first, last = found.agg(F.unix_micros(F.min("timestamp")), F.unix_micros(F.max("timestamp"))).first()
    begin, end = (F.timestamp_micros(F.lit(t).cast("bigint")) for t in (first, last))
    stored = _readings(spark, folder).select("map_id", "timestamp")
    if path and path_exists(spark, path):
        stored = stored.unionByName(spark.read.schema(found.schema).parquet(path).select("map_id", "timestamp"))
    added = ops.backfilled_readings(found, stored.where(F.col("timestamp").between(begin, end)), ops.tasks_for(found))
    rows = ops.route_to_months(added.withColumn("source", F.lit("creator_page_api_backfill")))
    new = stage(spark, rows, base, "added")
    write_monthly_readings(spark, new, path or f"{base}/ccu_readings")
    return new.select(*ops.READING_COLUMNS)


def zero_aware_ccu_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean CCU per map with empty slots counted as zero; the stored series drops them and so overstates."""
    return ops.zero_aware_averages(src.creator_page_chains(read_table(spark, folder, "creator_page_responses")))


def genre_player_hours(spark: SparkSession, folder: str) -> DataFrame:
    """What people play: player-hours, share and leading map of every genre per day."""
    genres = normalize_map_fields(read_table(spark, folder, "maps")).select("map_id", "genreLabels")
    return ops.genre_player_hours(_deduped(spark, folder), genres)


def monthly_readings(spark: SparkSession, folder: str, months=("2026-01",)) -> DataFrame:
    """Stored readings of the chosen months only (all months when ``months`` is None)."""
    return scan_monthly_readings(spark, table_path(folder, "ccu_readings"), months).select(*ops.READING_COLUMNS)


def monthly_readings_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write every reading into the month of its own timestamp and read the table back.

    Dynamic partition overwrite replaces only the months being written.
    """
    path = output_dir(spark, "ccu_readings_by_month")
    readings = ops.route_to_months(_readings(spark, folder))
    with open_partitions(readings):
        table = write_and_read(spark, readings, path, partition_by=["month"], written_partitions_only=True)
    return table.select(*ops.READING_COLUMNS)


def readings_month_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored month labels that disagree with the reading's timestamp."""
    return ops.month_label_audit(_readings(spark, folder))


def top_active_maps(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k maps with the most readings over all months, ranked."""
    return ops.top_active_maps(_readings(spark, folder).select("map_id"), k)


def valid_map_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored map ids shaped like a map code."""
    return ops.valid_map_codes(_readings(spark, folder))


def _featured(spark: SparkSession, folder: str) -> DataFrame:
    return ops.featured_ids(read_table(spark, folder, "discovery_current"))


def refresh_worklist(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Maps to refresh next: most active first, then featured-only maps, validated."""
    active = ops.top_active_maps(_readings(spark, folder).select("map_id"), k)
    return ops.refresh_worklist(active, _featured(spark, folder))


def discovery_only_maps(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """Featured maps with no place among the most active maps."""
    active = ops.top_active_maps(_readings(spark, folder).select("map_id"), k)
    return ops.discovery_only_maps(active, _featured(spark, folder))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names, session
# time zone UTC) stating what several of the jobs above return.

READINGS_DEDUP_SQL = """
WITH r AS (SELECT *, max(ccu) OVER (PARTITION BY map_id, "timestamp") AS top FROM ccu_readings)
SELECT map_id, "timestamp", max(ccu) AS ccu, min(CASE WHEN ccu = top THEN creator_id END) AS creator_id,
       count(*) AS n_rows
FROM r GROUP BY map_id, "timestamp"
"""

_DEDUP_CTE = "WITH d AS (" + READINGS_DEDUP_SQL + ")\n"

CREATOR_SLOT_TOTALS_SQL = _DEDUP_CTE + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY creator_id, "timestamp" ORDER BY ccu DESC, map_id) AS rk FROM d)
SELECT creator_id, "timestamp", CAST(sum(ccu) AS BIGINT) AS total_ccu, count(*) AS maps,
       min(CASE WHEN rk = 1 THEN map_id END) AS top_map
FROM ranked GROUP BY creator_id, "timestamp"
"""

HOURLY_CCU_SERIES_SQL = _DEDUP_CTE + """
SELECT map_id, date_trunc('hour', "timestamp") AS hour, max(ccu) AS peak, avg(ccu) AS mean, count(*) AS readings
FROM d GROUP BY ALL
"""

TRAILING_CCU_SERIES_SQL = _DEDUP_CTE + """
SELECT map_id, "timestamp", ccu,
       avg(ccu) OVER w AS avg_24h, max(ccu) OVER w AS peak_24h, count(*) OVER w AS n_24h
FROM d
WINDOW w AS (PARTITION BY map_id ORDER BY epoch_us("timestamp") RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

ROLLING_CCU_METRICS_SQL = _DEDUP_CTE + """
, p AS (
  SELECT map_id,
    max(CASE WHEN "timestamp" = TIMESTAMPTZ '2026-01-03 23:50:00+00' THEN ccu END) AS cur,
    max(CASE WHEN "timestamp" > TIMESTAMPTZ '2026-01-02 23:50:00+00' THEN ccu END) AS peak,
    avg(CASE WHEN "timestamp" > TIMESTAMPTZ '2026-01-02 23:50:00+00' THEN ccu END) AS a1,
    avg(CASE WHEN "timestamp" > TIMESTAMPTZ '2025-12-27 23:50:00+00' THEN ccu END) AS a7,
    avg(ccu) AS a30
  FROM d
  WHERE "timestamp" > TIMESTAMPTZ '2025-12-04 23:50:00+00' AND "timestamp" <= TIMESTAMPTZ '2026-01-03 23:50:00+00'
  GROUP BY map_id)
SELECT m.code, CAST(coalesce(cur, 0) AS BIGINT) AS currentCCU, CAST(coalesce(peak, 0) AS BIGINT) AS peakCCU24h,
       coalesce(a1, 0.0) AS avgCCU24h, coalesce(a7, 0.0) AS avgCCU7d, coalesce(a30, 0.0) AS avgCCU30d
FROM maps m LEFT JOIN p ON p.map_id = m.code
"""

TOP_ACTIVE_MAPS_SQL = """
WITH c AS (SELECT map_id, count(*) AS n FROM ccu_readings GROUP BY map_id ORDER BY n DESC, map_id LIMIT 50000)
SELECT map_id, n, CAST(row_number() OVER (ORDER BY n DESC, map_id) AS INTEGER) AS rank FROM c
"""

VALID_MAP_CODES_SQL = """
SELECT DISTINCT map_id FROM ccu_readings WHERE regexp_full_match(map_id, '[0-9]{4}-[0-9]{4}-[0-9]{4}')
"""

REFRESH_WORKLIST_SQL = "WITH a AS (" + TOP_ACTIVE_MAPS_SQL + """),
f AS (SELECT DISTINCT map_id FROM discovery_current WHERE map_id IS NOT NULL AND map_id <> ''),
u AS (SELECT map_id, 0 AS priority FROM a UNION ALL SELECT map_id, 1 FROM f)
SELECT map_id, CAST(min(priority) AS INTEGER) AS priority FROM u
WHERE regexp_full_match(map_id, '[0-9]{4}-[0-9]{4}-[0-9]{4}') GROUP BY map_id
"""

DISCOVERY_ONLY_MAPS_SQL = "WITH a AS (" + TOP_ACTIVE_MAPS_SQL + """)
SELECT DISTINCT map_id FROM discovery_current WHERE map_id IS NOT NULL AND map_id <> ''
EXCEPT SELECT map_id FROM a
"""

READINGS_MONTH_AUDIT_SQL = """
SELECT month, strftime("timestamp", '%Y-%m') AS expected_month, count(*) AS n,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ccu_readings WHERE month IS DISTINCT FROM strftime("timestamp", '%Y-%m') GROUP BY ALL
"""

MONTHLY_READINGS_SQL = """
SELECT map_id, ccu, creator_id, "timestamp", source, month FROM ccu_readings WHERE month IN ('2026-01')
"""

MONTHLY_READINGS_WRITE_SQL = """
SELECT map_id, ccu, creator_id, "timestamp", source, strftime("timestamp", '%Y-%m') AS month FROM ccu_readings
"""

SNAPSHOT_SLOTS_SQL = """
WITH c AS (SELECT DISTINCT cycle_ts FROM creator_page_responses),
s AS (SELECT cycle_ts, time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot FROM c)
SELECT cycle_ts, slot, slot + INTERVAL 10 MINUTE AS next_slot, strftime(slot, '%Y-%m') AS month FROM s
"""

CCU_SNAPSHOT_SQL = "WITH links AS (" + CREATOR_PAGE_LINKS_SQL + """),
pg AS (SELECT cycle_ts, creator_id, page, min(seq) AS seq FROM creator_page_responses GROUP BY ALL),
r AS (
  SELECT coalesce(nullif(l.linkCode, ''), nullif(l.mnemonic, '')) AS map_id, l.globalCCU AS ccu, l.creator_id,
         time_bucket(INTERVAL 10 MINUTE, l.cycle_ts) AS "timestamp", pg.seq, l.link_ord
  FROM links l JOIN pg USING (cycle_ts, creator_id, page) WHERE l.globalCCU > 0)
SELECT map_id, ccu, creator_id, "timestamp", 'creator_page_api' AS source, strftime("timestamp", '%Y-%m') AS month
FROM r WHERE map_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY creator_id, map_id, "timestamp" ORDER BY seq, link_ord) = 1
"""

CCU_CYCLE_TOTALS_SQL = "WITH links AS (" + CREATOR_PAGE_LINKS_SQL + "), rd AS (" + CCU_SNAPSHOT_SQL + """),
r AS (SELECT DISTINCT * FROM creator_page_responses),
per AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot, count(DISTINCT creator_id) AS creators,
         count(*) FILTER (WHERE NOT (status = 200 AND
                          coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false))) AS errors
  FROM r GROUP BY 1),
seen AS (SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot, count(*) AS maps_seen FROM links GROUP BY 1),
kept AS (SELECT "timestamp" AS slot, count(*) AS readings FROM rd GROUP BY 1)
SELECT per.slot, per.creators, coalesce(seen.maps_seen, 0) AS maps_seen, coalesce(kept.readings, 0) AS readings,
       per.errors
FROM per LEFT JOIN seen ON seen.slot = per.slot LEFT JOIN kept ON kept.slot = per.slot
"""

CREATOR_DAILY_CCU_SQL = "WITH t AS (" + CREATOR_SLOT_TOTALS_SQL + "), d AS (" + READINGS_DEDUP_SQL + """),
days AS (SELECT creator_id, CAST("timestamp" AS DATE) AS day, max(total_ccu) AS peak_total_ccu,
                avg(total_ccu) AS mean_total_ccu, count(*) AS slots FROM t GROUP BY ALL),
m AS (SELECT creator_id, CAST("timestamp" AS DATE) AS day, count(DISTINCT map_id) AS maps FROM d GROUP BY ALL)
SELECT days.creator_id, days.day, peak_total_ccu, mean_total_ccu, slots, maps
FROM days JOIN m ON m.creator_id = days.creator_id AND m.day = days.day
"""

MAP_LIFECYCLE_SQL = "WITH d AS (" + READINGS_DEDUP_SQL + """),
r AS (SELECT map_id, min("timestamp") AS first_reading, max("timestamp") AS last_reading, count(*) AS slots_read,
             max(ccu) AS peak_ccu FROM d GROUP BY map_id),
f AS (SELECT DISTINCT map_id FROM discovery_current),
m AS (SELECT code, CASE WHEN coalesce(awaiting_enrichment, false) THEN 'catalog_placeholder'
                        WHEN metadata IS NOT NULL THEN 'enriched'
                        WHEN mnemonic IS NOT NULL OR title IS NOT NULL THEN 'legacy'
                        ELSE 'discovery_placeholder' END AS shape FROM maps)
SELECT m.code, m.shape, r.first_reading, r.last_reading, coalesce(r.slots_read, 0) AS slots_read, r.peak_ccu,
       f.map_id IS NOT NULL AS featured_now,
       m.shape IN ('catalog_placeholder', 'discovery_placeholder') AND (r.map_id IS NOT NULL OR f.map_id IS NOT NULL)
         AS refresh_due
FROM m LEFT JOIN r ON r.map_id = m.code LEFT JOIN f ON f.map_id = m.code
"""

FEATURING_CCU_LIFT_SQL = "WITH d AS (" + READINGS_DEDUP_SQL + "), entries AS (" + MAP_ENTRIES_SQL + """),
s AS (
  SELECT e.map_id, e.entered_at, d."timestamp" < e.entered_at AS early, d.ccu
  FROM entries e LEFT JOIN d ON d.map_id = e.map_id AND d."timestamp" >= e.entered_at - INTERVAL 24 HOUR
                             AND d."timestamp" < e.entered_at + INTERVAL 24 HOUR),
a AS (
  SELECT map_id, entered_at, count(*) FILTER (WHERE early) AS readings_before, avg(ccu) FILTER (WHERE early) AS avg_before,
         count(*) FILTER (WHERE NOT early) AS readings_after, avg(ccu) FILTER (WHERE NOT early) AS avg_after
  FROM s GROUP BY ALL)
SELECT *, avg_after / avg_before AS lift FROM a
"""

ZERO_AWARE_CCU_AVERAGES_SQL = "WITH links AS (" + CREATOR_PAGE_LINKS_SQL + """),
s AS (
  SELECT coalesce(nullif(linkCode, ''), nullif(mnemonic, '')) AS map_id, time_bucket(INTERVAL 10 MINUTE, cycle_ts) AS slot,
         max(globalCCU) AS ccu
  FROM links WHERE globalCCU >= 0 GROUP BY ALL)
SELECT map_id, count(*) AS known_slots, count(*) FILTER (WHERE ccu = 0) AS empty_slots, avg(ccu) AS avg_ccu,
       avg(ccu) FILTER (WHERE ccu > 0) AS avg_active
FROM s WHERE map_id IS NOT NULL GROUP BY map_id
"""

GENRE_PLAYER_HOURS_SQL = "WITH d AS (" + READINGS_DEDUP_SQL + "), f AS (" + NORMALIZED_MAP_FIELDS_SQL + """),
g AS (SELECT DISTINCT map_id, unnest(genreLabels) AS genre FROM f),
days AS (SELECT map_id, CAST("timestamp" AS DATE) AS day, sum(ccu) AS ccu FROM d GROUP BY ALL),
total AS (SELECT day, sum(ccu) AS ccu FROM days GROUP BY day),
shared AS (SELECT days.day, g.genre, days.map_id, days.ccu FROM days LEFT JOIN g ON g.map_id = days.map_id AND g.genre IS NOT NULL)
SELECT s.day, s.genre, sum(s.ccu) / 6.0 AS player_hours, sum(s.ccu) / any_value(t.ccu) AS share, count(*) AS maps,
       first(s.map_id ORDER BY s.ccu DESC, s.map_id) AS top_map
FROM shared s JOIN total t ON t.day = s.day GROUP BY s.day, s.genre
"""

CCU_SURGES_SQL = "WITH d AS (" + READINGS_DEDUP_SQL + """),
u AS (
  SELECT map_id, "timestamp" AS t, ccu, median(ccu) OVER w AS usual, count(*) OVER w AS n FROM d
  WINDOW w AS (PARTITION BY map_id ORDER BY epoch_us("timestamp") RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)),
h AS (SELECT *, n >= 20 AND usual > 0 AND ccu >= 5 * usual AS high FROM u),
b AS (SELECT *, NOT (high AND coalesce(lag(high) OVER s, false) AND t - lag(t) OVER s <= INTERVAL 1 HOUR) AS fresh
      FROM h WINDOW s AS (PARTITION BY map_id ORDER BY t)),
r AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY map_id ORDER BY t) AS run FROM b)
SELECT map_id, min(t) AS started_at, max(t) AS ended_at, count(*) AS readings, max(ccu) AS peak_ccu, arg_min(usual, t) AS usual_ccu
FROM r WHERE high GROUP BY map_id, run
"""

CCU_BACKFILL_SQL = "WITH snap AS (" + CCU_SNAPSHOT_SQL.replace("creator_page_responses", "archived_creator_pages") + """)
SELECT map_id, ccu, creator_id, "timestamp", 'creator_page_api_backfill' AS source, month FROM snap
WHERE NOT EXISTS (SELECT 1 FROM ccu_readings r WHERE r.map_id = snap.map_id AND r."timestamp" = snap."timestamp")
QUALIFY row_number() OVER (PARTITION BY map_id, "timestamp" ORDER BY ccu DESC, creator_id) = 1
"""
