"""CCU time series: snapshot readings, month routing, deduplication and rolling metrics.

Readings sit on a 10-minute UTC grid.  Aggregations run per (map, slot) or per
(creator, slot), so no key holds more than one slot's worth of rows even for the
studio creator that owns a large share of all readings.  Readings are shuffled once,
by map or by slot, and deduplicated there, so that later aggregates over the same map
or slot find their rows in place; a map has at most one reading per slot by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludex.functions.codes import is_map_code
from ludex.functions.timegrid import floor_to_minutes, next_slot, utc_date, utc_month, within_trailing
from ludex.functions.values import blank_to_null

READING_COLUMNS = ["map_id", "ccu", "creator_id", "timestamp", "source", "month"]
HOUR = 3_600_000_000
DAY = 24 * HOUR
READINGS_PER_TASK = 500_000


def align_snapshot_slots(cycles: DataFrame, minutes: int = 10) -> DataFrame:
    """Slot, strictly later next slot and UTC month of each distinct ``cycle_ts``."""
    return cycles.select("cycle_ts").distinct().select(
        "cycle_ts", floor_to_minutes("cycle_ts", minutes).alias("slot"), next_slot("cycle_ts", minutes).alias("next_slot"),
        utc_month(floor_to_minutes("cycle_ts", minutes)).alias("month"))


def snapshot_readings(links: DataFrame, minutes: int = 10, source: str = "creator_page_api") -> DataFrame:
    """One reading per (creator, map, slot) from chained creator-page links.

    A link with ``globalCCU > 0`` reads as ``ccu`` for map ``linkCode`` (else
    ``mnemonic``) at the cycle's slot; 0, negative and NULL counts are dropped.  The
    reading from the lowest seq, then lowest link index, wins.
    """
    map_id = F.coalesce(blank_to_null(F.col("linkCode")), blank_to_null(F.col("mnemonic")))
    slot = floor_to_minutes("cycle_ts", minutes)
    kept = links.where(F.col("globalCCU") > 0).select(
        map_id.alias("map_id"), "creator_id", slot.alias("timestamp"), "seq", "link_ord", "globalCCU"
    ).where(F.col("map_id").isNotNull())
    return (
        kept.groupBy("creator_id", "map_id", "timestamp")
        .agg(F.min(F.struct("seq", "link_ord", "globalCCU")).alias("r"))
        .select("map_id", F.col("r.globalCCU").alias("ccu"), "creator_id", "timestamp", F.lit(source).alias("source"),
                utc_month(F.col("timestamp")).alias("month"))
    )


def tasks_for(stored: DataFrame) -> int | None:
    """Tasks to deduplicate a stored table's readings in; None leaves the number to Spark, for tables that all cores hold easily.

    Tasks then stay of one size however large the table is, so that their aggregates fit in memory.  Of
    Parquet tables without a filter only the footers are read.
    """
    tasks = -(-stored.count() // READINGS_PER_TASK)
    return tasks if tasks > stored.sparkSession.sparkContext.defaultParallelism else None


def dedup_readings(readings: DataFrame, together: str = "map_id", tasks: int | None = None) -> DataFrame:
    """One reading per (map_id, timestamp): largest ccu, smallest creator among its rows, row count.

    ``together`` is the key column, map_id or timestamp, whose rows meet in one task: aggregates over it
    need no further shuffle.  Few rows are copies, so combining them before the shuffle would only fill
    memory.  Jobs that don't use the creator don't move or compare it either.  ``tasks`` is their number, see
    :func:`tasks_for`.
    """
    dealt = readings.repartition(tasks, together) if tasks else readings.repartition(together)
    return (
        dealt.groupBy("map_id", "timestamp")
        .agg(F.max("ccu").alias("ccu"), F.min(F.struct((-F.col("ccu")).alias("neg"), F.col("creator_id"))).alias("r"),
             F.count(F.lit(1)).alias("n_rows"))
        .select("map_id", "timestamp", "ccu", F.col("r.creator_id").alias("creator_id"), "n_rows")
    )


def hourly_series(deduped: DataFrame) -> DataFrame:
    """Peak, mean of present readings and reading count per (map, UTC hour)."""
    return (
        deduped.select("map_id", floor_to_minutes("timestamp", 60).alias("hour"), "ccu")
        .groupBy("map_id", "hour")
        .agg(F.max("ccu").alias("peak"), F.avg("ccu").alias("mean"), F.count(F.lit(1)).alias("readings"))
    )


def trailing_series(deduped: DataFrame, length_micros: int = DAY) -> DataFrame:
    """For every reading, the mean, peak and count of its map's readings in ``(t - length, t]``."""
    w = Window.partitionBy("map_id").orderBy(F.unix_micros("timestamp")).rangeBetween(-(length_micros - 1), 0)
    return deduped.select(
        "map_id", "timestamp", "ccu", F.avg("ccu").over(w).alias("avg_24h"), F.max("ccu").over(w).alias("peak_24h"),
        F.count(F.lit(1)).over(w).alias("n_24h"))


def creator_slot_totals(deduped: DataFrame) -> DataFrame:
    """Total CCU, map count and top map (largest ccu, ties to smallest id) per creator and slot."""
    return (
        deduped.groupBy("creator_id", "timestamp")
        .agg(F.sum("ccu").alias("total_ccu"), F.count(F.lit(1)).alias("maps"),
             F.min(F.struct((-F.col("ccu")).alias("neg"), F.col("map_id"))).alias("top"))
        .select("creator_id", "timestamp", F.col("total_ccu").cast("bigint").alias("total_ccu"), "maps",
                F.col("top.map_id").alias("top_map"))
    )


def creator_daily_ccu(deduped: DataFrame) -> DataFrame:
    """Per creator and UTC day: peak and mean of the creator's total CCU over its slots, slots and maps.

    A map's readings of a day travel to its creator's day as one row, which counts the map once and is
    then spread over the slots again.
    """
    day = utc_date(F.col("timestamp")).alias("day")
    per_map = (deduped.where(F.col("creator_id").isNotNull() & F.col("timestamp").isNotNull())
               .groupBy("map_id", "creator_id", day).agg(F.collect_list(F.struct("timestamp", "ccu")).alias("readings")))
    read = per_map.repartition("creator_id", "day").select("creator_id", "day", F.posexplode("readings").alias("nth", "reading"))
    totals = read.groupBy("creator_id", "day", "reading.timestamp").agg(
        F.sum("reading.ccu").alias("total_ccu"), F.count_if(F.col("nth") == 0).alias("maps"))
    return totals.groupBy("creator_id", "day").agg(
        F.max("total_ccu").alias("peak_total_ccu"), F.avg("total_ccu").alias("mean_total_ccu"), F.count(F.lit(1)).alias("slots"),
        F.sum("maps").alias("maps"))


def ccu_around(entries: DataFrame, deduped: DataFrame, length_micros: int = DAY) -> DataFrame:
    """Readings and mean CCU of a map in the day before and the day from each of its ``entered_at`` on.

    Each entry asks for the days (UTC) that its two windows touch, and readings meet it only there: a
    reading is never paired with entries that are days away.  A reading counts in every window that
    covers it; without readings the number is 0 and the mean NULL.
    """
    at, t = F.unix_micros("entered_at"), F.unix_micros("timestamp")
    days = F.sequence(F.floor((at - length_micros) / length_micros), F.floor((at + length_micros - 1) / length_micros))
    asked = entries.select("map_id", "entered_at", F.explode(days).alias("span"))
    near = deduped.select("map_id", "timestamp", "ccu", F.floor(t / length_micros).alias("span")).join(asked, ["map_id", "span"])
    before, after = (t < at) & (t >= at - length_micros), (t >= at) & (t < at + length_micros)
    found = near.groupBy("map_id", "entered_at").agg(*[f.alias(f"{name}_{side}") for side, hit in (("before", before), ("after", after))
                                                       for name, f in (("readings", F.count_if(hit)), ("avg", F.avg(F.when(hit, F.col("ccu")))))])
    return entries.join(found, ["map_id", "entered_at"], "left").select(
        "map_id", "entered_at", F.coalesce("readings_before", F.lit(0)).alias("readings_before"), "avg_before",
        F.coalesce("readings_after", F.lit(0)).alias("readings_after"), "avg_after", F.try_divide("avg_after", "avg_before").alias("lift"))


def ccu_surges(deduped: DataFrame, factor: float = 5, least_readings: int = 20, days: int = 7, gap_minutes: int = 60,
               groups: int = 2048) -> DataFrame:
    """Runs of readings at ``factor`` times or more of the map's median over the ``days`` before each.

    A reading needs ``least_readings`` earlier ones in that time, and readings of a run lie at most
    ``gap_minutes`` apart.  Spark has no moving median that reuses the window before, so the series are
    handed to pandas, in ``groups`` of whole maps: one pass serves all maps of a group.
    """
    import numpy as np
    import pandas as pd

    def find(series: pd.DataFrame) -> pd.DataFrame:
        rows = series.iloc[np.lexsort((series["timestamp"], pd.factorize(series["map_id"])[0]))].reset_index(drop=True)
        first = rows["map_id"] != rows["map_id"].shift()
        since = rows["timestamp"].diff()
        # On this clock each map begins after the windows of the map before have closed.
        window, tick = pd.Timedelta(days=days), pd.Timedelta(microseconds=1)
        clock = (since.mask(first, window + tick) // tick).astype("int64").cumsum()
        before = pd.Series(rows["ccu"].to_numpy(), index=pd.DatetimeIndex(clock.to_numpy().astype("datetime64[us]")))
        usual = before.rolling(window, closed="left", min_periods=least_readings).median().reset_index(drop=True)
        high = (usual > 0) & (rows["ccu"] >= factor * usual)
        apart = first | (since > pd.Timedelta(minutes=gap_minutes))
        rows = rows.assign(run=(~high | ~high.shift(fill_value=False) | apart).cumsum(), usual=usual)[high]
        found = rows.groupby("run").agg(map_id=("map_id", "first"), started_at=("timestamp", "first"), ended_at=("timestamp", "last"),
                                        readings=("ccu", "size"), peak_ccu=("ccu", "max"), usual_ccu=("usual", "first"))
        return found.reset_index(drop=True)

    group = F.pmod(F.xxhash64("map_id"), F.lit(groups))
    return deduped.select("map_id", "timestamp", "ccu").groupBy(group).applyInPandas(
        find, "map_id string, started_at timestamp, ended_at timestamp, readings long, peak_ccu long, usual_ccu double")


def hourly_forecast(deduped: DataFrame, as_of: Column, days: int = 14, level_days: int = 7) -> DataFrame:
    """Expected CCU of every map for each hour of the 24 hours from ``as_of``, from the ``days`` before.

    A map read in the last ``level_days`` is expected at its median of those days.  Where the medians of its
    hours of the day describe its readings better than that, they are expected instead.  A reading would pull
    its own hour's median towards itself, so errors against an hour of n readings count n / (n - 1) times.
    """
    past = deduped.where((F.col("timestamp") >= as_of - F.expr(f"INTERVAL {days} DAYS")) & (F.col("timestamp") < as_of))
    recent = F.col("timestamp") >= as_of - F.expr(f"INTERVAL {level_days} DAYS")
    hour_of_day = lambda c: F.pmod(F.floor(F.unix_seconds(c) / 3600), F.lit(24)).cast("int")
    whole, hourly = Window.partitionBy("map_id"), Window.partitionBy("map_id", "hour")
    read = past.select("map_id", hour_of_day(F.col("timestamp")).alias("hour"), "ccu", recent.alias("recent"))
    read = read.select("*", F.median(F.when(F.col("recent"), F.col("ccu"))).over(whole).alias("level")).where(F.col("level").isNotNull())
    read = read.select("*", F.median("ccu").over(hourly).alias("usual"), F.count("*").over(hourly).alias("n"))
    flat_error = F.abs(F.col("ccu") - F.col("level"))
    hour_error = F.when(F.col("n") > 1, F.abs(F.col("ccu") - F.col("usual")) * F.col("n") / (F.col("n") - 1)).otherwise(flat_error)
    fitted = read.groupBy("map_id").agg(
        F.max("level").alias("level"), (F.sum(hour_error) <= F.sum(flat_error)).alias("by_hour"),
        F.map_from_entries(F.collect_set(F.struct("hour", "usual"))).alias("usual"))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("ahead"))
    ahead = ahead.withColumn("hour", F.timestamp_seconds(F.unix_seconds(as_of) + F.col("ahead") * 3600))
    usual = F.try_element_at("usual", hour_of_day(F.col("hour")))
    return ahead.select("map_id", "hour", F.coalesce(F.when(F.col("by_hour"), usual), F.col("level")).cast("double").alias("expected_ccu"))


def backfilled_readings(readings: DataFrame, stored: DataFrame, tasks: int | None = None) -> DataFrame:
    """Readings for the (map_id, timestamp) that ``stored`` lacks; the largest ccu, then the smallest creator, counts."""
    best = dedup_readings(readings, tasks=tasks).join(stored.select("map_id", "timestamp"), ["map_id", "timestamp"], "left_anti")
    return best.select("map_id", "ccu", "creator_id", "timestamp")


def zero_aware_averages(links: DataFrame, minutes: int = 10) -> DataFrame:
    """Mean CCU per map over the slots in which it is known, empty ones included.

    A slot is known when a counted link gives the map a count of 0 or more; the largest counts.  A map that
    isn't listed, for instance behind a failed page, is unknown then and not taken for empty.
    """
    map_id = F.coalesce(blank_to_null(F.col("linkCode")), blank_to_null(F.col("mnemonic")))
    slots = (links.where((F.col("globalCCU") >= 0) & map_id.isNotNull())
             .groupBy(map_id.alias("map_id"), floor_to_minutes("cycle_ts", minutes).alias("slot")).agg(F.max("globalCCU").alias("ccu")))
    return slots.groupBy("map_id").agg(
        F.count("*").alias("known_slots"), F.count_if(F.col("ccu") == 0).alias("empty_slots"), F.avg("ccu").alias("avg_ccu"),
        F.avg(F.when(F.col("ccu") > 0, F.col("ccu"))).alias("avg_active"))


def genre_player_hours(deduped: DataFrame, genres: DataFrame, slots_per_hour: int = 6) -> DataFrame:
    """Player-hours, share, maps and leading map per UTC day and genre; ``genres`` has map_id and genreLabels.

    Readings are summed per map and day before labels are joined.  A map counts fully in each of its
    genres, or under NULL without any; the day's total counts it once, so shares never add up to less than 1.
    """
    per_map = deduped.groupBy("map_id", utc_date(F.col("timestamp")).alias("day")).agg(F.sum("ccu").alias("ccu"))
    labels = genres.select("map_id", F.array_distinct(F.array_compact("genreLabels")).alias("labels"))
    own = F.when(F.size("labels") > 0, F.col("labels")).otherwise(F.array(F.lit(None).cast("string")))
    # One more row per map and day, marked as the day's, carries the total.
    spread = F.concat(F.transform(own, lambda g: F.struct(g.alias("genre"), F.lit(False).alias("whole"))),
                      F.array(F.struct(F.lit(None).cast("string").alias("genre"), F.lit(True).alias("whole"))))
    counted = per_map.join(labels, "map_id", "left").select("day", "map_id", "ccu", F.inline(spread)).groupBy("day", "whole", "genre").agg(
        F.sum("ccu").alias("ccu"), F.count("*").alias("maps"), F.min(F.struct((-F.col("ccu")).alias("neg"), "map_id")).alias("top"))
    total = F.max(F.when(F.col("whole"), F.col("ccu"))).over(Window.partitionBy("day"))
    return counted.select("*", total.alias("total")).where(~F.col("whole")).select(
        "day", "genre", (F.col("ccu") / slots_per_hour).alias("player_hours"), (F.col("ccu") / F.col("total")).alias("share"), "maps",
        F.col("top.map_id").alias("top_map"))


def rolling_metrics(maps: DataFrame, deduped: DataFrame, as_of: Column) -> DataFrame:
    """Current CCU, 24-hour peak and 24-hour, 7-day and 30-day means per stored map as of ``as_of``.

    Windows are ``(as_of - length, as_of]``; a map with no readings gets 0.  The scan
    is filtered to the 30-day window before aggregating, and readings are reduced to
    one row per map before the join with the maps table.
    """
    recent = deduped.where(within_trailing("timestamp", as_of, 30 * DAY))
    in24 = within_trailing("timestamp", as_of, DAY)
    in7 = within_trailing("timestamp", as_of, 7 * DAY)
    per_map = recent.groupBy("map_id").agg(
        F.max(F.when(F.col("timestamp") == as_of, F.col("ccu"))).alias("currentCCU"),
        F.max(F.when(in24, F.col("ccu"))).alias("peakCCU24h"),
        F.avg(F.when(in24, F.col("ccu"))).alias("avgCCU24h"),
        F.avg(F.when(in7, F.col("ccu"))).alias("avgCCU7d"),
        F.avg("ccu").alias("avgCCU30d"),
    )
    j = maps.select("code").join(per_map.withColumnRenamed("map_id", "code"), "code", "left")
    return j.select(
        "code", F.coalesce("currentCCU", F.lit(0)).cast("bigint").alias("currentCCU"),
        F.coalesce("peakCCU24h", F.lit(0)).cast("bigint").alias("peakCCU24h"),
        F.coalesce("avgCCU24h", F.lit(0.0)).alias("avgCCU24h"), F.coalesce("avgCCU7d", F.lit(0.0)).alias("avgCCU7d"),
        F.coalesce("avgCCU30d", F.lit(0.0)).alias("avgCCU30d"))


def route_to_months(readings: DataFrame) -> DataFrame:
    """Readings with ``month`` recomputed from their own timestamp in UTC."""
    return readings.select(*[c for c in READING_COLUMNS if c != "month"], utc_month(F.col("timestamp")).alias("month"))


def month_label_audit(readings: DataFrame) -> DataFrame:
    """Stored month labels that disagree with the timestamp, with counts and time ranges."""
    expected = utc_month(F.col("timestamp"))
    return (
        readings.select("month", expected.alias("expected_month"), "timestamp")
        .where(~F.col("month").eqNullSafe(F.col("expected_month")))
        .groupBy("month", "expected_month")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )


def top_active_maps(readings: DataFrame, k: int = 50000) -> DataFrame:
    """The ``k`` maps with the most readings (repeats counted), ranked 1..k by count then id.

    The counting is a partial/final aggregate; only the ``k`` survivors of the
    per-partition top-k meet in one task for ranking.
    """
    counts = readings.groupBy("map_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("map_id")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("map_id"))
    return top.select("map_id", "n", F.row_number().over(w).cast("int").alias("rank"))


def valid_map_codes(readings: DataFrame) -> DataFrame:
    """Distinct map ids shaped like a map code."""
    return readings.select("map_id").where(is_map_code(F.col("map_id"))).distinct()


def featured_ids(placements: DataFrame) -> DataFrame:
    """Distinct non-blank map ids of the placement state."""
    return placements.select(blank_to_null(F.col("map_id")).alias("map_id")).where(F.col("map_id").isNotNull()).distinct()


def refresh_worklist(active: DataFrame, featured: DataFrame) -> DataFrame:
    """Active maps (priority 0) then featured-only maps (priority 1); shape check after the top-k cut."""
    both = active.select("map_id", F.lit(0).alias("priority")).unionByName(
        featured.select("map_id", F.lit(1).alias("priority")))
    return (both.groupBy("map_id").agg(F.min("priority").cast("int").alias("priority"))
            .where(is_map_code(F.col("map_id"))))


def discovery_only_maps(active: DataFrame, featured: DataFrame) -> DataFrame:
    """Featured map ids that are not among the active maps (no shape check)."""
    return featured.select("map_id").subtract(active.select("map_id"))


def ccu_cycle_totals(rows: DataFrame, links: DataFrame, readings: DataFrame, minutes: int = 10) -> DataFrame:
    """Per slot: creators with any response, links seen in chains, readings kept and page errors."""
    from ludex.functions.bodies import CREATOR_PAGE_TYPE, json_object

    ok = (F.col("status") == 200) & json_object(F.col("body"), CREATOR_PAGE_TYPE).isNotNull()
    responses = rows.select("seq", floor_to_minutes("cycle_ts", minutes).alias("slot"), "creator_id",
                            F.coalesce(ok, F.lit(False)).alias("ok")).dropDuplicates(["seq"])
    per_slot = responses.groupBy("slot").agg(
        F.count_distinct("creator_id").alias("creators"), F.count_if(~F.col("ok")).alias("errors"))
    seen = links.groupBy(floor_to_minutes("cycle_ts", minutes).alias("slot")).agg(F.count(F.lit(1)).alias("maps_seen"))
    kept = readings.groupBy(F.col("timestamp").alias("slot")).agg(F.count(F.lit(1)).alias("readings"))
    return (per_slot.join(seen, "slot", "left").join(kept, "slot", "left")
            .select("slot", "creators", F.coalesce("maps_seen", F.lit(0)).alias("maps_seen"),
                    F.coalesce("readings", F.lit(0)).alias("readings"), "errors"))
