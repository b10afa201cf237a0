"""Physical plans: no Python UDFs, partition pruning, pushed filters and column pruning."""

from __future__ import annotations

import re
import tempfile

import pytest

from ludex.plans import common, creators, discovery, maps, quality, timeseries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
READ_ONLY_JOBS = [
    timeseries.readings_dedup, timeseries.creator_slot_totals, timeseries.hourly_ccu_series,
    timeseries.trailing_ccu_series, timeseries.rolling_ccu_metrics, timeseries.refresh_worklist,
    timeseries.ccu_cycle_totals, maps.map_changelog, maps.label_changes, maps.map_api_view,
    creators.creator_changelog, creators.follower_history_replay, creators.maps_per_creator,
    discovery.discovery_events, discovery.tracker_events, discovery.discovery_rollup, discovery.discovery_documents,
    quality.link_type_resolution, quality.cycle_outcomes,
]


def plan_text(df) -> str:
    """The formatted physical plan, with file-scan metadata printed in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_jobs_stay_in_the_jvm(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_month_filter_prunes_partitions(spark, sf001):
    path = tempfile.mkdtemp(prefix="by-month-") + "/ccu_readings"
    spark.read.parquet(f"{sf001}/ccu_readings.parquet").limit(2000).write.partitionBy("month").parquet(path)
    df = timeseries.scan_monthly_readings(spark, path, ["2026-01"])
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(month" in text and "(month#" in text and "= 2026-01)" in text


def test_rolling_window_reaches_the_reader(spark, sf001):
    text = plan_text(timeseries.rolling_ccu_metrics(spark, sf001))
    # By time alone: stored month labels can disagree with their readings' times.
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in text and "LessThanOrEqual(timestamp" in text
    assert "month" not in text.split("PushedFilters: [IsNotNull(timestamp)")[1].splitlines()[0]


def test_series_reads_only_needed_columns(spark, sf001):
    text = plan_text(timeseries.readings_dedup(spark, sf001))
    assert "ReadSchema: struct<map_id:string,ccu:bigint,creator_id:string,timestamp:timestamp>" in text
    top = plan_text(timeseries.top_active_maps(spark, sf001))
    assert "ReadSchema: struct<map_id:string>" in top
    assert "TakeOrderedAndProject" in top


def test_months_are_written_without_a_sort(spark, sf001, monkeypatch):
    path = tempfile.mkdtemp(prefix="months-")
    spark.sql(f"CREATE TABLE months_written (ccu BIGINT, month STRING) USING parquet PARTITIONED BY (month) LOCATION '{path}'")
    plans = []

    def write(*args, **kwargs):
        plans.append(spark.sql("EXPLAIN INSERT INTO months_written SELECT id, CAST(id % 2 AS STRING) FROM range(4)").first()[0])
        return common.write_and_read(*args, **kwargs)

    monkeypatch.setattr(timeseries, "write_and_read", write)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert timeseries.monthly_readings_write(spark, sf001).count() > 0
    assert len(plans) == 1 and "Sort" not in plans[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


@pytest.mark.parametrize("job, shuffles", [(timeseries.hourly_ccu_series, 1), (timeseries.creator_slot_totals, 1),
                                           (timeseries.creator_daily_ccu, 2)], ids=lambda j: getattr(j, "__name__", None))
def test_readings_are_not_shuffled_again(spark, sf001, job, shuffles):
    text = plan_text(job(spark, sf001))
    assert text.count(") Exchange\n") == shuffles, text


def test_larger_series_are_dealt_over_more_tasks(spark, tmp_path, monkeypatch):
    rows = spark.range(4000).selectExpr("concat('m', id % 50) map_id", "id ccu", "'c' creator_id", "timestamp_seconds(600 * (id div 50)) timestamp")
    rows.write.parquet(f"{tmp_path}/ccu_readings.parquet")
    few = timeseries.hourly_ccu_series(spark, str(tmp_path))
    monkeypatch.setattr(timeseries.ops, "READINGS_PER_TASK", 10)
    many = timeseries.hourly_ccu_series(spark, str(tmp_path))
    assert re.search(r"hashpartitioning\(map_id#\d+, 400\)", plan_text(many)), plan_text(many)
    assert sorted(many.collect()) == sorted(few.collect())


def test_hourly_series_leaves_creators_unread(spark, sf001):
    assert "ReadSchema: struct<map_id:string,ccu:bigint,timestamp:timestamp>" in plan_text(timeseries.hourly_ccu_series(spark, sf001))


def test_results_do_not_depend_on_partition_count(spark, sf001):
    jobs = [timeseries.creator_slot_totals, creators.creator_changelog, discovery.discovery_events]
    before = [sorted(map(str, j(spark, sf001).collect())) for j in jobs]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [sorted(map(str, j(spark, sf001).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
