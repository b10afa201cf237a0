"""Running a pipeline again over the same landed window into the same folder adds nothing."""

from __future__ import annotations

import tempfile

import pytest

from ludex.plans import creators, discovery, maps, timeseries
from ludex.plans.common import append_log

RUNS = {
    "discovery_tracker_run": (discovery.discovery_tracker_run, "discovery_events"),
    "map_refresh_run": (maps.map_refresh_run, "map_changelog"),
    "profile_refresh_run": (creators.profile_refresh_run, "creator_changelog"),
    "catalog_discovery_run": (creators.catalog_discovery_run, "counts"),
}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("name", sorted(RUNS))
def test_replay_adds_nothing(spark, data_dir, name):
    run, log = RUNS[name]
    folder = f"{data_dir}/sf0.01"
    out = tempfile.mkdtemp(prefix="replay-") + "/out"
    first = rows(run(spark, folder, out=out))
    stored_log = rows(spark.read.parquet(f"{out}/{log}"))
    second = rows(run(spark, folder, out=out))
    assert first == second
    assert rows(spark.read.parquet(f"{out}/{log}")) == stored_log


def test_snapshot_rerun_adds_no_readings(spark, data_dir):
    path = tempfile.mkdtemp(prefix="replay-") + "/ccu_readings"
    first = timeseries.ccu_snapshot_run(spark, f"{data_dir}/sf0.001", path).count()
    assert timeseries.ccu_snapshot_run(spark, f"{data_dir}/sf0.001", path).count() == first


def test_an_empty_log_reads_back_empty(spark):
    rows = spark.createDataFrame([], "creator_id string, follower_count bigint, timestamp timestamp")
    path = tempfile.mkdtemp(prefix="empty-log-") + "/follower_history"
    back = append_log(spark, rows, path)
    assert back.count() == 0 and back.columns == rows.columns


def test_runs_over_halves_of_a_slot_give_the_whole_log(spark):
    rows = spark.sql("SELECT id AS seq, concat('c', id) AS creator_id, TIMESTAMP'2026-01-03 00:01:00' AS timestamp FROM range(10)")
    path = tempfile.mkdtemp(prefix="halves-") + "/log"
    append_log(spark, rows.where("seq < 5"), path)
    assert append_log(spark, rows.where("seq >= 5"), path).count() == 10
    assert append_log(spark, rows, path).count() == 10


@pytest.mark.parametrize("job", [creators.creator_changelog, creators.follower_history, maps.map_changelog])
def test_single_step_logs_are_stored_once(spark, data_dir, job):
    path = tempfile.mkdtemp(prefix="single-log-") + "/log"
    first = rows(job(spark, f"{data_dir}/sf0.01", path))
    assert first and rows(job(spark, f"{data_dir}/sf0.01", path)) == first


def test_a_snapshot_without_readings_starts_an_empty_table(spark):
    path = tempfile.mkdtemp(prefix="no-readings-") + "/ccu_readings"
    none = spark.createDataFrame([], "map_id string, ccu bigint, creator_id string, timestamp timestamp, source string, month string")
    assert timeseries.write_monthly_readings(spark, none, path).count() == 0
    assert timeseries.write_monthly_readings(spark, none, path).count() == 0


def test_a_wrong_month_label_does_not_hide_a_reading(spark, data_dir):
    code = spark.read.parquet(f"{data_dir}/sf0.001/maps.parquet").first()["code"]
    folder = tempfile.mkdtemp(prefix="labels-")
    spark.read.parquet(f"{data_dir}/sf0.001/maps.parquet").write.parquet(f"{folder}/maps.parquet")
    spark.sql(f"""SELECT '{code}' AS map_id, 30L AS ccu, 'c' AS creator_id, TIMESTAMP'2026-01-03 12:00:00' AS timestamp,
                  's' AS source, '2025-01' AS month""").write.parquet(f"{folder}/ccu_readings.parquet")
    found = timeseries.rolling_ccu_metrics(spark, folder).where(f"'{code}' IN (code)").first()
    assert 30 in found.asDict().values()
