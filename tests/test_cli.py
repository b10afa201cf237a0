"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

import tempfile

from ludex.__main__ import jobs, main
from ludex.plans import timeseries


def test_runner_writes_the_job_result(spark, sf001):
    assert {"discovery_tracker_run", "rolling_ccu_metrics", "map_refresh_run"} <= set(jobs())
    out = tempfile.mkdtemp(prefix="cli-") + "/audit"
    main(["readings_month_audit", sf001, "--output", out])
    written = sorted(map(str, spark.read.parquet(out).collect()))
    assert written == sorted(map(str, timeseries.readings_month_audit(spark, sf001).collect()))
