"""A stream over landed responses reports landed and failed counts per micro-batch."""

from __future__ import annotations

import tempfile

from ludex.streaming import ccu
from tests.tables import Responses


def test_ccu_stream_observes_landed_responses(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    pages = Responses()
    # Made-up creator id and page bodies.
    pages.add("2026-01-03 00:00:10", body={"hasMore": False, "links": [{"linkCode": "1111-2222-3333", "globalCCU": 4}]},
              creator_id="c" * 32, page=0)
    pages.add("2026-01-03 00:00:10", status=500, creator_id="d" * 32, page=0)
    pages.frame(spark).coalesce(1).write.parquet(f"{root}/landing")
    query = ccu.start_ccu_snapshot_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    observed = [p["observedMetrics"]["landed"] for p in query.recentProgress if p["observedMetrics"]]
    assert sum(m["responses"] for m in observed) == 2 and sum(m["failed"] for m in observed) == 1
    readings = ccu.read_stream_readings(spark, f"{root}/out").collect()
    assert [(r.map_id, r.ccu) for r in readings] == [("1111-2222-3333", 4)]
