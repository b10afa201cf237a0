"""Properties of the placement diff over generated snapshots."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ludex.operators.discovery import diff_placements

SCHEMA = "cycle timestamp, surface string, panel string, map_id string, region string, position int"
CYCLE = dt.datetime(2026, 1, 3)
keys = st.tuples(st.sampled_from(["s1", "s2"]), st.sampled_from(["p1", "p2"]),
                 st.sampled_from([f"0000-0000-000{i}" for i in range(6)]), st.sampled_from(["NAE", "EU"]))
snapshots = st.dictionaries(keys, st.integers(min_value=0, max_value=5), max_size=12)


def frame(spark, snapshot):
    return spark.createDataFrame([(CYCLE, *k, p) for k, p in snapshot.items()], SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(old=snapshots, new=snapshots)
def test_events_turn_old_into_new(spark, old, new):
    events = diff_placements(frame(spark, old), frame(spark, new)).collect()
    result = dict(old)
    for e in events:
        key = (e.surface, e.panel, e.map_id, e.region)
        if e.event_type == "REMOVED":
            assert e.position == e.previous_position == old[key]
            del result[key]
        else:
            assert e.previous_position == old.get(key)
            result[key] = e.position
    assert result == new
    assert diff_placements(frame(spark, new), frame(spark, new)).count() == 0


def test_upsert_is_idempotent(spark, sf001):
    from pyspark.sql import functions as F

    from ludex.operators import maps as ops
    from ludex.plans import maps as plans
    from ludex.plans.common import as_of_column
    from ludex.sources.tables import read_table

    stored = read_table(spark, sf001, "maps")
    docs = ops.build_map_documents(plans.latest_payloads_of(spark, sf001), stored,
                                   as_of_column("2026-01-04T00:00:00Z")).drop("cycle_ts")
    once = ops.upsert_replace(stored, docs)
    twice = ops.upsert_replace(once, docs)
    cols = ["code", "version", "linkState", "lastUpdated", "ingestionSource", "firstIndexed", "currentCCU"]
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert once.count() == twice.count() == once.select("code").distinct().count()
    assert once.where(F.col("code").isNull()).count() == 0
