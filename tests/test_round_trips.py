"""Jobs without a fixed output, checked by round trips and by direct counts."""

from __future__ import annotations

import json
from collections import defaultdict

from ludex.plans import creators, discovery, maps, quality
from tests import compare


def test_api_view_carries_the_normalized_fields(spark, sf001):
    view = {r.code: r for r in maps.map_api_view(spark, sf001).collect()}
    fields = {r.map_id: r for r in maps.normalized_map_fields(spark, sf001).collect()}
    assert set(view) == set(fields)
    for code, f in fields.items():
        v = view[code]
        assert (v.title, v.description, v.tagline, v.image, v.contentRating, v.mode) == (
            f.title, f.introduction, f.tagline, f.imageUrl, f.esrbRating, f.mode)
        assert (v.creator.accountId, v.creator.name) == (f.creatorAccountId, f.creatorName)
        assert list(v.genreLabels) == list(f.genreLabels) and v.version == f.version


def test_documents_hold_the_deduplicated_items_in_order(spark, odd):
    docs = discovery.discovery_documents(spark, odd).collect()
    expected = defaultdict(list)
    rows = discovery.panel_item_dedup(spark, odd).collect()
    order = {r: i for i, r in enumerate(["NAE", "NAW", "NAC", "EU", "ME", "OCE", "BR", "ASIA"])}
    for r in sorted(rows, key=lambda r: (order.get(r.region, 99), r.page, r.item_ord)):
        expected[(r.slot, r.surface, r.panel)].append(r.item_key)
    catalog = {(r.slot, r.surface): r for r in discovery.panel_catalog(spark, odd).collect()}
    assert {(d.slot, d.surface) for d in docs} == set(catalog)
    for d in docs:
        body = json.loads(d.document)
        assert body["surface"] == d.surface and body["panel_count"] == d.panel_count == len(body["panels"])
        assert [p["panel_ord"] for p in body["panels"]] == sorted(p["panel_ord"] for p in body["panels"])
        total = 0
        for p in body["panels"]:
            keys = [i["linkCode"] if i.get("linkCode") else i["mnemonic"] for i in p["items"]]
            assert keys == expected.get((d.slot, d.surface, p["name"]), [])
            assert [i["position"] for i in p["items"]] == list(range(len(keys))) == list(range(p["item_count"]))
            total += p["item_count"]
        assert body["item_count"] == total


def test_outcome_counters_match_direct_counts(spark, sf001):
    out = {(r.pipeline, r.cycle.replace(tzinfo=None) if r.cycle.tzinfo else r.cycle): r
           for r in quality.cycle_outcomes(spark, sf001).collect()}
    con = compare.duck(sf001)
    profile = con.execute("""
        SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AT TIME ZONE 'UTC', count(*),
               count(*) FILTER (WHERE status = 404)
        FROM profile_responses GROUP BY 1""").fetchall()
    for slot, n, not_found in profile:
        r = out[("profile_refresh", slot)]
        assert (r.processed, r.not_found) == (n, not_found)
    gone = sum(r.deleted for (pipeline, _), r in out.items() if pipeline == "profile_refresh")
    assert gone == creators.deleted_creators(spark, sf001).count()
    bulk = con.execute("""
        SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AT TIME ZONE 'UTC',
               count(*) FILTER (WHERE status <> 200 OR NOT coalesce(json_valid(body) AND json_type(body) = 'ARRAY', false)),
               sum(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                        THEN json_array_length(body) ELSE 0 END)
        FROM map_responses GROUP BY 1""").fetchall()
    for cycle, failed, items in bulk:
        r = out[("map_refresh", cycle)]
        assert (r.failed, r.processed) == (failed, items)
    pages = con.execute("""
        SELECT time_bucket(INTERVAL 10 MINUTE, cycle_ts) AT TIME ZONE 'UTC', count(*) FILTER (WHERE NOT ok),
               count(DISTINCT creator_id) FILTER (WHERE ok AND page = 0)
        FROM (SELECT DISTINCT seq, cycle_ts, page, creator_id,
                     status = 200 AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok
              FROM creator_page_responses) GROUP BY 1""").fetchall()
    for cycle, failed, creators_done in pages:
        r = out[("catalog_discovery", cycle)]
        assert (r.failed, r.processed) == (failed, creators_done)
