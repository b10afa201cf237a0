"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ludex.plans import archive, catalog, creators, discovery, maps, quality, timeseries
from tests import compare

JOBS = {
    "readings_dedup": (timeseries.readings_dedup, timeseries.READINGS_DEDUP_SQL),
    "creator_slot_totals": (timeseries.creator_slot_totals, timeseries.CREATOR_SLOT_TOTALS_SQL),
    "creator_daily_ccu": (timeseries.creator_daily_ccu, timeseries.CREATOR_DAILY_CCU_SQL),
    "map_lifecycle": (timeseries.map_lifecycle, timeseries.MAP_LIFECYCLE_SQL),
    "hourly_ccu_series": (timeseries.hourly_ccu_series, timeseries.HOURLY_CCU_SERIES_SQL),
    "trailing_ccu_series": (timeseries.trailing_ccu_series, timeseries.TRAILING_CCU_SERIES_SQL),
    "rolling_ccu_metrics": (timeseries.rolling_ccu_metrics, timeseries.ROLLING_CCU_METRICS_SQL),
    "top_active_maps": (timeseries.top_active_maps, timeseries.TOP_ACTIVE_MAPS_SQL),
    "valid_map_codes": (timeseries.valid_map_codes, timeseries.VALID_MAP_CODES_SQL),
    "refresh_worklist": (timeseries.refresh_worklist, timeseries.REFRESH_WORKLIST_SQL),
    "discovery_only_maps": (timeseries.discovery_only_maps, timeseries.DISCOVERY_ONLY_MAPS_SQL),
    "readings_month_audit": (timeseries.readings_month_audit, timeseries.READINGS_MONTH_AUDIT_SQL),
    "monthly_readings": (timeseries.monthly_readings, timeseries.MONTHLY_READINGS_SQL),
    "monthly_readings_write": (timeseries.monthly_readings_write, timeseries.MONTHLY_READINGS_WRITE_SQL),
    "snapshot_slots": (timeseries.snapshot_slots, timeseries.SNAPSHOT_SLOTS_SQL),
    "ccu_snapshot_run": (timeseries.ccu_snapshot_run, timeseries.CCU_SNAPSHOT_SQL),
    "ccu_cycle_totals": (timeseries.ccu_cycle_totals, timeseries.CCU_CYCLE_TOTALS_SQL),
    "map_placeholders_from_creators": (creators.map_placeholders_from_creators,
                                       creators.MAP_PLACEHOLDERS_FROM_CREATORS_SQL),
    "link_type_resolution": (quality.link_type_resolution, quality.LINK_TYPE_RESOLUTION_SQL),
    "response_quarantine": (quality.response_quarantine, quality.RESPONSE_QUARANTINE_SQL),
    "creator_roster": (creators.creator_roster, creators.CREATOR_ROSTER_SQL),
    "profile_outcomes": (creators.profile_outcomes, creators.PROFILE_OUTCOMES_SQL),
    "follower_history": (creators.follower_history, creators.FOLLOWER_HISTORY_SQL),
    "deleted_creators": (creators.deleted_creators, creators.DELETED_CREATORS_SQL),
    "social_changes": (creators.social_changes, creators.SOCIAL_CHANGES_SQL),
    "image_changes": (creators.image_changes, creators.IMAGE_CHANGES_SQL),
    "creator_page_links": (creators.creator_page_links, creators.CREATOR_PAGE_LINKS_SQL),
    "maps_per_creator": (creators.maps_per_creator, creators.MAPS_PER_CREATOR_SQL),
    "catalog_discovery_run": (creators.catalog_discovery_run, creators.CATALOG_DISCOVERY_SQL),
    "profile_refresh_run": (creators.profile_refresh_run, creators.PROFILE_REFRESH_RUN_SQL),
    "map_refresh_run": (maps.map_refresh_run, maps.MAP_REFRESH_RUN_SQL),
    "discovery_history_metrics": (discovery.discovery_history_metrics, discovery.DISCOVERY_HISTORY_METRICS_SQL),
    "merged_profiles": (creators.merged_profiles, creators.MERGED_PROFILES_SQL),
    "follower_history_replay": (creators.follower_history_replay, creators.FOLLOWER_HISTORY_REPLAY_SQL),
    "creator_count_patch": (creators.creator_count_patch, creators.CREATOR_COUNT_PATCH_SQL),
    "map_placeholders_from_discovery": (discovery.map_placeholders_from_discovery,
                                        discovery.MAP_PLACEHOLDERS_FROM_DISCOVERY_SQL),
    "creator_placeholders_from_discovery": (discovery.creator_placeholders_from_discovery,
                                            discovery.CREATOR_PLACEHOLDERS_FROM_DISCOVERY_SQL),
    "normalized_map_fields": (maps.normalized_map_fields, maps.NORMALIZED_MAP_FIELDS_SQL),
    "rejected_map_payloads": (maps.rejected_map_payloads, maps.REJECTED_MAP_PAYLOADS_SQL),
    "latest_map_payloads": (maps.latest_map_payloads, maps.LATEST_MAP_PAYLOADS_SQL),
    "stored_maps_for_payloads": (maps.stored_maps_for_payloads, maps.STORED_MAPS_FOR_PAYLOADS_SQL),
    "creator_candidates_from_maps": (maps.creator_candidates_from_maps, maps.CREATOR_CANDIDATES_SQL),
    "creator_placeholders_from_maps": (maps.creator_placeholders_from_maps, maps.CREATOR_PLACEHOLDERS_FROM_MAPS_SQL),
    "label_changes": (maps.label_changes, maps.LABEL_CHANGES_SQL),
    "map_changelog": (maps.map_changelog, maps.MAP_CHANGELOG_SQL),
    "creator_changelog": (creators.creator_changelog, creators.CREATOR_CHANGELOG_SQL),
    "map_documents": (maps.map_documents, maps.MAP_DOCUMENTS_SQL),
    "map_upsert": (maps.map_upsert, maps.MAP_UPSERT_SQL),
    "panel_catalog": (discovery.panel_catalog, discovery.PANEL_CATALOG_SQL),
    "panel_items": (discovery.panel_items, discovery.PANEL_ITEMS_SQL),
    "panel_item_dedup": (discovery.panel_item_dedup, discovery.PANEL_ITEM_DEDUP_SQL),
    "panel_positions": (discovery.panel_positions, discovery.PANEL_POSITIONS_SQL),
    "panel_region_coverage": (discovery.panel_region_coverage, discovery.PANEL_REGION_COVERAGE_SQL),
    "discovery_events": (discovery.discovery_events, discovery.DISCOVERY_EVENTS_SQL),
    "discovery_rollup": (discovery.discovery_rollup, discovery.DISCOVERY_ROLLUP_SQL),
    "discovery_tracker_run": (discovery.discovery_tracker_run, discovery.TRACKER_EVENTS_SQL),
    "event_type_counts": (discovery.event_type_counts, discovery.EVENT_TYPE_COUNTS_SQL),
    "placement_state": (discovery.placement_state, discovery.PLACEMENT_STATE_SQL),
    "discovery_summary": (discovery.discovery_summary, discovery.DISCOVERY_SUMMARY_SQL),
    "archive_import_run": (archive.archive_import_run, archive.ARCHIVE_IMPORT_SQL),
    "full_catalog_run": (catalog.full_catalog_run, catalog.FULL_CATALOG_SQL),
    "storefront_exposure": (discovery.storefront_exposure, discovery.STOREFRONT_EXPOSURE_SQL),
    "ccu_surges": (timeseries.ccu_surges, timeseries.CCU_SURGES_SQL),
    "ccu_backfill_run": (timeseries.ccu_backfill_run, timeseries.CCU_BACKFILL_SQL),
    "placement_history": (discovery.placement_history, discovery.PLACEMENT_HISTORY_SQL),
    "stale_placement_replay": (discovery.stale_placement_replay, discovery.STALE_PLACEMENT_REPLAY_SQL),
    "featuring_ccu_lift": (timeseries.featuring_ccu_lift, timeseries.FEATURING_CCU_LIFT_SQL),
    "zero_aware_ccu_averages": (timeseries.zero_aware_ccu_averages, timeseries.ZERO_AWARE_CCU_AVERAGES_SQL),
    "genre_player_hours": (timeseries.genre_player_hours, timeseries.GENRE_PLAYER_HOURS_SQL),
    "catalog_consistency_audit": (quality.catalog_consistency_audit, quality.CATALOG_CONSISTENCY_AUDIT_SQL),
    "map_summary_patch": (discovery.map_summary_patch, discovery.MAP_SUMMARY_PATCH_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_dir, folder_name, name):
    folder = f"{data_dir}/{folder_name}"
    job, sql = JOBS[name]
    problem = compare.diff(job(spark, folder), compare.duck(folder), sql)
    assert problem == "", problem
