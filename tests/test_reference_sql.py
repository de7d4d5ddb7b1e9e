"""Each job against its reference SQL (DuckDB) on the sf0.01 tables and the odd tables."""

import pytest

from flowlens.plans import cells, reports, tables, tasks, traffic, weblog

from .oracle import assert_same

CASES = {
    "passages_between": (traffic.passages_between, traffic.PASSAGES_BETWEEN_SQL),
    "monitor_summary": (traffic.monitor_summary, traffic.MONITOR_SUMMARY_SQL),
    "monitor_health": (traffic.monitor_health, traffic.MONITOR_HEALTH_SQL),
    "health_totals": (traffic.health_totals, traffic.HEALTH_TOTALS_SQL),
    "top_monitors": (traffic.top_monitors, traffic.TOP_MONITORS_SQL),
    "top_monitor_passages": (traffic.top_monitor_passages, traffic.TOP_MONITOR_PASSAGES_SQL),
    "top_speeding_monitors": (traffic.top_speeding_monitors, traffic.TOP_SPEEDING_MONITORS_SQL),
    "cars_in_both": (traffic.cars_in_both, traffic.CARS_IN_BOTH_SQL),
    "car_trajectories": (traffic.car_trajectories, traffic.CAR_TRAJECTORIES_SQL),
    "route_prefix_counts": (traffic.route_prefix_counts, traffic.ROUTE_PREFIX_COUNTS_SQL),
    "route_conversion": (traffic.route_conversion, traffic.ROUTE_CONVERSION_SQL),
    "enrich_area": (traffic.enrich_area, traffic.ENRICH_AREA_SQL),
    "area_road_flow": (traffic.area_road_flow, traffic.AREA_ROAD_FLOW_SQL),
    "area_top_roads": (traffic.area_top_roads, traffic.AREA_TOP_ROADS_SQL),
    "salted_area_road_counts": (traffic.salted_area_road_counts, traffic.SALTED_AREA_ROAD_COUNTS_SQL),
    "top_speeds_per_monitor": (traffic.top_speeds_per_monitor, traffic.TOP_SPEEDS_PER_MONITOR_SQL),
    "cars_per_time_slot": (traffic.cars_per_time_slot, traffic.CARS_PER_TIME_SLOT_SQL),
    "passage_time_keys": (traffic.passage_time_keys, traffic.PASSAGE_TIME_KEYS_SQL),
    "unlisted_car_passages": (traffic.unlisted_car_passages, traffic.UNLISTED_CAR_PASSAGES_SQL),
    "parse_readings": (tables.parse_readings, tables.PARSE_READINGS_SQL),
    "monthly_extreme_days": (tables.monthly_extreme_days, tables.MONTHLY_EXTREME_DAYS_SQL),
    "monthly_temperature_runs": (tables.monthly_temperature_runs, tables.MONTHLY_TEMPERATURE_RUNS_SQL),
    "word_count": (tables.word_count, tables.WORD_COUNT_SQL),
    "secondary_sort_desc": (tables.secondary_sort_desc, tables.SECONDARY_SORT_DESC_SQL),
    "secondary_sort_asc": (tables.secondary_sort_asc, tables.SECONDARY_SORT_ASC_SQL),
    "cogroup_customer_orders": (tables.cogroup_customer_orders, tables.COGROUP_CUSTOMER_ORDERS_SQL),
    "zip_rows": (tables.zip_rows, tables.ZIP_ROWS_SQL),
    "two_level_aggregate": (tables.two_level_aggregate, tables.TWO_LEVEL_AGGREGATE_SQL),
    "apply_cell_mutations": (cells.apply_cell_mutations, cells.APPLY_CELL_MUTATIONS_SQL),
    "get_cells": (cells.get_cells, cells.GET_CELLS_SQL),
    "scan_cells": (cells.scan_cells, cells.SCAN_CELLS_SQL),
    "filter_cells": (cells.filter_cells, cells.FILTER_CELLS_SQL),
    "cells_to_rows": (cells.cells_to_rows, cells.CELLS_TO_ROWS_SQL),
    "parse_access_log": (weblog.parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    "decode_query_params": (weblog.decode_query_params, weblog.DECODE_QUERY_PARAMS_SQL),
    "clean_events": (weblog.clean_events, weblog.CLEAN_EVENTS_SQL),
    "key_and_merge_events": (
        lambda s, d: weblog.key_and_merge_events(s, d).select("s_time", "u_ud", "u_mid", "en", "n_merged"),
        weblog.KEY_AND_MERGE_COUNTS_SQL),
    "etl_audit": (weblog.etl_audit, weblog.ETL_AUDIT_SQL),
    "enrich_region": (weblog.enrich_region, weblog.ENRICH_REGION_SQL),
    "ip_range_lookup": (weblog.ip_range_lookup, weblog.IP_RANGE_LOOKUP_SQL),
    "ip_number_roundtrip": (weblog.ip_number_roundtrip, weblog.IP_NUMBER_ROUNDTRIP_SQL),
    "search_ip_ranges": (weblog.search_ip_ranges, weblog.SEARCH_IP_RANGES_SQL),
    "extract_custom_attributes": (weblog.extract_custom_attributes, weblog.EXTRACT_CUSTOM_ATTRIBUTES_SQL),
    "referrer_host": (weblog.referrer_host, weblog.REFERRER_HOST_SQL),
    "events_between": (
        lambda s, d: weblog.events_between(s, d).select("s_time", "en", "u_ud", "u_sd", "pl"),
        weblog.EVENTS_BETWEEN_COUNTS_SQL),
    "new_users": (weblog.new_users, weblog.NEW_USERS_SQL),
    "active_users": (weblog.active_users, weblog.ACTIVE_USERS_SQL),
    "active_members": (weblog.active_members, weblog.ACTIVE_MEMBERS_SQL),
    "new_members": (weblog.new_members, weblog.NEW_MEMBERS_SQL),
    "member_register_update": (weblog.member_register_update, weblog.MEMBER_REGISTER_UPDATE_SQL),
    "sessions": (weblog.sessions, weblog.SESSIONS_SQL),
    "hourly_active_users": (weblog.hourly_active_users, weblog.HOURLY_ACTIVE_USERS_SQL),
    "hourly_sessions": (weblog.hourly_sessions, weblog.HOURLY_SESSIONS_SQL),
    "hourly_session_length": (weblog.hourly_session_length, weblog.HOURLY_SESSION_LENGTH_SQL),
    "location_stats": (weblog.location_stats, weblog.LOCATION_STATS_SQL),
    "inbound_stats": (weblog.inbound_stats, weblog.INBOUND_STATS_SQL),
    "inbound_bounces": (weblog.inbound_bounces, weblog.INBOUND_BOUNCES_SQL),
    "view_depth_users": (weblog.view_depth_users, weblog.VIEW_DEPTH_USERS_SQL),
    "view_depth_sessions": (weblog.view_depth_sessions, weblog.VIEW_DEPTH_SESSIONS_SQL),
    "order_flow": (weblog.order_flow, weblog.ORDER_FLOW_SQL),
    "resolve_task_params": (tasks.resolve_task_params, tasks.RESOLVE_TASK_PARAMS_SQL),
    "unpack_fields": (traffic.unpack_fields, traffic.UNPACK_FIELDS_SQL),
    "task_road_flow": (tasks.task_road_flow, tasks.TASK_ROAD_FLOW_SQL),
    "period_active_users": (reports.period_active_users, reports.PERIOD_ACTIVE_USERS_SQL),
    "stats_inbound_report": (lambda s, d: reports.stats_inbound_report(s, d, "2026-03-16"), reports.STATS_INBOUND_REPORT_SQL),
    "area_journeys": (traffic.area_journeys, traffic.AREA_JOURNEYS_SQL),
    "page_report": (weblog.page_report, weblog.PAGE_REPORT_SQL),
    "order_attribution": (weblog.order_attribution, weblog.ORDER_ATTRIBUTION_SQL),
    "custom_event_counts": (weblog.custom_event_counts, weblog.CUSTOM_EVENT_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
