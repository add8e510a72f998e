"""Reference SQL for the jobs whose result plain SQL can state, keyed by job name.

Each statement reads the landed tables registered as views under their own
names and is kept beside its job; tests compare the job's output with it.
"""

from __future__ import annotations

from fleetlake.plans import garage, lake, messages, quality, running, service, streams


def oracle_queries() -> dict[str, str]:
    return {
        "running_buses_current": running.LATEST_MODEL_SQL,
        "running_history_enriched": running.ENRICHED_HISTORY_SQL,
        "region_running_totals": running.REGION_TOTALS_SQL,
        "company_running_totals": running.COMPANY_TOTALS_SQL,
        "uncatalogued_running_lines": running.DROPPED_LATEST_LINES_SQL,
        "latest_snapshot_time": running.LATEST_TIME_SQL,
        "latest_snapshot_filter": running.LATEST_ROWS_SQL,
        "typed_projection": running.MODEL_COLUMNS_SQL,
        "catalog_join": running.CATALOG_PAIRS_SQL,
        "region_join": running.CATALOG_REGIONS_SQL,
        "line_hourly_activity": running.HOURLY_ACTIVITY_SQL,
        "line_last_seen": running.LAST_SEEN_SQL,
        "snapshot_gaps": running.SNAPSHOT_GAPS_SQL,
        "lake_duplicate_rows": running.DUPLICATE_ROWS_SQL,
        "lake_partition_mismatch": running.MISFILED_ROWS_SQL,
        "hour_partition_columns": running.HOUR_FOLDERS_SQL,
        "hourly_snapshot_coverage": running.SNAPSHOT_COVERAGE_SQL,
        "line_daily_profile": running.DAILY_PROFILE_SQL,
        "stopped_bus_count": garage.PARKED_COUNTS_SQL,
        "company_areas_collect": garage.OPERATOR_AREAS_SQL,
        "area_list_to_text": garage.OPERATOR_AREAS_TEXT_SQL,
        "garage_region_rollup": garage.GARAGE_MODEL_SQL,
        "garage_company_attach": garage.RESPONSE_ENTRIES_SQL,
        "garage_attach_live": garage.ATTACHED_RESPONSES_SQL,
        "garage_region_totals": garage.PARKED_BY_REGION_SQL,
        "garage_lines_normalize": garage.NORMALISED_LINES_SQL,
        "payload_scan": lake.LANDED_RESPONSES_SQL,
        "company_directory_flatten": garage.DIRECTORY_ENTRIES_SQL,
        "garage_vehicles_flatten": garage.PARKED_VEHICLES_SQL,
        "running_model_quality": quality.RUNNING_QUALITY_SQL,
        "garage_model_quality": quality.GARAGE_QUALITY_SQL,
        "quality_report": quality.QUALITY_REPORT_SQL,
        "model_materialize": running.LATEST_MODEL_SQL,
        "external_table_refresh": lake.LAKE_ROWS_SQL,
        "lake_maintenance": lake.KEPT_HOURS_SQL,
        "hour_partition_scan": lake.CURRENT_HOUR_ROWS_SQL,
        "serving_view_refresh": lake.CURRENT_HOUR_MODEL_SQL,
        "bucketed_catalog_join": running.CATALOG_PAIRS_SQL,
        "dimension_csv_scan": lake.CATALOG_ROWS_SQL,
        "catalog_csv_append": lake.CATALOG_ROWS_SQL,
        "alias_json_scan": lake.ALIAS_ROWS_SQL,
        "message_stream_source": streams.MESSAGE_RECORDS_SQL,
        "message_stream_sink": streams.MESSAGE_KEY_VALUES_SQL,
        "hourly_lake_sink": streams.RELANDED_LAKE_SQL,
        "stream_window_count": streams.WINDOW_COUNTS_SQL,
        "stream_tumbling_count": garage.PARKED_COUNTS_SQL,
        "garage_parked_counts": garage.PARKED_COUNTS_SQL,
        "garage_buses_pipeline": garage.PARKED_COUNTS_SQL,
        "aggregate_lake_sink": garage.PARKED_COUNTS_SQL,
        "stream_batch_rollup": garage.OPERATOR_AREAS_SQL,
        "message_decode": messages.DECODED_MESSAGES_SQL,
        "running_message_parse": messages.PARSED_MESSAGES_SQL,
        "local_time_shift": messages.LOCAL_TIMES_SQL,
        "message_validity_summary": messages.HOURLY_VALIDITY_SQL,
        "lake_hour_backfill": messages.LATEST_HOUR_BACKFILL_SQL,
        "console_sink": streams.LINE_TOTALS_SQL,
        "operator_fleet_status": garage.FLEET_STATUS_SQL,
        "stream_watermark": garage.WATERMARKED_COUNTS_SQL,
        "check_not_null": quality.LAKE_NULLS_SQL,
        "check_accepted_values": quality.UNKNOWN_COLORS_SQL,
        "operator_bus_hours": service.BUS_HOURS_SQL,
        "line_service_alerts": service.SERVICE_ALERTS_SQL,
        "served_hours_history": service.CLOSING_HOURS_SQL,
        "lake_repair": service.REPAIRED_LAKE_SQL,
        "line_speed_hourly": service.LINE_SPEED_SQL,
        "line_bunching": service.LINE_BUNCHING_SQL,
        "line_operator_history": service.OPERATOR_PERIODS_SQL,
    }
