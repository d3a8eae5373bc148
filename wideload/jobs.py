"""The jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wideload.plans import current, faults, messages, outputs, reports_warehouse, serving, streams, warehouse

Job = Callable[[SparkSession, str], DataFrame]


def _public_jobs(module, names: list[str]) -> dict[str, Job]:
    return {n: getattr(module, n) for n in names}


JOBS: dict[str, Job] = {
    **_public_jobs(messages, [
        "classify_messages", "reject_reason_counts", "parse_report_keys", "report_cell_writes",
        "report_id_form_audit", "vin_format_audit", "message_key_mismatch", "hot_vehicle_share",
        "shared_report_ids", "approx_daily_vehicles", "approx_heavy_vehicles", "payload_size_profile",
        "daily_accepted_volume", "quarantine_by_partition", "redelivery_audit", "correction_history",
        "vehicle_last_report", "vehicle_diagnostic_sessions", "report_time_parse_audit",
        "upload_lag_quantiles", "late_report_share", "payload_member_profile", "reject_reason_trend",
    ]),
    **_public_jobs(current, [
        "current_report_cells", "encoded_report_cells", "report_dtc_flatten", "dtc_code_frequency",
        "top_fault_codes", "dtc_cooccurrence", "vehicle_last_position", "vehicle_wide_rows",
        "wide_row_width_profile", "orphan_fault_events", "vehicle_fault_episodes",
    ]),
    **_public_jobs(serving, [
        "serving_latest_versions", "serving_change_set", "merged_vehicle_wide_rows", "lookup_vehicle_reports",
    ]),
    **_public_jobs(outputs, [
        "reject_quarantine", "stage_tap_audit", "cell_json_messages", "write_cells_table", "search_bulk_export",
        "upsert_messages_into_serving", "relational_append_export", "warehouse_table_load",
        "load_partition_to_cells", "replay_quarantine", "user_writer_table_load",
    ]),
    **_public_jobs(streams, [
        "report_stream_ingest", "hourly_reject_rates_stream", "stream_dedup_redeliveries",
        "stream_vehicle_activity_windows", "stream_upsert_serving",
        "user_function_report_stream", "stream_silent_vehicles",
    ]),
    **_public_jobs(reports_warehouse, [
        "publish_reports_to_warehouse", "fault_events_with_reports", "fault_events_as_of_report",
        "publish_vehicle_records",
    ]),
    **_public_jobs(faults, [
        "fault_events_daily_summary", "fault_code_counts", "fault_events_dedup", "fault_partition_inventory",
        "read_day_partition", "read_day_region_partition", "read_partition_specs",
    ]),
    **_public_jobs(warehouse, [
        "table_row_count", "table_row_text", "result_id_conflicts", "result_rows_quality_profile",
    ]),
}
