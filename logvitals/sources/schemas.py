"""Schema definitions for the inputs and warehouse layers."""

DELIVERIES = "channel_id bigint, offset_token string, service_tag string, raw_payload string, landed_at timestamp"

EVENT_BODY = """
    event_ts timestamp, service string, log_level string, status_code int, latency_ms bigint,
    endpoint string, region string, trace_id string, dependency string, message string
"""

SILVER = f"event_id string, {EVENT_BODY}, landed_at timestamp"

GOLD = """
    service string, minute_bucket timestamp, request_count bigint, error_count bigint,
    error_rate double, p95_latency_ms double
"""
GOLD_KEY = ("service", "minute_bucket")

EVENT_CHANGES = f"change_seq bigint, event_id string, op string, changed_at timestamp, new_row struct<{EVENT_BODY}>"

BROKER_RECORDS = """
    partition_id bigint, record_offset bigint, topic string, record_key binary, record_value binary,
    schema_id bigint, appended_at timestamp
"""

INPUTS = {
    "log_deliveries": DELIVERIES,
    "event_changes": EVENT_CHANGES,
    "broker_records": BROKER_RECORDS,
    "channel_reports": """
        channel_id bigint, reported_at timestamp, sent bigint, append_errors bigint,
        committed_offset_token string, rows_error_count bigint
    """,
    "payload_rules": """
        schema_id bigint, field_name string, json_type string, is_required boolean,
        allowed_values array<string>, min_value double, max_value double
    """,
    "metric_requests": """
        request_id bigint, asked_at timestamp, metric_terms array<string>, dimension_terms array<string>,
        services array<string>, window_minutes int
    """,
    "minute_reviews": """
        review_id bigint, service string, minute_bucket timestamp, verdict string, reviewed_at timestamp
    """,
    "alert_rules": "rule_id bigint, service string, fact_name string, threshold double, for_minutes int",
    "assistant_figures": """
        request_id bigint, service string, minute_bucket timestamp, metric_name string, metric_value double
    """,
}
