"""Structured Streaming versions of the order log and file loads."""

from tally.streaming.enrich import read_enriched_orders, start_enriched_orders
from tally.streaming.ingest import (
    CUSTOMER_PROFILE_SCHEMA,
    landed_order_text,
    start_order_text_ingest,
    start_profile_ingest,
)
from tally.streaming.order_log import (
    ORDER_LOG_SCHEMA,
    merge_latest_states,
    order_log_stream,
    read_daily_counts,
    read_late_counts,
    read_states,
    read_status_counts,
    start_daily_counts,
    start_latest_states,
    start_status_counts,
)
from tally.streaming.visits import event_stream, read_sessions, start_sessions
from tally.streaming.watch import profile_line_stream, read_profile_watch, start_profile_watch

__all__ = [
    "CUSTOMER_PROFILE_SCHEMA",
    "ORDER_LOG_SCHEMA",
    "event_stream",
    "landed_order_text",
    "merge_latest_states",
    "order_log_stream",
    "profile_line_stream",
    "read_daily_counts",
    "read_enriched_orders",
    "read_late_counts",
    "read_profile_watch",
    "read_sessions",
    "read_states",
    "read_status_counts",
    "start_daily_counts",
    "start_enriched_orders",
    "start_latest_states",
    "start_order_text_ingest",
    "start_profile_ingest",
    "start_profile_watch",
    "start_sessions",
    "start_status_counts",
]
