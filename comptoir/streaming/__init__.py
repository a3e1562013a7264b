"""Structured Streaming jobs with checkpointed, restartable, exactly-once sinks."""

from comptoir.streaming.jobs import (
    address_change_stream_merge,
    city_revenue_corrections,
    city_revenue_stream,
    invoice_stream_ingest,
    order_line_stream_dedup,
    order_stream_window_counts,
    orders_upsert_stream,
    word_count_stream,
    write_current_orders,
)
from comptoir.streaming.sinks import BucketMerge, DeliverOnce, PartialSums, UpdateLog, run_until_caught_up

__all__ = [
    "BucketMerge",
    "DeliverOnce",
    "PartialSums",
    "UpdateLog",
    "address_change_stream_merge",
    "city_revenue_corrections",
    "city_revenue_stream",
    "invoice_stream_ingest",
    "order_line_stream_dedup",
    "order_stream_window_counts",
    "orders_upsert_stream",
    "run_until_caught_up",
    "word_count_stream",
    "write_current_orders",
]
