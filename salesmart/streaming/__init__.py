"""Structured Streaming jobs over landed sales.

Each function takes a streaming DataFrame (any file, table or message
source), runs what is available (``availableNow``) and stops, and can be
started again from its checkpoint: files already processed are not read
again and every output is written exactly once. Stateless loads use the
file sink and its commit log. Stateful logic that Spark's built-in streaming
operators cannot express exactly (first arrival by load order) runs in
``foreachBatch``, where each micro-batch overwrites only its own epoch
partition, so a replayed epoch replaces rather than repeats its output.
"""

from salesmart.streaming.corrections import corrected_revenue_stream, corrected_revenue_totals
from salesmart.streaming.jobs import (
    daily_revenue_totals,
    dedup_stream,
    first_arrivals,
    ingest_stream,
    late_dropping_daily_totals,
    quality_counts_stream,
    read_epochs,
    revenue_stream,
    watermarked_daily_totals,
)

__all__ = [
    "corrected_revenue_stream",
    "corrected_revenue_totals",
    "daily_revenue_totals",
    "dedup_stream",
    "first_arrivals",
    "ingest_stream",
    "late_dropping_daily_totals",
    "quality_counts_stream",
    "read_epochs",
    "revenue_stream",
    "watermarked_daily_totals",
]
