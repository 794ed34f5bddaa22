"""Structured Streaming jobs over landing folders of arriving raw files.

Every job reads a folder of Parquet files with the table's declared schema
(never inferred), keeps its progress and state in a checkpoint folder, runs
with ``trigger(availableNow=True)`` -- process what has arrived, then stop --
and can be started again later: the checkpoint makes each file count exactly
once across stops and restarts.
"""

from subscription_warehouse.streaming.jobs import (
    ingest_available,
    ingest_raw_stream,
    stream_dedup_charges,
    stream_latest_user,
    stream_load_counts_by_hour,
    stream_revenue_by_plan,
)

__all__ = [
    "ingest_available", "ingest_raw_stream", "stream_dedup_charges", "stream_latest_user",
    "stream_load_counts_by_hour", "stream_revenue_by_plan",
]
