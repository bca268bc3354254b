"""Structured Streaming deduplication operators and exactly-once sinks."""

from dedupkit.streaming.dedup import (
    append_log,
    latest_totals,
    prefer_rocksdb_state,
    read_log,
    run_available,
    running_totals,
    stream_dedup,
    stream_distinct_bitmaps,
    stream_distinct_count,
    stream_distinct_sketches,
    stream_latest,
)

__all__ = [
    "append_log",
    "latest_totals",
    "prefer_rocksdb_state",
    "read_log",
    "run_available",
    "running_totals",
    "stream_dedup",
    "stream_distinct_bitmaps",
    "stream_distinct_count",
    "stream_distinct_sketches",
    "stream_latest",
]
