"""Readers and idempotent writers."""

from dedupkit.sources.batches import (
    append_batches,
    append_once,
    committed_attempts,
    compact_log,
    read_committed,
    read_compacted,
)
from dedupkit.sources.landing import read_json_lines
from dedupkit.sources.snapshots import compact
from dedupkit.sources.tables import SCHEMAS, read_table, schema_of, table

__all__ = [
    "SCHEMAS",
    "append_batches",
    "append_once",
    "committed_attempts",
    "compact",
    "compact_log",
    "read_committed",
    "read_compacted",
    "read_json_lines",
    "read_table",
    "schema_of",
    "table",
]
