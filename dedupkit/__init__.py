"""dedupkit: deduplication and distinct counting for Spark tables and streams.

The library is a set of plain ``DataFrame -> DataFrame`` operators built from
Spark's DataFrame API, plus ready-made jobs over an at-least-once event feed,
an account change feed, device status reports and summing counters.

Layout:

* ``dedupkit.functions``  column expressions (normalization, fingerprints)
* ``dedupkit.operators``  row deduplication, set operations, aggregations,
  joins and graph resolution
* ``dedupkit.sources``    readers and idempotent writers
* ``dedupkit.streaming``  Structured Streaming deduplication
* ``dedupkit.plans``      named jobs over concrete tables
"""

from dedupkit.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
__version__ = "0.1.0"
