"""Compaction: rewrite a table as a snapshot with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from dedupkit.functions.ordering import newest_first
from dedupkit.operators.rows import keep_top
from dedupkit.sources.tables import read_table


def compact(
    spark: SparkSession,
    src: str,
    dst: str,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
    by: Sequence[Column] | None = None,
    fmt: str = "parquet",
    schema=None,
) -> DataFrame:
    """Write the newest row per key of ``src`` to ``dst`` and return the written snapshot.

    ``order`` names version columns (highest wins, NULL lowest); ``by`` gives
    sort expressions instead. Tombstones are kept as rows, so compacting
    never revives a deleted key. ``dst`` must be a new location: the input
    is never overwritten.
    """
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("compact writes to a new location; dst must differ from src")
    ranking = list(by) if by is not None else newest_first(order or [])
    snapshot = keep_top(read_table(spark, src, fmt, schema), keys, ranking)
    snapshot.write.mode("errorifexists").format(fmt).save(dst)
    return read_table(spark, dst, fmt, snapshot.schema)
