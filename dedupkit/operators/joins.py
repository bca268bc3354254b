"""Incremental loads and upserts by key.

Keys are compared NULL-safe by joining on a struct of the key columns: a
struct is never NULL, its fields compare NULL equal to NULL, and it stays a
plain equi-join key that Spark can hash-partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dedupkit.operators.rows import keep_top

_K = "__key"


def key_struct(keys: Sequence[str]) -> Column:
    return F.struct(*[F.col(k) for k in keys])


def new_rows(incoming: DataFrame, existing: DataFrame, keys: Sequence[str], by: Sequence[Column]) -> DataFrame:
    """The first row by ``by`` of each incoming key the existing table lacks.

    ``existing`` is projected to its keys before the anti join, so only key
    columns are shuffled from the stored side; Spark's adaptive planner picks
    a broadcast only when that projection is measured to be small.
    """
    stored = existing.select(key_struct(keys).alias(_K)).distinct()
    fresh = incoming.withColumn(_K, key_struct(keys)).join(stored, _K, "left_anti").drop(_K)
    return keep_top(fresh, keys, by)


def upsert(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], by: Sequence[Column]) -> DataFrame:
    """Apply changes to a snapshot: per key the first row by ``by`` wins.

    A union followed by a limited window stands in for a full outer join, so
    the higher version wins whatever order the changes arrive in, and
    applying the same changes again is a no-op. Tombstones stay as rows.
    """
    return keep_top(snapshot.unionByName(changes, allowMissingColumns=True), keys, by)
