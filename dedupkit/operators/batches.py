"""Whole-batch replay detection by bag fingerprints.

A batch's content is the bag of its rows over the content columns. Each row
is hashed, and per batch the row count and two exact decimal sums of hash
slices form a fingerprint that ignores row order and counts multiplicity.
Batches with equal fingerprints hold equal bags; the smallest batch id of
each fingerprint is the original. Only one small row per batch is shuffled
by fingerprint, never the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dedupkit.functions.fingerprint import fingerprint_parts, row_fingerprint


def batch_fingerprints(df: DataFrame, batch_col: str, cols: Sequence[str]) -> DataFrame:
    """One row per batch: ``batch_col``, ``row_count`` and the bag fingerprint ``fp``."""
    lo, hi = fingerprint_parts(row_fingerprint(df, cols))
    return (
        df.select(F.col(batch_col), lo.alias("__lo"), hi.alias("__hi"))
        .groupBy(batch_col)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.sum("__lo").alias("__slo"),
            F.sum("__hi").alias("__shi"),
        )
        .withColumn("fp", F.struct("row_count", "__slo", "__shi"))
        .drop("__slo", "__shi")
    )


def replayed_batches(df: DataFrame, batch_col: str, cols: Sequence[str], original_col: str = "original_batch_id") -> DataFrame:
    """Batches whose content equals a batch with a smaller id, with the smallest such id."""
    fps = batch_fingerprints(df, batch_col, cols)
    w = Window.partitionBy("fp")
    return (
        fps.withColumn(original_col, F.min(batch_col).over(w))
        .where(F.col(batch_col) != F.col(original_col))
        .select(batch_col, original_col, "row_count")
    )


def drop_replayed_batches(df: DataFrame, batch_col: str, cols: Sequence[str]) -> DataFrame:
    """Every row of every batch that is not a replay of a batch with a smaller id."""
    fps = batch_fingerprints(df, batch_col, cols)
    kept = fps.groupBy("fp").agg(F.min(batch_col).alias(batch_col)).select(batch_col)
    return df.join(kept, batch_col, "left_semi").select(*df.columns)
