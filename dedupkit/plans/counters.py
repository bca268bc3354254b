"""Summing merges of traffic counters inserted in blocks (``counter_blocks``).

Counters of one (site, day, path) arrive spread over many inserted blocks
and are summed by a merge. A block inserted twice repeats all of its rows;
the ``_once`` merge counts each row of a block once, and the audit reports
the blocks that were repeated and by how many hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.plans.common import write_result
from dedupkit.sources.tables import table

COUNTER_KEY = ["site_id", "day", "path"]
BLOCK_COLUMNS = ["block_name", "site_id", "day", "path", "hits", "bytes", "revenue"]


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counter rows of every inserted block, read with their declared schema."""
    return table(spark, data_dir, "counter_blocks")


def _sums(df: DataFrame, weight: str | None = None) -> list[F.Column]:
    def times(c: str) -> F.Column:
        return F.col(c) * F.col(weight) if weight else F.col(c)

    return [
        F.sum(times("hits")).cast("long").alias("hits"),
        F.sum(times("bytes")).cast("long").alias("bytes"),
        F.sum(times("revenue").cast("decimal(38,2)")).cast("decimal(38,2)").alias("revenue"),
    ]


def merge_counters(df: DataFrame) -> DataFrame:
    """One row per (site, day, path): exact sums, distinct blocks and input rows."""
    return df.groupBy(*COUNTER_KEY).agg(
        *_sums(df),
        F.count_distinct("block_name").alias("blocks"),
        F.count(F.lit(1)).alias("row_count"),
    )


def merge_counter_blocks(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Summing merge over all blocks, written as a merged table."""
    return write_result(merge_counters(blocks(spark, data_dir)), "merged_counters", out)


def merge_counter_blocks_once(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Summing merge that counts each row of a block once, written as a merged table.

    Rows equal in all columns within a block are collapsed by a map-side
    combined distinct before the merge, so a re-inserted block adds nothing.
    """
    once = blocks(spark, data_dir).select(*BLOCK_COLUMNS).distinct()
    merged = merge_counters(once).drop("row_count")
    return write_result(merged, "merged_counters_once", out)


def reinserted_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks holding repeated rows, with the hits a summing merge would double count."""
    copies = blocks(spark, data_dir).groupBy(*BLOCK_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_block = copies.groupBy("block_name").agg(
        F.sum("copies").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("hits") * (F.col("copies") - 1)).cast("long").alias("extra_hits"),
    )
    return per_block.where(F.col("row_count") > F.col("distinct_rows"))
