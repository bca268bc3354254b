"""Aggregations over duplicates: counting, merging and distinct counting.

Everything here is a hash or sort aggregate with map-side partial
aggregation, so a hot key is combined on every map task before the shuffle.
Exact distinct counts are two-level aggregates (Spark expands
``count(DISTINCT x)`` into a group-by on ``(keys, x)`` first). Sketches and
bitmaps are storable partial states that merge without rereading the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def duplicate_groups(df: DataFrame, keys: Sequence[str], count_col: str = "copies") -> DataFrame:
    """Keys that occur more than once, with their number of rows. NULL keys group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def merge_duplicates(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]) -> DataFrame:
    """One row per key, combining measures: ``aggs`` maps output names to aggregate expressions."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])


def coalesce_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Per key, the newest non-NULL value of each column.

    ``order`` lists the version columns, compared as a struct (highest wins);
    wrap a column as ``F.coalesce(c, lit(<lowest>))`` upstream when NULL must
    rank lowest. A row competes for a column only if its value there is not
    NULL, so each column can come from a different version.
    """
    version = F.struct(*order)
    return df.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), version)).alias(c) for c in cols]
    )


def distinct_count(df: DataFrame, by: Sequence[str], cols: Sequence[str], rollup: bool = False, count_col: str = "distinct_count", level_col: str = "level") -> DataFrame:
    """Exact distinct count of non-NULL ``cols`` per group.

    With ``rollup`` the result adds subtotals along ``by`` and a grand total;
    ``level_col`` is ``grouping_id()`` and tells a subtotal from a NULL group.
    """
    counted = F.count_distinct(*_cols(cols)).alias(count_col)
    if rollup:
        return df.rollup(*by).agg(counted, F.grouping_id().cast("int").alias(level_col))
    return df.groupBy(*by).agg(counted)


def approx_distinct_count(df: DataFrame, by: Sequence[str], col: str, rsd: float = 0.02, count_col: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``col`` per group, in bounded memory."""
    return df.groupBy(*by).agg(F.approx_count_distinct(col, rsd).cast("double").alias(count_col))


def distinct_sketch(df: DataFrame, by: Sequence[str], col: str, lg_k: int = 12, sketch_col: str = "sketch") -> DataFrame:
    """A storable HLL sketch of non-NULL ``col`` per group (a binary column).

    Sketches built with the same ``lg_k`` merge exactly as if built together.
    Doubles are not accepted by the sketch; cast them to text or integers.
    """
    return df.groupBy(*by).agg(F.hll_sketch_agg(F.col(col), lg_k).alias(sketch_col))


def merge_sketches(df: DataFrame, by: Sequence[str], sketch_col: str = "sketch", estimate_col: str = "estimate") -> DataFrame:
    """Merge stored sketches per group and estimate the distinct count."""
    return df.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).cast("double").alias(estimate_col))


def distinct_bitmap(df: DataFrame, by: Sequence[str], col: str, bitmap_col: str = "bitmap", bucket_col: str = "bucket") -> DataFrame:
    """A storable exact set summary of integer ``col`` per group.

    Ids are split into buckets of 32768 (``bitmap_bucket_number``), and each
    (group, bucket) stores a fixed-size bitmap of the ids' bit positions.
    Merging ORs bitmaps of one bucket; counting sums bit counts over buckets.
    """
    c = F.col(col)
    # NULL ids fall into a NULL bucket with an empty bitmap, so groups without
    # any id still count 0 after merging.
    return df.groupBy(*by, F.bitmap_bucket_number(c).alias(bucket_col)).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(c)).alias(bitmap_col)
    )


def merge_bitmaps(df: DataFrame, by: Sequence[str], bitmap_col: str = "bitmap", bucket_col: str = "bucket", count_col: str = "distinct_count") -> DataFrame:
    """Merge stored bitmaps per group and count the distinct ids exactly."""
    per_bucket = df.groupBy(*by, bucket_col).agg(F.bitmap_or_agg(bitmap_col).alias(bitmap_col))
    return per_bucket.groupBy(*by).agg(F.sum(F.bitmap_count(bitmap_col)).cast("long").alias(count_col))


def distinct_values(df: DataFrame, by: Sequence[str], col: str, values_col: str = "values") -> DataFrame:
    """Sorted distinct non-NULL values per group, for groups with few distinct values.

    ``collect_set`` combines per map task, so a group with many repeated rows
    only ships its distinct values. A group whose values are all NULL gets an
    empty list.
    """
    return df.groupBy(*by).agg(F.sort_array(F.collect_set(col)).alias(values_col))


def dense_codes(df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """A dictionary giving each distinct non-NULL ``col`` value a dense integer code.

    Bitmaps cost 4 KB per 32768-id bucket, so sparse ids (say 64-bit account
    numbers) would fill one bucket each; dense codes pack them. Values are
    range-partitioned and numbered within each partition, so codes are dense
    per partition without a global sort in one task. The numbering depends
    on row order after a shuffle: write the dictionary before using it, and
    use one stored dictionary for all summaries that are merged together.
    """
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.repartitionByRange(col).select(col, F.monotonically_increasing_id().alias(code_col))


def extend_dense_codes(codes: DataFrame, df: DataFrame, col: str, code_col: str = "code") -> DataFrame:
    """The new entries for a stored ``dense_codes`` dictionary: values of ``df`` it lacks.

    Existing codes never change, so bitmaps built with the stored dictionary
    stay valid and mergeable. New values are numbered as in ``dense_codes``
    and shifted above the largest stored code; only that one number is
    read back to the driver. Append the result to the stored dictionary.
    """
    top = codes.agg(F.max(code_col)).first()[0]
    offset = 0 if top is None else top + 1
    values = df.select(col).where(F.col(col).isNotNull()).distinct().join(codes.select(col), col, "left_anti")
    numbered = values.repartitionByRange(col).select(col, F.monotonically_increasing_id().alias(code_col))
    return numbered.select(col, (F.col(code_col) + F.lit(offset)).alias(code_col))
