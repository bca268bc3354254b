"""Row deduplication: one survivor per key, runs, buckets and content.

Survivors are chosen with ``row_number`` over a window ordered by the
caller's version columns. Spark plans a filter ``row_number <= n`` as a
partial ``WindowGroupLimit`` before the shuffle, so each map task sends at
most ``n`` rows per key: a key holding a third of the table costs no more
shuffle than any other. Plain ``dropDuplicates`` keeps an arbitrary row and
is only used where every candidate is an identical copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dedupkit.functions.ordering import newest_first, oldest_first
from dedupkit.functions.text import text_form
from dedupkit.session import checkpointed

_RN = "__rn"


def _cols(cs: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows of the table, or of a projection of it.

    Runs as a hash aggregate with map-side combine, so repeated rows are
    collapsed before they are shuffled.
    """
    return (df.select(*cols) if cols else df).distinct()


def keep_top(df: DataFrame, keys: Sequence[str | Column], by: Sequence[Column], n: int = 1, rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each key under the sort order ``by``.

    ``by`` is a list of sort expressions, for example
    ``[F.col("version").desc_nulls_last(), F.col("change_id").desc()]``.
    NULL keys form one group. With ``rank_col`` the rank (1 = first) is kept.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*by)
    ranked = df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) <= n)
    if rank_col:
        return ranked.withColumnRenamed(_RN, rank_col)
    return ranked.drop(_RN)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Newest row per key: highest ``order`` values, a NULL losing to any value."""
    return keep_top(df, keys, newest_first(order))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Oldest row per key: lowest ``order`` values, a NULL losing to any value."""
    return keep_top(df, keys, oldest_first(order))


def keep_n(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int) -> DataFrame:
    """Newest ``n`` rows per key."""
    return keep_top(df, keys, newest_first(order), n)


def current_rows(df: DataFrame, keys: Sequence[str], by: Sequence[Column], deleted: str | Column) -> DataFrame:
    """Newest row per key, leaving out keys whose newest row is a tombstone.

    The tombstone test runs after the survivor is chosen: filtering first
    would let an older live version stand in for a deleted key.
    """
    flag = F.col(deleted) if isinstance(deleted, str) else deleted
    return keep_top(df, keys, by).where(~F.coalesce(flag, F.lit(False)))


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str | Column],
    by: Sequence[Column],
    value: Column,
    out: str,
    split: Column | None = None,
    direction: str = "previous",
) -> DataFrame:
    """Add ``out``: ``value`` of the previous (or next) row of the same key.

    Without ``split`` this is ``lag``/``lead`` over a window on the key, so
    all rows of one key meet in one task. With ``split``, a bucket that never
    decreases along ``by`` (for example the hour of the first order column),
    the window runs per (key, bucket), spreading a hot key over many tasks
    (a NULL bucket must hold the rows that sort last).
    Rows at a bucket edge then take their neighbor from the nearest non-empty
    bucket, found over a small table with one row per (key, bucket).
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    shift = F.lag if direction == "previous" else F.lead
    key_cols = _cols(keys)
    if split is None:
        w = Window.partitionBy(*key_cols).orderBy(*by)
        return df.withColumn(out, shift(value).over(w))

    # The bucket is wrapped in a struct: never NULL itself, equal for NULL
    # buckets, and one column, so the window's hash partitioning on
    # (key, bucket) is reused by the join below without a second shuffle.
    b, v, edge, k = "__bucket", "__value", "__edge", "__key"
    w = Window.partitionBy(F.col(k), F.col(b)).orderBy(*by)
    local = (
        df.withColumn(k, F.struct(*key_cols))
        .withColumn(b, F.struct(split.alias("s")))
        .withColumn(v, F.struct(value.alias("v")))
        .withColumn(out, shift(F.col(v)).over(w))
        # The row at the far edge of its bucket carries its value across.
        .withColumn(edge, (F.lead(F.lit(1)) if direction == "previous" else F.lag(F.lit(1))).over(w).isNull())
    )
    # NULL buckets sort last, as NULL order values do in an ascending ``by``.
    bucket_value = F.col(b).getField("s")
    carry_w = Window.partitionBy(k).orderBy(
        bucket_value.asc_nulls_last() if direction == "previous" else bucket_value.desc_nulls_first()
    )
    carry = (
        local.where(F.col(edge))
        .select(k, b, F.col(v).alias("__edge_value"))
        .withColumn("__carry", F.lag("__edge_value").over(carry_w))
        .select(k, b, "__carry")
    )
    joined = local.join(carry, [k, b], "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.col("__carry")).getField("v")).drop(k, b, v, edge, "__carry")

def drop_repeats(
    df: DataFrame,
    keys: Sequence[str | Column],
    by: Sequence[Column],
    cols: Sequence[str],
    split: Column | None = None,
    previous_col: str | None = None,
) -> DataFrame:
    """Keep the first row of each run of equal ``cols`` values within a key.

    A row survives when it is its key's first or differs (NULL equal to NULL)
    from the previous row. ``previous_col`` keeps the previous value when a
    single column is compared.
    """
    value = F.struct(*[F.col(c).alias(c) for c in cols])
    prev = "__prev"
    out = with_neighbor(df, keys, by, value, prev, split=split)
    # The previous struct is NULL only for a key's first row.
    out = out.where(F.col(prev).isNull() | ~F.col(prev).eqNullSafe(value))
    if previous_col:
        out = out.withColumn(previous_col, F.col(prev).getField(cols[0]))
    return out.drop(prev)


def dedup_in_bucket(df: DataFrame, keys: Sequence[str], by: Sequence[Column], ts: str, width: str, bucket_col: str = "bucket_start") -> DataFrame:
    """First row per key in each tumbling time bucket of ``width`` (e.g. '1 day'). Rows without a time share a bucket, NULL."""
    micros, wide = F.unix_micros(ts), F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{width}'"))
    with_bucket = df.withColumn(bucket_col, F.timestamp_micros(micros - F.pmod(micros, wide)))
    return keep_top(with_bucket, [*keys, bucket_col], by)


def dedup_by_content(df: DataFrame, col: str, by: Sequence[Column], normalize: bool = False) -> DataFrame:
    """One row per identical text (optionally ignoring case and white space).

    The group key is the SHA-256 of the text, so long texts are not carried
    through the window sort as keys. NULL texts form one group.
    """
    form = text_form(col) if normalize else F.col(col)
    return keep_top(df, [F.sha2(form, 256)], by)


def flag_duplicates(df: DataFrame, keys: Sequence[str], by: Sequence[Column], id_col: str, flag_col: str = "is_duplicate", survivor_col: str = "survivor_id") -> DataFrame:
    """Keep every row and add ``flag_col`` and the ``survivor_col`` of its key.

    The survivor of each key is chosen with a limited window (skew-safe), then
    joined back on the key; a hot key's rows are split by adaptive skew-join
    handling instead of meeting in one window task. Exactly one row per key is
    unflagged, even when the survivor has identical copies: copies are told
    apart by a number given to each row, which is stored with the rows so that
    both sides of the join see the same one whatever the input.
    """
    tag = "__tag"
    tagged = checkpointed(df.withColumn(tag, F.monotonically_increasing_id()))
    k = F.struct(*[F.col(c) for c in keys])
    winners = keep_top(tagged, keys, by).select(k.alias("__k"), F.col(id_col).alias(survivor_col), F.col(tag).alias("__win"))
    joined = tagged.withColumn("__k", k).join(winners, "__k", "left")
    flagged = joined.withColumn(flag_col, F.col(tag) != F.col("__win"))
    return flagged.select(*df.columns, flag_col, survivor_col)
