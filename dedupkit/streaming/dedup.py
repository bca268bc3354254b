"""Structured Streaming deduplication.

* ``stream_dedup`` drops redelivered rows by key: with a delay the state of
  a key expires once the watermark passes it and later copies count as new;
  without one the state grows for the stream's whole life.
* ``stream_latest`` keeps one state row per key, the newest by an order.
* ``stream_distinct_bitmaps`` / ``stream_distinct_sketches`` keep, per
  event-time window, a mergeable exact bitmap or HLL sketch as state.
* ``append_log`` is a ``foreachBatch`` sink that stores each micro-batch
  once under a token built from the query's and the micro-batch's id, so a micro-batch that
  is replayed after a crash is not stored twice.

Sinks that hold updates (latest rows, bitmaps, sketches, per-batch winners)
are append-only logs; their current value is resolved when read, by the
same order or merge that produced them, which makes replays and restarts
harmless and never rewrites stored files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dedupkit.session import ROCKSDB_STATE, STATE_PROVIDER_KEY
from dedupkit.sources.batches import append_once, committed_attempts, committed_attempts_for, read_committed

_STATE_TIME = "__state_time"
#: The event time that rows without one get in the state of their key: no watermark reaches it.
_NEVER = "timestamp_seconds(250000000000)"


def stream_dedup(sdf: DataFrame, keys: Sequence[str], ts: str | None = None, delay: str | None = None, always_timed: bool = False) -> DataFrame:
    """Drop redelivered rows of a stream by ``keys``.

    With ``ts`` and ``delay`` the first copy passes, state of a key expires
    when the watermark passes its event time plus the delay, and rows older
    than the watermark are dropped as late. Without them no row is late and
    the state of every key is kept. Rows without an event time are never late,
    and a key whose first copy has none is kept for good. Both kinds of rows
    share one state, so a key passes once whichever of its copies have a time.
    That takes a second pass over the source; with ``always_timed`` there is
    none, and a row without a time stops the query instead of being lost.
    """
    if ts and delay and always_timed:
        checked = F.coalesce(F.col(ts), F.raise_error(F.lit(f"a row has no {ts}")).cast("timestamp"))
        return sdf.withColumn(ts, checked).withWatermark(ts, delay).dropDuplicatesWithinWatermark(list(keys))
    if ts and delay:
        # Spark follows the slower of two watermarks. That of the untimed rows sees every row, so it is never the slower one.
        # Their filter names the watermarked column alone; on any other column Spark would filter before the watermark.
        timed = sdf.where(F.col(ts).isNotNull()).withColumn(_STATE_TIME, F.col(ts).cast("timestamp")).withWatermark(_STATE_TIME, delay)
        filled = sdf.withColumn(_STATE_TIME, F.coalesce(F.col(ts).cast("timestamp"), F.expr(_NEVER))).withWatermark(_STATE_TIME, delay)
        untimed = filled.where(F.col(_STATE_TIME) == F.expr(_NEVER))
        return timed.unionByName(untimed).dropDuplicatesWithinWatermark(list(keys)).drop(_STATE_TIME)
    return sdf.dropDuplicates(list(keys))


def stream_latest(sdf: DataFrame, keys: Sequence[str], order: Sequence[str], row_col: str = "row") -> DataFrame:
    """Per key the newest row by ``order`` (highest wins), one state row per key.

    The output has ``keys`` and ``row_col``, a struct with every column of the
    winning row; run it in update mode.
    """
    cols = [F.col(c) for c in sdf.columns]
    return sdf.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order])).alias(row_col))


def stream_distinct_bitmaps(sdf: DataFrame, ts: str, width: str, col: str) -> DataFrame:
    """Per tumbling window of ``ts``, exact bitmaps of the integer ``col``.

    One state row per (window, id bucket of 32768 ids), each a fixed-size
    bitmap, so the state of a window is bounded by its id range, not by its
    rows. Run in update mode; OR-merging emitted bitmaps gives the set.
    """
    c = F.col(col)
    return sdf.groupBy(F.window(ts, width).alias("window"), F.bitmap_bucket_number(c).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(c)).alias("bitmap")
    )


def stream_distinct_sketches(sdf: DataFrame, ts: str, width: str, col: str, lg_k: int = 12) -> DataFrame:
    """Per tumbling window of ``ts``, an HLL sketch of ``col`` (bounded state per window)."""
    return sdf.groupBy(F.window(ts, width).alias("window")).agg(F.hll_sketch_agg(F.col(col), lg_k).alias("sketch"))


def stream_distinct_count(
    sdf: DataFrame, col: str, ts: str, width: str, delay: str | None = None, exact: bool = False, rsd: float = 0.02
) -> DataFrame:
    """Distinct ``col`` per tumbling window of ``ts``.

    Estimated (``exact=False``): one HyperLogLog++ state per window, output
    ``window_start, window_end, estimate``; with ``delay`` the windows are
    watermarked and, in append mode, emitted once closed.

    Exact with ``delay``: each (window, value) pair is kept once until the
    watermark passes its window, then counted; in append mode every window is
    emitted once, when the watermark passes its end, as ``window_start,
    window_end, distinct_count``. Rows older than the watermark are late and
    dropped. Exact without ``delay``: no row is late and no state expires, so
    windows never close; the output is the stream of distinct
    ``(window_start, window_end, col)`` pairs, each emitted once, and counting
    a window's pairs (``count(col)``) gives its distinct count.
    """
    if delay:
        sdf = sdf.withWatermark(ts, delay)
    w = F.window(ts, width)
    if exact:
        if delay:
            pairs = sdf.select(w.alias("window"), F.col(col)).dropDuplicates(["window", col])
            return pairs.groupBy("window").agg(F.count(col).alias("distinct_count")).select(
                F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "distinct_count"
            )
        pairs = sdf.select(w.start.alias("window_start"), w.end.alias("window_end"), F.col(col))
        return pairs.dropDuplicates(["window_start", col])
    return sdf.groupBy(w.alias("window")).agg(F.approx_count_distinct(col, rsd).alias("estimate")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "estimate"
    )


def _run(batch: DataFrame) -> None:
    """Run a micro-batch whose rows are stored already: the state of its query has to be committed all the same."""
    batch.write.format("noop").mode("append").save()


def append_log(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None, prefix: str = "batch") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch once.

    Its token names the query, by the id that Spark keeps in the checkpoint,
    and the micro-batch. A replayed micro-batch is recognised after a restart,
    and queries with checkpoints of their own can share one store.
    ``prepare`` reduces a micro-batch before it is stored, for example to
    its winners per key.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not query:
            raise RuntimeError("append_log works as the foreachBatch function of a streaming query")
        if not append_once(rows, path, f"{prefix}-{query}-{batch_id:012d}"):
            _run(batch)

    return sink


def running_totals(path: str, by: str, col: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function keeping finished counts of non-NULL ``col`` per ``by``.

    Each micro-batch stores the totals up to and with it, made from those of
    the one before. A replayed micro-batch finds its totals stored and adds
    nothing. A store belongs to one query: another one, or the same with a new
    checkpoint, would count everything again and is refused.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        before = latest_token(spark, path)
        if before and not before.startswith(f"{query}-"):
            raise RuntimeError(f"{path} holds the totals of another query")
        token = f"{query}-{batch_id:012d}"
        if before and before >= token:
            _run(batch)
            return
        added = batch.groupBy(by).agg(F.count(col).alias("total"))
        if before:
            stored = spark.read.schema(added.schema).parquet(committed_attempts_for(spark, path, before)[before])
            added = stored.unionByName(added).groupBy(by).agg(F.sum("total").alias("total"))
        append_once(added, path, token)

    return sink


def latest_token(spark, path: str) -> str | None:
    """The last complete token of a store, in order of their names."""
    return max(committed_attempts(spark, path), default=None)


def latest_totals(spark, path: str, schema) -> DataFrame:
    """The totals that ``running_totals`` stored last: one row per group."""
    last = latest_token(spark, path)
    return spark.read.schema(schema).parquet(committed_attempts_for(spark, path, last)[last]) if last else spark.createDataFrame([], schema)


def read_log(spark, path: str, schema) -> DataFrame:
    """Everything stored by an ``append_log`` sink."""
    return read_committed(spark, path, schema)


_HDFS_STATE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark) -> None:
    """Keep stream state in RocksDB unless the session chose a provider.

    Deduplication state grows with the number of distinct keys; RocksDB keeps
    it on local disk and off the JVM heap, with incremental checkpoints. A
    restarted query keeps the provider recorded in its checkpoint.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, _HDFS_STATE) == _HDFS_STATE:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_STATE)


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Start a query that processes everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
