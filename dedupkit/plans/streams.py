"""Streaming jobs over landed feeds.

Every job reads a folder of landed Parquet files as a file stream
with the feed's declared schema and keeps its progress and state in a
checkpoint folder, so it can be stopped at any point and started again
without losing or repeating work. ``run_*`` processes everything available
now and stops; calling it again with the same checkpoint resumes.

Outputs are append-only: a file sink (exactly-once through its metadata
log) for jobs that only emit new rows, and a ``foreachBatch`` log keyed by
the micro-batch id for jobs that emit updates. ``*_result`` functions read an
output and resolve it to the job's current answer with the same order or
merge the job uses, so replayed micro-batches never change the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dedupkit.functions.text import normalized_token
from dedupkit.functions.time import utc_hour_start
from dedupkit.operators import aggregates as agg
from dedupkit.operators import rows
from dedupkit.plans import accounts as acc
from dedupkit.plans import actions as act
from dedupkit.plans import devices as dev
from dedupkit.sources.batches import read_committed
from dedupkit.sources.tables import ACCOUNT_VERSIONS_DDL, DEVICE_STATUS_DDL, EVENTS_DDL, USER_ACTIONS_DDL, table
from dedupkit.streaming import (
    append_log, latest_totals, prefer_rocksdb_state, run_available, running_totals, stream_dedup, stream_distinct_sketches, stream_latest,
)


def read_stream(spark: SparkSession, source: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream over ``source`` with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _file_sink(sdf: DataFrame, out: str, checkpoint: str) -> None:
    prefer_rocksdb_state(sdf.sparkSession)
    run_available(sdf.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def _log_sink(sdf: DataFrame, out: str, checkpoint: str, mode: str = "append", prepare=None) -> None:
    prefer_rocksdb_state(sdf.sparkSession)
    run_available(sdf.writeStream.outputMode(mode).foreachBatch(append_log(out, prepare)), checkpoint)


# ---------------------------------------------------------------- dropping redeliveries


def run_dedup_actions(spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "1 hour", max_files: int | None = None) -> None:
    """Drop redelivered copies of each action id within an event-time delay.

    State of an action id expires once the watermark passes its event time
    plus ``delay``; rows older than the watermark are dropped as late.
    """
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files)
    _file_sink(stream_dedup(sdf, ["action_id"], "event_ts", delay, always_timed=True), out, checkpoint)


def run_dedup_actions_unbounded(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Drop redelivered copies of each action id, keeping state for the stream's life."""
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files)
    _file_sink(stream_dedup(sdf, ["action_id"]), out, checkpoint)


def run_dedup_device_reports(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Drop redelivered device reports by report id, keeping state for the stream's life."""
    sdf = read_stream(spark, source, DEVICE_STATUS_DDL, max_files)
    _file_sink(stream_dedup(sdf, ["report_id"]), out, checkpoint)


def run_dedup_events(spark: SparkSession, source: str, out: str, checkpoint: str, delay: str = "31 days", max_files: int | None = None) -> None:
    """Deduplicate an event stream by event id, with ``ts`` read as UTC event time."""
    sdf = read_stream(spark, source, EVENTS_DDL, max_files).withColumn("__event_time", F.col("ts").cast("timestamp"))
    deduped = stream_dedup(sdf, ["event_id"], "__event_time", delay).drop("__event_time")
    _file_sink(deduped, out, checkpoint)


def run_dedup_per_hour(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Pass the first-arriving action per user, action type and UTC hour of event time."""
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files).select(
        "user_id",
        normalized_token("action").alias("action"),
        utc_hour_start("event_ts").alias("hour_start"),
        "action_id",
        "event_ts",
        "site_id",
    )
    _file_sink(stream_dedup(sdf, ["user_id", "action", "hour_start"]), out, checkpoint)


def file_sink_result(spark: SparkSession, out: str, schema: str | None = None) -> DataFrame:
    """Rows committed by a file sink (its metadata log excludes partial writes)."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(out)


# ---------------------------------------------------------------- exactly-once ingest


def run_ingest_actions(spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Append every micro-batch of the action stream to a batch table exactly once."""
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files)
    _log_sink(sdf, table_path, checkpoint)


def ingest_actions_result(spark: SparkSession, table_path: str) -> DataFrame:
    return read_committed(spark, table_path, USER_ACTIONS_DDL)


# ---------------------------------------------------------------- merged tables


def run_clean_actions(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge each micro-batch into the deduplicated action table by action id.

    A micro-batch is first reduced to its earliest-received copy per action
    id and stored once under its batch token; the table's rows are the
    earliest-received copy over all stored micro-batches.
    """
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files)
    _log_sink(sdf, store, checkpoint, prepare=act.dedupe_actions)


def clean_actions_result(spark: SparkSession, store: str) -> DataFrame:
    return act.dedupe_actions(read_committed(spark, store, USER_ACTIONS_DDL))


def run_upsert_accounts(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Merge each micro-batch of account changes, reduced to its newest row per account."""
    sdf = read_stream(spark, source, ACCOUNT_VERSIONS_DDL, max_files)
    _log_sink(sdf, store, checkpoint, prepare=acc.newest_versions)


def upsert_accounts_result(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """The stored snapshot with every merged micro-batch applied, the higher version winning."""
    return acc.apply_feed(table(spark, data_dir, "account_snapshot"), read_committed(spark, store, ACCOUNT_VERSIONS_DDL))


def run_revenue(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the earliest-received copy per action id of each micro-batch, for revenue."""
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files).select(
        "action_id", "batch_id", "received_ts", "site_id", "event_ts", "action", "amount", "currency"
    )
    _log_sink(sdf, store, checkpoint, prepare=act.dedupe_actions)


def revenue_result(spark: SparkSession, store: str) -> DataFrame:
    schema = "action_id bigint, batch_id string, received_ts timestamp, site_id bigint, event_ts timestamp, action string, amount decimal(12,2), currency string"
    return act.purchase_revenue(act.dedupe_actions(read_committed(spark, store, schema)))


# ---------------------------------------------------------------- stateful aggregates


def run_latest_device_status(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Maintain the newest report per device (one state row per device), emitting updates."""
    sdf = read_stream(spark, source, DEVICE_STATUS_DDL, max_files)
    latest = stream_latest(sdf, ["device_id"], ["reported_ts", "seq", "report_id"]).select("row.*")
    _log_sink(latest, store, checkpoint, mode="update")


def latest_device_status_result(spark: SparkSession, store: str) -> DataFrame:
    return rows.keep_top(read_committed(spark, store, DEVICE_STATUS_DDL), ["device_id"], dev.newest())


_SKETCH_LOG = "window_start timestamp, window_end timestamp, sketch binary"


def run_distinct_users_hourly(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None) -> None:
    """Exact distinct users per event-time hour; every row counts however late.

    The state holds each (hour, user) pair once (RocksDB, never expired, so
    late rows still count), and each pair is emitted once to a file sink.
    Counting pairs per hour gives the exact answer without keeping a set of
    users per window in one state row.
    """
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files).select(
        utc_hour_start("event_ts").alias("window_start"), "user_id"
    )
    _file_sink(stream_dedup(sdf, ["window_start", "user_id"]), out, checkpoint)


def distinct_users_hourly_result(spark: SparkSession, out: str) -> DataFrame:
    pairs = file_sink_result(spark, out)
    return pairs.groupBy("window_start").agg(F.count("user_id").alias("distinct_users")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "distinct_users"
    )


def run_site_reach(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the exact number of distinct users per site, brought up to date by every micro-batch.

    The state holds each (site, user) pair once, for the stream's whole life,
    so each user counts on arrival, once, however late. Sites seen only
    with anonymous actions have 0 users.
    """
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files).select("site_id", "user_id")
    prefer_rocksdb_state(spark)
    pairs = stream_dedup(sdf, ["site_id", "user_id"])
    run_available(pairs.writeStream.foreachBatch(running_totals(store, "site_id", "user_id")), checkpoint)


def site_reach_result(spark: SparkSession, store: str) -> DataFrame:
    return latest_totals(spark, store, "site_id bigint, total bigint").withColumnRenamed("total", "distinct_users")


def run_approx_distinct_users_hourly(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Estimated distinct users per event-time hour, one HLL sketch of state per window."""
    sdf = read_stream(spark, source, USER_ACTIONS_DDL, max_files)
    sketches = stream_distinct_sketches(sdf, "event_ts", "1 hour", "user_id", lg_k=14).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "sketch"
    )
    _log_sink(sketches, store, checkpoint, mode="update")


def approx_distinct_users_hourly_result(spark: SparkSession, store: str) -> DataFrame:
    return agg.merge_sketches(read_committed(spark, store, _SKETCH_LOG), ["window_start", "window_end"], estimate_col="estimated_users")


# ---------------------------------------------------------------- status changes


_REPORT_LOG = "device_id bigint, report_id bigint, seq bigint, reported_ts timestamp, status string"


def run_device_status_changes(spark: SparkSession, source: str, store: str, checkpoint: str, max_files: int | None = None) -> None:
    """Store the device reports from which status changes are derived when read.

    A late report can add a change or take one back between reports that
    arrived before it, so no change is final when its micro-batch runs.
    """
    sdf = read_stream(spark, source, DEVICE_STATUS_DDL, max_files).select("device_id", "report_id", "seq", "reported_ts", "status")
    _log_sink(sdf, store, checkpoint)


def device_status_changes_result(spark: SparkSession, store: str) -> DataFrame:
    """Reports whose status differs from the device's previous report, whatever order they arrived in."""
    return dev.status_changes(read_committed(spark, store, _REPORT_LOG))
