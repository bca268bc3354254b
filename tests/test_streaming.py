"""Stream deduplication on a small file stream delivered one file per micro-batch."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from dedupkit.operators import aggregates as agg
from dedupkit.operators import rows
from dedupkit.plans import streams
from dedupkit.sources.tables import DEVICE_STATUS_DDL
from dedupkit.streaming import (
    append_log, latest_totals, read_log, run_available, running_totals, stream_dedup, stream_distinct_bitmaps, stream_distinct_count, stream_latest,
)

SCHEMA = "k string, ts timestamp"
BATCHES = [
    [("a", "10:00"), ("a", "10:01"), ("b", "10:02")],
    [("a", "10:03"), ("c", "11:00")],
    [("d", "11:01")],
    [("e", "09:00"), ("a", "11:02")],
]


@pytest.fixture()
def source(spark):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    for i, batch in enumerate(BATCHES):
        df = spark.createDataFrame([(k, f"2024-01-01 {t}:00") for k, t in batch], "k string, ts string")
        df.select("k", F.to_timestamp("ts").alias("ts")).coalesce(1).write.parquet(f"{folder}/b{i}")
        time.sleep(0.05)
    return folder


def read(spark, source):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{source}/*")


def run_to_parquet(spark, sdf, mode="append"):
    base = tempfile.mkdtemp(prefix="stream-out-")
    out = os.path.join(base, "out")
    run_available(sdf.writeStream.format("parquet").option("path", out).outputMode(mode), os.path.join(base, "ck"))
    return spark.read.parquet(out)


def test_dedup_with_delay_expires_state(spark, source):
    out = run_to_parquet(spark, stream_dedup(read(spark, source), ["k"], "ts", "10 minutes"))
    assert sorted(r["k"] for r in out.collect()) == ["a", "a", "b", "c", "d"]


def test_dedup_of_timed_rows_reads_the_source_once(spark, source):
    sdf = stream_dedup(read(spark, source), ["k"], "ts", "10 minutes", always_timed=True)
    assert sdf._jdf.queryExecution().logical().toString().count("StreamingRelation") == 1
    assert sorted(r["k"] for r in run_to_parquet(spark, sdf).collect()) == ["a", "a", "b", "c", "d"]
    spark.createDataFrame([("x", None)], SCHEMA).write.parquet(f"{source}/b9")
    with pytest.raises(Exception, match="a row has no ts"):
        run_to_parquet(spark, stream_dedup(read(spark, source), ["k"], "ts", "10 minutes", always_timed=True))


def test_dedup_counts_timed_and_untimed_copies_of_a_key_together(spark):
    base = tempfile.mkdtemp(prefix="mixed-times-")
    day = lambda d: f"2026-03-{d:02d} 12:00:00"
    # One file a micro-batch: "a" and "b" have copies with and without a time, "c" comes back after its state expired, "late" is too late.
    waves = [[("a", None), ("b", day(1)), ("c", day(1))], [("a", day(2)), ("b", None), ("d", day(10))], [("e", day(11))],
             [("a", None), ("a", day(11)), ("c", day(11)), ("late", day(1)), ("f", None), ("f", None)]]
    for i, wave in enumerate(waves):
        spark.createDataFrame(wave, "k string, at string").select("k", F.to_timestamp("at").alias("ts")).coalesce(1).write.parquet(f"{base}/in/b{i}")
        time.sleep(0.05)
    sdf = spark.readStream.schema("k string, ts timestamp").option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
    got = run_to_parquet(spark, stream_dedup(sdf, ["k"], "ts", "1 day"))
    assert got.columns == ["k", "ts"]
    assert sorted(r["k"] for r in got.collect()) == ["a", "b", "c", "c", "d", "e", "f"]


def test_dedup_without_delay_keeps_every_key(spark, source):
    out = run_to_parquet(spark, stream_dedup(read(spark, source), ["k"]))
    assert sorted(r["k"] for r in out.collect()) == ["a", "b", "c", "d", "e"]


def test_latest_per_key(spark, source):
    base = tempfile.mkdtemp(prefix="stream-log-")
    latest = stream_latest(read(spark, source), ["k"], ["ts"]).select("row.*")
    run_available(latest.writeStream.outputMode("update").foreachBatch(append_log(f"{base}/log")), f"{base}/ck")
    final = rows.keep_top(read_log(spark, f"{base}/log", SCHEMA), ["k"], [F.col("ts").desc()])
    got = {r["k"]: r["ts"].strftime("%H:%M") for r in final.collect()}
    assert got == {"a": "11:02", "b": "10:02", "c": "11:00", "d": "11:01", "e": "09:00"}


def test_window_bitmaps_count_exactly_and_survive_restart(spark, source):
    base = tempfile.mkdtemp(prefix="stream-log-")
    sdf = read(spark, source).withColumn("uid", F.when(F.col("k") == "a", 1).when(F.col("k") == "b", 2).otherwise(3))
    bitmaps = stream_distinct_bitmaps(sdf, "ts", "1 hour", "uid").select(
        F.col("window.start").alias("window_start"), "bucket", "bitmap"
    )
    writer = bitmaps.writeStream.outputMode("update").foreachBatch(append_log(f"{base}/log"))
    run_available(writer, f"{base}/ck")
    run_available(writer, f"{base}/ck")
    merged = agg.merge_bitmaps(read_log(spark, f"{base}/log", "window_start timestamp, bucket bigint, bitmap binary"), ["window_start"])
    got = {r["window_start"].strftime("%H"): r["distinct_count"] for r in merged.collect()}
    assert got == {"09": 1, "10": 2, "11": 2}


def test_distinct_count_exact_pairs_and_estimate(spark, source):
    exact = run_to_parquet(spark, stream_distinct_count(read(spark, source), "k", "ts", "30 minutes", exact=True))
    counts = {r["window_start"].strftime("%H:%M"): r["n"] for r in exact.groupBy("window_start").agg(F.count("k").alias("n")).collect()}
    assert counts == {"09:00": 1, "10:00": 2, "11:00": 3}
    base = tempfile.mkdtemp(prefix="stream-out-")
    q = stream_distinct_count(read(spark, source), "k", "ts", "30 minutes")
    run_available(q.writeStream.format("memory").queryName("approx_windows").outputMode("complete"), os.path.join(base, "ck"))
    approx = {r["window_start"].strftime("%H:%M"): r["estimate"] for r in spark.table("approx_windows").collect()}
    assert approx == counts


def test_distinct_count_with_delay_emits_closed_windows_once(spark, source):
    out = run_to_parquet(spark, stream_distinct_count(read(spark, source), "k", "ts", "30 minutes", delay="10 minutes", exact=True))
    got = [(r["window_start"].strftime("%H:%M"), r["distinct_count"]) for r in out.collect()]
    assert got == [("10:00", 2)]


def test_late_reports_take_their_place_among_status_changes(spark):
    """Made-up reports: the second micro-batch holds only reports older than the first one's newest."""
    base = tempfile.mkdtemp(prefix="stream-changes-")
    for batch in ([(1, "10:00", "ok"), (4, "10:40", "ok")], [(2, "10:10", "down"), (3, "10:20", "down"), (1, "10:00", "ok")]):
        reports = spark.createDataFrame([(i, f"2024-01-01 {t}:00", s) for i, t, s in batch], "report_id bigint, ts string, status string")
        given = {"report_id": F.col("report_id"), "device_id": F.lit(7), "seq": F.col("report_id"), "reported_ts": F.col("ts"), "status": F.col("status")}
        fields = spark.createDataFrame([], DEVICE_STATUS_DDL).schema
        reports.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in fields)).coalesce(1).write.mode("append").parquet(f"{base}/in")
        streams.run_device_status_changes(spark, f"{base}/in", f"{base}/log", f"{base}/ck")
    changes = streams.device_status_changes_result(spark, f"{base}/log").orderBy("report_id").collect()
    assert [(r["report_id"], r["status"], r["previous_status"]) for r in changes] == [(1, "ok", None), (2, "down", "ok"), (4, "ok", "down")]


def forget_last_commit(checkpoint):
    """What a crash leaves between storing a micro-batch and committing it."""
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def test_replayed_micro_batches_of_stateful_queries_change_nothing(spark, source):
    base = tempfile.mkdtemp(prefix="stream-replay-")
    sdf = read(spark, source).withColumn("hour", F.date_trunc("hour", "ts"))
    pairs, latest = stream_dedup(sdf.select("hour", "k"), ["hour", "k"]), stream_latest(sdf.drop("hour"), ["k"], ["ts"]).select("row.*")
    for _ in range(2):
        run_available(pairs.writeStream.foreachBatch(running_totals(f"{base}/totals", "hour", "k")), f"{base}/ck1")
        run_available(latest.writeStream.outputMode("update").foreachBatch(append_log(f"{base}/log")), f"{base}/ck2")
        totals = latest_totals(spark, f"{base}/totals", "hour timestamp, total bigint").collect()
        assert {r["hour"].hour: r["total"] for r in totals} == {10: 2, 11: 3, 9: 1}
        assert read_log(spark, f"{base}/log", SCHEMA).count() == 7
        forget_last_commit(f"{base}/ck1")
        forget_last_commit(f"{base}/ck2")
    with pytest.raises(Exception, match="another query"):
        run_available(pairs.writeStream.foreachBatch(running_totals(f"{base}/totals", "hour", "k")), f"{base}/ck3")
