"""Exactly-once batch loads: retries, crashes, repeated deliveries and empty tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from dedupkit.sources.batches import append_batches, append_once, committed_attempts, read_committed

SCHEMA = "batch string, id int, val string"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_delivery_changes_nothing(spark):
    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.createDataFrame([("t1", 1, "a"), ("t1", 1, "a"), ("t2", 2, "b")], SCHEMA)
    assert append_batches(df, path, "batch") == ["t1", "t2"]
    assert append_batches(df, path, "batch") == []
    assert rows_of(read_committed(spark, path, SCHEMA)) == rows_of(df)


def test_crashed_token_is_rewritten(spark):
    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.createDataFrame([("t1", 1, "a"), ("t1", 2, "b"), ("t3", 3, "c")], SCHEMA)
    # A leftover of an interrupted write: rows without a completion marker.
    leftover = df.where("id = 1").withColumn("token", F.col("batch")).withColumn("attempt", F.lit("crashed"))
    leftover.write.partitionBy("token", "attempt").parquet(path, mode="append")
    assert read_committed(spark, path, SCHEMA).count() == 0
    assert sorted(append_batches(df, path, "batch")) == ["t1", "t3"]
    assert rows_of(read_committed(spark, path, SCHEMA)) == rows_of(df)


def test_empty_or_missing_table_reads_zero_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="batches-"), "absent")
    assert read_committed(spark, path, SCHEMA).count() == 0
    assert committed_attempts(spark, path) == {}


def test_append_once_skips_a_replayed_token(spark):
    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.createDataFrame([("x", 1, "a"), ("x", 2, "b")], SCHEMA)
    assert append_once(df, path, "batch-1") is True
    assert append_once(df, path, "batch-1") is False
    assert append_once(df, path, "batch-2") is True
    assert read_committed(spark, path, SCHEMA).count() == 4


def test_reserved_column_names_are_rejected(spark):
    df = spark.createDataFrame([("t", 1)], "token string, id int")
    try:
        append_batches(df, tempfile.mkdtemp(prefix="batches-"), "token")
    except ValueError:
        return
    raise AssertionError("a column named token was accepted")


def test_compact_keeps_tombstones_and_refuses_its_input(spark):
    from dedupkit.sources.snapshots import compact

    src = os.path.join(tempfile.mkdtemp(prefix="compact-"), "src")
    rows = [("a", 1, False), ("a", 2, True), ("b", None, False), ("b", 1, False)]
    spark.createDataFrame(rows, "k string, ver int, deleted boolean").write.parquet(src)
    out = compact(spark, src, src + "-snapshot", ["k"], ["ver"])
    assert sorted(map(tuple, out.collect())) == [("a", 2, True), ("b", 1, False)]
    again = compact(spark, src + "-snapshot", src + "-again", ["k"], ["ver"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    try:
        compact(spark, src, src, ["k"], ["ver"])
    except ValueError:
        return
    raise AssertionError("compact accepted its own input as output")


def test_read_table_round_trips_every_format(spark):
    from datetime import datetime

    from dedupkit.sources.tables import read_table

    schema = "k string, ver int, deleted boolean, ts timestamp"
    rows = [("a", 1, False, datetime(2024, 1, 1, 10, 0)), (None, None, None, None), ("b", 2, True, datetime(2024, 1, 2))]
    df = spark.createDataFrame(rows, schema)
    base = tempfile.mkdtemp(prefix="formats-")
    for fmt in ("parquet", "orc", "csv", "json"):
        path = os.path.join(base, fmt)
        options = {"header": "true"} if fmt == "csv" else {}
        df.write.format(fmt).options(**options).save(path)
        back = read_table(spark, path, fmt, schema, **options)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr), fmt


def test_compacted_log_equals_resolving_the_whole_log(spark):
    from dedupkit.functions.ordering import newest_first
    from dedupkit.operators.rows import keep_top
    from dedupkit.sources.batches import compact_log, read_compacted

    def resolve(df):
        return keep_top(df, ["k"], newest_first(["v"]))

    schema = "k string, v int"
    log = os.path.join(tempfile.mkdtemp(prefix="log-"), "log")
    append_once(spark.createDataFrame([("a", 1), ("b", 1)], schema), log, "batch-1")
    append_once(spark.createDataFrame([("a", 3)], schema), log, "batch-2")
    first = os.path.join(tempfile.mkdtemp(prefix="snap-"), "s1")
    compact_log(spark, log, schema, resolve, first)
    append_once(spark.createDataFrame([("b", 5), ("a", 2)], schema), log, "batch-3")
    whole = sorted(map(tuple, resolve(read_committed(spark, log, schema)).collect()))
    assert sorted(map(tuple, read_compacted(spark, first, log, schema, resolve).collect())) == whole == [("a", 3), ("b", 5)]
    second = os.path.join(tempfile.mkdtemp(prefix="snap-"), "s2")
    assert sorted(map(tuple, compact_log(spark, log, schema, resolve, second, base_path=first).collect())) == whole


def test_json_landing_quarantines_malformed_lines(spark):
    from dedupkit.sources.landing import read_json_lines

    folder = tempfile.mkdtemp(prefix="landing-")
    # Lines made up for the test: two good records, three malformed ones.
    lines = [
        '{"id": 1, "ts": "2026-03-01T10:00:00.123456+00:00", "amount": "12.50", "tags": ["a"], "extra": 1}',
        '{"id": 2, "ts": "2026-03-01T11:00:00Z"}',
        '{"id": 3, "ts": "2026-03-0',
        "not json at all",
        '{"id": 4, "ts": "yesterday"}',
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    quarantine = os.path.join(tempfile.mkdtemp(prefix="quarantine-"), "bad")
    good = read_json_lines(spark, folder, "id bigint, ts timestamp, amount decimal(12,2), tags array<string>", quarantine)
    got = sorted((r["id"], str(r["amount"]), r["tags"]) for r in good.collect())
    assert got == [(1, "12.50", ["a"]), (2, "None", None)]
    bad = sorted(r["line"] for r in spark.read.parquet(quarantine).collect())
    assert bad == sorted(lines[2:])


def test_one_marker_file_however_many_tokens(spark, monkeypatch):
    from dedupkit.sources import fs

    made = []
    touch = fs.touch
    monkeypatch.setattr(fs, "touch", lambda spark, path: (made.append(path), touch(spark, path)))
    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.range(40).select(F.concat(F.lit("t:"), "id").alias("batch"), F.col("id").cast("int"), F.lit("a").alias("val"))
    assert len(append_batches(df, path, "batch")) == 40
    assert len(made) == 1
    assert rows_of(read_committed(spark, path, SCHEMA)) == rows_of(df)


def test_one_folder_for_each_batch_of_a_run(spark):
    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.range(40).select(F.concat(F.lit("t"), F.col("id") % 20).alias("batch"), F.col("id").cast("int"), F.lit("a").alias("val"))
    append_batches(df.where("id % 20 < 15"), path, "batch")
    append_batches(df, path, "batch")
    folders = [d for _, names, _ in os.walk(path) for d in names if d.startswith(("token=", "attempt="))]
    assert len(folders) == 20 + 2
    assert rows_of(read_committed(spark, path, SCHEMA)) == rows_of(df)


def test_a_batch_completed_by_two_runs_is_read_once(spark):
    from dedupkit.sources import batches

    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.createDataFrame([("t1", 1, "a"), ("t1", 2, "b"), (None, 3, "c")], SCHEMA)
    for run in ("r1", "r2"):
        batches.write_run(df, path, "batch", run)
    assert committed_attempts(spark, path) == {}
    for run in ("r1", "r2"):
        batches._add_marker_list(batches._written_folders(spark, path, run), path, run)
    assert rows_of(read_committed(spark, path, SCHEMA).na.fill("")) == rows_of(df.na.fill(""))


def test_single_batches_and_runs_share_a_table(spark):
    path = tempfile.mkdtemp(prefix="batches-")
    df = spark.createDataFrame([("01", 1, "a"), (None, 2, "b"), ("", 3, "c"), ("x y", 4, "d")], SCHEMA)
    assert append_once(df.where("id = 1"), path, "01")
    assert len(append_batches(df, path, "batch")) == 2
    assert append_batches(df, path, "batch") == []
    assert not append_once(df, path, "x y") and append_once(df.where("id = 1"), path, "1")
    assert rows_of(read_committed(spark, path, SCHEMA).na.fill("")) == rows_of(df.union(df.where("id = 1")).na.fill(""))
    assert set(committed_attempts(spark, path)) == {"01", "1", "x y", "__HIVE_DEFAULT_PARTITION__"}
