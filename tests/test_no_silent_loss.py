"""Rows that are easily lost without an error: late, timeless, glued together or sent by a second stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dedupkit.functions.fingerprint import row_fingerprint
from dedupkit.operators import graph, rows
from dedupkit.plans import actions
from dedupkit.sources.landing import read_json_lines
from dedupkit.streaming import dedup


def test_two_streams_share_a_log(spark, tmp_path):
    log = str(tmp_path / "log")
    for name, low in (("a", 0), ("b", 100)):
        spark.range(low, low + 10).write.parquet(str(tmp_path / name))
        for _ in range(2):  # the second run resumes and finds nothing new
            stream = spark.readStream.schema("id bigint").parquet(str(tmp_path / name))
            dedup.run_available(stream.writeStream.foreachBatch(dedup.append_log(log)), str(tmp_path / f"checkpoint-{name}"))
    assert sorted(r["id"] for r in dedup.read_log(spark, log, "id bigint").collect()) == [*range(10), *range(100, 110)]


def test_stream_dedup_keeps_one_copy_without_event_time(spark, tmp_path):
    day = dt.datetime(2026, 3, 1)
    data = [(1, day), (1, day), (2, None), (2, None), (3, None)]
    spark.createDataFrame(data, "id bigint, ts timestamp").write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id bigint, ts timestamp").parquet(str(tmp_path / "in"))
    out = dedup.stream_dedup(stream, ["id"], "ts", "1 hour")
    dedup.run_available(out.writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "checkpoint"))
    assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [1, 2, 3]


def test_json_lines_with_more_than_one_record(spark, tmp_path):
    # Malformed lines made up for the test.
    lines = ['{"a":1}', '{"a":1}{"a":2}', '{"a":3} trailing', '[{"a":4}]', '{"a":5},{"a":6}', "null", "", '{"b":7}', '{"a":"x"}', '{"a":']
    (tmp_path / "in.json").write_text("\n".join(lines))
    good = read_json_lines(spark, str(tmp_path / "in.json"), "a bigint", str(tmp_path / "bad"))
    assert sorted((r["a"] for r in good.collect()), key=str) == [1, None]
    assert {r["line"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()} == set(lines) - {'{"a":1}', "", '{"b":7}'}


def test_fingerprints_do_not_depend_on_the_time_zone(spark):
    # Two instants with the same local time, before and after the clocks go back.
    df = spark.sql("SELECT timestamp_micros(n * 3600000000 + 1762061400000000) AS t, array(struct(timestamp_micros(n + 1) AS x)) AS nested FROM VALUES (0), (1) AS v(n)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append([[r[0] for r in df.select(row_fingerprint(df, [c])).collect()] for c in df.columns])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert all(len(set(column)) == 2 for column in found[0])


def test_bucket_of_rows_without_time(spark):
    day = dt.datetime(2026, 3, 1, 5)
    df = spark.createDataFrame([(1, day), (1, day), (1, None), (2, None)], "k bigint, ts timestamp")
    assert rows.dedup_in_bucket(df, ["k"], [F.col("ts")], "ts", "1 day").count() == 3


def test_late_rows_reach_the_user_bitmaps(spark, tmp_path):
    day = dt.datetime(2026, 3, 1, 5)
    load = lambda users: spark.createDataFrame([(1, day, u) for u in users], "site_id bigint, event_ts timestamp, user_id bigint")
    actions.update_user_bitmaps(spark, load([1, 2]), str(tmp_path))
    stored = actions.update_user_bitmaps(spark, load([2, 3]), str(tmp_path))
    assert actions.users_from_stored_bitmaps(stored).first()["distinct_users"] == 3


def test_one_survivor_after_repartitioning(spark):
    df = spark.range(2000).select((F.col("id") % 100).alias("k"), F.lit(1).alias("v")).repartition(5)
    flagged = rows.flag_duplicates(df, ["k"], [F.col("v")], "v")
    assert flagged.where("not is_duplicate").groupBy("k").count().where("count = 1").count() == 100


def test_components_of_a_shuffled_path_take_few_rounds(spark, monkeypatch):
    rounds = []
    store = graph.checkpointed
    monkeypatch.setattr(graph, "checkpointed", lambda df: rounds.append(1) or store(df))
    path = [1, *range(256, 1, -1)]
    links = [(node, i) for i, pair in enumerate(zip(path, path[1:])) for node in pair]
    found = graph.connected_components(spark.createDataFrame(links, "node bigint, attr bigint"))
    assert found.select("component").distinct().count() == 1
    assert len(rounds) <= 14
