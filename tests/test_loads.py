"""Repeated loads into one table, and batches checked against manifests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import zlib

import pytest
from pyspark.sql import functions as F

from dedupkit.plans import actions
from dedupkit.sources import loads
from dedupkit.sources.tables import BATCH_MANIFESTS_DDL, USER_ACTIONS_DDL

ROWS = "id int, seen int, note string"


def log(spark, path):
    return {r["load"]: (r["received_rows"], r["new_keys"], r["known_keys"]) for r in loads.load_log(spark, path).collect()}


def test_interrupted_and_repeated_loads_store_each_key_once(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    first = spark.createDataFrame([(1, 5, "late"), (1, 2, "first"), (2, 1, "x"), (None, 1, "no id")], ROWS)
    second = spark.createDataFrame([(1, 0, "known"), (3, 4, "y"), (3, 4, "y"), (None, 0, "known")], ROWS)
    by = [F.col("seen").asc()]
    assert loads.load_new(first, path, "a", ["id"], by)

    def crash(*_):
        raise RuntimeError("stopped before the log entry")

    with monkeypatch.context() as m:
        m.setattr(loads, "_finish", crash)
        with pytest.raises(RuntimeError):
            loads.load_new(second, path, "b", ["id"], by)
    assert log(spark, path) == {"a": (4, 3, 0)}
    for _ in range(2):
        loads.load_new(second, path, "b", ["id"], by)
        assert not loads.load_new(second, path, "a", ["id"], by)
    assert log(spark, path) == {"a": (4, 3, 0), "b": (4, 1, 2)}
    stored = sorted(loads.loaded_rows(spark, path, ROWS).collect(), key=str)
    assert [tuple(r) for r in stored] == [(1, 2, "first"), (2, 1, "x"), (3, 4, "y"), (None, 1, "no id")]


def test_loaded_days_equal_the_clean_table(spark, tables_root, tmp_path):
    folder = f"{tables_root}/sf0.001"
    done = actions.load_actions(spark, folder, f"{tmp_path}/t").collect()
    stored = loads.loaded_rows(spark, f"{tmp_path}/t", USER_ACTIONS_DDL)
    clean = actions.dedupe_actions(actions.actions(spark, folder))
    assert stored.count() == sum(r["new_actions"] for r in done)
    fixed = ["action_id", "received_ts", "batch_id"]
    assert stored.select(*fixed).exceptAll(clean.select(*fixed)).count() == 0 == clean.select(*fixed).exceptAll(stored.select(*fixed)).count()
    assert sorted(actions.load_actions(spark, folder, f"{tmp_path}/t").collect()) == sorted(done)


def test_batches_are_reconciled_with_their_newest_manifest(spark, tmp_path):
    when = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    rows, sums = [], {}
    for batch in ("same", "altered", "lost", "unsummed", "bare"):
        for i in range(3):
            amount, page = ("12.50", None) if i else (None, "https://a.example/ü|x")
            rows.append((i, batch, None if i else 7, 1, " Purchase", page, when, when, amount, "EUR" if i else None))
            text = "|".join([str(i), "" if i else "7", "1", " Purchase", str(int(when.timestamp()) * 1_000_000), amount or "", "EUR" if i else "", page or ""])
            sums[batch] = sums.get(batch, 0) + zlib.crc32(text.encode())
    columns = USER_ACTIONS_DDL.split(", tags")[0].replace("amount decimal(12,2)", "amount string")
    feed = spark.createDataFrame(rows, columns).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    feed.withColumn("tags", F.lit(None).cast("array<string>")).withColumn("device", F.lit(None).cast("struct<os:string,app_version:string>")).write.parquet(f"{tmp_path}/user_actions.parquet")
    later = when + dt.timedelta(hours=1)
    manifests = [
        (1, "same", when, 9, 9), (2, "same", later, 3, sums["same"]), (2, "same", later, 3, sums["same"]), (3, "altered", when, 3, sums["altered"] + 1),
        (4, "lost", when, 4, sums["lost"]), (5, "unsummed", when, 3, None), (6, "absent", when, 2, 5),
    ]
    spark.createDataFrame(manifests, BATCH_MANIFESTS_DDL).write.parquet(f"{tmp_path}/batch_manifests.parquet")
    found = {r["batch_id"]: (r["received_rows"], r["received_crc"], r["result"]) for r in actions.reconcile_batch_contents(spark, str(tmp_path), f"{tmp_path}/aside").collect()}
    assert found == {
        "same": (3, sums["same"], "ok"), "altered": (3, sums["altered"], "content_differs"), "lost": (3, sums["lost"], "rows_differ"),
        "unsummed": (3, sums["unsummed"], "unchecked"), "bare": (3, sums["bare"], "no_manifest"), "absent": (0, None, "not_received"),
    }
    aside = spark.read.parquet(f"{tmp_path}/aside").groupBy("batch_id", "reason").count().collect()
    assert sorted(map(tuple, aside)) == [("altered", "content_differs", 3), ("lost", "rows_differ", 3)]


def test_stored_keys_are_filtered_before_they_are_shuffled(spark, monkeypatch):
    stored = spark.range(20_000).select(F.struct("id").alias("__key"))
    incoming = spark.range(19_900, 20_100).select(F.struct("id").alias("__key"))
    found = {r["__key"]["id"] for r in loads._maybe_among(stored, incoming, 200).collect()}
    assert set(range(19_900, 20_000)) <= found and len(found) < 3_000
    monkeypatch.setattr(loads, "MAX_WORDS", 1)
    assert set(range(19_900, 20_000)) <= {r["__key"]["id"] for r in loads._maybe_among(stored, incoming, 200).collect()}
