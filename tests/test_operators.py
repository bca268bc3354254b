"""Operators on small hand-built tables with NULL keys, ties, tombstones and repeats."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dedupkit.operators import aggregates as agg
from dedupkit.operators import batches, joins, rows, sets
from dedupkit.functions.ordering import newest_first

VERSIONS = [
    # seq, k, ver, val, qty, deleted
    (1, "a", 1, "x", 10, False),
    (2, "a", 2, None, 5, False),  # newest row has a NULL value
    (3, "b", 1, "p", 1, False),
    (4, "b", 1, "q", 2, False),  # version tie, broken by seq
    (5, "c", 1, "m", 7, False),
    (6, "c", 2, None, None, True),  # tombstone
    (7, "d", None, "n", 3, False),  # only version is NULL
    (8, None, 1, "u", 4, False),
    (9, None, 2, "v", 6, False),  # NULL key
    (10, "e", 5, "new", 1, False),
    (11, "e", 3, "old", 1, False),  # older version arrives later
]
SCHEMA = "seq int, k string, ver int, val string, qty int, deleted boolean"


@pytest.fixture()
def versions(spark):
    return spark.createDataFrame(VERSIONS, SCHEMA)


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())


def test_keep_latest(versions):
    assert seqs(rows.keep_latest(versions, ["k"], ["ver", "seq"])) == [2, 4, 6, 7, 9, 10]


def test_keep_first(versions):
    assert seqs(rows.keep_first(versions, ["k"], ["ver", "seq"])) == [1, 3, 5, 7, 8, 11]


def test_keep_n(versions):
    assert seqs(rows.keep_n(versions, ["k"], ["ver", "seq"], 2)) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]


def test_current_rows_filters_after_choosing(versions):
    out = rows.current_rows(versions, ["k"], newest_first(["ver", "seq"]), "deleted")
    assert seqs(out) == [2, 4, 7, 9, 10]


def test_flag_duplicates(versions):
    out = rows.flag_duplicates(versions, ["k"], newest_first(["ver", "seq"]), "seq")
    got = {r["seq"]: (r["is_duplicate"], r["survivor_id"]) for r in out.collect()}
    dupes = {s: sid for s, (d, sid) in got.items() if d}
    assert dupes == {1: 2, 3: 4, 5: 6, 8: 9, 11: 10}
    assert sorted(s for s, (d, _) in got.items() if not d) == [2, 4, 6, 7, 9, 10]


def test_flag_duplicates_identical_survivor_copies(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (1, 0)], "k int, v int")
    out = rows.flag_duplicates(df, ["k"], [F.col("v").desc()], "v").collect()
    assert sorted(r["is_duplicate"] for r in out) == [False, True, True]


def test_new_rows_is_null_safe(versions):
    stored = versions.where(F.col("seq").isin(1, 3, 8))
    incoming = versions.where(~F.col("seq").isin(1, 3, 8))
    assert seqs(joins.new_rows(incoming, stored, ["k"], newest_first(["ver", "seq"]))) == [6, 7, 10]


def test_upsert_any_split(versions):
    order = newest_first(["ver", "seq"])
    whole = rows.keep_top(versions, ["k"], order)
    first, second = versions.where("seq <= 5"), versions.where("seq > 5")
    staged = joins.upsert(rows.keep_top(first, ["k"], order), second, ["k"], order)
    assert seqs(staged) == seqs(whole)
    again = joins.upsert(staged, second, ["k"], order)
    assert seqs(again) == seqs(whole)


def test_merge_duplicates(versions):
    out = agg.merge_duplicates(versions, ["k"], {"qty": F.sum("qty")})
    assert {r["k"]: r["qty"] for r in out.collect()} == {"a": 15, "b": 3, "c": 7, "d": 3, "e": 2, None: 10}


def test_coalesce_duplicates(versions):
    out = agg.coalesce_duplicates(versions, ["k"], [F.col("ver"), F.col("seq")], ["val"])
    assert {r["k"]: r["val"] for r in out.collect()} == {"a": "x", "b": "q", "c": "m", "d": "n", "e": "new", None: "v"}


def test_distinct_count(versions):
    one = agg.distinct_count(versions, [], ["k"]).first()[0]
    two = agg.distinct_count(versions.select(F.struct("k", "ver").alias("kv")), [], ["kv"]).first()[0]
    assert (one, two) == (5, 10)
    pairs = versions.where("k IS NOT NULL AND ver IS NOT NULL")
    assert agg.distinct_count(pairs, [], ["k", "ver"]).first()[0] == 7


def test_drop_repeats_runs(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "A"), (4, "A"), (5, "B"), (6, "A")], "seq int, x string")
    df = df.withColumn("g", F.lit(1))
    kept = rows.drop_repeats(df, ["g"], [F.col("seq")], ["x"])
    assert seqs(kept) == [1, 3, 5, 6]


def test_drop_repeats_split_equals_unsplit(spark):
    data = [(i % 3, i, ["a", "b", None][(i * 7) % 3]) for i in range(200)]
    df = spark.createDataFrame(data, "g int, seq int, x string")
    plain = rows.drop_repeats(df, ["g"], [F.col("seq")], ["x"], previous_col="prev")
    split = rows.drop_repeats(df, ["g"], [F.col("seq")], ["x"], split=F.floor(F.col("seq") / 17), previous_col="prev")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


def test_with_neighbor_next_across_buckets(spark):
    df = spark.createDataFrame([(1, t) for t in [1, 2, 5, 9, 10, 30]], "g int, t int")
    out = rows.with_neighbor(df, ["g"], [F.col("t")], F.col("t"), "nxt", split=F.floor(F.col("t") / 4), direction="next")
    assert sorted((r["t"], r["nxt"]) for r in out.collect()) == [(1, 2), (2, 5), (5, 9), (9, 10), (10, 30), (30, None)]


def test_dedup_by_content(spark):
    # Texts made up for the test.
    df = spark.createDataFrame(
        [(1, "Hello  World"), (2, " hello world\n"), (3, "Hello  World"), (4, ""), (5, None), (6, None), (7, "去重")],
        "id int, text string",
    )
    exact = rows.dedup_by_content(df, "text", [F.col("id")])
    loose = rows.dedup_by_content(df, "text", [F.col("id")], normalize=True)
    assert sorted(r["id"] for r in exact.collect()) == [1, 2, 4, 5, 7]
    assert sorted(r["id"] for r in loose.collect()) == [1, 4, 5, 7]


def test_dedup_in_bucket(spark):
    df = spark.createDataFrame(
        [("a", "2024-01-01 10:00:00", 1), ("a", "2024-01-01 10:20:00", 2), ("a", "2024-01-01 10:40:00", 3)],
        "k string, ts string, id int",
    ).withColumn("ts", F.to_timestamp("ts"))
    out = rows.dedup_in_bucket(df, ["k"], [F.col("ts")], "ts", "30 minutes")
    assert sorted(r["id"] for r in out.collect()) == [1, 3]


def test_drop_replayed_batches(spark):
    data = [(1, 1, "a"), (1, 2, "b"), (2, 2, "b"), (2, 1, "a"), (3, 1, "a"), (3, 2, "b"), (3, 2, "b"), (4, 1, "a")]
    df = spark.createDataFrame(data, "batch int, id int, val string")
    kept = batches.drop_replayed_batches(df, "batch", ["id", "val"])
    assert sorted({r["batch"] for r in kept.collect()}) == [1, 3, 4]
    audit = batches.replayed_batches(df, "batch", ["id", "val"]).collect()
    assert [(r["batch"], r["original_batch_id"], r["row_count"]) for r in audit] == [(2, 1, 2)]


def test_fingerprint_tells_null_positions_apart(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, "a")], "batch int, x string, y string")
    fps = batches.batch_fingerprints(df, "batch", ["x", "y"]).collect()
    assert fps[0]["fp"] != fps[1]["fp"]


def test_set_operations(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 3)], "u int, s int")
    b = spark.createDataFrame([(1, None), (4, 4)], "u int, s int")
    assert sorted(map(tuple, sets.union_distinct(a, b).collect()), key=str) == sorted([(1, None), (2, 3), (4, 4)], key=str)
    assert [tuple(r) for r in sets.common_rows(a, b).collect()] == [(1, None)]
    assert [tuple(r) for r in sets.rows_only_in(a, b).collect()] == [(2, 3)]


def test_bitmaps_equal_exact_counts(spark):
    data = [(g, v) for g in range(3) for v in list(range(g * 40000, g * 40000 + 70000, 7)) + [None, -5]]
    df = spark.createDataFrame(data, "g int, v long")
    stored = agg.distinct_bitmap(df.withColumn("part", F.col("v") % 2), ["g", "part"], "v")
    merged = {r["g"]: r["distinct_count"] for r in agg.merge_bitmaps(stored, ["g"]).collect()}
    exact = {r["g"]: r["distinct_count"] for r in agg.distinct_count(df, ["g"], ["v"]).collect()}
    assert merged == exact


def test_bitmaps_keep_groups_without_ids(spark):
    df = spark.createDataFrame([(1, None), (2, 5)], "g int, v long")
    merged = {r["g"]: r["distinct_count"] for r in agg.merge_bitmaps(agg.distinct_bitmap(df, ["g"], "v"), ["g"]).collect()}
    assert merged == {1: 0, 2: 1}


def test_sketches_merge_within_error(spark):
    df = spark.range(0, 50000).select((F.col("id") % 7).alias("g"), (F.col("id") % 20000).alias("v"))
    stored = agg.distinct_sketch(df, ["g"], "v", lg_k=14)
    estimate = agg.merge_sketches(stored, []).first()["estimate"]
    assert abs(estimate - 20000) <= 0.06 * 20000
    approx = agg.approx_distinct_count(df, [], "v", 0.02).first()["estimate"]
    assert abs(approx - 20000) <= 0.06 * 20000


def test_distinct_values(spark):
    df = spark.createDataFrame([(1, "O"), (1, "F"), (1, "O"), (2, None), (None, "P")], "c int, s string")
    out = {r["c"]: r["values"] for r in agg.distinct_values(df, ["c"], "s").collect()}
    assert out == {1: ["F", "O"], 2: [], None: ["P"]}


def test_rollup_levels(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 1), ("b", None, 2)], "s string, p string, c int")
    out = {(r["level"], r["s"], r["p"]): r["distinct_count"] for r in agg.distinct_count(df, ["s", "p"], ["c"], rollup=True).collect()}
    assert out[(3, None, None)] == 2
    assert out[(1, "a", None)] == 1
    assert out[(0, "b", None)] == 1 and out[(1, "b", None)] == 1


def test_decimal_sums_are_exact(spark):
    df = spark.createDataFrame([(1, Decimal("0.10"))] * 10, "k int, m decimal(12,2)")
    out = agg.merge_duplicates(df, ["k"], {"m": F.sum("m")}).first()["m"]
    assert out == Decimal("1.00")


def test_extended_codes_keep_old_bitmaps_mergeable(spark):
    day1 = spark.createDataFrame([(1, u) for u in (10**10, 5 * 10**10, 7)], "day int, user long")
    day2 = spark.createDataFrame([(2, u) for u in (7, 3 * 10**12, 10**10 + 1)], "day int, user long")
    codes = agg.dense_codes(day1, "user").cache()
    added = agg.extend_dense_codes(codes, day2, "user").cache()
    both = codes.unionByName(added)
    assert both.select("code").distinct().count() == both.count() == 5
    assert {r["code"] for r in codes.collect()}.isdisjoint({r["code"] for r in added.collect()})
    b1 = agg.distinct_bitmap(day1.join(codes, "user"), ["day"], "code")
    b2 = agg.distinct_bitmap(day2.join(both, "user"), ["day"], "code")
    merged = agg.merge_bitmaps(b1.unionByName(b2).withColumn("all", F.lit(1)), ["all"]).first()["distinct_count"]
    assert merged == 5
