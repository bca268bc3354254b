"""Laws: idempotence, independence from partitioning, upsert in any split."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dedupkit.functions.ordering import newest_first
from dedupkit.operators import aggregates as agg
from dedupkit.operators import joins, rows

ROW = st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 4)), st.integers(0, 10**6))


def bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40, unique_by=lambda r: r[2]))
def test_keep_latest_is_idempotent_and_layout_free(spark, data):
    df = spark.createDataFrame(data, "k string, ver int, id long")
    once = rows.keep_latest(df, ["k"], ["ver", "id"])
    assert bag(rows.keep_latest(once, ["k"], ["ver", "id"])) == bag(once)
    assert bag(rows.keep_latest(df.repartition(5), ["k"], ["ver", "id"])) == bag(once)


@settings(max_examples=6, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40, unique_by=lambda r: r[2]), st.integers(0, 40))
def test_upsert_equals_latest_of_union(spark, data, cut):
    df = spark.createDataFrame(data, "k string, ver int, id long")
    order = newest_first(["ver", "id"])
    a, b = df.where(F.col("id") % 41 < cut), df.where(F.col("id") % 41 >= cut)
    staged = joins.upsert(rows.keep_top(a, ["k"], order), b, ["k"], order)
    assert bag(staged) == bag(rows.keep_top(df, ["k"], order))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["x", "y", None])), min_size=1, max_size=30))
def test_drop_repeats_matches_brute_force(spark, data):
    indexed = [(g, i, x) for i, (g, x) in enumerate(data)]
    df = spark.createDataFrame(indexed, "g int, i int, x string")
    got = sorted(r["i"] for r in rows.drop_repeats(df, ["g"], [F.col("i")], ["x"], split=F.floor(F.col("i") / 4)).collect())
    want, last = [], {}
    for g, i, x in indexed:
        if g not in last or last[g] != x:
            want.append(i)
        last[g] = x
    assert got == sorted(want)


KEYED = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 50), st.sampled_from(["x", "y", None])),
    min_size=1,
    max_size=30,
    unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=5, deadline=None)
@given(KEYED, st.sampled_from(["previous", "next"]))
def test_with_neighbor_matches_brute_force(spark, data, direction):
    df = spark.createDataFrame(data, "k string, t int, x string")
    got = rows.with_neighbor(df, ["k"], [F.col("t")], F.col("x"), "n", split=F.floor(F.col("t") / 7), direction=direction)
    got = sorted(((r["k"], r["t"], r["n"]) for r in got.collect()), key=repr)
    want = []
    for key in {k for k, _, _ in data}:
        seq = sorted((t, x) for k, t, x in data if k == key)
        for i, (t, _) in enumerate(seq):
            j = i - 1 if direction == "previous" else i + 1
            want.append((key, t, seq[j][1] if 0 <= j < len(seq) else None))
    assert got == sorted(want, key=repr)


@settings(max_examples=5, deadline=None)
@given(KEYED, st.integers(0, 50))
def test_new_rows_matches_brute_force(spark, data, cut):
    df = spark.createDataFrame(data, "k string, t int, x string")
    stored, incoming = df.where(F.col("t") < cut), df.where(F.col("t") >= cut)
    got = sorted(((r["k"], r["t"]) for r in joins.new_rows(incoming, stored, ["k"], [F.col("t")]).collect()), key=repr)
    stored_keys = {k for k, t, _ in data if t < cut}
    firsts = {}
    for k, t, _ in data:
        if t >= cut and k not in stored_keys:
            firsts[k] = min(firsts.get(k, t), t)
    assert got == sorted(firsts.items(), key=repr)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3)), min_size=1, max_size=25))
def test_flag_duplicates_leaves_one_survivor_per_key(spark, data):
    df = spark.createDataFrame(data, "k string, v int")
    out = rows.flag_duplicates(df, ["k"], [F.col("v").desc()], "v").collect()
    assert len(out) == len(data)
    for key in {k for k, _ in data}:
        mine = [r for r in out if r["k"] == key]
        assert sum(not r["is_duplicate"] for r in mine) == 1
        assert {r["survivor_id"] for r in mine} == {max(v for k, v in data if k == key)}


def test_dense_codes_pack_sparse_ids_into_few_buckets(spark):
    ids = spark.range(0, 50000).select((F.col("id") * 1_000_003 + 10**12).alias("user"))
    codes = agg.dense_codes(ids, "user").cache()
    assert codes.count() == codes.select("code").distinct().count() == 50000
    raw_buckets = ids.select(F.bitmap_bucket_number("user")).distinct().count()
    packed_buckets = codes.select(F.bitmap_bucket_number("code")).distinct().count()
    # Sparse ids fill one 32768-bit bucket each; dense codes fill a few per range partition.
    assert raw_buckets > 40000 and packed_buckets * 100 < raw_buckets


BATCH = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", None])), min_size=0, max_size=4)


@settings(max_examples=6, deadline=None)
@given(st.lists(BATCH, min_size=1, max_size=6))
def test_drop_replayed_batches_matches_brute_force(spark, batch_rows):
    from collections import Counter

    from dedupkit.operators import batches

    data = [(b, i, v) for b, rows_ in enumerate(batch_rows) for i, v in rows_]
    if not data:
        return
    df = spark.createDataFrame(data, "batch int, id int, val string")
    got = sorted({r["batch"] for r in batches.drop_replayed_batches(df, "batch", ["id", "val"]).collect()})
    bags = {}
    for b in sorted({b for b, _, _ in data}):
        bag_b = frozenset(Counter((i, v) for bb, i, v in data if bb == b).items())
        bags.setdefault(bag_b, b)
    assert got == sorted(bags.values())
