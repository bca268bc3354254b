"""Erasing deleted people for good. All rows are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dedupkit.plans import erasure
from dedupkit.sources.tables import ACCOUNT_SNAPSHOT_DDL, ACCOUNT_VERSIONS_DDL, USER_ACTIONS_DDL

POSTS = "post_id bigint, site_id bigint, user_id bigint, posted_ts timestamp, text string"
RATINGS = "rating_id bigint, post_id bigint, rater_id bigint, rated_ts timestamp, categories array<string>"


def store(spark, folder, name, ddl, rows, cols):
    fields = spark.createDataFrame([], ddl).schema
    given = spark.createDataFrame(rows, ", ".join(f"{c} {fields[c].dataType.simpleString()}" for c in cols))
    given.select(*((F.col(f.name) if f.name in cols else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields)).write.parquet(f"{folder}/{name}.parquet")


def tables(spark, folder, versions, actions, posts, ratings):
    store(spark, folder, "account_snapshot", ACCOUNT_SNAPSHOT_DDL, [(1, 1, 1, None, False)], ["account_id", "change_id", "version", "merged_into", "is_deleted"])
    store(spark, folder, "account_versions", ACCOUNT_VERSIONS_DDL, versions, ["account_id", "change_id", "version", "merged_into", "is_deleted"])
    store(spark, folder, "user_actions", USER_ACTIONS_DDL, actions, ["action_id", "user_id"])
    store(spark, folder, "posts", POSTS, posts, ["post_id", "user_id"])
    store(spark, folder, "post_ratings", RATINGS, ratings, ["rating_id", "post_id"])


def left(spark, root, name, run, *cols):
    return sorted((tuple(r) for r in spark.read.parquet(f"{root}/tables/{run}/{name}.parquet").select(*cols).collect()), key=str)


def test_copies_that_arrive_later_stay_out(spark, tmp_path):
    root = f"{tmp_path}/store"
    # 1 is deleted; 2 was merged into 1; 3 and 4 were merged in a circle; 5 was merged into an unknown account; 6 stays.
    versions = [(1, 2, 2, None, True), (2, 3, 1, 1, False), (3, 4, 1, 4, True), (4, 5, 1, 3, True), (5, 6, 1, 99, True), (6, 7, 1, 6, None)]
    tables(spark, f"{tmp_path}/a", versions, [(1, 1), (1, 1), (2, 2), (3, 6), (3, 6), (4, None)], [(10, 2), (10, 2), (11, 6), (12, None)], [(1, 10), (1, 10), (2, 11), (3, None)])
    receipt = erasure.erase_deleted_people(spark, f"{tmp_path}/a", root)
    assert sorted(tuple(r) for r in receipt.collect()) == [(1, 2, 2, 0, 0), (2, 1, 1, 2, 2)]
    (first,) = os.listdir(f"{root}/tables")
    assert left(spark, root, "user_actions", first, "action_id", "user_id") == [(3, 6), (3, 6), (4, None)]
    assert left(spark, root, "posts", first, "post_id") == [(11,), (12,)]
    assert left(spark, root, "post_ratings", first, "rating_id") == [(2,), (3,)]
    assert left(spark, root, "account_versions", first, "account_id") == [(3,), (4,), (5,), (6,)]
    assert left(spark, root, "account_snapshot", first, "account_id") == []

    # Old copies come back, among them one in which the account is not deleted yet, and a rating whose post does not come with it.
    tables(spark, f"{tmp_path}/b", [(2, 9, 0, None, False), (6, 7, 1, 6, None)], [(2, 2), (5, 6)], [(11, 6)], [(1, 10), (2, 11)])
    again = erasure.erase_deleted_people(spark, f"{tmp_path}/b", root)
    assert sorted(tuple(r) for r in again.collect()) == [(1, 1, 0, 0, 0), (2, 1, 1, 0, 1)]
    (second,) = set(os.listdir(f"{root}/tables")) - {first}
    assert left(spark, root, "user_actions", second, "action_id") == [(5,)]
    assert left(spark, root, "post_ratings", second, "rating_id") == [(2,)]
    assert left(spark, root, "account_versions", second, "account_id") == [(6,)]
